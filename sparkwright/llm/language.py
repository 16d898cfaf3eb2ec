"""Identify languages by compression: the language whose sample text compresses a document best.

Each language has a Zstandard dictionary of raw sample text.  A document is
compressed in lower case with every dictionary, and the smallest result wins; when the
runner-up is almost as small, the answer is marked as uncertain.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm import arrow, labelled
from sparkwright.session import read_table

FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"


def dictionaries(docs: DataFrame, size: int = 1 << 16, per_document: int = 2048, parts: int = 2) -> dict[str, list[bytes]]:
    """``parts`` dictionaries of up to ``size`` bytes for each language of ``docs`` (text, lang).

    They are filled with the middle ``per_document`` characters of distinct
    documents, smallest text hash first, so one long or often copied text can't
    fill them.  The languages are few; each brings a bounded number of rows.
    """
    wanted = 2 * parts * size // per_document
    middle = F.substring("text", F.greatest(F.lit(1), (F.char_length("text") / 2 - per_document // 2).cast("int")), F.lit(per_document))
    known = docs.where("lang is not null and trim(text) != ''").select("lang", middle.alias("part"))
    hashed = known.withColumn("_order", F.xxhash64("part"))
    # A first cut by hash value keeps the window small however many documents a language has.
    # Copies share one hash value, so only distinct parts tell how many lie below a value.
    share = hashed.groupBy("lang").agg(F.count_distinct("_order").alias("_n"))
    near = hashed.join(F.broadcast(share), "lang").where(
        (F.col("_order") / F.lit(2.0 ** 64) + 0.5) * F.col("_n") < 8.0 * wanted)
    first = near.dropDuplicates(["lang", "_order"]).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang").orderBy("_order"))).where(F.col("_rank") <= wanted)
    found: dict[str, list[list[bytes]]] = {}
    for r in first.orderBy("lang", "_rank").toLocalIterator():
        found.setdefault(r.lang, [[] for _ in range(parts)])[r._rank % parts].append(r.part.lower().encode())
    return {lang: [b"\n".join(p)[-size:] for p in lists] for lang, lists in found.items()}


@lru_cache(maxsize=4)
def _compressors(samples: tuple[tuple[str, tuple[bytes, ...]], ...], level: int) -> list[list[zstandard.ZstdCompressor]]:
    out = []
    for _, parts in samples:
        own = [zstandard.ZstdCompressionDict(p, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for p in parts]
        for d in own:
            d.precompute_compress(level=level)
        out.append([zstandard.ZstdCompressor(dict_data=d, level=level, write_content_size=False, write_dict_id=False) for d in own])
    return out


def classify(texts: list[str | None], samples: tuple, level: int = 3, margin: float = 0.01) -> list:
    """Language, score and certainty of each text.

    The score is the share that the winner takes when each language weighs less by
    its extra bytes.  An answer is certain if the runner-up needs at least ``margin``
    more bytes.  Null texts, and those without any letter, are ``und`` with score 0.
    """
    names, tools = [n for n, _ in samples], _compressors(samples, level)
    langs, scores, sure = [], [], []
    for text in texts:
        if not names or not text or not any(map(str.isalpha, text)):
            langs.append(UNKNOWN)
            scores.append(0.0)
            sure.append(False)
            continue
        data = text.lower().encode("utf-8", "replace")
        sizes = np.array([sum(len(c.compress(data)) for c in own) / len(own) for own in tools])
        order = np.argsort(sizes, kind="stable")
        best = sizes[order[0]]
        weights = np.exp(-(sizes - best) / max(2.0, 0.02 * best))
        langs.append(names[order[0]])
        scores.append(float(1 / weights.sum()))
        sure.append(len(order) == 1 or sizes[order[1]] >= best * (1 + margin))
    return [langs, scores, sure]


def identify(docs: DataFrame, samples: dict[str, list[bytes]]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``certain`` to documents."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple((k, tuple(v)) for k, v in sorted(samples.items())))
    return arrow.with_columns(docs, lambda texts: classify([t.decode("utf-8", "replace") for t in texts], shared.value),
                              "lang_pred string, score double, certain boolean")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, certain."""
    docs = read_table(spark, root, "documents")
    held = labelled.in_fold(F.col("doc_id"), FOLDS, HELD_OUT)
    samples = dictionaries(docs.where(~held).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), samples).select("doc_id", held.alias("held_out"), "lang_pred", "score", "certain")
