"""Mix a corpus to target shares of sources, languages and topics.

Token counts per (source, language, topic) cell are raked: the weights are
scaled to each set of target totals in turn, over and over, until all fit
(iterative proportional fitting), with no cell above the tokens it has.  The weights then become keep probabilities,
and documents are sampled by a hash of their key, so a retry keeps the same ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkwright.functions.sampling import key_uniform
from sparkwright.llm import arrow, textbytes
from sparkwright.llm.staging import staged
from sparkwright.session import read_table

TOPIC_BITS = 12
#: Steps that a weight of one is counted in.
STEPS = (1 << 16) - 1
MARGINALS = ("source", "lang", "_topic")


def topic_words(text: bytes) -> tuple[bytes, bytes, int]:
    """Unit vector of damped word counts, and the number of words.

    Words are hashed to ``2**TOPIC_BITS`` places.  Only places that occur are listed, and
    then their weights in whole steps, so that sums of vectors don't depend on their order.
    """
    hashes, _ = textbytes.words(text)
    places, counts = np.unique(hashes >> np.uint64(64 - TOPIC_BITS), return_counts=True)
    weights = np.log1p(counts)
    weights = np.rint(weights / max(float(np.linalg.norm(weights)), 1e-9) * STEPS)
    return places.astype("<u2").tobytes(), weights.astype("<u2").tobytes(), len(hashes)


def likeness(centres: np.ndarray, places: list[bytes], weights: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cosine of each vector (none empty) with each centre; also owner, place and weight of all listed places."""
    size = np.array([len(p) // 2 for p in places])
    place, weight = (np.frombuffer(b"".join(x), "<u2").astype(np.int64) for x in (places, weights))
    start = np.cumsum(size) - size
    share = weight / STEPS
    cosines = np.stack([np.add.reduceat(c[place] * share, start) for c in centres], axis=1)
    return cosines, np.repeat(np.arange(len(size)), size), place, weight


def first_centres(vectors: DataFrame, topics: int) -> np.ndarray:
    """Up to ``topics`` different vectors, each drawn with a chance that grows with its distance from those before it."""
    centres = np.zeros((0, 1 << TOPIC_BITS))
    for _ in range(topics):
        known = centres

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                digests, places, weights = (c.to_pylist() for c in batch.columns)
                if not digests:
                    continue
                far = np.ones(len(digests))
                if len(known):
                    far = 1 - likeness(known, places, weights)[0].max(axis=1)
                luck = np.array([int.from_bytes(d[:6], "big") + 1 for d in digests]) / (2 ** 48 + 1)
                # Vectors equal to a centre differ from it by rounding alone.
                turn = np.where(far > 1e-3, -np.log(luck) / np.maximum(far, 1e-3), np.inf)
                k = int(turn.argmin())
                if turn[k] < np.inf:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([turn[k]]), *(pa.array([x[k]], pa.binary()) for x in (digests, places, weights))],
                        names=["turn", "digest", "places", "weights"])

        drawn = vectors.mapInArrow(draw, "turn double, digest binary, places binary, weights binary") \
            .orderBy("turn", "digest").limit(1).collect()
        if not drawn:
            break
        centre = np.zeros((1, 1 << TOPIC_BITS))
        centre[0, np.frombuffer(drawn[0].places, "<u2")] = np.frombuffer(drawn[0].weights, "<u2")
        centres = np.concatenate([centres, centre / np.linalg.norm(centre)])
    return centres


def with_words(docs: DataFrame) -> DataFrame:
    """Add each text's ``_digest``, ``_places`` and ``_weights`` (its vector) and ``_tokens`` (its number of words), stored."""
    def compute(texts: list[bytes]) -> list:
        return [[hashlib.blake2b(t, digest_size=16).digest() for t in texts], *zip(*map(topic_words, texts))] if texts else [[]] * 4

    return staged(arrow.with_columns(docs, compute, "_digest binary, _places binary, _weights binary, _tokens bigint"), "words")


def topic_centres(docs: DataFrame, topics: int, rounds: int = 15) -> np.ndarray:
    """Cluster all distinct texts into topics by spherical k-means; each round sums the vectors of every cluster."""
    return vector_centres(with_words(docs.select("text")), topics, rounds)


def vector_centres(described: DataFrame, topics: int, rounds: int = 15) -> np.ndarray:
    """Topic centres of texts whose words are counted already."""
    vectors = staged(described.select(*[F.col(f"_{c}").alias(c) for c in ("digest", "places", "weights")])
                     .where("octet_length(places) > 0").groupBy("digest")
                     .agg(F.min(F.struct("places", "weights")).alias("v")).select("digest", "v.*"), "topic-vectors")
    centres = first_centres(vectors, topics)
    if not len(centres):
        return np.zeros((1, 1 << TOPIC_BITS))
    for _ in range(rounds):
        known = centres

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(known.size, np.int64)
            for batch in batches:
                if batch.num_rows:
                    cosines, owner, place, weight = likeness(known, *(c.to_pylist() for c in batch.columns))
                    at = cosines.argmax(axis=1)[owner] << TOPIC_BITS | place
                    total += np.bincount(at, weight, known.size).astype(np.int64)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "total"])

        found = vectors.select("places", "weights").mapInArrow(sums, "at bigint, total bigint") \
            .groupBy("at").agg(F.sum("total").alias("total")).toArrow()
        summed = np.zeros(known.size)
        summed[found["at"].to_numpy()] = found["total"].to_numpy()
        summed = summed.reshape(known.shape)
        length = np.linalg.norm(summed, axis=1, keepdims=True)
        centres = np.where(length > 0, summed / np.maximum(length, 1), known)
        if np.array_equal(centres, known):
            break
    return centres


def with_topics(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add each document's ``_topic`` (its nearest cluster) and ``_tokens`` (its number of words)."""
    described = with_words(docs)
    centres = docs.sparkSession.sparkContext.broadcast(vector_centres(described, topics))

    @F.pandas_udf("int")
    def nearest(places: pd.Series, weights: pd.Series) -> pd.Series:
        topic = np.zeros(len(places), np.int32)
        filled = np.flatnonzero(places.str.len() > 0)
        if len(filled):
            topic[filled] = likeness(centres.value, places.iloc[filled].tolist(), weights.iloc[filled].tolist())[0].argmax(axis=1)
        return pd.Series(topic)

    own = [described[f"`{c}`"] for c in docs.columns if c.lower() not in ("_topic", "_tokens")]
    return described.select(*own, nearest("_places", "_weights").alias("_topic"), "_tokens")


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target share of each value of ``column``: its token share raised to ``power`` and scaled to sum to one."""
    shares = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("_n")).where("_n > 0") \
        .withColumn("_n", F.pow("_n", F.lit(power)))
    total = shares.agg(F.sum("_n")).first()[0] or 1.0
    return shares.select(column, (F.col("_n") / F.lit(total)).alias("target"))


def scale_to(tokens: np.ndarray, weights: np.ndarray, value: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Scale the weights of the cells of each value by one factor, so that they sum to ``wanted``.

    A cell counts with its tokens at most: those that reach them are held there, and
    the others make up for it.
    """
    full_at = tokens / weights
    order = np.lexsort((full_at, value))
    v, t, w, full_at = value[order], tokens[order], weights[order], full_at[order]
    first = np.searchsorted(v, np.arange(len(wanted)))
    held, passed = np.cumsum(t) - t, np.cumsum(w) - w
    held, passed = held - held[first][v], passed - passed[first][v]
    free = np.maximum(np.bincount(v, w, len(wanted))[v] - passed, w)
    short = np.bincount(v, held + full_at * free < wanted[v] * (1 - 1e-12), len(wanted)).astype(np.int64)
    at = first + np.minimum(short, np.bincount(v, minlength=len(wanted)) - 1)
    factor = np.minimum((wanted - held[at]) / free[at], full_at[at])
    return weights * factor[value]


def fit(tokens: np.ndarray, values: list[np.ndarray], goals: list[np.ndarray], total: float,
        tolerance: float, max_rounds: int) -> tuple[np.ndarray, float]:
    """Tokens to keep of each cell, ``total`` in all, and the largest relative error of a share."""
    weights, best, least = tokens * (total / tokens.sum()), tokens, np.inf
    for done in range(max_rounds):
        for value, goal in zip(values, goals):
            weights = np.clip(scale_to(tokens, weights, value, goal * total), tokens * 1e-100, tokens * 1e100)
        kept = np.minimum(weights, tokens)
        error = max(np.abs(np.bincount(v, kept, len(g)) / (g * total) - 1).max() for v, g in zip(values, goals))
        if error < least:
            best, least = kept, error
        if error <= tolerance:
            break
    return best, float(least)


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01, max_rounds: int = 300,
         keep: float = 0.0) -> DataFrame:
    """Fit cells to target shares: ``cells`` (one row per cell, with ``tokens`` above 0) gains ``share`` and ``probability``.

    ``targets`` maps a column of ``cells`` to a table of its values and their
    ``target`` shares, which sum to one.  The probabilities keep the share ``keep`` of all
    tokens.  No cell can give more tokens than it has: full cells are held at probability
    one while the others are fitted again, and if the targets can't be met that way, fewer
    tokens are kept, as many as the targets allow.  Targets that contradict the empty cells can't all be
    met at any size; the fit with the smallest error counts then.  Null counts as a value of its own.
    The cells, one for each combination of values, are fitted in the driver's memory.
    """
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy().astype(float)
    values, goals = [], []
    for column, target in targets.items():
        coded = table[column].combine_chunks().dictionary_encode(null_encoding="encode")
        shares = {r[0]: r[1] for r in target.select(column, "target").collect()}
        values.append(coded.indices.to_numpy())
        goals.append(np.array([shares[v] for v in coded.dictionary.to_pylist()]))
    share = probability = tokens
    if len(tokens):
        every = tokens.sum()
        # So few tokens that no cell is ever full: the error that the targets themselves leave.
        kept, error = fit(tokens, values, goals, every * 1e-9, tolerance, max_rounds)
        allowed, low, high = max(tolerance, 1.05 * error), 1e-9, keep
        while high > low * 1.005:
            now = high if high == keep else (low * high) ** 0.5
            found, error = fit(tokens, values, goals, every * now, allowed, max_rounds)
            if error <= allowed:
                kept, low = found, now
            else:
                high = min(now, high * (1 - 1e-12))
        share, probability = kept / kept.sum(), kept / tokens
    fitted = table.append_column("share", pa.array(share)).append_column("probability", pa.array(probability))
    schema = StructType([*cells.schema.fields, StructField("share", DoubleType()), StructField("probability", DoubleType())])
    return staged(cells.sparkSession.createDataFrame(fitted, schema), "cells")


#: How far the default targets even out the shares of sources, languages and topics.
POWERS = (0.5, 0.7, 0.3)


def mix(docs: DataFrame, keep: float = 0.5, powers: tuple[float, float, float] | None = None, topics: int = 8,
        seed: int = 11) -> DataFrame:
    """Add a sampling decision to documents: ``_topic``, ``_tokens``, ``_probability`` and ``_kept``.

    The target shares temper the present ones by ``powers`` (1 keeps them, 0
    makes all equal) for source, language and topic.  With ``powers`` of the
    caller's, fewer than ``keep`` of all tokens stay if some value has too few for
    its target.  By default the targets are ``POWERS``, moved towards the present
    shares until ``keep`` of all tokens can stay.  Documents without words carry no tokens and are kept with
    probability ``keep``.  A null source or language is a value of its own.
    """
    described = with_topics(docs, topics)
    cells = staged(described.where("_tokens > 0").groupBy(*MARGINALS).agg(F.sum("_tokens").alias("tokens")), "cells")
    for strength in (1.0,) if powers else (1.0, 0.75, 0.5, 0.25, 0.0):
        wanted = [1 - strength * (1 - p) for p in powers or POWERS]
        targets = {c: staged(tempered_targets(cells, c, p), "targets") for c, p in zip(MARGINALS, wanted)}
        fitted = rake(cells, targets, keep=keep)
        if (fitted.agg(F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")).first()[0] or keep) >= 0.98 * keep:
            break
    fitted = fitted.select(
        *[F.col(c).alias(f"_cell_{c}") for c in MARGINALS], F.col("probability").alias("_fitted"))
    same = [described[c].eqNullSafe(fitted[f"_cell_{c}"]) for c in MARGINALS]
    probability = F.when(F.col("_tokens") > 0, F.col("_fitted")).otherwise(keep)
    return described.join(fitted, same[0] & same[1] & same[2], "left") \
        .withColumn("_probability", probability).withColumn("_kept", key_uniform(seed, "doc_id") < F.col("_probability")) \
        .drop("_fitted", *[f"_cell_{c}" for c in MARGINALS])


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling decision for every document: doc_id, source, lang, topic, tokens, probability, kept."""
    mixed = mix(read_table(spark, root, "documents").select("doc_id", "text", "source", "lang"))
    return mixed.select("doc_id", "source", "lang", *[F.col(f"_{c}").alias(c) for c in ("topic", "tokens", "probability", "kept")])


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The sampled documents, with all their columns."""
    return mix(docs).where("_kept").select(*docs.columns)
