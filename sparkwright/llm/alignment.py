"""Align the tokens that two tokenizers give the same text.

Each vocabulary has a table of its tokens' bytes.  Summing token lengths within
a document turns its ids into end offsets, and an outer join of both sides on
document and offset finds every overlap: each offset where a token of either
side ends closes exactly one overlapping pair.  How many documents link a pair
of ids is counted per batch first and then added up over the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.staging import staged
from sparkwright.llm.tokens import byte_letters, byte_level, piece_level, runs, vocabulary_file
from sparkwright.session import read_table

#: Rows of the table of pair counts that are sent to every task; a longer table is joined instead.
MAX_SENT_PAIRS = 4_000_000


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> pa.Array:
    """Bytes of each token of a byte-level vocabulary, by id."""
    from tokenizers import Tokenizer

    value = {letter: b for b, letter in enumerate(byte_letters())}
    names = {i: w for w, i in Tokenizer.from_file(path).get_vocab(with_added_tokens=False).items()}
    return pa.array([bytes(value[c] for c in names.get(i, "")) for i in range(max(names) + 1)], pa.binary())


@lru_cache(maxsize=2)
def piece_level_tokens(path: str) -> pa.Array:
    """Bytes of each token of a SentencePiece model, by id; control and unknown tokens have none."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def value(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()

    return pa.array([value(i) for i in range(model.vocab_size())], pa.binary())


def lists(ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids, pa.int32()))


def ends(tokens: pa.ListArray, sizes: pa.Array, side: str) -> pa.Table:
    """Each token with its key: the number of its document in the batch and the byte offset where it ends there."""
    ids, doc = pc.list_flatten(tokens), pc.list_parent_indices(tokens).cast(pa.int64())
    total = np.concatenate([[0], np.cumsum(sizes.take(ids).to_numpy())])
    start = total[tokens.offsets.to_numpy() - tokens.offsets[0].as_py()]
    return pa.table({"key": (doc.to_numpy() << 40) + total[1:] - start[doc.to_numpy()], side: ids})


def links(a: pa.ListArray, b: pa.ListArray, sizes: tuple[pa.Array, pa.Array]) -> pa.Table:
    """Every overlapping pair of tokens, in order: columns key, a and b, and whether a token of either side ends there."""
    both = ends(a, sizes[0], "a").join(ends(b, sizes[1], "b"), "key", join_type="full outer", use_threads=False).sort_by("key")
    # where only one token ends, the other side's token is the next one that ends
    return pa.table({"key": both["key"], "a": pc.fill_null_backward(both["a"]), "b": pc.fill_null_backward(both["b"]),
                     "a_ends": pc.is_valid(both["a"]), "b_ends": pc.is_valid(both["b"])})


@lru_cache(maxsize=1)
def written_ids(n: int) -> pa.Array:
    """The ids below ``n`` in decimal, followed by each separator in turn."""
    return pa.array([f"{i}{separator}" for separator in (",", "|", ";", "") for i in range(n)])


def written_groups(a: pa.ListArray, b: pa.ListArray, a_closes: np.ndarray, b_closes: np.ndarray) -> list[str]:
    """Each document's groups as text, such as ``1,2|7;3|8,9``: the ids of both sides between two common ends."""
    ids = np.concatenate([a.values.to_numpy(), b.values.to_numpy()]).astype(np.int64)
    n = int(ids.max(initial=0)) + 1
    ids += n * np.concatenate([a_closes * 1, b_closes * 2])
    last_a, last_b = np.flatnonzero(a_closes) + 1, np.flatnonzero(b_closes) + 1
    groups_before = [np.cumsum(c) - c for c in (a_closes, b_closes)]
    # a group's first side follows all earlier groups; its second side follows the first
    place = np.concatenate([np.arange(len(a_closes)) + np.append(0, last_b)[groups_before[0]],
                            np.arange(len(b_closes)) + last_a[groups_before[1]]])
    order = np.empty(len(ids), np.int64)
    order[place] = ids
    offsets = a.offsets.to_numpy() + b.offsets.to_numpy()
    filled = np.flatnonzero(np.diff(offsets))
    order[offsets[filled + 1] - 1] += n
    texts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), written_ids(n).take(pa.array(order)))
    return pc.binary_join(texts, "").to_pylist()


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per document: its numbers of tokens, groups and links, and how often it links each pair of ids.

    Both tokenizers see the text with one space before it, and names of special
    tokens are ordinary text.  Where the bytes of either side's tokens differ
    from that text, the document has no tokens, like a null or empty text.
    A pair is a number: the first side's id times 2**32, plus the second's.
    """
    schema = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "pairs array<bigint>, times array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_level(first, False), piece_level(second)
        values = byte_level_tokens(first), piece_level_tokens(second)
        lengths = tuple(pc.binary_length(v).cast(pa.int64()) for v in values)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in runs(texts):
                spaced = [f" {t}" if t else "" for t in texts[part]]
                sides = encoders[0](spaced), encoders[1](texts[part])
                given = pa.array([t.encode() for t in spaced], pa.binary())
                same = np.ones(len(given), bool)
                for (ids, sizes), bytes_of in zip(sides, values):
                    tokens = pa.ListArray.from_arrays(lists(ids, sizes).offsets, bytes_of.take(pa.array(ids)))
                    same &= pc.equal(pc.binary_join(tokens, b""), given).to_numpy(zero_copy_only=False)
                a, b = (lists(ids[np.repeat(same, sizes)], sizes * same) for ids, sizes in sides)

                found = links(a, b, lengths)
                a_ends, b_ends = (found[c].to_numpy() for c in ("a_ends", "b_ends"))
                doc = pc.shift_right(found["key"], 40)
                n = len(given)
                texts_of_groups = written_groups(a, b, b_ends[a_ends], a_ends[b_ends])
                pair = pc.add(pc.shift_left(found["a"].cast(pa.int64()), 32), found["b"].cast(pa.int64()))
                counts = pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False) \
                    .aggregate([([], "count_all")]).sort_by([("doc", "ascending"), ("pair", "ascending")])
                per_doc = np.bincount(counts["doc"].to_numpy(), minlength=n)
                pairs = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_doc)), pa.int32()), c.combine_chunks())
                         for c in (counts["pair"], counts["count_all"].cast(pa.int32()))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column("doc_id")[part.start:part.stop],
                    pc.list_value_length(a).cast(pa.int64()), pc.list_value_length(b).cast(pa.int64()),
                    pa.array(np.bincount(doc.filter(pc.and_(found["a_ends"], found["b_ends"])).to_numpy(), minlength=n)),
                    pa.array(np.bincount(doc.to_numpy(), minlength=n)),
                    pa.array([t and hashlib.sha256(t.encode()).hexdigest() for t in texts_of_groups]), *pairs],
                    names=[f.split()[0] for f in schema.split(", ")])
                row += n

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def align(docs: DataFrame, first: str | None = None, second: str | None = None,
          max_sent_pairs: int = MAX_SENT_PAIRS) -> DataFrame:
    """Compare how two tokenizers cut each document, and weigh its links by how many documents share them.

    ``first`` is a byte-level vocabulary in JSON, ``second`` a SentencePiece
    model.  Documents are rows: equal texts and ids count each time.  Result:
    doc_id, n_a, n_b (tokens), n_groups (stretches between common ends),
    n_links (overlapping pairs of tokens), n_best (links whose pair no other
    pair with the same first id exceeds), count_sum (documents that hold the
    pair, over all links) and groups_sha256 (digest of the groups as text).
    """
    rows = staged(aligned(docs, first or vocabulary_file("byte_bpe_50k.json"),
                          second or vocabulary_file("piece_bpe_32k.model")), "aligned")
    held = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = staged(held, "pair-counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("n").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", 32) == F.col("id")) \
        .select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    # both vocabularies bound the number of pairs, whatever the size of the corpus
    side = F.broadcast(counts) if counts.count() <= max_sent_pairs else counts
    each = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")) \
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").cast("bigint").alias("times"))
    sums = each.join(side, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece tokenizer over the whole corpus."""
    return align(read_table(spark, root, "documents"))
