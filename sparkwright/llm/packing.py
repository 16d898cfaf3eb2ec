"""Pack tokenised documents into as few fixed-size training sequences as possible.

Pieces of one length are interchangeable, so the packing problem is a table of
at most ``capacity`` counts however large the corpus is.  That table is
reduced by Martello and Toth's dominance rules (sets of pieces that no other
choice can beat are fixed for good), the rest is packed best-fit in decreasing
order, and the resulting slots are dealt out to the pieces by their rank
within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.staging import staged
from sparkwright.llm.tokens import byte_level, runs, vocabulary_file
from sparkwright.session import read_table

SEPARATOR = 0


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    One row per piece: doc_id, piece, start, length, ids_crc32 and, if wanted,
    ids.  Each document ends with the separator id.  Only the first piece of a
    cut document may be shorter than ``capacity``.  A null text counts as empty.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            docs = batch.column("doc_id").to_pylist()
            for run in runs(texts):
                rows = []
                found, sizes = encode(texts[run])
                for doc, ids in zip(docs[run], np.split(found, np.cumsum(sizes)[:-1])):
                    ids = np.append(ids, SEPARATOR).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc, k, a, b - a, zlib.crc32(ids[a:b]), ids[a:b])[:len(fields)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)],
                                                 names=[n for n, _ in fields])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def plan(counts: np.ndarray) -> np.ndarray:
    """Pack ``counts[n]`` pieces of each length ``n`` into bins of size ``len(counts) - 1``.

    Returns rows (length, first rank, first bin, offset): the pieces of a length
    from that rank on go to consecutive bins, at that offset, until the next row.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    used = np.zeros(capacity + 1, np.int64)
    slots: list[tuple[int, int, int, int]] = []
    bins = 0

    def close(lengths: list[int], times: int) -> None:
        nonlocal bins
        offset = 0
        for n in lengths:
            slots.append((n, int(used[n]), bins, offset))
            used[n] += times
            offset += n
        bins += times

    # Dominance: the largest piece alone, with the piece that fills the bin, or
    # with the largest that fits when no two others would.
    for n in range(capacity, capacity // 2, -1):
        while left[n]:
            room = capacity - n
            fitting = np.flatnonzero(left[:room + 1])
            if not len(fitting):
                partner = []
            elif fitting[-1] == room:
                partner = [room]
            else:
                least = int(fitting[0])
                second = least if left[least] > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
                if least + second <= room:
                    break
                partner = [int(fitting[-1])]
            times = int(min([left[n], *(left[p] // (1 + (p == n)) for p in partner)]))
            close([n, *partner], times)
            for p in (n, *partner):
                left[p] -= times

    # Best fit, largest first, over groups of equally filled bins: room -> [(lengths, bins)].
    groups: dict[int, list[tuple[list[int], int]]] = {}
    rooms = np.zeros(capacity + 1, bool)
    for n in range(capacity, 0, -1):
        while left[n]:
            tight = np.flatnonzero(rooms[n:])
            if len(tight):
                room = n + int(tight[0])
                lengths, many = groups[room].pop()
                rooms[room] = bool(groups[room])
                times = int(min(many, left[n]))
                if many > times:
                    groups[room].append((lengths, many - times))
                    rooms[room] = True
                put = [*lengths, n]
            else:
                fit = int(min(capacity // n, left[n]))
                times, put, room = int(left[n] // fit), [n] * fit, capacity - (fit - 1) * n
            left[n] -= times * (1 if len(tight) else len(put))
            groups.setdefault(room - n, []).append((put, times))
            rooms[room - n] = True
    for group in groups.values():
        for lengths, times in group:
            close(lengths, times)
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` should be read from storage, since it is scanned twice.  Pieces
    are numbered within their length through hashed buckets, so a length that
    very many documents share is still numbered in parallel.
    """
    spark = pieces.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = staged(keyed.groupBy("length", "_bucket").agg(F.count("*").alias("_n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[r.length] = r.n
    slots = spark.sparkContext.broadcast(plan(counts))

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(shifts, ["length", "_bucket"]) \
        .select(*pieces.columns, (F.col("_rank") + F.col("_shift")).cast("bigint").alias("_rank"))

    names = [*pieces.columns, "sequence_id", "offset"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        key = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(key, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            bins = table[at, 2] + rank - table[at, 1]
            kept = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_rank"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(bins), pa.array(table[at, 3])],
                                             names=names)

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(deal, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its sequence and offset.

    ``vocabulary`` is a tokenizer file in JSON; by default the
    50,000-token byte-level one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or vocabulary_file("byte_bpe_50k.json")
    return pack(staged(token_pieces(docs, path, capacity, with_ids), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole corpus packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
