"""A corpus of token ids in searchable, compressed files.

The ids of all documents, in ascending order of doc_id, are cut into shards.
Each shard is one file holding a wavelet matrix of its ids and the ends of its
documents.  A file gives back its ids, counts a token and finds its places
without an index beside it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.tokens import byte_level, runs, vocabulary_file
from sparkwright.llm.wavelet import WaveletMatrix
from sparkwright.session import fresh_dir, read_table

SEPARATOR = 0
SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("planes", pa.binary()),
                   ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64()))])
SHARD_DDL = "part int, shard int, n_tokens bigint, planes binary, doc_ids array<bigint>, doc_ends array<bigint>"


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, shard_tokens: int = 1 << 22) -> None:
    """Encode documents and write their ids to new files under ``path``, one file per shard.

    Documents are ordered by doc_id (null first), those that share one by the
    hash of their text.  A null text counts as empty, and every document ends
    with the separator id.  A shard closes once it holds ``shard_tokens`` or
    more; documents are never split.  ``vocabulary`` is a tokenizer file in JSON.
    """
    vocabulary = vocabulary or vocabulary_file("byte_bpe_50k.json")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, shard = byte_level(vocabulary), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        docs: list[int | None] = []
        ends: list[np.ndarray] = []
        total = 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(ids))
            row = [[part], [shard], [total], [matrix.to_bytes()], [docs], [np.concatenate(ends)]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, SHARD)], schema=SHARD)

        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            names = batch.column("doc_id").to_pylist()
            for run in runs(texts, min(shard_tokens, 1 << 20)):
                found, sizes = encode(texts[run])
                stops = np.cumsum(sizes)
                ids.append(np.insert(found, stops, SEPARATOR))
                ends.append(total + stops + np.arange(1, len(stops) + 1))
                docs += names[run]
                total += len(ids[-1])
                if total >= shard_tokens:
                    yield close()
                    ids, docs, ends, total, shard = [], [], [], 0, shard + 1
        if docs:
            yield close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(shards, SHARD_DDL).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per shard, with ``first``: the number of ids in all shards before it.

    Sums are taken per writing task first, so no task orders all shards.
    """
    shards = spark.read.schema(SHARD_DDL).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("base_in_part", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(parts, "part") \
        .select("part", "shard", (F.col("base") + F.col("base_in_part")).alias("first"))
    return shards.join(firsts, ["part", "shard"])


def _per_shard(spark: SparkSession, path: str, rows, schema: str) -> DataFrame:
    """Apply ``rows(matrix, doc_ids, doc_ends)`` to each shard; add the number of ids before the shard to ``start``."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: c[i] for n, c in zip(batch.schema.names, batch.columns)}
                matrix = WaveletMatrix.from_bytes(row["n_tokens"].as_py(), row["planes"].as_py())
                columns = rows(matrix, row["doc_ids"].values, row["doc_ends"].values.to_numpy())
                place = [pa.array(np.full(len(columns[0]), row[n].as_py(), np.int32)) for n in ("part", "shard")]
                yield pa.RecordBatch.from_arrays([*place, *map(pa.array, columns)], names=["part", "shard", *names])

    found = spark.read.schema(SHARD_DDL).parquet(path).mapInArrow(run, f"part int, shard int, {schema}")
    firsts = read_token_files(spark, path).select("part", "shard", "first")
    start = (F.col("start") + F.col("first")).alias("start")
    return found.join(firsts, ["part", "shard"]).select(*[start if n == "start" else n for n in names])


def documents_of(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start, n_tokens (with the separator) and the checksum of its ids."""
    def rows(matrix, doc_ids, ends):
        ids, starts = matrix.numbers().astype("<u4"), np.concatenate([[0], ends[:-1]])
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        return doc_ids, starts, ends - starts, np.array(sums, np.int64)

    return _per_shard(spark, path, rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of a token: its document, its place there and ``start``, its place in the corpus."""
    def rows(matrix, doc_ids, ends):
        at = matrix.places(token)
        doc = np.searchsorted(ends, at, side="right")
        return doc_ids.take(pa.array(doc)), at - np.concatenate([[0], ends])[doc], at

    return _per_shard(spark, path, rows, "doc_id bigint, offset bigint, start bigint")


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of some tokens occurs in the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, planes in zip(batch.column("n_tokens").to_pylist(), batch.column("planes")):
                matrix = WaveletMatrix.from_bytes(n, planes.as_py())
                yield pa.RecordBatch.from_pydict({"token": tokens, "n": [matrix.count(t) for t in tokens]})

    shards = spark.read.schema(SHARD_DDL).parquet(path).select("n_tokens", "planes")
    return shards.mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Store the corpus as token files and read from them where each document starts, its length and checksum."""
    path = f"{fresh_dir(spark, 'token-files')}/shards"
    write_token_files(read_table(spark, root, "documents"), path)
    return documents_of(spark, path)
