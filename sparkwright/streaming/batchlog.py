"""A log of per-batch results written from ``foreachBatch``: each batch counts once, and old batches are merged.

The result of batch ``n`` is written to ``<log>/epoch=<e>/batch_id=<n>/attempt=<id>``.
A batch that has a completed attempt is skipped when it is replayed after a
restart; an attempt cut short has no ``_SUCCESS`` marker and is not read.  The
query's checkpoint fixes which rows belong to a batch.

An epoch is a fixed number of batches.  Before its first batch is written, the
results of all earlier ones are merged into ``<log>/epoch=<e>/before``.  Totals
are read from the last epoch with such a result, so reading them costs the same
however many batches there were.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchLog:
    """What a stream keeps: ``per_batch`` turns a batch into rows of ``schema``, and ``merge`` adds up such rows."""

    schema: str
    per_batch: Transform
    merge: Transform
    epoch: int = 100

    def write(self, batch: DataFrame, batch_id: int, log: str) -> None:
        """Add a batch to the log unless it is there already."""
        spark, folder = batch.sparkSession, f"{log}/epoch={batch_id // self.epoch}"
        if batch_id >= self.epoch and not _completed(spark, f"{folder}/before"):
            self.merge(self.read(spark, log)).write.parquet(f"{folder}/before/attempt={uuid.uuid4().hex}")
        target = f"{folder}/batch_id={batch_id}"
        if not _completed(spark, target):
            self.per_batch(batch).write.parquet(f"{target}/attempt={uuid.uuid4().hex}")

    def paths(self, spark: SparkSession, log: str) -> list[str]:
        """Folders that together hold every batch once: earlier batches merged, and those of the last epoch."""
        for epoch in sorted(_numbered(spark, log, "epoch"), reverse=True):
            before = _completed(spark, f"{log}/epoch={epoch}/before")
            if before or epoch == 0:
                return [p for p in (before, *batches(spark, f"{log}/epoch={epoch}").values()) if p]
        return []

    def read(self, spark: SparkSession, log: str) -> DataFrame:
        """Rows whose merged totals are those of all batches so far."""
        paths = self.paths(spark, log)
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def start(self, stream: DataFrame, log: str, checkpoint: str, trigger: dict | None = None):
        """Start the stream; with the ``log`` and ``checkpoint`` of a stopped query it goes on where that one stopped.

        ``trigger`` defaults to a micro-batch every second.
        """
        return stream.writeStream.foreachBatch(lambda batch, n: self.write(batch, n, log)) \
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start()


def _children(spark: SparkSession, folder: str) -> Iterator[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else iter(())


def _numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    return sorted(int(c.split("=")[1]) for c in _children(spark, folder) if c.startswith(f"{name}="))


def _completed(spark: SparkSession, folder: str) -> str | None:
    """The first completed attempt in a folder."""
    attempts = (f"{folder}/{a}" for a in sorted(_children(spark, folder)) if a.startswith("attempt="))
    return next((a for a in attempts if "_SUCCESS" in _children(spark, a)), None)


def batches(spark: SparkSession, epoch: str) -> dict[int, str]:
    """Batch id and folder of every completed batch of an epoch."""
    found = {n: _completed(spark, f"{epoch}/batch_id={n}") for n in _numbered(spark, epoch, "batch_id")}
    return {n: path for n, path in found.items() if path}


def all_batches(spark: SparkSession, log: str) -> dict[int, str]:
    """Batch id and folder of every completed batch since the start."""
    return {n: p for e in _numbered(spark, log, "epoch") for n, p in batches(spark, f"{log}/epoch={e}").items()}
