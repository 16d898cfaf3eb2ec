"""Hold-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a key's CRC-32, as text, falls in one of ``folds`` equal parts; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int,
                    folds: int, held_out_fold: int) -> DataFrame:
    """At most ``max_docs`` labelled documents (doc_id, text, label) outside the held-out fold.

    The documents with the smallest key hashes are taken, so a retry picks the
    same ones.  A document labelled twice keeps its larger label; null labels
    are left out.  The chosen keys are few by that bound and are broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .where(~in_fold(F.col("doc_id"), folds, held_out_fold))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
