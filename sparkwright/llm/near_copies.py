"""Groups of near-copies by an LSH forest over min-hash signatures.

Every distinct set of word shingles gets a signature of several trees, each a
sequence of min-hashes.  Each tree is one sorted order of all signatures;
documents that stand close together there and share a long enough common prefix
are candidates.  Candidates are confirmed on their full shingle sets, and
confirmed links are joined into components.

Where more documents share a prefix than stand close together, and they are not
yet one group, all of them outside the largest group are compared with all
others.  So every two documents with a common prefix in any tree are either
compared or already in one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm import arrow, textbytes
from sparkwright.llm.components import components
from sparkwright.llm.staging import staged
from sparkwright.session import read_table

TREES, DEPTH = 16, 8
LABEL_BYTES = 2 * DEPTH
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20
SALTS = 16
_MULTIPLIERS = textbytes.mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def lower_ascii(text: bytes) -> bytes:
    """Lower-case A to Z only."""
    return text.lower()


def signature(shingles: np.ndarray) -> bytes:
    """Min-hashes of a shingle set, 16 bits each, tree after tree."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at:at + 4096] * _MULTIPLIERS[:, None]).min(axis=1))
    return (textbytes.mix(least) >> np.uint64(48)).astype(">u2").tobytes()


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set and its signature; both null for an empty set."""
    def compute(texts: list[bytes]) -> list:
        sets = [textbytes.shingles(lower_ascii(t), words) for t in texts]
        return [[len(s) for s in sets],
                [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                [signature(s) if len(s) else None for s in sets]]

    return arrow.with_columns(docs.select("doc_id", "text"), compute,
                              "n_shingles bigint, digest binary, signature binary").drop("text")


def neighbours(representatives: DataFrame, min_depth: int, reach: int) -> DataFrame:
    """Candidate pairs (a < b) with the number of trees that bring them together and their deepest common prefix.

    Rows are range-partitioned by tree and label; each task slides over its
    sorted rows and compares each with the ``reach`` rows before it.  The first
    and last rows of all tasks are compared in a second, small step.
    """
    labels = F.array(*[F.substring("signature", 1 + t * LABEL_BYTES, LABEL_BYTES) for t in range(TREES)])
    rows = representatives.select("doc_id", F.posexplode(labels).alias("tree", "label"))
    parts = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = staged(rows, "forest").repartitionByRange(parts, "tree", "label", "doc_id") \
        .sortWithinPartitions("tree", "label", "doc_id").select("tree", "label", "doc_id")
    width = 2 * min_depth

    def common(x: bytes, y: bytes) -> int:
        return next((i // 2 for i in range(0, LABEL_BYTES, 2) if x[i:i + 2] != y[i:i + 2]), DEPTH)

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of close rows; also this task's first and last rows, with a null ``b``."""
        recent: list[tuple] = []
        first: list[tuple] = []
        for batch in batches:
            pairs: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(first) < reach:
                    first.append(row)
                tree, label, doc = row
                for t, other, seen in recent:
                    if t == tree and other[:width] == label[:width]:
                        pairs.append((min(doc, seen), max(doc, seen), common(label, other), None, None))
                recent = [*recent[-reach + 1:], row] if reach > 1 else [row]
            yield output(pairs)
        yield output([(doc, None, None, tree, label) for tree, label, doc in dict.fromkeys([*first, *recent])])

    def output(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        columns = list(zip(*found)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["a", "b", "depth", "tree", "label"])

    slid = staged(ordered.mapInArrow(slide, "a bigint, b bigint, depth int, tree int, label binary"), "slid")
    order = Window.partitionBy("tree", F.substring("label", 1, width)).orderBy("label", "a")
    ends = slid.where("b is null")
    stitched = [ends.select("a", F.lead("a", k).over(order).alias("b")) for k in range(1, reach + 1)]
    pairs = slid.where("b is not null").select("a", "b", "depth")
    for s in stitched:
        pairs = pairs.union(s.where("b is not null and a != b")
                            .select(F.least("a", "b"), F.greatest("a", "b"), F.lit(min_depth)))
    return pairs.where("a != b").groupBy("a", "b").agg(F.count("*").alias("trees"), F.max("depth").alias("depth"))


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent`` of their union."""
    both = pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(arrow.utf8(batch.column("text_a")), arrow.utf8(batch.column("text_b"))):
                one, two = textbytes.shingles(lower_ascii(x), words), textbytes.shingles(lower_ascii(y), words)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                alike.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share.

    Shingles are numbered by the first set that holds them, so those of one
    slice stand in few sets unless they are common, and the products stay small.
    """
    shared = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, first, column, count = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    several = count[column] > 1
    owner, column = owner[several], rank[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    width = 1024
    cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + width, width)) if len(column) else [0]
    for start, end in zip(cuts[:-1], cuts[1:]):
        rows, at = np.unique(owner[start:end], return_inverse=True)
        held = np.zeros((len(rows), width), np.float32)
        held[at, column[start:end] % width] = 1
        shared[np.ix_(rows, rows)] += held @ held.T
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same rows as all true cells of a symmetric matrix, fewer than it has rows."""
    links: list[tuple[int, int]] = []
    unseen = np.ones(len(alike), bool)
    for root in range(len(alike)):
        front = [root] if unseen[root] else []
        unseen[root] = False
        while front:
            at = front.pop()
            reached = np.flatnonzero(alike[at] & unseen).tolist()
            unseen[reached] = False
            links += [(at, r) for r in reached]
            front += reached
    return links


def crowd_links(sets: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int, min_depth: int,
                reach: int) -> DataFrame:
    """Confirmed links (a, b) among documents that share a prefix with more others than ``neighbours`` compares.

    ``sets`` has doc_id, n_shingles and signature, ``groups`` the groups known so
    far.  The documents of a prefix are dealt into blocks, those of its largest
    group apart from the others; every two blocks meet in one task, except two of the largest group.
    """
    prefixes = F.array(*[F.substring("signature", 1 + t * LABEL_BYTES, 2 * min_depth) for t in range(TREES)])
    rows = staged(sets.join(groups.toDF("doc_id", "component"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"),
        F.posexplode(prefixes).alias("tree", "prefix")), "prefixes")

    def blocks(n_rows, n_shingles):
        return F.ceil(F.greatest(n_rows / BLOCK_ROWS, n_shingles / BLOCK_SHINGLES)).cast("int")

    crowds = rows.groupBy("tree", "prefix", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")) \
        .groupBy("tree", "prefix").agg(F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")) \
        .where((F.col("n") > reach + 1) & (F.col("n") > F.col("main.n"))) \
        .select("tree", "prefix", F.col("main.component").alias("main"), blocks(F.col("main.n"), F.col("main.size")).alias("main_blocks"),
                blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("other_blocks"))
    # A prefix may hold a large share of all rows, so its rows are joined in several parts.
    crowds = staged(crowds, "crowds").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    members = rows.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(crowds, ["tree", "prefix", "salt"])
    dealt = F.xxhash64("doc_id")
    in_main = F.col("component") == F.col("main")
    block = F.when(in_main, F.col("other_blocks") + F.pmod(dealt, "main_blocks")).otherwise(F.pmod(dealt, "other_blocks"))
    last = F.col("other_blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks"))
    met = members.select("doc_id", "tree", "prefix", block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other")) \
        .where("block != other") \
        .select("doc_id", "tree", "prefix", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        found = [textbytes.shingles(lower_ascii(t), words) for t in arrow.utf8(table.column("text"))]
        shared, n = overlaps(found), np.array([len(s) for s in found])
        links = spanning_links(100 * shared.astype(np.int64) >= percent * (n[:, None] + n - shared.astype(np.int64)))
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return met.join(texts.hint("merge"), "doc_id").groupBy("tree", "prefix", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 75, min_depth: int = 3,
                     reach: int = 4) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets overlap: doc_id, n_shingles, component_id, kept.

    Documents with equal shingle sets are one from the start, so thousands of
    copies cost no more than one.  Each document is first confirmed against its
    most promising candidate; of the other candidates, and of the documents in
    crowded regions, only those that would still join two groups are looked at.  Null or empty texts are linked
    with nothing.  ``component_id`` is the smallest doc_id of the group, and
    that document is the one ``kept``.  Rows with a null doc_id are all kept, since nothing tells them apart.
    """
    signed = staged(signatures(docs, words), "signatures")
    sets = signed.where("digest is not null").groupBy("digest") \
        .agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"))
    pairs = staged(neighbours(sets.where("doc_id is not null").select("doc_id", "signature"), min_depth, reach), "candidates")
    listed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # Sorted and merged at every size: the candidates grow with the corpus and can't be counted on to fit a broadcast.
    texts = staged(docs.select("doc_id", "text").join(listed.hint("merge"), "doc_id", "left_semi"), "candidate-texts")

    sides = pairs.select("a", "b", "trees", "depth").union(pairs.select("b", "a", "trees", "depth"))
    best = sides.groupBy("a").agg(F.max_by("b", F.struct("trees", "depth", -F.col("b"))).alias("b")) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = staged(confirmed(best, texts, words, percent), "confirmed")
    groups = components(links)
    names = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
    open_pairs = pairs.join(best, ["a", "b"], "left_anti").join(names[0], "a", "left").join(names[1], "b", "left") \
        .where("not coalesce(group_a, a) <=> coalesce(group_b, b)")
    more = staged(confirmed(open_pairs, texts, words, percent), "confirmed")
    groups = components(links.union(more))
    crowded = crowd_links(sets.where("doc_id is not null"), groups, texts, words, percent, min_depth, reach)
    groups = components(groups.toDF("a", "b").union(staged(crowded, "confirmed")))

    named = sets.select("digest", F.col("doc_id").alias("node")).join(groups, "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy groups of the whole corpus."""
    return near_copy_groups(read_table(spark, root, "documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-copy group, with all its columns: the one with the smallest doc_id.

    Rows with a null doc_id all stay.
    """
    kept = near_copy_groups(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
