"""Remove near-repeated lines from a corpus: an edit-distance join over line segments.

Of ``limit + 1`` segments of a line, ``limit`` edits leave one unchanged and
nearly in place.  So lines are grouped by the hashes of their segments.  The
lines of a small group are all compared with each other; larger groups are
split first.  A banded bit-parallel edit distance checks the pairs found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm import crowds, textbytes
from sparkwright.llm.staging import staged
from sparkwright.session import read_table

MIN_CHARS, LIMIT = 20, 2
#: Lines whose lengths fall in the same span of this many characters are cut at the same places.
SPAN = 16
#: Documents looked at together, and the most wanted lines that are sent to every task.
ROWS, MOST = 500, 4_000_000


def within(a: str, b: str, limit: int) -> bool:
    """Whether two texts are at most ``limit`` single-character edits apart.

    Common ends are cut off first.  The rest runs through a diagonal band of
    ``2 * limit + 1`` cells, whose vertical differences are held as bits of two
    integers and move one row down with every column.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > limit:
        return False
    x, y = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in (a, b))
    differ = np.flatnonzero(x != y[:len(x)])
    front = int(differ[0]) if len(differ) else len(x)
    x, y = x[front:], y[front:]
    differ = np.flatnonzero(x[::-1] != y[::-1][:len(x)])
    back = int(differ[0]) if len(differ) else len(x)
    x, y = x[:len(x) - back].tolist(), y[:len(y) - back].tolist()
    m, n = len(x), len(y)
    if m <= limit and n <= limit or not m:
        return max(m, n) <= limit

    width = 2 * limit + 1
    mask, lowest = (1 << width) - 1, 1 << (width - 1)
    # Bit r of column j stands for row j - limit + r + 1 of the table; rows above the first count as matching upward steps.
    plus, minus, score = mask ^ ((1 << limit) - 1), 0, min(limit, m)
    for j, symbol in enumerate(y):
        top = j - limit
        same = 0
        for r in range(max(0, -top), min(width, m - top)):
            if x[top + r] == symbol:
                same |= 1 << r
        diagonal = ((((same & plus) + plus) ^ plus) | same | minus) & mask
        right_up = (minus | ~(diagonal | plus)) & mask
        right_down = diagonal & plus
        bottom = top + width - 1
        if bottom < m:
            score += not diagonal & lowest
        else:
            last = 1 << (m - 1 - top)
            score += bool(right_up & last) - bool(right_down & last)
        # From here the distance can only fall while moving along the last row.
        if score - min(n - 1 - j, n - m + limit) > limit:
            return False
        shifted = diagonal >> 1
        plus = (right_down | ~(shifted | right_up)) & mask
        minus = shifted & right_up
    return score <= limit


def _long_lines(text: str | None, least: int) -> list[tuple[int, str]]:
    return [(k, line) for k, line in enumerate((text or "").split("\n")) if len(line) >= least]


def segment_hashes(lines: list[str], least: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of segments (line number, hash), such that lines at most ``limit`` edits apart have one in common.

    Lines are cut for the shortest length of their span of lengths, and also for
    that of the span below if it is within reach.  Segments in the first half
    are placed from the start, others from the end.  Up to ``i`` edits before
    the ``i``-th can move it, so it is read at ``i + 1`` places.
    """
    sizes = np.array([len(t) for t in lines], np.int64)
    symbols = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    prefix, base = textbytes.prefix_hashes(symbols), np.cumsum(sizes) - sizes
    owner, found, reach = [], [], max(SPAN, limit)
    for below in (False, True):
        span = (sizes - limit * below) // reach
        every = np.flatnonzero((span < sizes // reach) & (span >= least // reach)) if below else np.arange(len(sizes))
        span, size, start = span[every], sizes[every], base[every]
        shortest = np.maximum(span * reach, least)
        part = shortest // (limit + 1)
        for i in range(limit + 1):
            moves = min(i, limit - i)
            width = np.maximum((shortest - limit * part if i == limit // 2 else part) - moves, 0)
            for move in range(moves + 1):
                at = np.minimum(i * part + move, size - width) if i <= limit // 2 else size - (limit - i) * part - move - width
                at = start + np.maximum(at, 0)
                tag = (span * (limit + 1) + i).astype(np.uint64)
                owner.append(every)
                found.append(textbytes.mix(textbytes.span_hashes(prefix, at, at + width) ^ tag))
    return np.concatenate(owner), np.concatenate(found)


def _line_table(docs: DataFrame, least: int, limit: int) -> DataFrame:
    """Every long enough line: its document's id and hash, its number there, its key and, at least once for each text, its segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                rows, new, texts = [], [], []
                for doc, digest, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "digest", "text"))):
                    for number, line in _long_lines(text, least):
                        key = textbytes.text_key(line)
                        if key not in seen:
                            seen.add(key)
                            new.append(len(rows))
                            texts.append(line)
                        rows.append((doc, digest, number, key))
                if not rows:
                    continue
                owner, found = segment_hashes(texts, least, limit) if texts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
                ends = np.zeros(len(rows) + 1, np.int32)
                ends[np.array(new, np.int64) + 1] = np.bincount(owner, minlength=len(new))
                segments = pa.array(found[np.argsort(owner, kind="stable")].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64()))),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), segments)],
                    names=["doc_id", "digest", "line_no", "line", "segments"])

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text") \
        .mapInArrow(run, "doc_id bigint, digest bigint, line_no int, line bigint, segments array<bigint>")


def _contents(docs: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """The text (content) and first place (first) of each wanted line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)):
                rows = [(doc, digest, number, textbytes.text_key(line), line)
                        for doc, digest, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "digest", "text")))
                        for number, line in _long_lines(text, least)]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                     names=["doc_id", "digest", "line_no", "line", "content"])

    lines = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text") \
        .mapInArrow(run, "doc_id bigint, digest bigint, line_no int, line bigint, content string")
    return lines.join(F.broadcast(wanted) if wanted.count() <= MOST else wanted, "line", "left_semi") \
        .groupBy("line").agg(F.min(F.struct("doc_id", "digest", "line_no")).alias("first"), F.min("content").alias("content"))


def close_lines(lines: DataFrame, docs: DataFrame, least: int = MIN_CHARS, limit: int = LIMIT) -> DataFrame:
    """Each line that has an earlier one at most ``limit`` edits away, with the first place of such lines: line, close.

    ``lines`` is the line table of ``docs``.  Groups with the same lines count
    once.  Large groups are split if ``limit`` is 2 or less; with more edits,
    all their lines are compared.
    """
    same = Window.partitionBy("segment")
    shared = lines.select("line", F.explode("segments").alias("segment")).repartition("segment").distinct() \
        .select("line", F.count("*").over(same).alias("n"), F.bit_xor("line").over(same).alias("crowd"))
    shared = staged(shared.where("n > 1").distinct(), "shared-segments")
    texts = staged(_contents(docs, staged(shared.select("line").distinct(), "wanted-lines"), least), "line-texts")

    large = (F.col("n") > crowds.FEW) & F.lit(limit <= 2)
    few = shared.where(~large).select("crowd", "line")
    pairs = few.toDF("crowd", "a").join(few.toDF("crowd", "b"), "crowd").where("a < b").select("a", "b") \
        .union(crowds.close_in_crowds(shared.where(large).join(texts, "line").select("crowd", "line", "first", "content")))
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [within(x, y, limit) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["line", "close"]).filter(pa.array(close, pa.bool_()))

    later = F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b"))
    kind = texts.schema["first"].dataType.simpleString()
    return pairs.join(texts.toDF("a", "first_a", "x"), "a").join(texts.toDF("b", "first_b", "y"), "b") \
        .select(later.alias("line"), F.least("first_a", "first_b").alias("close"), "x", "y") \
        .mapInArrow(check, f"line bigint, close {kind}").groupBy("line").agg(F.min("close").alias("close"))


def repeated_lines(docs: DataFrame, least: int = MIN_CHARS, limit: int = LIMIT) -> DataFrame:
    """Lines (doc_id, digest, line_no) for which an equal or close line stands earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller line number in the same
    document.  Different texts that share a doc_id are told apart, and put in
    order, by the hash of the text.
    """
    lines = staged(_line_table(docs, least, limit), "lines")
    close = staged(close_lines(lines, docs, least, limit), "close-lines")
    places = lines.select("line", F.struct("doc_id", "digest", "line_no").alias("place"))
    first = places.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    known = first.join(close, "line", "left").where("n > 1 or close is not null").select("line", F.least("first", "close").alias("first"))
    return places.join(known, "line").where("place > first").select("place.*")


def without_lines(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers."""
    def cut(text: str | None, numbers: np.ndarray) -> str | None:
        taken = set() if numbers is None else set(numbers)
        return text and "\n".join(line for k, line in enumerate(text.split("\n")) if k not in taken)

    return pd.Series([cut(t, g) for t, g in zip(texts, gone)], dtype=object)


def _cut(docs: DataFrame, least: int, limit: int) -> DataFrame:
    """The documents without their repeated lines, and the numbers of those (_gone; null if there are none)."""
    gone = repeated_lines(docs, least, limit).groupBy("doc_id", "digest").agg(F.collect_set("line_no").alias("_gone")) \
        .withColumnRenamed("digest", "_digest")
    joined = docs.withColumn("_digest", F.xxhash64("text")).join(gone, ["doc_id", "_digest"], "left").select(*docs.columns, "_gone")
    changed, cut = F.col("_gone").isNotNull(), F.pandas_udf(without_lines, "string")
    return joined.withColumn("text", F.when(changed, cut(F.when(changed, F.col("text")), "_gone")).otherwise(F.col("text")))


def drop_repeated_lines(docs: DataFrame, least: int = MIN_CHARS, limit: int = LIMIT) -> DataFrame:
    """The documents without lines that repeat, or nearly repeat, an earlier line of the corpus.

    Lines of fewer than ``least`` characters always stay, and so does every
    document, even when nothing of it is left.  ``n_chars`` is brought up to date;
    all other columns, and null texts, stay as they are.  Documents may share a
    doc_id: each loses only lines of its own.  One without a doc_id loses none.
    """
    cleaned = _cut(docs, least, limit)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_gone").isNotNull(), length).otherwise(F.col("n_chars")))
    return cleaned.drop("_gone")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its repeated lines removed: doc_id, n_lines, n_removed, text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cleaned = _cut(docs.withColumn("n_lines", F.size(F.split("text", "\n"))), MIN_CHARS, LIMIT)
    removed = F.when(F.col("text").isNotNull(), F.coalesce(F.size("_gone"), F.lit(0)))
    return cleaned.select("doc_id", "n_lines", removed.alias("n_removed"), "text")
