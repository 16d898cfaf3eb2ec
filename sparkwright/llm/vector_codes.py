"""Compress vectors to a short code: one byte for each part, naming the nearest entry of the part's codebook.

Codebooks are learned by k-means on integers.  Between rounds every part keeps
its few closest entries with lower bounds on their distance, and one bound for
all entries outside that list.  Entries move little from round to round, so
most parts need a single distance; only where the bounds leave doubt are exact
integer distances compared.  The list gets shorter as fewer entries are needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.staging import staged
from sparkwright.session import read_table

#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Share of parts whose nearest entry must be found in the list; the others are compared with every entry.
SETTLED = 0.99


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every entry.

    Whole numbers throughout, exact below 2**53.
    """
    x, entries = x.astype(float), entries.astype(float)
    return ((x * x).sum(1)[:, None] - 2 * x @ entries.T + (entries * entries).sum(1)).astype(np.int64)


def below(distance: np.ndarray) -> np.ndarray:
    """Bounds in 16 bits that are not above the distances."""
    return np.clip(np.floor(distance), 0, 65535).astype(np.uint16)


def ranked(keys: np.ndarray, k: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``b`` least entries and the distances of the ``b + 1`` least, from squared distances times ``k`` plus entry."""
    if keys.shape[1] > b + 1:
        keys = np.partition(keys, b, axis=1)[:, :b + 1]
    keys = np.sort(keys, axis=1)
    return (keys[:, :b] % k).astype(np.uint8), np.sqrt(keys // k)


class Near:
    """The closest entries of one part of many vectors, nearest first, with lower bounds for all but the first.

    The last bound holds for every entry that is not listed.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.ids, self.bounds = ids, bounds

    @classmethod
    def search(cls, x: np.ndarray, entries: np.ndarray, b: int) -> Near:
        """Compare with every entry; of equally near ones the lower number wins."""
        k = len(entries)
        ids, distances = ranked(squared(x, entries) * k + np.arange(k), k, b)
        bounds = np.full((len(x), b), 65535, np.uint16)
        bounds[:, :distances.shape[1] - 1] = below(distances[:, 1:])
        return cls(ids, bounds)

    def follow(self, x: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Find the nearest entries again after each entry ``moved`` by some distance.

        Returns how many listed entries each part needed; one more than the list holds if that was not enough.
        """
        k, b = len(entries), self.ids.shape[1]
        drift = np.concatenate([moved[self.ids[:, 1:]], np.full((len(x), 1), moved.max())], axis=1)
        self.bounds = below(self.bounds - drift - 1e-6)
        # from each place of the list on, no entry is closer than this
        rest = np.minimum.accumulate(self.bounds[:, ::-1], axis=1)[:, ::-1]
        own = ((x - entries[self.ids[:, 0]]) ** 2).sum(1)
        certain = own[:, None] < rest.astype(np.int64) ** 2
        needed = np.where(certain.any(1), certain.argmax(1) + 1, b + 1)

        listed = np.flatnonzero((needed > 1) & (needed <= b))
        if len(listed):
            ids = self.ids[listed]
            exact = ((x[listed, None] - entries[ids]) ** 2).sum(2)
            order, distances = ranked(exact * k + ids, k, b)
            self.ids[listed] = order
            self.bounds[listed, :-1] = below(distances[:, 1:])
        lost = np.flatnonzero(needed > b)
        if len(lost):
            fresh = Near.search(x[lost], entries, b)
            self.ids[lost], self.bounds[lost] = fresh.ids, fresh.bounds
        return needed

    def shorten(self, b: int) -> None:
        """Keep the first ``b`` entries; the last bound then covers those left out."""
        if b < self.ids.shape[1]:
            self.bounds = np.concatenate([self.bounds[:, :b - 1], self.bounds[:, b - 1:].min(1, keepdims=True)], axis=1)
            self.ids = self.ids[:, :b]


def usable(vectors: DataFrame, column: str, width: int | None = None) -> DataFrame:
    """Rows whose vector has only finite components, and ``width`` of them if given."""
    kept = vectors.where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))))
    return kept if width is None else kept.where(F.size(column) == width)


def assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, last: bool) -> DataFrame:
    """Find the nearest entry of every part.

    ``books`` holds the entries as part, entry, component.  Without ``moved``
    (how far each entry went since the rows were assigned before) every entry
    is compared.  ``last`` returns codes and errors instead of lists and bounds.
    """
    parts, k, width = books.shape
    kept = rows.select("vec_id", "label", "vector").schema
    schema = "code string, error bigint" if last else "b int, ids binary, bounds binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # lists that were shortened together stand together
            lengths = np.zeros(len(batch)) if moved is None else batch.column("b").to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(lengths)) + 1, len(batch)]
            for start, stop in zip(cuts, cuts[1:]):
                if stop > start:
                    yield one(batch.slice(start, stop - start))

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = len(batch)
        x = batch.column("vector").flatten().to_numpy().reshape(n, parts, width).astype(np.int64)
        if moved is None:
            b = max(1, k // 8)
            near = [Near.search(x[:, p], books[p], b) for p in range(parts)]
        else:
            b = batch.column("b")[0].as_py()
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint8).reshape(n, parts, b)
            bounds = np.frombuffer(b"".join(batch.column("bounds").to_pylist()), np.uint16).reshape(n, parts, b)
            near = [Near(ids[:, p].copy(), bounds[:, p]) for p in range(parts)]
            needed = np.concatenate([near[p].follow(x[:, p], books[p], moved[p]) for p in range(parts)])
            b = min(b, int(np.quantile(needed, SETTLED)))
            for part in near:
                part.shorten(b)
        ids = np.stack([part.ids for part in near], axis=1)
        if last:
            nearest = books[np.arange(parts), ids[:, :, 0]]
            added = [pa.array([row.tobytes().hex() for row in ids[:, :, 0]]), pa.array(((x - nearest) ** 2).sum((1, 2)))]
        else:
            bounds = np.stack([part.bounds for part in near], axis=1)
            added = [pa.array(np.full(n, b, np.int32)), *(pa.array([row.tobytes() for row in v]) for v in (ids, bounds))]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept.names), *added], names=[*kept.names, *names])

    names = [f.split()[0] for f in schema.split(", ")]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.fields)
    return rows.mapInArrow(run, f"{ddl}, {schema}")


def means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Move every entry to the mean of its parts, rounded down; entries without parts stay.

    Each task adds up its own parts, so Spark merges one row per component, entry and task.
    """
    parts, k, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * k, width), np.int64), np.zeros(parts * k, np.int64)
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(-1, width).astype(np.int64)
            ids = np.array([row[::len(row) // parts] for row in batch.column("ids").to_pylist()])
            entry = np.frombuffer(ids.tobytes(), np.uint8).reshape(-1, parts) if len(ids) else np.zeros((0, parts), np.uint8)
            entry = (entry + k * np.arange(parts)).ravel()
            np.add.at(sums, entry, x)
            counts += np.bincount(entry, minlength=parts * k)
        at = np.repeat(np.flatnonzero(counts), width)
        place = np.tile(np.arange(width), len(at) // width)
        yield pa.RecordBatch.from_pydict({"entry": at, "place": place, "total": sums[at, place], "n": counts[at]})

    totals = rows.select("vector", "ids").mapInArrow(run, "entry bigint, place bigint, total bigint, n bigint") \
        .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = books.copy().reshape(parts * k, width)
    for r in totals.collect():
        moved[r.entry, r.place] = r.total // r.n
    return moved.reshape(books.shape)


def encode(vectors: DataFrame, column: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of vectors: vec_id, code, error, label_error and codebooks_sha256.

    ``vectors`` has the columns vec_id, label and ``column``.  Rows whose vector
    is null, or holds a null or a component that is not finite, are left out, and
    so are those whose length differs from that of the lowest vec_id with a
    length that ``parts`` divides.  Components should stay below 2**15 in size,
    so that all distances are exact.  The codebooks (``entries`` of at most 256)
    start from the lowest vec_ids, equal ones in order of their vectors; a null
    vec_id comes last.  ``code`` has two hexadecimal digits per part, ``error``
    is the squared distance to the decoded vector in steps of 1/256, and
    ``label_error`` its sum over all rows with the same label.
    """
    spark = vectors.sparkSession
    source = vectors.select("vec_id", "label", F.col(column).alias("vector"))
    order = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    fitting = usable(source, "vector").where((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    head = fitting.orderBy(*order).limit(1).collect()
    if not head:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    width = len(head[0].vector)
    rows = usable(source, "vector", width)
    first = np.array([r.vector for r in rows.orderBy(*order).limit(entries).collect()], float)
    books = np.floor(first * SCALE).astype(np.int64).reshape(len(first), parts, width // parts).swapaxes(0, 1)

    scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows, moved = rows.select("vec_id", "label", scaled.alias("vector")), None
    for _ in range(rounds):
        rows = staged(assign(rows, books, moved, last=False), "vector-codes")
        before, books = books, means(rows, books)
        moved = np.sqrt(((books - before) ** 2).sum(2))
    coded = staged(assign(rows, books, moved, last=True).drop("vector"), "vector-codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of 16 bytes for the whole table of embeddings."""
    return encode(read_table(spark, root, "embeddings"))
