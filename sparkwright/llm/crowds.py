"""Pairs of texts within two edits of each other, found among very many texts that are nearly alike.

A group is split again and again: each text is compared with one of its group,
and goes on with those that leave that one at the same place with the same
character.  Whatever two texts are parted by, one of them has then noted where
their common start ends, and how the other goes on there.  The same is done
from the back.  So each text can be written with one edit at a noted place from
either side, and two texts are within two edits when such writings are equal.
Their number grows with the depth of the splits, not with the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm import textbytes
from sparkwright.llm.staging import staged

#: Groups of at most this many texts are compared pair by pair.
FEW = 8


def common_start(a: str, b: str) -> int:
    """Number of characters that two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _edits(length: int, places: list[tuple[int, str]]) -> list[tuple[int, int, str, bool, int]]:
    """No edit, and each single one at the noted places: start, end, what is put there, whether it costs an edit, open place.

    An open place stands for any character: two texts that differ only there are one edit apart.
    """
    found = [(0, 0, "", False, -1)]
    for at, ahead in places:
        if ahead:
            found.append((at, at, ahead[0], True, -1))
        if at < length:
            found += [(at, at + 1, "", True, -1), (at, at + 1, "", False, at)]
            if ahead:
                found.append((at, at + 1, ahead[0], True, -1))
    return found


def writings(text: str, front: list[tuple[int, str]], back: list[tuple[int, str]]) -> Iterator[tuple[str, bool, bool]]:
    """The text with up to one edit from either side, and whether the edit in front and the one at the back cost something.

    Places at the back, and what follows them, are read from the end.  Two texts
    are within two edits if they have a writing in common for which not both
    paid in front, and not both at the back; and only then.
    """
    size = len(text)
    for start, end, put, paid, open_front in _edits(size, front):
        for last, first, new, paid_back, open_back in _edits(size, back):
            low, high = size - first, size - last
            if end <= low:
                yield f"{open_front} {open_back} {text[:start]}{put}{text[end:low]}{new}{text[high:]}", paid, paid_back
    for at, ahead in front:
        for start, end, put in ((at, at + 2, ""), (max(at - 1, 0), at + 1, ""), (at, at, ahead)):
            yield f"-1 -1 {text[:start]}{put}{text[end:]}", True, True


def _split(groups: DataFrame) -> DataFrame:
    """Split every group larger than ``FEW`` by one of its texts, which leaves it; smaller groups stay as they are.

    Adds to each row of a split group the place ``at`` where its text leaves the
    other, and the next two characters ``ahead`` there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, other = row["content"], row.pop("other")
                if other is not None:
                    if text == other:
                        continue
                    at = common_start(text, other)
                    row.update(at=at, ahead=other[at:at + 2], node=textbytes.text_key(f"{row['node']} {at} {text[at:at + 1]}"))
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("crowd", pa.int64()), ("line", pa.int64()), ("back", pa.bool_()), ("node", pa.int64()), ("content", pa.string()),
                        ("at", pa.int32()), ("ahead", pa.string())])
    everyone = Window.partitionBy("node")
    other = F.first("content").over(everyone.orderBy(F.xxhash64("line", "node"), "line"))
    return groups.select("crowd", "line", "back", "node", "content", F.count("*").over(everyone).alias("n"), other.alias("other")) \
        .where("n > 1").withColumn("other", F.when(F.col("n") > FEW, F.col("other"))).drop("n") \
        .mapInArrow(run, "crowd bigint, line bigint, back boolean, node bigint, content string, at int, ahead string")


def close_in_crowds(members: DataFrame) -> DataFrame:
    """Pairs (a, b) for texts within two edits in the same crowd: with each text's earliest such text, and perhaps with others.

    ``members`` has the columns ``crowd``, ``line`` (a key of the text),
    ``first`` (the order of the texts) and ``content``.
    """
    split = staged(members.select("crowd", "line", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"), "content").select(
        "crowd", "line", "back", F.xxhash64("crowd", "back").alias("node"),
        F.when(F.col("back"), F.reverse("content")).otherwise(F.col("content")).alias("content")), "crowds")
    few, noted = [], []
    while not split.isEmpty():
        split = staged(_split(split), "crowds")
        few.append(split.where("at is null").select("node", "line"))
        split = split.where("at is not null")
        noted.append(split.select("crowd", "line", "back", "at", "ahead"))
    if not few:
        return members.selectExpr("line as a", "line as b").limit(0)
    small, places = few[0], noted[0]
    for more, others in zip(few[1:], noted[1:]):
        small, places = small.union(more), places.union(others)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (text, places) in enumerate(zip(batch.column("content").to_pylist(), batch.column("places").to_pylist())):
                sides = [[(p["at"], p["ahead"]) for p in places or () if p["back"] == back] for back in (False, True)]
                keys, paid, paid_back = zip(*((textbytes.text_key(w), f, b) for w, f, b in writings(text, *sides)))
                same = pa.array([k] * len(keys), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("crowd").take(same), pa.array(keys, pa.int64()), pa.array(paid), pa.array(paid_back), batch.column("text").take(same)],
                    names=["crowd", "writing", "paid", "paid_back", "text"])

    places = places.groupBy("crowd", "line").agg(F.collect_list(F.struct("back", "at", "ahead")).alias("places"))
    text = F.struct("first", "line").alias("text")
    written = members.join(places, ["crowd", "line"], "left").select("crowd", "content", "places", text)
    kind = written.schema["text"].dataType.simpleString()
    written = written.mapInArrow(write, f"crowd bigint, writing bigint, paid boolean, paid_back boolean, text {kind}")
    equal = Window.partitionBy("crowd", "writing")
    free, free_back = ~F.col("paid"), ~F.col("paid_back")
    earliest = F.when(free & free_back, F.min("text").over(equal)) \
        .when(free, F.min(F.when(free_back, F.col("text"))).over(equal)) \
        .when(free_back, F.min(F.when(free, F.col("text"))).over(equal)) \
        .otherwise(F.min(F.when(free & free_back, F.col("text"))).over(equal))
    found = written.select(F.col("text.line").alias("b"), earliest.alias("earliest")).groupBy("b").agg(F.min("earliest").alias("earliest"))
    near = small.toDF("node", "a").join(small.toDF("node", "b"), "node").where("a < b").select("a", "b")
    return near.union(found.selectExpr("earliest.line", "b").where("line is not null"))
