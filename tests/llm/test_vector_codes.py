"""Vector codes against plain k-means on integers, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from sparkwright.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, vector string"


def expected(rows, parts, entries, rounds):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    x = np.array([[math.floor(256 * float(np.float32(v))) for v in r[1]] for r in kept], np.int64).reshape(len(kept), parts, -1)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0], kept[i][1]))[:entries]
    books = x[first].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        distance = ((x[:, :, None] - books) ** 2).sum(3)
        nearest = distance.argmin(2)
        for p in range(parts) if step < rounds else ():
            for e in set(nearest[:, p]):
                members = x[nearest[:, p] == e, p]
                books[p, e] = [int(s) // len(members) for s in members.sum(0)]
    error = distance.min(2).sum(1).tolist()
    by_label = {lab: sum(e for e, r in zip(error, kept) if r[2] == lab) for lab in {r[2] for r in kept}}
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    return sorted((r[0], "".join(f"{i:02x}" for i in n), e, by_label[r[2]], digest) for r, n, e in zip(kept, nearest.tolist(), error))


@pytest.mark.parametrize("entries, rounds, spread", [(64, 2, 0.2), (64, 6, 0.02), (5, 3, 1.0), (200, 4, 300.0), (64, 0, 0.2)])
def test_codes_against_plain_k_means(spark, entries, rounds, spread):
    rng = np.random.default_rng(entries + rounds)
    vectors = (rng.normal(0, spread, (900, 8)) + rng.integers(0, 3, (900, 1)) * spread).tolist()
    vectors[200:500] = [vectors[3]] * 300
    vectors[500:503] = [None, [1.0, None] * 4, [math.nan, *[0.0] * 7]]
    vectors[503] = [math.inf] * 8
    rows = [(i, v, None if i % 7 == 0 else i % 3, "own", "own") for i, v in enumerate(vectors)]
    got = vector_codes.encode(spark.createDataFrame(rows, SCHEMA).repartition(4), parts=4, entries=entries, rounds=rounds)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, entries, rounds)


def test_few_odd_and_no_vectors(spark):
    rows = [(1, [0.5] * 4, 1), (1, [0.25] * 4, None), (2, [1.0] * 8, 1), (3, [], 1), (None, [0.5] * 4, 1)]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = vector_codes.encode(docs, parts=4).collect()
    assert sorted((str(r.vec_id), r.error) for r in got) == [("1", 0), ("1", 0), ("None", 0)]
    assert vector_codes.encode(docs.limit(0)).collect() == []
