"""Close texts among many that are nearly alike, compared with brute force."""

from __future__ import annotations

import random

from sparkwright.llm import crowds, lines


def test_two_texts_share_a_writing_exactly_if_they_are_within_two_edits():
    # Made-up texts over two letters; each of the two notes where it leaves the other.
    rng = random.Random(4)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(2))
        if a == b:
            continue
        at, back = crowds.common_start(a, b), crowds.common_start(a[::-1], b[::-1])
        of_a = list(crowds.writings(a, [(at, b[at:at + 2])], [(back, b[::-1][back:back + 2])]))
        of_b = list(crowds.writings(b, [], []))
        met = any(x == y and not (f and g) and not (e and h) for x, f, e in of_a for y, g, h in of_b)
        assert met == lines.within(a, b, 2), (a, b)


def test_a_crowd_is_not_compared_pair_by_pair(spark):
    """Each of 400 variants of one line finds its earliest close one, from far fewer pairs than there are."""
    # Made-up lines that differ in one short word.
    rng = random.Random(6)
    words = sorted({"".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)})
    rng.shuffle(words)
    texts = [f"a long line of which many documents have the word {w} where others have another" for w in words]
    rows = [(1, k, k, text) for k, text in enumerate(texts)]
    pairs = crowds.close_in_crowds(spark.createDataFrame(rows, "crowd bigint, line bigint, first bigint, content string")).collect()
    earliest = list(range(len(texts)))
    for a, b in ((min(p), max(p)) for p in pairs):
        if lines.within(texts[a], texts[b], 2):
            earliest[b] = min(earliest[b], a)
    assert earliest == [next(i for i in range(k + 1) if lines.within(texts[i], text, 2)) for k, text in enumerate(texts)]
    assert len(pairs) < 10 * len(texts)
