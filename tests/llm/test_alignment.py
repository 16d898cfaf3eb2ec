"""Alignment of two tokenizers against a plain count, on texts made up for the tests."""

import collections
import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkwright.llm import alignment
from sparkwright.llm.tokens import vocabulary_file
from tests.llm.test_token_files import ODD_PARTS


def expected(texts):
    first, second = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json")), vocabulary_file("piece_bpe_32k.model")
    first.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=second)
    values = [alignment.byte_level_tokens(vocabulary_file("byte_bpe_50k.json")), alignment.piece_level_tokens(second)]
    found, counts = [], collections.Counter()
    for text in texts:
        sides = [first.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)] if text else [[], []]
        spans = []
        for ids, value in zip(sides, values):
            at, span = 0, []
            for i in ids:
                span.append((i, at, at := at + len(value[i].as_py())))
            spans.append(span)
        if any(b"".join(v[i].as_py() for i in ids) != f" {text}".encode() for ids, v in zip(sides, values)):
            spans = [[], []]
        linked = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if max(a, c) < min(b, d)]
        stops = sorted({b for _, _, b in spans[0]} & {d for _, _, d in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in span if low < e <= high) for span in spans)
                          for low, high in zip([0, *stops], stops))
        found.append((len(spans[0]), len(spans[1]), len(stops), linked, groups))
        counts.update(set(linked))
    highest = collections.defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(i, a, b, g, len(linked), sum(counts[p] == highest[p[0]] for p in linked), sum(counts[p] for p in linked),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for i, (a, b, g, linked, text) in enumerate(found)]


@pytest.mark.parametrize("limit", [0, alignment.MAX_SENT_PAIRS])
def test_alignment_against_a_plain_count(spark, limit):
    rng = random.Random(8)
    texts = [None, "", " ", "plain words stand here", "plain words stand there, too", "a▁b",
             *("".join(rng.choice([*ODD_PARTS, " words", "quiet", "!?"]) for _ in range(rng.randrange(1, 25))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, -1, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, row int, pairs string")
    got = alignment.align(docs.repartition(3), max_sent_pairs=limit)
    assert sorted(map(tuple, got.collect())) == expected(texts)


def test_rows_that_share_an_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (4, "another"), (4, None)], "doc_id bigint, text string")
    got = alignment.align(docs).collect()
    assert sorted(r.count_sum for r in got) == [0, *sorted([2 * got[k].n_links for k in range(4) if got[k].doc_id is None] + [max(r.n_links for r in got if r.doc_id)])]
    assert alignment.align(docs.limit(0)).collect() == []
