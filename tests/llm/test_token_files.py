"""Token ids and searchable token files against plain encoding, on texts made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkwright.llm import token_files, tokens
from sparkwright.llm.wavelet import WaveletMatrix

ODD_PARTS = ["a", "word", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "'s", "é", "23", ".", "<|endoftext|>", "</s>", " ",
             "　", "\U0001F600", "​", "\0", "x'll", "\r", "́", "▁", "ﬁ", "中文"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ["", " ", "\n", " " * 3000, "x" * 5000, *("".join(rng.choice(ODD_PARTS) for _ in range(rng.randrange(1, 40))) for _ in range(3000))]


def split(found, sizes):
    return [p.tolist() for p in np.split(found, np.cumsum(sizes)[:-1])]


def test_ids_equal_those_of_whole_texts(texts):
    path = tokens.vocabulary_file("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for added in (True, False):
        whole.encode_special_tokens = not added
        assert split(*tokens.byte_level(path, added)(texts)) == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    path = tokens.vocabulary_file("piece_bpe_32k.model")
    assert split(*tokens.piece_level(path)(texts)) == SentencePieceProcessor(model_file=path).encode(texts)


def test_table_of_pieces_starts_anew(texts):
    small = tokens.Encoder(tokens.BYTE_LEVEL_PIECE, lambda p: [len(p)] * 2, limit=50)
    for _ in range(3):
        for run in tokens.runs(texts, 500):
            ids, sizes = small(texts[run])
            assert len(small.ids) < 4000 and ids.sum() == 2 * sum(map(len, texts[run])) and len(sizes) == len(texts[run])


@pytest.mark.parametrize("numbers", [[], [0], [5], [0] * 200, [65535, 0, 65536], list(np.random.default_rng(1).integers(0, 40, 3000))])
def test_wavelet_matrix(numbers):
    numbers = np.array(numbers, np.int64)
    built = WaveletMatrix.of(numbers)
    matrix = WaveletMatrix.from_bytes(len(numbers), built.to_bytes())
    assert matrix.numbers().tolist() == numbers.tolist() == matrix.at(np.arange(len(numbers))).tolist()
    for n in {*numbers.tolist(), 3, 70000, -1}:
        assert matrix.places(n).tolist() == np.flatnonzero(numbers == n).tolist()
        assert matrix.count(n) == (numbers == n).sum()


def test_files_give_back_every_document(spark, texts, scratch_dir):
    rng = random.Random(6)
    rows = [(i, t, "own") for i, t in enumerate([None, *texts[:300], *texts[:40]])] + [(7, "the same id again", "own"), (None, "no id", "own")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string").repartition(5)
    token_files.write_token_files(docs, f"{scratch_dir}/ids", shard_tokens=700)
    whole = Tokenizer.from_file(tokens.vocabulary_file("byte_bpe_50k.json"))
    ids = {(d, t): [*whole.encode(t or "", add_special_tokens=False).ids, 0] for d, t, _ in rows}
    got = token_files.documents_of(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((d for d, _, _ in rows), key=lambda d: -1 if d is None else d)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    sums = sorted((str(d), len(v), zlib.crc32(np.array(v, "<u4"))) for (d, _), v in ids.items())
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sums
    assert spark.read.parquet(f"{scratch_dir}/ids").count() > 5

    token = max(set(all_ids := [i for v in ids.values() for i in v]), key=all_ids.count)
    places = token_files.occurrences(spark, f"{scratch_dir}/ids", token).collect()
    assert sorted((str(r.doc_id), r.offset) for r in places) == sorted((str(d), k) for (d, _), v in ids.items() for k, i in enumerate(v) if i == token)
    starts = {r.start: r.doc_id for r in got}
    assert all(starts[r.start - r.offset] == r.doc_id for r in places)
    counts = {r.token: r.n for r in token_files.token_counts(spark, f"{scratch_dir}/ids", [token, 50000]).collect()}
    assert counts == {token: all_ids.count(token), 50000: all_ids.count(50000)}


def test_no_documents(spark, scratch_dir):
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch_dir}/none")
    assert token_files.documents_of(spark, f"{scratch_dir}/none").collect() == []
