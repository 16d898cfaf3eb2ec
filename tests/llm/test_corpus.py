"""Corpus operators against brute force, on small texts made up for the tests."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sparkwright.llm import (boilerplate, fingerprints, labelled, language, lines, mixing, near_copies, packing, quality,
                             repeats, textbytes, toxicity)
from sparkwright.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept int, topic string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, words="river stone quiet harbour lantern winter copper meadow signal orchard".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


def table(spark, texts):
    """Documents with extra columns whose names clash with those that operators add."""
    rows = [(i, t, ["en", None][i % 2], f"s{i % 3}", None if t is None else len(t), "own", 7, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (3, 40, 90, 200, 60, 120)]
    near = [" ".join(w if rng.random() > 0.02 else "changed" for w in b.split()) for b in base[1:] for _ in range(3)]
    return [None, "", " \n ", "a", *base, *near, base[2], base[3].upper(), base[1] + "\n" + base[4], "é" * 30 + " \U0001F600 " + base[5][:300]]


def test_near_copies_against_all_pairs(spark, texts):
    got = {r.doc_id: r for r in near_copies.near_copy_groups(table(spark, texts)).collect()}
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    left = near_copies.drop_near_copies(table(spark, texts))
    assert left.columns == table(spark, []).columns and left.count() == len(set(group))


def test_near_copies_in_a_crowd_of_texts_just_below_the_threshold(spark):
    """All texts share 71 % of their shingles; every twentieth shares 76 % with the one before it."""
    shared = " ".join(f"c{k}" for k in range(400))
    own = [[f"w{i}x{k}" for k in range(81)] for i in range(1200)]
    for i in range(19, 1200, 20):
        own[i][:16] = own[i - 1][:16]
    docs = table(spark, [f"{shared} {' '.join(w)}" for w in own])
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: i - (i % 20 == 19) for i in range(1200)}


def test_overlaps_and_spanning_links():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 6000, n)).astype(np.uint64) for n in (1, 50, 3000, 2500, 4000)]
    assert near_copies.overlaps(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    assert near_copies.overlaps([np.array([k], np.uint64) for k in (1, 2)]).tolist() == [[1, 0], [0, 1]]
    alike = np.eye(6, dtype=bool)
    for i, j in ((0, 3), (3, 5), (0, 5), (1, 2)):
        alike[i, j] = alike[j, i] = True
    assert sorted(map(sorted, near_copies.spanning_links(alike))) in ([[0, 3], [0, 5], [1, 2]], [[0, 3], [1, 2], [3, 5]])


def test_documents_without_an_id_stay(spark):
    text = "a text of some words that stands in the table more than once"
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, "words of its own"), (None, "words of its own")],
                                 "doc_id bigint, text string")
    assert sorted(r.doc_id or 0 for r in near_copies.drop_near_copies(docs).collect()) == [0, 0, 0, 1]
    assert near_copies.near_copy_groups(docs).where("kept").count() == 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 2), (2, 2)], "a bigint, b bigint")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 10 for i in range(10, 61)}, 2: 2, 3: 2}


def test_repeated_passages_against_brute_force(spark, texts):
    texts = [*texts, "ab" * 80, "xab" + "ab" * 60, "ab" * 24]
    first, expected = {}, {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        for p in range(len(data) - 49):
            first.setdefault(data[p:p + 50], i)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = {q for p in range(len(data) - 49) if first[data[p:p + 50]] < i for q in range(p, p + 50)}
        expected[i] = bytes(c for q, c in enumerate(data) if q not in gone)
    got = {r.doc_id: bytes(r.kept) for r in repeats.strip_repeats(table(spark, texts), block_bytes=2000, batch_bytes=300).collect()}
    assert got == expected


def test_a_copy_that_shares_its_doc_id_with_another_text(spark):
    one, other = ("".join(f"{w} {k} " for k in range(30)) for w in ("first", "second"))
    docs = spark.createDataFrame([(1, one), (2, one), (2, other)], "doc_id bigint, text string")
    got = sorted((r.doc_id, bytes(r.kept).decode()) for r in repeats.strip_repeats(docs).collect())
    assert got == [(1, one), (2, ""), (2, other)]


def test_edit_distance_and_repeated_lines(spark):
    rng = random.Random(5)
    for _ in range(2000):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(12)))
        b = "".join(c for c in a if rng.random() > 0.1) + rng.choice(["", "a", "bc"])
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        assert all(lines.within(a, b, k) == (row[-1] <= k) for k in (1, 2, 3))
    line = "the quick brown fox jumps over the lazy dog"
    docs = table(spark, [f"{line}\nshort\nunlike anything else in here", None, f"short\n{line[:9]}{line[10:]}x\n{line}", line[1:].upper()])
    kept = {r.doc_id: (r.text, r.n_chars, r.score) for r in lines.drop_repeated_lines(docs).collect()}
    assert kept[2] == ("short", 5, "own") and kept[1][0] is None and kept[3][0] == line[1:].upper() and kept[0][0].count("\n") == 2


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    common, unique = "a first line that both of the texts have", "a first line found nowhere else in the table"
    rows = [(5, f"{common}\nmore of one text that nobody repeats"), (5, f"{unique}\n{common}"), (9, common), (None, common)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = [r.text for r in got]
    assert sum(t.count("nobody repeats") + t.count(unique) for t in texts) == 2
    assert sorted(r.text for r in got if r.doc_id != 5) == ["", common] or [r.text for r in got if r.doc_id is None] == [common]


def test_every_close_line_is_found_among_many_variants(spark, tmp_path):
    rng = random.Random(8)
    base = "a line of words that many documents share"
    made = ["".join(rng.choice("xyz") if rng.random() < 0.04 else c for c in base) for _ in range(60)]
    table(spark, made).write.parquet(str(tmp_path / "documents.parquet"))

    def close(a, b):
        return sum(x != y for x, y in zip(a, b)) <= 2 or lines.within(a, b, 2)

    got = {r.doc_id: r.n_removed for r in lines.deduplicated_lines(spark, str(tmp_path)).collect()}
    assert got == {k: int(any(close(m, made[i]) for i in range(k))) for k, m in enumerate(made)}


def test_packing_is_gapless_and_tight(spark, texts):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(table(spark, texts), vocabulary, 256, with_ids=True).collect()
    used = collections.defaultdict(list)
    for r in rows:
        used[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == r.length
    for parts in used.values():
        assert [o for o, _ in sorted(parts)] == list(np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1])
        assert sum(n for _, n in parts) <= 256
    first_fit: list[int] = []
    for n in sorted((r.length for r in rows), reverse=True):
        at = next((k for k, full in enumerate(first_fit) if full + n <= 256), len(first_fit))
        first_fit[at:at + 1] = [n + (first_fit[at] if at < len(first_fit) else 0)]
    assert len(used) <= len(first_fit)
    encode = Tokenizer.from_file(vocabulary)
    for i, t in enumerate(texts):
        ids = [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece) for x in r.ids]
        assert encode.decode(ids[:-1]) == (t or "") and ids[-1] == 0


def test_packed_sequences_hold_their_tokens(spark, texts):
    rows = corpus_pipeline.pack(spark, table(spark, texts), "").collect()
    assert rows and all(len(r.ids) == r.length for r in rows)


def test_added_tokens_and_very_long_white_space(spark):
    # Both texts are made up for the test.
    rows = packing.pack_documents(table(spark, ["one<|endoftext|>two", " " * 1_000_000 + "end"]), with_ids=True).collect()
    ids = {i: [x for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece) for x in r.ids] for i in (0, 1)}
    assert ids[0][1:-2] == [50256] and len(ids[0]) == 4
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert Tokenizer.from_file(path).decode(ids[1][:-1]) == " " * 1_000_000 + "end"


def test_plan_packs_every_piece():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 101, 3000), minlength=101)
    slots = packing.plan(counts)
    fill = collections.Counter()
    for n, first, bin_, offset in slots.tolist():
        after = [s[1] for s in slots.tolist() if s[0] == n and s[1] > first]
        for k in range(min(after, default=int(counts[n])) - first):
            fill[bin_ + k] += n
    assert max(fill.values()) <= 100 and sum(fill.values()) == int((counts * np.arange(101)).sum())
    assert len(fill) <= 1.01 * sum(fill.values()) / 100 + 1


def test_counts_and_shingles_by_hand(texts):
    for t in texts:
        w = WORD.findall(t or "")
        found = boilerplate.base_counts((t or "").encode())
        assert found[:2] == (len(w), sum(map(len, w)))
    assert boilerplate.base_counts(b"a b c d e x a b c d e\nq\nq") == (13, 13, 0, 1, 10)
    assert len(textbytes.shingles(b"a b\tc", 5)) == 1 and not len(textbytes.shingles(b" \n", 5))


def test_maximal_segments_against_definition():
    rng = np.random.default_rng(0)
    for _ in range(300):
        scores = rng.integers(-4, 5, rng.integers(1, 12)).astype(float)

        def split(a, b):
            spans = [(-scores[i:j].sum(), j - i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not spans or -min(spans)[0] <= 0:
                return []
            _, _, i, j = min(spans)
            return [*split(a, i), -min(spans)[0], *split(j, b)]

        assert sorted(s for *_, s in toxicity.maximal_segments(scores)) == sorted(split(0, len(scores)))


def test_fingerprints_of_edits(spark, texts):
    docs = table(spark, texts)
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(docs, fingerprints.lexicon(docs, 0.01, 0.9)).collect()}
    for i, t in enumerate(texts):
        t, follower = t or "", texts[(i + 1) % len(texts)] or ""
        edited = t[:len(t) - len(t) // 4] + follower[:len(t) // 4]
        assert got[i].n_chars == len(t) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[6].fingerprint == got[25].fingerprint and 0 <= got[6].near_next <= got[6].near_edited <= 1


def test_followers_of_spread_and_crowded_ids(spark):
    ids = [-9 * 10**18, *range(1000, 1040), 10**9, 9 * 10**18]
    docs = spark.createDataFrame([(i, f"text of {i}") for i in ids], "doc_id bigint, text string")
    for cuts in (2, 1024):
        rows = docs.withColumn("block", fingerprints.neighbour_blocks(docs, 4, cuts)).orderBy("doc_id").collect()
        numbers = [r.block for r in rows]
        assert numbers == sorted(numbers) and len(set(numbers)) > 1
    blocks = {}
    for r in fingerprints.with_followers(docs, 4).collect():
        blocks.setdefault(r.block, []).append((r.guest, r.doc_id))
    assert max(map(len, blocks.values())) <= 10
    pairs = {(a[1], b[1]) for rows in blocks.values() for a, b in zip(sorted(rows), sorted(rows)[1:])}
    assert pairs == set(zip(ids, ids[1:] + ids[:1]))


def test_fingerprints_of_a_text_that_much_of_the_corpus_repeats(spark):
    hot = " ".join(f"common{k}" for k in range(80))
    docs = table(spark, [hot] * 20 + [" ".join(f"own{i}x{k}" for k in range(30)) for i in range(30)])
    got = fingerprints.document_fingerprints(docs, fingerprints.lexicon(docs)).where("doc_id < 20").collect()
    assert len(got) == 20 and all(r.near_edited > 0 for r in got)


def test_classifiers_on_held_out_rows(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    for scores, label, share in ((quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.85)):
        held = scores(spark, small).where("held_out").join(labels, "doc_id").collect()
        assert np.mean([r.predicted == r[label] for r in held]) >= share
    known = language.languages(spark, small).where("held_out and lang_pred != 'und'").join(docs, "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in known]) > 0.9
    good = boilerplate.content_decisions(spark, small).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in good]) > 0.95


def test_batches_keep_the_texts_of_an_anchor_together():
    anchor, size = np.array([1, 1, 2, 5, 5, 5, 7, 8]), np.array([60, 60, 10, 300, 5, 5, 20, 20])
    parts = repeats.anchor_batches(anchor, size, 100)
    assert [anchor[p].tolist() for p in parts] == [[1, 1], [2, 5, 5, 5], [7, 8]]
    assert repeats.anchor_batches(anchor[:0], size[:0], 100) == []


def test_only_windows_that_occur_twice_are_sorted(monkeypatch):
    """Made-up texts: one phrase in 400 different surroundings costs little more than the phrase."""
    draw = np.random.default_rng(5)
    phrase = bytes(draw.integers(97, 123, 60, np.uint8))
    texts = [bytes(draw.integers(97, 123, 40, np.uint8)) + phrase for _ in range(400)]
    anchor = np.full(400, textbytes.window_hashes(np.frombuffer(phrase, np.uint8), repeats.ANCHOR)[20])
    sort, sorted_ = repeats.suffix_order, []
    monkeypatch.setattr(repeats, "suffix_order", lambda data, prefix, start, *rest: sorted_.append(len(start)) or sort(data, prefix, start, *rest))
    found = repeats.first_documents([t[35:] for t in texts], anchor, np.arange(400) + 7, 50).reshape(400, -1)
    assert (found[:, 5:] == 7).all() and (found[:, 0] == np.arange(400) + 7).all()
    assert sum(sorted_) < 400 * 13


def test_line_labels_against_all_labellings():
    draw = np.random.default_rng(3)
    chain = boilerplate.Chain(draw.normal(size=(boilerplate.FEATURES * boilerplate.BINS, 2)), draw.normal(size=(2, 2)))
    for n in range(1, 8):
        found = draw.integers(0, boilerplate.BINS, (n, boilerplate.FEATURES)) + np.arange(boilerplate.FEATURES) * boilerplate.BINS
        scores = chain.emission[found].sum(axis=1)
        every = np.array(list(itertools.product((0, 1), repeat=n)))
        total = scores[np.arange(n), every].sum(axis=1) + chain.transition[every[:, :-1], every[:, 1:]].sum(axis=1)
        assert chain.labels(found).tolist() == every[total.argmax()].tolist()
        weight = np.exp(total - total.max()) / np.exp(total - total.max()).sum()
        single, pairs = boilerplate.expectations(scores[None], chain.transition)
        assert np.allclose(single[0, :, 1], weight @ every)
        assert np.isclose(pairs[1, 0], (weight @ (every[:, :-1] > every[:, 1:])).sum())


def test_prose_between_menus_is_told_apart(spark):
    # Made-up prose and menu lines.
    rng = random.Random(5)
    told = [f"The {prose(rng, 1)} was seen by many people who came in spring, and {prose(rng, 3)} followed." for _ in range(40)]
    menus = [" | ".join(prose(rng, 5).title().split()) for _ in range(40)]
    texts = ["\n".join(kind[i:i + 5]) for kind in (menus, told) for i in range(0, 35, 5)]
    sample = spark.createDataFrame([(i, t, int(i >= 7)) for i, t in enumerate(texts)], "doc_id bigint, text string, label int")
    mixed = table(spark, ["\n".join([told[38], menus[37], menus[38], told[39], told[37], menus[39]]), texts[0], texts[-1]])
    got = boilerplate.judge(mixed, boilerplate.fit(sample)).orderBy("doc_id").collect()
    assert [r.labels for r in got] == [[1, 0, 0, 1, 1, 0], [0] * 5, [1] * 5]


def test_mixture_meets_its_targets(spark):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20), (None, "x", 10)], "s string, l string, tokens bigint")
    targets = {"s": spark.createDataFrame([("a", .5), ("b", .4), (None, .1)], "s string, target double"),
               "l": spark.createDataFrame([("x", .6), ("y", .4)], "l string, target double")}
    fitted = mixing.rake(cells, targets, tolerance=1e-3).toPandas()
    assert fitted.groupby("l").share.sum().to_dict() == pytest.approx({"x": .6, "y": .4}, rel=2e-3)
    assert fitted.groupby("s").share.sum().to_dict() == pytest.approx({"a": .5, "b": .4}, rel=2e-3)


def test_topics_are_learned_from_distinct_texts(spark):
    """A text on a third of the rows takes one topic, and each group of texts with words of its own another."""
    groups = [[" ".join(f"g{g}w{(i + k) % 12}" for k in range(9)) for i in range(12)] for g in range(7)]
    docs = table(spark, ["the one text that very many rows repeat"] * 42 + [t for g in groups for t in g])
    assert len(mixing.topic_centres(docs, 8)) == 8
    topics = [r._topic for r in mixing.with_topics(docs).orderBy("doc_id").collect()]
    assert len(set(topics[:42])) == 1 and len(set(topics)) == 8


def test_topics_come_from_stored_word_counts(spark):
    docs = table(spark, ["red green blue", "red green", None, "one two three four"])
    found = mixing.with_topics(docs, 2)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert [r._tokens for r in found.orderBy("doc_id").collect()] == [3, 2, 0, 4]


def test_default_targets_leave_half_of_the_tokens(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    mixed = mixing.mix(docs).toPandas()
    expected = (mixed._tokens * mixed._probability).sum() / mixed._tokens.sum()
    assert expected == pytest.approx(0.5, rel=0.03) and mixed._kept.mean() > 0.3


def test_languages_made_of_copies_are_learned(spark):
    own = {lang: [f"{lang}{k}word" for k in range(40)] for lang in ("aa", "bb", "cc", "dd", "ee", "ff")}
    docs = spark.createDataFrame([(i * 3000 + k, " ".join(w[k % 2:]), lang) for i, (lang, w) in enumerate(own.items()) for k in range(3000)],
                                 "doc_id bigint, text string, lang string")
    assert set(language.dictionaries(docs)) == set(own)


def test_sample_meets_its_targets_where_cells_run_out(spark):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 300), ("b", "x", 30), ("b", "y", 200)], "s string, l string, tokens bigint")
    targets = {"s": spark.createDataFrame([("a", .6), ("b", .4)], "s string, target double"),
               "l": spark.createDataFrame([("x", .6), ("y", .4)], "l string, target double")}
    for keep, expected in ((0.2, 0.2), (0.5, 230 / 0.4 / 1430)):
        got = mixing.rake(cells, targets, keep=keep).toPandas()
        got["kept"] = got.tokens * got.probability
        assert got.probability.max() <= 1 and got.kept.sum() / 1430 == pytest.approx(expected, rel=0.02)
        for column, first in (("s", "a"), ("l", "x")):
            assert got[got[column] == first].kept.sum() / got.kept.sum() == pytest.approx(0.6, rel=0.011)


@pytest.mark.parametrize("rows", [[], [None, "", "x", "x"]])
def test_empty_tables_and_texts(spark, rows):
    """Nothing fails, every document gets its row, and clashing columns stay as they were."""
    docs, labels = table(spark, rows), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    n = len(rows)
    sample = labelled.training_sample(docs, labels, "quality", 10, 5, 0)
    model = quality.fit(sample)
    assert quality.score(docs, model).count() == n and boilerplate.judge(docs, boilerplate.fit(sample)).count() == n
    assert toxicity.score(docs, toxicity.fit(sample, toxicity.document_frequencies(docs))).count() == n
    assert language.identify(docs, language.dictionaries(docs)).count() == n
    assert near_copies.near_copy_groups(docs).count() == n and repeats.strip_repeats(docs).count() == n
    assert lines.drop_repeated_lines(docs).count() == n and packing.pack_documents(docs).count() == n
    assert fingerprints.document_fingerprints(docs, fingerprints.lexicon(docs)).count() == n
    mixed = mixing.sample_mixture(docs)
    assert mixed.columns == docs.columns and mixed.count() <= n
