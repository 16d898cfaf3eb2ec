"""Remove passages that already stand in an earlier document, by sorting suffixes.

Every window of ``width`` bytes is assigned to its least hashed ``ANCHOR``-byte
gram, so equal windows always have equal anchors.  Only where an anchor occurs in
several blocks of documents, or several documents, is text compared: windows that share anchor and offset are
sorted as suffixes.  Prefix hashes and a binary search find how far two
suffixes agree, so a comparison takes logarithmic time, and what the hashes call
equal is checked byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import textbytes
from sparkwright.session import read_table

ANCHOR = 16


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:span - width], values[width - span:]) if width > span else values


def anchored_spans(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: anchor hash, first window and number of windows."""
    anchors, firsts, sizes = [], [], []
    for at in range(0, max(len(text) - width + 1, 0), textbytes.PIECE):
        data = np.frombuffer(text, np.uint8, min(textbytes.PIECE + width - 1, len(text) - at), at)
        least = sliding_least(textbytes.window_hashes(data, ANCHOR), width - ANCHOR + 1)
        change = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        anchors.append(least[change])
        firsts.append(change + at)
        sizes.append(np.diff(np.r_[change, len(least)]))
    if not anchors:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(anchors), np.concatenate(firsts), np.concatenate(sizes)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def common_prefix(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """How many of the next ``width`` bytes agree at positions ``a`` and ``b``: binary search over prefix hashes.

    Most suffixes compared here agree throughout, so that is tried first.
    """
    scale = textbytes.powers(textbytes.INVERSE, len(prefix))
    from_a, from_b, scale_a, scale_b = prefix[a], prefix[b], scale[a], scale[b]
    agree = np.full(len(a), width)
    open_ = np.flatnonzero((prefix[a + width] - from_a) * scale_a != (prefix[b + width] - from_b) * scale_b)
    a, b, from_a, from_b, scale_a, scale_b = (x[open_] for x in (a, b, from_a, from_b, scale_a, scale_b))
    low, high = np.zeros(len(a), np.int64), np.full(len(a), width - 1)
    for _ in range(int(width - 1).bit_length()):
        half = (low + high + 1) // 2
        same = (prefix[a + half] - from_a) * scale_a == (prefix[b + half] - from_b) * scale_b
        low = np.where(same, half, low)
        high = np.where(same, high, np.maximum(half - 1, low))
    agree[open_] = low
    return agree


def suffix_order(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Sort suffixes by their first ``width`` bytes within each group: a bottom-up merge sort, all groups at once.

    ``start`` holds positions in ``data``, ordered by ``group``.  In every round
    each element finds its rank in the neighbouring run by binary search.
    """
    order = np.arange(len(start))
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, side="right") - first
    place = order - first
    run = 1
    while run < size.max(initial=0):
        active = np.flatnonzero(size > run)
        mine = place[active] // run
        other = first[active] + np.minimum((mine ^ 1) * run, size[active])
        low, high = other.copy(), first[active] + np.minimum((mine ^ 1) * run + run, size[active])
        left = mine % 2 == 0
        item = start[order[active]]
        while len(open_ := np.flatnonzero(low < high)):
            half = (low[open_] + high[open_]) // 2
            a, b = start[order[half]], item[open_]
            agree = common_prefix(prefix, a, b, width)
            inside = np.minimum(agree, width - 1)
            before = np.where(agree == width, ~left[open_], data[a + inside] < data[b + inside])
            low[open_] = np.where(before, half + 1, low[open_])
            high[open_] = np.where(before, high[open_], half)
        pair = first[active] + mine // 2 * 2 * run
        target = pair + (place[active] % run) + (low - other)
        moved = order[active]
        order[target] = moved
        run *= 2
    return order


def repeated(values: np.ndarray) -> np.ndarray:
    """Ascending places of the values that occur more than once."""
    order = np.argsort(values)
    equal = values[order[1:]] == values[order[:-1]]
    return np.sort(order[np.r_[False, equal] | np.r_[equal, False]]) if len(values) else order


def first_documents(texts: list[bytes], anchor: np.ndarray, doc: np.ndarray, width: int) -> np.ndarray:
    """For each window of each text, text after text, the smallest ``doc`` that has the same window.

    ``anchor`` is the one anchor of all windows of a text.  Only windows with equal
    anchors at equal places need comparing, and of them only those whose hash occurs twice.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    length = np.array([len(t) for t in texts])
    windows = length - width + 1
    base = np.repeat(np.cumsum(length) - length, windows)
    inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    owner = np.repeat(np.arange(len(texts)), windows)
    out = doc[owner].astype(np.int64)
    twice = repeated(textbytes.window_hashes(data, width)[base + inner])
    if not len(twice):
        return out
    base, inner, owner = base[twice], inner[twice], owner[twice]
    grams = textbytes.window_hashes(data, ANCHOR)
    found = np.flatnonzero(grams == np.repeat(anchor, length)[:len(grams)])
    place = found[np.searchsorted(found, base + inner)] - base - inner
    key = textbytes.mix(anchor[owner] + place.astype(np.uint64))
    by_key = np.argsort(key, kind="stable")
    group, start = key[by_key], (base + inner)[by_key]
    prefix = textbytes.prefix_hashes(data)
    order = suffix_order(data, prefix, start, group, width)
    start, ids = start[order], doc[owner[by_key[order]]]
    fresh = np.ones(len(start), bool)
    near = np.flatnonzero(group[1:] == group[:-1]) + 1
    strings = np.lib.stride_tricks.sliding_window_view(data, width)
    for at in range(0, len(near), 1 << 18):
        part = near[at:at + (1 << 18)]
        fresh[part] = (strings[start[part]] != strings[start[part - 1]]).any(axis=1)
    out[twice[by_key[order]]] = np.minimum.reduceat(ids, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    return out


def anchor_batches(anchor: np.ndarray, size: np.ndarray, most: int) -> list[slice]:
    """Cut rows sorted by anchor into batches of about ``most`` bytes, never within an anchor."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else np.zeros(0, np.int64)
    batch = (np.cumsum(size) - size)[starts] // most
    edges = starts[np.flatnonzero(np.diff(batch, prepend=-1))].tolist()
    return [slice(a, b) for a, b in zip(edges, [*edges[1:], len(anchor)])]


def strip_repeats(docs: DataFrame, width: int = 50, block_bytes: int = 4 << 20, batch_bytes: int = 1 << 19) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, spans (start and end of each removed run) and kept (the
    remaining bytes).  Texts are judged as they came in, overlaps count, and no match
    crosses documents.  Null counts as empty; documents sharing a doc_id don't
    count as earlier than one another.

    Whole copies of an earlier document are found by digest and left out of the search.
    The others are dealt into blocks of about ``block_bytes``.  A block sends each anchor and each
    piece of text once, however many of its documents hold it, so a passage that a third of
    the corpus shares costs one row per block.  Sorting takes a few hundred bytes of memory for
    each byte of text, so a task sorts ``batch_bytes`` at a time, but an anchor's texts together.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    shares = max(blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id",
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))

    digests = dealt.select("block", "doc_id", F.sha2("text", 256).alias("digest"))
    first_copies = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digests.join(first_copies, "digest").where("doc_id > first") \
        .select(F.col("block").alias("block"), F.concat_ws(":", "doc_id", "digest").alias("copy"))

    def copied(rows: pd.DataFrame, marks: pd.DataFrame) -> np.ndarray:
        """Which rows are whole copies: known by doc_id and digest together, since texts may share a doc_id."""
        known = set(marks["copy"].dropna())
        return np.array([bool(known) and f"{i}:{hashlib.sha256(t).hexdigest()}" in known
                         for i, t in zip(rows["doc_id"], rows["text"])], bool)

    def anchors(key: tuple, rows: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        """Distinct anchors of a block by share, and whether two of its documents hold them."""
        found = [np.unique(anchored_spans(t, width)[0]) for t in rows["text"][~copied(rows, marks)]]
        every, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        share = every % np.uint64(shares)
        order = np.argsort(share, kind="stable")
        cuts = np.searchsorted(share[order], np.arange(shares + 1, dtype=np.uint64))
        parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({"share": range(shares), "block": key[0], "anchors": [every[p].tobytes() for p in parts],
                             "several": [np.packbits(count[p] > 1).tobytes() for p in parts]})

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        """For each block, those of its anchors that some other document of the corpus holds too."""
        lists = [np.frombuffer(a, np.uint64) for a in rows["anchors"]]
        every, count = np.unique(np.concatenate(lists), return_counts=True)
        common = every[count > 1]
        kept = [a[among(a, common) | np.unpackbits(np.frombuffer(s, np.uint8), count=len(a)).astype(bool)]
                for a, s in zip(lists, rows["several"])]
        return pd.DataFrame({"block": rows["block"], "anchors": [k.tobytes() for k in kept]})

    def pieces(rows: pd.DataFrame, wanted: pd.DataFrame) -> tuple[list, dict]:
        """Distinct stretches (anchor, text) of a block around shared anchors, and where they stand: (document row, first window)."""
        known = np.unique(np.frombuffer(b"".join(wanted["anchors"].dropna()), np.uint64))
        whole = copied(rows, wanted)
        texts = rows["text"].tolist()
        places: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
        # In the order of doc_id, so that the first place of a stretch is in its first document.
        for k in np.argsort(rows["doc_id"].to_numpy(), kind="stable").tolist():
            if whole[k]:
                continue
            text = texts[k]
            anchor, first, many = anchored_spans(text, width)
            wanted_here = among(anchor, known)
            first, end = first[wanted_here], (first + many)[wanted_here] + width - 1
            for gram, a, b in zip(anchor[wanted_here].tolist(), first.tolist(), end.tolist()):
                places.setdefault((gram, text[a:b]), []).append((k, a))
        # Rows reach each task in any order; sorted stretches get the same numbers every time.
        return sorted(places), places

    def stretches(key: tuple, rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        keys, places = pieces(rows, wanted)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"share": [a % shares for a, _ in keys], "block": key[0], "number": range(len(keys)),
                             "anchor": np.array([a for a, _ in keys], np.uint64).view(np.int64),
                             "stretch": [s for _, s in keys], "doc": ids[[places[p][0][0] for p in keys]]})

    def own(doc: int, windows: int) -> bytes:
        """The answer for a stretch that stands in no document before ``doc``."""
        return doc.to_bytes(8, "little", signed=True) * windows

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """First documents of all windows of each stretch, for its block; left out where the block's own is the first throughout."""
        distinct = rows.groupby(["anchor", "stretch"])
        member = distinct.ngroup().to_numpy()
        least = distinct["doc"].min().reset_index()
        firsts: list[bytes] = []
        for part in anchor_batches(least["anchor"].to_numpy(), least["stretch"].str.len().to_numpy(np.int64), batch_bytes):
            some = least.iloc[part]
            texts = list(some["stretch"])
            found = first_documents(texts, some["anchor"].to_numpy().view(np.uint64), some["doc"].to_numpy(), width).tobytes()
            ends = np.cumsum([8 * (len(t) - width + 1) for t in texts]).tolist()
            firsts += [found[a:b] for a, b in zip([0, *ends], ends)]
        answers = pd.DataFrame({"block": rows["block"], "number": rows["number"], "firsts": [firsts[i] for i in member.tolist()]})
        return answers[[f != own(d, len(f) // 8) for f, d in zip(answers["firsts"], rows["doc"].to_numpy().astype(np.int64).tolist())]]

    def strip(key: tuple, rows: pd.DataFrame, wanted: pd.DataFrame, firsts: pd.DataFrame) -> pd.DataFrame:
        keys, places = pieces(rows, wanted)
        ids = rows["doc_id"].to_numpy()
        found = dict(zip(firsts["number"], firsts["firsts"]))
        # Of each document: the stretches in it, as (first window, first documents of its windows).
        inside: list[list[tuple[int, bytes]]] = [[] for _ in ids]
        for number, piece in enumerate(keys):
            here = places[piece]
            if number in found or len(here) > 1:
                answer = found.get(number) or own(int(ids[here[0][0]].astype(np.int64)), len(piece[1]) - width + 1)
                for k, a in here:
                    inside[k].append((a, answer))
        whole = copied(rows, wanted)
        spans, kept = [], []
        for k, text in enumerate(rows["text"]):
            gone = np.full(len(text), whole[k] and len(text) >= width)
            if inside[k]:
                size = np.array([len(f) // 8 for _, f in inside[k]])
                skipped = np.array([a for a, _ in inside[k]]) - np.cumsum(size) + size
                earlier = np.frombuffer(b"".join(f for _, f in inside[k]), np.int64) < ids[k]
                hit = (np.arange(len(earlier)) + np.repeat(skipped, size))[earlier]
                edge = np.zeros(len(text) + 1, np.int64)
                edge[hit] += 1
                edge[hit + width] -= 1
                gone = np.cumsum(edge[:-1]) > 0
            turn = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(turn[::2], turn[1::2])])
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        return pd.DataFrame({"doc_id": ids, "n_bytes": [len(t) for t in rows["text"]], "spans": spans, "kept": kept})

    by_block = dealt.groupBy("block")
    listed = by_block.cogroup(copies.groupBy("block")).applyInPandas(
        anchors, "share bigint, block bigint, anchors binary, several binary")
    wanted = listed.groupBy("share").applyInPandas(shared, "block bigint, anchors binary") \
        .unionByName(copies, allowMissingColumns=True)
    texts = by_block.cogroup(wanted.groupBy("block")).applyInPandas(
        stretches, "share bigint, block bigint, number bigint, anchor bigint, stretch binary, doc bigint")
    firsts = texts.groupBy("share").applyInPandas(compare, "block bigint, number bigint, firsts binary")
    replies = wanted.unionByName(firsts, allowMissingColumns=True)

    def finish(key: tuple, rows: pd.DataFrame, reply: pd.DataFrame) -> pd.DataFrame:
        answers = reply["number"].notna()
        return strip(key, rows, reply[~answers], reply[answers].astype({"number": "int64"}))

    return by_block.cogroup(replies.groupBy("block")).applyInPandas(
        finish, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")


def stripped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 50-byte passages of earlier ones: sizes, removed runs and a digest of what is left."""
    stripped = strip_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return stripped.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                           F.sha2("kept", 256).alias("kept_sha256"))
