"""Judge documents by their share of content lines, found by sequence labelling.

A linear-chain conditional random field labels every line as content or
boilerplate from the look of the line and from its neighbours.  Viterbi
decoding gives the best labelling of the whole document, and the words in content
lines decide whether the document stays.  Simple rules on the text as a whole come first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparkwright.llm import arrow, labelled, textbytes
from sparkwright.session import read_table

SYMBOLS = b"#*$%&|<>"
BINS = 8
FEATURES = 9
BOILERPLATE, CONTENT = 0, 1

_KINDS = np.zeros((6, 256), np.uint8)  # letters, upper case, digits, symbols, marks, white space
_KINDS[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[1, 65:91] = 1
_KINDS[2, 48:58] = 1
_KINDS[3, list(SYMBOLS)] = 1
_KINDS[4, [c for c in range(33, 127) if not chr(c).isalnum() and c not in SYMBOLS]] = 1
_KINDS[5, [32, *range(9, 14)]] = 1


def base_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words inside repeated five-word windows."""
    hashes, _ = textbytes.words(text)
    n_words = len(hashes)
    squeezed = text.translate(None, b" \t\n\x0b\x0c\r")
    word_chars = int(((np.frombuffer(squeezed, np.uint8) & 0xC0) != 0x80).sum())
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    repeated = 0
    if n_words >= 6:
        windows = textbytes.ngrams(hashes, 5)
        _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
        twice = (counts[inverse] > 1).astype(np.int64)
        edges = np.zeros(n_words + 1, np.int64)
        edges[:len(twice)] += twice
        edges[5:] -= twice
        repeated = int((np.cumsum(edges[:-1]) > 0).sum())
    return n_words, word_chars, n_symbols, len(lines) - len(set(lines)), repeated


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``FEATURES`` bin numbers for each line with a word, and the number of words in it."""
    raw = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    if not raw:
        return np.zeros((0, FEATURES), np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    sizes = np.array([len(line) + 1 for line in raw])
    starts = np.cumsum(sizes) - sizes
    letters, upper, digits, symbols, marks, blanks = (np.add.reduceat(k[data], starts, dtype=np.int64) for k in _KINDS)
    words = np.array([len(line.split()) for line in raw])
    distinct = np.array([len(set(line.split())) for line in raw])
    solid = np.maximum(sizes - blanks, 1)

    def share(part: np.ndarray, whole: np.ndarray, steep: float = 1.0) -> np.ndarray:
        return np.minimum((part / np.maximum(whole, 1)) ** steep * BINS, BINS - 1).astype(np.int64)

    seen: set[bytes] = set()
    again = np.array([line in seen or seen.add(line) is not None for line in raw], np.int64)
    place = np.minimum(np.arange(len(raw)), 2) + 3 * (np.arange(len(raw)) == len(raw) - 1)
    columns = [np.minimum(np.log2(words + 1), BINS - 1).astype(np.int64), share(upper, letters), share(digits, solid, 0.5),
               share(symbols, solid, 0.5), share(marks, solid, 0.5), share(words - distinct, words),
               np.clip(solid // np.maximum(words, 1) // 2, 0, BINS - 1), again, place]
    return np.stack(columns, axis=1) + np.arange(FEATURES) * BINS, words


@dataclass(frozen=True)
class Chain:
    """Weights of the field: by feature bin and label, and by label and next label."""

    emission: np.ndarray
    transition: np.ndarray

    def labels(self, found: np.ndarray) -> np.ndarray:
        """Most likely labels of a document's lines (Viterbi)."""
        scores = self.emission[found].sum(axis=1)
        best, back = scores[0], []
        for row in scores[1:]:
            options = best[:, None] + self.transition
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + row
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return np.array(path[::-1])


def expectations(scores: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each line, and expected counts of label pairs (forward and backward sums).

    ``scores`` holds sequences of one length: sequence, line, label.
    """
    potential, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(transition)
    ahead, behind = potential.copy(), np.ones_like(potential)
    for i in range(scores.shape[1]):
        if i:
            ahead[:, i] *= ahead[:, i - 1] @ move
        ahead[:, i] /= ahead[:, i].sum(axis=1, keepdims=True)
    for i in range(scores.shape[1] - 2, -1, -1):
        behind[:, i] = (potential[:, i + 1] * behind[:, i + 1]) @ move.T
        behind[:, i] /= behind[:, i].sum(axis=1, keepdims=True)
    single = ahead * behind
    single /= single.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (potential[:, 1:] * behind[:, 1:])[:, :, None, :]
    return single, (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def spliced(kinds: list[list[np.ndarray]], run: int, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Training sequences of ``length`` lines in which labels change, and their labels.

    ``kinds`` lists the line features of bad and of good documents.  They are cut into runs
    of ``run`` lines on average, and runs of both kinds take turns.  The kind with fewer
    runs is gone through again, so both weigh about the same.
    """
    random = np.random.default_rng(seed)
    runs: list[list[np.ndarray]] = []
    for docs in kinds:
        pieces = [piece for found in docs for piece in np.split(found, np.flatnonzero(random.random(len(found) - 1) < 1 / run) + 1)]
        runs.append([pieces[i] for i in random.permutation(len(pieces))])
    turns = [(label, runs[label][i % len(runs[label])]) for i in range(max(map(len, runs))) for label in (BOILERPLATE, CONTENT)]
    found = np.concatenate([piece for _, piece in turns])
    labels = np.concatenate([np.full(len(piece), label) for label, piece in turns])
    whole = -(-len(found) // length) * length
    return np.resize(found, (whole // length, length, FEATURES)), np.resize(labels, (whole // length, length))


def fit(sample: DataFrame, rounds: int = 100, rate: float = 0.5, decay: float = 1e-3, run: int = 4, length: int = 32) -> Chain:
    """Fit the field on a bounded sample with ``text`` and ``label`` (1 good, 0 bad).

    No line has a label of its own: lines of good documents count as content, those of
    bad ones as boilerplate.  A look that both kinds share gets little weight, and its
    neighbours decide.  The field learns from spliced sequences, in which good
    and bad runs take turns, so it can tell both in one text.  Adaptive gradient steps on
    the regularised likelihood.  Without lines of both kinds, every line counts as content.
    """
    rows = arrow.with_columns(sample.select("doc_id", "text", "label"), lambda texts: [
        [line_features(t)[0].astype(np.int16).tobytes() for t in texts]], "found binary").select("doc_id", "found", "label")
    kinds: list[list[np.ndarray]] = [[], []]
    for r in rows.orderBy("doc_id", "found").toLocalIterator():
        if r.found:
            kinds[r.label].append(np.frombuffer(r.found, np.int16).reshape(-1, FEATURES).astype(np.int64))
    emission, transition = np.zeros((FEATURES * BINS, 2)), np.zeros((2, 2))
    if not all(kinds):
        emission[:, CONTENT] = 1e-3
        return Chain(emission, transition)
    found, labels = spliced(kinds, run, length)
    truth = np.eye(2)[labels]
    moves = np.einsum("sia,sib->ab", truth[:, :-1], truth[:, 1:])
    speed = [np.full(emission.shape, 1e-8), np.full(transition.shape, 1e-8)]
    for _ in range(rounds):
        single, pairs = expectations(emission[found].sum(axis=2), transition)
        gap = (truth - single).reshape(-1, 2) / labels.size
        seen = found.reshape(-1, FEATURES)
        pull = np.stack([np.bincount(seen.ravel(), np.repeat(gap[:, k], FEATURES), FEATURES * BINS) for k in (0, 1)], axis=1)
        for weights, slope, total in zip((emission, transition), (pull - decay * emission, (moves - pairs) / labels.size - decay * transition), speed):
            total += slope ** 2
            weights += rate * slope / np.sqrt(total)
    return Chain(emission, transition)


def judge(docs: DataFrame, chain: Chain, min_content: float = 0.5) -> DataFrame:
    """Add counts, ``base_failed``, ``content_share``, line ``labels`` and ``kept`` to documents.

    A text fails the base rules with fewer than ten words or with over a fifth
    of them in repeated five-word windows.  Of the others, those with at least
    ``min_content`` of their words in content lines are kept.  Null counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def compute(texts: list[bytes]) -> list:
        rows = []
        for text in texts:
            counts = base_counts(text)
            failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
            found, words = line_features(text)
            labels = shared.value.labels(found) if len(found) else np.zeros(0, np.int64)
            content = float(words[labels == CONTENT].sum() / max(words.sum(), 1))
            rows.append((*counts, failed, content, labels.tolist(), not failed and content >= min_content))
        return list(zip(*rows)) or [()] * 9

    return arrow.with_columns(docs, compute, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                              "n_repeat_words bigint, base_failed boolean, content_share double, labels array<int>, kept boolean")


def content_decisions(spark: SparkSession, root: str, max_docs: int = 1500) -> DataFrame:
    """Counts, content share and verdict for every document, by a field fitted on at most ``max_docs`` labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    chain = fit(labelled.training_sample(docs, read_table(spark, root, "labels"), "quality", max_docs, 5, 0))
    return judge(docs, chain).drop("text", "labels")
