"""Find toxic passages as maximal scoring segments and score documents by them.

Every word has a log-odds score between toxic and other documents, with the
whole corpus as Dirichlet prior, so that rare words stay near zero.  A
linear scan finds all maximal segments of positive total.  How high the best
segment of a harmless text of given length gets follows an extreme-value law; a
segment counts by how far it exceeds that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm import arrow, labelled, textbytes
from sparkwright.llm.quality import _logistic
from sparkwright.session import read_table

BITS = 18
FOLDS, HELD_OUT = 5, 0
#: Marks become spaces, so that a word scores alike before a comma; letters are lower-cased.
_PLAIN = bytes(32 if 0x21 <= c < 0x7F and not chr(c).isalnum() else c + 32 if 65 <= c <= 90 else c for c in range(256))


def slots(text: bytes) -> np.ndarray:
    """Table place of each word of a text, in order."""
    return (textbytes.words(text.translate(_PLAIN))[0] >> np.uint64(64 - BITS)).astype(np.int64)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total), left to right, in linear time.

    Neighbouring scores of one sign are summed first.  Each candidate keeps the
    running totals at its two ends; a new one is merged with the nearest earlier
    candidate that starts lower, as long as that one also ends lower.
    """
    if not (scores > 0).any():
        return []
    starts = np.flatnonzero(np.r_[True, (scores[1:] > 0) != (scores[:-1] > 0)])
    totals = np.add.reduceat(scores, starts).tolist()
    ends = [*starts[1:].tolist(), len(scores)]
    kept: list[tuple[int, int, float, float]] = []
    running = 0.0
    for start, end, total in zip(starts.tolist(), ends, totals):
        low, running = running, running + total
        if total <= 0:
            continue
        high = running
        while True:
            k = len(kept) - 1
            while k >= 0 and kept[k][2] >= low:
                k -= 1
            if k < 0 or kept[k][3] >= high:
                break
            start, low = kept[k][0], kept[k][2]
            del kept[k:]
        kept.append((start, end, low, high))
    return [(a, b, high - low) for a, b, low, high in kept]


def spoken(scores: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Scores of a text's words; a word right after itself adds nothing, so stuttering can't pile up."""
    out = scores[found]
    out[1:][found[1:] == found[:-1]] = min(0.0, float(scores.min(initial=0.0)))
    return out


@dataclass(frozen=True)
class Model:
    """Word scores, the extreme-value law of harmless texts, and the logistic curve of the final score."""

    scores: np.ndarray
    scale: float
    location: float
    slope: float
    shift: float

    def passages(self, text: bytes) -> list[tuple[int, int, float]]:
        """Segments (first word, word after the last, excess over what a harmless text of this length reaches)."""
        found = slots(text)
        usual = self.location + self.scale * np.log(max(len(found), 1))
        return [(a, b, s - usual) for a, b, s in maximal_segments(spoken(self.scores, found)) if s > usual]

    def evidence(self, text: bytes) -> float:
        return float(np.log1p(sum(e for _, _, e in self.passages(text))))

    def score(self, text: bytes) -> float:
        """Probability (0 to 1) that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.evidence(text) + self.shift, -30, 30))))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each table place occurs, over the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in arrow.utf8(batch.column("text")):
                counts[np.unique(slots(text))] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    total = np.zeros(1 << BITS)
    rows = docs.select("text").mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    return total


def word_scores(counts: np.ndarray, corpus: np.ndarray, strength: float, certainty: float, drift: float) -> np.ndarray:
    """Log-odds of words between two groups of documents (rows of ``counts``), less a steady ``drift``.

    ``strength`` documents' worth of the corpus are added to both groups.  Scores
    within ``certainty`` standard deviations of zero count as zero.
    """
    prior = strength * (corpus + 0.5) / (corpus + 0.5).sum()
    seen = counts + prior
    rest = seen.sum(axis=1, keepdims=True) - seen
    odds = np.log(seen / rest)
    difference = odds[1] - odds[0]
    sure = np.abs(difference) > certainty * np.sqrt((1 / seen).sum(axis=0))
    return (np.where(sure, difference, 0.0) - drift).astype(np.float32)


def fit(sample: DataFrame, corpus: np.ndarray, strength: float = 20_000.0, certainty: float = 4.0,
        drift: float = 0.05) -> Model:
    """Fit word scores and calibration on a bounded sample with ``text`` and ``label`` (1 toxic).

    Each half of the sample is scored by words learned from the other half; that
    gives the extreme-value law and the logistic curve.  The final word
    scores come from the whole sample.  Without examples of both classes every
    score is the smoothed share of toxic ones.
    """
    rows = arrow.with_columns(sample.select("doc_id", "text", "label"), lambda texts: [
        [slots(t).astype(np.int32).tobytes() for t in texts]], "found binary").select("doc_id", "found", "label")
    found, label = [], []
    for r in rows.orderBy("doc_id").toLocalIterator():
        found.append(np.frombuffer(r.found, np.int32))
        label.append(r.label)
    y = np.array(label, dtype=int)
    half = np.arange(len(y)) % 2
    if any(len(set(y[half == k])) < 2 for k in (0, 1)):
        share = (y.sum() + 1) / (len(y) + 2)
        return Model(np.full(1 << BITS, -drift, np.float32), 1.0, 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.zeros((2, 2, 1 << BITS))
    for k, kind, f in zip(half, y, found):
        counts[k, kind, np.unique(f)] += 1
    halves = [word_scores(counts[1 - k], corpus, strength, certainty, drift) for k in (0, 1)]
    segments = [[s for *_, s in maximal_segments(spoken(halves[k], f))] for k, f in zip(half, found)]

    # Gumbel law of the best segment of harmless texts, from its quartiles, after the part that grows with the length.
    best = np.array([max(s, default=0.0) for s in segments])
    length = np.log([max(len(f), 1) for f in found])
    low, middle, high = np.quantile(best[y == 0], [0.25, 0.5, 0.75])
    scale = max(float(high - low) / 1.5725, 0.1)
    location = float(middle - 0.3665 * scale - scale * np.median(length[y == 0]))
    evidence = np.array([np.log1p(sum(max(0.0, x - location - scale * n) for x in s)) for s, n in zip(segments, length)])
    slope, shift = _logistic(evidence, y)
    return Model(word_scores(counts.sum(axis=0), corpus, strength, certainty, drift), scale, location, slope, shift)


def score(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, ``predicted`` (1 at or above ``threshold``) and ``passages`` (first and end word, excess) to documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> list:
        values = [shared.value.score(t) for t in texts]
        spans = [[{"first": a, "end": b, "excess": float(e)} for a, b, e in shared.value.passages(t)] for t in texts]
        return [values, [int(v >= threshold) for v in values], spans]

    return arrow.with_columns(docs, compute, "score double, predicted int, passages array<struct<first:int,end:int,excess:double>>")


def toxicity_scores(spark: SparkSession, root: str, max_docs: int = 16_000) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted and the toxic passages.

    The model is fitted on at most ``max_docs`` labelled documents outside the held-out fold.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    sample = labelled.training_sample(docs, read_table(spark, root, "labels"), "toxic", max_docs, FOLDS, HELD_OUT)
    scored = score(docs, fit(sample, document_frequencies(docs)))
    return scored.select("doc_id", labelled.in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"),
                         "score", "predicted", "passages")
