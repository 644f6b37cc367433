"""Toxicity grades by cumulative-link ordinal regression on byte n-grams.

The chance that a text's grade exceeds k is a logistic function of its score
minus the k-th threshold.  All thresholds share the score's weights, so each
grade's examples teach every other.  The output is the expected grade.
N-grams are told apart exactly, so a long text holds none by chance.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotewise.llm.labelled import fitted, labelled_sample
from quotewise.llm.words import text_blocks

#: Labelled documents that the weights are fitted on.
SAMPLE = 8_000

#: Lengths of the n-grams in bytes, 7 at most, and the bits of the table that rules out most n-grams without a weight.
WIDTHS, TABLE_BITS = (5, 7), 18

#: Texts that an n-gram must be in to count.
MIN_TEXTS = 5

#: Standard deviations by which an n-gram's shares must differ, and the squared weights' penalty.
MIN_DEVIATIONS, PENALTY = 6.0, 1.0

#: Grades above 0 that toxic examples are dealt into.
TOXIC_GRADES = 3

#: Texts at or above this expected grade count as toxic.
TOXIC_FROM = 0.5

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of a whole text, with A-Z lower-cased, as numbers.

    A number holds the n-gram's bytes and their count.  Its product with an odd
    factor is as unique, and spread over the whole range.
    """
    data = _FOLD[np.frombuffer(f" {text} ".encode(), np.uint8)].astype(np.uint64)
    grams, found = data, [data[:0]]
    for width in range(2, max(WIDTHS) + 1):
        grams = grams[:-1] << np.uint64(8) | data[width - 1:]
        if width in WIDTHS:
            found.append((grams | np.uint64(width << 56)) * _SPREAD)
    return np.concatenate(found)


def features(text: str) -> np.ndarray:
    """The distinct n-grams of a text, ascending."""
    return np.unique(ngrams(text))


def places(known: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where each n-gram is in an ascending list, or -1."""
    if not len(known):
        return np.full(len(grams), -1)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, at, -1)


class Weights:
    """Weights of n-grams; all others weigh 0."""

    def __init__(self, known: np.ndarray, values: np.ndarray):
        self.known, self.values = known, np.append(values, 0.0)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[known >> np.uint64(64 - TABLE_BITS)] = True

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        return self.values[places(self.known, grams)]

    def score(self, text: str) -> float:
        """The sum over a text's distinct n-grams."""
        grams = ngrams(text)
        return float(self[np.unique(grams[self.table[grams >> np.uint64(64 - TABLE_BITS)]])].sum())


def text_counts(rows: list[np.ndarray], positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of :data:`MIN_TEXTS` texts or more, and how many other and positive texts hold each.

    They are counted a sixteenth of their range at a time, which bounds the memory.
    """
    edges = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
    cuts = [[0, *np.searchsorted(row, edges), len(row)] for row in rows]
    known, counts = [], []
    for part in range(16):
        pieces = [row[cut[part]:cut[part + 1]] for row, cut in zip(rows, cuts)]
        grams, total = np.unique(np.concatenate(pieces), return_counts=True)
        grams, total = grams[total >= MIN_TEXTS], total[total >= MIN_TEXTS]
        marked, held = np.unique(np.concatenate([piece for piece, mark in zip(pieces, positive) if mark] or [grams[:0]]),
                                 return_counts=True)
        inside = np.append(held, 0)[places(marked, grams)]
        known.append(grams)
        counts.append(np.stack([total - inside, inside]))
    return np.concatenate(known), np.concatenate(counts, axis=1)


def toxic_grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades of examples that are only marked toxic or not.

    Toxic examples are ranked by how many n-grams they hold that toxic texts
    hold ten times as often as others, and dealt into equal grades above 0.
    """
    known, seen = text_counts(rows, toxic > 0)
    rate = [(count + 0.5) / (np.sum(toxic == kind) + 1) for kind, count in enumerate(seen)]
    telling = known[(rate[1] > 10 * rate[0]) & (seen[1] >= MIN_TEXTS)]
    held = np.array([np.sum(places(telling, row) >= 0) for row in rows])
    grades = np.zeros(len(rows), np.int64)
    ranked = np.flatnonzero(toxic)[np.argsort(held[toxic > 0], kind="stable")]
    grades[ranked] = 1 + np.arange(len(ranked)) * TOXIC_GRADES // max(len(ranked), 1)
    return grades


def telling_features(rows: list[np.ndarray], positive: np.ndarray) -> np.ndarray:
    """The n-grams whose share of positive texts differs clearly from that of others."""
    sizes = [max(np.sum(positive == kind), 1) for kind in (False, True)]
    known, counts = text_counts(rows, positive)
    shared = (counts[0] + counts[1] + 1) / (sum(sizes) + 2)
    error = np.sqrt(shared * (1 - shared) * (1 / sizes[0] + 1 / sizes[1]))
    return known[np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) > MIN_DEVIATIONS * error]


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = 300) -> tuple[Weights, np.ndarray]:
    """Weights and ascending thresholds that maximise the cumulative-link likelihood.

    Only telling n-grams get a weight.
    """
    top = max(int(grades.max(initial=0)), 1)
    chosen = telling_features(rows, grades > 0)
    held = [found[found >= 0] for found in (places(chosen, row) for row in rows)]
    index, owner = np.concatenate(held), np.repeat(np.arange(len(rows)), [len(found) for found in held])
    shares = np.clip((grades[:, None] > np.arange(top)).mean(axis=0), 1e-4, 1 - 1e-4)
    weights, thresholds = np.zeros(len(chosen)), -np.log(shares / (1 - shares))
    mean, spread = np.zeros(len(chosen) + top), np.zeros(len(chosen) + top)
    at = np.arange(len(rows))
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[index], len(rows))
        passed = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))
        # A grade's chance is the difference of neighbouring chances to pass a threshold.
        chances = np.concatenate([np.ones((len(rows), 1)), passed, np.zeros((len(rows), 1))], axis=1)
        own = np.maximum(chances[at, grades] - chances[at, grades + 1], 1e-9)
        slopes = chances * (1 - chances)
        upper, lower = slopes[at, grades] / own, slopes[at, grades + 1] / own
        by_threshold = np.zeros((len(rows), top + 2))
        by_threshold[at, grades] -= upper
        by_threshold[at, grades + 1] += lower
        slope = np.concatenate([np.bincount(index, (upper - lower)[owner], len(chosen)) - PENALTY * weights,
                                by_threshold[:, 1:-1].sum(axis=0)]) / len(rows)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = 0.03 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights = weights + move[:len(chosen)]
        thresholds = np.maximum.accumulate(thresholds + move[len(chosen):])
    return Weights(chosen, weights), thresholds


def _fit(texts: list[str], toxic: np.ndarray) -> bytes:
    rows = [features(text) for text in texts] or [np.zeros(0, np.uint64)]
    toxic = toxic if len(toxic) else np.zeros(1, np.int64)
    weights, thresholds = fit_ordinal(rows, toxic_grades(rows, toxic))
    out = io.BytesIO()
    np.savez(out, known=weights.known, values=weights.values[:-1], thresholds=thresholds)
    return out.getvalue()


def train_toxicity(documents: DataFrame, labels: DataFrame) -> bytes:
    """A model fitted on at most :data:`SAMPLE` documents that ``labels.toxic`` marks."""
    return fitted(labelled_sample(documents, labels, "toxic", SAMPLE), _fit)


def _severity(batch: pa.RecordBatch, fit: dict[str, np.ndarray]) -> np.ndarray:
    weights = Weights(fit["known"], fit["values"])
    scores = np.array([weights.score(text or "") for text in batch.column("text").to_pylist()])
    return (1 / (1 + np.exp(-np.clip(scores[:, None] - fit["thresholds"], -500, 500)))).sum(axis=1)


def score_toxicity(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``severity`` (expected grade, from 0) and ``toxic`` of every row.

    Null and empty texts are scored by the thresholds alone, which is far below
    toxic in any usual training set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = dict(np.load(io.BytesIO(model)))
        for batch in text_blocks(batches, "text"):
            severity = _severity(batch, fit)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(severity), pa.array(severity >= TOXIC_FROM)],
                ["doc_id", "severity", "toxic"])
    frame = documents.select("doc_id", "text")
    return frame.mapInArrow(run, f"doc_id {frame.schema['doc_id'].dataType.simpleString()}, severity double, toxic boolean")


def without_toxic(documents: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``documents`` that aren't toxic, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = dict(np.load(io.BytesIO(model)))
        for batch in text_blocks(batches, "text"):
            yield batch.filter(pa.array(_severity(batch, fit) < TOXIC_FROM))
    return documents.mapInArrow(run, documents.schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return score_toxicity(documents, train_toxicity(documents, spark.read.parquet(f"{base_dir}/labels.parquet")))
