"""Text quality by compression with dictionaries of good and bad text.

A text shrinks more with a zstandard dictionary built from texts like it.  The
difference of both compressed sizes, as a share of the text's own size, is
calibrated to the chance that the text is labelled good.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.llm.labelled import fitted, labelled_sample
from quotewise.llm.words import text_blocks

#: Labelled documents that the dictionaries and the calibration are fitted on.
SAMPLE = 12_000

DICTIONARY_BYTES = 64 << 10

#: Bytes compressed at a time: the whole text is, but in pieces that lean on the dictionary.
PIECE = 4 << 10

GOOD_FROM = 0.3


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at:at + PIECE] for at in range(0, len(data), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=3).as_bytes()
    except zstandard.ZstdError:  # too few or too short texts to find repeats in
        return b"".join(pieces)[:DICTIONARY_BYTES]


class Compressors:
    """Compresses texts with both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(data) if data else None) for data in (good, bad))

    def difference(self, text: str) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        pieces = _pieces(text)
        sizes = [sum(len(side.compress(piece)) for piece in pieces) for side in (self.bad, self.good)]
        return (sizes[0] - sizes[1]) / max(sum(map(len, pieces)), 16)


def _calibration(values: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic function from differences to chances (Newton steps)."""
    inputs = np.stack([values, np.ones(len(values))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (good - chance) - 1e-3 * found
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        found = found + np.clip(np.linalg.solve(bend, slope), -20, 20)
    return float(found[0]), float(found[1])


def _fit(texts: list[str], good: np.ndarray) -> bytes:
    """Dictionaries from every other text, the calibration from the rest."""
    order = np.random.default_rng(1).permutation(len(texts))
    build, rest = order[::2], order[1::2]
    data = [_dictionary([texts[row] for row in build if good[row] == kind]) for kind in (1, 0)]
    sides = Compressors(*data)
    line = _calibration(np.array([sides.difference(texts[row]) for row in rest]), good[rest]) if len(rest) else (0.0, 0.0)
    return pickle.dumps((data, line))


def train_quality(documents: DataFrame, labels: DataFrame) -> bytes:
    """A model fitted on at most :data:`SAMPLE` documents that ``labels.quality`` marks good (1) or bad (0)."""
    return fitted(labelled_sample(documents, labels, "quality", SAMPLE), _fit)


def score_quality(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every row; null and empty texts get the calibration's offset."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, (slope, offset) = pickle.loads(model)
        sides = Compressors(*data)
        for batch in text_blocks(batches, "text"):
            values = np.array([sides.difference(text or "") for text in batch.column("text").to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(slope * values + offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    frame = documents.select("doc_id", "text")
    return frame.mapInArrow(run, f"doc_id {frame.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw a fifth of the labels."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(~held_out)
    return score_quality(documents, train_quality(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
