"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int, where: Column | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``size`` labelled documents, drawn by a hash of their ids.

    Only the drawn ids are joined with the documents, so no text is shuffled.
    """
    drawn = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (F.lit(True) if where is None else where))
    drawn = drawn.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id", F.lit(3)), "label").limit(size)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def fitted(sample: DataFrame, fit: Callable[[list[str], np.ndarray], bytes]) -> bytes:
    """The model that ``fit`` makes of a sample's texts and labels, in one task.

    Without any labelled document, ``fit`` gets none and returns its default model.
    """
    def run(batches):
        import pyarrow as pa
        texts, labels = [], []
        for batch in batches:
            texts += [text or "" for text in batch.column("text").to_pylist()]
            labels += batch.column("label").to_pylist()
        order = sorted(range(len(texts)), key=lambda row: (texts[row], labels[row]))
        model = fit([texts[row] for row in order], np.array([labels[row] for row in order], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])
    model = sample.repartition(1).mapInArrow(run, "model binary").first()
    return model[0] if model else fit([], np.zeros(0, np.int64))
