"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes all documents that its predecessor kept and returns them with
the same columns; the last one returns token ids in place of texts.  ``run``
writes every stage's result to shared storage before the next one reads it, so
a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.llm import byte_pairs, contamination, near_duplicates, secrets, toxicity
from quotewise.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxic grade, by a model fitted on the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies, and one of rows repeated exactly."""
    copies = near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Texts are tested and removed by their own digest, so rows without an id are tested too.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    leaks = contamination.benchmark_leaks(keyed.select(F.col("_text_key").alias("doc_id"), "text"),
                                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_text_key")).distinct(), "_text_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a marker in place of each secret."""
    found = secrets.find_secrets(docs, spans_column="_secrets")
    return found.withColumn("text", secrets.redact(F.col("text"), F.col("_secrets"))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``token_ids`` in place of ``text``."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    return byte_pairs.encode(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
