"""Jobs that publish to, compare with, or reshape the key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.functions.documents import document_items, document_members
from quotewise.operators import publish as p
from quotewise.operators import snapshots as s
from quotewise.operators.catalog import saved_result
from quotewise.session import fresh_folder
from quotewise.sources.tables import read_table


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "published_store")


def _patch(spark: SparkSession, base_dir: str) -> DataFrame:
    return s.publish_patch(read_table(spark, base_dir, "landed_files").select("path", "content"))


def publish(store: DataFrame, patch: DataFrame, folder: str) -> DataFrame:
    """Write the store after the patch as a new version folder; return it.

    Versions are never overwritten in place, so readers of the previous
    version are unaffected and a replay writes an identical version.
    """
    p.apply_patch(store, patch).write.mode("overwrite").parquet(folder)
    return store.sparkSession.read.parquet(folder).select("key", "doc", "source")


def publish_snapshots(spark: SparkSession, base_dir: str,
                      folder: str | None = None) -> DataFrame:
    """Publish each instrument's newest valid snapshot; keep all other keys."""
    return publish(_store(spark, base_dir), _patch(spark, base_dir),
                   folder or fresh_folder(spark, "store"))


def store_patch_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify each patch key as new, changed or unchanged against the store."""
    return p.diff_patch(_store(spark, base_dir), _patch(spark, base_dir))


def deliver_store_patch(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """What became of every document of the patch sent to the hosted store, saved as a ledger table."""
    ledger = p.delivery_ledger(_patch(spark, base_dir), read_table(spark, base_dir, "store_replies"))
    return saved_result(ledger, "delivery", table)


def map_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per top-level member of each object document; nested values stay whole."""
    members = _store(spark, base_dir).select("key", F.explode(document_members("doc")).alias("member"))
    return members.select("key", "member.name", "member.value")


def render_pipe_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document as one pipe-delimited line of its keys, elements or value."""
    docs = _store(spark, base_dir).select("key", document_items("doc").alias("items"))
    return docs.where(F.col("items").isNotNull()).select("key", s.pipe_line(F.col("items")).alias("line"))
