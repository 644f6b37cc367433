"""Streaming jobs equal their batch results for any batch split and restart."""

import os

from pyspark.sql import functions as F

from quotewise.operators import quotes, snapshots
from quotewise.plans.landing import _files
from quotewise.plans.quotes import latest_quote_per_instrument
from quotewise.session import fresh_folder
from quotewise.streaming import refresh
from quotewise.streaming.versions import merge_batch, read_manifest, read_version, superseded_folders
from quotewise.sources.tables import read_table
from tests.conftest import data_dir, rows_of


def _stage_parts(df, folder, name, parts):
    """Write ``df`` as ``parts`` Parquet files named like table ``name``."""
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        part.coalesce(1).write.parquet(f"{folder}/tmp{i}")
        src = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.makedirs(f"{folder}/in{i}")
        os.rename(f"{folder}/tmp{i}/{src}", f"{folder}/in{i}/{name}.parquet")


def test_latest_quotes_stream_survives_restart(spark):
    root = fresh_folder(spark, "stream-test")
    table = read_table(spark, data_dir(), "quote_history")
    _stage_parts(table, root, "quote_history", 3)
    target, ckpt = f"{root}/table", f"{root}/ckpt"
    # First run sees two files; the restart sees the third and the repeats.
    for visible in (["in0", "in1"], ["in0", "in1", "in2"]):
        stream = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1)
                  .option("pathGlobFilter", "quote_history.parquet")
                  .option("recursiveFileLookup", "true")
                  .parquet(f"{root}/{{{','.join(visible)}}}"))
        refresh.maintain_latest_quotes(stream, target, ckpt)
    got = read_version(spark, target).select(*refresh.LATEST[:-1])
    want = latest_quote_per_instrument(spark, data_dir()).drop("fetch_id")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_a_small_batch_rewrites_only_its_buckets(spark):
    root = fresh_folder(spark, "buckets")
    rows = spark.range(500).select(F.col("id").cast("string").alias("key"), F.lit(0).alias("n"))

    def merge(batch, version):
        merge_batch(batch, ["key"], lambda df: df.groupBy("key").agg(F.max("n").alias("n")), root, version, buckets=16)
    merge(rows, 0)
    before = read_manifest(spark, root)["folders"]
    assert len(set(before)) == 16
    change = spark.createDataFrame([("7", 5), ("new", 1), ("8", -1)], "key string, n int")
    for _ in range(2):  # The second time is a replay.
        merge(change, 1)
        after = read_manifest(spark, root)["folders"]
        assert 1 <= sum(a != b for a, b in zip(after, before)) <= 3
        got = dict(read_version(spark, root).collect())
        assert (len(got), got["7"], got["8"], got["new"]) == (501, 5, 0, 1)
    assert superseded_folders(spark, root) == []
    assert set(superseded_folders(spark, root, keep=1)) == set(before) - set(after)
    merge(change.limit(0), 2)
    assert read_version(spark, root).count() == 501


def test_an_empty_stream_has_an_empty_table(spark):
    root = fresh_folder(spark, "empty-stream")
    merge_batch(spark.createDataFrame([], "key string, n int"), ["key"], lambda df: df, root, 0)
    assert read_version(spark, root).columns == ["key", "n"]
    assert read_version(spark, root).count() == 0


def test_refresh_stream_matches_batch_patch(spark):
    got = refresh.incremental_refresh_stream(spark, data_dir())
    want = snapshots.publish_patch(_files(spark, data_dir()).select("path", "content"))
    assert rows_of(got.collect()) == rows_of(want.select("key", "run_date", "doc").collect())


def test_quarantine_stream_matches_batch(spark):
    got = refresh.stream_landing_quarantine(spark, data_dir())
    want = snapshots.quarantine(_files(spark, data_dir()).select("path", "content")) \
        .where(F.col("reason").isNotNull())
    assert rows_of(got.collect()) == rows_of(want.collect())
