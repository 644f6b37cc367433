"""Stream state kept as a table of key buckets, one version per micro-batch.

A batch rewrites only the buckets that hold its keys, into a folder of its own:
``<root>/data/v=<batch id>/key_bucket=<n>``.  Its manifest then lists the current
folder of every bucket.  Readers take the newest complete manifest, so they
never see a half-written version, and a replayed batch starts from the manifest
before it and writes the same content again.

Folders that no manifest in use lists any more are named by
:func:`superseded_folders`; removing them is left to the owner of the storage.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

BUCKETS = 32


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, ascending."""
    jvm, path, fs = _fs(spark, f"{root}/manifests")
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def read_manifest(spark: SparkSession, root: str, before: int | None = None) -> dict | None:
    """The newest complete manifest (below ``before`` when given): ``schema`` and each bucket's folder."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return json.loads(spark.read.text(f"{root}/manifests/v={versions[-1]}").first()[0]) if versions else None


def _read_folders(spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The table at its newest complete version (below ``before`` when given), or None."""
    manifest = read_manifest(spark, root, before)
    if manifest is None:
        return None
    return _read_folders(spark, T.StructType.fromJson(manifest["schema"]), [f for f in manifest["folders"] if f])


def merge_batch(batch: DataFrame, keys: list[str], newest: Callable[[DataFrame], DataFrame], root: str, version: int,
                buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the table under ``root`` as ``version``.

    ``newest`` reduces rows to one per ``keys``; it is applied to the batch
    and then to the batch with the rows of the buckets that it touches.
    ``buckets`` counts for a new table only.
    """
    spark = batch.sparkSession
    manifest = read_manifest(spark, root, before=version)
    folders = manifest["folders"] if manifest else [None] * buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(len(folders)))
    rows = newest(batch).cache()
    try:
        touched = [row[0] for row in rows.select(bucket).distinct().collect()]
        before = [folders[b] for b in touched if folders[b]]
        merged = newest(_read_folders(spark, rows.schema, before).unionByName(rows)) if before else rows
        target = f"{root}/data/v={version}"
        (merged.withColumn("key_bucket", bucket).repartition("key_bucket")
         .write.mode("overwrite").partitionBy("key_bucket").parquet(target))
        for b in touched:
            folders[b] = f"{target}/key_bucket={b}"
        text = json.dumps({"schema": rows.schema.jsonValue(), "folders": folders})
        spark.range(1).select(F.lit(text)).coalesce(1).write.mode("overwrite").text(f"{root}/manifests/v={version}")
    finally:
        rows.unpersist()


def superseded_folders(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Bucket folders that the newest ``keep`` versions don't use."""
    versions = committed_versions(spark, root)
    listed = {v: {f for f in read_manifest(spark, root, before=v + 1)["folders"] if f} for v in versions}
    used = set().union(*(listed[v] for v in versions[-keep:]))
    return sorted(set().union(*listed.values()) - used)
