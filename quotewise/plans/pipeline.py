"""The scheduled end-to-end run: ingest, standardize, publish.

A run date has its own landed files, rejects and store version under the run
folder.  The ingest and the store version are complete once their ``_SUCCESS``
files exist, which Spark writes last; resuming a stopped run skips what is
complete.  The catalog tables hold one run date at a time, so a run that has
not published yet always standardizes its own files again.  Every step
replaces whole files, tables or folders: a resumed or repeated run lands,
curates and publishes exactly the same documents -- none lost, none doubled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.functions.status import status_keys, status_values_json
from quotewise.operators import publish as p
from quotewise.operators import snapshots as s
from quotewise.plans.landing import _watched_documents, ingest, standardize
from quotewise.schemas import QUOTE_COLUMNS
from quotewise.session import fresh_folder, work_database
from quotewise.sources.landing import read_landed
from quotewise.sources.tables import read_table


def _done(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def landed_files(spark: SparkSession, landing: str, run_date: str) -> DataFrame:
    """A run's landed documents as path, symbol, country, run_date and content."""
    docs = read_landed(spark, f"{landing}/{run_date}", ["country", "symbol"])
    return docs.select("path", "symbol", "country", F.to_date(F.lit(run_date)).alias("run_date"),
                       F.col("document").alias("content"))


def patch_from_curated(curated: DataFrame) -> DataFrame:
    """Store patch (key, doc) from typed curated rows, newest run per instrument."""
    newest = s.newest_per_instrument(curated, ["trade_date"] + QUOTE_COLUMNS + ["description"])
    values = status_values_json(*[F.col(c) for c in ["trade_date"] + QUOTE_COLUMNS])
    doc = s.status_doc(status_keys(), values, F.col("description"))
    return newest.select(s.store_key(F.col("symbol"), F.col("country")).alias("key"),
                         doc.alias("doc"))


def daily_refresh_run(spark: SparkSession, base_dir: str, run_folder: str, run_date: str,
                      database: str) -> DataFrame:
    """Run (or resume) every stage for ``run_date``; return the new store."""
    landing, rejects = f"{run_folder}/landing", f"{run_folder}/rejects"
    published = f"{run_folder}/store/run_date={run_date}"
    if not _done(spark, f"{rejects}/run_date={run_date}"):
        docs, missing = _watched_documents(spark, base_dir)
        ingest(docs, missing, landing, rejects, run_date)
    if not _done(spark, published):
        names = standardize(landed_files(spark, landing, run_date), database)
        patch = patch_from_curated(spark.table(names["curated"]))
        store = read_table(spark, base_dir, "published_store")
        p.apply_patch(store, patch).write.mode("overwrite").parquet(published)
    return spark.read.parquet(published).select("key", "doc", "source")


def daily_refresh(spark: SparkSession, base_dir: str, run_date: str | None = None,
                  folder: str | None = None, database: str | None = None) -> DataFrame:
    """Ingest the watchlist's latest snapshots, standardize them, publish them."""
    day = run_date or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    run_folder = folder or fresh_folder(spark, f"daily-{day}")
    db = database or work_database(spark, "daily")
    return daily_refresh_run(spark, base_dir, run_folder, day, db)
