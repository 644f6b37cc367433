"""Repair of the landing folder: bad snapshot files rebuilt from what was known at their run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.functions.time import next_run_date
from quotewise.operators import snapshots as s
from quotewise.operators.as_of import latest_known
from quotewise.plans.quotes import snapshot_documents
from quotewise.plans.reports import SNAPSHOT_FILES_CTE
from quotewise.schemas import INSTRUMENT, QUOTE_COLUMNS
from quotewise.session import fresh_folder
from quotewise.sources.landing import land_documents
from quotewise.sources.tables import read_table

#: Hour (UTC) at which the daily runs start.
RUN_HOUR = 7


def rebuilt_documents(bad: DataFrame, quotes: DataFrame, profiles: DataFrame, run_hour: int = RUN_HOUR,
                      language: str = "english") -> DataFrame:
    """Add ``outcome`` and the rebuilt ``document`` to files given by path, symbol, country and run_date.

    Only quotes and profiles fetched before the file's run started count.
    ``outcome`` is ``no_history``, ``no_profile`` or ``repaired``.
    """
    known_from = next_run_date(F.col("fetched_at"), run_hour).alias("run_date")
    bars = quotes.select(*INSTRUMENT, known_from, "trade_date", "fetched_at", "fetch_id", *QUOTE_COLUMNS)
    texts = profiles.where(F.col("language") == language).select(*INSTRUMENT, known_from, "fetched_at", "description")
    dated = latest_known(bad, bars, INSTRUMENT, "run_date", ["trade_date", "fetched_at", "fetch_id"], "bar")
    found = latest_known(dated, texts, INSTRUMENT, "run_date", ["fetched_at", "description"], "profile")
    outcome = (F.when(F.col("bar").isNull(), "no_history").when(F.col("profile").isNull(), "no_profile")
               .otherwise("repaired"))
    built = snapshot_documents(found.select("path", *INSTRUMENT, "run_date", outcome.alias("outcome"), "bar.trade_date",
                                            *[f"bar.{c}" for c in QUOTE_COLUMNS], "profile.description"))
    return built.select("path", *INSTRUMENT, "run_date", "outcome",
                        F.when(F.col("outcome") == "repaired", F.col("document")).alias("document"))


def repair_landed_files(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Rebuild every invalid landed snapshot and land it in place of its bad file.

    ``folder`` is the landing root, which holds ``<run date>/<country>/<symbol>.json``
    (default: a new folder).  Valid files and files that can't be repaired
    stay untouched.  Returns each bad file's outcome and document.
    """
    root = folder or fresh_folder(spark, "repaired-landing")
    work = fresh_folder(spark, "landing-repair")
    files = s.inspect_snapshot_files(read_table(spark, base_dir, "landed_files").select("path", "content"))
    files.where(F.col("reason").isNotNull()).select("path", *INSTRUMENT, "run_date").write.parquet(f"{work}/bad")
    rebuilt_documents(spark.read.parquet(f"{work}/bad"), read_table(spark, base_dir, "quote_history"),
                      read_table(spark, base_dir, "profiles")).write.parquet(f"{work}/report")
    rebuilt = spark.read.parquet(f"{work}/report")
    land_documents(rebuilt.where("outcome = 'repaired'"), root, ["run_date", "country", "symbol"])
    return rebuilt.select("path", "outcome", "document")


# Reference SQL (DuckDB dialect): the outcome of each bad file and the values its document holds.
REPAIRED_VALUES_SQL = f"""WITH {SNAPSHOT_FILES_CTE},
bad AS (SELECT path, symbol, country, run_date + INTERVAL 7 HOUR AS started FROM checked WHERE NOT valid),
bars AS (
  SELECT path, arg_max(q, (q.trade_date, q.fetched_at, q.fetch_id)) AS bar FROM bad JOIN quote_history q USING (symbol, country)
  WHERE q.fetched_at AT TIME ZONE 'UTC' < started GROUP BY path),
texts AS (
  SELECT path, max((p.fetched_at, p.description IS NOT NULL, p.description)) AS profile FROM bad JOIN profiles p USING (symbol, country)
  WHERE p.language = 'english' AND p.fetched_at AT TIME ZONE 'UTC' < started GROUP BY path)
SELECT path, CASE WHEN bar IS NULL THEN 'no_history' WHEN profile IS NULL THEN 'no_profile' ELSE 'repaired' END AS outcome,
       bar.trade_date, bar.open, bar.high, bar.low, bar.close, bar.volume, bar.currency, profile[3] AS description
FROM bad LEFT JOIN bars USING (path) LEFT JOIN texts USING (path)"""
