"""Jobs over the landing folder: landing, reading back, validating and
standardizing snapshot documents."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.functions.documents import same_json
from quotewise.functions.paths import snapshot_files, with_path_names
from quotewise.operators import quotes as q
from quotewise.operators import snapshots as s
from quotewise.plans.quotes import snapshot_documents
from quotewise.schemas import QUOTE_COLUMNS
from quotewise.session import fresh_folder, work_database
from quotewise.sources.landing import land_documents, read_landed
from quotewise.sources.tables import read_table


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_files")


def symbol_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol, country and run date recovered from every landed path."""
    files = _files(spark, base_dir).select("path")
    return with_path_names(files).select("path", "symbol", "country", "run_date")


def landed_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruments landed at least once, from file names only.

    Only ``path`` is selected, so the Parquet scan never reads contents.
    """
    files = snapshot_files(_files(spark, base_dir).select("path"))
    return files.groupBy("symbol", "country").agg(
        F.count(F.lit(1)).alias("files"), F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"))


def raw_document_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed snapshot file's text, unparsed, with its path names."""
    files = snapshot_files(_files(spark, base_dir).select("path", "content"))
    text = F.col("content")
    lines = F.when(F.length(text) == 0, F.lit(0)).otherwise(
        F.size(F.split(text, "\n", -1)))
    return files.select("path", "symbol", "country", "run_date", text.alias("text"),
                        lines.cast("int").alias("lines"),
                        F.length(text).cast("int").alias("chars"))


def read_landed_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ``.json`` file flagged corrupt or not, with its root keys."""
    return s.scan_with_flags(_files(spark, base_dir).select("path", "content"))


def document_root_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per root entry of each object document, repeats kept."""
    return s.root_entries(_files(spark, base_dir).select("path", "content"))


def quarantine_landed_documents(spark: SparkSession, base_dir: str,
                                folder: str | None = None) -> DataFrame:
    """Classify every ``.json`` file; write good and bad rows side by side.

    The verdicts are written once, partitioned by ``verdict`` (good, bad),
    and the job returns what was written.
    """
    out = folder or fresh_folder(spark, "quarantine")
    verdicts = s.quarantine(_files(spark, base_dir).select("path", "content"))
    (verdicts.withColumn("verdict", F.when(F.col("reason").isNull(), "good")
                         .otherwise("bad"))
     .write.mode("overwrite").partitionBy("verdict").parquet(out))
    return spark.read.parquet(out).select("path", "symbol", "reason")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return s.valid_snapshots(_files(spark, base_dir).select("path", "content"))


def flatten_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys, cell texts and description of every valid snapshot."""
    return _valid(spark, base_dir).select("symbol", "country", "run_date", "keys",
                                          "values", "description")


def select_dotted_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pick the dotted columns of a flattened snapshot table under plain names."""
    dotted = _valid(spark, base_dir).select(
        "symbol", "run_date", F.col("keys").alias("status.keys"),
        F.col("values").alias("status.values"), "description")
    return dotted.select("symbol", "run_date", F.col("`status.keys`").alias("keys"),
                         F.col("`status.values`").alias("values"),
                         F.col("description").alias("description"))


def distinct_status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cell rows of valid snapshots, with the number of files holding each."""
    return _valid(spark, base_dir).groupBy(F.col("values").alias("cells")).agg(
        F.count(F.lit(1)).alias("files"))


def document_layout_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files per run date and key layout (``invalid`` for rejected files)."""
    inspected = s.inspect_snapshot_files(_files(spark, base_dir).select("path", "content"))
    layout = F.when(F.col("reason").isNull(), F.array_join("doc.keys", ",")) \
        .otherwise(F.lit("invalid"))
    return inspected.groupBy("run_date", layout.alias("layout")).agg(
        F.count(F.lit(1)).alias("files"))


def render_status_keys(spark: SparkSession, base_dir: str,
                       folder: str | None = None) -> DataFrame:
    """One ``| Open | Close | ``-style line of column names per valid snapshot.

    The lines are written as a text report and returned with their paths.
    """
    lines = _valid(spark, base_dir).select("path", s.pipe_line(F.col("keys")).alias("line"))
    lines.select("line").write.mode("overwrite").text(folder or fresh_folder(spark, "keys-report"))
    return lines


def approx_landed_instruments_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct instruments per run date, from file names only.

    A mergeable HLL sketch per run date (``hll_sketch_agg``); the sketch is
    exact for small counts and its size is fixed however large the folder.
    """
    files = snapshot_files(_files(spark, base_dir).select("path"))
    key = F.concat_ws("/", "country", "symbol")
    return files.groupBy("run_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, 14)).alias("instruments"))


def land_documents_by_key(spark: SparkSession, base_dir: str, split: str = "2026-04-01",
                          folder: str | None = None) -> DataFrame:
    """Land valid documents by instrument in two passes, then read the folder.

    The first pass lands files with run_date before ``split``, the second the
    rest; within a pass each instrument's newest document wins.  Each pass
    replaces only the instruments it carries.
    """
    out = folder or fresh_folder(spark, "landing-by-key")
    files = _files(spark, base_dir).select("path", "content", F.col("content").alias("document"))
    valid = s.valid_snapshots(files).select("country", "symbol", "run_date", "document")
    cut = F.to_date(F.lit(split))
    for part in (valid.where(F.col("run_date") < cut), valid.where(F.col("run_date") >= cut)):
        land_documents(s.newest_per_instrument(part, ["document"]), out, ["country", "symbol"])
    # A landed file holds the document alone; its digest leads back to the run date.
    same = ["country", "symbol", F.sha2("document", 256).alias("digest")]
    dated = valid.select(*same, "run_date").groupBy("country", "symbol", "digest").agg(
        F.max("run_date").alias("run_date"))
    stored = read_landed(spark, out, ["country", "symbol"]).select(*same)
    return stored.join(dated, ["country", "symbol", "digest"]).select("symbol", "country", "run_date")


def _watched_documents(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects) for the watched instruments."""
    watchlist = read_table(spark, base_dir, "watchlist")
    quotes = read_table(spark, base_dir, "quote_history")
    profiles = read_table(spark, base_dir, "profiles")
    latest = q.restrict_to_watchlist(q.latest_quotes(quotes), watchlist)
    docs = snapshot_documents(q.attach_profile(latest, q.english_profiles(profiles)))
    rejects = q.missing_instruments(watchlist, quotes, profiles)
    # The documents feed the landing write and the job's result; a written
    # table computes them once and cuts the lineage for both.
    written = fresh_folder(spark, "watched-documents")
    docs.write.parquet(written)
    return spark.read.parquet(written), rejects


def ingest(docs: DataFrame, rejects: DataFrame, landing: str, rejects_folder: str,
           run_date: str) -> None:
    """Land each document at ``run_date/country/symbol.json``, then write the rejects.

    A rerun for the same day replaces exactly the same files with identical
    content and that day's rejects as a whole; other days and instruments are
    untouched.  The rejects come last, so their ``_SUCCESS`` file marks a
    complete ingest.
    """
    land_documents(docs, f"{landing}/{run_date}", ["country", "symbol"])
    rejects.write.mode("overwrite").parquet(f"{rejects_folder}/run_date={run_date}")


def ingest_latest_snapshots(spark: SparkSession, base_dir: str,
                            run_date: str | None = None,
                            folder: str | None = None) -> DataFrame:
    """Daily ingest: build and land the snapshot of every watched instrument.

    Instruments lacking quotes or an English profile become reject rows
    (no_history, no_profile) written beside the landing folder.  Returns the
    landed instruments with their typed quote and document.
    """
    day = run_date or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    root = folder or fresh_folder(spark, "ingest")
    docs, rejects = _watched_documents(spark, base_dir)
    ingest(docs, rejects, f"{root}/landing", f"{root}/rejects", day)
    return docs.select("symbol", "country", "trade_date", *QUOTE_COLUMNS, "description",
                       "document")


def verify_landing(spark: SparkSession, base_dir: str,
                   folder: str | None = None) -> DataFrame:
    """Land the watched instruments' documents, read them back and compare.

    status is match, differs, missing (written, not read) or extra (read,
    not written).
    """
    out = folder or fresh_folder(spark, "verify")
    docs, _ = _watched_documents(spark, base_dir)
    written = docs.select("country", "symbol", "document")
    land_documents(written, out, ["country", "symbol"])
    stored = read_landed(spark, out, ["country", "symbol"])
    return compare_documents(written, stored)


def compare_documents(written: DataFrame, stored: DataFrame) -> DataFrame:
    """Status per instrument of two sets of documents, compared as parsed JSON."""
    both = written.alias("w").join(stored.alias("r"), ["country", "symbol"], "full_outer")
    wrote, read = F.col("w.document"), F.col("r.document")
    status = (F.when(read.isNull() & wrote.isNotNull(), "missing")
              .when(wrote.isNull() & read.isNotNull(), "extra")
              .when(same_json(wrote, read), "match").otherwise("differs"))
    return both.select("symbol", "country", status.alias("status"))


def standardize(files: DataFrame, database: str) -> dict[str, str]:
    """Standardize landed files into curated, raw and quarantine tables.

    ``files`` holds path, symbol, country, run_date and content.  One scan
    inspects every file; the curated table (typed snapshot rows) is replaced,
    the raw table keeps each valid body as a nested record, and the quarantine
    table lists every invalid file with its first failing check.  Returns the
    table names.
    """
    inspected = s.inspect_named_files(files).drop("content").cache()
    try:
        valid = inspected.where(F.col("reason").isNull() & F.col("run_date").isNotNull()) \
            .select("path", "symbol", "country", "run_date",
                    F.col("doc.keys").alias("keys"), F.col("doc.values").alias("values"),
                    F.col("doc.values_json").alias("values_json"),
                    F.col("doc.description").alias("description"))
        names = {k: f"{database}.{k}" for k in ("curated", "raw", "quarantine")}
        s.curated_rows(valid).write.mode("overwrite").saveAsTable(names["curated"])
        s.raw_rows(valid).write.mode("overwrite").saveAsTable(names["raw"])
        (inspected.where(F.col("reason").isNotNull()).select("path", "symbol", "reason")
         .write.mode("overwrite").saveAsTable(names["quarantine"]))
    finally:
        inspected.unpersist()
    return names


def standardize_landed_documents(spark: SparkSession, base_dir: str,
                                 database: str | None = None) -> DataFrame:
    """Standardize every landed ``.json`` file; return the curated table."""
    db = database or work_database(spark, "standardized")
    files = _files(spark, base_dir).select("path", "content").where(F.col("path").endswith(".json"))
    return spark.table(standardize(with_path_names(files), db)["curated"])


# Reference SQL (DuckDB dialect) over views named after the input tables.
SYMBOL_FROM_PATH_SQL = """
SELECT path,
  CASE WHEN path LIKE '%.json' THEN regexp_extract(path, '([^/]*)\\.json$', 1) END AS symbol,
  CASE WHEN path LIKE '%.json' THEN regexp_extract(path, '([^/]*)/[^/]*$', 1) END AS country,
  TRY_CAST(CASE WHEN regexp_matches(regexp_extract(path, '/stocks/([^/]*)', 1), '^\\d{4}-\\d{2}-\\d{2}$')
           THEN regexp_extract(path, '/stocks/([^/]*)', 1) END AS DATE) AS run_date
FROM landed_files"""

LANDED_INSTRUMENTS_SQL = """
WITH f AS (
  SELECT regexp_extract(path, '([^/]*)\\.json$', 1) AS symbol,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) AS country,
         CAST(regexp_extract(path, '/stocks/([^/]*)', 1) AS DATE) AS run_date
  FROM landed_files WHERE regexp_matches(path, '/stocks/\\d{4}-\\d{2}-\\d{2}/[^/]+/[^/]+\\.json$'))
SELECT symbol, country, count(*) AS files, min(run_date) AS first_run_date,
       max(run_date) AS last_run_date FROM f GROUP BY ALL"""
