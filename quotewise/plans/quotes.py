"""Jobs over the quote reply log, profiles and watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quotewise.functions.documents import json_string
from quotewise.functions.status import (snapshot_document, status_keys, status_values,
                                        status_values_json, typed_cells)
from quotewise.operators import quotes as q
from quotewise.operators.reshape import matrix_entries, unpivot_as_text, with_row_index
from quotewise.schemas import QUOTE_COLUMNS
from quotewise.session import work_database
from quotewise.sources.tables import read_table

#: Rows of replies that one task numbers, whatever the table's size.
ROWS_A_TASK = 500_000

LATEST = ["symbol", "country", "trade_date"] + QUOTE_COLUMNS


def _quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quote_history")


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.latest_quotes(_quotes(spark, base_dir))


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.english_profiles(read_table(spark, base_dir, "profiles"))


def _watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watchlist")


def latest_quote_per_instrument(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current bar with the greatest trade date, per instrument."""
    return _latest(spark, base_dir).select(*LATEST, "fetched_at", "fetch_id")


def dedupe_quote_history(spark: SparkSession, base_dir: str,
                         table: str | None = None) -> DataFrame:
    """One current version per (symbol, country, trade_date), saved as a table.

    ``versions`` counts the distinct replies holding the bar.  The result is
    written as a catalog table (``table``, or a new name).
    """
    bars = q.current_bars(_quotes(spark, base_dir), with_versions=True)
    name = table or f"{work_database(spark, 'quotes')}.current_bars"
    bars.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def watched_latest_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quote of each instrument on any watch list."""
    latest = q.restrict_to_watchlist(_latest(spark, base_dir), _watchlist(spark, base_dir))
    return latest.select(*LATEST, "fetched_at")


def watched_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars of every watched instrument, all trade dates.

    Most unwatched instruments are dropped before anything is shuffled.  Replies
    are then reduced to bars, so that an instrument with many replies is small
    before it meets the watch lists.
    """
    watchlist = _watchlist(spark, base_dir)
    bars = q.current_bars(q.drop_unwatched(_quotes(spark, base_dir), watchlist))
    return q.restrict_to_watchlist(bars, watchlist).select(*LATEST, "fetched_at")


def watched_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """English profile of every watched instrument that has one."""
    return q.restrict_to_watchlist(_profiles(spark, base_dir), _watchlist(spark, base_dir))


def attach_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quote of every instrument paired with its English description."""
    return q.attach_profile(_latest(spark, base_dir), _profiles(spark, base_dir)) \
        .select(*LATEST, "description")


def latest_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quote and English description of each watched instrument."""
    watched = q.restrict_to_watchlist(_latest(spark, base_dir), _watchlist(spark, base_dir))
    return q.attach_profile(watched, _profiles(spark, base_dir)).select(*LATEST, "description")


def missing_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watched instruments without quotes (no_history) or English profile (no_profile)."""
    return q.missing_instruments(_watchlist(spark, base_dir), _quotes(spark, base_dir),
                                 read_table(spark, base_dir, "profiles"))


def ordered_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each instrument's current bars in date order with a 1-based position."""
    bars = q.current_bars(_quotes(spark, base_dir), payload=["close"]).select(
        "symbol", "country", "trade_date", "close")
    return q.ordered_history(bars).withColumn("position", F.col("position").cast("int"))


def first_rows_per_country(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` latest quotes of each country, by symbol (binary order)."""
    latest = _latest(spark, base_dir).select("country", "symbol", "trade_date", "close")
    top = q.first_rows(latest, ["country"], [F.col("symbol")], n)
    return top.select("country", F.col("rank").cast("int").alias("rank"), "symbol",
                      "trade_date", "close")


def history_in_range(spark: SparkSession, base_dir: str, start: str = "2026-03-02",
                     end: str = "2026-03-31") -> DataFrame:
    """Current bars with start <= trade_date <= end.

    The range is on a grouping key, so Catalyst applies it before the
    version choice and pushes it into the Parquet scan.
    """
    bars = q.current_bars(_quotes(spark, base_dir))
    return q.history_between(bars, start, end).select(*LATEST)


def _packed(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = _latest(spark, base_dir)
    return latest.select("symbol", "country", status_keys().alias("keys"),
                         status_values(*[F.col(c) for c in ["trade_date"] + QUOTE_COLUMNS])
                         .alias("values"))


def pack_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest quotes as parallel key and cell-text arrays."""
    return _packed(spark, base_dir)


def unpack_status_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack latest quotes into arrays and read them back to typed columns."""
    packed = _packed(spark, base_dir)
    return packed.select("symbol", "country", *typed_cells(F.col("keys"), F.col("values")))


def rows_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each latest quote as one JSON object; null fields are left out."""
    latest = _latest(spark, base_dir)
    texts = {"symbol": json_string(F.col("symbol")), "country": json_string(F.col("country")),
             "trade_date": json_string(F.date_format("trade_date", "yyyy-MM-dd")),
             "currency": json_string(F.col("currency"))}
    # Numbers are written here because Spark's own JSON writer puts NaN in quotes.
    members = [F.when(F.col(name).isNotNull(), F.concat(F.lit(f'"{name}": '), texts.get(name, F.col(name).cast("string"))))
               for name in ["symbol", "country", "trade_date", *QUOTE_COLUMNS]]
    return latest.select("symbol", "country",
                         F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}")).alias("json"))


def snapshot_documents(latest_with_profile: DataFrame) -> DataFrame:
    """Add ``document``: the nested snapshot document keyed by symbol."""
    values = status_values_json(*[F.col(c) for c in ["trade_date"] + QUOTE_COLUMNS])
    return latest_with_profile.withColumn(
        "document", snapshot_document(F.col("symbol"), values, F.col("description")))


def build_snapshot_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot document of every instrument with a latest quote and a profile."""
    paired = q.attach_profile(_latest(spark, base_dir), _profiles(spark, base_dir))
    return snapshot_documents(paired).select("symbol", "country", "document")


def column_dictionary_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-quote table column by column: name -> row index -> text.

    Rows are numbered from 0 by (symbol, country) with a distributed
    numbering (no single-partition window).
    """
    latest = _latest(spark, base_dir).select(*LATEST)
    indexed = with_row_index(latest, ["symbol", "country"])
    return unpivot_as_text(indexed, ["row_index"], LATEST).select(
        "column", "row_index", "value")


def matrix_to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reply as a matrix of [Open..Volume] rows, one named entry per cell.

    Rows are numbered by trade date inside the reply.  Of rows with equal
    dates, copies, the first is kept: only there rank and row number agree.
    Replies are dealt to as many tasks as the table's size asks for, so that
    each sorts about :data:`ROWS_A_TASK` rows.
    """
    prices = ["open", "high", "low", "close", "volume"]
    quotes = _quotes(spark, base_dir).select("fetch_id", "trade_date", *prices)
    tasks = max(spark.sparkContext.defaultParallelism, quotes.count() // ROWS_A_TASK + 1)
    w = Window.partitionBy("fetch_id").orderBy("trade_date")
    rows = (quotes.repartition(tasks, "fetch_id")
            .withColumns({"r": F.dense_rank().over(w) - 1, "is_first": F.rank().over(w) == F.row_number().over(w)})
            .where("is_first"))
    cells = F.array(*[F.col(c).cast("string") for c in prices])
    return matrix_entries(rows, "fetch_id", "r", cells,
                          ["Open", "High", "Low", "Close", "Volume"])


# Reference SQL (DuckDB dialect) over views named after the input tables,
# stating what the jobs above return; the tests compare each job with it.
CURRENT_BARS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, country, trade_date
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM quote_history) WHERE rn = 1),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, country ORDER BY trade_date DESC) AS rn
    FROM cur) WHERE rn = 1),
prof AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, country
                                 ORDER BY fetched_at DESC, description DESC NULLS LAST) AS rn
    FROM profiles WHERE language = 'english') WHERE rn = 1),
watched AS (SELECT DISTINCT symbol, country FROM watchlist)
"""

LATEST_QUOTE_PER_INSTRUMENT_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, trade_date, open, high, low, close, volume, currency, fetched_at, fetch_id
FROM latest"""

DEDUPED_HISTORY_SQL = f"""WITH {CURRENT_BARS_CTE},
v AS (SELECT symbol, country, trade_date, count(DISTINCT fetch_id) AS versions
      FROM quote_history GROUP BY ALL)
SELECT c.symbol, c.country, c.trade_date, open, high, low, close, volume, currency, fetched_at,
       fetch_id, versions
FROM cur c JOIN v USING (symbol, country, trade_date)"""

WATCHED_LATEST_QUOTES_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, trade_date, open, high, low, close, volume, currency, fetched_at
FROM latest SEMI JOIN watched USING (symbol, country)"""

WATCHED_HISTORY_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, trade_date, open, high, low, close, volume, currency, fetched_at
FROM cur SEMI JOIN watched USING (symbol, country)"""

WATCHED_PROFILES_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, description, fetched_at FROM prof SEMI JOIN watched USING (symbol, country)"""

ATTACH_PROFILE_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT l.symbol, l.country, trade_date, open, high, low, close, volume, currency, p.description
FROM latest l JOIN prof p USING (symbol, country)"""

LATEST_SNAPSHOTS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT l.symbol, l.country, trade_date, open, high, low, close, volume, currency, p.description
FROM latest l JOIN prof p USING (symbol, country) SEMI JOIN watched USING (symbol, country)"""

MISSING_INSTRUMENTS_SQL = """
WITH w AS (SELECT symbol, country, count(DISTINCT list_name) AS lists FROM watchlist GROUP BY ALL)
SELECT symbol, country, 'no_history' AS reason, lists FROM w
WHERE NOT EXISTS (SELECT 1 FROM quote_history q WHERE q.symbol = w.symbol AND q.country = w.country)
UNION ALL
SELECT symbol, country, 'no_profile', lists FROM w
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.symbol = w.symbol AND p.country = w.country
                  AND p.language = 'english')"""

ORDERED_HISTORY_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, trade_date, close,
       CAST(row_number() OVER (PARTITION BY symbol, country ORDER BY trade_date) AS INTEGER) AS position
FROM cur"""

FIRST_ROWS_PER_COUNTRY_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT * FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY symbol) AS INTEGER) AS rank,
         symbol, trade_date, close FROM latest) WHERE rank <= 3"""

HISTORY_IN_RANGE_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, trade_date, open, high, low, close, volume, currency FROM cur
WHERE trade_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-31'"""

UNPACKED_LATEST_QUOTES_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, trade_date, open, high, low, close, volume, currency FROM latest"""

STREAMED_LATEST_QUOTES_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, country, trade_date, open, high, low, close, volume, currency, fetched_at FROM latest"""
