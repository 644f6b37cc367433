"""Operators over the provider's reply log and company profiles.

The reply log holds one row per (reply, bar).  The same bar recurs across
replies (partial intraday bars, later corrections, back-fills, replies stored
twice), so most jobs start from the *current version* of a bar: the row with
the latest ``fetched_at``, ties to the greater ``fetch_id``.

Every per-key choice here is an aggregate of ``max(struct(order..., payload))``
rather than a ``row_number`` window: the aggregate is computed partially on the
map side, so an instrument that holds a large share of all rows is reduced in
every input task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

from quotewise.schemas import INSTRUMENT, QUOTE_COLUMNS

BAR = ["symbol", "country", "trade_date"]

#: Groups that :func:`drop_unwatched` deals instruments into: several times the
#: instruments listed on the world's exchanges.  If all groups hold a watched
#: instrument, their list takes 42 MB in an executor.
INSTRUMENT_GROUPS = 1 << 20


def _pick_max(df: DataFrame, keys: list[str], order: list[str],
              payload: list[str]) -> DataFrame:
    """Per ``keys``, the row with the greatest ``order`` tuple.

    ``order`` columns must not be null for the rows compared; remaining ties
    must be exact copies for the result to be deterministic.
    """
    fields = order + [c for c in payload if c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in fields])


def current_bars(quotes: DataFrame, with_versions: bool = False,
                 payload: list[str] = QUOTE_COLUMNS) -> DataFrame:
    """Current version of each (symbol, country, trade_date) bar.

    Columns: symbol, country, trade_date, open, high, low, close, volume,
    currency, fetched_at, fetch_id and, with ``with_versions``, ``versions``:
    the number of distinct replies holding the bar.

    ``payload`` names the quote columns wanted, if not all; only these are
    shuffled.  Rows of one reply for the same bar are copies, so the columns
    left out never decide which version is current.
    """
    fields = ["fetched_at", "fetch_id"] + payload
    aggs = [F.max(F.struct(*fields)).alias("_pick")]
    if with_versions:
        aggs.append(F.count_distinct("fetch_id").alias("versions"))
    picked = quotes.groupBy(*BAR).agg(*aggs)
    cols = [F.col(f"_pick.{c}").alias(c) for c in payload + ["fetched_at", "fetch_id"]]
    if with_versions:
        cols.append(F.col("versions"))
    return picked.select(*BAR, *cols)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Each instrument's current bar with the greatest trade date.

    The current bar of the newest day is the row with the greatest
    (trade_date, fetched_at, fetch_id), so one aggregation by instrument
    does both choices.  Columns as :func:`current_bars` without versions.
    """
    return _pick_max(quotes, INSTRUMENT, ["trade_date", "fetched_at", "fetch_id"],
                     QUOTE_COLUMNS)


def english_profiles(profiles: DataFrame, language: str = "english") -> DataFrame:
    """Each instrument's newest profile in ``language``.

    Ties on fetched_at go to the greater description in binary order, a null
    description ranking lowest.  Columns: symbol, country, description,
    fetched_at.
    """
    chosen = _pick_max(profiles.where(F.col("language") == F.lit(language)),
                       INSTRUMENT, ["fetched_at", "description"], [])
    return chosen.select("symbol", "country", "description", "fetched_at")


def watched_instruments(watchlist: DataFrame) -> DataFrame:
    """Distinct (symbol, country) pairs named by any watch list entry."""
    return watchlist.select(*INSTRUMENT).distinct()


def restrict_to_watchlist(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose (symbol, country) some watch list names.

    A left-semi join: repeated watch list entries never multiply rows.
    """
    return df.join(watchlist.select(*INSTRUMENT), INSTRUMENT, "left_semi")


def drop_unwatched(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Leave out rows of most instruments that no watch list names, without a shuffle.

    Instruments are dealt into :data:`INSTRUMENT_GROUPS` groups by a hash, and
    groups without a watched instrument are dropped.  Only the numbers of the
    other groups are broadcast, so their list is bounded however long the watch
    lists grow.  An unwatched instrument stays if it shares a group with a
    watched one: a join by instrument has to follow.
    """
    group = F.pmod(F.xxhash64(*INSTRUMENT), F.lit(INSTRUMENT_GROUPS))
    watched = watchlist.select(group.alias("_group")).distinct()
    return df.join(F.broadcast(watched), group == F.col("_group"), "left_semi")


def attach_profile(latest: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair latest quotes with the chosen profile's description (inner join)."""
    return latest.join(profiles.select(*INSTRUMENT, "description"), INSTRUMENT, "inner")


def missing_instruments(watchlist: DataFrame, quotes: DataFrame,
                        profiles: DataFrame, language: str = "english") -> DataFrame:
    """Watched instruments a snapshot run would drop, one row per reason.

    reason is ``no_history`` (no reply row) or ``no_profile`` (no profile in
    ``language``); ``lists`` counts the distinct non-null list names naming
    the instrument.
    """
    watched = watchlist.groupBy(*INSTRUMENT).agg(
        F.count_distinct("list_name").alias("lists"))
    no_history = (watched.join(quotes.select(*INSTRUMENT).distinct(), INSTRUMENT, "left_anti")
                  .withColumn("reason", F.lit("no_history")))
    no_profile = (watched.join(
        profiles.where(F.col("language") == F.lit(language)).select(*INSTRUMENT).distinct(),
        INSTRUMENT, "left_anti").withColumn("reason", F.lit("no_profile")))
    return (no_history.unionByName(no_profile)
            .select("symbol", "country", "reason", "lists"))


def ordered_history(bars: DataFrame) -> DataFrame:
    """Add ``position``: 1 for an instrument's oldest bar, counting up by date.

    The window partitions by instrument; after current-version selection an
    instrument holds one row per trading day, so a partition stays small.
    """
    w = Window.partitionBy(*INSTRUMENT).orderBy("trade_date")
    return bars.withColumn("position", F.row_number().over(w))


def first_rows(df: DataFrame, by: list[str], order_by: list[Column], n: int,
               rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each ``by`` group in ``order_by`` order.

    Planned as a per-group top-k (``WindowGroupLimit`` before the shuffle),
    so only ``n`` rows per group and input partition are exchanged.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def history_between(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Bars with ``start <= trade_date <= end`` (ISO dates, both inclusive)."""
    return bars.where(F.col("trade_date").between(F.to_date(F.lit(start)),
                                                  F.to_date(F.lit(end))))
