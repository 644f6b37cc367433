"""Versions of daily bars over the time in which replies arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window

from quotewise.operators.quotes import BAR
from quotewise.schemas import QUOTE_COLUMNS


def bar_versions(quotes: DataFrame) -> DataFrame:
    """Each version of each bar, with ``known_from`` and ``known_to`` (null while current).

    A version starts with the first reply whose values differ from those of the
    reply before it; null equals null and NaN equals NaN.  Of replies fetched
    at the same time only the one with the greatest ``fetch_id`` counts.

    A bar's replies are first reduced to one per fetch time.  The windows
    partition by bar, so even the replies of a busy instrument are spread by day.
    """
    replies = quotes.groupBy(*BAR, "fetched_at").agg(F.max(F.struct("fetch_id", *QUOTE_COLUMNS)).alias("reply"))
    bars = replies.select(*BAR, "fetched_at", F.struct(*[f"reply.{c}" for c in QUOTE_COLUMNS]).alias("bar"))
    in_time = Window.partitionBy(*BAR).orderBy("fetched_at")
    changed = bars.withColumn("before", F.lag("bar").over(in_time)).where(~F.col("bar").eqNullSafe(F.col("before")))
    return changed.select(*BAR, F.col("fetched_at").alias("known_from"), F.lead("fetched_at").over(in_time).alias("known_to"),
                          *[f"bar.{c}" for c in QUOTE_COLUMNS])
