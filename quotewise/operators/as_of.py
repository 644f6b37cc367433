"""As-of joins: for each row, the newest version that was known on its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window


def latest_known(rows: DataFrame, versions: DataFrame, keys: list[str], day: str, order: list[str],
                 name: str = "known") -> DataFrame:
    """Add to each row the greatest version of its ``keys`` that was known on its ``day``.

    A version counts for rows whose ``day`` isn't before its own.  ``order``
    lists the columns that rank versions; ``name`` is a struct of these and the
    remaining columns, or null if no version was known.

    Versions are reduced to one for each key and day before they are shuffled,
    so a key that holds a large share of them never lands whole in one task.
    """
    wanted = versions.join(rows.select(*keys).distinct(), keys, "left_semi")
    rest = [c for c in versions.columns if c not in (*keys, day, *order)]
    daily = wanted.groupBy(*keys, day).agg(F.max(F.struct(*order, *rest)).alias("_version"))
    both = rows.withColumn("_row", F.lit(True)).unionByName(daily, allowMissingColumns=True)
    until = Window.partitionBy(*keys).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(name, F.max("_version").over(until)).where("_row").drop("_row", "_version")
