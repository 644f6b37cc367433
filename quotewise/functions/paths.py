"""Names carried by landing paths.

The quote step lands each snapshot at ``<root>/<run date>/<country>/<symbol>.json``
(the root ends in a folder named ``stocks`` by default).  These expressions
invert that template on the JVM side.  Only the final ``.json`` is removed
from the file name, so ``AB.B.json`` gives ``AB.B`` and ``0012345.json`` gives
``0012345`` -- always text, never a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

DEFAULT_ROOT_SEGMENT = "stocks"


def file_symbol(path: Column) -> Column:
    """Last segment less a final ``.json``; null when it does not end so."""
    return F.when(path.rlike(r"\.json$"), F.regexp_extract(path, r"([^/]*)\.json$", 1))


def file_country(path: Column) -> Column:
    """Segment before the file name; null when the file is not ``.json``."""
    return F.when(path.rlike(r"\.json$"), F.regexp_extract(path, r"([^/]*)/[^/]*$", 1))


def run_date_after(path: Column, root_segment: str = DEFAULT_ROOT_SEGMENT) -> Column:
    """The segment after ``root_segment`` as a date; null unless YYYY-MM-DD."""
    seg = F.regexp_extract(path, f"/{root_segment}/([^/]*)", 1)
    return F.when(seg.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(seg, "yyyy-MM-dd"))


def with_path_names(df: DataFrame, path_col: str = "path",
                    root_segment: str = DEFAULT_ROOT_SEGMENT) -> DataFrame:
    """Add ``symbol``, ``country`` and ``run_date`` parsed from ``path_col``."""
    path = F.col(path_col)
    return df.select("*", file_symbol(path).alias("symbol"),
                     file_country(path).alias("country"),
                     run_date_after(path, root_segment).alias("run_date"))


def snapshot_files(df: DataFrame, path_col: str = "path",
                   root_segment: str = DEFAULT_ROOT_SEGMENT) -> DataFrame:
    """Rows whose path follows ``<root>/<run date>/<country>/<symbol>.json``.

    Adds symbol, country and run_date; marker files such as ``_SUCCESS`` and
    paths outside the template are dropped.
    """
    pattern = f"/{root_segment}/" + r"\d{4}-\d{2}-\d{2}/[^/]+/[^/]+\.json$"
    named = with_path_names(df.where(F.col(path_col).rlike(pattern)), path_col, root_segment)
    return named.where(F.col("run_date").isNotNull())
