"""Scans of the input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewise.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base_dir``.

    The project's own tables are read with their declared schema, so no
    footer is sampled for schema inference and column pruning and filter
    pushdown reach the Parquet scan.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by plain or qualified name (``db.table``)."""
    return spark.table(name)


def query_view(df: DataFrame, view: str, sql: str, **params) -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` over it.

    ``params`` are bound as named SQL parameters (``:name``), never spliced
    into the text.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=params or None)
