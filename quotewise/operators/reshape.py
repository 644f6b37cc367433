"""Reshaping operators: rows to cells, maps to rows, JSON trees to leaves."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from quotewise.functions.documents import flattened_members
from quotewise.session import fresh_folder


def with_row_index(df: DataFrame, order_by: list[str], name: str = "row_index",
                   partitions: int | None = None) -> DataFrame:
    """Number rows from 0 in ``order_by`` order without a single-task window.

    The frame is range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    and each partition's offset from a per-partition count (one row per
    partition, so its size is bounded by the partition count).  The sorted
    frame is written first so both uses see the same partitioning.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    written = fresh_folder(df.sparkSession, "row-index")
    (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
     .withColumn("_mid", F.monotonically_increasing_id()).write.parquet(written))
    sorted_df = df.sparkSession.read.parquet(written)
    local = sorted_df.select(F.shiftright("_mid", 33).alias("_pid"),
                             (F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).alias("_pos"),
                             *df.columns)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, (F.col("_offset") + F.col("_pos")).alias(name)))


def unpivot_as_text(df: DataFrame, ids: list[str], columns: list[str],
                    name_col: str = "column", value_col: str = "value") -> DataFrame:
    """One row per (row, column): the column's name and its cell as text.

    Dates render as YYYY-MM-DD and numbers as text that reads back to the
    same value; nulls stay null.  Casting first lets mixed types share one
    value column.
    """
    def as_text(c: str) -> Column:
        dtype = dict(df.dtypes)[c]
        if dtype == "date":
            return F.date_format(F.col(c), "yyyy-MM-dd")
        return F.col(c).cast("string")
    texts = df.select(*ids, *[as_text(c).alias(c) for c in columns])
    return texts.unpivot(ids, columns, name_col, value_col)


def matrix_entries(rows: DataFrame, matrix_id: str, row_no: str, cells: Column,
                   names: list[str]) -> DataFrame:
    """One named entry per cell: ``'<names[i]> row <r> item <i>'`` -> ``cells[i]``.

    ``rows`` holds one row per matrix row with its 0-based number ``row_no``.
    Cells beyond the names are ignored.
    """
    named = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("name"),
                         F.slice(cells, 1, len(names)).alias("cell"))
    exploded = rows.select(matrix_id, row_no, F.posexplode(named).alias("i", "e"))
    return exploded.select(
        matrix_id,
        F.format_string("%s row %d item %d", F.col("e.name"), F.col(row_no),
                        F.col("i")).alias("entry"),
        F.col("e.cell").alias("value"))


def record_documents(spark: SparkSession, records: list | pd.DataFrame) -> DataFrame:
    """One JSON document for each record of a list or pandas frame: ``path`` (its place) and ``content``.

    Records may nest lists and mappings of any layout; other values than
    text, numbers and booleans are written as text.
    """
    if isinstance(records, pd.DataFrame):
        records = records.to_dict("records")

    def plain(value):
        return value.tolist() if hasattr(value, "tolist") else str(value)
    rows = [(str(place), json.dumps(record, default=plain)) for place, record in enumerate(records)]
    return spark.createDataFrame(rows, "path string, content string")


def flatten_documents(documents: DataFrame) -> DataFrame:
    """``path``, ``column`` and ``value`` of every member of the JSON objects in ``content``.

    No schema is needed: a nested object is replaced by its members, at any
    depth, and ``column`` joins their names by dots.  Arrays stay whole and
    ``value`` is JSON text.  Different members whose dotted names are equal
    keep a row each.  Contents that aren't one JSON object give no rows.
    """
    members = documents.select("path", F.explode(flattened_members("content")).alias("member"))
    return members.select("path", F.col("member.name").alias("column"), F.col("member.value").alias("value"))


def normalize_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs into ``sep``-joined column names; arrays stay whole.

    ``{"a": {"b": 1, "c": [1, 2]}}`` becomes columns ``a.b`` and ``a.c``.  One
    ``select`` of field accesses, so Catalyst prunes the nested fields read.
    """
    from pyspark.sql import types as T

    def leaves(dtype, path):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from leaves(field.dataType, path + [field.name])
        else:
            yield path

    cols = []
    for path in leaves(df.schema, []):
        col = F.col(f"`{path[0]}`")
        for name in path[1:]:
            col = col.getField(name)
        cols.append(col.alias(sep.join(path)))
    return df.select(*cols)
