"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotewise.session import fresh_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet to shared storage and read it back.

    This cuts the lineage, so a lost executor costs a re-read, not a re-run,
    and gives later joins measured sizes and keys that Spark can split.
    """
    folder = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
