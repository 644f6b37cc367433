"""The landing folder: where snapshot documents are written and read back.

Each document is one file named by its key, such as
``<run date>/<country>/<symbol>.json``, holding the document's own text.  The
tasks that hold the documents write the files, under a temporary name that is
then moved into place: a landing replaces the files of the keys it carries,
leaves every other file untouched, and a repeated task or run writes identical
files.  Names stay text, so symbols such as ``0012345`` keep their zeros.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

# Characters that file systems or Spark's file listing treat specially.
_SPECIAL = re.compile(r"[%/:]|^[._]")


def file_name(text: str) -> str:
    """A key value as a file or folder name; special characters become ``%XX``."""
    return _SPECIAL.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _key_value(name: Column) -> Column:
    """The key value that :func:`file_name` turned into ``name``."""
    for char in "/:._%":
        name = F.replace(name, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return name


def arrow_address(folder: str) -> str:
    """A folder's address as Arrow's file systems know it: a plain path, or ``s3://`` for Hadoop's ``s3a://``."""
    if folder.startswith("file:"):
        return "/" + folder[len("file:"):].lstrip("/")
    return re.sub("^s3[an]://", "s3://", folder)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(arrow_address(folder))


def land_documents(docs: DataFrame, folder: str, keys: list[str], document: str = "document",
                   writers: int | None = None) -> None:
    """Write each row's ``document`` to ``<folder>/<key>/.../<last key>.json``.

    ``docs`` must hold one row per ``keys`` value, without nulls.  Writing many
    small files is bound by per-file latency, so the rows are spread over
    ``writers`` tasks (default: twice the cluster's cores) with an explicit
    count that adaptive execution does not coalesce away.
    """
    n = writers or 2 * docs.sparkSession.sparkContext.defaultParallelism
    home, path = _file_system(folder)
    home.create_dir(path, recursive=True)

    def write(rows: Iterable) -> None:
        system, root = _file_system(folder)
        made = set()
        for row in rows:
            *parents, name = [file_name(value) for value in row[:-1]]
            parent = "/".join([root.rstrip("/"), *parents])
            if parent not in made:
                system.create_dir(parent, recursive=True)
                made.add(parent)
            partial = f"{parent}/.{uuid.uuid4().hex}.partial"
            with system.open_output_stream(partial) as out:
                out.write(row[-1].encode("utf-8"))
            system.move(partial, f"{parent}/{name}.json")

    texts = [F.col(key).cast("string") for key in keys]
    docs.select(*texts, document).repartition(n, *keys).foreachPartition(write)


def read_landed(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Files written by :func:`land_documents`: path, keys as text, document.

    A folder without any file gives no rows.
    """
    files = read_landing_folder(spark, folder)
    names = F.slice(F.split(F.regexp_replace("path", r"\.json$", ""), "/"), -len(keys), len(keys))
    return files.select("path", *[_key_value(names[i]).alias(key) for i, key in enumerate(keys)],
                        F.col("content").alias("document"))


def read_landing_folder(spark: SparkSession, folder: str,
                        glob: str = "*.json") -> DataFrame:
    """Scan a folder of landed files as (path, modified_at, length, content).

    Each file is one row with its whole text, so documents spread over
    several lines are read whole; this is the shape of the ``landed_files``
    table, and every snapshot operator accepts either.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(folder))
    return files.select(F.col("path"), F.col("modificationTime").alias("modified_at"),
                        F.col("length"), F.col("content").cast("string").alias("content"))


def list_landed(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """File paths and sizes under ``folder`` without reading contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(folder))
    return files.select("path", "length", F.col("modificationTime").alias("modified_at"))


def read_json(spark: SparkSession, folder: str, schema: T.StructType,
              corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Scan JSON documents with a declared schema; broken ones are flagged.

    Each file is read whole (``multiLine``), so documents spread over several
    lines parse; a file that does not parse keeps its text in
    ``corrupt_column`` instead of failing the scan.
    """
    with_corrupt = T.StructType(list(schema.fields) +
                                [T.StructField(corrupt_column, T.StringType())])
    return (spark.read.schema(with_corrupt).option("multiLine", "true")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
            .json(folder))
