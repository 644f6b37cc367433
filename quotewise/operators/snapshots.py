"""Operators over landed snapshot documents.

Input is any DataFrame with ``path`` and ``content`` (and, where used,
``modified_at``): the ``landed_files`` table, or a scan of a landing folder
through :func:`quotewise.sources.landing.read_landing_folder`.  Each document
is inspected once (:func:`quotewise.functions.documents.inspect_document`);
all decisions after that are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quotewise.functions.documents import inspect_document, json_string, rejection_reason
from quotewise.functions.paths import snapshot_files, with_path_names
from quotewise.functions.status import typed_cells

INSTRUMENT = ["symbol", "country"]


def inspect_named_files(named: DataFrame) -> DataFrame:
    """Files with a ``symbol`` of their own, plus their inspection ``doc`` and ``reason``."""
    inspected = named.withColumn("doc", inspect_document(F.col("content")))
    return inspected.withColumn("reason", rejection_reason(F.col("doc"), F.col("symbol")))


def inspect_json_files(files: DataFrame) -> DataFrame:
    """Every ``.json`` file with path names, its inspection ``doc`` and ``reason``."""
    return inspect_named_files(with_path_names(files.where(F.col("path").endswith(".json"))))


def inspect_snapshot_files(files: DataFrame) -> DataFrame:
    """Files following the landing template, inspected, with ``reason``."""
    return inspect_named_files(snapshot_files(files))


def quarantine(files: DataFrame) -> DataFrame:
    """Every ``.json`` file with its first failing check (null when good)."""
    return inspect_json_files(files).select("path", "symbol", "reason")


def valid_snapshots(files: DataFrame) -> DataFrame:
    """Valid snapshot files, flattened.

    Columns: path, symbol, country, run_date, keys, values (cells as text,
    numbers exactly as written), values_json, description, plus every
    input column other than ``content``.
    """
    inspected = inspect_snapshot_files(files).where(F.col("reason").isNull())
    extra = [c for c in files.columns if c not in ("path", "content")]
    return inspected.select(
        "path", "symbol", "country", "run_date", *extra,
        F.col("doc.keys").alias("keys"), F.col("doc.values").alias("values"),
        F.col("doc.values_json").alias("values_json"),
        F.col("doc.description").alias("description"))


def newest_per_instrument(snapshots: DataFrame, payload: list[str]) -> DataFrame:
    """Per (country, symbol), the snapshot with the greatest run_date.

    An aggregate of ``max(struct(run_date, ...))``: computed partially before
    the shuffle, and a late file for an older run never replaces a newer one.
    """
    fields = ["run_date"] + [c for c in payload if c != "run_date"]
    picked = snapshots.groupBy(*INSTRUMENT).agg(F.max(F.struct(*fields)).alias("_n"))
    return picked.select(*INSTRUMENT, *[F.col(f"_n.{c}").alias(c) for c in fields])


def store_key(symbol: Column, country: Column) -> Column:
    """Store key of an instrument: ``<symbol>@<country>``."""
    return F.concat(symbol, F.lit("@"), country)


def status_doc(keys: Column, values_json: Column, description: Column) -> Column:
    """``{"keys": [...], "values": [...], "description": ...}`` as JSON text.

    ``values_json`` is the cell array as written in the landed file, so
    numbers keep their exact text.
    """
    return F.concat(F.lit('{"keys": '), F.to_json(keys), F.lit(', "values": '),
                    values_json, F.lit(', "description": '), json_string(description),
                    F.lit("}"))


def publish_patch(files: DataFrame) -> DataFrame:
    """The store patch: per instrument, its newest valid snapshot.

    Columns: key (``symbol@country``), doc, run_date, symbol, country.
    """
    newest = newest_per_instrument(valid_snapshots(files),
                                   ["keys", "values_json", "description"])
    return newest.select(store_key(F.col("symbol"), F.col("country")).alias("key"),
                         status_doc(F.col("keys"), F.col("values_json"),
                                    F.col("description")).alias("doc"),
                         "run_date", "symbol", "country")


def curated_rows(snapshots: DataFrame) -> DataFrame:
    """Typed snapshot rows from :func:`valid_snapshots` output."""
    return snapshots.select("symbol", "country", "run_date",
                            *typed_cells(F.col("keys"), F.col("values")), "description")


def raw_rows(snapshots: DataFrame) -> DataFrame:
    """One row per valid file with its body as a nested record."""
    body = F.struct(F.struct(F.col("keys").alias("keys"),
                             F.col("values").alias("values")).alias("status"),
                    F.col("description").alias("description"))
    return snapshots.select("path", "symbol", "country", "run_date", body.alias("body"))


def root_entries(files: DataFrame) -> DataFrame:
    """One row per root entry of each ``.json`` object document.

    Columns: path, position (0-based, document order, repeats kept),
    root_key, has_status.
    """
    docs = (files.where(F.col("path").endswith(".json"))
            .select("path", inspect_document(F.col("content")).alias("doc"))
            .where(F.col("doc.is_object")))
    entries = docs.select("path", F.posexplode(F.arrays_zip(
        F.col("doc.root_keys").alias("root_key"),
        F.col("doc.root_has_status").alias("has_status"))).alias("position", "e"))
    return entries.select("path", F.col("position").cast("int").alias("position"),
                          "e.root_key", "e.has_status")


def scan_with_flags(files: DataFrame) -> DataFrame:
    """Every ``.json`` file: path, corrupt, root_keys (repeats kept), n_roots."""
    docs = (files.where(F.col("path").endswith(".json"))
            .select("path", inspect_document(F.col("content")).alias("doc")))
    corrupt = ~F.col("doc.is_object")
    return docs.select(
        "path", corrupt.alias("corrupt"),
        F.when(~corrupt, F.col("doc.root_keys")).alias("root_keys"),
        F.when(~corrupt, F.size("doc.root_keys")).cast("int").alias("n_roots"))


def pipe_line(items: Column) -> Column:
    """``'| '`` followed by each item and ``' | '``: ``[a, b]`` gives ``| a | b | ``."""
    return F.concat(F.lit("| "),
                    F.array_join(F.transform(items, lambda x: F.concat(x, F.lit(" | "))), ""))
