"""Streaming jobs: latest quotes, landing quarantine and published snapshots.

Each job reads its input as a file stream with a declared schema, keeps its
progress in a checkpoint folder (each input file is processed once across
restarts) and, for upserts, keeps state in the target table itself: every
micro-batch merges its rows into the buckets that hold its keys with the same
``max(struct(order..., payload))`` choice the batch jobs use, so arrival
order, batch split, replays and restarts do not change the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.operators import quotes as q
from quotewise.operators import snapshots as s
from quotewise.schemas import INSTRUMENT, QUOTE_COLUMNS, TABLES
from quotewise.session import fresh_folder
from quotewise.streaming.versions import merge_batch, read_version

LATEST = ["symbol", "country", "trade_date"] + QUOTE_COLUMNS + ["fetched_at", "fetch_id"]


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``base_dir``.

    A table is a folder of part files, or one file of the table's name, which
    a stream can only read through the folder around it.
    """
    path = f"{base_dir}/{name}.parquet"
    files = spark.read.schema(TABLES[name]).parquet(path).inputFiles()
    reader = spark.readStream.schema(TABLES[name])
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        path, reader = base_dir, reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a landing folder's ``.json`` files whole, as (path, content)."""
    files = (spark.readStream.option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.json").text(folder))
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def _run(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_latest_quotes(batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge one batch of replies into the latest-quote table."""
    merge_batch(batch.select(*LATEST), INSTRUMENT, q.latest_quotes, target, batch_id)


def maintain_latest_quotes(replies: DataFrame, target: str, checkpoint: str) -> None:
    """Run the reply stream until it has no more input, upserting after each batch."""
    writer = replies.writeStream.foreachBatch(
        lambda df, batch_id: upsert_latest_quotes(df, batch_id, target))
    _run(writer, checkpoint)


def stream_latest_quotes(spark: SparkSession, base_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest quote per instrument, maintained from the reply stream."""
    root = folder or fresh_folder(spark, "latest-quotes-stream")
    maintain_latest_quotes(table_stream(spark, base_dir, "quote_history", max_files_per_trigger),
                           f"{root}/table", f"{root}/checkpoint")
    latest = read_version(spark, f"{root}/table")
    return latest.select(*LATEST[:-1])


def quarantine_stream(files: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a quarantine row per bad ``.json`` file as files arrive.

    The file sink commits each batch in its own log, so a restart neither
    repeats nor loses rows.
    """
    bad = s.quarantine(files).where(F.col("reason").isNotNull())
    _run(bad.writeStream.format("parquet").option("path", sink), checkpoint)


def stream_landing_quarantine(spark: SparkSession, base_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Bad landed files with their first failing check, judged as they arrive."""
    root = folder or fresh_folder(spark, "quarantine-stream")
    files = table_stream(spark, base_dir, "landed_files").select("path", "content")
    quarantine_stream(files, f"{root}/quarantine", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/quarantine").select("path", "symbol", "reason")


def newest_documents(docs: DataFrame) -> DataFrame:
    """Per key, the document of the greatest run date."""
    newest = docs.groupBy("key").agg(F.max(F.struct("run_date", "doc")).alias("n"))
    return newest.select("key", "n.run_date", "n.doc")


def refresh_batch(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    """One micro-batch of landed files: quarantine bad ones, upsert good ones.

    Outputs of batch ``n`` go to folders named by ``n``, rebuilt whole on a
    replay, so replaying a batch changes nothing.
    """
    inspected = s.inspect_json_files(batch.select("path", "content")).drop("content").cache()
    try:
        (inspected.where(F.col("reason").isNotNull()).select("path", "symbol", "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
        valid = inspected.where(F.col("reason").isNull() & F.col("run_date").isNotNull()).select(
            "symbol", "country", "run_date", F.col("doc.keys").alias("keys"),
            F.col("doc.values_json").alias("values_json"),
            F.col("doc.description").alias("description"))
        newest = s.newest_per_instrument(valid, ["keys", "values_json", "description"])
        docs = newest.select(s.store_key(F.col("symbol"), F.col("country")).alias("key"),
                             "run_date", s.status_doc(F.col("keys"), F.col("values_json"),
                                                      F.col("description")).alias("doc"))
        merge_batch(docs, ["key"], newest_documents, target, batch_id)
    finally:
        inspected.unpersist()


def incremental_refresh(files: DataFrame, target: str, quarantine: str, checkpoint: str) -> None:
    """Keep the published snapshots current from a stream of landed files."""
    writer = files.writeStream.foreachBatch(
        lambda df, batch_id: refresh_batch(df, batch_id, target, quarantine))
    _run(writer, checkpoint)


def incremental_refresh_stream(spark: SparkSession, base_dir: str,
                               folder: str | None = None) -> DataFrame:
    """Published snapshot per instrument, kept current from the landing stream."""
    root = folder or fresh_folder(spark, "refresh-stream")
    files = table_stream(spark, base_dir, "landed_files").select("path", "content")
    incremental_refresh(files, f"{root}/published", f"{root}/quarantine", f"{root}/checkpoint")
    return read_version(spark, f"{root}/published").select("key", "run_date", "doc")
