"""Key-value store operations: upsert by key, diff, delivery."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, functions as F

from quotewise.functions.documents import same_json
from quotewise.operators.replies import failed_call, settle


def apply_patch(store: DataFrame, patch: DataFrame) -> DataFrame:
    """The store after upserting ``patch`` by key; other keys are kept.

    Patch keys take the patch document whole (source ``patched``); every
    other key keeps its document, null included (source ``kept``).
    Applying the same patch again gives the same store.
    """
    kept = (store.select("key", "doc").join(patch.select("key"), "key", "left_anti")
            .withColumn("source", F.lit("kept")))
    patched = patch.select("key", "doc", F.lit("patched").alias("source"))
    return kept.unionByName(patched)


def diff_patch(store: DataFrame, patch: DataFrame) -> DataFrame:
    """Classify each patch key: new, unchanged (equal parsed JSON) or changed."""
    joined = patch.select("key", F.col("doc").alias("new_doc")).join(
        store.select("key", F.col("doc").alias("old_doc"), F.lit(True).alias("_in")),
        "key", "left")
    change = (F.when(F.col("_in").isNull(), "new")
              .when(same_json("old_doc", "new_doc"), "unchanged")
              .otherwise("changed"))
    return joined.select("key", change.alias("change"))


def deliver(patch: DataFrame, client_factory: Callable[[], object],
            batch_size: int = 500, attempts: int = 5, backoff: float = 0.5) -> None:
    """Send ``patch`` rows to a key-value store from the executors.

    ``client_factory`` builds a client on each executor; the client's
    ``update(dict)`` upserts whole documents by top-level key.  Upserts are
    idempotent, so a retried task or a replayed delivery changes nothing.
    Each batch is retried ``attempts`` times with exponential backoff.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        batch: dict = {}
        for row in rows:
            batch[row["key"]] = row["doc"]
            if len(batch) >= batch_size:
                _send_with_retry(client, batch, attempts, backoff)
                batch = {}
        if batch:
            _send_with_retry(client, batch, attempts, backoff)
    patch.select("key", "doc").foreachPartition(send)


def _send_with_retry(client, batch: dict, attempts: int, backoff: float) -> None:
    for attempt in range(attempts):
        try:
            client.update(batch)
            return
        except Exception:
            if attempt == attempts - 1:
                raise
            time.sleep(backoff * (2 ** attempt))


def delivery_ledger(patch: DataFrame, replies: DataFrame) -> DataFrame:
    """What became of each key of ``patch``, given the store's answers to its writes.

    ``state`` is ``written`` once any write was accepted, ``resend`` if there
    was no lasting answer (none at all, a time-out, an overload) and
    ``refused`` if the store turned the document down.  Writes replace whole
    documents, so sending the keys to resend again changes nothing else.
    Answers to keys outside the patch are ignored.
    """
    ledger = settle(patch.select("key"), replies, ["key"], failed_call(F.col("status")))
    state = (F.when(F.col("outcome") == "answered", "written")
             .when(F.col("outcome").isin("no_answer", "timed_out", "status_429") | F.col("outcome").startswith("status_5"), "resend")
             .otherwise("refused"))
    return ledger.select("key", state.alias("state"), "outcome", "answers", "replied_at")
