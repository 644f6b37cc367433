"""Calls to remote services from the executors, with bounded retries.

Every call leaves a reply row, failed ones included, so a run can be settled,
audited and resumed from the replies alone.  Calls are spread over the
partitions of the request frame, whose number caps how many run at a time.
A task may run twice, so only calls that may be repeated belong here: reads,
and writes that replace whole documents.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

REPLY_FIELDS = [T.StructField("status", T.LongType()), T.StructField("replied_at", T.TimestampType()),
                T.StructField("body", T.StringType())]

Client = Callable[[dict], tuple[int, str | None]]


def _worth_repeating(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def call_service(requests: DataFrame, client_factory: Callable[[], Client], attempts: int = 3, backoff: float = 0.5,
                 partitions: int | None = None) -> DataFrame:
    """Send each row of ``requests`` to a service; return its columns with a row for each answer.

    ``client_factory`` builds a client on each executor.  The client takes the
    request as a dict and returns status and text; an ``OSError`` counts as a
    call without an answer, with a null status.  Calls without an answer, with
    status 429 or from 500 on are repeated after a growing pause.

    Adds ``reply_id``, ``status``, ``replied_at`` and ``body``.  Save the result
    before using it: each action on this frame calls the service again.
    """
    schema = T.StructType([*requests.schema.fields, *REPLY_FIELDS])
    arrow_schema = to_arrow_schema(schema)

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        for batch in batches:
            replies = []
            for request in batch.to_pylist():
                for attempt in range(attempts):
                    if attempt:
                        time.sleep(backoff * 2 ** (attempt - 1))
                    try:
                        status, body = client(request)
                    except OSError:
                        status, body = None, None
                    replies.append({**request, "status": status, "replied_at": dt.datetime.now(dt.timezone.utc), "body": body})
                    if not _worth_repeating(status):
                        break
            yield pa.RecordBatch.from_pylist(replies, schema=arrow_schema)
    spread = requests.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism)
    replies = spread.mapInArrow(call, schema)
    return replies.withColumn("reply_id", F.xxhash64(*requests.columns, "replied_at"))
