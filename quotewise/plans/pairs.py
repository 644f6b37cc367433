"""Jobs over the raw replies of the digital-asset pair-listing service."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from quotewise.functions.json_text import FAILED, Number, Object, clean, leaves, parse, scalar
from quotewise.functions.time import utc_date
from quotewise.operators.catalog import saved_result
from quotewise.operators.replies import failed_call, settle
from quotewise.session import fresh_folder, work_database
from quotewise.sources.tables import read_table

PAIRS = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("pair_id", T.LongType()),
    T.StructField("pair_name", T.StringType()), T.StructField("last", T.DoubleType()),
    T.StructField("change_percent", T.DoubleType())]))

LISTING = T.StructType([T.StructField("reason", T.StringType()), T.StructField("pairs", PAIRS)])

LEAF = {"path": pa.string(), "depth": pa.int32(), "type": pa.string(), "value": pa.string()}

#: Leaves that a task holds before it hands them on.
LEAVES_AT_ONCE = 10_000


def _member(value, name: str):
    """A member of an object, the last of repeated ones, or None."""
    return dict(value).get(name) if isinstance(value, Object) else None


def _number(value) -> float | None:
    return float(value) if isinstance(value, Number) else None


def _whole(value) -> int | None:
    """A whole number within the range of bigint, else None."""
    number = _number(value)
    if number is None or not abs(number) <= 2.0 ** 63 or not number.is_integer():
        return None
    whole = int(value) if value.lstrip("-").isdigit() else int(number)
    return whole if -2 ** 63 <= whole < 2 ** 63 else None


def _is_array(value) -> bool:
    return isinstance(value, list) and not isinstance(value, Object)


def _listing(body: str | None) -> tuple[str | None, list[tuple]]:
    """Why a reply is unusable, or None, and the pairs of its first data element."""
    reply = parse(body)
    if not isinstance(reply, Object):
        return ("unparsable" if reply is FAILED else "not_object"), []
    data = _member(reply, "data")
    if not _is_array(data) or not data:
        return "no_data", []
    pairs = _member(_member(data[0], "screen_data"), "pairs_data")
    if not _is_array(pairs):
        return "no_pairs", []
    name = lambda pair: _member(pair, "pair_name")
    return None, [(place, _whole(_member(pair, "pair_ID")),
             clean(name(pair)) if isinstance(name(pair), str) and not isinstance(name(pair), Number) else None,
             _number(_member(pair, "last")), _number(_member(pair, "change_percent")))
            for place, pair in enumerate(pairs)]


@F.pandas_udf(LISTING)
def _listing_of(bodies: pd.Series) -> pd.DataFrame:
    names = ("position", "pair_id", "pair_name", "last", "change_percent")
    listings = [_listing(body) for body in bodies]
    return pd.DataFrame({"reason": pd.Series([reason for reason, _ in listings], dtype=object),
                         "pairs": pd.Series([[dict(zip(names, pair)) for pair in pairs] for _, pairs in listings], dtype=object)})


def first_element_pairs(replies: DataFrame) -> DataFrame:
    """Every pair under the first ``data`` element of each reply.

    Columns: response_id, position (0-based), pair_id, pair_name (as stored, or
    null if it is no string), last, change_percent.  Bodies that aren't one
    JSON value, empty ``data`` and a first element without ``screen_data`` give
    no rows; later elements are ignored.
    """
    return replies.select("response_id", F.inline(_listing_of("body")["pairs"]))


def pair_listing_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed pairs of the first data element of every reply."""
    return first_element_pairs(read_table(spark, base_dir, "pair_listings"))


def filter_pairs(pairs: DataFrame, text: str = "USD") -> DataFrame:
    """Pairs whose name contains ``text`` (case-sensitive, anywhere)."""
    return pairs.where(F.col("pair_name").contains(text))


def usd_pair_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair names containing USD under the first data element of each reply."""
    pairs = filter_pairs(pair_listing_pairs(spark, base_dir))
    return pairs.select("response_id", "position", "pair_name")


def daily_bars(pairs: DataFrame) -> DataFrame:
    """Open, high, low, close, last name and number of observations by pair and UTC day.

    ``pairs`` holds ``fetched_at``, ``response_id`` and the columns of
    :func:`first_element_pairs`; entries without an id or a price don't count.
    Observations are ordered by time, reply and place.  First and last are
    the least and greatest of such tuples, so all figures are computed
    partially before the shuffle and no order of storage matters.
    """
    seen = pairs.where(F.col("pair_id").isNotNull() & F.col("last").isNotNull() & ~F.isnan("last"))
    moment = F.struct("fetched_at", "response_id", "position", "last", "pair_name")
    bars = seen.groupBy("pair_id", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.min(moment).alias("first"), F.max(moment).alias("final"), F.max("last").alias("high"),
        F.min("last").alias("low"), F.count("*").alias("observations"))
    return bars.select("pair_id", "day", "final.pair_name", F.col("first.last").alias("open"), "high", "low",
                       F.col("final.last").alias("close"), "observations")


def pair_daily_bars(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Daily price history of every pair, saved as table ``bars``.

    Unusable replies go to the table ``quarantine`` with their text and a
    reason: unparsable, not_object, no_data or no_pairs.
    """
    target = database or work_database(spark, "pairs")
    read = fresh_folder(spark, "pair-listings")
    read_table(spark, base_dir, "pair_listings").withColumn("listing", _listing_of("body")).select(
        "response_id", "fetched_at", "listing.reason", "listing.pairs",
        F.when(F.col("listing.reason").isNotNull(), F.col("body")).alias("body")).write.parquet(read)
    replies = spark.read.parquet(read)
    saved_result(replies.where("reason is not null").select("response_id", "fetched_at", "reason", "body"),
                 "quarantine", f"{target}.quarantine")
    pairs = replies.where("reason is null").select("response_id", "fetched_at", F.inline("pairs"))
    return saved_result(daily_bars(pairs), "bars", f"{target}.bars")


def fetch_pair_listings(spark: SparkSession, base_dir: str, time_utc_offset: int = 28_800, lang_id: int = 1,
                        table: str | None = None) -> DataFrame:
    """For each scheduled run the raw listing that answered it, or why none did, saved as a table.

    Only answers to the given request parameters count.  Of several good ones
    the latest is taken.
    """
    replies = read_table(spark, base_dir, "listing_replies")
    asked = replies.where((F.col("time_utc_offset") == time_utc_offset) & (F.col("lang_id") == lang_id))
    problem = F.coalesce(failed_call(F.col("status")), F.col("listing.reason"))
    settled = settle(replies.select("run_at"), asked.withColumn("listing", _listing_of("body")), ["run_at"], problem, ["body"])
    return saved_result(settled.select("run_at", "outcome", "answers", F.col("reply_id").alias("response_id"),
                                       F.col("replied_at").alias("fetched_at"),
                                       F.when(F.col("outcome") == "answered", F.col("body")).alias("body")), "listings", table)


def _kind(value) -> str:
    if isinstance(value, Number):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, Object):
        return "object"
    return "array" if isinstance(value, list) else "null" if value is None else "boolean"


def _leaf_rows(bodies: pa.Array) -> Iterator[tuple]:
    """The place of a reply, then path, depth, type and JSON value of a leaf; one reply is parsed at a time."""
    for place, body in enumerate(bodies):
        tree = parse(body.as_py())
        if tree is not FAILED:
            for path, depth, leaf in leaves(tree):
                yield place, clean(path), depth, _kind(leaf), scalar(leaf)


def _leaves_of(replies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves of the replies' ``body`` with their ``response_id``.

    They take many times the memory of the text, so they are handed on in
    batches of their own.
    """
    for batch in replies:
        for rows in batched(_leaf_rows(batch["body"]), LEAVES_AT_ONCE):
            places, *columns = zip(*rows)
            yield pa.record_batch([batch["response_id"].take(pa.array(places)), *map(pa.array, columns, LEAF.values())],
                                  ["response_id", *LEAF])


def walk_leaves(replies: DataFrame) -> DataFrame:
    """Every leaf of every parseable reply, at any depth: path, depth, type and JSON value."""
    ids = replies.schema["response_id"].dataType.simpleString()
    return replies.select("response_id", "body").mapInArrow(
        _leaves_of, f"response_id {ids}, path string, depth int, type string, value string")


def walk_document_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every leaf of every pair-listing reply with its path, depth and type."""
    return walk_leaves(read_table(spark, base_dir, "pair_listings"))


# Reference SQL (DuckDB dialect) over views named after the input tables.
PAIR_DAILY_BARS_SQL = """
WITH replies AS (
  SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[0].screen_data.pairs_data') END AS pairs
  FROM pair_listings),
entries AS (
  SELECT response_id, fetched_at, unnest(CAST(pairs AS JSON[])) AS pair, generate_subscripts(CAST(pairs AS JSON[]), 1) AS place
  FROM replies WHERE json_type(pairs) = 'ARRAY'),
seen AS (
  SELECT (fetched_at, response_id, place) AS moment, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(pair->'pair_ID' AS BIGINT) AS pair_id, pair->>'pair_name' AS pair_name, CAST(pair->'last' AS DOUBLE) AS last
  FROM entries WHERE json_type(pair, '$.pair_ID') IN ('BIGINT', 'UBIGINT') AND json_type(pair, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT pair_id, day, arg_max(struct_pack(n := pair_name), moment).n AS pair_name, arg_min(last, moment) AS open, max(last) AS high,
       min(last) AS low, arg_max(last, moment) AS close, count(*) AS observations
FROM seen WHERE NOT isnan(last) GROUP BY ALL"""
