"""Declared schemas of the input tables and of the snapshot document."""

from pyspark.sql import types as T

QUOTE_COLUMNS = ["open", "high", "low", "close", "volume", "currency"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
INSTRUMENT = ["symbol", "country"]

# Column names of the status record of a snapshot document, in the order the
# quote provider returns them (the Date column first since the February 2026
# layout change).
STATUS_KEYS = ["Date", "Open", "High", "Low", "Close", "Volume", "Currency"]

WATCHLIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

QUOTE_HISTORY = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PROFILES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

PAIR_LISTINGS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PUBLISHED_STORE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("doc", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

PROVIDER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("request", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LISTING_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("time_utc_offset", T.LongType()),
    T.StructField("lang_id", T.LongType()),
    T.StructField("status", T.LongType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STORE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("replied_at", T.TimestampType()),
])

TABLES = {
    "watchlist": WATCHLIST,
    "quote_history": QUOTE_HISTORY,
    "profiles": PROFILES,
    "landed_files": LANDED_FILES,
    "pair_listings": PAIR_LISTINGS,
    "published_store": PUBLISHED_STORE,
    "provider_replies": PROVIDER_REPLIES,
    "listing_replies": LISTING_REPLIES,
    "store_replies": STORE_REPLIES,
}

# The snapshot document as the quote step writes it: one root key, the
# symbol, over a status record and the company description.
SNAPSHOT_BODY = T.StructType([
    T.StructField("status", T.StructType([
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
    ])),
    T.StructField("description", T.StringType()),
])
