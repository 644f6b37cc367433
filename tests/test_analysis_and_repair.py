"""Flattening, SQL reports, repair, service answers and analysis over small tables made up here."""

import datetime as dt
import json
import logging
import math
import os
import random
import threading

import pandas as pd
import pytest
from quotewise.operators.groups import group_similar
from quotewise.operators.publish import delivery_ledger
from quotewise.operators.quotes import current_bars
from quotewise.plans import  pairs, repair
from quotewise.session import work_database
from quotewise.sources.landing import arrow_address, land_documents
from tests.conftest import data_dir, rows_of

UTC = dt.timezone.utc
ROOT = "/data/landing/stocks"
QUOTES = ("fetch_id long, symbol string, country string, trade_date date, open double, high double, low double, "
          "close double, volume long, currency string, fetched_at timestamp")
PROFILES = "symbol string, country string, language string, description string, fetched_at timestamp"
FILES = "path string, modified_at timestamp, length long, content string"


def at(day, hour=9, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def bar(fetch_id, symbol, day, close, fetched_at, **cells):
    values = {"open": 1.0, "high": 2.0, "low": 0.5, "close": close, "volume": 10, "currency": "USD"} | cells
    return (fetch_id, symbol, "x", dt.date(2026, 3, day), *values.values(), fetched_at)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def landed(spark, folder, contents):
    write(spark, folder, "landed_files", [(path, at(1), len(text), text) for path, text in contents.items()], FILES)


def snapshot(symbol, **cells):
    return json.dumps({symbol: {"status": {"keys": list(cells), "values": list(cells.values())}, "description": None}})


def flat(value, name=""):
    """Members by dotted name, by plain recursion."""
    if not isinstance(value, dict):
        return [(name, value)]
    return [pair for key, item in value.items() for pair in flat(item, f"{name}.{key}" if name else key)]


def members(df):
    return sorted(((row.path, row.column, json.loads(row.value)) for row in df.collect()), key=repr)


def test_bad_files_are_repaired_in_place_from_what_was_known(spark, tmp_path):
    bad = {f"{ROOT}/2026-03-05/x/{symbol}.json": "{" for symbol in ("AA", "NOTEXT", "LATE", "NONE")}
    good = {f"{ROOT}/2026-03-05/x/GOOD.json": snapshot("GOOD", Close=1), f"{ROOT}/2026-03-04/x/AA.json": snapshot("AA", Close=3)}
    landed(spark, tmp_path, bad | good)
    write(spark, tmp_path, "quote_history", [
        bar(1, "AA", 3, 1.0, at(3)), bar(2, "AA", 4, math.nan, at(5, 6, 59), volume=None), bar(3, "AA", 4, 9.0, at(5, 7)),
        bar(4, "AA", 3, 8.0, at(5, 6, 59)), bar(5, "NOTEXT", 3, 1.0, at(3)), bar(6, "LATE", 3, 1.0, at(5, 7))], QUOTES)
    write(spark, tmp_path, "profiles", [("AA", "x", "english", "older", at(2)), ("AA", "x", "english", None, at(4)), ("AA", "x", "english", "é", at(4)),
                                        ("AA", "x", "english", "newer", at(5, 7)), ("NOTEXT", "x", "french", "t", at(2))], PROFILES)
    folder = tmp_path / "landing"
    parts = [(*path.split("/")[-3:-1], path.split("/")[-1][:-5], text) for path, text in (bad | good).items()]
    land_documents(spark.createDataFrame(parts, "run_date string, country string, symbol string, document string"), str(folder),
                   ["run_date", "country", "symbol"])
    before = {path: path.stat().st_mtime_ns for path in folder.rglob("*.json")}
    got = {row.path.split("/")[-1]: (row.outcome, row.document) for row in repair.repair_landed_files(spark, str(tmp_path), str(folder)).collect()}
    document = got["AA.json"][1]
    assert {name: outcome for name, (outcome, _) in got.items()} == {
        "AA.json": "repaired", "NOTEXT.json": "no_profile", "LATE.json": "no_history", "NONE.json": "no_history"}
    assert repr(json.loads(document)) == repr({"AA": {"status": {
        "keys": ["Date", "Open", "High", "Low", "Close", "Volume", "Currency"], "values": ["2026-03-04", 1.0, 2.0, 0.5, math.nan, None, "USD"]},
        "description": "é"}})
    assert (folder / "2026-03-05/x/AA.json").read_text("utf-8") == document
    assert {path for path, time in before.items() if path.stat().st_mtime_ns != time} == {folder / "2026-03-05/x/AA.json"}


def test_repairs_match_reference_sql(spark, duck):
    got = []
    for row in repair.repair_landed_files(spark, data_dir()).collect():
        if row.document is not None:
            (symbol, body), = json.loads(row.document).items()
            got.append((row.path, row.outcome, *body["status"]["values"], body["description"]))
    want = [(*row[:2], str(row[2]), *row[3:]) for row in duck.execute(repair.REPAIRED_VALUES_SQL).fetchall() if row[1] == "repaired"]
    assert got and rows_of(got) == rows_of(want)


def listing(*entries, **more):
    return json.dumps({"data": [{"screen_data": {"pairs_data": list(entries)}}, {"screen_data": {"pairs_data": [{"pair_ID": 9, "last": 1}]}}]} | more)


def test_pair_bars_don_t_depend_on_the_order_of_replies(spark, tmp_path):
    day = lambda hour: dt.datetime(2026, 3, 2, hour, tzinfo=UTC)
    rows = [(3, day(5), listing({"pair_ID": 1, "last": 5, "pair_name": " a/USD"}, {"pair_ID": 1, "last": 7}, {"pair_ID": 2, "last": None})),
            (1, day(5), listing({"pair_ID": 1, "last": 6.5, "pair_name": "old"}, {"pair_ID": "1", "last": 9}, {"pair_ID": 10 ** 20, "last": 9})),
            (2, day(23), listing({"pair_ID": 1, "last": 1, "pair_name": "z"}, {"pair_ID": 1.5, "last": 9}, {"pair_ID": 1, "last": math.nan}, 4)),
            (4, dt.datetime(2026, 3, 3, 0, tzinfo=UTC), listing({"pair_ID": 1, "last": 4})),
            (5, day(1), None), (6, day(1), "[1]"), (7, day(1), '{"data": []}'), (8, day(1), '{"data": [{}]}'), (9, day(1), listing()[:-1])]
    want = [(1, dt.date(2026, 3, 2), "z", 6.5, 7.0, 1.0, 1.0, 4), (1, dt.date(2026, 3, 3), None, 4.0, 4.0, 4.0, 4.0, 1)]
    for order in (rows, rows[::-1]):
        write(spark, tmp_path, "pair_listings", order, "response_id long, fetched_at timestamp, body string")
        database = work_database(spark, "pair_test")
        assert sorted(tuple(row) for row in pairs.pair_daily_bars(spark, str(tmp_path), database).collect()) == want
        assert {row.response_id: row.reason for row in spark.table(f"{database}.quarantine").collect()} == {
            5: "unparsable", 6: "not_object", 7: "no_data", 8: "no_pairs", 9: "unparsable"}
    ids = {row.pair_id for row in pairs.pair_listing_pairs(spark, str(tmp_path)).where("response_id = 1").collect()}
    assert ids == {1, None}


class FlakyProvider:
    """A made-up provider: one symbol needs a second call, one never answers, one doesn't exist."""

    def __init__(self):
        self.calls = {}

    def __call__(self, request):
        key = (request["request"], request["symbol"])
        self.calls[key] = self.calls.get(key, 0) + 1
        if request["symbol"] == "DOWN":
            raise TimeoutError
        if request["symbol"] == "GONE":
            return 404, None
        if self.calls[key] == 1 and request["symbol"] == "BUSY":
            return 429, "slow down"
        if request["request"] == "profile":
            return 200, '{"desc": "made up"}'
        return 200, json.dumps({"recent": [{"date": "02/03/2026", "open": 1, "close": math.nan, "volume": 5, "currency": "USD"},
                                           {"date": "03/03/2026", "close": 2}, {"date": "03/03/2026", "close": 3}, {"close": 4}, {"date": "3.3."}]})


def test_each_patched_key_has_one_delivery_state(spark):
    patch = spark.createDataFrame([(key,) for key in ("ok", "late", "busy", "bad", "silent", "slow")], "key string")
    replies = spark.createDataFrame([
        (1, "ok", 200, at(2)), (2, "ok", 503, at(3)), (3, "late", None, at(2)), (4, "late", 200, at(3)), (5, "busy", 429, at(2)),
        (6, "bad", 400, at(2)), (7, "slow", None, at(2)), (8, "stranger", 200, at(2))], "reply_id long, key string, status long, replied_at timestamp")
    ledger = delivery_ledger(patch, replies)
    assert {row.key: row.state for row in ledger.collect()} == {
        "ok": "written", "late": "written", "busy": "resend", "bad": "refused", "silent": "resend", "slow": "resend"}


def test_listing_runs_take_answers_to_their_own_parameters(spark):
    runs = pairs.fetch_pair_listings(spark, data_dir()).collect()
    replies = spark.read.parquet(f"{data_dir()}/listing_replies.parquet").collect()
    assert {row.run_at for row in runs} == {row.run_at for row in replies} and len(runs) == len({row.run_at for row in runs})
    own = {row.reply_id: row for row in replies if (row.time_utc_offset, row.lang_id) == (28800, 1)}
    for row in runs:
        if row.outcome == "answered":
            assert own[row.response_id].body == row.body and "pairs_data" in row.body
        else:
            assert row.body is None
    assert len({row.outcome for row in runs}) > 1


@pytest.mark.parametrize("folder,address", [("s3a://bucket/a b", "s3://bucket/a b"), ("file:/tmp/x", "/tmp/x"), ("file:///tmp/x", "/tmp/x"),
                                            ("hdfs://host/x", "hdfs://host/x"), ("/tmp/s3a://x", "/tmp/s3a://x")])
def test_landing_folders_have_an_address_that_arrow_knows(folder, address):
    assert arrow_address(folder) == address


def test_groups_hold_neighbours(spark):
    rng = random.Random(5)
    centres = [(i % 4, i // 4) for i in range(8)]
    figures = spark.createDataFrame([(f"{i}", "x", 0.01 * a + rng.gauss(0, 1e-4), b + rng.gauss(0, 1e-2)) for i, (a, b) in enumerate(centres * 9)],
                                    "symbol string, country string, mean_return double, volatility double")
    groups = {int(row.symbol): row.group_id for row in group_similar(figures).collect()}
    assert len(set(groups.values())) == 8
    assert all(groups[i] == groups[i % 8] for i in groups)
    assert group_similar(figures.limit(0)).count() == 0
    assert {row.group_id for row in group_similar(figures.limit(1)).collect()} == {0}
