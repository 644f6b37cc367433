"""Operators on small inputs built here, including odd rows.

All symbols, prices and descriptions below are made up for the tests.
"""

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql import functions as F

from quotewise.functions.documents import inspect_text
from quotewise.operators import publish, quotes, snapshots
from quotewise.operators.reshape import matrix_entries, with_row_index
from quotewise.plans.pairs import _leaves_of, first_element_pairs, filter_pairs, walk_leaves
from quotewise.session import fresh_folder
from quotewise.sources.landing import land_documents, read_landed, read_landing_folder

ROOT = "/data/landing/stocks"


def doc(symbol, keys, values, description="d"):
    return json.dumps({symbol: {"status": {"keys": keys, "values": values},
                                "description": description}})


def files_df(spark, rows):
    return spark.createDataFrame(rows, "path string, content string")


def test_inspect_keeps_number_tokens_and_repeated_roots():
    facts = inspect_text('{"A": {"status": {"keys": ["Open","Close"], "values": [7.50, NaN]}}}')
    assert facts["values"] == ["7.50", "NaN"] and facts["values_json"] == "[7.50,NaN]"
    assert inspect_text('{"A": 1, "A": 2}')["root_keys"] == ["A", "A"]
    assert not inspect_text('{"A": 1} trailing')["parsed"]


def test_quarantine_reasons(spark):
    good = doc("ACME", ["Open", "Close"], [1.5, 2])
    rows = [
        (f"{ROOT}/2026-03-02/x/ACME.json", good),
        (f"{ROOT}/2026-03-02/x/T1.json", '{"T1": {"status": '),
        (f"{ROOT}/2026-03-02/x/T2.json", ""),
        (f"{ROOT}/2026-03-02/x/T3.json", "[1]"),
        (f"{ROOT}/2026-03-02/x/T4.json", "{}"),
        (f"{ROOT}/2026-03-02/x/T5.json", '{"T5": {"status": {}}, "T5": {}}'),
        (f"{ROOT}/2026-03-02/x/T6.json", doc("OTHER", ["Open"], [1])),
        (f"{ROOT}/2026-03-02/x/T7.json", json.dumps({"T7": {"description": "no status"}})),
        (f"{ROOT}/2026-03-02/x/T8.json", doc("T8", ["Open", "Close"], [1])),
        (f"{ROOT}/2026-03-02/x/T9.json", doc("T9", ["Open", "Open"], [1, 2])),
        (f"{ROOT}/2026-03-02/x/T10.json", doc("T10", ["Open", None], [1, 2])),
        (f"{ROOT}/2026-03-02/x/T11.json", '{"T11":\n {"status": {"keys": ["Open"], "values": [NaN]}}}'),
        (f"{ROOT}/2026-03-02/_SUCCESS", ""),
    ]
    got = {r["path"].split("/")[-1]: r["reason"]
           for r in snapshots.quarantine(files_df(spark, rows)).collect()}
    assert got == {"ACME.json": None, "T1.json": "unparsable", "T2.json": "unparsable",
                   "T3.json": "not_object", "T4.json": "no_root", "T5.json": "many_roots",
                   "T6.json": "root_mismatch", "T7.json": "no_status",
                   "T8.json": "length_mismatch", "T9.json": "bad_keys",
                   "T10.json": "bad_keys", "T11.json": None}


def test_valid_snapshot_names_keep_dots_and_zeros(spark):
    rows = [(f"{ROOT}/2026-03-02/japan/0700.json", doc("0700", ["Close"], ["7.50"])),
            (f"{ROOT}/2026-03-02/united states/BB.B.json", doc("BB.B", ["Close"], [1]))]
    got = sorted((r["symbol"], r["country"])
                 for r in snapshots.valid_snapshots(files_df(spark, rows)).collect())
    assert got == [("0700", "japan"), ("BB.B", "united states")]


def test_latest_quote_ties_and_order(spark):
    t0 = dt.datetime(2026, 3, 2, 7)
    rows = [(2, "A", "x", dt.date(2026, 3, 3), 1.0, t0), (1, "A", "x", dt.date(2026, 3, 4), 2.0, t0),
            (3, "A", "x", dt.date(2026, 3, 4), 3.0, t0), (3, "A", "x", dt.date(2026, 3, 4), 3.0, t0)]
    df = spark.createDataFrame(rows, "fetch_id long, symbol string, country string, "
                                     "trade_date date, close double, fetched_at timestamp")
    df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                          [("open", "double"), ("high", "double"), ("low", "double"),
                           ("volume", "bigint"), ("currency", "string")]])
    latest = quotes.latest_quotes(df).collect()
    assert [(r["trade_date"], r["close"], r["fetch_id"]) for r in latest] == \
        [(dt.date(2026, 3, 4), 3.0, 3)]


def test_english_profile_null_description_ranks_lowest(spark):
    t0 = dt.datetime(2026, 3, 2)
    rows = [("A", "x", "english", None, t0), ("A", "x", "english", "b", t0),
            ("A", "x", "english", "a", t0), ("A", "x", "french", "z", t0)]
    df = spark.createDataFrame(rows, "symbol string, country string, language string, "
                                     "description string, fetched_at timestamp")
    assert [r["description"] for r in quotes.english_profiles(df).collect()] == ["b"]


def test_land_replaces_only_landed_keys(spark):
    folder = fresh_folder(spark, "land-test")
    schema = "country string, symbol string, document string"
    land_documents(spark.createDataFrame([("x", "A", "a1"), ("x", "B", "b1"), ("jp", "0700", "z")],
                                         schema), folder, ["country", "symbol"])
    land_documents(spark.createDataFrame([("x", "A", "a2")], schema), folder, ["country", "symbol"])
    got = sorted((r["symbol"], r["document"])
                 for r in read_landed(spark, folder, ["country", "symbol"]).collect())
    assert got == [("0700", "z"), ("A", "a2"), ("B", "b1")]


def test_landed_files_hold_the_text_under_the_key(spark, tmp_path):
    names = ["BB.B", "_X", ".Y", "A/B", "C:D", "50%2F", "united states"]
    docs = spark.createDataFrame([("2026-03-02", name, f"line\n{name} \u2028é") for name in names],
                                 "day string, symbol string, document string")
    for _ in range(2):
        land_documents(docs, str(tmp_path), ["day", "symbol"])
    assert (tmp_path / "2026-03-02" / "BB.B.json").read_text(encoding="utf-8") == "line\nBB.B \u2028é"
    assert len([path for path in (tmp_path / "2026-03-02").iterdir() if path.suffix != ".crc"]) == len(names)
    landed = read_landed(spark, str(tmp_path), ["day", "symbol"]).drop("path")
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, docs.collect()))


def test_landing_nothing_reads_back_empty(spark, tmp_path):
    schema = "symbol string, document string"
    land_documents(spark.createDataFrame([], schema), str(tmp_path / "none"), ["symbol"])
    assert read_landed(spark, str(tmp_path / "none"), ["symbol"]).count() == 0


def test_read_landing_folder_reads_whole_files(spark, tmp_path):
    target = tmp_path / "stocks" / "2026-03-02" / "x"
    target.mkdir(parents=True)
    (target / "A.json").write_text('{"A":\n {"status": {"keys": ["Close"], "values": [1]}}}')
    (target / "_SUCCESS").write_text("")
    files = read_landing_folder(spark, str(tmp_path))
    valid = snapshots.valid_snapshots(files.select(
        F.regexp_replace("path", "^file:", "").alias("path"), "content")).collect()
    assert [(r["symbol"], r["values"]) for r in valid] == [("A", ["1"])]


def test_apply_patch_is_idempotent(spark):
    store = spark.createDataFrame([("a", "1"), ("b", "2"), ("n", None)], "key string, doc string")
    patch = spark.createDataFrame([("b", "3"), ("c", "4")], "key string, doc string")
    once = publish.apply_patch(store, patch)
    twice = publish.apply_patch(once.select("key", "doc"), patch)
    want = [("a", "1", "kept"), ("b", "3", "patched"), ("c", "4", "patched"), ("n", None, "kept")]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r)[:2] for r in twice.collect()) == [w[:2] for w in want]


def test_diff_ignores_member_order(spark):
    store = spark.createDataFrame([("a", '{"x": 1, "y": [1.5]}'), ("b", "oops")], "key string, doc string")
    patch = spark.createDataFrame([("a", '{"y": [1.5], "x": 1}'), ("b", "{}"), ("c", "{}")],
                                  "key string, doc string")
    got = dict(tuple(r) for r in publish.diff_patch(store, patch).collect())
    assert got == {"a": "unchanged", "b": "changed", "c": "new"}


def test_diff_compares_numbers_by_value(spark):
    pairs = [("1e2", "100", "unchanged"), ("[NaN]", "[NaN]", "unchanged"), ("7.50", "7.5", "unchanged"),
             ('{"a": 1, "a": 2}', '{"a": 2}', "unchanged"), ("-0", "0.0", "unchanged"), ('"1"', "1", "changed"),
             ("[1, 2]", "[2, 1]", "changed"), ("true", "1", "changed"), (None, "null", "changed"),
             ("[" * 5000 + "]" * 5000, "[" * 5000 + " ]" * 5000, "unchanged")]
    rows = [(str(n), *pair) for n, pair in enumerate(pairs)]
    table = spark.createDataFrame(rows, "key string, old string, new string, change string")
    got = publish.diff_patch(table.select("key", F.col("old").alias("doc")),
                             table.select("key", F.col("new").alias("doc")))
    assert dict(map(tuple, got.collect())) == {row[0]: row[3] for row in rows}


def test_delivery_repeats_failed_batches(spark, tmp_path):
    folder = str(tmp_path)

    class Client:
        """Fails the first update of each batch, after storing half of it."""

        def __init__(self):
            self.failed = False

        def update(self, docs):
            import os
            for key, doc in list(docs.items())[:None if self.failed else 1]:
                with open(os.path.join(folder, key), "w") as out:
                    out.write(doc)
            self.failed = not self.failed
            if self.failed:
                raise ConnectionError
    patch = spark.createDataFrame([(f"k{n}", str(n)) for n in range(20)], "key string, doc string")
    publish.deliver(patch, Client, batch_size=3, backoff=0)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {f"k{n}": str(n) for n in range(20)}


def test_matrix_entries_ignore_extra_cells(spark):
    rows = spark.createDataFrame([(1, 0, ["1", "2", "9"]), (1, 1, ["3", "4", "9"])],
                                 "m int, r int, cells array<string>")
    got = {r["entry"]: r["value"] for r in
           matrix_entries(rows, "m", "r", F.col("cells"), ["a", "b"]).collect()}
    assert got == {"a row 0 item 0": "1", "b row 0 item 1": "2",
                   "a row 1 item 0": "3", "b row 1 item 1": "4"}


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select(F.format_string("%05d", (F.col("id") * 7919) % 500).alias("k"))
    got = sorted((r["row_index"], r["k"]) for r in with_row_index(df, ["k"], partitions=5).collect())
    assert got == [(i, f"{i:05d}") for i in range(500)]


def test_walk_leaves_paths_and_types(spark):
    replies = spark.createDataFrame([(1, '{"a": {"b": [1, "x", {}, [], null, true]}}'), (2, "bad")],
                                    "response_id long, body string")
    got = {r["path"]: (r["depth"], r["type"], r["value"]) for r in walk_leaves(replies).collect()}
    assert got == {"$.a.b[0]": (3, "number", "1"), "$.a.b[1]": (3, "string", '"x"'),
                   "$.a.b[2]": (3, "object", "{}"), "$.a.b[3]": (3, "array", "[]"),
                   "$.a.b[4]": (3, "null", "null"), "$.a.b[5]": (3, "boolean", "true")}


def test_leaves_of_many_replies_are_handed_on_in_small_batches():
    replies = pa.record_batch({"response_id": [7, 8, 9], "body": [json.dumps([0] * 25_000), None, '{"a": 1}']})
    batches = list(_leaves_of(iter([replies])))
    assert [batch.num_rows for batch in batches] == [10_000, 10_000, 5_001]
    assert batches[2].slice(4_999).to_pylist() == [
        {"response_id": 7, "path": "$[24999]", "depth": 1, "type": "number", "value": "0"},
        {"response_id": 9, "path": "$.a", "depth": 1, "type": "number", "value": "1"}]


def test_first_element_pairs_and_usd_filter(spark):
    body = json.dumps({"data": [{"screen_data": {"pairs_data": [
        {"pair_ID": 1, "pair_name": "AAA/USD"}, {"pair_ID": 2, "pair_name": "USDT/EUR"},
        {"pair_ID": 3, "pair_name": "BBB/EUR"}, {"pair_ID": 4, "pair_name": "ccc/usd"}]}},
        {"screen_data": {"pairs_data": [{"pair_ID": 5, "pair_name": "SKIPPED/USD"}]}}]})
    replies = spark.createDataFrame([(1, body), (2, '{"data": []}'), (3, None), (4, '{"data": [{}]}')],
                                    "response_id long, body string")
    pairs = first_element_pairs(replies)
    assert pairs.count() == 4
    assert [r["pair_name"] for r in filter_pairs(pairs).orderBy("position").collect()] == \
        ["AAA/USD", "USDT/EUR"]


def test_normalize_nested_keeps_arrays_whole(spark):
    from quotewise.operators.reshape import normalize_nested
    df = spark.createDataFrame([({"b": 1, "c": [1, 2]}, "x")],
                               "a struct<b: int, c: array<int>>, d string")
    out = normalize_nested(df)
    assert out.columns == ["a.b", "a.c", "d"]
    assert tuple(out.first()) == (1, [1, 2], "x")


def test_read_json_flags_corrupt_files(spark, tmp_path):
    from quotewise.schemas import SNAPSHOT_BODY
    from quotewise.sources.landing import read_json
    (tmp_path / "good.json").write_text('{"status": {"keys": ["Open"],\n "values": ["1"]}}')
    (tmp_path / "bad.json").write_text('{"status": ')
    rows = read_json(spark, str(tmp_path), SNAPSHOT_BODY).collect()
    good = [r for r in rows if r["_corrupt_record"] is None]
    assert len(rows) == 2 and [r["status"]["keys"] for r in good] == [["Open"]]
