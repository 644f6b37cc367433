"""Jobs over small tables made up here, with the rows they must return."""

import datetime as dt
import json
import shutil

import pytest

from quotewise.operators import quotes as operators
from quotewise.plans import  landing, model, pipeline, quotes, store
from quotewise.session import work_database
from quotewise.sources.landing import read_landed

ROOT = "/data/landing/stocks"
DAY = dt.date(2026, 3, 2)
NEXT = dt.date(2026, 3, 3)
KEYS = ["Date", "Open", "High", "Low", "Close", "Volume", "Currency"]
ODD_TEXT = 'says "hi" next\u0085line\nend\\'
QUOTE = ("fetch_id long, symbol string, country string, trade_date date, open double, high double, low double, "
         "close double, volume long, currency string, fetched_at timestamp")


def at(hour, day=2):
    return dt.datetime(2026, 3, day, hour)


def snapshot(symbol, close, description="d"):
    return json.dumps({symbol: {"status": {"keys": ["Close"], "values": [close]}, "description": description}})


FILES = [
    (f"{ROOT}/2026-03-02/x/AA.json", snapshot("AA", 1.5)),
    (f"{ROOT}/2026-04-02/x/AA.json", snapshot("AA", 2.5, None)),
    (f"{ROOT}/2026-03-02/y/0012.json", snapshot("0012", 7)),
    (f"{ROOT}/2026-04-02/y/0012.json", '{"0012": '),
    (f"{ROOT}/2026-04-02/y/two.json", '{"two": {"status": {"keys": [], "values": []}},\n "two": 1}'),
    (f"{ROOT}/2026-04-02/_SUCCESS", ""),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    write("watchlist", [("main", "AA", "x", at(1)), ("more", "AA", "x", at(1)), ("main", "NOQUOTE", "x", at(1)),
                        ("main", "NOPROFILE", "x", at(1))],
          "list_name string, symbol string, country string, added_at timestamp")
    write("quote_history", [
        (1, "AA", "x", DAY, 1.0, 2.0, 0.5, 1.5, 10, "USD", at(9)),
        (2, "AA", "x", NEXT, 1.0, 2.0, 0.5, 1.75, None, "USD", at(10)),
        (3, "AA", "x", NEXT, None, 2.0, 0.5, 1.25, 12, "USD", at(11)),
        (4, "NOPROFILE", "x", DAY, 1.0, 2.0, 0.5, 1.5, 10, "USD", at(9)),
        (5, "UNWATCHED", "x", DAY, 1.0, 2.0, 0.5, 1.5, 10, "USD", at(9))], QUOTE)
    write("profiles", [("AA", "x", "english", "old", at(1)), ("AA", "x", "english", ODD_TEXT, at(2)),
                       ("AA", "x", "french", "autre", at(3)), ("NOQUOTE", "x", "english", "none", at(1))],
          "symbol string, country string, language string, description string, fetched_at timestamp")
    write("landed_files", [(path, at(1), len(text), text) for path, text in FILES],
          "path string, modified_at timestamp, length long, content string")
    write("published_store", [("AA@x", '{"keys": ["Close"], "description": null, "values": [25e-1]}', at(1)),
                              ("scalar", "null", at(1)), ("list", '[1, "a", null, {"b": NaN}]', at(1)),
                              ("odd", '{"n": NaN, "m": 1, "n": [2]}', at(1)), ("broken", "{} x", at(1)),
                              ("gone", None, at(1))],
          "key string, doc string, updated_at timestamp")
    return str(base)


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns or df.columns).collect()), key=repr)


def expected_document():
    return {"AA": {"status": {"keys": KEYS, "values": ["2026-03-03", None, 2.0, 0.5, 1.25, 12, "USD"]},
                   "description": ODD_TEXT}}


def test_snapshot_documents_keep_every_character(spark, tables):
    built = quotes.build_snapshot_documents(spark, tables).where("symbol = 'AA'").collect()
    assert [json.loads(row["document"]) for row in built] == [expected_document()]


def test_ingest_lands_named_files_and_rejects(spark, tables, tmp_path):
    for _ in range(2):
        result = landing.ingest_latest_snapshots(spark, tables, "2026-03-04", str(tmp_path))
        assert rows(result, "symbol", "close", "volume", "description") == [("AA", 1.25, 12, ODD_TEXT)]
        assert json.loads((tmp_path / "landing/2026-03-04/x/AA.json").read_text("utf-8")) == expected_document()
        rejects = spark.read.parquet(str(tmp_path / "rejects"))
        assert rows(rejects, "symbol", "reason") == [("NOPROFILE", "no_profile"), ("NOQUOTE", "no_history")]
    assert rows(landing.verify_landing(spark, tables)) == [("AA", "x", "match")]


def test_replies_are_numbered_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quotes, "ROWS_A_TASK", 20, raising=False)
    bars = [(reply, "AA", "x", dt.date(2026, 3, day), 1.0, None, 0.5, 1.5, day, "USD", at(9))
            for reply in range(60) for day in (9, 2, 5, 2, 9)]
    spark.createDataFrame(bars, QUOTE).write.parquet(f"{tmp_path}/quote_history.parquet")
    cells = quotes.matrix_to_cells(spark, str(tmp_path))
    assert cells.rdd.getNumPartitions() == 16
    expected = [(reply, f"{name} row {r} item {i}", value) for reply in range(60) for r, day in enumerate((2, 5, 9)) for i, (name, value)
                in enumerate([("Open", "1.0"), ("High", None), ("Low", "0.5"), ("Close", "1.5"), ("Volume", str(day))])]
    assert rows(cells) == sorted(expected, key=repr)


def test_landed_documents_compare_by_value(spark):
    schema = "country string, symbol string, document string"
    written = spark.createDataFrame([("x", "same", '{"a": 1, "b": 2}'), ("x", "other", "1"), ("x", "lost", "1")], schema)
    stored = spark.createDataFrame([("x", "same", '{"b": 2.0, "a": 1}'), ("x", "other", "2"), ("x", "new", "1")], schema)
    assert rows(landing.compare_documents(written, stored), "symbol", "status") == [
        ("lost", "missing"), ("new", "extra"), ("other", "differs"), ("same", "match")]


def test_landing_by_key_keeps_content(spark, tables, tmp_path):
    result = landing.land_documents_by_key(spark, tables, folder=str(tmp_path))
    assert rows(result) == [("0012", "y", DAY), ("AA", "x", dt.date(2026, 4, 2))]
    assert rows(read_landed(spark, str(tmp_path), ["country", "symbol"]).drop("path")) == [
        ("x", "AA", FILES[1][1]), ("y", "0012", FILES[2][1])]


def test_daily_run_publishes_each_day_and_resumes(spark, tables, tmp_path):
    database = work_database(spark, "daily_test")
    again = tmp_path / "again"
    shutil.copytree(tables, again)

    def run(base, day):
        result = pipeline.daily_refresh(spark, str(base), day, str(tmp_path / "run"), database)
        return {row["key"]: json.loads(row["doc"]) for row in result.where("source = 'patched'").collect()}
    first = {"AA@x": {"keys": KEYS, "values": ["2026-03-03", None, 2.0, 0.5, 1.25, 12, "USD"], "description": ODD_TEXT}}
    assert run(tables, "2026-03-03") == first

    extra = [(9, "AA", "x", dt.date(2026, 3, 4), 3.0, 3.0, 3.0, 3.0, 3, "USD", at(9, 4))]
    spark.createDataFrame(extra, QUOTE).write.mode("append").parquet(f"{again}/quote_history.parquet")
    second = {"AA@x": {"keys": KEYS, "values": ["2026-03-04", 3.0, 3.0, 3.0, 3.0, 3, "USD"], "description": ODD_TEXT}}
    assert run(again, "2026-03-04") == second
    assert run(again, "2026-03-03") == first

    # A run stopped before its store version was complete: its own day comes back, not the last one.
    (tmp_path / "run/store/run_date=2026-03-03/_SUCCESS").unlink()
    assert run(again, "2026-03-03") == first
    assert rows(spark.table(f"{database}.raw"), "symbol", "run_date") == [("AA", NEXT)]
    assert spark.table(f"{database}.quarantine").count() == 0


def test_standardized_tables(spark, tables):
    database = work_database(spark, "standardized_test")
    curated = landing.standardize_landed_documents(spark, tables, database)
    assert rows(curated, "symbol", "run_date", "close", "trade_date", "description") == [
        ("0012", DAY, 7.0, None, "d"), ("AA", DAY, 1.5, None, "d"), ("AA", dt.date(2026, 4, 2), 2.5, None, None)]
    assert rows(spark.table(f"{database}.quarantine"), "symbol", "reason") == [("0012", "unparsable"), ("two", "many_roots")]
    assert spark.table(f"{database}.raw").select("body.status.values").distinct().count() == 3


def test_stored_documents_as_rows_and_lines(spark, tables):
    members = rows(store.map_to_rows(spark, tables).where("key = 'odd'"), "name", "value")
    assert members == [("m", "1"), ("n", "[2]")]
    assert dict(rows(store.render_pipe_rows(spark, tables))) == {
        "AA@x": "| keys | description | values | ", "scalar": "| None | ", "odd": "| n | m | ",
        "list": '| 1 | a | None | {"b":NaN} | '}


def test_publishing_leaves_nothing_to_change(spark, tables):
    assert rows(store.store_patch_diff(spark, tables)) == [("0012@y", "new"), ("AA@x", "unchanged")]
    published = store.publish_snapshots(spark, tables)
    assert rows(published, "key", "source") == [
        ("0012@y", "patched"), ("AA@x", "patched"), ("broken", "kept"), ("gone", "kept"), ("list", "kept"),
        ("odd", "kept"), ("scalar", "kept")]
    from quotewise.operators.publish import diff_patch
    assert {row["change"] for row in diff_patch(published, published.where("source = 'patched'")).collect()} == {"unchanged"}


def test_landed_file_reports(spark, tables):
    assert rows(landing.read_landed_json(spark, tables), "corrupt", "n_roots") == [
        (False, 1), (False, 1), (False, 1), (False, 2), (True, None)]
    entries = landing.document_root_entries(spark, tables).where("root_key = 'two'")
    assert rows(entries, "position", "has_status") == [(0, True), (1, False)]
    text = landing.raw_document_text(spark, tables).where("symbol = 'two'")
    assert rows(text, "lines", "chars") == [(2, len(FILES[4][1]))]
    assert rows(landing.document_layout_by_run(spark, tables)) == [
        (DAY, "Close", 2), (dt.date(2026, 4, 2), "Close", 1), (dt.date(2026, 4, 2), "invalid", 2)]
    assert rows(landing.distinct_status_rows(spark, tables)) == [(["1.5"], 1), (["2.5"], 1), (["7"], 1)]
    assert {line for _, line in rows(landing.render_status_keys(spark, tables))} == {"| Close | "}
    assert rows(landing.select_dotted_columns(spark, tables), "symbol", "keys", "values") == [
        ("0012", ["Close"], ["7"]), ("AA", ["Close"], ["1.5"]), ("AA", ["Close"], ["2.5"])]
    assert rows(landing.approx_landed_instruments_per_run(spark, tables)) == [(DAY, 2), (dt.date(2026, 4, 2), 3)]


def test_unwatched_instruments_are_dropped_before_the_shuffle(spark, tmp_path, monkeypatch):
    bars = [(1, symbol, country, DAY, None, 2.0, 1.0, close, None, "USD", at(20)) for symbol, country, close in
            [("AA", "x", 1.5), ("AA", "y", 2.5), ("aa", "x", 3.5), ("", "x", 4.5), (None, "x", 5.5), ("BB", None, 6.5)]]
    bars += [bars[0], (2, "AA", "x", DAY, 1.0, 2.0, 1.0, None, 7, None, at(21)), (3, "AA", "x", NEXT, 1.0, 2.0, 1.0, 1.0, 7, None, at(9))]
    watched = [(i, None, symbol, country, None) for i, (symbol, country) in enumerate(
        [("AA", "x"), ("AA", "x"), ("", "x"), (None, "x"), ("BB", None), ("NONE", "x")])]
    spark.createDataFrame(bars, QUOTE).write.parquet(f"{tmp_path}/quote_history.parquet")
    spark.createDataFrame(watched, "entry_id long, list_name string, symbol string, country string, added_at timestamp") \
        .write.parquet(f"{tmp_path}/watchlist.parquet")
    want = [("", "x", DAY, 4.5), ("AA", "x", NEXT, 1.0), ("AA", "x", DAY, None)]
    for groups in (operators.INSTRUMENT_GROUPS, 1):
        monkeypatch.setattr(operators, "INSTRUMENT_GROUPS", groups)
        assert rows(quotes.watched_history(spark, str(tmp_path)), "symbol", "country", "trade_date", "close") == sorted(want, key=repr)
    monkeypatch.undo()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quotes.watched_history(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Join LeftSemi" in plan.partition("Aggregate [symbol")[2]


def test_ordered_history_shuffles_only_what_it_returns(spark, tmp_path):
    # A reply stored twice, a later reply without a close, a greater id fetched at the same time, an id used again, null keys.
    replies = [(5, "AA", "x", NEXT, 1.0, 2.0, 1.0, 1.5, 7, "USD", at(9))] * 2 + [
        (1, "AA", "x", NEXT, None, 2.0, 1.0, None, None, None, at(21)),
        (8, "AA", "x", DAY, 1.0, 2.0, 1.0, 1.25, 7, "USD", at(9)), (7, "AA", "x", DAY, 9.0, 9.0, 9.0, 9.0, 9, "ZAR", at(9)),
        (5, "AA", "y", DAY, 1.0, 2.0, 1.0, float("nan"), 7, "USD", at(9)), (5, None, "y", DAY, 1.0, 2.0, 1.0, 3.0, 7, "USD", at(9)),
        (6, None, "y", None, 1.0, 2.0, 1.0, 4.0, 7, "USD", at(9))]
    spark.createDataFrame(replies, QUOTE).write.parquet(f"{tmp_path}/quote_history.parquet")
    history = quotes.ordered_history(spark, str(tmp_path))
    assert [str(row) for row in rows(history)] == sorted(map(str, [
        ("AA", "x", DAY, 1.25, 1), ("AA", "x", NEXT, None, 2), ("AA", "y", DAY, float("nan"), 1),
        (None, "y", None, 4.0, 1), (None, "y", DAY, 3.0, 2)]))
    scan = history._jdf.queryExecution().executedPlan().toString().partition("ReadSchema: ")[2].splitlines()[0]
    assert "close" in scan and "currency" not in scan and "volume" not in scan


def test_rows_as_json_keep_nan_and_leave_out_nulls(spark, tmp_path):
    spark.createDataFrame([(1, 'A"\u2028', "x", DAY, float("nan"), None, 12345678.5, 1.0, 10, None, at(9))], QUOTE).write.parquet(
        f"{tmp_path}/quote_history.parquet")
    text = quotes.rows_to_json(spark, str(tmp_path)).first()["json"]
    assert repr(json.loads(text)) == repr({"symbol": 'A"\u2028', "country": "x", "trade_date": "2026-03-02", "open": float("nan"),
                                           "low": 12345678.5, "close": 1.0, "volume": 10})


def test_direction_model_learns_a_pattern(spark, tmp_path):
    # Made-up prices that rise for five days and fall for five.
    days = [dt.date(2026, 3, 2) + dt.timedelta(days=k) for k in range(100)]
    rows_ = [(1, f"S{n}", "x", day, close - 0.1, close + 1.0, close - 1.0, close, 10 + n, "USD", at(9))
             for n in range(10) for k, day in enumerate(days) for close in [50.0 + n + abs((k + n) % 10 - 5)]]
    spark.createDataFrame(rows_, QUOTE).write.parquet(f"{tmp_path}/quote_history.parquet")
    result = model.close_direction_model(spark, str(tmp_path), "2026-05-01").first()
    assert result.n_train > result.n_test > 300
    assert result.accuracy > result.baseline_accuracy + 0.2 and result.auc > 0.8
