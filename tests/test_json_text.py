"""Strict JSON parsing; the broken and deeply nested texts are made up for the tests."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotewise.functions import json_text as J
from quotewise.functions.documents import inspect_document, json_string
from quotewise.plans.pairs import filter_pairs, first_element_pairs, walk_leaves

GOOD = ['{"a": [1.50, -2e3, {"b": null}], "a": {}}', " [] ", '"x\\u00e9\\n"', "[[], {}, true, false]", "NaN", '{"": ""}']
BAD = ["", " ", "{", "[1,]", '{"a":1,}', '{"a" 1}', '{"a":}', "[1 2]", "[1] x", "01", "{1:2}", "]", '["\t"]', "[,1]", '{"a":1]', ":", "1,2"]


@pytest.mark.parametrize("text", GOOD + BAD)
def test_both_parsers_agree(text):
    value = J.parse(text)
    assert (value is J.FAILED) == (text in BAD)
    assert J._parse_deep(text) == value or value is J._parse_deep(text)


def test_any_depth_parses_and_dumps():
    text = '{"a":[' * 20_000 + "7.50" + "]}" * 20_000
    assert J.dump(J.parse(text)) == text
    [(path, depth, value)] = J.leaves(J.parse(text))
    assert (depth, value) == (40_000, "7.50") and path.endswith(".a[0]")


def test_jobs_survive_depth_surrogates_and_trailing_text(spark):
    deep = '{"d":' * 5_000 + "1" + "}" * 5_000
    pair = '{"data": [{"screen_data": {"pairs_data": [{"pair_ID": 1, "pair_name": %s, "last": 2}]}}]}'
    bodies = [deep, '{"a": "\\ud83d"}', '{"a":1} x', '{"a":1,"a":2}', None, pair % '"A/USD"', pair % '{"x": "USD"}', pair % '"A/USD"' + " x"]
    replies = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string")
    rows = {row.response_id: row for row in walk_leaves(replies).filter("response_id < 5").collect()}
    assert {i: (row.depth, row.type, row.value) for i, row in rows.items()} == {
        0: (5_000, "number", "1"), 1: (1, "string", '"\\ud83d"'), 3: (1, "number", "2")}
    assert [row.response_id for row in filter_pairs(first_element_pairs(replies)).collect()] == [5]
    seen = replies.select(inspect_document("body").alias("d")).select("d.parsed").collect()
    assert [row.parsed for row in seen] == [True, True, False, True, False, True, True, False]


def test_documents_are_inspected_in_portions():
    texts = pd.Series(['{"A": "%s"}' % ("x" * 1_000)] * 1_000 + [None, "", "[%s]" % ("1," * 300_000 + "1"), "{}"])
    facts = list(inspect_document.func(iter([texts, texts[:0], texts[-1:]])))
    assert [len(part) for part in facts] == [247, 247, 247, 247, 14, 1, 1, 1]
    assert [*pd.concat(facts)["parsed"]] == [True] * 1_000 + [False, False, True, True, True]


def test_strings_with_any_line_break_become_json(spark):
    texts = ["a b", " ", "\u0085", 'quote " and \\', "line\r\nbreak", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", json_string(F.col("t")).alias("j")).collect()
    assert all(json.loads(row.j) == row.t for row in rows)
