"""Inspection of snapshot documents (JSON text) into typed facts.

A snapshot document is ``{"SYM": {"status": {"keys": [...], "values": [...]},
"description": "..."}}``.  Validating one needs three things Spark's JSON
readers do not give: the root keys with repeats kept, the exact text of each
number token (``7.50`` stays ``7.50``, a bare ``NaN`` stays ``NaN``), and a
strict "exactly one JSON value" check that rejects trailing text.  So each
document is parsed once, in an Arrow-batched pandas UDF, into a struct of
plain facts; the verdict, typed cells and every join or aggregation that
follows run on the JVM side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from quotewise.functions.json_text import FAILED, Object, clean, dump, flat_members, parse

INSPECTION = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("is_object", T.BooleanType()),
    T.StructField("root_keys", T.ArrayType(T.StringType())),
    T.StructField("root_has_status", T.ArrayType(T.BooleanType())),
    T.StructField("status_ok", T.BooleanType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("values", T.ArrayType(T.StringType())),
    T.StructField("values_json", T.StringType()),
    T.StructField("description", T.StringType()),
])

#: Characters of text inspected at a time; a longer document is inspected by itself.
PORTION = 250_000

MEMBER = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

# Quarantine reasons, in the order they are tested; the first that applies wins.
REASONS = ["unparsable", "not_object", "no_root", "many_roots", "root_mismatch",
           "no_status", "length_mismatch", "bad_keys"]


def _member(obj, name):
    """Value of the last member called ``name`` (JSON parsers keep the last)."""
    found = None
    for key, value in obj:
        if key == name:
            found = value
    return found


def _text(value):
    """A cell as text: strings unquoted, numbers as their token, null as None."""
    if value is None:
        return None
    if isinstance(value, str):
        return clean(value)
    return dump(value)


def _is_array(value) -> bool:
    return isinstance(value, list) and not isinstance(value, Object)


def _status_of(body):
    """(keys, values) arrays of a root entry's value, or None."""
    if not isinstance(body, Object):
        return None
    status = _member(body, "status")
    if not isinstance(status, Object):
        return None
    keys, values = _member(status, "keys"), _member(status, "values")
    if _is_array(keys) and _is_array(values):
        return keys, values
    return None


def inspect_text(text) -> dict:
    """Facts about one document; see :data:`INSPECTION` for the fields."""
    out = dict(parsed=False, is_object=False, root_keys=None, root_has_status=None,
               status_ok=False, keys=None, values=None, values_json=None,
               description=None)
    doc = parse(text)
    if doc is FAILED:
        return out
    out["parsed"] = True
    if not isinstance(doc, Object):
        return out
    out["is_object"] = True
    out["root_keys"] = [clean(k) for k, _ in doc]
    out["root_has_status"] = [_status_of(v) is not None for _, v in doc]
    if len(doc) == 1:
        body = doc[0][1]
        status = _status_of(body)
        if status is not None:
            keys, values = status
            out.update(status_ok=True, keys=[_text(k) for k in keys],
                       values=[_text(v) for v in values], values_json=dump(values))
        if isinstance(body, Object):
            out["description"] = _text(_member(body, "description"))
    return out


def _portions(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in consecutive parts of about :data:`PORTION` characters."""
    start = chars = 0
    for place, text in enumerate(texts):
        size = len(text or "") + 1
        if place > start and chars + size > PORTION:
            yield texts.iloc[start:place]
            start, chars = place, 0
        chars += size
    if start < len(texts):
        yield texts.iloc[start:]


@F.pandas_udf(INSPECTION)
def inspect_document(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Vectorized :func:`inspect_text` over a column of document text.

    Facts take many times the memory of their text, so they are handed on in
    portions.
    """
    for content in contents:
        for texts in _portions(content):
            yield pd.DataFrame([inspect_text(t) for t in texts], columns=[f.name for f in INSPECTION.fields])


def rejection_reason(doc: Column, symbol: Column) -> Column:
    """First failing check of an inspected document against its file's symbol.

    Null for a valid snapshot: one object with exactly one root key equal to
    the symbol, whose value holds status.keys and status.values arrays of
    equal length, keys without null or repeat.
    """
    keys = doc["keys"]
    return (F.when(~doc["parsed"], "unparsable")
            .when(~doc["is_object"], "not_object")
            .when(F.size(doc["root_keys"]) == 0, "no_root")
            .when(F.size(doc["root_keys"]) > 1, "many_roots")
            .when(~F.coalesce(doc["root_keys"][0] == symbol, F.lit(False)), "root_mismatch")
            .when(~doc["status_ok"], "no_status")
            .when(F.size(keys) != F.size(doc["values"]), "length_mismatch")
            .when(F.exists(keys, lambda k: k.isNull())
                  | (F.size(F.array_distinct(keys)) != F.size(keys)), "bad_keys"))


def json_string(col: Column) -> Column:
    """JSON text of a string column: a quoted, escaped string, or ``null``."""
    listed = F.to_json(F.array(col))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


@F.pandas_udf(T.BooleanType())
def same_json(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two documents parse to equal JSON; false when either doesn't parse.

    Member order and the spelling of numbers don't matter, and NaN equals NaN.
    """
    def equal(one: str | None, other: str | None) -> bool:
        values = parse(one), parse(other)
        return FAILED not in values and dump(values[0], canonical=True) == dump(values[1], canonical=True)
    return pd.Series([equal(one, other) for one, other in zip(left, right)], dtype=bool)


@F.pandas_udf(T.ArrayType(MEMBER))
def document_members(text: pd.Series) -> pd.Series:
    """Name and JSON text of each top-level member; null unless an object.

    The last of repeated members counts; a bare NaN is a number.
    """
    def members(doc) -> list[dict] | None:
        if not isinstance(doc, Object):
            return None
        return [{"name": clean(name), "value": dump(value)} for name, value in dict(doc).items()]
    return pd.Series([members(parse(doc)) for doc in text], dtype=object)


@F.pandas_udf(T.ArrayType(MEMBER))
def flattened_members(text: pd.Series) -> pd.Series:
    """Dotted name and JSON text of each member at any depth; null unless an object.

    Nested objects are replaced by their members; arrays stay whole.
    """
    def members(doc) -> list[dict] | None:
        if not isinstance(doc, Object):
            return None
        return [{"name": clean(name), "value": dump(value)} for name, value in flat_members(doc)]
    return pd.Series([members(parse(doc)) for doc in text], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def document_items(text: pd.Series) -> pd.Series:
    """An object's member names, an array's elements or the scalar itself, as text.

    Strings are unquoted, null gives ``None`` and anything else its JSON text;
    a document that doesn't parse gives null.
    """
    def items(doc) -> list[str] | None:
        if doc is FAILED:
            return None
        if isinstance(doc, Object):
            return [clean(name) for name in dict(doc)]
        return ["None" if item is None else _text(item) for item in (doc if _is_array(doc) else [doc])]
    return pd.Series([items(parse(doc)) for doc in text], dtype=object)
