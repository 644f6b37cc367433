"""Secrets in texts: credential patterns and high-entropy strings, as column expressions.

Patterns find assignments, access keys and long hexadecimal strings.  Other
long strings count as secrets if some window of theirs has more Shannon entropy
than its character class has in names and words, and no allowed form explains
them.  Offsets count code points from 0, ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: An assignment's value is the second group.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=\-\ue000]{20,}"

KINDS = ("assign", "access", "hex", "entropy")

#: Characters of a window, and the bits per character at which a window of each class is suspect.
WINDOW = 20
SUSPECT_BITS = {"hexadecimal": 3.0, "mixed": 3.6}

#: What slugs, paths and names consist of: words in one case or with a capital, numbers, and short words with a number.
_PART = r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[a-z]{1,9}[0-9]{1,3})"

#: Strings with these forms are never suspect: identifiers, placeholders, words, slugs and paths.
ALLOWED = (r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|example|placeholder|changeme|dummy|xxxx)"
           rf"|^[/_=+-]*+(?:{_PART}(?:[/_=+-]++|$))++$|^[0-9_=/+-]+$")

REDACTED = "[secret]"

#: Stands for the characters of assignments while other candidates are searched.
MASK = "\ue000"

#: Elements of a list that are put together at a time.
SLICE = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, all numbers up to it combined.

    Lists grow by copying, so each one covers :data:`SLICE` numbers only.
    """
    def combined(part: Column, start: Column) -> Column:
        state = F.struct(start.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(part, state, lambda s, number: _bound(combine(s["at"], number), lambda at: F.struct(
            at.alias("at"), F.concat(s["out"], F.array(at)).alias("out"))), lambda s: s["out"])
    slices = F.transform(F.sequence(F.lit(1), F.size(numbers), F.lit(SLICE)), lambda at: F.slice(numbers, at, SLICE))
    return _bound(slices, lambda parts: _bound(
        combined(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), combine)), F.lit(0)),
        lambda ends: F.flatten(F.zip_with(parts, F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(parts)), combined))))


def _pieces(text: Column, pattern: str, group: int = 0) -> Column:
    """Each leftmost match as ``found``, the text ``before`` it, and one group as ``value``; last the text after all."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"), value.alias("value"))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches with their bounds and one group's text."""
    def placed(matches: Column) -> Column:
        sizes = F.transform(matches, lambda m: F.length(m["before"]) + F.length(m["found"]))
        return F.zip_with(matches, _bound(sizes, lambda known: _running(known, lambda x, y: x + y)), lambda m, end: F.struct(
            (end - F.length(m["found"])).alias("start"), end.alias("end"), m["value"].alias("value")))
    matches = F.filter(_pieces(text, pattern, group), lambda m: m["found"].isNotNull())
    return F.when(text.rlike(pattern), _bound(matches, placed)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _masked(text: Column) -> Column:
    """The text with every character of an assignment replaced by :data:`MASK`."""
    def cover(m: Column) -> Column:
        covered = F.when(F.length(m["value"]) >= MIN_VALUE, F.repeat(F.lit(MASK), F.length(m["found"]))).otherwise(m["found"])
        return F.concat_ws("", m["before"], covered)
    plain = F.when(text.contains(MASK), F.translate(text, MASK, " ")).otherwise(text)
    return F.when(text.rlike(ASSIGNMENT), F.array_join(F.transform(_pieces(plain, ASSIGNMENT, 2), cover), "")).otherwise(plain)


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def highest_entropy(value: Column) -> Column:
    """The greatest Shannon entropy, in bits per character, of any window of a candidate string.

    With c occurrences of each character among w, it is log2(w) - sum(c log2 c) / w.
    Moving the window by one character takes one from a count and adds one to
    another, so only these terms of the sum change.  The counts are five bits
    each, twelve to a number.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    places = F.transform(F.split(value, ""), lambda c: _bound(F.ascii(c) - ord("+"), lambda code: F.struct(
        F.floor(code / 12).cast("int").alias("word"), (code % 12 * 5).alias("shift"))))

    def count(counts: Column, place: Column) -> Column:
        return F.call_function("shiftright", F.get(counts, place["word"]), place["shift"]).bitwiseAND(31).cast("int")

    def one(place: Column, word: Column) -> Column:
        return F.when(place["word"] == word, F.call_function("shiftleft", F.lit(1).cast("long"), place["shift"])).otherwise(0)

    def step(state: Column, move: Column) -> Column:
        entering, leaving = move["entering"], move["leaving"]
        held, gone = count(state["counts"], entering), count(state["counts"], leaving)
        change = _bound(held, lambda c: F.get(terms, c + 1) - F.get(terms, c))
        change = change + F.when(leaving.isNull(), 0.0).otherwise(_bound(gone, lambda c: F.get(terms, c - 1) - F.get(terms, c)))
        counts = F.transform(state["counts"], lambda c, word: c + one(entering, word) - one(leaving, word))
        total = state["sum"] + F.when(entering.eqNullSafe(leaving), 0.0).otherwise(change)
        return _bound(total, lambda total: F.struct(
            counts.alias("counts"), total.alias("sum"), (state["size"] + 1).alias("size"),
            F.when(state["size"] + 1 >= WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least")))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), 7).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("size"),
                     F.lit(WINDOW * math.log2(WINDOW)).alias("least"))

    def moves(places: Column) -> Column:
        before = F.concat(F.array_repeat(F.lit(None).cast("struct<word:int,shift:int>"), WINDOW), places)
        return F.arrays_zip(places.alias("entering"), F.slice(before, F.lit(1), F.size(places)).alias("leaving"))
    return F.aggregate(_bound(places, moves), start, step, lambda state: F.lit(math.log2(WINDOW)) - state["least"] / WINDOW)


def _suspect(value: Column) -> Column:
    bits = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), SUSPECT_BITS["hexadecimal"]).otherwise(SUSPECT_BITS["mixed"])
    return ~value.rlike(ALLOWED) & (highest_entropy(value) >= bits)


def find_secrets(documents: DataFrame, text_column: str = "text", spans_column: str = "secrets") -> DataFrame:
    """``documents`` with an array of ``start``, ``kind`` (place in :data:`KINDS`), ``end``, by start, then kind.

    Null and empty texts have none.  A high-entropy string that overlaps a
    pattern's match is not repeated.  All other columns stay.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGNMENT, 2), lambda m: F.length(m["value"]) >= MIN_VALUE)
    known = F.concat(_spans(assigned, "assign"), _spans(_matches(text, ACCESS_KEY), "access"),
                     _spans(_matches(text, HEXADECIMAL), "hex"))
    found = documents.withColumn(spans_column, known)
    # Candidates are whole runs of characters, so one that overlaps a key or a hexadecimal string holds all of it.
    others = F.filter(_matches(_masked(text), CANDIDATE), lambda m: ~m["value"].contains(MASK)
                      & ~m["value"].rlike(f"{ACCESS_KEY}|{HEXADECIMAL}") & _suspect(m["value"]))
    return found.withColumn(spans_column, F.array_sort(F.concat(F.col(spans_column), _spans(others, "entropy"))))


def redact(text: Column, spans: Column) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by a marker.

    Pieces are cut from a form with four bytes for each character, where no
    search for their place is needed.
    """
    def cut(wide: Column, start: Column, end: Column) -> Column:
        # The space in front keeps a byte order mark at the start of a piece.
        piece = F.concat(F.encode(F.lit(" "), "UTF-32"), F.substring(wide, 4 * start + 1, 4 * (end - start)))
        return F.substring(F.decode(piece, "UTF-32"), F.lit(2), end - start)

    def joined(wide: Column) -> Column:
        reached = _running(F.transform(spans, lambda s: s["end"]), lambda x, y: F.greatest(x, y))
        return _bound(F.concat(F.array(F.lit(0)), reached), lambda ends: F.concat(
            F.array_join(F.zip_with(F.slice(ends, F.lit(1), F.size(spans)), spans, lambda end, s: F.when(
                s["start"] >= end, F.concat(cut(wide, end, s["start"]), F.lit(REDACTED))).otherwise("")), ""),
            cut(wide, F.element_at(ends, -1), F.length(text))))
    return F.when(F.size(spans) > 0, _bound(F.encode(text, "UTF-32"), joined)).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, a digest of the pattern matches and all secrets of every document."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.col("secrets")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS[:3])]
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
