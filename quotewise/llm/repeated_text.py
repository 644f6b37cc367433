"""Repeated passages by hashing lines, sentences and the parts of long ones.

Units are compared by a digest of their words, without case, spacing and
closing punctuation.  Short units are compared together with their neighbours.
Where no sentence ends for a while, the words themselves decide where a unit
does, so both copies of a passage are parted alike wherever they start.  The
earliest occurrence of a digest, by document id and place, is kept.  Later ones
go if enough of them follow each other, so that single short lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quotewise.llm.storage import stored
from quotewise.llm.words import hash_spans, mix, text_blocks, text_bytes, word_bounds

#: Words that are compared together at least, and words that repeated neighbours must have together to go.
UNIT_WORDS, PASSAGE_WORDS = 5, 15

#: Lengths of a word and of a character in scripts without spaces: 40 such characters count like 15 words.
WORD, CHARACTER = 8, 3

#: Among so many words in a row, at least one ends a unit; a power of two.
LONGEST = 16

_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".!?,;:")] = True
_ENDING = np.zeros(256, bool)
_ENDING[list(b".!?")] = True

#: Sentence marks of other scripts, by their number of UTF-8 bytes.
_MARKS = {size: np.array([int.from_bytes(mark.encode(), "big") for mark in marks]) for size, marks in (
    (2, "\u0589\u061f\u06d4"), (3, "\u0964\u0965\u0f0d\u0f0e\u104a\u104b\u1362\u1367\u17d4\u17d5\u2026\u203c\u2047\u2048\u2049"
                                 "\u3002\uff01\uff0e\uff1f\uff61"))}

#: Characters of scripts without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3001, 0x30FF), (0x31F0, 0x31FF),
                      (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFF0F), (0xFF1A, 0xFF1F), (0xFF61, 0xFF9F)):
    _UNSPACED[_first:_last + 1] = True

_FACTOR = 0xD6E8FEB86659FD93


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of each character that is written without spaces around words."""
    three = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    code = (data[three].astype(np.int64) & 15) << 12 | (data[three + 1].astype(np.int64) & 63) << 6 | data[three + 2] & 63
    three = three[_UNSPACED[code]]
    four = np.flatnonzero(data == 0xF0)
    four = four[(data[four + 1] >= 0xA0) & (data[four + 1] < 0xB4)]  # rarer Chinese characters
    at = np.concatenate([three, four])
    order = np.argsort(at)
    return at[order], (at + np.repeat([3, 4], [len(three), len(four)]))[order]


def _mark_sizes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of the other scripts' sentence mark before each end, or 0."""
    sizes = np.zeros(len(ends), np.int64)
    other = np.flatnonzero(data[ends - 1] >= 0x80)
    for size, marks in _MARKS.items():
        code = np.zeros(len(other), np.int64)
        for back in range(size, 0, -1):
            code = code << 8 | data[np.maximum(ends[other] - back, 0)]
        sizes[other[np.isin(code, marks)]] = size
    return sizes


def _ends_by_words(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """``last`` and further unit ends wherever :data:`LONGEST` words in a row have none.

    There the word goes whose hash, taken with the next word's, is the least.
    """
    value = (mix(hashes[:-1] * np.uint64(_FACTOR) + hashes[1:]) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    value = np.where(last, np.uint32(0), np.append(value, np.uint32(0)))
    edge = np.zeros(LONGEST - 1, np.uint32)
    least = np.concatenate([edge, value, edge])
    for reduce in (np.minimum, np.maximum):
        width = 1
        while width < LONGEST:
            least = reduce(least[:-width], least[width:])
            width *= 2
    return least == value


def text_units(column: pa.Array) -> dict[str, np.ndarray]:
    """What is compared of a string column: row, digest, and where it lies.

    ``place`` and ``stop`` are lengths of text before and up to its end, in
    parts of a word; ``start`` and ``end`` are characters.
    """
    data, bounds = text_bytes(column)
    starts, ends, _ = word_bounds(data, bounds)
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("row", "digest", "place", "stop", "start", "end")}
    single, after = _unspaced(data)
    if len(single):
        inner = np.setdiff1d(np.union1d(single, after), np.union1d(starts, ends))
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    words = np.searchsorted(starts, bounds)
    marks = _mark_sizes(data, ends)
    stripped = np.where(ends - marks > starts, ends - marks, ends)
    while (closing := _CLOSING[data[stripped - 1]] & (stripped - 1 > starts)).any():
        stripped[closing] -= 1
    hashes = hash_spans(data, starts, stripped)
    lines = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    last = _ENDING[data[ends - 1]] | (marks > 0)
    last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    last[words[1:][words[1:] > words[:-1]] - 1] = True
    to = np.flatnonzero(_ends_by_words(hashes, last)) + 1
    begin = np.concatenate([[0], to[:-1]])

    # Each unit goes with as many that follow, and as many before it, as make up the least length.
    length = np.concatenate([[0], np.cumsum(np.where(np.isin(starts, single), CHARACTER, WORD))])
    unit = np.arange(len(to))
    following = np.searchsorted(length[to], length[begin] + UNIT_WORDS * WORD)
    preceding = np.searchsorted(length[begin], length[to] - UNIT_WORDS * WORD, side="right") - 1
    left, right = np.concatenate([unit, preceding]), np.concatenate([following, unit])
    inside = (left >= 0) & (right < len(to))
    left, right = np.divmod(np.unique(left[inside] * len(to) + right[inside]), len(to))
    row = np.searchsorted(words, begin, side="right") - 1
    whole = row[left] == row[right]
    row, begin, to = row[left[whole]], begin[left[whole]], to[right[whole]]

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_FACTOR, len(hashes)))])
    inverse = _powers(pow(_FACTOR, -1, 1 << 64), len(hashes))
    digest = mix((sums[to] - sums[begin]) * inverse[begin] + (to - begin).astype(np.uint64))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    first, origin = characters[bounds[row]], length[words[row]]
    return {"row": row, "digest": digest.view(np.int64), "place": length[begin] - origin, "stop": length[to] - origin,
            "start": characters[starts[begin]] - first, "end": characters[ends[to - 1]] - first}


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        units = text_units(batch.column("text"))
        columns = [pa.array(units[name].astype(np.int32)) for name in ("place", "stop", "start", "end")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(units["row"])), pa.array(units["digest"]), *columns],
            ["doc_id", "digest", "place", "stop", "start", "end"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages that an earlier document, or an earlier part of the same one, holds.

    Returns ``doc_id``, ``start`` and ``end`` (characters of the original text,
    end exclusive), ``n_words`` and ``first_doc_id``, which keeps the passage's
    first unit.  In scripts without spaces, ``n_words`` is an estimate from the
    characters.  Null and empty texts have no units, and rows without an id
    are left alone.  Rows that repeat an id and its text count once.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    units = texts.mapInArrow(_units, "doc_id long, digest long, place int, stop int, start int, end int")
    firsts = stored(units.groupBy("digest").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1").select(
        "digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.place").alias("first_place")), "first-units")
    later = units.join(firsts.hint("merge"), "digest").filter(
        "doc_id <> first_doc_id or place <> first_place").drop("digest", "first_place").distinct()
    by_document = Window.partitionBy("doc_id").orderBy("place", "stop", "first_doc_id")
    reached = F.max("stop").over(by_document.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.withColumn("fresh", F.when(F.col("place") <= reached, 0).otherwise(1)).withColumn(
        "run", F.sum("fresh").over(by_document.rowsBetween(Window.unboundedPreceding, 0)))
    length = F.max("stop") - F.min("place")
    return runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), length.alias("length"),
        F.min_by("first_doc_id", F.struct("place", "stop")).alias("first_doc_id")).filter(
        F.col("length") >= PASSAGE_WORDS * WORD).select(
        "doc_id", "start", "end", F.ceil(F.col("length") / WORD).alias("n_words"), "first_doc_id")


def without_spans(text: Column, spans: Column) -> Column:
    """The text without its spans, an array of ascending ``start`` and ``end``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(spans, start, lambda state, span: F.struct(
        F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"])).alias("out"),
        span["end"].alias("at")), lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``; all other text and columns stay."""
    spans = repeated_passages(documents).groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut_spans"))
    return documents.join(spans, F.col("doc_id") == F.col("cut_id"), "left").withColumn("text", F.when(
        F.col("cut_spans").isNotNull(), without_spans(F.col("text"), F.col("cut_spans"))).otherwise(
        F.col("text"))).drop("cut_id", "cut_spans")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repeated passage of the ``documents`` table, by its place in the original text."""
    return repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
