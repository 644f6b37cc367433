"""Fill-in-the-middle training texts, cut at word or character boundaries.

A text's boundaries are kept as a compressed set of offsets, split into
containers of 65,536 values: few offsets form a sorted array, many a bitmap,
and long unbroken stretches runs.  The containers' cumulative cardinalities
lead from a unit's number to its container, and a local search from there to
its offset, so both cuts cost two searches however long the text is.

Every draw comes from a digest of the seed and the document's id: a rerun, on
any number of machines, gives the same texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quotewise.llm.words import text_bytes, word_bounds

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

CONTAINER_BITS = 16
ARRAY_LIMIT = 4096

CUTS = "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint>"


class Runs:
    """Offsets of a container as stretches of consecutive values."""

    def __init__(self, low: np.ndarray, breaks: np.ndarray):
        self.first = low[np.append(0, breaks)]
        self.before = np.append(0, breaks)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


class Bitmap:
    """Offsets of a container as one bit each, with a count before every word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)))

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, side="right")) - 1
        places = np.flatnonzero(np.unpackbits(self.words[word], bitorder="little"))
        return 64 * word + int(places[rank - int(self.before[word])])


class Array:
    """Offsets of a container as a sorted array."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


def _container(low: np.ndarray) -> Runs | Bitmap | Array:
    """The smallest of the three forms."""
    breaks = np.flatnonzero(np.diff(low) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(low), 2 * ARRAY_LIMIT):
        return Runs(low, breaks)
    return Bitmap(low) if len(low) > ARRAY_LIMIT else Array(low)


class BoundarySet:
    """A set of ascending offsets that finds its n-th member."""

    def __init__(self, offsets: np.ndarray):
        keys = offsets >> CONTAINER_BITS
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(offsets)]]) if len(offsets) else np.zeros(1, np.int64)
        self.keys = keys[bounds[:-1]]
        self.before = bounds
        self.containers = [_container(offsets[a:b] & ((1 << CONTAINER_BITS) - 1)) for a, b in zip(bounds[:-1], bounds[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        at = int(np.searchsorted(self.before, rank, side="right")) - 1
        return (int(self.keys[at]) << CONTAINER_BITS) + self.containers[at].select(rank - int(self.before[at]))

    def end_of(self, units: int) -> int:
        """Where the first ``units`` units end."""
        return self.select(units - 1) if units else 0


def unit_ends(texts: pa.Array, unit: str) -> list[np.ndarray]:
    """The code point offset at which each unit of each text ends.

    A ``word`` is a run of other characters than ASCII white space with the
    white space before it; white space at a text's end is a unit of its own.
    """
    data, bounds = text_bytes(texts)
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    sizes = before[bounds[1:]] - before[bounds[:-1]]
    if unit == "character":
        return [np.arange(1, size + 1) for size in sizes]
    _, ends, words = word_bounds(data, bounds)
    ends = before[ends]
    found = []
    for a, b, start, size in zip(words[:-1], words[1:], before[bounds[:-1]], sizes):
        own = ends[a:b] - start
        found.append(np.append(own, size) if size > (own[-1] if len(own) else 0) else own)
    return found


def _cuts(unit: str):
    @F.arrow_udf(CUTS)
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = []
        for ends, *draws in zip(unit_ends(texts, unit), first.to_pylist(), second.to_pylist()):
            units = BoundarySet(ends)
            start, stop = sorted(draw % (len(units) + 1) for draw in draws)
            start, stop = units.end_of(start), units.end_of(stop)
            rows.append((len(units), start, stop - start))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                          ["n", "prefix_chars", "middle_chars"])
    return cuts


def restore(output: Column, form: Column) -> Column:
    """The text that became ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, percent_spm: int = 80,
                   unit: str = "word") -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``percent`` of the texts are cut into prefix, middle and suffix at two
    random boundaries between their ``n`` units (``word`` or ``character``).  Of these, ``percent_spm``
    put the suffix first (``spm``), the others the prefix (``psm``).  The rest stay ``plain``, and so do
    empty texts and texts that hold one of the markers; their lengths are null.

    A null text counts as empty, and a null id draws as an empty one.  Rows that repeat an id are cut by
    the same draws.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))

    def draw(number: int) -> Column:
        return F.conv(F.substring("digest", 8 * number - 7, 8), 16, 10).cast("long")
    text = F.col("text")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw(3) % 100 >= percent)
    cut = rows.select("doc_id", "text", _cuts(unit)(text, draw(1), draw(2)).alias("cut"),
                      F.when(plain, "plain").when(draw(4) % 100 < percent_spm, "spm").otherwise("psm").alias("form"))
    start, size = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, size)
    suffix = F.substring(text, start + size + 1, F.length(text))
    form = F.col("form")
    output = (F.when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    return cut.select("doc_id", "cut.n", "form", F.when(form != "plain", F.col("cut.prefix_chars")).alias("prefix_chars"),
                      F.when(form != "plain", F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def document_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's cut, with digests of the training text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
