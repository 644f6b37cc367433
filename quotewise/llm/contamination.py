"""Benchmark passages in documents, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds.
For each pair with enough of them, the longest common run that overlaps no
earlier one is marked, again and again, with Karp-Rabin hashes of word runs.
The share of the item's words under such tiles is its coverage, so a passage
is found even when its parts come in another order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.llm.words import hash_runs, hash_words, text_blocks

#: Least words in a tile, and the least share of an item's words that makes a document contaminated.
MIN_TILE, MIN_COVERAGE = 5, 0.75

#: Bits of the filter that every task gets, whatever the benchmark's size.
FILTER_BITS = 24


def _longest_common(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Length and both places of the longest common run of unmarked words; 0 marks a word."""
    def places(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs = []
        for words in (item, text):
            marked = np.cumsum(np.concatenate([[0], words == 0]))
            free = np.flatnonzero(marked[width:] == marked[:len(marked) - width])
            runs.append((hash_runs(words, width)[free], free))
        common, left, right = np.intersect1d(runs[0][0], runs[1][0], return_indices=True)
        return common, runs[0][1][left], runs[1][1][right]

    best, low, high = (0, 0, 0), MIN_TILE, min(len(item), len(text))
    while low <= high:
        width = low if not best[0] else (low + high) // 2
        common, left, right = places(width)
        if len(common):
            first = int(np.argmin(left))
            best, low = (width, int(left[first]), int(right[first])), width + 1
        else:
            high = width - 1
    return best


def tiled_words(item: np.ndarray, text: np.ndarray) -> int:
    """How many of the item's words lie under tiles; both are word hashes, 0 is a gap."""
    item, text, covered = item.copy(), text.copy(), 0
    while True:
        width, left, right = _longest_common(item, text)
        if not width:
            return covered
        item[left:left + width] = 0
        text[right:right + width] = 0
        covered += width


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        words, bounds = hash_words(batch.column("text"))
        lists = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        seeds = [np.unique(hash_runs(w, MIN_TILE), return_counts=True) for w in lists]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array([w.view(np.int64) for w in lists], pa.list_(pa.int64())),
             pa.array([seed.view(np.int64) for seed, _ in seeds], pa.list_(pa.int64())),
             pa.array([times for _, times in seeds], pa.list_(pa.int64()))],
            ["item_id", "item_words", "seeds", "times"])


def _seeded(known: bytes):
    """Of each document that may share seeds, these and the words they span, stretches parted by 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.unpackbits(np.frombuffer(known, np.uint8)).view(bool)
        for batch in text_blocks(batches, "text"):
            words, bounds = hash_words(batch.column("text"))
            runs = hash_runs(words, MIN_TILE)
            hits = np.flatnonzero(present[runs >> np.uint64(64 - FILTER_BITS)])
            owner = np.searchsorted(bounds, hits, side="right") - 1
            inside = hits + MIN_TILE <= bounds[owner + 1]
            hits, owner = hits[inside], owner[inside]
            rows, starts = np.unique(owner, return_index=True)
            texts, seeds = [], []
            for found in np.split(hits, starts[1:]) if len(rows) else []:
                spanned = np.unique(found[:, None] + np.arange(MIN_TILE + 1))
                ends = ~np.isin(spanned, (found[:, None] + np.arange(MIN_TILE)).ravel())
                texts.append(np.where(ends, np.uint64(0), words[np.minimum(spanned, len(words) - 1)]).view(np.int64))
                seeds.append(np.unique(runs[found]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(texts, pa.list_(pa.int64())),
                 pa.array(seeds, pa.list_(pa.int64()))], ["doc_id", "doc_words", "seeds"])
    return run


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("item_words"), batch.column("doc_words"))
        shares = []
        for item, text in pairs:
            item, text = (side.values.to_numpy().view(np.uint64) for side in (item, text))
            shares.append(tiled_words(item, text) / len(item))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64())],
            ["doc_id", "item_id", "coverage"])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` of every document that holds a benchmark item.

    Items of fewer than five words can't be told from chance and match nothing,
    nor do null or empty texts.  Rows without an id are left out.  Rows that
    repeat an id are tested one by one and the highest coverage counts.
    """
    items = benchmark.select("item_id", "text").filter("item_id is not null").mapInArrow(
        _items, "item_id long, item_words array<long>, seeds array<long>, times array<long>").filter("size(seeds) > 0")
    seeds = items.select("item_id", F.size("item_words").alias("n_words"), F.explode(F.arrays_zip(
        F.col("seeds").alias("seed"), F.col("times").alias("times"))).alias("at")).select(
        "item_id", "n_words", "at.seed", "at.times").distinct()
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot")).distinct()
    present = np.zeros(1 << FILTER_BITS, np.uint8)
    for row in slots.groupBy((F.col("slot") / 65536).cast("int")).agg(F.collect_list("slot").alias("slots")).toLocalIterator():
        present[row.slots] = 1

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    seeded = texts.mapInArrow(_seeded(np.packbits(present).tobytes()), "doc_id long, doc_words array<long>, seeds array<long>")
    # A tile of n words holds n - 4 seeds, so seeds at c places of the item cover 5 c of its words at most.
    pairs = seeded.withColumn("seed", F.explode("seeds")).select("doc_id", "seed").distinct().join(seeds, "seed").groupBy(
        "doc_id", "item_id").agg(F.sum("times").alias("shared"), F.max("n_words").alias("n_words")).filter(
        F.col("shared") * MIN_TILE >= F.col("n_words") * min_coverage)
    tiled = pairs.join(seeded.select("doc_id", "doc_words"), "doc_id").join(items.select("item_id", "item_words"), "item_id")
    return tiled.select("doc_id", "item_id", "doc_words", "item_words").mapInArrow(
        _tiled, "doc_id long, item_id long, coverage double").groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage")).filter(F.col("coverage") >= min_coverage)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds an item of the ``benchmark`` table, with the item and its coverage."""
    return benchmark_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"),
                           spark.read.parquet(f"{base_dir}/benchmark.parquet"))
