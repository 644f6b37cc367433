"""Ranked search for the documents that share the most telling terms with each item.

Terms belong to owners by how common they are.  An item's bundle, which holds
its weighted terms and the scores gathered so far, visits the owners one after
the other, rare terms first.  Each owner adds what its terms contribute; the
last one, which owns the terms that most documents hold, keeps the best
documents only, so long score lists never travel.

Documents are dealt into blocks, and each bundle travels once for each block,
so no task holds more than one block's terms and scores.  All scores are
integers: the order in which contributions arrive changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from quotewise.llm.storage import stored
from quotewise.llm.words import hash_spans, text_blocks, text_bytes, word_bounds

TOP = 20

#: Shares of all documents from which on a term belongs to the next owner.
OWNER_FROM = (0.003, 0.03)

#: Documents of a block, and items whose bundles travel together.
BLOCK, PARTY = 4096, 512

#: Slots that terms are hashed to where tasks need a small table of all owned terms.
SLOTS = 1 << 20

#: Every byte outside terms as a space: terms are ASCII letters and digits and all other scripts.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)

BUNDLE = ("party long, block long, item_id long, terms array<long>, weights array<long>, "
          "places array<long>, doc_ids array<long>, scores array<long>")


def _owned(slots: np.ndarray | None, terms: np.ndarray) -> np.ndarray:
    """Which terms fall into a slot of a packed table; all of them without a table."""
    if slots is None:
        return np.ones(len(terms), bool)
    slot = terms & np.int64(SLOTS - 1)
    return (slots[slot >> 3] >> (slot & 7)) & 1 == 1


def _count_terms(slots: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            data = _TERM_BYTES[data]
            starts, ends, texts = word_bounds(data, bounds)
            hashes = hash_spans(data, starts, ends).view(np.int64)
            counted = [np.unique(own[_owned(slots, own)], return_counts=True)
                       for own in (hashes[a:b] for a, b in zip(texts[:-1], texts[1:]))]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(texts), pa.int64()),
                pa.array([terms for terms, _ in counted], pa.list_(pa.int64())),
                pa.array([times for _, times in counted], pa.list_(pa.int64()))], ["id", "n", "terms", "times"])
    return run


def counted_terms(texts: DataFrame, slots: np.ndarray | None = None) -> DataFrame:
    """``id``, ``n`` (all terms of the text), and its distinct terms' hashes and counts.

    ``slots`` restricts the listed terms to those in a table of :func:`slot_table`.
    """
    return texts.mapInArrow(_count_terms(slots), "id long, n long, terms array<long>, times array<long>")


def slot_table(terms: DataFrame) -> np.ndarray:
    """The slots of all ``term`` values, one bit each: 128 KiB for any number of terms."""
    number = F.col("term").bitwiseAND(SLOTS - 1) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    table = np.zeros(SLOTS >> 3, np.uint8)
    for bucket, bits in parts.collect():
        table[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _select_owned(slots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = (batch.column(name).combine_chunks() if isinstance(batch.column(name), pa.ChunkedArray)
                            else batch.column(name) for name in ("terms", "times"))
            keep = _owned(slots, terms.flatten().to_numpy())
            before = np.append(0, np.cumsum(keep))
            sizes = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
            bounds = pa.array(before[sizes], pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(part.flatten().to_numpy()[keep])) for part in (terms, times)]
            found = pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("block", "place", "doc_id", "m")), *lists],
                                               ["block", "place", "doc_id", "m", "terms", "times"])
            yield found.filter(pa.array(np.diff(before[sizes]) > 0))
    return run


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(parts, pa.list_(pa.int64()))


def _contribute(best: int | None):
    """One owner's visit of a block's bundles; ``best`` limits what goes on to the best documents."""
    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        lists = postings.column("terms").combine_chunks()
        terms, times = lists.flatten().to_numpy(), postings.column("times").combine_chunks().flatten().to_numpy()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        parts = 1_000_000_000 * times // (1000 * times + 12 * postings.column("m").to_numpy()[row])

        # Every document that any bundle scored before, or that holds a term of this owner.
        held = [bundles.column(name).combine_chunks().flatten().to_numpy() for name in ("places", "doc_ids")]
        places, first = np.unique(np.concatenate([postings.column("place").to_numpy(), held[0]]), return_index=True)
        doc_ids = np.concatenate([postings.column("doc_id").to_numpy(), held[1]])[first]
        order = np.argsort(terms, kind="stable")
        terms, parts = terms[order], parts[order]
        at = np.searchsorted(places, postings.column("place").to_numpy())[row[order]]

        scored = []
        for bundle in bundles.select(["terms", "weights", "places", "scores"]).to_batches():
            columns = [bundle.column(k) for k in range(4)]
            for k in range(bundle.num_rows):
                own, weights, earlier, before = (column[k].values.to_numpy() for column in columns)
                scores = np.zeros(len(places), np.int64)
                scores[np.searchsorted(places, earlier)] = before
                for a, b, weight in zip(np.searchsorted(terms, own), np.searchsorted(terms, own, side="right"), weights):
                    scores[at[a:b]] += weight * parts[a:b]
                found = np.flatnonzero(scores)
                if best is not None:
                    found = found[np.lexsort((doc_ids[found], -scores[found]))[:best]]
                scored.append((places[found], doc_ids[found], scores[found]))
        kept = [bundles.column(name) for name in ("party", "block", "item_id", "terms", "weights")]
        return pa.table([*kept, *(_lists([row[k] for row in scored]) for k in range(3))],
                        ["party", "block", "item_id", "terms", "weights", "places", "doc_ids", "scores"])
    return run


def _each(groups: int) -> Column:
    """One row for each of ``groups`` group numbers."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents for each item.

    A document scores for every term it shares with an item: more for terms
    that few documents hold and that it repeats, less the longer it is.  Equal
    scores rank by ascending ``doc_id``.  Items get fewer rows if fewer
    documents score above 0.

    Null and empty texts have no terms.  Rows without a ``doc_id`` count in the
    statistics but are never returned; rows that repeat one rank as documents
    of their own.  Rows that repeat an ``item_id`` are one item with the terms
    of all its different texts, and rows without one are left out.  Further
    columns are ignored.
    """
    texts = items.filter("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text").distinct()
    asked = stored(counted_terms(texts).select("id", F.explode(F.arrays_zip("terms", "times")).alias("t")).groupBy(
        F.col("id").alias("item_id"), F.col("t.terms").alias("term")).agg(F.sum("t.times").alias("repeats")), "item-terms")
    counted = stored(counted_terms(documents.select(F.col("doc_id").cast("long").alias("id"), "text"), slot_table(asked)).select(
        F.monotonically_increasing_id().alias("place"), "*"), "document-terms")
    count, with_terms, all_terms = counted.agg(F.count("*"), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * with_terms + 2) / (2 * F.col("df") + 1)))
    weighted = stored(asked.join(frequency, "term").select("item_id", "term", "df", (weight * F.col("repeats")).alias("weight")),
                      "weighted-terms")
    by_slot = Window.partitionBy(F.col("term").bitwiseAND(SLOTS - 1))
    owners = stored(weighted.select("term", "df").distinct().select("term", F.sum("df").over(by_slot).alias("df")), "owners")
    bounds = [0, *(share * with_terms for share in OWNER_FROM), math.inf]

    parties = max(1, math.ceil(weighted.select("item_id").distinct().count() / PARTY))
    blocks = max(1, math.ceil(count / BLOCK))
    none = F.array().cast("array<long>")
    bundles = weighted.groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("t")).select(
        F.pmod(F.xxhash64("item_id"), F.lit(parties)).alias("party"), _each(blocks).alias("block"), "item_id",
        F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"),
        none.alias("places"), none.alias("doc_ids"), none.alias("scores"))

    length = F.expr(f"75 + (25 * n * {with_terms}L) div {max(all_terms, 1)}L")
    placed = counted.filter("id is not null").select(F.pmod(F.xxhash64("place"), F.lit(blocks)).alias("block"), "place",
                                                     F.col("id").alias("doc_id"), length.alias("m"), "terms", "times")
    for low, high in zip(bounds[:-1], bounds[1:]):
        slots = slot_table(owners.filter((F.col("df") >= low) & (F.col("df") < high)))
        postings = placed.mapInArrow(_select_owned(slots), placed.schema).withColumn("party", _each(parties))
        bundles = bundles.groupBy("party", "block").cogroup(postings.groupBy("party", "block")).applyInArrow(
            _contribute(top if high == math.inf else None), BUNDLE)
    hits = bundles.select("item_id", F.explode(F.arrays_zip("doc_ids", "scores")).alias("hit")).select(
        "item_id", F.col("hit.doc_ids").alias("doc_id"), F.col("hit.scores").alias("score"))
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best documents for every ``benchmark`` item."""
    return search(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
