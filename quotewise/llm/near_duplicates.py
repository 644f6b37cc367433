"""Near-duplicate documents by SetSketch registers, banding and verification.

1. Every text becomes its set of distinct word shingles, a digest of that set,
   and a SetSketch: for each register the least of the set's exponentially
   distributed hashes, truncated to a logarithmic scale.  Registers of a union
   are the maxima of its parts' registers, and two registers agree with about
   the probability that equals the sets' Jaccard similarity.
2. Texts with equal sets fold into one node, so exact copies never meet.
3. Bands of registers find candidates.  Each bucket links its members to its
   least node, which costs one row a member however large the bucket is.
4. A pair stays if the likelihood of its registers' order, given both set
   sizes, peaks near or above the threshold; then the full sets decide.
5. Buckets whose members are still in different components compare those
   outside the bucket's main component with every other member.  Parities of
   hashed shingles rule out pairs there without losing a link: two sets differ
   in at least as many shingles as their parity bits do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quotewise.llm.components import connected_components
from quotewise.llm.storage import stored
from quotewise.llm.words import shingle_sets, text_blocks

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: At 75 % similarity a pair misses all 40 bands of 5 registers once in 50,000 times.
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS

#: Base of the registers' scale, and the rate that keeps every register above 0.
SCALE_BASE, RATE = 1.001, 20.0

#: Buckets of shingles whose parities are kept for each set.
PARITY_BITS = 2048

#: Estimates scatter by about 0.03, so this lies five deviations below the threshold.
ESTIMATE_MARGIN = 0.15

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)

#: Shingles hashed at a time for all registers.
_CHUNK = 4096


def least_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each register, the least 32-bit hash over a set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), _CHUNK):
        np.minimum(least, (_MULTIPLIERS[:, None] * short[None, at:at + _CHUNK]).min(axis=1), out=least)
    return least


def registers(least: np.ndarray) -> np.ndarray:
    """SetSketch registers from least hashes: ``floor(1 - log_b(x))`` of exponential ``x``."""
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.floor(1 - np.log(exponential) / np.log(SCALE_BASE)).astype(np.int16)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each bucket of hashes, whether it holds an odd number of shingles, as 64-bit words."""
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(id_column: str, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_column):
            sizes, digests, bits, least = [], [], [], np.full((batch.num_rows, REGISTERS), 0xFFFFFFFF, np.uint32)
            for row, shingles in enumerate(shingle_sets(batch.column(text_column), SHINGLE_WORDS)):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bits.append(parities(shingles))
                if len(shingles):
                    least[row] = least_hashes(shingles)
            yield pa.RecordBatch.from_arrays([
                batch.column(id_column), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.FixedSizeListArray.from_arrays(pa.array(registers(least).ravel()), REGISTERS).cast(pa.list_(pa.int16())),
                pa.array(bits, pa.list_(pa.int64())),
            ], ["node", "n_shingles", "digest", "registers", "parities"])
    return run


def _shingles(id_column: str, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_column):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(text_column), SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
    return run


def estimated_similarity(left: Column, right: Column, n_left: Column, n_right: Column) -> Column:
    """Most likely Jaccard similarity of two sets, given their registers and sizes.

    With relative sizes u and v, a left register is the greater one with
    probability u - vJ, the right one with v - uJ, and both agree with J.  The
    likelihood's derivative in J is a quadratic with this root.
    """
    greater = F.size(F.filter(F.zip_with(left, right, lambda x, y: x > y), lambda x: x)).cast("double")
    equal = F.size(F.filter(F.zip_with(left, right, lambda x, y: x == y), lambda x: x)).cast("double")
    less = F.lit(float(REGISTERS)) - greater - equal
    u = n_left / (n_left + n_right)
    v = F.lit(1.0) - u
    a = F.lit(float(REGISTERS)) * u * v
    b = equal * (u * u + v * v) + v * v * greater + u * u * less
    return (b - F.sqrt(F.greatest(b * b - 4 * a * equal * u * v, F.lit(0.0)))) / (2 * a)


def may_match(left: Column, right: Column, n_left: Column, n_right: Column) -> Column:
    """False only if two sets differ too much for the threshold, by their parities and sizes."""
    differing = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return (100 + MIN_PERCENT) * differing <= (100 - MIN_PERCENT) * (n_left + n_right)


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle ``sets`` reach the threshold.

    Pairs and sets grow with the corpus, so these joins always sort and merge
    instead of broadcasting.
    """
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("registers").alias(f"r_{name}"))
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * small >= MIN_PERCENT * large).filter(
        estimated_similarity(F.col("r_a"), F.col("r_b"), F.col("n_a"), F.col("n_b"))
        >= MIN_PERCENT / 100 - ESTIMATE_MARGIN).select("a", "b"), "likely-pairs")
    shared = F.size(F.array_intersect("s_a", "s_b"))
    return likely.hint("merge").join(sets.toDF("b", "s_b"), "b").hint("merge").join(sets.toDF("a", "s_a"), "a").filter(
        100 * shared >= MIN_PERCENT * (F.size("s_a") + F.size("s_b") - shared)).select("a", "b")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of distinct 5-word shingles share at
    least 75 % of their union; ``component_id`` is the least id reachable and
    ``kept`` marks that document.  A text with fewer words is one shingle.
    Null, empty and white-space texts have no shingle and link with nothing.
    Rows that repeat an id count as versions of one document, and rows without
    an id are kept unlinked, with a null component.  Other columns are ignored.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    sketched = stored(documents.mapInArrow(
        _sketches("node", "text"), "node long, n_shingles long, digest binary, registers array<short>, "
        "parities array<long>"), "sketches")
    linkable = sketched.filter("node is not null and digest is not null")
    equal = stored(linkable.groupBy("digest").agg(F.min("node").alias("node")), "equal-sets")
    nodes = stored(linkable.join(equal, ["digest", "node"], "left_semi").select(
        "node", "n_shingles", "registers", "parities").dropDuplicates(["node"]), "nodes")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        F.slice("registers", k * BAND_REGISTERS + 1, BAND_REGISTERS))))
    banded = nodes.select("node", band.alias("band", "hash"))
    centres = stored(banded.groupBy("band", "hash").agg(
        F.min("node").alias("centre"), F.count("*").alias("members")).filter("members > 1"), "buckets")
    members = stored(banded.join(centres, ["band", "hash"]), "bucket-members")
    # Both searches for links compare these sets, so texts are shuffled once.
    paired = members.select("node").distinct()
    sets = stored(documents.join(paired.hint("merge"), "node", "left_semi").mapInArrow(
        _shingles("node", "text"), "node long, shingles array<long>"), "shingle-sets")
    links = stored(_confirmed(members.filter("node <> centre").select(
        F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), nodes, sets), "links")
    found = connected_components(links)

    placed = stored(members.filter("members > 2").join(found, "node", "left").select(
        "band", "hash", "node", "centre", F.coalesce("component", "node").alias("component")), "placed-members")
    sizes = placed.groupBy("band", "hash", "component").agg(F.count("*").alias("n"))
    mixed = stored(sizes.groupBy("band", "hash").agg(
        F.count("*").alias("components"), F.max(F.struct("n", "component")).alias("main")).filter(
        "components > 1").select("band", "hash", F.col("main.component").alias("main")), "mixed-buckets")
    apart = stored(placed.join(mixed, ["band", "hash"]).join(
        nodes.select("node", "n_shingles", "parities"), "node"), "apart")
    outside = apart.filter("component <> main").select(
        "band", "hash", F.col("node").alias("x"), F.col("component").alias("own"),
        F.col("n_shingles").alias("n_x"), F.col("parities").alias("parities_x"))
    rest = outside.join(apart.filter("node <> centre"), ["band", "hash"]).filter(
        "own <> component and x <> centre").filter(
        may_match(F.col("parities_x"), F.col("parities"), F.col("n_x"), F.col("n_shingles"))).select(
        F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct()
    more = stored(_confirmed(rest, nodes, sets), "links")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    groups = stored(equal.join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")), "groups")
    component = F.coalesce("component_id", "node")
    return sketched.join(groups, "digest", "left").select(
        F.col("node").alias("doc_id"), "n_shingles",
        F.when(F.col("node").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("node"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
