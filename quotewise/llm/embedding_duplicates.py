"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into balanced binary codes, whose
bits differ in proportion to the angle.  Substrings of the codes index the
vectors in several tables; vectors that share a bucket are compared by their
exact cosine.  A pair counts in the first table where it meets, so no table of
pairs is ever built, and a large bucket is dealt out as pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quotewise.llm.components import connected_components
from quotewise.llm.storage import stored

MIN_COSINE = 0.9

#: Vectors that the rotations are learned on.  All vectors are indexed.
SAMPLE = 20_000

#: Share of pairs at exactly the threshold that no table may bring together.
MISS = 0.005

#: Vectors wanted in a bucket, and rows of a bucket that one comparison takes.
BUCKET, BLOCK = 64, 1_000


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation whose output signs lose least of the vectors (Procrustes steps)."""
    width = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))[0]
    if len(vectors) < width:
        return rotation
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    turned = vectors @ axes
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(turned @ rotation).T @ turned)
        rotation = (left @ right).T
    return axes @ rotation


def table_layout(rows: int) -> tuple[int, int]:
    """Bits of a substring and number of tables for ``rows`` vectors.

    Longer substrings keep buckets small as rows grow; more tables then keep
    the share of missed pairs at :data:`MISS`.
    """
    bits = max(6, round(math.log2(max(rows, 1) / BUCKET)) if rows > BUCKET else 6)
    meets = (1 - math.acos(MIN_COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - meets))


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit rows of a list column whose lists are equally long."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _coder(rotations: dict[int, list[np.ndarray]], bits: int, tables: int):
    """Adds ``codes``: each vector's substring in every table."""
    weights = 1 << np.arange(bits, dtype=np.int64)

    def codes(vectors: np.ndarray) -> np.ndarray:
        width = vectors.shape[1]
        turns = rotations.get(width) or [
            learn_rotation(vectors[:0], seed) for seed in range(math.ceil(bits * tables / width))]
        signs = np.concatenate([vectors @ turn > 0 for turn in turns], axis=1)[:, :bits * tables]
        return signs.reshape(len(vectors), tables, bits) @ weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                found = codes(_unit(part.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(found), pa.list_(pa.int64()))],
                    [*part.schema.names, "codes"])
    return run


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1
        if last is not None and (columns[0] != last).any():
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if begin:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
        last = columns[-1]
    if held:
        yield pa.Table.from_batches(held)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a block pair, its links first met here and a node it is connected to."""
    for rows in _runs(batches, ["slot", "code", "width", "low", "high"]):
        if rows.num_rows < 2:
            continue
        slot, low, high = (rows.column(k)[0].as_py() for k in ("slot", "low", "high"))
        nodes, copies, block = (rows.column(k).to_numpy() for k in ("node", "copies", "block"))
        vectors = _unit(rows.column("vector").combine_chunks())
        codes = rows.column("codes").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)[:, :slot]
        close = vectors @ vectors.T >= MIN_COSINE
        np.fill_diagonal(close, False)
        if low != high:
            close &= block[:, None] != block[None, :]
        if not close.any():
            continue
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(close, label[None, :], len(nodes)).min(axis=1))
        for earlier in range(slot):
            close &= codes[:, earlier, None] != codes[None, :, earlier]
        counts = close @ copies
        some = (counts > 0) | (label != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[some]), pa.array(counts[some]), pa.array(nodes[label[some]])], ["node", "links", "peer"])


def embedding_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors of equal length are linked at a cosine of 0.9 or more, in double
    precision.  Null and zero vectors and those with null, NaN or infinite
    components link with nothing.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the least id reachable and ``kept`` marks
    that vector.  Rows that repeat an id and its vector count once; rows without an id are
    kept unlinked, with a null component.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("digest", F.when(usable, F.md5(F.concat_ws(",", F.col("vector").cast("array<string>")))))
    nodes = stored(rows.filter("digest is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.countDistinct("id").alias("copies"), F.first("vector").alias("vector")), "vectors")

    bits, tables = table_layout(nodes.count())
    share = min(1.0, 2.0 * SAMPLE / max(nodes.count(), 1))
    sample: dict[int, list] = {}
    for (vector,) in nodes.select("vector").sample(share, 11).limit(SAMPLE).toLocalIterator():
        sample.setdefault(len(vector), []).append(vector)
    rotations = {}
    for width, found in sample.items():
        unit = _unit(pa.array(found, pa.list_(pa.float64())))
        rotations[width] = [learn_rotation(unit, seed) for seed in range(math.ceil(bits * tables / width))]

    coded = stored(nodes.select("node", "copies", "vector").mapInArrow(
        _coder(rotations, bits, tables), "node long, copies long, vector array<double>, codes array<long>"), "codes")
    placed = coded.select("node", F.size("vector").alias("width"), F.posexplode("codes").alias("slot", "code"))
    buckets = stored(placed.groupBy("slot", "code", "width").agg(F.count("*").alias("members")).filter(
        "members > 1").withColumn("blocks", F.ceil(F.col("members") / BLOCK)), "buckets")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = coded.select("*", F.size("vector").alias("width"), F.posexplode("codes").alias("slot", "code")).join(
        buckets, ["slot", "code", "width"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "slot", "code", "width", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "copies", "vector", "codes")
    keys = ["slot", "code", "width", "low", "high"]
    links = stored(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _linked, "node long, links long, peer long"), "links")

    found = connected_components(links.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(nodes.select("digest", "node", "copies").join(counts, "node", "left").join(
        found, "node", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component")), "groups")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select("id", "digest").join(groups, "digest", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
