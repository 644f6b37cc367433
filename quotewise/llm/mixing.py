"""Mix sources to target weights, in whole copies of documents.

Every document of a source is to be taken equally often: its source's target
divided by its source's size.  The whole part of that number is certain.  The
fraction is settled by pivotal rounding: two documents exchange words, in a
random direction that leaves both expectations as they are, until one of them
is taken wholly or not at all.  The other one goes on to the next document.

Each exchange keeps the sum of a source's words.  Blocks of documents are
settled in parallel and leave one open document each; these form the blocks of
the next round, until one is left for each source, which is rounded to the
nearer side.  So a source misses its target by half a document at most.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quotewise.llm.storage import stored
from quotewise.operators.reshape import with_row_index

WEIGHTS = (5, 2, 1)
SHARE, MOST = 1.5, 2.0

#: Documents that one task settles together.
BLOCK = 4096

WORD = r"[^\x20\x09-\x0D]+"


def share_level(sources: DataFrame, total: float) -> float:
    """Words for each unit of weight, so that capped targets add up to ``total``.

    ``sources`` holds ``weight`` and ``most`` (the cap).  Sources that would
    get more than their cap keep it, and the others share the excess by weight;
    each pass over the sources may push further ones over their cap.
    """
    level = -1.0
    while True:
        over = F.col("weight") * level >= F.col("most")
        row = sources.agg(F.sum(F.when(over, F.col("most"))).alias("capped"),
                          F.sum(F.when(~over, F.col("weight"))).alias("weights")).first()
        if not row.weights:
            return max(level, 0.0)
        following = (total - (row.capped or 0.0)) / row.weights
        if following <= level:
            return level
        level = following


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Each source's number, documents, ``source_size`` and ``target`` in words."""
    if share > most:
        raise ValueError("the mix can't be larger than all sources at their cap")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    numbered = with_row_index(sizes, [F.col("source").asc_nulls_last()], "source_no")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    weighted = stored(numbered.withColumn("weight", weight).withColumn("most", most * F.col("source_size")), "sources")
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least(F.col("most"), F.col("weight") * share_level(weighted, total))
    return weighted.select("source", "source_no", "documents", "source_size", target.alias("target"))


def settle(rows: list[dict], chance: random.Random) -> None:
    """Give all rows but one their ``copies``; the one left open keeps its words as ``part``.

    Large documents go first, so the one left open is seldom large.
    """
    def close(row: dict, full: bool) -> None:
        row["copies"] = row["whole"] + full
    rows.sort(key=lambda row: (-row["size"], row["place"]))
    last = rows[0]
    for row in rows[1:]:
        up = min(last["size"] - last["part"], row["part"])
        down = min(last["part"], row["size"] - row["part"])
        if chance.random() * (up + down) < down:
            emptied, filled, words = row, last, up
        else:
            emptied, filled, words = last, row, down
        if words == emptied["part"]:
            filled["part"] += words
            close(emptied, False)
            last = filled
        else:
            emptied["part"] -= words
            close(filled, True)
            last = emptied


def _settle_block(seed: int, round_no: int, final: bool, schema: pa.Schema):
    def run(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        rows = block.to_pylist()
        settle(rows, random.Random(f"{seed} {round_no} {key[0]} {key[1]}"))
        for row in rows:
            if final and row["copies"] is None:
                row["copies"] = row["whole"] + (2 * row["part"] >= row["size"])
        return pa.Table.from_pylist(rows, schema=schema)
    return run


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
                seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes count words.  Sources, in the order of their names with null last,
    get ``weights`` in turn and share ``share`` times all words; none gets more
    than ``most`` times its own.  ``copies`` says how often the mix takes the
    document.

    Null and empty texts have size 0 and no copies.  Rows without an id and
    rows that repeat one are documents of their own.  Further columns are ignored.
    """
    sized = stored(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                                    .alias("size"), F.xxhash64("doc_id", "text").alias("place")), "document-sizes")
    sources = stored(source_targets(sized, weights, share, most), "source-targets")
    rate = F.try_divide("target", "source_size")
    placed = sized.join(sources.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).select(
        "source_no", "doc_id", "size", "place", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).alias("whole"),
        F.when(F.col("size") > 0, (rate - F.floor(rate)) * F.col("size")).otherwise(0.0).alias("part"))
    certain = (F.col("part") <= 0) | (F.col("part") >= F.col("size"))
    copies = F.when(certain, F.col("whole") + F.when(F.col("part") > 0, 1).otherwise(0)).cast("long")
    rows = placed.withColumn("copies", copies)
    arrow_schema = to_arrow_schema(rows.schema)

    settled = rows.filter("copies is not null")
    pending = rows.filter("copies is null")
    documents_of = sources.select("source_no", F.col("documents").alias("left"))
    most_left = sources.agg(F.max("documents")).first()[0] or 0
    round_no = 0
    while most_left > 0:
        blocks = F.ceil(F.col("left") / BLOCK)
        final = most_left <= BLOCK
        dealt = pending.join(documents_of, "source_no").withColumn("block", F.pmod(F.xxhash64("place", F.lit(round_no)), blocks))
        done = stored(dealt.groupBy("source_no", "block").applyInArrow(
            _settle_block(seed, round_no, final, arrow_schema), rows.schema), "settled-copies")
        settled = settled.unionByName(done.filter("copies is not null"))
        pending = done.filter("copies is null")
        documents_of = documents_of.withColumn("left", blocks)
        most_left = 0 if final else math.ceil(most_left / BLOCK)
        round_no += 1
    return settled.join(sources, "source_no").select("doc_id", "source", "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
