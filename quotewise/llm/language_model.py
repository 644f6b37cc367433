"""Log-probabilities of texts under a smoothed trigram model, as a backoff automaton.

States are the root, one context for each word and one for each pair of words.
A context's arcs carry the weights of the words seen after it; its failure arc
leads to the context without its first word, and last to the root, whose arcs
carry the words' own weights.  A word w after the context h, which is h' without
its first word, has the probability (c(h w) + K p(w | h')) / (c(h) + K), where K
grows with c(h).  So a failure arc weighs K / (c(h) + K), and the chances of all
words after h add up to 1.

The automaton grows with the corpus, so no task holds all of it.  Documents are
scored in blocks.  Each block asks for the n-grams that it holds: n-grams are
dealt by hash into shards, which add up the counts of all blocks.  The answer
holds counts only, in the order of the block's own n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quotewise.llm.storage import stored
from quotewise.llm.words import hash_words, mix, text_blocks

#: Words of the longest n-grams.
ORDER = 3

#: Weight of the shorter context's probabilities in a context: in counts, and as a share of the context's.
PRIOR, PRIOR_SHARE = 20.0, 1.0

#: Documents that share a block, and blocks for each shard of n-grams.
BLOCK, SHARD_BLOCKS = 4096, 1

#: Low bits of a key that are stored as they are; the others are stored as steps from key to key.
LOW_BITS = 40

#: The token after the last word, which is also the context of the first one.
END = np.uint64(0x5851F42D4C957F2D)

_PAIR = np.uint64(0xA0761D6478BD642F)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and each text's bounds."""
    words, bounds = hash_words(column)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _shifted(values: np.ndarray, bounds: np.ndarray, first: object) -> np.ndarray:
    """For each token the value of the one before it, and ``first`` at the start of a text."""
    before = np.concatenate([values[:1], values[:-1]])
    before[bounds[:-1]] = first
    return before


def ngrams(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each width up to :data:`ORDER`, the hash of each token with those before it, an end before the first."""
    grams = words
    yield 1, grams
    for width in range(2, ORDER + 1):
        grams = mix(_shifted(grams, bounds, END) * _PAIR + words)
        yield width, grams


def _counted(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each is among the learned ones."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    return keys[order][first], np.add.reduceat(learned[order], first, dtype=np.int64)


def _packed(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys, arranged so that their high parts compress to about a byte each."""
    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LOW_BITS // 8]
    steps = np.diff(keys >> np.uint64(LOW_BITS), prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return low.tobytes() + steps[:, :8 - LOW_BITS // 8].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    count, width = len(data) // 8, LOW_BITS // 8
    data = np.frombuffer(data, np.uint8)
    low, steps = np.zeros((count, 8), np.uint8), np.zeros((count, 8), np.uint8)
    low[:, :width] = data[:count * width].reshape(-1, width)
    steps[:, :8 - width] = data[count * width:].reshape(8 - width, -1).T
    return (np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64) << np.uint64(LOW_BITS)) | low.view("<u8").ravel()


def _packed_counts(counts: np.ndarray) -> bytes:
    """Counts in the narrowest unsigned type that holds the greatest one, up to 64 bits."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked_counts(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}" if size else "u1").astype(np.int64)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """Each shard holds one range of keys."""
    return ((keys >> np.uint64(LOW_BITS)) * np.uint64(shards) >> np.uint64(64 - LOW_BITS)).astype(np.int64)


_REQUEST = "shard long, width int, block long, keys binary, counts binary"
_ANSWER = "block long, width int, shard long, size long, counts binary, types long, total long"


def _requests(shards: int):
    """The distinct n-grams of each block, dealt into shards, with their counts in training texts."""
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in _by_block(batches):
            words, bounds = tokens(table.column("text").combine_chunks())
            learned = np.repeat(~table.column("held_out").to_numpy(), np.diff(bounds))
            for width, grams in ngrams(words, bounds):
                keys, counts = _counted(grams, learned)
                place = _shard(keys, shards)
                cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(keys)]
                rows = [(int(place[begin]), width, block, _packed(keys[begin:end]), _packed_counts(counts[begin:end]))
                        for begin, end in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                                 ["shard", "width", "block", "keys", "counts"])
    return run


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Rows of each block that follow each other; a block may come in several parts."""
    held, last = [], None
    for batch in text_blocks(batches, "text"):
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if last is not None and blocks[begin] != last:
                yield last, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = int(blocks[begin])
    if held:
        yield last, pa.Table.from_batches(held)


def _answers(table: pa.Table) -> pa.Table:
    """For one shard: the counts in all training texts of each block's n-grams, in the order of their keys."""
    rows = table.to_pylist()
    keys = np.concatenate([_unpacked(row["keys"]) for row in rows])
    counts = np.concatenate([_unpacked_counts(row["counts"], len(row["keys"]) // 8) for row in rows])
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
    parts: dict[int, list[slice]] = {}  # a block that several tasks have read asks several times
    at = 0
    for row in rows:
        size = len(row["keys"]) // 8
        parts.setdefault(row["block"], []).append(slice(at, at + size))
        at += size
    out = []
    for block, slices in parts.items():
        asked = np.unique(np.concatenate([place[part] for part in slices]))
        out.append((block, rows[0]["width"], rows[0]["shard"], len(asked), _packed_counts(totals[asked]), 0, 0))
    out.append((None, rows[0]["width"], rows[0]["shard"], 0, b"", int((totals > 0).sum()), int(totals.sum())))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                    names=[part.split()[0] for part in _ANSWER.split(", ")])


class Automaton:
    """Arcs of the root and of every context that a block of texts can reach."""

    def __init__(self, answers: list[dict], types: int, total: int):
        self.types, self.total = types, total
        answers = sorted(answers, key=lambda row: row["shard"])
        self.arcs = {width: np.concatenate([np.zeros(0, np.int64), *(
            _unpacked_counts(row["counts"], row["size"]) for row in answers if row["width"] == width)]) for width in range(1, ORDER + 1)}

    def counts(self, width: int, grams: np.ndarray) -> np.ndarray:
        """How often each n-gram of the block occurs in training texts."""
        distinct, place = np.unique(grams, return_inverse=True)
        if len(distinct) != len(self.arcs[width]):
            raise ValueError("the answers don't cover the n-grams of their block")
        return self.arcs[width][place].astype(np.float64)

    def traverse(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts and both log10 probabilities of each token, read from left to right.

        After a token the automaton is in the context of the last n-gram, so
        each one's count is carried on as the size of the next token's state.
        Every text starts in the context of an end, as the last one closes.
        """
        for width, grams in ngrams(words, bounds):
            arc = self.counts(width, grams)
            if width == 1:
                known = arc
                root = chance = (known + 0.5) / (self.total + 0.5 * (self.types + 1))
            else:
                state = _shifted(last, bounds, known[-1])
                prior = PRIOR + PRIOR_SHARE * state
                chance = (arc + prior * chance) / (state + prior)
            last = arc
        return known, np.log10(root), np.log10(chance)


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """The log10 probability of every text, learned from those that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (words by themselves) and
    ``score``.  Null and empty texts are one end token.  Rows that repeat an id
    are scored one by one.  Ids that are near each other share a block, so
    documents stored in order of their ids need least traffic.  Blocks span
    more ids the sparser these are, and rows without an id are dealt by their text.
    """
    least, greatest, with_id, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id"), F.count("*")).first()
    span = min(BLOCK * max(1, ((greatest or 0) - (least or 0)) // max(with_id, 1)), 1 << 62)
    others = math.ceil((rows - with_id) / BLOCK) or 1
    block = F.coalesce(F.floor(F.col("doc_id") / span), F.lit((least or 0) // span - 1) - F.pmod(F.xxhash64("text"), F.lit(others)))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(
        held_out, F.lit(False)).alias("held_out"), block.cast("long").alias("block"))
    shards = max(1, placed.select("block").distinct().count() // SHARD_BLOCKS)
    answers = stored(placed.mapInArrow(_requests(shards), _REQUEST).groupBy("shard", "width").applyInArrow(
        _answers, _ANSWER), "ngram-counts")
    types, total = answers.filter("block is null and width = 1").agg(
        F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        words, bounds = tokens(texts.column("text").combine_chunks())
        known, base, full = Automaton(found.to_pylist(), types, total).traverse(words, bounds)
        sums = [np.add.reduceat(values, bounds[:-1]) for values in ((known > 0).astype(np.int64), base, full)]
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": np.diff(bounds),
                         "n_known": sums[0], "train_tokens": np.full(len(texts), total), "base_score": sums[1], "score": sums[2]})
    kind = documents.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("block").cogroup(answers.filter("block is not null").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document, by a model that never saw a fifth of them."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"),
                       F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
