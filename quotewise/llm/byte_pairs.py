"""Byte-level BPE encoding and decoding with DuckDB inside each task.

Texts are split by the vocabulary's pattern.  Each distinct piece that is no
token itself goes through a recursive query: its bytes are rows of word,
position and token, neighbours join the merge table, and every word contracts
its leftmost pair of minimum rank until none is left.  Decoding joins token
ids with their bytes and concatenates these in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from quotewise.llm.words import text_blocks

#: Splits texts before merging, as the rank files' vocabularies expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces that one query encodes, pieces that a task remembers, and tokens that one query decodes.
PIECES, REMEMBERED, TOKENS = 20_000, 500_000, 500_000

#: Pieces of more bytes are encoded in windows of this size that overlap by half.
WINDOW = 64

ENCODE_SQL = """
WITH RECURSIVE state AS (
  SELECT word, tokens, false AS done FROM pieces
  UNION ALL (
  WITH pairs AS (
    SELECT word, unnest(range(1, len(tokens)))::INTEGER AS pos,
      unnest(tokens[:-2]) AS token, unnest(tokens[2:]) AS following
    FROM state WHERE NOT done),
  least AS (
    SELECT word, min((merged::BIGINT << 32) | pos) AS best
    FROM pairs JOIN merges ON token = first AND following = second GROUP BY word),
  next AS (
    SELECT word, tokens, (best >> 32)::INTEGER AS merged, best & 4294967295 AS place
    FROM state LEFT JOIN least USING (word) WHERE NOT done)
  SELECT word,
    CASE WHEN merged IS NULL THEN tokens ELSE tokens[:place - 1] || [merged] || tokens[place + 2:] END,
    merged IS NULL
  FROM next))
SELECT word, tokens FROM state WHERE done"""

#: For windows that had to grow, the same tokens in fewer steps: all pairs equal to the best one merge together where that is
#: safe, and every other one of a run of overlapping pairs.
ENCODE_LONG_SQL = """
WITH RECURSIVE state AS (
  SELECT word, unnest(range(len(tokens)))::INTEGER AS pos, unnest(tokens) AS token, false AS done FROM pieces
  UNION ALL (
  WITH pairs AS (
    SELECT word, pos, token, lead(token) OVER (PARTITION BY word ORDER BY pos) AS following
    FROM state WHERE NOT done),
  ranked AS (
    SELECT word, pos, token, merged, steady, (merged::BIGINT << 32) | pos AS tag
    FROM pairs LEFT JOIN merges ON token = first AND following = second),
  least AS (SELECT word, min(tag) AS best FROM ranked GROUP BY word),
  hits AS (
    SELECT *, coalesce(tag = best OR (steady AND merged = (best >> 32)), false) AS hit,
      row_number() OVER (PARTITION BY word ORDER BY pos) AS place
    FROM ranked JOIN least USING (word)),
  chosen AS (
    SELECT *, hit AND (place - coalesce(max(CASE WHEN NOT hit THEN place END) OVER (
      PARTITION BY word ORDER BY pos ROWS UNBOUNDED PRECEDING), 0)) % 2 = 1 AS merging
    FROM hits),
  absorbed AS (SELECT *, lag(merging, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone FROM chosen)
  SELECT word, pos, CASE WHEN merging THEN merged ELSE token END, best IS NULL
  FROM absorbed WHERE NOT gone))
SELECT word, list(token ORDER BY pos) AS tokens FROM state WHERE done GROUP BY word"""

DECODE_SQL = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS decoded FROM tokens JOIN vocabulary USING (token) GROUP BY text"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that forms a token.

    ``steady`` marks merges whose result can't take part in a merge of lower
    rank, so that equal pairs may contract together.
    """
    pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
             for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    first, second, merged = (np.array(x, np.int32) for x in zip(*pairs))
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int32).max, np.int32)
    np.minimum.at(lowest, first, merged)
    np.minimum.at(lowest, second, merged)
    return pa.table({"first": first, "second": second, "merged": merged,
                     "steady": lowest[merged] > merged})


def _connection() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})


class Encoder:
    """Token ids of texts, with the pieces met so far remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PATTERN).findall
        self.single = {token.decode(): np.int32(rank).tobytes() for token, rank in ranks.items() if _is_text(token)}
        self.known = dict(self.single)
        self.bytes = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.query = _connection()
        self.query.register("merge_pairs", merge_table(ranks))
        self.query.execute("CREATE TABLE merges AS SELECT * FROM merge_pairs")

    def learn(self, pieces: list[str]) -> None:
        encoded = [piece.encode() for piece in pieces]
        short = [data for data in encoded if len(data) <= WINDOW]
        found = dict(zip(short, self._merge(short)))
        found.update(self._merge_long([data for data in encoded if len(data) > WINDOW]))
        self.known.update((piece, found[data].tobytes()) for piece, data in zip(pieces, encoded))

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The tokens of each word, by the recursive queries."""
        out = [np.zeros(0, np.int32)] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for sql, chosen in ((ENCODE_SQL, sizes <= WINDOW), (ENCODE_LONG_SQL, sizes > WINDOW)):
            index = np.flatnonzero(chosen)
            for at in range(0, len(index), PIECES):
                part = index[at:at + PIECES]
                data = np.frombuffer(b"".join(words[i] for i in part), np.uint8)
                bounds = np.concatenate([[0], np.cumsum(sizes[part])]).astype(np.int32)
                self.query.register("pieces", pa.table({
                    "word": part.astype(np.int32),
                    "tokens": pa.ListArray.from_arrays(pa.array(bounds), pa.array(self.bytes[data]))}))
                found = self.query.sql(sql).to_arrow_table().combine_chunks()
                tokens = found.column("tokens").combine_chunks()
                ends = np.cumsum(tokens.value_lengths().to_numpy())
                for word, ids in zip(found.column("word").to_pylist(), np.split(tokens.flatten().to_numpy().astype(np.int32), ends[:-1])):
                    out[word] = ids
        return out

    def _merge_long(self, pieces: list[bytes]) -> dict[bytes, np.ndarray]:
        """The tokens of long pieces, put together from those of overlapping windows.

        A row of tokens encodes its bytes if each two neighbours encode theirs.
        So two windows join wherever both hold the same token; windows without
        one in common grow together and are encoded again.
        """
        step = WINDOW // 2
        windows = [[(at, min(at + WINDOW, len(data))) for at in range(0, len(data) - step, step)] for data in pieces]
        tokens: dict[bytes, np.ndarray] = {}
        out, open_pieces = {}, list(range(len(pieces)))
        while open_pieces:
            needed = {pieces[i][a:b] for i in open_pieces for a, b in windows[i]} - tokens.keys()
            tokens.update(zip(needed, self._merge(list(needed))))
            waiting = []
            for i in open_pieces:
                joined, windows[i] = self._join(windows[i], [tokens[pieces[i][a:b]] for a, b in windows[i]])
                if joined is None:
                    waiting.append(i)
                else:
                    out[pieces[i]] = joined
            open_pieces = waiting
        return out

    def _join(self, windows: list[tuple[int, int]], tokens: list[np.ndarray]) -> tuple[np.ndarray | None, list[tuple[int, int]]]:
        """The tokens of a whole piece, or None and the windows to encode next."""
        ends = [start + np.cumsum(self.sizes[ids]) for (start, _), ids in zip(windows, tokens)]
        parts, grown, first, at = [], [], 0, 0
        while at < len(windows):
            shared = self._shared(ends[at], tokens[at], ends[at + 1], tokens[at + 1]) if at + 1 < len(windows) else (len(tokens[at]), 0)
            if shared is None:
                grown.append((windows[at][0], windows[at + 1][1]))
                first, at = 0, at + 2
                continue
            parts.append(tokens[at][first:shared[0]])
            grown.append(windows[at])
            first, at = shared[1], at + 1
        return (np.concatenate(parts), windows) if len(grown) == len(windows) else (None, grown)

    @staticmethod
    def _shared(ends: np.ndarray, ids: np.ndarray, next_ends: np.ndarray, next_ids: np.ndarray) -> tuple[int, int] | None:
        """How many tokens two windows hold up to the first one in common, that included."""
        _, left, right = np.intersect1d(ends, next_ends, assume_unique=True, return_indices=True)
        same = np.flatnonzero(ids[left] == next_ids[right])
        return (int(left[same[0]]) + 1, int(right[same[0]]) + 1) if len(same) else None

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [self.split(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.single)
        unknown = set().union(*split) - self.known.keys()
        if unknown:
            self.learn(list(unknown))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in split]


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def _replaced(frame: DataFrame, old: str, new: str, kind: T.DataType) -> T.StructType:
    """The schema of ``frame`` with one column replaced, and any other of the new name dropped."""
    return T.StructType([T.StructField(new, kind) if field.name == old else field
                         for field in frame.schema if field.name == old or field.name != new])


def encode(frame: DataFrame, ranks: dict[bytes, int], text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``frame`` with its texts replaced by their token ids (``array<int>``).

    Every match of the pattern is encoded by itself and no special token is
    used.  Null and empty texts have no ids.  Other columns stay, except one
    that already has the new column's name.
    """
    schema = _replaced(frame, text_column, ids_column, T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in text_blocks(batches, text_column):
            ids = pa.array(encoder.encode(batch.column(text_column).to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [ids if name == ids_column else batch.column(name) for name in schema.names], schema.names)
    return frame.mapInArrow(run, schema)


def decode(frame: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``frame`` with its token ids replaced by the bytes they stand for.

    Null and empty lists give no bytes; an id outside the vocabulary adds none.
    """
    schema = _replaced(frame, ids_column, bytes_column, T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query = _connection()
        # Each byte travels as the character of the same number, as DuckDB concatenates text only.
        query.register("words", pa.table({"token": pa.array(list(ranks.values()), pa.int32()),
                                          "bytes": [token.decode("latin-1") for token in ranks]}))
        query.execute("CREATE TABLE vocabulary AS SELECT * FROM words")
        for batch in batches:
            ends = np.cumsum(batch.column(ids_column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + TOKENS, side="right")))
                part = batch.slice(at, stop - at)
                lists = part.column(ids_column)
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ids = lists.flatten()
                query.register("tokens", pa.table({
                    "text": np.repeat(np.arange(len(sizes)), sizes), "pos": np.arange(len(ids)), "token": ids}))
                decoded = [b""] * len(sizes)
                for text, characters in query.sql(DECODE_SQL).fetchall():
                    decoded[text] = characters.encode("latin-1")
                made = pa.array(decoded, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [made if name == bytes_column else part.column(name) for name in schema.names], schema.names)
                at = stop
    return frame.mapInArrow(run, schema)


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``tokenizer_dir`` holds the rank file and defaults to ``$TOKENIZER_DIR``.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"), "token_ids")
    return decode(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
