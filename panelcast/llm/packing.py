"""Packing documents into training sequences along a space-filling curve.

Hashed word counts of a text are projected to a few dimensions, and the Hilbert curve
through that space gives each text one number.  Texts with near numbers use similar
words.  The table is range-sorted by that number, and every task cuts its stream of
tokens into sequences of ``SEQUENCE_TOKENS``, so a sequence holds neighbouring texts.

Only the end of a task's stream is shorter than a sequence.  It is cut into sequences
whose lengths are powers of two, which need no padding either.

A document's tokens end with ``end_id``; NULL and empty texts have that token alone.
Equal texts lie side by side.  Rows with a NULL or repeated key are packed like any.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.words import hashed_words, text_chunks

SEQUENCE_TOKENS = 2048
END_ID = 1
# How byte-level BPE vocabularies of the GPT-2 family split a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DIMENSIONS, _BITS, _BUCKETS = 4, 12, 256
_REMEMBERED = 1 << 19
_IRREGULAR = re.compile(r" (?:\s|\Z)")


def hilbert_numbers(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one per row, ``bits`` per coordinate)."""
    x = points.T.astype(np.int64)
    top = 1 << (bits - 1)
    # Undo the turns of the curve from the coarsest cell to the finest.
    bit = top
    while bit > 1:
        for k in range(len(x)):
            turned = (x[k] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[k]) & (bit - 1))
            x[0] = np.where(turned, x[0] ^ (bit - 1), x[0] ^ swap)
            x[k] ^= swap
        bit >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros(x.shape[1], np.int64)
    bit = top
    while bit > 1:
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= flip
    number = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for k in range(len(x)):
            number = (number << 1) | ((x[k] >> level) & 1)
    return number


def curve_number(text: Column) -> Column:
    """Place of a text on the curve, from its hashed words."""
    projection = np.random.default_rng(0).standard_normal((_BUCKETS, _DIMENSIONS))

    def numbers(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in text_chunks(texts):
            words, begin = hashed_words(data, offsets, fold_case=True)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
            bucket = row * _BUCKETS + (words % np.uint64(_BUCKETS)).astype(np.int64)
            sign = np.where(words >> np.uint64(63), 1.0, -1.0)
            vectors = np.bincount(bucket, sign, (len(offsets) - 1) * _BUCKETS).reshape(-1, _BUCKETS)
            length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            place = 1 / (1 + np.exp(-1.7 * (vectors / np.maximum(length, 1)) @ projection))
            found.append(hilbert_numbers((place * ((1 << _BITS) - 1)).astype(np.int64), _BITS))
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    numbers.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(numbers, "long")(text)


class _Words(dict):
    """Tokens of words that follow a space, as bytes; found once and remembered."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def tokens(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found = self.tokens(" " + word)
        return found

    def document(self, text: str) -> bytes:
        # A space before a letter, digit or sign always begins a token.
        if _IRREGULAR.search(text):
            return self.tokens(text)
        first, *others = text.split(" ")
        return self.tokens(first) + b"".join([self[w] for w in others])


@lru_cache(maxsize=2)
def _words(vocabulary: str) -> _Words:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return _Words(tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))


class _Packer:
    """Cuts a stream of documents into sequences; rows of pieces come out when one is full."""

    def __init__(self, part: int, length: int):
        self.next_id, self.length = part << 33, length
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, key: int | None, tokens: bytes) -> Iterator[tuple]:
        total, start = len(tokens) // 4, 0
        while start < total:
            n = min(total - start, self.length - self.filled)
            self.open.append((key, start, tokens[4 * start : 4 * (start + n)], total))
            self.filled, start = self.filled + n, start + n
            if self.filled == self.length:
                yield from self._close()

    def _close(self) -> Iterator[tuple]:
        offset = 0
        for key, start, ids, total in self.open:
            yield key, start, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.open, self.filled, self.next_id = [], 0, self.next_id + 1

    def rest(self) -> Iterator[tuple]:
        left, size = self.open, self.filled
        self.open, self.filled = [], 0
        while size:
            self.length = 1 << (size.bit_length() - 1)
            size -= self.length
            while self.length:
                key, start, ids, total = left.pop(0)
                n = min(len(ids) // 4, self.length - self.filled)
                self.open.append((key, start, ids[: 4 * n], total))
                self.filled += n
                if 4 * n < len(ids):
                    left.insert(0, (key, start + n, ids[4 * n :], total))
                if self.filled == self.length:
                    yield from self._close()
                    break


def packed_documents(
    docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text",
    length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    ``vocabulary`` is a byte-level BPE rank file that every executor can read, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.  A piece
    has the document's ``key`` and ``doc_tokens``, its ``start`` there, its ``ids`` (32-bit
    little-endian), the ``sequence_id`` and its ``offset`` in that sequence.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = struct.pack("<I", end_id)
    rows = docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    placed = rows.withColumn("place", curve_number(F.col("text")))
    ordered = placed.repartitionByRange("place", "key").sortWithinPartitions("place", "key", "text")
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def table(pieces: list[tuple]) -> pa.RecordBatch:
        columns = zip(*pieces, strict=True) if pieces else [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _words(vocabulary), _Packer(TaskContext.get().partitionId(), length)
        pieces: list[tuple] = []
        for batch in batches:
            for k, value in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                pieces += packer.add(k, words.document(value.as_py()) + end)
                if len(pieces) > 1000:
                    yield table(pieces)
                    pieces = []
        yield table(pieces + list(packer.rest()))

    return ordered.select("key", "text").mapInArrow(
        pack, "key long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("key", key)


def packed_document_pieces(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return packed_documents(docs, vocabulary).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
