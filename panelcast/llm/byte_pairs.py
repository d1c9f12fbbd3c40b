"""Byte-level BPE encoding and decoding with a local rank file.

``tiktoken`` encodes; the vocabulary is a file of ranks that every executor can read.
A text longer than ``PART_CHARS`` is encoded in parts, cut only where a match of the
split pattern begins whatever stands around it, so the ids are those of the whole text:

* before white space that follows another character, as no match crosses that place;
* before the last character of a run of white space, which starts the next match.

A run of letters, digits or signs has no such place and stays whole.  A very long run of
white space is one match too, but more than the split pattern can look through, so it
goes to the merging as it is.

NULL and empty texts have no ids.  Ids are kept as unsigned 32-bit little-endian numbers
in one binary value.  Decoding gives the bytes that were encoded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import map_values
from panelcast.llm.packing import SPLIT_PATTERN

PART_CHARS = 1 << 16
_SAFE = re.compile(r"(?<=\S)(?=[ \t-\r])|(?<=[ \t-\r])(?=[ \t-\r]\S)")
# What the split pattern takes for white space; Python counts four control characters more.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")


@lru_cache(maxsize=4)
def load_encoding(vocabulary: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: per line a token in base64 and its rank."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """``text`` in pieces that can be encoded one by one, and whether a piece is a single match.

    Pieces have at least ``size`` characters, but for the last one and those around a long
    run of white space.
    """
    start = 0
    while len(text) - start > size:
        spaces = _SPACES.match(text, start)
        if spaces and spaces.end() - start > size:
            # The last character before another one belongs to the next match.
            end = spaces.end() - (spaces.end() < len(text))
            yield text[start:end], True
        else:
            cut = _SAFE.search(text, start + size)
            end = cut.start() if cut else len(text)
            # A long run that a cut would end in begins a piece of its own.
            own = text[start:end].rstrip()
            if len(own) and end - start - len(own) > size and _SPACES.fullmatch(text, start + len(own), end):
                end = start + len(own)
            yield text[start:end], False
        start = end
    if start < len(text):
        yield text[start:], False


def encode(text: str, vocabulary: str) -> np.ndarray:
    """Ids of one text."""
    found = [load_encoding(vocabulary, r"[\s\S]+" if single else SPLIT_PATTERN).encode_ordinary(part)
             for part, single in parts(text)]
    return np.array([i for ids in found for i in ids], "<u4")


def encoded(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``ids`` of every text, with the other columns of ``df`` in ``row``."""

    def ids(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([encode(value.as_py() or "", vocabulary).tobytes() for value in texts], pa.binary())]

    return map_values(df, text, "ids binary", ids)


def decoded(df: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``bytes`` that the ids stand for, with the other columns of ``df`` in ``row``.

    They are not cut to whole characters, as a token may end inside one.
    """

    def raw(values: pa.Array) -> list[pa.Array]:
        encoding = load_encoding(vocabulary)
        return [pa.array([encoding.decode_bytes(np.frombuffer(v.as_py() or b"", "<u4").tolist()) for v in values], pa.binary())]

    return map_values(df, ids, "bytes binary", raw)


def document_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the decoded bytes.

    ``vocabulary`` is by default ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = encoded(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), vocabulary)
    known = ids.select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decoded(known, vocabulary).select("row.*", F.sha2("bytes", 256).alias("decoded_sha256"))
