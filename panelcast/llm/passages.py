"""Suffix-array dedup: remove every byte that lies in a passage found elsewhere too.

A passage is any string of ``length`` bytes (UTF-8).  Each is filed under the smallest
hash among the ``GRAM``-byte strings inside it, so equal passages meet under one key.
Passages that begin next to each other mostly share their key and form a piece of
text.  Keys that occur once hold no repeats.  Pieces that occur twice as a whole are
repeats throughout.  Of all others under one key the texts are gathered, each piece
once, and a Burrows-Wheeler transform over them finds the passages that repeat
(``suffix_intervals``).

A key with more than ``MAX_PIECES`` pieces is not gathered: its passages are counted
one by one by their own hash, over all tasks.

Overlapping repeats inside one text count.  NULL, empty and short texts lose nothing.
All passages are judged on the input, so every copy goes, the first one included.
Texts are told apart by a 64-bit hash; repeated rows are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.common import whole_row, written
from panelcast.llm.groups import binary_rows, whole_groups
from panelcast.llm.suffix_intervals import repeated_windows
from panelcast.llm.words import byte_hashes, text_chunks

PASSAGE_BYTES = 200
GRAM = 64
MAX_PIECES = 1 << 14
_BLOCK = 1 << 19
_GRID = 64
# Bytes that UTF-8 never uses: one between pieces, one at the end.
_BETWEEN, _END = 0xFF, 0xFE


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of passages with one key: text number, start, number of passages, key, hash, repetitive."""
    gram = min(GRAM, length)
    width = length - gram + 1
    starts, ends = offsets[:-1], offsets[1:] - length + 1
    long = ends > starts
    if not long.any():
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "n", "key", "piece", "repetitive")}
    hashed = byte_hashes(data)
    grams = hashed(np.arange(len(data) - gram + 1), gram)
    key = _window_minimum(grams, width)
    change = np.concatenate(([True], key[1:] != key[:-1]))
    inside = np.zeros(len(key) + 1, np.int32)
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long], -1)
    change[starts[long]] = True
    change[ends[long & (ends < len(key))]] = True
    begin = np.flatnonzero(change)
    end = np.append(begin[1:], len(key))
    valid = np.cumsum(inside)[begin] > 0
    begin, end = begin[valid], end[valid]
    # A passage that repeats within its own piece repeats its grams at a short distance.
    grid = grams[::_GRID]
    near = np.zeros(len(grid), bool)
    for step in range(1, width):
        there = grams[step::_GRID]
        near[: len(there)] |= there == grid[: len(there)]
    count = np.concatenate(([0], np.cumsum(near)))
    first, last = -(-begin // _GRID), np.minimum((end + width - 2) // _GRID + 1, len(grid))
    text = np.searchsorted(offsets, begin, side="right") - 1
    return {
        "text": text, "start": begin - offsets[text], "n": end - begin, "key": key[begin].view(np.int64),
        "piece": hashed(begin, end - begin + length - 1).view(np.int64),
        "repetitive": (count[np.maximum(first, last)] > count[first]) | (end - begin > width),
    }


def _filed(texts: DataFrame, length: int) -> DataFrame:
    """All pieces of all texts as ``(id, start, n, key, piece, repetitive)``."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, data, offsets in text_chunks(batch.column("text")):
                p = _pieces(data, offsets, length)
                yield pa.record_batch([
                    pa.array(ids[row + p["text"]]), pa.array(p["start"].astype(np.int64)), pa.array(p["n"].astype(np.int64)),
                    pa.array(p["key"]), pa.array(p["piece"]), pa.array(p["repetitive"].astype(bool)),
                ], ["id", "start", "n", "key", "piece", "repetitive"])

    return written(texts.mapInArrow(
        file, "id long, start long, n long, key long, piece long, repetitive boolean"), "passage_pieces")


def _texts_of(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes of wanted pieces, with all their columns."""
    columns = [c for c in wanted.columns if c != "id"]
    per_text = wanted.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("pieces"))
    once = texts.groupBy("id").agg(F.first("text").alias("text"))
    found = once.join(per_text, "id").select("id", F.encode("text", "UTF-8").alias("bytes"), F.explode("pieces").alias("p"))
    cut = F.substr("bytes", (F.col("p.start") + 1).cast("int"), (F.col("p.n") + length - 1).cast("int"))
    return found.select("id", "p.*", cut.alias("bytes"))


def _repeats_by_transform(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated passages ``(id, start, n)`` among pieces that share a key."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, ["key"]):
            raw, offsets = binary_rows(rows.column("bytes"))
            single = rows.column("single").to_numpy(zero_copy_only=False)
            ids, starts, n = (rows.column(c).to_numpy() for c in ("id", "start", "n"))
            group = 0
            while group < len(bounds) - 1:
                # As many whole groups as fit a block.
                a = bounds[group]
                group = max(group + 1, int(np.searchsorted(offsets[bounds], offsets[a] + _BLOCK, side="right")) - 1)
                b = bounds[group]
                sizes = np.diff(offsets[a : b + 1])
                text = np.full(offsets[b] - offsets[a] + b - a, _BETWEEN, np.uint8)
                at = offsets[a:b] - offsets[a] + np.arange(b - a)
                place = np.arange(offsets[b] - offsets[a]) + np.repeat(np.arange(b - a), sizes)
                text[place] = raw[offsets[a] : offsets[b]]
                text[-1] = _END
                found = repeated_windows(text, length)
                # Only passages of pieces that occur once are still open.
                judged = np.zeros(len(text) + 1, np.int8)
                np.add.at(judged, at[single[a:b]], 1)
                np.add.at(judged, (at + n[a:b])[single[a:b]], -1)
                found &= np.cumsum(judged[:-1]) > 0
                edge = np.flatnonzero(np.diff(np.concatenate(([False], found, [False])).astype(np.int8)))
                first, last = edge[::2], edge[1::2]
                piece = np.searchsorted(at, first, side="right") - 1
                yield pa.record_batch([
                    pa.array(ids[a + piece]), pa.array(starts[a + piece] + first - at[piece]), pa.array(last - first),
                ], ["id", "start", "n"])

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(search, "id long, start long, n long")


def _repeats_one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many pieces: every passage is a row under its own hash."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = batch.column("id").to_numpy(), batch.column("start").to_numpy()
            for row, data, offsets in text_chunks(batch.column("bytes")):
                count = np.diff(offsets) - length + 1
                piece = np.repeat(np.arange(len(count)), count)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = offsets[piece] + within
                half = length // 2
                hashed = byte_hashes(data)
                yield pa.record_batch([
                    pa.array(ids[row + piece]), pa.array(starts[row + piece] + within),
                    pa.array(hashed(at, half).view(np.int64)), pa.array(hashed(at + half, length - half).view(np.int64)),
                ], ["id", "start", "a", "b"])

    rows = pieces.select("id", "start", "bytes").mapInArrow(passages, "id long, start long, a long, b long")
    rows = written(rows.distinct(), "passages")
    repeats = rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return rows.join(repeats, ["a", "b"], "left_semi").select("id", "start", F.lit(1).cast("long").alias("n"))


def repeated_passages(
    texts: DataFrame, length: int = PASSAGE_BYTES, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Starts of repeated passages as ``(id, start, n)``: ``n`` passages from byte ``start`` on.

    ``texts`` has a ``text`` and an ``id`` that only equal texts share.
    """
    filed = _filed(texts, length)
    several = filed.groupBy("key").agg(
        F.count(F.lit(1)).alias("times"), F.max("repetitive").alias("odd")).where("times > 1 OR odd").select("key")
    shared = written(filed.join(several, "key"), "shared_pieces")
    pieces = shared.groupBy("key", "piece").agg(
        F.count(F.lit(1)).alias("times"), F.max("repetitive").alias("odd"), F.min(F.struct("id", "start", "n")).alias("p"))
    pieces = written(pieces.select("key", "piece", (F.col("times") == 1).alias("single"), "odd", "p.*"), "distinct_pieces")
    whole = shared.join(pieces.where("NOT single").select("key", "piece"), ["key", "piece"], "left_semi").select("id", "start", "n")
    open_keys = pieces.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.max("single").alias("open"), F.max("odd").alias("odd")
    ).where("open AND (members > 1 OR odd)").select("key", (F.col("members") > max_pieces).alias("hot"))
    wanted = pieces.join(open_keys, "key").select("id", "start", "n", "key", "single", "hot")
    gathered = written(_texts_of(wanted, texts, length), "piece_texts")
    return (
        whole.unionByName(_repeats_by_transform(gathered.where("NOT hot"), length))
        .unionByName(_repeats_one_by_one(gathered.where("hot"), length))
        .distinct()
    )


def _text_id(text: Column) -> Column:
    return F.xxhash64(text)


def without_repeats(
    docs: DataFrame, text: str = "text", length: int = PASSAGE_BYTES, max_pieces: int = MAX_PIECES
) -> DataFrame:
    """Input rows as ``row``, with ``n_bytes``, the bytes ``kept`` and the ``spans`` removed.

    A span has a ``start`` and a ``length`` in bytes; spans neither touch nor overlap.
    """
    content = F.coalesce(docs[text], F.lit(""))
    texts = docs.select(_text_id(content).alias("id"), content.alias("text"))
    starts = repeated_passages(texts, length, max_pieces).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "n"))).alias("repeats"))
    rows = docs.select(whole_row(docs), _text_id(content).alias("id")).join(starts, "id", "left")
    added = StructType.fromDDL("kept binary, spans array<struct<start: bigint, length: bigint>>")
    schema = StructType(docs.select(whole_row(docs)).schema.fields + added.fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            row, repeats = batch.column("row"), batch.column("repeats")
            values = repeats.flatten()
            start, n = (values.field(k).to_numpy() for k in ("start", "n"))
            bounds = np.concatenate(([0], np.cumsum(repeats.value_lengths().fill_null(0).to_numpy())))
            kept, spans = [], []
            for value, a, b in zip(row.field(row.type.get_field_index(text)).cast(pa.binary()), bounds[:-1], bounds[1:], strict=True):
                data = value.as_py() or b""
                if a == b:
                    kept.append(data)
                    spans.append([])
                    continue
                first, last = start[a:b], np.maximum.accumulate(start[a:b] + n[a:b] + length - 1)
                new = np.flatnonzero(np.concatenate(([True], first[1:] > last[:-1])))
                first, last = first[new], last[np.append(new[1:], b - a) - 1]
                edges = [0, *np.stack((first, last), 1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": i, "length": j - i} for i, j in zip(first.tolist(), last.tolist(), strict=True)])
            yield pa.record_batch([row, pa.array(kept, pa.binary()), pa.array(spans, span)], ["row", "kept", "spans"])

    size = F.coalesce(F.octet_length(F.col(f"row.{text}")), F.lit(0)).cast("long")
    return rows.select("row", "repeats").mapInArrow(cut, schema).withColumn("n_bytes", size)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur twice, as a digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "row.doc_id", "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.length).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
