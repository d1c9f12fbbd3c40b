"""Sharding by extendible hashing: shards that fit a byte limit.

A row's place follows from the leading bits of the hash of its key.  A bucket
above the limit is split on the next bit, others stay whole, so shards have
different depths and are named by their bits (``s`` for the whole table, ``s01``
for all keys whose hash starts with 01).  Sizes are summed once for fine hash
prefixes and rolled up to all shorter ones; every fine prefix then takes its
shortest ancestor that fits.

Rows with equal keys share all bits of that hash.  Where they alone exceed the
limit, the splitting goes on with the bits of a hash of the whole row, for as many
passes as it takes.  What even that cannot part, one row above the limit or exact
repeats of one, stays a shard of its own, marked ``oversized``.  NULL keys hash like
a value of their own; an empty table has no shards.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import whole_row, written

SHARD_BYTES = 16 << 20
# Sums are taken for prefixes this many bits longer than even shards would need.
_FINER_BITS = 6
_HASH_BITS = 62


def _leading(value: Column, dropped: Column) -> Column:
    return F.call_function("shiftright", value, dropped.cast("int"))


def _directory(rows: DataFrame, limit: int) -> tuple[DataFrame, int, bool]:
    """For each ``(shard, fine)`` the bucket it belongs to; the bits of ``fine``; whether none can be split further."""
    total = rows.groupBy("shard").agg(F.sum("bytes").alias("b")).agg(F.max("b")).first()[0] or 0
    bits = min(_HASH_BITS, math.ceil(math.log2(max(1.0, total / limit))) + _FINER_BITS)
    fine = rows.groupBy("shard", _leading(F.col("hash"), F.lit(_HASH_BITS - bits)).alias("fine")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min("content").alias("low"), F.max("content").alias("high"))
    fine = written(fine, "shard_sizes")
    ancestors = fine.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "prefix", _leading(F.col("fine"), F.lit(bits) - F.col("depth")))
    buckets = ancestors.groupBy("shard", "depth", "prefix").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
        ((F.sum("bytes") <= limit) | (F.min("low") == F.max("high"))).alias("final"))
    fits = F.col("final") | (F.col("depth") == bits)
    place = F.struct("depth", "prefix", "shard_bytes", "shard_rows", "final")
    directory = ancestors.select("shard", "fine", "depth", "prefix").join(
        buckets.where(fits), ["shard", "depth", "prefix"]).groupBy("shard", "fine").agg(F.min(place).alias("place"))
    directory = written(directory.select("shard", "fine", "place.*"), "shard_directory")
    return directory, bits, directory.where(~F.col("final")).isEmpty()


def with_shards(df: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Input rows as ``row`` with ``bytes``, ``shard``, ``shard_bytes``, ``shard_rows`` and ``oversized``."""
    positive = F.lit((1 << _HASH_BITS) - 1)
    rows = df.select(
        whole_row(df), F.coalesce(size, F.lit(0)).cast("long").alias("bytes"), F.lit("s").alias("shard"),
        F.xxhash64(df[key]).bitwiseAND(positive).alias("hash"),
        # Hashes skip NULLs, so these count as values of their own.
        F.xxhash64(*[v for c in df.columns for v in (df[f"`{c}`"], df[f"`{c}`"].isNull())]).bitwiseAND(positive).alias("content"))
    placed: list[DataFrame] = []
    done = False
    while not done:
        directory, bits, done = _directory(rows.select("shard", "hash", "content", "bytes"), limit)
        name = F.concat("shard", F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
                        .otherwise(F.lit("")))
        found = rows.withColumn("fine", _leading(F.col("hash"), F.lit(_HASH_BITS - bits))).join(
            directory, ["shard", "fine"]).withColumn("shard", name)
        placed.append((found if done else found.where("final")).select(
            "row", "bytes", "shard", "shard_bytes", "shard_rows", (F.col("shard_bytes") > limit).alias("oversized")))
        # Each pass hashes anew, as the last one used up the leading bits.
        again = F.xxhash64(F.lit(len(placed)), "content").bitwiseAND(positive)
        rows = found.where(~F.col("final")).select("row", "bytes", "shard", again.alias("hash"), "content")
        if not done:
            rows = written(rows, "oversized_shards")
    return reduce(DataFrame.unionByName, placed)


def write_shards(df: DataFrame, key: str, size: Column, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``df`` as Parquet below ``path``, one folder per shard."""
    with_shards(df, key, size, limit).select("shard", "row.*").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and the shard's size."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return with_shards(docs, "doc_id", F.col("n_bytes")).select(
        "row.doc_id", "bytes", "shard", "shard_bytes", "shard_rows", "oversized")
