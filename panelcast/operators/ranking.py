"""Positions in a total order over a whole table.

``row_number()`` over a window without ``PARTITION BY`` moves every row into one
task.  Here the rows are range-sorted across many partitions, the sorted copy is
checkpointed so its partition boundaries are fixed, and a row's position is its
offset within its partition plus the rows in all earlier partitions.  Only one
number per partition (and group) ever meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.runtime import materialize, stored

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row offset in its low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position", within: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (ties broken), so positions are repeatable.
    With ``within``, a column of few distinct values and no NULL, positions start
    anew for each of them.
    """
    group = F.col(within) if within else F.lit(0)
    ordered = materialize(df.withColumn("_group", group).orderBy("_group", *order))
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_offset", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    sizes = tagged.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_offset").alias("_low"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_part", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_low")).alias("_start"))
    # One row per partition and group in it, so a broadcast stays small.
    return (
        tagged.join(F.broadcast(starts), ["_group", "_part"])
        .withColumn(name, (F.col("_start") + F.col("_offset") + 1).cast("long"))
        .drop("_group", "_part", "_offset", "_start")
    )


def with_later_minimum(df: DataFrame, order_col: str, value_col: str, name: str) -> DataFrame:
    """Add ``name``: the minimum of ``value_col`` over rows with a strictly larger
    ``order_col`` (NULL for the last row).  ``order_col`` must be unique.

    Each partition of a range partitioning takes its own running minimum, and the
    minimum of all later partitions (one number per partition) is added.
    """
    parts = materialize(df.repartitionByRange(order_col)).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_min = parts.groupBy("_part").agg(F.min(value_col).alias("_pmin"))
    later = part_min.select(
        "_part",
        F.min("_pmin").over(
            Window.orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_later"),
    )
    return (
        parts.withColumn("_local", F.min(value_col).over(local))
        .join(F.broadcast(later), "_part")
        .withColumn(name, F.least("_local", "_later"))
        .drop("_part", "_local", "_later")
    )


def _ranged(df: DataFrame, columns: list[str]) -> DataFrame:
    """A written copy in which the rows of ``_part`` hold one range of ``columns``.

    Sorted rows take little room in files, and when they are shuffled again: a checkpoint
    would hold them uncompressed.
    """
    ranges = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(ranges.withColumn("_part", F.spark_partition_id()), "ranges")


def with_neighbours(df: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``previous`` and ``following``: ``value`` of the rows next to each one among
    those with equal ``keys`` (NULL equals NULL), in ``order``; NULL at both ends.

    ``value`` must never be NULL.  A key with very many rows spans several partitions;
    what one of them needs from its neighbours is one row each.
    """
    parts = _ranged(df, [*keys, *order])
    whole, key = F.struct(*keys, *order, F.col(value).alias("_value")), F.struct(*keys)
    ends = parts.groupBy("_part").agg(F.min(whole).alias("_first"), F.max(whole).alias("_last"))
    by_part = Window.orderBy("_part")
    borders = ends.select("_part", F.lag("_last").over(by_part).alias("_before"), F.lead("_first").over(by_part).alias("_after"))
    local = Window.partitionBy("_part", *keys).orderBy(*order)

    def across(border: str) -> Column:
        same = F.struct(*[F.col(f"{border}.{k}").alias(k) for k in keys]).eqNullSafe(key)
        return F.when(same, F.col(f"{border}._value"))

    # One row per partition in it, so a broadcast stays small.
    return (
        parts.withColumns({"previous": F.lag(value).over(local), "following": F.lead(value).over(local)})
        .join(F.broadcast(borders), "_part")
        .withColumns({"previous": F.coalesce("previous", across("_before")), "following": F.coalesce("following", across("_after"))})
        .drop("_part", "_before", "_after")
    )


def with_sum_before(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows with equal ``keys`` and a strictly smaller ``order``.

    ``order`` is a whole number; it and the ``keys`` must never be NULL.
    """
    parts = _ranged(df, [*keys, order])
    local = Window.partitionBy("_part", *keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("_part", *keys).agg(F.sum(value).alias("_own"))
    # Only the first keys of a partition can go on from an earlier one: one row per partition.
    carried = sums.select("_part", *keys, F.sum("_own").over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    return (
        parts.withColumn(name, F.coalesce(F.sum(value).over(local), F.lit(0)))
        .join(F.broadcast(carried), ["_part", *keys], "left")
        .withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0)))
        .drop("_part", "_carried")
    )
