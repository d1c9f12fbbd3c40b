"""Versions of an observation across deliveries.

The same observation key arrives again in later deliveries with revised values.
Versions are ordered by the receipt time of their delivery, then delivery id,
then value (NULL lowest, NaN highest), then flags (NULL lowest).  Spark's struct
ordering is exactly this order, so the latest version of every key is a
``max(struct(...))`` aggregate: each partition reduces its rows of a key to one
candidate before the shuffle, so a key holding a large share of the rows costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("RECEIVED_AT", "DELIVERY_ID", "Value", "FLAG_CODES")


def with_receipt_time(obs: DataFrame, deliveries: DataFrame, how: str = "left") -> DataFrame:
    """Stamp each row with ``RECEIVED_AT`` of its delivery (NULL if unknown).

    Spark broadcasts the delivery log while it is below the session's threshold;
    beyond it the join shuffles and adaptive execution splits hot deliveries.
    """
    return obs.join(deliveries.select("DELIVERY_ID", "RECEIVED_AT"), "DELIVERY_ID", how)


def latest_versions(stamped: DataFrame, key: list[str], payload: list[str], count_name: str | None = "n_versions") -> DataFrame:
    """One row per ``key``: the latest version's ``payload`` columns (plus the
    version-order columns), and the number of versions when ``count_name`` is set."""
    order = [c for c in VERSION_ORDER]
    carried = [c for c in payload if c not in order and c not in key]
    best = F.max(F.struct(*[F.col(c) for c in order + carried])).alias("_best")
    aggs = [best]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = stamped.groupBy(*key).agg(*aggs)
    cols = [F.col(c) for c in key] + [F.col(f"_best.{c}").alias(c) for c in order + carried]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def number_value(c: str = "Value") -> Column:
    """The value is a number: neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))
