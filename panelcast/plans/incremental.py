"""Keep the current housing panel by merging deliveries batch by batch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.merging import merge, merged_ids, snapshot
from panelcast.operators.ranking import with_position
from panelcast.plans.snapshots import HOUSE_COLUMNS, HOUSE_KEY
from panelcast.runtime import run_path, stored
from panelcast.sources.tables import Tables

DEFAULT_BATCHES = 4


def pending_deliveries(obs: DataFrame, deliveries: DataFrame, done: DataFrame) -> DataFrame:
    """Deliveries not merged yet, with their receipt time.  Ids that observations
    carry but the delivery log lacks are included with a NULL time, so they sort
    (and are merged) first and lose to every received version."""
    known = deliveries.select("DELIVERY_ID", "RECEIVED_AT")
    orphans = (
        obs.select("DELIVERY_ID").distinct()
        .join(known.select("DELIVERY_ID"), "DELIVERY_ID", "left_anti")
        .withColumn("RECEIVED_AT", F.lit(None).cast("timestamp"))
    )
    return known.unionByName(orphans).join(done, "DELIVERY_ID", "left_anti")


def merge_in_arrival_order(
    spark: SparkSession,
    obs: DataFrame,
    deliveries: DataFrame,
    state_dir: str,
    batch_size: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Merge pending deliveries into the table in ``state_dir`` in order of receipt
    time, then delivery id, ``batch_size`` deliveries at a time (by default a fourth).

    Already merged deliveries are skipped, so a run stopped at any point (or limited
    by ``max_batches``) continues where it stopped when called again.
    """
    done = merged_ids(spark, state_dir).where("kind = 'delivery'").select(F.col("id").alias("DELIVERY_ID"))
    order = [F.col("RECEIVED_AT").asc_nulls_first(), F.col("DELIVERY_ID").asc()]
    pending = stored(with_position(pending_deliveries(obs, deliveries, done), order, "place"), "pending_deliveries")
    n = pending.count()
    size = batch_size or max(1, math.ceil(n / DEFAULT_BATCHES))
    for first in range(0, n, size)[:max_batches]:
        batch = pending.where(F.col("place").between(first + 1, first + size)).drop("place")
        merge(obs.join(batch, "DELIVERY_ID"), batch.select("DELIVERY_ID"), "delivery", state_dir, HOUSE_KEY, HOUSE_COLUMNS)


def incremental_house_upsert(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge all deliveries that the table in ``state_dir`` (by default a new one) lacks,
    in batches, and return the current housing panel."""
    t = Tables(spark, root)
    state_dir = state_dir or run_path(spark, "incremental_house_upsert")
    merge_in_arrival_order(spark, t.house_price_obs, t.deliveries, state_dir)
    return snapshot(spark, state_dir).select(*HOUSE_COLUMNS)
