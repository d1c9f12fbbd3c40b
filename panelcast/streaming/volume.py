"""Streaming count of received rows per dataset and UTC day of arrival.

Observation streams are stamped with their delivery's receipt time and counted
per (dataset, day, delivery).  The running counts live in the query's
checkpointed state, one row per delivery, so a restart resumes without loss or
double counting; no watermark is used, so a late delivery is counted on its own
arrival day however late it comes.

The query runs in update mode: each trigger writes only the counts that changed,
into a folder named by its epoch (rewritten whole if the epoch is replayed after
a restart).  Readers take the latest count of every delivery and sum per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.periods import utc_date
from panelcast.streaming.upsert import stamp


def delivery_counts(housing: DataFrame, wages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Streaming rows per (DATASET, day, DELIVERY_ID) over both observation streams."""
    rows = housing.select("DELIVERY_ID", F.lit("housing").alias("DATASET")).unionByName(
        wages.select("DELIVERY_ID", F.lit("wages").alias("DATASET"))
    )
    stamped = stamp(rows, deliveries).where(F.col("RECEIVED_AT").isNotNull())
    return stamped.groupBy("DATASET", utc_date("RECEIVED_AT").alias("day"), "DELIVERY_ID").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def start_delivery_volume(
    housing: DataFrame, wages: DataFrame, deliveries: DataFrame, out_path: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch_id}")

    writer = (
        delivery_counts(housing, wages, deliveries)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_volume(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows and distinct deliveries per dataset and arrival day, from the sink."""
    updates = spark.read.parquet(out_path)
    counts = updates.groupBy("DATASET", "day", "DELIVERY_ID").agg(
        F.max_by("n_rows", "epoch").alias("n_rows")
    )
    return counts.groupBy("DATASET", "day").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
