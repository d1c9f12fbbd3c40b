"""Structured Streaming upsert of housing observations into the current panel.

Each micro-batch is stamped with its deliveries' receipt times (a stream-static
join) and merged into the last snapshot of the panel (:mod:`panelcast.operators.merging`).
Merging picks a winner per key, so an epoch that a restart replays changes
nothing, and a second stream may go on with the same table.  No watermark is set,
so late deliveries are never dropped; they simply win or lose by the version order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.merging import merge
from panelcast.plans.snapshots import HOUSE_COLUMNS, HOUSE_KEY


def stamp(stream: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add RECEIVED_AT of each row's delivery (NULL when the log lacks it)."""
    return stream.join(deliveries.select("DELIVERY_ID", "RECEIVED_AT"), "DELIVERY_ID", "left")


def start_house_upsert(
    stream: DataFrame, deliveries: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert of ``stream`` (rows of house_price_obs) into ``state_dir``."""

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        epoch = batch.sparkSession.createDataFrame([(epoch_id,)], "id long")
        merge(batch, epoch, "epoch", state_dir, HOUSE_KEY, HOUSE_COLUMNS)

    writer = stamp(stream, deliveries).writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
