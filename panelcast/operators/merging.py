"""Merge batches of new versions into the latest snapshot of a keyed table.

Every merge is one aggregate over the last snapshot and the batch: the latest version
per key stays, by the order of :mod:`panelcast.operators.versions`.  The result is
written as a new snapshot, and the ids of what was merged (deliveries, or epochs of a
stream) are appended to ``merged`` last.  That append names the new snapshot and makes
it count; a stop before it leaves a folder that no reader looks at, which the next merge
replaces.  Taking the latest version gives the same table however rows were batched or
repeated.  Earlier snapshots stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.operators.versions import latest_versions

_MERGED = "snapshot long, kind string, id long"


def merged_ids(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(snapshot, kind, id)`` of everything merged so far."""
    try:
        return spark.read.schema(_MERGED).parquet(f"{state_dir}/merged")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _MERGED)


def _last(spark: SparkSession, state_dir: str) -> int:
    last = merged_ids(spark, state_dir).agg(F.max("snapshot")).first()[0]
    return 0 if last is None else last


def snapshot(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The table as of the last merge; None before the first one."""
    last = _last(spark, state_dir)
    return spark.read.parquet(f"{state_dir}/snapshots/{last}") if last else None


def merge(batch: DataFrame, ids: DataFrame, kind: str, state_dir: str, key: list[str], columns: list[str]) -> None:
    """Merge ``batch`` into the table in ``state_dir`` and note the one column of ``ids`` as merged."""
    spark = batch.sparkSession
    last = _last(spark, state_dir)
    rows = batch.select(*columns)
    if last:
        rows = rows.unionByName(spark.read.parquet(f"{state_dir}/snapshots/{last}"))
    latest_versions(rows, key, columns, None).select(*columns).write.mode("overwrite").parquet(f"{state_dir}/snapshots/{last + 1}")
    noted = ids.select(F.lit(last + 1).cast("long").alias("snapshot"), F.lit(kind).alias("kind"), F.col(ids.columns[0]).cast("long").alias("id"))
    noted.coalesce(1).write.mode("append").parquet(f"{state_dir}/merged")
