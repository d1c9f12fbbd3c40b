"""How the housing model would have done on each year's deliveries.

For every year of receipt the model is fitted on all rows received before, with its own
fill value and indexes.  The rows are read once: sums per year of receipt, location and
subject are all that any of these fits needs, because a location's or subject's index is
the same for all rows of such a cell.  The number of fits is that of the calendar years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.periods import utc_date
from panelcast.operators.ranking import with_position
from panelcast.plans.cleaning import annual_housing_rows
from panelcast.runtime import stored
from panelcast.sources.tables import Tables

# Years are counted from here, so that sums of squares keep their digits.
_YEAR_0 = 2000
# Location index, subject index and year.
_FEATURES = ("i", "j", "t")


def _cells(rows: DataFrame) -> DataFrame:
    """Counts and sums per year of receipt, location and subject."""
    t, missing = F.col("TIME") - _YEAR_0, F.col("Value").isNull()
    return rows.groupBy("receipt_year", "LOCATION", "SUBJECT").agg(
        F.count(F.lit(1)).alias("n"), F.count("Value").alias("present"), F.sum("Value").alias("value"),
        F.sum(t).alias("t"), F.sum(t * t).alias("tt"), F.sum(t * F.col("Value")).alias("t_value"),
        F.sum(F.when(missing, t)).alias("t_missing"))


def _indexes(earlier: DataFrame, label: str, name: str) -> DataFrame:
    """Index of each label by falling row count, for every receipt year's earlier rows."""
    counts = earlier.groupBy("receipt_year", label).agg(F.sum("n").alias("n"))
    ranked = with_position(counts, [F.desc("n"), F.asc(label)], name, within="receipt_year")
    return stored(ranked.select("receipt_year", label, (F.col(name) - 1).cast("double").alias(name)), "earlier_indexes")


def _solve(r) -> tuple[float, ...]:
    """Intercept and slopes from a row of sums."""
    mean = np.array([r[f] for f in _FEATURES]) / r.n
    square = np.array([[r["_".join(sorted((f, g)))] for g in _FEATURES] for f in _FEATURES]) / r.n - np.outer(mean, mean)
    with_y = np.array([r[f"y_{f}"] for f in _FEATURES]) / r.n - mean * r.y / r.n
    scale = np.sqrt(np.maximum(np.diag(square), 0))
    scale[scale == 0] = 1.0
    slope = np.linalg.lstsq(square / np.outer(scale, scale), with_y / scale, rcond=None)[0] / scale
    return tuple(float(v) for v in (r.y / r.n - slope @ mean, *slope))


def drift(rows: DataFrame) -> DataFrame:
    """Errors per ``receipt_year`` of the model fitted on all rows received in earlier years.

    ``rows`` are valid annual rows with their ``receipt_year``.
    """
    spark = rows.sparkSession
    cells = stored(_cells(rows), "receipt_cells")
    years = sorted(r[0] for r in cells.select("receipt_year").distinct().collect())
    later = F.filter(F.array(*[F.lit(y) for y in years]).cast("array<int>"), lambda y: y > F.col("received"))
    sums = [F.sum(c).alias(c) for c in ("n", "present", "value", "t", "tt", "t_value", "t_missing")]
    earlier = stored(cells.withColumnRenamed("receipt_year", "received").withColumn("receipt_year", F.explode(later)).groupBy(
        "receipt_year", "LOCATION", "SUBJECT").agg(*sums), "earlier_cells")
    locations, subjects = _indexes(earlier, "LOCATION", "i"), _indexes(earlier, "SUBJECT", "j")

    fill = earlier.groupBy("receipt_year").agg((F.sum("value") / F.sum("present")).alias("fill"))
    known = earlier.join(fill, "receipt_year").join(locations, ["receipt_year", "LOCATION"]).join(subjects, ["receipt_year", "SUBJECT"])
    n, i, j = F.col("n"), F.col("i"), F.col("j")
    y = F.coalesce("value", F.lit(0.0)) + F.coalesce(F.col("fill") * (n - F.col("present")), F.lit(0.0))
    ty = F.coalesce("t_value", F.lit(0.0)) + F.coalesce(F.col("fill") * F.col("t_missing"), F.lit(0.0))
    moments = {
        "n": n, "i": n * i, "j": n * j, "t": F.col("t"), "i_i": n * i * i, "i_j": n * i * j, "i_t": F.col("t") * i,
        "j_j": n * j * j, "j_t": F.col("t") * j, "t_t": F.col("tt"), "y": y, "y_i": y * i, "y_j": y * j, "y_t": ty}
    fits = known.groupBy("receipt_year").agg(*[F.sum(c).alias(name) for name, c in moments.items()]).collect()
    models = spark.createDataFrame(
        [(r.receipt_year, r.n, *_solve(r)) for r in fits],
        "receipt_year int, n_train long, c0 double, c_i double, c_j double, c_t double")

    scored = (
        rows.where("Value IS NOT NULL").join(F.broadcast(models), "receipt_year")
        .join(locations, ["receipt_year", "LOCATION"], "left").join(subjects, ["receipt_year", "SUBJECT"], "left")
        .select("receipt_year", "Value", (
            F.col("Value") - F.col("c0") - F.col("c_i") * i - F.col("c_j") * j
            - F.col("c_t") * (F.col("TIME") - _YEAR_0)).alias("error"), (i.isNull() | j.isNull()).alias("unknown"))
    )
    scored = stored(scored, "scored_receipts")
    usable = scored.where(~F.col("unknown"))
    errors = scored.groupBy("receipt_year").agg(
        F.count(F.when(~F.col("unknown"), 1)).alias("n_scored"), F.count(F.when(F.col("unknown"), 1)).alias("n_unknown"),
        F.avg(F.when(~F.col("unknown"), F.col("error") * F.col("error"))).alias("mse"),
        F.var_pop(F.when(~F.col("unknown"), F.col("Value"))).alias("variance"))
    # The exact median needs one or two places of the sorted sizes, not a group in one task.
    placed = with_position(usable.select("receipt_year", F.abs("error").alias("size")), [F.asc("size")], "place", within="receipt_year")
    middle = placed.join(F.broadcast(errors.select("receipt_year", "n_scored")), "receipt_year").where(
        F.col("place").between(F.floor((F.col("n_scored") + 1) / 2), F.floor(F.col("n_scored") / 2) + 1))
    medians = middle.groupBy("receipt_year").agg(F.avg("size").alias("median_abs_error"))
    zero = F.lit(0).cast("long")
    return models.join(errors, "receipt_year", "left").join(medians, "receipt_year", "left").select(
        "receipt_year", "n_train", F.coalesce("n_scored", zero).alias("n_scored"), F.coalesce("n_unknown", zero).alias("n_unknown"),
        F.sqrt("mse").alias("rmse"), "median_abs_error",
        F.when(F.col("variance") > 0, 1 - F.col("mse") / F.col("variance")).alias("r2"))


def forecast_drift_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Error of the housing model on each year's deliveries, fitted on everything received before."""
    t = Tables(spark, root)
    rows = annual_housing_rows(t.house_price_obs, ("DELIVERY_ID",))
    received = t.deliveries.select("DELIVERY_ID", F.year(utc_date("RECEIVED_AT")).alias("receipt_year"))
    return drift(rows.join(received, "DELIVERY_ID").drop("DELIVERY_ID"))
