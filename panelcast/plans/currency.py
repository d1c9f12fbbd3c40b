"""Wages in one currency: national figures converted with their year's exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.keys import canonical_code
from panelcast.plans.forecast import POOLED_TREND_SQL, fit_housing, fit_wages, housing_grid, wages_grid
from panelcast.sources.tables import Tables


def wages_in_usd(wage_obs: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Every wage row with ``value_usd``, its value in US dollars.

    Dollar rows keep their value and take no part in the join.  Rows in national
    currency are divided by the rate (units per dollar) of their location and year;
    without a usable rate ``value_usd`` is NULL, as it is for any other unit.
    """
    usable = F.when((F.col("Value") > 0) & (F.col("Value") < float("inf")), F.col("Value"))
    # One row per location and year, so that the join repeats no wage row.
    rates = exchange_rates.groupBy(F.col("LOCATION").alias("_code"), F.col("TIME").alias("_year")).agg(F.max(usable).alias("_rate"))
    national = F.col("MEASURE").eqNullSafe("NCU")
    others = wage_obs.where(~national).withColumn("value_usd", F.when(F.col("MEASURE") == "USD", F.col("Value")))
    converted = (
        wage_obs.where(national)
        .join(rates, (canonical_code("LOCATION") == F.col("_code")) & (F.col("TIME") == F.col("_year")), "left")
        .withColumn("value_usd", F.col("Value") / F.col("_rate"))
    )
    return others.unionByName(converted.select(*others.columns))


def wage_measure_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Every wage row in US dollars, none dropped and none repeated."""
    t = Tables(spark, root)
    return wages_in_usd(t.wage_obs, t.exchange_rates)


_CONVERTED_SQL = """
SELECT w.*, CASE WHEN w.MEASURE = 'USD' THEN w.Value
                 WHEN w.MEASURE = 'NCU' AND r.Value > 0 AND isfinite(r.Value) THEN w.Value / r.Value END AS value_usd
FROM main.wage_obs w LEFT JOIN exchange_rates r
  ON w.TIME = r.TIME AND upper(regexp_replace(w.LOCATION, '^\\s+|\\s+$', '', 'g')) = r.LOCATION
"""
WAGE_MEASURE_CONVERSION_SQL = _CONVERTED_SQL


def affordability_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted price index against the predicted dollar wage, per location, subject and future year."""
    t = Tables(spark, root)
    prices = fit_housing(t.house_price_obs)
    wage_obs = wages_in_usd(t.wage_obs, t.exchange_rates).withColumn("Value", F.col("value_usd"))
    wages = wages_grid(fit_wages(wage_obs, t.house_price_obs, locations=prices.dictionaries[0]))
    predicted = housing_grid(prices, wage_obs).select("LOCATION", "SUBJECT", "TIME", F.col("prediction").alias("price_index"))
    return predicted.join(wages.select("LOCATION", "TIME", F.col("prediction").alias("wage_usd")), ["LOCATION", "TIME"]).select(
        "LOCATION", "SUBJECT", "TIME", "price_index", "wage_usd",
        F.when(F.col("wage_usd") != 0, F.col("price_index") / F.col("wage_usd") * 1000).alias("ratio"))


AFFORDABILITY_FORECAST_SQL = (
    f"WITH wage_obs AS (SELECT LOCATION, TIME, value_usd AS Value FROM ({_CONVERTED_SQL})),"
    + POOLED_TREND_SQL.lstrip().removeprefix("WITH")
    + """
SELECT h.LOCATION, h.SUBJECT, h.TIME, h.prediction AS price_index, w.prediction AS wage_usd,
       CASE WHEN w.prediction <> 0 THEN h.prediction / w.prediction * 1000 END AS ratio
FROM housing_grid h JOIN wage_grid w ON h.LOCATION = w.LOCATION AND h.TIME = w.TIME
"""
)
