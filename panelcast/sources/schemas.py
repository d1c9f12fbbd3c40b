"""Declared schemas of every input and output table.

Inputs are always read with these schemas; types are never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOUSE_PRICE_OBS = struct(
    ("LOCATION", S), ("SUBJECT", S), ("MEASURE", S), ("FREQUENCY", S), ("TIME", S),
    ("Value", D), ("FLAG_CODES", S), ("DELIVERY_ID", L),
)
WAGE_OBS = struct(
    ("LOCATION", S), ("MEASURE", S), ("TIME", I), ("Value", D), ("FLAG_CODES", S),
    ("DELIVERY_ID", L),
)
DELIVERIES = struct(
    ("DELIVERY_ID", L), ("DATASET", S), ("FILE_NAME", S), ("RECEIVED_AT", TS),
    ("DECLARED_ROWS", L),
)
FEED_LINES = struct(("DELIVERY_ID", L), ("LINE_NO", I), ("LINE", S))
LOCATION_CODES = struct(("LOCATION", S), ("NAME", S), ("LEVEL", S), ("PARENT", S))
SUBJECT_CODES = struct(("SUBJECT", S), ("DESCRIPTION", S), ("MEASURE", S))
EXCHANGE_RATES = struct(("LOCATION", S), ("TIME", I), ("Value", D))

TABLES: dict[str, T.StructType] = {
    "house_price_obs": HOUSE_PRICE_OBS,
    "wage_obs": WAGE_OBS,
    "deliveries": DELIVERIES,
    "feed_lines": FEED_LINES,
    "location_codes": LOCATION_CODES,
    "subject_codes": SUBJECT_CODES,
    "exchange_rates": EXCHANGE_RATES,
}

# Output panels.  The value column keeps the unit in its name, as the published
# files do; inside Spark the same column is carried under a plain name.
HOUSING_VALUE_HEADER = "Value (Housing - IDX2015)"
WAGES_VALUE_HEADER = "Value (Average - USD)"
HOUSING_VALUE = "value_housing_idx2015"
WAGES_VALUE = "value_average_usd"

HOUSING_PANEL = struct(("LOCATION", S), ("SUBJECT", S), ("TIME", I), (HOUSING_VALUE_HEADER, D))
WAGES_PANEL = struct(("LOCATION", S), ("TIME", I), (WAGES_VALUE_HEADER, D))
