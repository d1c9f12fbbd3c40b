"""Column profile of a table as a table, computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.stats import plain_number_text

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, dtype, n, mean, stddev,
    min_value, max_value``.

    Numbers get mean and sample standard deviation (NULL below two values) and
    their extremes as plain decimal text; strings get their least and greatest
    value in code-point order and no mean.  NaN is a value: it makes the mean
    NaN and is the greatest double.  All statistics come from a single
    aggregate, so the table is read once.
    """
    entries = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        numeric = isinstance(field.dataType, NUMERIC)
        if numeric:
            mean = F.avg(c)
            stddev = F.stddev_samp(c)
            lo, hi = plain_number_text(F.min(c)), plain_number_text(F.max(c))
        else:
            mean = stddev = F.lit(None).cast("double")
            lo, hi = F.min(c).cast("string"), F.max(c).cast("string")
        entries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("dtype"),
                F.count(c).alias("n"),
                mean.cast("double").alias("mean"),
                stddev.cast("double").alias("stddev"),
                lo.alias("min_value"),
                hi.alias("max_value"),
            )
        )
    return df.agg(F.array(*entries).alias("_p")).select(F.inline("_p"))
