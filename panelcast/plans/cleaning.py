"""Which raw observations feed the pooled models, and why the others do not.

Valid annual housing rows: FREQUENCY exactly ``A`` (case and spaces count), a
TIME whose text after trimming spaces is an integer year 1950-2100, LOCATION and
SUBJECT present and a Value that is not NaN (a missing Value is imputed later).
Every valid row counts, repeats and revisions included.

Valid wage rows: TIME 1950-2100, Value not NaN, and a LOCATION (exact text) that
the housing location dictionary knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.periods import in_year_range, trimmed_year

VALUE = "Value"


def _not_nan(c: str) -> Column:
    return ~F.isnan(F.col(c)) | F.col(c).isNull()


def annual_housing_rows(obs: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Valid annual housing rows: ``LOCATION, SUBJECT, TIME`` (int year), ``Value`` and the columns ``also``."""
    year = trimmed_year("TIME")
    return (
        obs.where(F.col("FREQUENCY") == "A")
        .select("LOCATION", "SUBJECT", year.alias("TIME"), VALUE, *also)
        .where(
            F.col("TIME").isNotNull()
            & F.col("LOCATION").isNotNull()
            & F.col("SUBJECT").isNotNull()
            & _not_nan(VALUE)
        )
    )


def housing_reject_reason() -> Column:
    """Why an annual-looking housing row does not feed the model (NULL: it does).

    Rows of other frequencies are out of scope rather than rejected; a row whose
    code only becomes ``A`` after trimming and upper-casing is rejected, since the
    feed promises exact codes.  A row without a code cannot be told to be of another
    frequency and is rejected too.
    """
    freq = F.col("FREQUENCY")
    return (
        F.when(freq.isNull(), F.lit("null_frequency"))
        .when(freq != "A", F.lit("frequency_not_exact"))
        .when(trimmed_year("TIME").isNull(), F.lit("bad_year"))
        .when(F.col("LOCATION").isNull(), F.lit("null_location"))
        .when(F.col("SUBJECT").isNull(), F.lit("null_subject"))
        .when(F.isnan(F.col(VALUE)), F.lit("nan_value"))
    )


def housing_rejects(obs: DataFrame) -> DataFrame:
    """Annual-looking housing rows that are not valid, with the first rule broken."""
    annual_like = F.col("FREQUENCY").isNull() | (F.upper(F.trim(F.col("FREQUENCY"))) == "A")
    return (
        obs.where(annual_like)
        .withColumn("reason", housing_reject_reason())
        .where(F.col("reason").isNotNull())
    )


def wage_candidates(wages: DataFrame) -> DataFrame:
    """Wage rows before the location check: TIME 1950-2100 and Value not NaN."""
    return wages.where(in_year_range(F.col("TIME")) & _not_nan(VALUE))


def wage_reject_reason(known_location: Column) -> Column:
    """Why a wage row does not feed the model (NULL: it does)."""
    return (
        F.when(~in_year_range(F.col("TIME")) | F.col("TIME").isNull(), F.lit("bad_year"))
        .when(F.isnan(F.col(VALUE)), F.lit("nan_value"))
        .when(~known_location, F.lit("unknown_location"))
    )
