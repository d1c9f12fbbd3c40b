"""CSV sink and reader for published panels.

Options are chosen so that values survive a round trip: padding is kept (Spark
trims it on write by default), quotes inside fields are doubled as in RFC 4180,
NULL is written as an empty field and an empty string as ``""``.  On reading,
the NULL marker is a control character that never occurs in the panels, so the
parser's unquoted-empty value maps to NULL while ``""`` stays an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


READ_NULL_MARKER = "\u0000"


def write_csv(
    df: DataFrame, path: str, order: list[Column] | None = None, columns: list[str] | None = None
) -> None:
    """Write ``df`` as CSV part files under ``path``, replacing earlier output.

    With ``order`` the rows are range-partitioned and sorted, so the part files
    read in name order give the sorted table; ``columns`` then picks what is
    written (the order may use columns that are not).  The commit protocol
    publishes the files only when the job succeeds; a rerun after a stop
    rewrites them whole.
    """
    if order:
        df = df.orderBy(*order)
    if columns:
        df = df.select(*columns)
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema.

    The header must name the schema's columns exactly; types are never inferred.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_named_columns(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Columns of CSV files found by their header names, in any order and among others.

    ``columns`` declares names and types, as in ``LOCATION string, Value double``.  An
    empty field is NULL; other text stays as it is, line breaks inside quotes included.
    A field that is no value of its type, or a file of a folder with another header, is
    an error.  One task reads a file, since a line break alone does not end a record.
    """
    options = {**CSV_OPTIONS, "nullValue": READ_NULL_MARKER, "emptyValue": "", "multiLine": "true"}
    wanted = T.StructType.fromDDL(columns)
    header = spark.read.options(**options).csv(path).columns
    missing = [name for name in wanted.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    kinds = {field.name: field.dataType for field in wanted}
    schema = T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in header])
    rows = spark.read.schema(schema).options(**options, enforceSchema="false", mode="FAILFAST").csv(path)
    return rows.select(*[
        F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`")
        for f in wanted])
