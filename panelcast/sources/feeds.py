"""Raw feed files landed line by line: split, type and quarantine.

Each pending file is a set of ``(DELIVERY_ID, LINE_NO, LINE)`` rows; line 1 is
the header.  Parsing is pure column arithmetic (regular expressions, ``split``
and ``transform``), so it runs inside generated code on every executor and a
file of any size is parsed by many tasks at once.

Rules: a byte-order mark is stripped from the header and one trailing carriage
return from every line.  A data line is split on commas outside double quotes;
a field wrapped in double quotes loses them and doubled quotes inside become
one; an empty field is NULL.  Text is otherwise kept as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number, optionally signed, with optional fraction and exponent; NaN is allowed.
DECIMAL_NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
INTEGER = r"^[+-]?[0-9]+\z"
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class FeedLayout:
    """Field names of one dataset's files, in file order, with their types."""

    dataset: str
    fields: tuple[tuple[str, str], ...]

    @property
    def width(self) -> int:
        return len(self.fields)


HOUSING_LAYOUT = FeedLayout(
    "housing",
    (("LOCATION", "string"), ("SUBJECT", "string"), ("MEASURE", "string"), ("FREQUENCY", "string"),
     ("TIME", "string"), ("Value", "double"), ("FLAG_CODES", "string")),
)
WAGES_LAYOUT = FeedLayout(
    "wages",
    (("LOCATION", "string"), ("MEASURE", "string"), ("TIME", "int"), ("Value", "double"),
     ("FLAG_CODES", "string")),
)
LAYOUTS = {layout.dataset: layout for layout in (HOUSING_LAYOUT, WAGES_LAYOUT)}


def clean_line() -> Column:
    """LINE without one trailing carriage return (and without a header's byte-order mark)."""
    no_cr = F.regexp_replace(F.col("LINE"), r"\r\z", "")
    return F.when(F.col("LINE_NO") == 1, F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: unquoted, doubled quotes undone, empty as NULL."""
    # Between quote marks every second part is outside quotes, the first one included.
    # A line has no newline of its own, so one can stand for a separating comma.
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(","), F.lit("\n"))).otherwise(part))
    return F.transform(F.split(F.array_join(parts, '"'), "\n", -1), _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(F.substring(f, 2, 1 << 30), r'"\z', "")
    inner = F.regexp_replace(inner, '""', '"')
    value = F.when(quoted, inner).otherwise(f)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _number_ok(c: Column) -> Column:
    return c.isNull() | c.rlike(DECIMAL_NUMBER)


def _integer_ok(c: Column) -> Column:
    return c.isNotNull() & c.rlike(INTEGER) & c.try_cast("int").isNotNull()


def parse_lines(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    """Parse the data lines of files of one dataset.

    Returns every data line (header excluded) with ``fields`` (an array of
    text) and ``reason``: NULL when the line parses, else the first of
    ``blank``, ``comment``, ``field_count``, ``bad_number``.
    """
    data = lines.where(F.col("LINE_NO") > 1).withColumn("_line", clean_line())
    data = data.withColumn("fields", split_fields(F.col("_line")))
    checks = []
    for i, (_, dtype) in enumerate(layout.fields):
        field = F.get("fields", F.lit(i))  # short lines may be looked at before they are dropped
        if dtype == "double":
            checks.append(_number_ok(field))
        elif dtype == "int":
            checks.append(_integer_ok(field))
    numbers_ok = F.lit(True)
    for check in checks:
        numbers_ok = numbers_ok & check
    reason = (
        F.when(F.col("_line") == "", "blank")
        .when(F.col("_line").startswith("#"), "comment")
        .when(F.size("fields") != layout.width, "field_count")
        .when(~numbers_ok, "bad_number")
    )
    return data.withColumn("reason", reason).drop("_line")


def typed_rows(parsed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Rows of parsed lines that passed, typed by the layout's declared schema."""
    cols = []
    for i, (name, dtype) in enumerate(layout.fields):
        field = F.get("fields", F.lit(i))  # short lines may be looked at before they are dropped
        if dtype == "double":
            cols.append(field.try_cast("double").alias(name))
        elif dtype == "int":
            cols.append(field.try_cast("int").alias(name))
        else:
            cols.append(field.alias(name))
    return parsed.where(F.col("reason").isNull()).select(
        *cols, F.col("DELIVERY_ID").cast("long"), F.col("LINE_NO").cast("int")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse: delivery, line number, reason and line length."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "DELIVERY_ID", "LINE_NO", "reason", F.length("LINE").cast("int").alias("line_length")
    )
