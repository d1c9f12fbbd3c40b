"""Exact copies of rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

ROWS_PER_TASK = 3_000_000


def join_close_copies(df: DataFrame) -> DataFrame:
    """``df`` with ``copies``, and with equal rows joined where they lie close together.

    Nothing is shuffled and tasks hold one Arrow batch, so copies far apart stay.  A row
    with very many copies becomes a small part of the table.
    """
    columns = df.columns

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(columns, use_threads=False).aggregate([([], "count_all")])
            yield from found.select([*columns, "count_all"]).rename_columns([*columns, "copies"]).to_batches()

    return df.mapInArrow(join, StructType([*df.schema, StructField("copies", LongType())]))


def with_copies(df: DataFrame) -> DataFrame:
    """Every distinct row of ``df`` once, with ``copies``, how often it occurs.

    All columns are compared, NULL equal to NULL and NaN equal to NaN.  Most rows of a table
    have no copy, so a task that looked for copies in all it reads would keep it all in
    memory.  Here rows meet their copies in tasks of bounded size.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    return join_close_copies(df).repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.sum("copies").alias("copies"))
