"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelcast.runtime import run_path

SLICE_BYTES = 1 << 21
_FILTER_BITS = 23

# Separators of words: the six ASCII white-space characters.
WHITE_SPACE = "[ \\t-\\r]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the files.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor costs only the tasks it was running.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def whole_row(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` as one struct, safe from clashes with working columns."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(name)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Rows of a batch, a few megabytes of ``column`` at a time; a longer value comes alone."""
    values = batch.column(column)
    length = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    size = pc.fill_null(length, 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    begin = 0
    while begin < batch.num_rows:
        end = max(int(np.searchsorted(ends, ends[begin] + SLICE_BYTES, side="right")) - 1, begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end


def map_values(df: DataFrame, column: str, made: str, work: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Replace ``column`` by what ``work`` makes of its values, the columns named in ``made``.

    The other columns come back as the struct ``row``, so their names clash with nothing.
    Tasks hand on a few megabytes at a time, however many rows an Arrow batch has.
    """
    others = F.struct(*[df[f"`{c}`"] for c in df.columns if c != column])
    rows = df.select(others.alias("row"), df[f"`{column}`"].alias("value"))
    schema = StructType([StructField("row", rows.schema["row"].dataType), *StructType.fromDDL(made)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "value"):
                yield pa.record_batch([part.column("row"), *work(part.column("value"))], schema.names)

    return rows.mapInArrow(run, schema)


def membership_bits(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size (one megabyte) that has the leading bits of every hash in ``column``."""
    # Spark's bitmap buckets count from 1.
    bit = F.shiftrightunsigned(column, 64 - _FILTER_BITS) + 1
    parts = df.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    found = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
    for row in parts:
        size = len(row.bits)
        found[(row.part - 1) * size : row.part * size] = np.frombuffer(bytes(row.bits), np.uint8)
    return found


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the table behind ``bits`` may hold; it never misses one."""
    place = hashes.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
