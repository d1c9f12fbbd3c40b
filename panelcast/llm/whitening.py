"""Whitening of embeddings by the covariance of their distinct vectors.

Entries become whole numbers first (``floor(scale * entry) + shift``), so equal vectors
are exactly equal.  Each distinct vector is kept once with the number of its copies; sums
and covariances weigh it by that number (or by one, if copies should not count).  Every
task centres its vectors and multiplies them as one weighted matrix product, and the
small products are added up.  Each distinct vector is whitened once, and a join gives the
result to all its copies.  A vector that more than 1 / ``HOT_SHARE`` of all rows have is
joined in ``SALTS`` parts, so its rows spread over as many tasks.

Rows are left out whose vector is NULL or empty, holds NULL, NaN or an infinite entry, or
has another length than most.  Entries beyond 2**52 / scale count as that bound.
Directions without variance are no components: a table with one distinct vector has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import whole_row, written

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
HOT_SHARE, SALTS = 1000, 64
_WHOLE = float(1 << 52)
_LEAST_SHARE = 1e-12
_RESULT = {"n": "long", "deviation": "long", "whitened": "array<double>", "explained": "array<double>", "identity_error": "double"}


def whole_numbers(vector: Column, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """Entries as whole numbers; NULL if the vector is missing, empty or has an entry that is no number."""
    numbers = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(numbers & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * scale, F.lit(_WHOLE)), F.lit(-_WHOLE))) + shift))


def _matrix(column: pa.Array) -> np.ndarray:
    """List column without NULLs as a matrix with one row per value."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of the matrices that ``part`` makes of vectors and weights.

    Each task adds up its own and sends the rows of one matrix on.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("vector")), batch.column("weight").to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int64()), pa.array(list(total))], ["i", "line"])

    def add(lines: pa.Table) -> pa.Table:
        return pa.table({"i": lines["i"][:1], "line": pa.array([_matrix(lines["line"].combine_chunks()).sum(axis=0)])})

    schema = f"i long, line array<{kind}>"
    lines = rows.select("vector", "weight").mapInArrow(own, schema).groupBy("i").applyInArrow(add, schema).collect()
    return np.array([r.line for r in sorted(lines)])


def _covariance(rows: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of weighted vectors around ``mean``, with divisor ``n``."""

    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ (centred * weight[:, None])

    return _total(rows, product, "double") / n


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of ``(n * x - sums)**2`` over the entries of each vector, exact; NULL beyond 64 bits."""
    middle = sums // n
    left, off = sums - n * middle, x - middle
    # With |off| below 2**26 all sums of products fit 64 bits; larger ones use Python's numbers.
    if len(off) and np.abs(off).max() >= 1 << 26:
        off = off.astype(object)
    squares, mixed, own = (off * off).sum(axis=1).tolist(), (off @ left).tolist(), sum(int(v) ** 2 for v in left)
    found = [n * n * a - 2 * n * b + own for a, b in zip(squares, mixed, strict=True)]
    return [v if v < 1 << 63 else None for v in found]


def whitened(
    df: DataFrame, vector: str = "embedding", components: int = COMPONENTS, count_copies: bool = True,
    scale: int = SCALE, shift: int = SHIFT,
) -> DataFrame:
    """The input row of every usable vector as ``row``, with its whitened coordinates.

    ``whitened`` has up to ``components`` coordinates, by falling variance, and ``explained``
    their shares of the whole variance.  ``n`` vectors were fitted; ``deviation`` is the sum
    of ``(n * x - S)**2`` over all entries, where S are the sums of all fitted vectors.
    ``identity_error`` is the largest entry by which the covariance of all coordinates
    differs from the identity.
    """
    rows = df.select(whole_row(df), whole_numbers(df[vector], scale, shift).alias("vector")).where("vector IS NOT NULL")
    distinct = written(rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.sum("copies").alias("n"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None:
        nothing = {c: F.lit(None).cast(t) for c, t in _RESULT.items()}
        return rows.select("row").withColumns(nothing)
    distinct = distinct.where(F.size("vector") == usual.length).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    n = int(distinct.agg(F.sum("weight")).first()[0])
    sums = _total(distinct, lambda x, weight: weight[None, :] @ x, "long")[0]
    variance, directions = np.linalg.eigh(_covariance(distinct, sums / n, n))
    variance, directions = variance[::-1], directions[:, ::-1]
    whole = variance.sum()
    used = int((variance[:components] > _LEAST_SHARE * whole).sum())
    turn = directions[:, :used] / np.sqrt(variance[:used])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector")) if batch.num_rows else np.zeros((0, len(sums)), np.int64)
            yield pa.record_batch([
                batch.column("vector"), batch.column("copies"), batch.column("weight"), pa.array(_deviations(x, n, sums), pa.int64()),
                pa.array(list((x - sums / n) @ turn), pa.list_(pa.float64()))], ["vector", "copies", "weight", "deviation", "whitened"])

    done = written(distinct.mapInArrow(
        whiten, "vector array<long>, copies long, weight long, deviation long, whitened array<double>"), "whitened_vectors")
    error = 0.0
    if used:
        coordinates = done.select(F.col("whitened").alias("vector"), "weight")
        mean = _total(coordinates, lambda x, weight: weight[None, :] @ x, "double")[0] / n
        error = float(np.abs(_covariance(coordinates, mean, n) - np.eye(used)).max())
    # Fewer than HOT_SHARE vectors can be hot, so a broadcast of them is small.
    hot = F.col("copies") * HOT_SHARE > usual.n
    marks = F.broadcast(done.where(hot).select("vector", F.lit(True).alias("hot")))
    salt = F.when(F.col("hot"), F.pmod(F.xxhash64("row"), F.lit(SALTS))).otherwise(F.lit(0).cast("long"))
    parts = done.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.when(hot, SALTS - 1).otherwise(0).cast("long"))))
    shares = [float(v) for v in variance[:used] / whole] if used else []
    return rows.join(marks, "vector", "left").withColumn("salt", salt).join(parts, ["vector", "salt"]).select(
        "row", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(v) for v in shares]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's coordinates on the leading components, one row per component."""
    known = whitened(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
    return known.select(
        "row.vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at")
    ).select("vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")
