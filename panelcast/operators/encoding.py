"""Label dictionaries: number the labels of a column by descending frequency.

A dictionary is a small DataFrame ``(label, n_rows, index)``; index 0 is the most
frequent label and ties go to the smaller label in code-point order.  It stays
a distributed table, written once to the shared checkpoint folder, and is
attached to other tables by a join -- never collected into the driver, so the
number of labels may grow with the data.

The join carries no hint.  Spark knows the size of the written table and sends a
small one to every task; a larger one is shuffled, and adaptive execution splits
the partition of a label that holds much of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ranking import with_position
from panelcast.runtime import stored


@dataclass(frozen=True)
class Dictionary:
    """A fitted label dictionary."""

    table: DataFrame  # columns: label column, n_rows, index column (double)
    label: str
    index: str

    def attach(self, df: DataFrame, on: str | None = None, how: str = "left") -> DataFrame:
        """Add the index column to ``df`` by exact label match on column ``on``.

        Unknown or NULL labels get a NULL index with ``how='left'``; callers that
        must reject them filter or report those rows.
        """
        on = on or self.label
        return df.join(self.table.select(F.col(self.label).alias(on), self.index), on, how)


def count_labels(df: DataFrame, label: str, count_name: str = "n_rows") -> DataFrame:
    """Rows per non-NULL label; partial counts are combined before the shuffle."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def fit_dictionary(counts: DataFrame, label: str, index: str, count_name: str = "n_rows") -> Dictionary:
    """Number the labels of ``counts`` (one row per label) from 0 by descending count."""
    ranked = with_position(counts, [F.col(count_name).desc(), F.col(label).asc()], "_pos")
    table = ranked.select(label, count_name, (F.col("_pos") - 1).cast("double").alias(index))
    return Dictionary(stored(table, "dictionary"), label, index)


def fit_dictionaries(stats: DataFrame, specs: list[tuple[int, str, str]], count_name: str = "n_rows") -> list[Dictionary]:
    """Fit several dictionaries from one table of label counts.

    ``stats`` has a ``_set`` column naming which label set a row counts (as from
    grouping sets), the label columns and ``count_name``; each spec is
    ``(set id, label column, index column)``.  All sets are ranked in one pass.
    """
    labels = stats.where(F.col("_set").isin([s for s, _, _ in specs])).select(
        "_set", F.coalesce(*[F.col(c) for _, c, _ in specs]).alias("_label"), count_name)
    ranked = stored(with_position(labels, [F.col(count_name).desc(), F.col("_label").asc()], "_pos", within="_set"), "dictionaries")
    return [
        Dictionary(
            ranked.where(F.col("_set") == set_id).select(
                F.col("_label").alias(label), count_name, (F.col("_pos") - 1).cast("double").alias(index)),
            label, index)
        for set_id, label, index in specs
    ]
