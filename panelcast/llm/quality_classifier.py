"""Quality classifier: a linear support vector machine on Naive Bayes features.

A text is the set of its four-byte strings.  Each string counts with its log-count
ratio: how much more often it occurs in good documents than in bad ones.  A linear
model with hinge loss is then fitted to these scaled indicators by dual coordinate
descent, and a logistic curve, fitted on rows the model has not seen, turns its
margin into a probability.

The classifier is fitted in one task on at most ``SAMPLE_ROWS`` labelled rows, taken
by hash of their key.  Every text is scored as a whole.  NULL and empty texts have no
strings and get the probability at margin zero.  Rows without a label teach nothing;
without any label every score is 0.5, with a single label the smoothed share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.calibration import fit_logistic, logistic
from panelcast.llm.words import byte_grams, text_chunks

SAMPLE_ROWS = 20_000
BUCKET_BITS = 18
GRAM_BYTES = 4
ROUNDS = 8
COST = 1.0


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct hashed strings of each text."""
    for _, data, offsets in text_chunks(texts):
        grams = byte_grams(data, GRAM_BYTES) * np.uint64(0x9E3779B97F4A7C15)
        buckets = (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.unique(buckets[a : max(a, b - GRAM_BYTES + 1)])


@dataclass(frozen=True)
class QualityModel:
    """Scaled weights per bucket and the logistic curve over the margin."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    shift: float

    def score(self, text: Column) -> Column:
        """Probability that a text is a good document."""
        weights, squares, slope, shift = self.weights, self.ratios**2, self.slope, self.shift

        def scores(texts: pa.Array) -> pa.Array:
            margins = np.array([weights[f].sum() / np.sqrt(squares[f].sum() + 1e-9) for f in _features(texts)])
            return pa.array(logistic(margins, slope, shift))

        scores.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(scores, "double")(text)


def _descend(rows: list[np.ndarray], sign: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent, times the ratios."""
    values = [ratios[f] / np.sqrt((ratios[f] ** 2).sum() + 1e-9) for f in rows]
    weights, dual = np.zeros(len(ratios)), np.zeros(len(rows))
    # The rarer class weighs as much as the other one.
    share = max((sign > 0).mean(), 1e-6)
    cost = COST * np.where(sign > 0, 0.5 / share, 0.5 / max(1 - share, 1e-6))
    order = np.random.default_rng(0)
    for _ in range(ROUNDS):
        for k in order.permutation(len(rows)):
            at, x = rows[k], values[k]
            new = min(max(dual[k] + 1 - sign[k] * (weights[at] @ x), 0.0), cost[k])
            if new != dual[k]:
                weights[at] += (new - dual[k]) * sign[k] * x
                dual[k] = new
    return weights * ratios


def _fit(rows: list[np.ndarray], label: np.ndarray) -> QualityModel:
    buckets = 1 << BUCKET_BITS
    train = np.arange(len(rows)) % 5 > 0

    def ratios() -> np.ndarray:
        count = [np.bincount(np.concatenate([np.zeros(0, np.int32), *(rows[k] for k in np.flatnonzero(train & (label == c)))]),
                             minlength=buckets) + 1.0 for c in (0, 1)]
        return np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())

    r = ratios()
    chosen = [rows[k] for k in np.flatnonzero(train)]
    weights = _descend(chosen, np.where(label[train] > 0, 1.0, -1.0), r)
    unseen = np.flatnonzero(~train)
    margins = np.array([weights[rows[k]].sum() / np.sqrt((r[rows[k]] ** 2).sum() + 1e-9) for k in unseen])
    slope, shift = fit_logistic(margins, label[unseen])
    return QualityModel(weights.astype(np.float32), r.astype(np.float32), slope, shift)


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on rows with ``key``, ``text`` and ``label`` (1 good, 0 bad)."""
    known = labelled.where("label IS NOT NULL")
    share = min(1.0, sample_rows / max(known.select("label").count(), 1))
    place = F.xxhash64("key", F.lit("quality"))
    sample = known.where(F.pmod(place, F.lit(1 << 20)) < int(share * (1 << 20)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for f in _features(batch.column("text"))]
            yield pa.record_batch([batch.column("place"), batch.column("label"), pa.array(found, pa.binary())],
                                  ["place", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, label = [], []
        for batch in batches:
            rows += [np.frombuffer(f.as_py(), np.int32) for f in batch.column("features")]
            label += batch.column("label").to_pylist()
        model = _fit(rows, np.array(label, np.int64))
        yield pa.record_batch([
            pa.array([model.weights.tobytes()]), pa.array([model.ratios.tobytes()]),
            pa.array([model.slope]), pa.array([model.shift])], ["weights", "ratios", "slope", "shift"])

    described = sample.select(place.alias("place"), F.col("label").cast("long"), "text").mapInArrow(
        describe, "place long, label long, features binary")
    found = described.repartition(1).sortWithinPartitions("place").mapInArrow(
        fit, "weights binary, ratios binary, slope double, shift double").collect()
    if not found:
        zero = np.zeros(1 << BUCKET_BITS, np.float32)
        return QualityModel(zero, zero, 0.0, 0.0)
    row = found[0]
    return QualityModel(np.frombuffer(bytes(row.weights), np.float32), np.frombuffer(bytes(row.ratios), np.float32), row.slope, row.shift)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the labelled ones is held out from the fit."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    labelled = docs.where(~held_out).join(labels.where("label IS NOT NULL"), "doc_id")
    model = fit_quality(labelled.withColumnRenamed("doc_id", "key"))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
