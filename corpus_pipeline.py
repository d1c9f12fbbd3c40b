"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the documents its predecessor kept.  All stages but the last return
the columns of ``documents``; the last returns pieces of token sequences.  ``run``
writes every result to the shared checkpoint folder and reads it back for the next
stage, so a stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import ngram_join, packing, passages, quality_classifier, quality_rules
from panelcast.llm.common import whole_row, written


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a learned rule rejects; NULL and empty texts are judged as having no words.

    The rules are learned on short documents too, so being short is no fault in itself.
    """
    rules = quality_rules.rules_from_labels(docs, _labels(spark, sf_dir), with_base=False)
    return quality_rules.with_statistics(docs).where(rules.keeps()).select("row.*")


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of low than of high quality."""
    labels = _labels(spark, sf_dir).where("quality IS NOT NULL").select("doc_id", F.col("quality").alias("label"))
    labelled = docs.select(F.col("doc_id"), "text").join(labels, "doc_id").withColumnRenamed("doc_id", "key")
    model = quality_classifier.fit_quality(labelled)
    return docs.select(whole_row(docs), model.score(docs["text"]).alias("score")).where("score >= 0.5").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Of rows with the same doc_id one stays; rows without a doc_id all stay.
    """
    groups = ngram_join.similar_documents(docs).where("doc_id = component_id").select("doc_id")
    first = docs.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return first.unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur more than once; a document may be left with an empty text.

    A character of which a passage took only some bytes goes as a whole.
    """
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.size("spans") > 0, rest).otherwise(F.col("row.text")).alias("text")
    cut = passages.without_repeats(docs).select("row", text)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_stage")
    return docs
