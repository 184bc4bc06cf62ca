"""Stages that turn ``documents`` into packed training windows, one operator each.

Every stage takes ``(spark, docs, data_dir)`` and works on all of ``docs``. All but the
last return its columns. Rows are matched to decisions by id and text, so repeated ids do
not mix, and rows with null ids or texts pass through unless a stage says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow.llm import exact_dedup, packing, pii, similar_documents, toxicity
from mealflow.llm.tables import folded, narrow_side, read, saved, short_batches
from mealflow.llm.wordwise import token_count, tokenizer_file

#: Documents with at least this probability of being toxic are rejected.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples do not mark as toxic."""
    examples = toxicity.fit_examples(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return toxicity.where_not_toxic(docs, examples, TOXIC)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    short_batches(spark)
    groups = saved(exact_dedup.exact_groups(docs).where("group_size > 1"))
    key = F.sha2(folded(F.col("text")), 256)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha")).distinct()
    # A repeated row has the id and text of the one that stays; those rows are folded into one.
    again = groups.where("kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha")).intersect(dropped)
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (key == F.col("dropped_sha"))
    once = docs.join(narrow_side(saved(again)), same, "left_semi").withColumn("sha", key).dropDuplicates(["doc_id", "sha"]).drop("sha")
    return docs.join(narrow_side(saved(dropped)), same, "left_anti").unionByName(once)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares most word shingles, the one with the smallest id."""
    short_batches(spark)
    groups = similar_documents.similar_groups(docs)
    dropped = groups.where("component_id != doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(narrow_side(saved(dropped)), F.col("doc_id") == F.col("dropped_id"), "left_anti")


def with_masked_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    short_batches(spark)
    return pii.redact(docs, pii.fit_privacy_model(docs))


def in_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents by window; lengths are counted in tokens."""
    short_batches(spark)
    length = token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_windows(docs, length=length, cluster=F.xxhash64(folded(F.col("text"))))
