"""A corpus made ready for training, stage by stage.

Toxic documents go, then exact copies, then near copies; personal data is masked, and the
rest is packed into context windows. Each stage works on all documents that the one before
it kept, and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealflow.llm import stages
from mealflow.llm.tables import read
from mealflow.session import run_folder

STAGES = [
    ("toxicity", stages.without_toxic),
    ("exact duplicates", stages.without_exact_copies),
    ("near duplicates", stages.without_near_copies),
    ("personal data", stages.with_masked_data),
    ("packing", stages.in_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed windows."""
    docs = read(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
