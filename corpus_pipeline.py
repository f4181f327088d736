"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept. ``run`` writes the result of each as
Parquet in the shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresettle.llm import queries
from faresettle.session import scratch_path

STAGES = [
    ("quality_rules", queries.keep_by_rules),
    ("quality_classifier", queries.keep_by_classifier),
    ("near_duplicates", queries.keep_one_of_each_group),
    ("packing", queries.pack_kept),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
