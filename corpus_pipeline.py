"""From raw documents to a training mix: filter, de-duplicate, decontaminate, clean and mix.

Each stage takes what the one before kept.  ``run`` writes every stage's result
as Parquet under ``spark.checkpoint.dir`` and reads it again, so a lost executor
costs one stage at most.  The first stage gives each row a key, by which the
others tell rows apart whose ids are missing or repeated; the last drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm import decontamination, mixing, privacy, quality, simhash
from fundcast.runtime import ROW_KEY, run_dir, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules for prose."""
    return quality.drop_rejected(docs, ("prose", 2)).withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` items; those that are mostly such passages go."""
    return decontamination.remove_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with identifiers and the words that disclose them masked."""
    return privacy.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix, with the words taken of each."""
    return mixing.mixed_documents(docs).drop(ROW_KEY)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, out = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{out}/{i}")
    return docs
