"""The corpus pipeline: from raw documents to the shards of a training mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.contamination import drop_contaminated
from rentscope.llm.minhash import drop_near_duplicates
from rentscope.llm.mixing import apply_mix
from rentscope.llm.sharding import assign_shards
from rentscope.llm.tables import read_table
from rentscope.llm.toxicity import drop_toxic
from rentscope.session import save_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return apply_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return assign_shards(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("source mix", mix_to_weights),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
