"""Stable shards by jump consistent hashing, in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table

SHARDS = 16
#: More jumps than this don't occur: with a million shards a key makes 14 on average.
MAX_JUMPS = 64
#: Rows numbered in one sorted run.
RUN_ROWS = 50_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, an expression that needs no table of shards.

    A key's path of jumps depends on the key alone: from shard b it goes on to
    floor((b + 1) / u), with u drawn from (0, 1] by hashing the key and the
    number of the jump. It stays at the last stop below ``shards``. Appending a
    shard therefore moves 1 / (shards + 1) of the keys, all into the new one.
    All null keys share a path.
    """
    def jump(state: Column, k: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, k), 33) + 1) / F.lit(float(1 << 31))
        goal = F.floor((state["next"] + 1) / draw)
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("at"), goal.cast("long").alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS) + 1))
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def number_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in order of runs, then of ``key``.

    A shard is cut into hashed runs of about RUN_ROWS rows that are numbered
    side by side; a run starts where the counts of those before it end. Rows
    with equal keys are ordered by a hash of all their columns.
    """
    runs = max(1, -(-rows.count() // RUN_ROWS))
    cut = rows.withColumn("__run", F.pmod(F.xxhash64(F.lit(7), key), F.lit(runs)).cast("int"))
    counts = cut.groupBy(shard, "__run").agg(F.count("*").alias("__rows"))
    starts = F.sum("__rows").over(Window.partitionBy(shard).orderBy("__run")) - F.col("__rows")
    offsets = counts.select(F.col(shard).alias("__shard"), F.col("__run").alias("__r"), starts.alias("__start"))
    place = F.row_number().over(Window.partitionBy(shard, "__run").orderBy(key, F.xxhash64(*rows.columns)))
    return (cut.withColumn("__place", place).join(offsets, (F.col(shard) == F.col("__shard")) & (F.col("__run") == F.col("__r")))
            .select(*rows.columns, (F.col("__start") + F.col("__place") - 1).cast("long").alias(slot)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the shard it would have if one more were appended."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text).cast("long") + 1).alias("size"), F.crc32(text).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(F.col("doc_id"), SHARDS).alias("shard"),
        jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return number_slots(docs, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add the shard of every document, replacing a column of that name; no row moves between tasks."""
    return docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))
