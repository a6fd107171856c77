"""Removal of lines that many documents repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table
from rentscope.session import save_table

#: Shorter lines, in code points, always stay.
MIN_CHARS = 20
#: A line found in so many documents is boilerplate.
MIN_DOCUMENTS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines long enough to compare, without white space at their ends and with A-Z lower-cased."""
    for batch in batches:
        lines = pc.split_pattern(batch.column("text"), "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
        starts, row = lines.offsets.to_numpy(), pc.list_parent_indices(lines).to_numpy()
        pos = np.arange(len(row)) - starts[row]
        long = pc.greater_equal(pc.utf8_length(keys), MIN_CHARS)
        columns = [batch.column("id").take(row), batch.column("text_hash").take(row), pa.array(pos, pa.int32()), keys]
        yield pa.RecordBatch.from_arrays([c.filter(long) for c in columns], names=["id", "text_hash", "pos", "key"])


def _without(lines: Column, dropped: Column) -> Column:
    """The lines at all positions but the dropped ones, as a text."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keep a line that many documents share in the last of them only.

    A line of at least ``MIN_CHARS`` code points that occurs in
    ``min_documents`` documents or more goes from all of them but the one
    with the greatest id, which keeps every occurrence. Returns the id, the
    remaining text, n_lines (before dropping) and n_dropped.

    A null or empty text is one empty line. Rows that share an id count as one
    document, and so do all rows without an id, which come before any id.
    Other columns are not returned.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    keys = texts.mapInArrow(_line_keys, f"id {docs.schema[id_col].dataType.simpleString()}, text_hash long, pos int, key string")
    # Two hashes of different seeds, so that lines are told apart in any corpus.
    hashed = save_table(keys.select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    repeated = hashed.groupBy("h1", "h2").agg(F.count_distinct(F.struct("id")).alias("documents"), F.max("id").alias("keeper"))
    repeated = repeated.where(F.col("documents") >= min_documents).drop("documents")

    # Sorted joins, whose overfull partitions Spark splits: one line may occur in most documents.
    dropped = hashed.join(repeated.hint("merge"), ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy(F.col("id").alias("in_id"), F.col("text_hash").alias("in_text")).agg(F.collect_set("pos").alias("dropped"))
    same_row = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_text"))
    parts = F.split("text", "\n", -1)
    joined = F.transform(F.array(parts), lambda p: _without(p, F.col("dropped")))[0]
    return texts.join(dropped.hint("merge"), same_row, "left").select(
        F.col("id").alias(id_col), F.when(F.col("dropped").isNull(), F.col("text")).otherwise(joined).alias(text_col),
        F.size(parts).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of what is left without shared lines."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
