"""Mixing sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

import hashlib
import random
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table
from rentscope.session import save_table

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Rows balanced in one task at once.
BLOCK_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Return (source, source_size, target) for rows of (source, size).

    The total of all sizes is shared by weight. Sources whose share passes
    ``max_repeats`` times their size stop there and the rest is shared again.
    Ordered by cap over weight, the stopped sources come first. The level per
    weight that running sums give rises up to the first source that doesn't
    stop and falls after it, so the greatest one is final. The result has one
    row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    totals = totals.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_repeats))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    totals = totals.withColumn("level", level)
    return totals.select("source", "source_size", F.least(F.max("level").over(every) * F.col("weight"), "cap").alias("target"))


def _flight(sizes: list[int], chances: list[float], rng: random.Random, land: bool) -> list[float]:
    """Round all but two of the chances to 0 or 1, keeping their sum and the expected size.

    Three open rows always admit a change of their chances that alters
    neither total; it is followed, in a random direction, until one chance is
    0 or 1, and the next row takes that place. With ``land`` the last two
    rows keep only the expected size, and the last one neither.
    """
    eps, held = 1e-9, []
    out = [p if eps < p < 1 - eps else float(round(p)) for p in chances]
    waiting = iter([i for i, p in enumerate(out) if 0 < p < 1])
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            held.append(i)
        if len(held) == 3:
            a, b, c = (sizes[i] for i in held)
            move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        elif not land or not held:
            break
        elif len(held) == 2:
            a, b = (sizes[i] for i in held)
            move = (b, -a) if a or b else (1.0, -1.0)
        else:
            move = (1.0,)
        up = min((1 - out[i]) / m if m > 0 else out[i] / -m for i, m in zip(held, move) if m)
        down = min(out[i] / m if m > 0 else (1 - out[i]) / -m for i, m in zip(held, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for i, m in zip(held, move):
            out[i] += step * m
            if not eps < out[i] < 1 - eps:
                out[i] = float(round(out[i]))
        held = [i for i in held if 0 < out[i] < 1]
    return out


def balanced_sample(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Draw from rows that hold id, part, size and chance: each row is taken with its
    chance, and in every part the number and total size taken stay next to
    their expectation. Returns the rows with chance 0 or 1; other columns stay.

    Blocks of a part are balanced side by side and leave at most two open
    rows each; these are dealt into new blocks until one is left per part,
    where they are settled. Large rows are settled first, so what is open at
    the end is small.
    """
    most = rows.groupBy("part").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    blocks, closed, left = max(1, -(-most // BLOCK_ROWS)), [], rows
    while True:
        dealt = left.withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int"))
        done = save_table(dealt.groupBy("part", "block").applyInArrow(_balancer(seed, blocks), rows.schema), "mix")
        if blocks == 1:
            return reduce(DataFrame.union, closed, done)
        closed.append(done.where("chance in (0, 1)"))
        left, blocks = done.where("chance not in (0, 1)"), -(-blocks * 2 // BLOCK_ROWS)


def _balancer(seed: int, blocks: int):
    def balance(group: pa.Table) -> pa.Table:
        ids, sizes = group["id"].to_pylist(), group["size"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (-sizes[i], ids[i] is None, ids[i]))
        group = group.take(order)
        key = repr((seed, blocks, group["part"][0].as_py(), group["block"][0].as_py()))
        rng = random.Random(hashlib.blake2b(key.encode(), digest_size=8).digest())
        chances = _flight(group["size"].to_pylist(), group["chance"].to_pylist(), rng, land=blocks == 1)
        at = group.column_names.index("chance")
        return group.set_column(at, "chance", pa.array(chances, pa.float64())).drop_columns("block")

    return balance


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often each document enters a mix that gives every source its share of all words.

    Returns doc_id, source, size, source_size, target and copies. A source
    that must grow takes each document once or more; the fraction beyond the
    whole copies is drawn by balanced_sample, so the words taken come within
    about one small document of the target. Reruns draw the same documents.
    A null source is a source of its own; empty documents are never taken.
    Rows that repeat an id are drawn one by one.
    """
    sized = save_table(docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sized, weights, max_repeats).withColumnRenamed("source", "name")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = (sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("rate", rate)
             .select(F.col("doc_id").alias("id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("part"), "source",
                     "size", "source_size", "target", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance")))
    return balanced_sample(rated, seed).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), F.regexp_count("text", F.lit(WORD)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def apply_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: documents not drawn are left out, others repeated as often as drawn."""
    copies = mix_sources(docs, F.regexp_count("text", F.lit(WORD))).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    repeated = docs.join(copies.hint("merge"), docs["doc_id"].eqNullSafe(copies["id"]))
    return repeated.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), copies["copies"])).alias("__copy")).drop("__copy")
