"""Seeded orders, exact stratified splits and dense row numbers without a one-task sort.

A global rank is computed in three small steps: rows fall into range buckets
of their sort key, bucket sizes are counted and turned into offsets (a table
of at most a few thousand rows per group), and each row is ranked only
within its bucket. No task ever sorts a whole stratum or table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(key: Column, seed: int | str = 42) -> Column:
    """Integer value of the first 15 hex digits of md5('<seed>:<key>'), a 60-bit non-negative bigint."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _bucket_bits(n: int, rows_per_bucket: int = 200_000) -> int:
    return int(min(20, max(4, math.ceil(math.log2(max(n, 1) / rows_per_bucket + 1)))))


def rank_by_hash(df: DataFrame, hash_col: str, ties: Sequence[str], groups: Sequence[str] = (), bits: int | None = None) -> DataFrame:
    """Adds ``rank`` (1-based) within ``groups`` in the order (hash_col, *ties).

    Buckets are the top bits of the hash, so they are even by construction.
    """
    groups = list(groups)
    if bits is None:
        bits = _bucket_bits(df.count())
    with_b = df.withColumn("_b", F.shiftright(F.col(hash_col), HASH_BITS - bits))
    counts = with_b.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1) if groups else \
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*groups, "_b").orderBy(hash_col, *ties)
    return (
        with_b.join(F.broadcast(offsets), [*groups, "_b"])
        .withColumn("rank", F.col("_off") + F.row_number().over(inner))
        .drop("_b", "_off")
    )


def dense_row_index(df: DataFrame, key: str, buckets: int = 256) -> DataFrame:
    """Adds ``row_index``: 0-based position in ascending ``key`` order, without gaps (keys unique).

    Range buckets come from approximate quantiles of the key (only the
    bucket edges reach the driver), each bucket is numbered locally and
    shifted by the size of the buckets before it.
    """
    from pyspark.ml.feature import Bucketizer

    edges = sorted(set(df.approxQuantile(key, [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))))
    splits = [-math.inf] + [float(e) for e in edges] + [math.inf]
    tmp = df.withColumn("_k", F.col(key).cast("double"))
    b = Bucketizer(splits=splits, inputCol="_k", outputCol="_b").transform(tmp).drop("_k")
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_b").orderBy(key)
    return (
        b.join(F.broadcast(offsets), "_b")
        .withColumn("row_index", (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint"))
        .drop("_b", "_off")
    )


class StratumTooSmall(ValueError):
    """A stratum holds a single id, so it cannot be split between both sides."""


def split_quotas(sizes: DataFrame, stratum: str, fraction: float) -> DataFrame:
    """Test quota per stratum: floors of the proportional shares, then one each by largest remainder.

    ``sizes`` has one row per stratum with its size ``n``. The total is
    ceil(fraction·N); ties in the remainder go to the smaller stratum name.
    """
    exact = F.round(F.col("n") * F.lit(fraction), 9)
    base = sizes.select(stratum, "n", F.floor(exact).alias("fl"), (exact - F.floor(exact)).alias("rem"))
    everything = Window.partitionBy(F.lit(1))
    order = Window.orderBy(F.desc("rem"), F.asc(stratum))
    ranked = base.withColumns({
        "_total": F.sum("n").over(everything), "_floors": F.sum("fl").over(everything), "_r": F.row_number().over(order)})
    extra = F.ceil(F.round(F.col("_total") * F.lit(fraction), 9)) - F.col("_floors")
    return ranked.select(stratum, "n", (F.col("fl") + F.when(F.col("_r") <= extra, 1).otherwise(0)).alias("quota"))


def stratified_split(ids: DataFrame, stratum: str, fraction: float, seed: int | str, key: str = "id",
                     test_label: str = "test", rest_label: str = "train", strict: bool = False) -> DataFrame:
    """Exact stratified split of distinct ids: (key, stratum, split).

    Each stratum sends its quota of ids to ``test_label``: those first in
    the order of the seeded hash of the id (ties by id). With ``strict`` a
    stratum with a single id raises :class:`StratumTooSmall`, as classic
    stratified splitters do; otherwise such a stratum simply takes its
    largest-remainder quota (0 or 1), which keeps every per-stratum count
    within one of its exact share.
    """
    sizes = ids.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"))
    if strict:
        smallest = sizes.agg(F.min("n")).first()[0]
        if smallest is not None and smallest < 2:
            raise StratumTooSmall("a stratum has a single member and cannot be split")
    quotas = split_quotas(sizes, stratum, fraction)
    hashed = ids.withColumn("_h", seeded_hash(F.col(key), seed))
    ranked = rank_by_hash(hashed, "_h", [key], [stratum])
    return ranked.join(F.broadcast(quotas.select(stratum, "quota")), stratum).select(
        key, stratum, F.when(F.col("rank") <= F.col("quota"), F.lit(test_label)).otherwise(F.lit(rest_label)).alias("split"))


def seeded_positions(df: DataFrame, key: str, ties: Sequence[str], seed: int | str = 42) -> DataFrame:
    """Adds ``position``: 0-based place in the order (seeded hash of key, key, *ties)."""
    hashed = df.withColumn("_h", seeded_hash(F.col(key), seed))
    return rank_by_hash(hashed, "_h", [key, *ties]).withColumn("position", (F.col("rank") - 1).cast("bigint")).drop("rank", "_h")
