"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rentscope.session import save_table


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component): the smallest node that each linked node reaches.

    Each pass hangs every node's larger neighbours on its smallest one, then
    does the same for its smaller neighbours, so chains shrink to stars in a
    logarithmic number of passes. A pass is two grouped minima and two joins,
    sorted ones, as the driver would hold a broadcast table of links; nothing
    needs a whole component in one place. Null ends are ignored, and
    nodes without links are not returned.
    """
    a, b = F.col(left), F.col(right)
    pairs = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs, seen = _saved(pairs.distinct())
    while seen[0]:
        pairs, now = _saved(_shrink(pairs))
        if now == seen:
            break
        seen = now
    nodes = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(pairs.select("v", "v").distinct())


def _shrink(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    pairs = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return (pairs.join(least.hint("merge"), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m")).distinct())


def _saved(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The saved pairs with their count and a digest, both taken while writing."""
    seen = Observation()
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    saved = save_table(pairs.observe(seen, F.count("*").alias("n"), digest.alias("digest")), "links")
    return saved, (seen.get["n"], seen.get["digest"])
