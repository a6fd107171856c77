"""Near-duplicate vectors by a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators.components import connected_components
from rentscope.llm.tables import read_table
from rentscope.session import save_table

MIN_COSINE = 0.9
#: A vector is described by so many nearest pivots; candidates share at least SHARED of them.
NEAREST, SHARED = 7, 3
#: Vectors compared with each other in one task; larger groups are compared block by block.
BLOCK_VECTORS = 2048
#: Random planes whose sides sketch a vector. Vectors at MIN_COSINE lie on different sides of _MEAN planes;
#: those that differ in four deviations more aren't taken for candidates.
PLANES = 128
#: Greatest probability that a pair at MIN_COSINE shares no band of plane sides, whatever its pivots.
MAX_MISSED = 0.001
_MEAN = PLANES * np.arccos(MIN_COSINE) / np.pi
MOST_SIDES = int(_MEAN + 4 * np.sqrt(_MEAN * (1 - _MEAN / PLANES)))


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def pivot_count(vectors: int) -> int:
    """Pivots for an index of so many vectors: enough that three shared ones are seldom chance."""
    return max(NEAREST + 1, int(np.ceil((2000 * vectors) ** (1 / 3))))


def band_shape(vectors: int) -> tuple[int, int]:
    """Bands, and planes in each: few vectors share a band by chance, and like ones miss all with MAX_MISSED at most."""
    planes = max(4, int(np.ceil(np.log2(vectors))) - 4)
    return int(np.ceil(np.log(MAX_MISSED) / np.log1p(-((1 - _MEAN / PLANES) ** planes)))), planes


def _poster(pivots: np.ndarray, bands: int, depth: int):
    """Posts every vector, with its sketch, under each set of SHARED pivots among its nearest and under its bands."""
    count, width = pivots.shape
    near = min(NEAREST, count)
    choices = np.array(list(combinations(range(near), min(SHARED, near))))
    planes = np.random.default_rng(9).standard_normal((width, PLANES))
    band_planes = np.random.default_rng(10).standard_normal((depth, width, bands))

    def post(vectors: pd.Series) -> pd.DataFrame:
        unit = _unit(vectors, width)
        likeness = unit @ pivots.T
        nearest = np.sort(np.argpartition(-likeness, near - 1, axis=1)[:, :near].astype(np.int64), axis=1)
        lists = nearest[:, choices]
        keys = np.zeros(lists.shape[:2], np.int64)
        for k in range(lists.shape[2]):
            keys = keys * count + lists[:, :, k]
        banded = np.tile(np.arange(bands), (len(unit), 1))
        for side in band_planes:
            banded = banded * 2 + (unit @ side > 0)
        keys = np.concatenate([keys, -1 - banded], axis=1)  # below zero, apart from the pivot lists
        sides = np.packbits(unit @ planes > 0, axis=1).view(np.int64)
        return pd.DataFrame({"lists": list(keys), "side_a": sides[:, 0], "side_b": sides[:, 1]})

    return F.pandas_udf(post, "lists array<long>, side_a long, side_b long")


def _block_pairs(blocks: Column, block: Column) -> Column:
    """The pairs of blocks that hold a row's own block, each as struct(i, j) with i <= j."""
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))


def _met(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from members of a pivot list to the least id they reach through like sketches."""
    keys, sides, least = rows[["list", "i", "j"]].to_numpy(), rows[["side_a", "side_b"]].to_numpy(), rows["rep"].to_numpy()
    group = np.cumsum((keys != np.roll(keys, 1, axis=0)).any(axis=1))
    at, shift, pairs = np.arange(len(rows)), 0, []
    while len(at):
        shift += 1
        at = at[at + shift < len(rows)]
        at = at[group[at] == group[at + shift]]
        differ = (sides[at] ^ sides[at + shift]).view(np.uint64)  # of a negative number, numpy counts the bits of its absolute value
        like = at[np.bitwise_count(differ).sum(axis=1) <= MOST_SIDES]
        pairs.append(np.stack([like, like + shift]))
    a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    while True:
        lower = least.copy()
        np.minimum.at(lower, a, least[b])
        np.minimum.at(lower, b, least[a])
        if (lower == least).all():
            break
        least = lower
    links = pd.DataFrame({"rep": rows["rep"].to_numpy(), "least": least})
    return links[links["rep"] != links["least"]].drop_duplicates()


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply _met to sorted rows; a list cut by the end of a batch waits for its rest."""
    rest = None
    for batch in batches:
        if len(batch):
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["list", "i", "j"]].to_numpy()
            cut = int(np.argmax((keys == keys[-1]).all(axis=1)))
            rest = rows.iloc[cut:]
            yield _met(rows.iloc[:cut])
    if rest is not None:
        yield _met(rest)


def _candidates(classes: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """Links (rep, least) between vectors that share a pivot list or a band and have like sketches.

    A vector stands in 35 pivot lists and some dozen bands, so even one that holds every vector is a
    small part of all postings; the pairs inside are formed block by block.
    """
    posted = (classes.select("rep", _poster(pivots, *band_shape(size))("vector").alias("post"))
              .select("rep", "post.side_a", "post.side_b", F.explode("post.lists").alias("list")))
    shared = posted.withColumn("n", F.count("*").over(Window.partitionBy("list"))).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")
    dealt = shared.withColumn("pair", F.explode(_block_pairs(blocks, F.pmod(F.xxhash64("rep"), blocks).cast("int"))))
    key = ["list", "i", "j"]
    return (dealt.select("list", "pair.i", "pair.j", "rep", "side_a", "side_b").repartition(*key).sortWithinPartitions(*key)
            .mapInPandas(_meet, "rep long, least long").distinct())


def _linker(width: int):
    """Links of one pair of blocks: how many vectors each one is linked to, and the least id it reaches."""
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep").reset_index(drop=True)
        unit, weight, block = _unit(group["vector"], width), group["n"].to_numpy(), group["block"].to_numpy()
        close = unit @ unit.T >= MIN_COSINE
        np.fill_diagonal(close, False)
        least = np.arange(len(group))
        while True:
            lower = np.minimum(least, np.where(close, least, len(least)).min(axis=1))
            lower = lower[lower]
            if (lower == least).all():
                break
            least = lower
        # Links inside a block are counted where the block meets itself.
        counted = close & (block[:, None] != block) if group["i"].iloc[0] != group["j"].iloc[0] else close
        return pd.DataFrame({"rep": group["rep"], "links": counted @ weight, "least": group["rep"].to_numpy()[least]})

    return link


def linked_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least 0.9; return id, n_links, component_id and kept.

    Pivots are a sample of the vectors that grows with the cube root of their
    number. Every vector is posted under each choice of three of its seven
    nearest pivots, so two vectors meet if they share three. Like vectors far
    from all pivots may not, so vectors also meet if they lie on the same sides
    of a band of random planes. Those that meet by chance are told apart by sketches. The others form groups, directly or
    through others, in which all cosines are computed in double precision.
    Equal vectors are looked up once.

    Null, zero and non-finite vectors, and rows without an id, link with
    nothing. Shorter vectors are compared as if filled up with zeros. Rows
    that repeat an id are one vector if equal; if not, their links add up.
    """
    v = F.col("vector")
    sound = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = rows.where(sound & F.col("id").isNotNull())
    key = [F.xxhash64("vector").alias("key_a"), F.hash("vector").alias("key_b")]
    classes = save_table(valid.select("id", "vector", *key).groupBy("key_a", "key_b").agg(
        F.min("id").alias("rep"), F.count_distinct("id").alias("n"), F.first("vector").alias("vector")), "vectors")
    size, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = F.lit(0).cast("long")
    if not size:
        return rows.select(F.col("id").alias(id_col), alone.alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = classes.select("rep", "vector").orderBy(F.xxhash64("rep"), "rep").limit(pivot_count(size)).toPandas()
    # Tables as long as the vectors are joined by sorting; a broadcast would pass them through the driver.
    links = save_table(_candidates(classes, _unit(drawn["vector"], width), size), "candidates")
    groups = connected_components(links, "rep", "least")
    groups = save_table(groups.withColumnRenamed("node", "rep"), "groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    large = F.broadcast(blocks.where("blocks > 1"))  # at most one for every BLOCK_VECTORS vectors
    dealt = (groups.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .select("rep", "component", "block", F.explode(_block_pairs(F.col("blocks"), F.col("block"))).alias("pair"))
             .select("rep", "component", "block", "pair.*"))
    found = save_table(classes.select("rep", "n", "vector").join(dealt.hint("merge"), "rep").groupBy("component", "i", "j")
                       .applyInPandas(_linker(width), "rep long, links long, least long"), "vector-links")
    # A group compared in one block already knows its least id; only split groups still have to be joined up.
    split = not blocks.where("blocks > 1").isEmpty()
    reached = (connected_components(found.select("rep", "least"), "rep", "least").withColumnRenamed("node", "rep") if split
               else found.select("rep", F.col("least").alias("component")))
    summed = classes.select("key_a", "key_b", "rep", "n").join(found.groupBy("rep").agg(F.sum("links").alias("links")).hint("merge"), "rep", "left").join(reached.hint("merge"), "rep", "left")
    result = valid.select("id", *key).distinct().join(summed.hint("merge"), ["key_a", "key_b"]).groupBy("id").agg(
        F.sum(F.col("n") - 1 + F.coalesce("links", alone)).alias("n_links"), F.min(F.coalesce("component", "rep")).alias("component_id"))
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(result.hint("merge"), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", alone).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
