"""Seeded orders and stratified splits against plain sorting."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from rentscope.operators import sampling as S
from rentscope.plans import features


def _h(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:15], 16)


def test_seeded_hash_matches_md5(spark):
    df = spark.createDataFrame([(k,) for k in (1, 42, 100000000004, 7)], "id long")
    got = {r.id: r.h for r in df.select("id", S.seeded_hash(F.col("id"), 42).alias("h")).collect()}
    assert got == {k: _h(42, k) for k in got}


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_rank_by_hash_equals_sort(spark, bits):
    random.seed(2)
    rows = [(i, random.choice(["a", "b", "c"])) for i in range(1, 800)]
    df = spark.createDataFrame(rows, "id long, g string").withColumn("h", S.seeded_hash(F.col("id"), 9))
    got = {(r.g, r.id): r.rank for r in S.rank_by_hash(df, "h", ["id"], ["g"], bits=bits).collect()}
    for g in "abc":
        ids = sorted((i for i, gg in rows if gg == g), key=lambda i: (_h(9, i), i))
        for pos, i in enumerate(ids, 1):
            assert got[(g, i)] == pos


def test_dense_row_index(spark):
    random.seed(4)
    ids = random.sample(range(10 ** 6, 10 ** 7), 1500)
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    got = {r.k: r.row_index for r in S.dense_row_index(df, "k", buckets=16).collect()}
    assert got == {k: i for i, k in enumerate(sorted(ids))}


def _brute_split(ids_by_stratum, fraction, seed):
    n = sum(len(v) for v in ids_by_stratum.values())
    floors = {s: math.floor(round(len(v) * fraction, 9)) for s, v in ids_by_stratum.items()}
    rems = {s: round(len(v) * fraction, 9) - floors[s] for s, v in ids_by_stratum.items()}
    extra = math.ceil(round(n * fraction, 9)) - sum(floors.values())
    for s in sorted(rems, key=lambda s: (-rems[s], s))[:extra]:
        floors[s] += 1
    test = set()
    for s, v in ids_by_stratum.items():
        test |= set(sorted(v, key=lambda i: (_h(seed, i), i))[:floors[s]])
    return test


def test_stratified_split_is_exact(spark):
    random.seed(6)
    strata = {"Ab": list(range(1, 40)), "Bc": list(range(100, 117)), "Cd": list(range(200, 203)), "De": [300]}
    rows = [(i, s) for s, v in strata.items() for i in v]
    out = S.stratified_split(spark.createDataFrame(rows, "id long, stratum string"), "stratum", 0.2, 42).collect()
    test = {r.id for r in out if r.split == "test"}
    assert test == _brute_split(strata, 0.2, 42)
    assert len(out) == len(rows) and len(test) == math.ceil(0.2 * len(rows))
    for s, v in strata.items():
        assert abs(sum(1 for i in v if i in test) - 0.2 * len(v)) < 1


def test_strict_split_rejects_single_member_stratum(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, stratum string")
    with pytest.raises(S.StratumTooSmall):
        S.stratified_split(df, "stratum", 0.2, 42, strict=True)


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 50, str(i % 3)) for i in range(300)], "id long, b string").distinct()
    a = {(r.id, r.b): r.position for r in S.seeded_positions(df.repartition(1), "id", ["b"]).collect()}
    b = {(r.id, r.b): r.position for r in S.seeded_positions(df.repartition(7), "id", ["b"]).collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))


def test_split_ids_do_not_pass_through_the_driver(spark):
    """A split has a row for every listing, so it is never broadcast, however small it looks."""
    rows = spark.range(40).selectExpr("id", "if(id % 2 = 0, 'Camden', 'Barnet') AS borough")
    labelled = features.with_split(rows, features.train_test_ids(rows))
    assert labelled.count() == 40 and labelled.columns == ["id", "borough", "split"]
    assert "SortMergeJoin [id" in labelled._jdf.queryExecution().executedPlan().toString()
