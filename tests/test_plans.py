"""Physical plans keep the shapes the jobs rely on at scale: pruned scans, bounded broadcasts, no global sorts."""

from __future__ import annotations

from tests.conftest import data_dir
from tests.test_spatial import _layer

from rentscope.operators import spatial as S
from rentscope.plans import cleaning, profiling


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_needed_columns_and_shuffles_once(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = cleaning.clean_listings(spark, data_dir("sf0.01"))
    final = _plan(df).split("+- == Initial Plan ==")[0]
    schema = final.split("ReadSchema: ")[1].split("\n")[0]
    assert "nearestStations" in schema and "description" in schema
    for unused in ("floorplans", "agent", "tenure", "url:", "scraped_at", "minimumTermInMonths"):
        assert unused not in schema
    assert final.count("Exchange hashpartitioning(id") == 1


def test_edge_table_broadcast_only_under_its_limit(spark):
    sq = [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]
    layer = _layer(spark, [(1, [sq])])
    pts = spark.createDataFrame([(i, i / 10.0, 1.0) for i in range(30)], "id long, longitude double, latitude double")
    assert "BroadcastHashJoin" in _plan(S.point_in_polygon(pts, layer, ["k"]))
    edges = S.banded_edges(S.polygon_edges(layer, ["k"]), 0.01)
    hinted = S._maybe_broadcast(edges, 1000)._jdf.queryExecution().logical().toString()
    unhinted = S._maybe_broadcast(edges, 0)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in unhinted.lower()


def test_few_cells_are_broadcast_instead_of_many_edges(spark, monkeypatch):
    monkeypatch.setattr(S, "FEW_POINTS_EDGE_ROWS", 3, raising=False)
    layer = _layer(spark, [(1, [[(-0.11, 51.49), (-0.1, 51.49), (-0.1, 51.5), (-0.11, 51.5)]])])
    cells = spark.createDataFrame([("in", 0, 0, -0.105, 51.495), ("out", 9000, 0, 3.0, 51.495)], "hex_id string, q long, r long, longitude double, latitude double")
    assert "BuildLeft" in _plan(S.cells_meeting_polygons(cells, layer, "k"))
    few = S.point_in_polygon(cells, layer, ["k"], "hex_id", broadcast_limit=3, few_points=True)
    assert [tuple(r) for r in few.collect()] == [("in", 1)]


def test_top_rents_avoids_a_global_sort(spark):
    plan = _plan(profiling.top_rents(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan
