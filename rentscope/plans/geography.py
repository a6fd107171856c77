"""Spatial enrichment: borough and zone matching, the hexagon cell table and the processed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import hexgrid as H
from rentscope.functions.geodesy import bearing_from, with_vincenty_miles
from rentscope.functions.parsing import last_token
from rentscope.operators import spatial as S
from rentscope.operators.cleaning import ARRIVAL_ORDER
from rentscope.operators.dedupe import first_per_key
from rentscope.operators.nearest import nearest_places
from rentscope.plans.cleaning import cleaned_table as cleaned
from rentscope.session import save_table, saved_stage, stage_path
from rentscope.sources.boundaries import write_geojson
from rentscope.sources.schemas import ENRICHED_COLUMNS
from rentscope.sources.tables import read_snapshots, read_table, table_path

# Property types kept as they are; every other value, null included, becomes 'other'.
KEPT_PROPERTY_TYPES = [
    "Flat", "Apartment", "Terraced", "House", "Semi-Detached", "Maisonette",
    "House Share", "Detached", "End of Terrace", "Penthouse", "Flat Share",
]
# Transit modes run by the city's transport authority, folded into one 'TFL' value.
TFL_MODES = ["LONDON_UNDERGROUND", "LIGHT_RAILWAY", "CABLE_CAR", "LONDON_OVERGROUND"]
RAIL_MODE = "NATIONAL_TRAIN"

MAX_STATION_MILES = 2.0
MAX_PRICE = 10000

# Noise band to a number for maps; bands not listed (such as 65.0-69.9) give null.
NOISE_SCORES = {"0": 20.0, "50.0-54.9": 50.0, "55.0-59.9": 55.0, "60.0-64.9": 60.0, "70.0-74.9": 70.0, ">=75.0": 80.0}
# Zone label to a number; the shared 'Zone 2/3' area sits between 2 and 3.
ZONE_SCORES = {"Zone 1": 1.0, "Zone 2": 2.0, "Zone 3": 3.0, "Zone 4": 4.0, "Zone 5": 5.0, "Zone 6": 6.0,
               "Zone 7": 7.0, "Zone 8": 8.0, "Zone 2/3": 2.5}


# ------------------------------------------------------------------ layers

def borough_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough polygon parts; repeated copies of a part count once."""
    return read_table(spark, data_dir, "boroughs").dropDuplicates(["feature_id", "part"])


def zone_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.zone_layer(read_table(spark, data_dir, "fare_zones"))


def noise_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road-noise polygons moved to WGS-84 longitude/latitude.

    Tables as long as the noise areas are joined by sorting here and below: a
    broadcast would pass them through the driver.
    """
    noise = read_table(spark, data_dir, "noise_areas")
    verts = S.reproject_grid_layer(noise, ["noise_id"])
    rings = S.regroup_rings(verts, ["noise_id"], "longitude", "latitude")
    return rings.join(noise.select("noise_id", "NoiseClass").hint("merge"), "noise_id")


# ------------------------------------------------------------------ listing matches

def listing_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borough holding each cleaned listing's point; one null row for listings in none."""
    return S.attach_polygon_attribute(cleaned(spark, data_dir), borough_layer(spark, data_dir), ["feature_id", "part"], "name", "borough",
                                      unique_points=True)


def listing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fare zone holding each cleaned listing's point; one null row for listings in none."""
    return S.attach_polygon_attribute(cleaned(spark, data_dir), zone_layer(spark, data_dir), ["placemark_id"], "Name", "zone",
                                      unique_points=True)


def unzoned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings inside some borough but outside every fare zone, with their least borough."""
    pts = cleaned(spark, data_dir).select("id", "latitude", "longitude")
    labels = layer_labels(pts, borough_layer(spark, data_dir), zone_layer(spark, data_dir))
    per_id = labels.groupBy("id").agg(
        F.min(F.when(F.col("layer") == "borough", F.col("label"))).alias("borough"),
        F.max((F.col("layer") == "zone").cast("int")).alias("_zoned"))
    unzoned = per_id.filter(F.col("borough").isNotNull() & (F.col("_zoned") == 0))
    return unzoned.join(pts, "id").select("id", "latitude", "longitude", "borough")


def listing_distance_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ellipsoidal miles and initial bearing from the city centre for each cleaned listing."""
    c = with_vincenty_miles(cleaned(spark, data_dir).select("id", "latitude", "longitude"), "latitude", "longitude", "distance_to_center")
    return c.select(
        "id", "distance_to_center",
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit(None).cast("double"))
        .otherwise(bearing_from(F.col("latitude"), F.col("longitude"))).alias("angle_from_center"),
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three stations nearest to every scraped listing, and whether the portal lists them for it.

    Listings without a valid point are left out; names compare without case and surrounding white space.
    """
    def plain(name):
        return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))

    first = first_per_key(read_snapshots(spark, data_dir), "id", ARRIVAL_ORDER, ["coordinates", "nearestStations"]).select(
        "id", "coordinates.latitude", "coordinates.longitude", F.transform("nearestStations", lambda s: plain(s["name"])).alias("names"))
    located = save_table(first.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)), "located-listings")
    stations = read_table(spark, data_dir, "stations")
    near = nearest_places(located, stations, "id", "station_id")
    return near.join(stations.select("station_id", F.col("name").alias("station")), "station_id").join(located.select("id", "names"), "id").select(
        "id", "rank", "station_id", "station", "distance", F.coalesce(F.array_contains("names", plain(F.col("station"))), F.lit(False)).alias("listed"))


# ------------------------------------------------------------------ hexagon cells

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.covered_cells(borough_layer(spark, data_dir))


def hex_noise_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (covered cell, noise polygon) pair that share a point, with the polygon's NoiseClass."""
    cells = hex_cells(spark, data_dir)
    noise = noise_layer(spark, data_dir)
    pairs = S.cells_meeting_polygons(cells, noise.select("noise_id", "rings"), "noise_id")
    return pairs.join(noise.select("noise_id", "NoiseClass").hint("merge"), "noise_id").select("hex_id", "noise_id", "NoiseClass")


def hex_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (covered cell, fare zone) pair that share a point, with the zone Name."""
    cells = hex_cells(spark, data_dir)
    zones = zone_layer(spark, data_dir)
    pairs = S.cells_meeting_polygons(cells, zones.select("placemark_id", "rings"), "placemark_id")
    return pairs.join(zones.select("placemark_id", F.col("Name").alias("zone")), "placemark_id").select("hex_id", "placemark_id", "zone")


def _build_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    # The cells and both layers are each read by several joins below; keep them instead of recomputing.
    cells = _cells(spark, data_dir).persist()
    noise = noise_layer(spark, data_dir).persist()
    zones = zone_layer(spark, data_dir).persist()
    npairs = S.cells_meeting_polygons(cells, noise.select("noise_id", "rings"), "noise_id").join(noise.select("noise_id", "NoiseClass").hint("merge"), "noise_id")
    zpairs = S.cells_meeting_polygons(cells, zones.select("placemark_id", "rings"), "placemark_id").join(zones.select("placemark_id", "Name"), "placemark_id")
    loudest = npairs.groupBy("hex_id").agg(F.max(F.coalesce(F.col("NoiseClass"), F.lit("0"))).alias("NoiseClass"))
    lowest = zpairs.groupBy("hex_id").agg(F.min("Name").alias("zone_hex"))
    return (
        cells.join(loudest, "hex_id", "left").join(lowest, "hex_id", "left")
        .select("hex_id", "q", "r", F.coalesce(F.col("NoiseClass"), F.lit("0")).alias("NoiseClass"), "zone_hex")
    )


def hex_inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, n) for n in ("boroughs", "noise_areas", "fare_zones")]


def hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered cells with hex_id, q, r and centre longitude, latitude, read from the saved cell table."""
    cells = build_hex_cells(spark, data_dir)
    return cells.select("hex_id", "q", "r",
                        H.lon_of(H.centre_x(F.col("q"), F.col("r"))).alias("longitude"),
                        H.lat_of(H.centre_y(F.col("r"))).alias("latitude"))


def build_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved hexagon cell table: each covered cell's loudest noise band and lowest zone label."""
    return saved_stage(spark, "hex_cells", hex_inputs(data_dir), lambda: _build_hex_cells(spark, data_dir))


def run_hex_stage(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Stage entry point: build the cell table and write it (overwrite replaces partial output)."""
    _build_hex_cells(spark, data_dir).write.mode("overwrite").parquet(output_path)


def hex_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers for each cell's noise band and zone label, for maps and comparison."""
    cells = build_hex_cells(spark, data_dir)
    noise_map = F.create_map(*[F.lit(v) for kv in NOISE_SCORES.items() for v in kv])
    zone_map = F.create_map(*[F.lit(v) for kv in ZONE_SCORES.items() for v in kv])
    return cells.select(
        "hex_id",
        F.try_element_at(noise_map, F.col("NoiseClass")).alias("noise_score"),
        F.try_element_at(zone_map, F.col("zone_hex")).alias("zone_score"),
    )


def cell_of_listing(df: DataFrame) -> DataFrame:
    """Adds q, r of the cell holding each listing's point (null without coordinates)."""
    has = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    x = F.when(has, H.plane_x(F.col("longitude")))
    y = F.when(has, H.plane_y(F.col("latitude")))
    return H.with_nearest_cell(df, x, y, "_cell").withColumn("q", F.col("_cell.q")).withColumn("r", F.col("_cell.r")).drop("_cell")


def listing_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing's cell with its noise band and zone label; nulls outside the cover."""
    pts = cell_of_listing(cleaned(spark, data_dir).select("id", "latitude", "longitude"))
    cells = build_hex_cells(spark, data_dir)
    # The cell table is bounded by the borough extent (about 26,000 cells of 200 m), whatever the listing count.
    return pts.join(F.broadcast(cells), ["q", "r"], "left").select("id", "q", "r", "hex_id", "NoiseClass", "zone_hex")


def reproject_noise_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road-noise vertex converted from National Grid metres to WGS-84 degrees."""
    return S.reproject_grid_layer(read_table(spark, data_dir, "noise_areas"), ["noise_id"])


def parse_zone_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare-zone KML coordinate text parsed into vertex rows with their labels."""
    return S.zone_vertices(read_table(spark, data_dir, "fare_zones"))


def swap_polygon_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough shells with x and y swapped and holes dropped, one row per vertex."""
    layer = read_table(spark, data_dir, "boroughs").dropDuplicates(["feature_id", "part"])
    swapped = S.swap_shell_axes(layer, ["feature_id", "part", "name"])
    return S.ring_vertices(swapped, ["feature_id", "part", "name"]).select("feature_id", "part", "name", "pos", "x", "y")


# ------------------------------------------------------------------ processed table

def _station_types(col):
    folded = F.transform(F.coalesce(col, F.array().cast("array<string>")), lambda t: F.when(t.isin(TFL_MODES), F.lit("TFL")).otherwise(t))
    return F.array_sort(F.array_distinct(folded))


def layer_labels(points: DataFrame, boroughs: DataFrame, zones: DataFrame) -> DataFrame:
    """(id, layer, label): every borough name and zone Name holding each point, from one band-join pass."""
    both = boroughs.select(F.lit("borough").alias("layer"), F.concat_ws(":", "feature_id", "part").alias("pkey"), F.col("name").alias("label"), "rings") \
        .unionByName(zones.select(F.lit("zone").alias("layer"), F.col("placemark_id").cast("string").alias("pkey"), F.col("Name").alias("label"), "rings"))
    hits = S.point_in_polygon(points, both.select("layer", "pkey", "rings"), ["layer", "pkey"])
    return hits.join(F.broadcast(both.select("layer", "pkey", "label")), ["layer", "pkey"]).select("id", "layer", "label").distinct()


def enrich(cleaned_df: DataFrame, boroughs: DataFrame, zones: DataFrame, cells: DataFrame, any_price: bool = False) -> DataFrame:
    """Attach borough, zone, centre distance and bearing, and cell attributes; then filter and encode.

    Border points repeat once per borough and zone holding them; listings in
    no borough, zone or covered cell are dropped. Cells are a saved table of
    fixed size (bounded by the borough extent), so they join by broadcast.
    ``any_price`` also keeps listings with a missing or high price.
    """
    labels = layer_labels(cleaned_df, boroughs, zones)
    b = labels.filter(F.col("layer") == "borough").select("id", F.col("label").alias("borough"))
    z = labels.filter(F.col("layer") == "zone").select("id", F.col("label").alias("zone_name"))
    # Listings matched to a borough have coordinates. Keys that can't be null spare the cell join
    # a null check, which Spark would push down and so compute the cell once more per use.
    keys = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("q", "r")}
    located = cell_of_listing(cleaned_df).join(b.join(z, "id"), "id").withColumns(keys)
    with_cells = located.join(F.broadcast(cells.select("q", "r", "hex_id", "NoiseClass", "zone_hex")), ["q", "r"])
    out = with_vincenty_miles(with_cells, "latitude", "longitude", "distance_to_center").withColumns({
        "zone": last_token(F.col("zone_name")),
        "angle_from_center": bearing_from(F.col("latitude"), F.col("longitude")),
        "bedrooms": F.coalesce(F.col("bedrooms"), F.lit(1)),
        "propertyType": F.when(F.col("propertyType").isin(KEPT_PROPERTY_TYPES), F.col("propertyType")).otherwise(F.lit("other")),
        "letType": F.coalesce(F.col("letType"), F.lit("not_specified")),
        "furnishType": F.coalesce(F.col("furnishType"), F.lit("uknown")),
        **{f"station_type{i}": _station_types(F.col(f"station_type{i}")) for i in (1, 2, 3)},
    })
    out = out.withColumns({
        **{f"TFL{i}": F.array_contains(F.col(f"station_type{i}"), "TFL") for i in (1, 2, 3)},
        **{f"RAIL{i}": F.array_contains(F.col(f"station_type{i}"), RAIL_MODE) for i in (1, 2, 3)},
    })
    out = out.filter((F.col("distance_to_station1") <= MAX_STATION_MILES) & (F.lit(any_price) | (F.col("price") < MAX_PRICE)))
    return out.select(*ENRICHED_COLUMNS)


def enrich_inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, n) for n in ("listing_snapshots", "boroughs", "noise_areas", "fare_zones")]


def processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved processed table (enriched listings) of a data folder."""
    return saved_stage(spark, "processed", enrich_inputs(data_dir), lambda: enrich(
        cleaned(spark, data_dir), borough_layer(spark, data_dir), zone_layer(spark, data_dir), build_hex_cells(spark, data_dir)))


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings with borough, zone, cell and centre features, filtered for modelling."""
    return processed(spark, data_dir)


def run_enrich_stage(spark: SparkSession, cleaned_path: str, layers_dir: str, cells_path: str, output_path: str) -> None:
    """Stage entry point: enrich a saved cleaned table using the saved cell table."""
    out = enrich(spark.read.parquet(cleaned_path), borough_layer(spark, layers_dir), zone_layer(spark, layers_dir), spark.read.parquet(cells_path))
    out.write.mode("overwrite").parquet(output_path)


def _kept_for_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    # The outlier filters are per listing, so they run before the spatial match and shrink it.
    return cleaned(spark, data_dir).filter((F.col("distance_to_station1") <= MAX_STATION_MILES) & (F.col("price") < MAX_PRICE)).select(
        "id", "price", "latitude", "longitude")


def _rent_summary(kept: DataFrame, layer: DataFrame, part_keys: list[str], attr: str, key: str) -> DataFrame:
    matches = S.attach_polygon_attribute(kept, layer, part_keys, attr, key, keep_unmatched=False)
    rows = matches.join(kept.select("id", "price"), "id")
    # Rents are whole pounds under the cap, so the exact median holds at most one count per pound value.
    return rows.groupBy(key).agg(F.count_distinct("id").alias("listings"), F.median(F.col("price").cast("double")).alias("median_price"))


def borough_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count and median monthly rent per borough, after cleaning and outlier filters."""
    return _rent_summary(_kept_for_rents(spark, data_dir), borough_layer(spark, data_dir), ["feature_id", "part"], "name", "borough")


def zone_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count and median monthly rent per fare zone, after cleaning and outlier filters."""
    return _rent_summary(_kept_for_rents(spark, data_dir), zone_layer(spark, data_dir), ["placemark_id"], "Name", "zone")


def cell_rents(cells: DataFrame, listings: DataFrame) -> DataFrame:
    """Every cell with its outline, the number of listings in it and their median price.

    A listing's repeated rows count once. Cells without listings have 0 and a null median.
    """
    rents = listings.select("id", "hex_id", "price").distinct().groupBy("hex_id").agg(
        F.count(F.lit(1)).alias("listings"), F.median(F.col("price").cast("double")).alias("median_price"))
    return cells.join(rents, "hex_id", "left").select(
        "hex_id", H.outline(F.col("q"), F.col("r")).alias("ring"), "NoiseClass", "zone_hex",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"), "median_price")


def hex_rent_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell outlines with their rents, noise band and fare zone, also written as a GeoJSON layer for maps."""
    rents = save_table(cell_rents(build_hex_cells(spark, data_dir), processed(spark, data_dir)), "cell-rents")
    write_geojson(rents, "ring", stage_path(spark, "maps", f"cell-rents-{uuid.uuid4().hex[:12]}"))
    return rents
