"""Declared schemas for scrape items, the keyed store and the spatial layers."""

from __future__ import annotations

from pyspark.sql import types as T

STATION = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])

FLOORPLAN = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("caption", T.StringType()),
])

COORDINATES = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Fields of one scrape item as the portal delivers it (camelCase, raw text formats).
ITEM_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("secondaryPrice", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("bathrooms", T.IntegerType()),
    T.StructField("deposit", T.DoubleType()),
    T.StructField("sizeSqFeetMin", T.DoubleType()),
    T.StructField("sizeSqFeetMax", T.DoubleType()),
    T.StructField("propertyType", T.StringType()),
    T.StructField("furnishType", T.StringType()),
    T.StructField("letType", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("displayAddress", T.StringType()),
    T.StructField("outcode", T.StringType()),
    T.StructField("incode", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("councilTaxBand", T.StringType()),
    T.StructField("councilTaxExempt", T.BooleanType()),
    T.StructField("councilTaxIncluded", T.BooleanType()),
    T.StructField("addedOn", T.StringType()),
    T.StructField("letAvailableDate", T.StringType()),
    T.StructField("listingUpdateReason", T.StringType()),
    T.StructField("listingUpdateDate", T.StringType()),
    T.StructField("firstVisibleDate", T.StringType()),
    T.StructField("coordinates", COORDINATES),
    T.StructField("nearestStations", T.ArrayType(STATION)),
    T.StructField("tenure", T.StringType()),
    T.StructField("minimumTermInMonths", T.IntegerType()),
    T.StructField("agent", T.StringType()),
    T.StructField("agentPhone", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("floorplans", T.ArrayType(FLOORPLAN)),
]

# A raw item inside a delivery file.
RAW_ITEM = T.StructType(ITEM_FIELDS)

# A raw item with where and when it arrived: the layout of the snapshot table.
SNAPSHOT = T.StructType(
    [ITEM_FIELDS[0],
     T.StructField("source_file", T.StringType()),
     T.StructField("file_pos", T.IntegerType()),
     T.StructField("scraped_at", T.TimestampType())]
    + ITEM_FIELDS[1:]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# The 37 columns of the keyed listing store, in table order, with the item
# field each one takes its raw value from.
STORE_SOURCES = [
    ("id", "id"),
    ("price", "price"),
    ("secondary_price", "secondaryPrice"),
    ("bathrooms", "bathrooms"),
    ("bedrooms", "bedrooms"),
    ("outcode", "outcode"),
    ("incode", "incode"),
    ("display_address", "displayAddress"),
    ("property_type", "propertyType"),
    ("furnish_type", "furnishType"),
    ("title", "title"),
    ("features", "features"),
    ("description", "description"),
    ("council_tax_band", "councilTaxBand"),
    ("council_tax_exempt", "councilTaxExempt"),
    ("council_tax_included", "councilTaxIncluded"),
    ("let_type", "letType"),
    ("type", "type"),
    ("deposit", "deposit"),
    ("added_on", "addedOn"),
    ("listing_update_date", "listingUpdateDate"),
    ("listing_update_reason", "listingUpdateReason"),
    ("first_visible_date", "firstVisibleDate"),
    ("let_available_date", "letAvailableDate"),
    ("size_sq_feet_max", "sizeSqFeetMax"),
    ("size_sq_feet_min", "sizeSqFeetMin"),
]
STATION_SLOTS = 3
STORE_COLUMNS = (
    [c for c, _ in STORE_SOURCES]
    + ["latitude", "longitude"]
    + [f"name{i}" for i in range(1, STATION_SLOTS + 1)]
    + [f"distance{i}" for i in range(1, STATION_SLOTS + 1)]
    + [f"station_types{i}" for i in range(1, STATION_SLOTS + 1)]
)

# Columns of the cleaned listing table, in order.
CLEANED_COLUMNS = [
    "id", "price", "secondaryPrice", "bedrooms", "bathrooms", "deposit", "sizeSqFeetMin", "sizeSqFeetMax",
    "propertyType", "furnishType", "letType", "displayAddress", "outcode", "incode", "title", "description",
    "features", "councilTaxBand", "councilTaxExempt", "councilTaxIncluded", "addedOn", "letAvailableDate",
    "listingUpdateReason", "listingUpdateDate", "firstVisibleDate", "latitude", "longitude",
    "station_name1", "station_name2", "station_name3",
    "distance_to_station1", "distance_to_station2", "distance_to_station3",
    "station_type1", "station_type2", "station_type3",
]

# Columns enrichment appends to a cleaned row.
ENRICHED_EXTRA = [
    "borough", "zone", "distance_to_center", "angle_from_center", "hex_id", "NoiseClass", "zone_hex",
    "TFL1", "TFL2", "TFL3", "RAIL1", "RAIL2", "RAIL3",
]
ENRICHED_COLUMNS = CLEANED_COLUMNS + ENRICHED_EXTRA

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(VERTEX))
