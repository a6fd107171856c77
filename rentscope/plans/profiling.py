"""Profiles of raw, cleaned and processed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.operators import profile as P
from rentscope.operators.cleaning import dedupe_listings as first_items
from rentscope.operators.cleaning import flatten_item
from rentscope.plans.cleaning import cleaned_table as cleaned
from rentscope.plans.geography import MAX_PRICE, MAX_STATION_MILES, processed
from rentscope.sources.tables import read_snapshots

CATEGORY_COLUMNS = ["propertyType", "furnishType", "letType", "listingUpdateReason", "councilTaxBand"]
SHARE_GROUPINGS = ["zone", "borough", "furnishType", "propertyType", "station_name1"]
NUMERIC_COLUMNS = [
    "price", "bedrooms", "bathrooms", "sizeSqFeetMin", "sizeSqFeetMax", "latitude", "longitude",
    "distance_to_station1", "distance_to_station2", "distance_to_station3",
]
DISTANCE_COLUMNS = ["distance_to_station1", "distance_to_station2", "distance_to_station3", "distance_to_center"]


def raw_listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share, distinct values and commonest-value share of every flattened raw column."""
    first = first_items(read_snapshots(spark, data_dir))
    skip = {"id", "source_file", "file_pos", "scraped_at"}
    flat = flatten_item(first, keep=[c for c in first.columns if c not in skip and c not in ("coordinates", "nearestStations")])
    return P.null_profile(flat, list(flat.columns))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the main categorical columns of cleaned listings, with shares."""
    return P.value_counts(cleaned(spark, data_dir), CATEGORY_COLUMNS)


def listing_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows with a title per zone, borough, furnishing, type and nearest station."""
    return P.group_share(processed(spark, data_dir), SHARE_GROUPINGS, "title")


def predicate_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows meeting each outlier or status condition, in one pass over cleaned listings."""
    c = F.col
    return P.predicate_share(cleaned(spark, data_dir), {
        "price_10000_plus": c("price") >= MAX_PRICE,
        "far_station": c("distance_to_station1") > MAX_STATION_MILES,
        "many_bedrooms": c("bedrooms") > 8,
        "many_bathrooms": c("bathrooms") > 6,
        "has_deposit": c("deposit"),
        "price_reduced": c("listingUpdateReason") == "price_reduced",
    })


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of cleaned numeric columns."""
    return P.describe_numeric(cleaned(spark, data_dir), NUMERIC_COLUMNS, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`describe_numeric`, with sketch quartiles for tables too large to sort."""
    return P.describe_numeric(cleaned(spark, data_dir), NUMERIC_COLUMNS, exact=False)


def station_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station names per nearest-station slot, a null counting as one more value."""
    one = P.cardinality_with_null(cleaned(spark, data_dir), ["station_name1", "station_name2", "station_name3"])
    return one.select(F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"station_name{i}").cast("bigint").alias("distinct_names"))
                                           for i in (1, 2, 3)])).alias("s")).select("s.slot", "s.distinct_names")


def station_type_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station type in the nearest-station lists, with the listings holding it."""
    return P.distinct_elements(cleaned(spark, data_dir), ["station_type1", "station_type2", "station_type3"], "id", "station_type")


def station_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bin histograms of the station and centre distances of processed listings."""
    return P.histogram(processed(spark, data_dir), DISTANCE_COLUMNS, 20)


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent quartiles, whiskers and outlier counts per property type of processed listings."""
    return P.box_stats(processed(spark, data_dir), "price", "propertyType")


def station_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by nearest cleaned listings with the running share, busiest first."""
    return P.cumulative_share(cleaned(spark, data_dir), "station_name1", "station")


def reduced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings whose 'added on' text has two words and whose last update cut the price."""
    c = cleaned(spark, data_dir)
    two_words = F.regexp_count(F.col("addedOn"), F.lit(r"\S+")) == 2
    return c.filter(two_words & (F.col("listingUpdateReason") == "price_reduced")).select("id", "addedOn", "listingUpdateReason", "listingUpdateDate")


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated parts of each cleaned listing's display address, untrimmed, with positions."""
    c = cleaned(spark, data_dir).filter(F.col("displayAddress").isNotNull())
    return c.select("id", F.posexplode(F.split(F.col("displayAddress"), ",", -1)).alias("pos", "part")).select(
        "id", F.col("pos").cast("int"), "part")


def top_rents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most expensive cleaned listings by monthly price (ties by smaller id)."""
    c = cleaned(spark, data_dir).filter(F.col("price").isNotNull())
    top = c.orderBy(F.desc("price"), F.asc("id")).limit(n).select("id", "price", "propertyType", "bedrooms")
    return top.select(F.row_number().over(Window.orderBy(F.desc("price"), F.asc("id"))).cast("int").alias("rank"), "*")


def _on_cleaned(tail: str) -> str:
    from rentscope.plans.cleaning import CLEANED_LISTINGS_SQL

    return f"WITH cleaned AS ({CLEANED_LISTINGS_SQL})\n{tail}"


# DuckDB statements over a `listing_snapshots` view, used to check the Spark jobs above.
CATEGORY_COUNTS_SQL = _on_cleaned("""
, stacked AS (
  SELECT 'propertyType' AS "column", propertyType AS value FROM cleaned UNION ALL
  SELECT 'furnishType', furnishType FROM cleaned UNION ALL
  SELECT 'letType', letType FROM cleaned UNION ALL
  SELECT 'listingUpdateReason', listingUpdateReason FROM cleaned UNION ALL
  SELECT 'councilTaxBand', councilTaxBand FROM cleaned
), counts AS (SELECT "column", value, count(*) AS count FROM stacked WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, count, count / sum(count) OVER (PARTITION BY "column") AS share FROM counts
""")

PREDICATE_SHARES_SQL = _on_cleaned("""
, one AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE price >= 10000) AS price_10000_plus,
    count(*) FILTER (WHERE distance_to_station1 > 2) AS far_station,
    count(*) FILTER (WHERE bedrooms > 8) AS many_bedrooms,
    count(*) FILTER (WHERE bathrooms > 6) AS many_bathrooms,
    count(*) FILTER (WHERE deposit) AS has_deposit,
    count(*) FILTER (WHERE listingUpdateReason = 'price_reduced') AS price_reduced
  FROM cleaned
)
SELECT c AS condition, r AS rows, total, CASE WHEN total = 0 THEN 0.0 ELSE r / total END AS share
FROM one, (VALUES ('price_10000_plus'), ('far_station'), ('many_bedrooms'), ('many_bathrooms'), ('has_deposit'), ('price_reduced')) v(c),
LATERAL (SELECT CASE c WHEN 'price_10000_plus' THEN price_10000_plus WHEN 'far_station' THEN far_station
  WHEN 'many_bedrooms' THEN many_bedrooms WHEN 'many_bathrooms' THEN many_bathrooms WHEN 'has_deposit' THEN has_deposit
  ELSE price_reduced END AS r)
""")

STATION_CARDINALITY_SQL = _on_cleaned("""
SELECT 1 AS slot, count(DISTINCT station_name1) + max(CASE WHEN station_name1 IS NULL THEN 1 ELSE 0 END) AS distinct_names FROM cleaned
UNION ALL SELECT 2, count(DISTINCT station_name2) + max(CASE WHEN station_name2 IS NULL THEN 1 ELSE 0 END) FROM cleaned
UNION ALL SELECT 3, count(DISTINCT station_name3) + max(CASE WHEN station_name3 IS NULL THEN 1 ELSE 0 END) FROM cleaned
""")

STATION_TYPE_SET_SQL = _on_cleaned("""
, elems AS (
  SELECT id, unnest(coalesce(station_type1, []) || coalesce(station_type2, []) || coalesce(station_type3, [])) AS station_type FROM cleaned
)
SELECT station_type, count(DISTINCT id) AS listings FROM elems WHERE station_type IS NOT NULL GROUP BY station_type
""")

STATION_CUMULATIVE_SHARE_SQL = _on_cleaned("""
, counts AS (SELECT station_name1 AS station, count(*) AS listings FROM cleaned WHERE station_name1 IS NOT NULL GROUP BY 1)
SELECT station, listings, CAST(row_number() OVER (ORDER BY listings DESC, station) AS INTEGER) AS rank,
  sum(listings) OVER (ORDER BY listings DESC, station ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(listings) OVER () AS cumulative_share
FROM counts
""")

REDUCED_LISTINGS_SQL = _on_cleaned("""
SELECT id, addedOn, listingUpdateReason, listingUpdateDate FROM cleaned
WHERE len(regexp_extract_all(addedOn, '\\S+')) = 2 AND listingUpdateReason = 'price_reduced'
""")

ADDRESS_PARTS_SQL = _on_cleaned("""
SELECT id, CAST(generate_subscripts(string_split(displayAddress, ','), 1) - 1 AS INTEGER) AS pos,
  unnest(string_split(displayAddress, ',')) AS part
FROM cleaned WHERE displayAddress IS NOT NULL
""")

TOP_RENTS_SQL = _on_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY price DESC, id) AS INTEGER) AS rank, id, price, propertyType, bedrooms
FROM cleaned WHERE price IS NOT NULL ORDER BY price DESC, id LIMIT 10
""")

DESCRIBE_NUMERIC_SQL = _on_cleaned("""
, stacked AS (
  SELECT c AS "column", CAST(v AS DOUBLE) AS value FROM cleaned,
  LATERAL (VALUES ('price', price::DOUBLE), ('bedrooms', bedrooms), ('bathrooms', bathrooms), ('sizeSqFeetMin', sizeSqFeetMin),
    ('sizeSqFeetMax', sizeSqFeetMax), ('latitude', latitude), ('longitude', longitude), ('distance_to_station1', distance_to_station1),
    ('distance_to_station2', distance_to_station2), ('distance_to_station3', distance_to_station3)) t(c, v)
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM stacked GROUP BY "column"
""")
