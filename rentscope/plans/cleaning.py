"""Cleaning stage: raw scrape items to the cleaned listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import cleaning as C
from rentscope.sources.tables import read_snapshots, table_path


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listing table of a data folder (computed lazily from its snapshots)."""
    return C.clean_listings(read_snapshots(spark, data_dir))


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table as a saved stage: built once per input, then read back by every job that uses it.

    Jobs that use the cleaned rows in several branches read this table, so
    the dedupe and cleaning run once and each branch is a pruned scan.
    """
    from rentscope.session import saved_stage

    return saved_stage(spark, "cleaned", cleaned_inputs(data_dir), lambda: cleaned(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, typed row per listing from every scrape item of the folder."""
    return cleaned(spark, data_dir)


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole first item of every listing in arrival order, before any filter."""
    return C.dedupe_listings(read_snapshots(spark, data_dir))


def landing_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape items projected onto the keyed store's 37 columns, one row per delivered item."""
    items = read_snapshots(spark, data_dir).dropDuplicates(["source_file", "file_pos"])
    return C.landing_rows(items)


def run_clean_stage(spark: SparkSession, input_path: str, output_path: str, json_items: bool = False) -> None:
    """Stage entry point: read raw items, clean them and write the cleaned table.

    ``input_path`` is a snapshot Parquet table, or with ``json_items`` a folder
    of delivery files. The output is written with overwrite, so a rerun after
    a stop replaces whatever a failed attempt left behind.
    """
    from rentscope.sources.tables import read_item_files

    items = read_item_files(spark, input_path) if json_items else spark.read.parquet(input_path)
    C.clean_listings(items).write.mode("overwrite").parquet(output_path)


def cleaned_inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, "listing_snapshots")]


# DuckDB statement of the cleaned table over a `listing_snapshots` view, used to check the Spark job.
CLEANED_LISTINGS_SQL = """
WITH first_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, file_pos) AS rn FROM listing_snapshots
  ) WHERE rn = 1
), flat AS (
  SELECT *,
    coordinates.latitude AS latitude, coordinates.longitude AS longitude,
    nearestStations[1].name AS station_name1, nearestStations[2].name AS station_name2, nearestStations[3].name AS station_name3,
    nearestStations[1].distance AS d1, nearestStations[2].distance AS d2, nearestStations[3].distance AS d3,
    nearestStations[1].types AS station_type1, nearestStations[2].types AS station_type2, nearestStations[3].types AS station_type3
  FROM first_items
), kept AS (
  SELECT * FROM flat
  WHERE station_name1 IS NOT NULL AND (bedrooms IS NOT NULL OR bathrooms IS NOT NULL) AND listingUpdateDate IS NOT NULL
), filled AS (
  SELECT * REPLACE (coalesce(sizeSqFeetMin, 0.0) AS sizeSqFeetMin, coalesce(sizeSqFeetMax, 0.0) AS sizeSqFeetMax,
                    coalesce(bathrooms, 1) AS bathrooms)
  FROM kept WHERE bedrooms IS NOT NULL OR propertyType IS NOT DISTINCT FROM 'Studio'
)
SELECT id,
  TRY_CAST(NULLIF(regexp_replace(split_part(price, ' ', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
  TRY_CAST(NULLIF(regexp_replace(split_part(secondaryPrice, ' ', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS secondaryPrice,
  bedrooms, bathrooms, coalesce(deposit, 0) <> 0 AS deposit, sizeSqFeetMin, sizeSqFeetMax, propertyType, furnishType,
  letType, displayAddress, outcode, incode, title, description, features, councilTaxBand, councilTaxExempt,
  councilTaxIncluded, addedOn, letAvailableDate, listingUpdateReason,
  TRY_CAST(substr(listingUpdateDate, 1, 10) AS DATE) AS listingUpdateDate,
  TRY_CAST(substr(firstVisibleDate, 1, 10) AS DATE) AS firstVisibleDate,
  latitude, longitude, station_name1, station_name2, station_name3,
  CASE WHEN d1 IS NULL THEN NULL WHEN d1 = 0 THEN 0.0
       ELSE round_even(d1 / pow(2, greatest(floor(log2(abs(d1))), -14) - 10), 0) * pow(2, greatest(floor(log2(abs(d1))), -14) - 10) END
       AS distance_to_station1,
  CASE WHEN d2 IS NULL THEN NULL WHEN d2 = 0 THEN 0.0
       ELSE round_even(d2 / pow(2, greatest(floor(log2(abs(d2))), -14) - 10), 0) * pow(2, greatest(floor(log2(abs(d2))), -14) - 10) END
       AS distance_to_station2,
  CASE WHEN d3 IS NULL THEN NULL WHEN d3 = 0 THEN 0.0
       ELSE round_even(d3 / pow(2, greatest(floor(log2(abs(d3))), -14) - 10), 0) * pow(2, greatest(floor(log2(abs(d3))), -14) - 10) END
       AS distance_to_station3,
  station_type1, station_type2, station_type3
FROM filled
"""

# DuckDB statement of the first item per listing.
FIRST_ITEMS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, file_pos) AS rn FROM listing_snapshots
) WHERE rn = 1
"""

# DuckDB statement of the landing projection, one row per delivered item.
LANDING_ROWS_SQL = """
SELECT DISTINCT ON (source_file, file_pos) source_file, file_pos, id, price, secondaryPrice AS secondary_price,
  bathrooms, bedrooms, outcode, incode, displayAddress AS display_address, propertyType AS property_type,
  furnishType AS furnish_type, title, features, description, councilTaxBand AS council_tax_band,
  councilTaxExempt AS council_tax_exempt, councilTaxIncluded AS council_tax_included, letType AS let_type, type,
  deposit, addedOn AS added_on, listingUpdateDate AS listing_update_date, listingUpdateReason AS listing_update_reason,
  firstVisibleDate AS first_visible_date, letAvailableDate AS let_available_date, sizeSqFeetMax AS size_sq_feet_max,
  sizeSqFeetMin AS size_sq_feet_min, coordinates.latitude AS latitude, coordinates.longitude AS longitude,
  nearestStations[1].name AS name1, nearestStations[2].name AS name2, nearestStations[3].name AS name3,
  nearestStations[1].distance AS distance1, nearestStations[2].distance AS distance2, nearestStations[3].distance AS distance3,
  nearestStations[1].types AS station_types1, nearestStations[2].types AS station_types2, nearestStations[3].types AS station_types3
FROM listing_snapshots
"""

# DuckDB statement of the store after every run: last item per id wins, other store rows stay.
INGESTED_STORE_SQL = """
WITH landing AS (""" + LANDING_ROWS_SQL + """),
latest AS (
  SELECT * EXCLUDE (rn, source_file, file_pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, file_pos DESC) AS rn FROM landing
  ) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT s.* FROM listing_store s WHERE s.id NOT IN (SELECT id FROM latest)
"""
