"""The cleaning chain: from raw scrape items to one typed row per listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.parsing import half_precision, iso_date, parse_price, presence_flag
from rentscope.operators.dedupe import first_per_key
from rentscope.sources.schemas import CLEANED_COLUMNS, SNAPSHOT_COLUMNS, STORE_SOURCES

ARRIVAL_ORDER = ["source_file", "file_pos"]
ARRIVAL_COLUMNS = {"id", "source_file", "file_pos", "scraped_at"}


def station_field(stations: Column, slot: int, field: str) -> Column:
    """Field of the 1-based ``slot``-th station; null beyond the list or for a null list."""
    return F.get(stations, slot - 1).getField(field)


def flatten_item(df: DataFrame, slots: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Lift coordinates and the first ``slots`` stations into flat columns.

    Adds latitude, longitude and station_nameN, distance_to_stationN,
    station_typeN (1-based, source order). ``keep`` lists the other columns.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in ("coordinates", "nearestStations")]
    stations = F.col("nearestStations")
    cols = [F.col(c) for c in keep]
    cols += [F.col("coordinates.latitude").alias("latitude"), F.col("coordinates.longitude").alias("longitude")]
    cols += [station_field(stations, i, "name").alias(f"station_name{i}") for i in range(1, slots + 1)]
    cols += [station_field(stations, i, "distance").alias(f"distance_to_station{i}") for i in range(1, slots + 1)]
    cols += [station_field(stations, i, "types").alias(f"station_type{i}") for i in range(1, slots + 1)]
    return df.select(*cols)


def dedupe_listings(items: DataFrame) -> DataFrame:
    """The whole first item of each id in arrival order (file name, then position)."""
    return first_per_key(items, "id", ARRIVAL_ORDER, [c for c in SNAPSHOT_COLUMNS if c != "id"]).select(*SNAPSHOT_COLUMNS)


def clean_listings(items: DataFrame) -> DataFrame:
    """Clean raw scrape items into one typed row per listing.

    The first item of an id decides it, before any filter, so a later copy
    never replaces a first one that fails a rule. Then: a first station name,
    a room count and an update date are required; sizes default to 0 and
    bathrooms to 1; a listing without bedrooms must be a 'Studio'. Prices
    become numbers, the deposit a flag, station distances half floats and the
    two ISO timestamps calendar dates.
    """
    needed = [c for c in CLEANED_COLUMNS if c in SNAPSHOT_COLUMNS and c != "id"] + ["coordinates", "nearestStations"]
    first = first_per_key(items, "id", ARRIVAL_ORDER, needed)
    flat = flatten_item(first, keep=[c for c in needed if c not in ("coordinates", "nearestStations")] + ["id"])
    kept = flat.filter(
        F.col("station_name1").isNotNull()
        & (F.col("bedrooms").isNotNull() | F.col("bathrooms").isNotNull())
        & F.col("listingUpdateDate").isNotNull()
    )
    filled = kept.withColumns({
        "sizeSqFeetMin": F.coalesce(F.col("sizeSqFeetMin"), F.lit(0.0)),
        "sizeSqFeetMax": F.coalesce(F.col("sizeSqFeetMax"), F.lit(0.0)),
        "bathrooms": F.coalesce(F.col("bathrooms"), F.lit(1)),
    })
    studios = filled.filter(F.col("bedrooms").isNotNull() | F.col("propertyType").eqNullSafe("Studio"))
    typed = studios.withColumns({
        "price": parse_price(F.col("price")),
        "secondaryPrice": parse_price(F.col("secondaryPrice")),
        "deposit": presence_flag(F.col("deposit")),
        "listingUpdateDate": iso_date(F.col("listingUpdateDate")),
        "firstVisibleDate": iso_date(F.col("firstVisibleDate")),
        **{f"distance_to_station{i}": half_precision(F.col(f"distance_to_station{i}")) for i in (1, 2, 3)},
    })
    return typed.select(*CLEANED_COLUMNS)


def landing_rows(items: DataFrame, keep_arrival: bool = True) -> DataFrame:
    """Project raw items onto the 37 snake-case columns of the keyed store.

    Raw values pass through (prices stay text); coordinates and the first
    three stations are flattened to latitude, longitude, nameN, distanceN and
    station_typesN. With ``keep_arrival`` the file name and position lead.
    """
    stations = F.col("nearestStations")
    cols = [F.col("source_file"), F.col("file_pos")] if keep_arrival else []
    cols += [F.col(src).alias(dst) for dst, src in STORE_SOURCES]
    cols += [F.col("coordinates.latitude").alias("latitude"), F.col("coordinates.longitude").alias("longitude")]
    cols += [station_field(stations, i, "name").alias(f"name{i}") for i in (1, 2, 3)]
    cols += [station_field(stations, i, "distance").alias(f"distance{i}") for i in (1, 2, 3)]
    cols += [station_field(stations, i, "types").alias(f"station_types{i}") for i in (1, 2, 3)]
    return items.select(*cols)


def store_items(store: DataFrame) -> DataFrame:
    """Rows of the keyed store as raw items, each its listing's only one: the way back from :func:`landing_rows`."""
    stations = F.array(*[F.struct(F.col(f"name{i}").alias("name"), F.col(f"distance{i}").alias("distance"), F.col(f"station_types{i}").alias("types"))
                         for i in (1, 2, 3)])
    return store.select(
        *[F.col(dst).alias(src) for dst, src in STORE_SOURCES], F.lit("").alias("source_file"), F.lit(0).alias("file_pos"),
        F.struct("latitude", "longitude").alias("coordinates"), stations.alias("nearestStations"))
