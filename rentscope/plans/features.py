"""Model inputs: train/test splits, seeded order and fitted feature transforms of processed listings."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.geodesy import CENTRE_LAT, CENTRE_LON
from rentscope.operators import profile as P
from rentscope.operators import sampling as S
from rentscope.operators import transforms as T
from rentscope.plans.geography import MAX_PRICE, processed

SEED = 42
TEST_SHARE = 0.2
VAL_SHARE = 0.15
ROW_KEYS = ["id", "borough", "zone"]
ONE_HOT_COLUMNS = [
    "bedrooms", "bathrooms", "zone", "borough", "propertyType", "furnishType", "NoiseClass", "letType",
    "deposit", "TFL1", "TFL2", "TFL3", "RAIL1", "RAIL2", "RAIL3",
]
DISTANCE_COLUMNS = ["distance_to_center", "distance_to_station1", "distance_to_station2", "distance_to_station3"]
# Rescaling of position around the centre: degrees of latitude and longitude per unit.
LAT_SCALE = 0.18
LON_SCALE = 0.35


def id_strata(rows: DataFrame) -> DataFrame:
    """Each distinct id with its stratum, the least borough name among its rows."""
    return rows.groupBy("id").agg(F.min("borough").alias("stratum"))


def train_test_ids(rows: DataFrame, fraction: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """(id, stratum, split) with an exact stratified 'test' share of ids; the rest 'train'."""
    return S.stratified_split(id_strata(rows), "stratum", fraction, seed)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed listings split 80/20 by id, stratified by borough, reproducibly (seed 42)."""
    return train_test_ids(processed(spark, data_dir))


def three_way_ids(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """(id, stratum, split) with 'test' (20%), then 'val' (15% of the rest) and 'train'."""
    first = train_test_ids(rows, TEST_SHARE, seed)
    rest = first.filter(F.col("split") == "train").select("id", "stratum")
    second = S.stratified_split(rest, "stratum", VAL_SHARE, seed + 1, test_label="val", rest_label="train")
    return first.filter(F.col("split") == "test").unionByName(second)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows eligible for the price networks (price under the cap)."""
    return processed(spark, data_dir).filter(F.col("price") < MAX_PRICE)


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed listings split about 68/12/20 by id into train, val and test, stratified by borough."""
    return three_way_ids(model_rows(spark, data_dir))


def with_split(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows with the ``split`` of their id.

    The ids are as many as the listings, so they are joined by sorting: a
    broadcast would pass them all through the driver.
    """
    return rows.join(ids.select("id", "split").hint("merge"), "id")


def run_split_stage(spark: SparkSession, processed_path: str, output_dir: str, fraction: float = TEST_SHARE, seed: int = SEED) -> None:
    """Stage entry point: write train and test tables with every processed column of their rows."""
    rows = spark.read.parquet(processed_path)
    labelled = with_split(rows, train_test_ids(rows, fraction, seed))
    for side in ("train", "test"):
        labelled.filter(F.col("split") == side).drop("split").write.mode("overwrite").parquet(f"{output_dir}/{side}")


def shuffle_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed rows in a seeded pseudo-random order, the same for any partitioning."""
    rows = processed(spark, data_dir).select(*ROW_KEYS)
    return S.seeded_positions(rows, "id", ["borough", "zone"], SEED).select("position", *ROW_KEYS)


def location_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "sin_angle": F.sin("angle_from_center"),
        "cos_angle": F.cos("angle_from_center"),
        "lat_scaled": (F.col("latitude") - F.lit(CENTRE_LAT)) / LAT_SCALE,
        "lon_scaled": (F.col("longitude") - F.lit(CENTRE_LON)) / LON_SCALE,
    })


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of the bearing and rescaled latitude and longitude of processed rows."""
    return location_columns(processed(spark, data_dir)).select(
        *ROW_KEYS, "angle_from_center", "sin_angle", "cos_angle", "lat_scaled", "lon_scaled")


def _with_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    return with_split(rows, three_way_ids(rows))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays of the categorical and binary model columns, categories learnt on train rows."""
    rows = _with_three_way(spark, data_dir)
    return T.one_hot_long(rows, rows.filter(F.col("split") == "train"), ONE_HOT_COLUMNS, ROW_KEYS)


def min_max_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four distance columns scaled to the training range, unclipped."""
    rows = _with_three_way(spark, data_dir)
    return T.min_max_scale(rows, rows.filter(F.col("split") == "train"), DISTANCE_COLUMNS).select(*ROW_KEYS, *DISTANCE_COLUMNS)


def yeo_johnson_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo–Johnson transform of rent fitted on train rows, standardised."""
    rows = _with_three_way(spark, data_dir)
    lam, m, s = T.fit_yeo_johnson(rows.filter(F.col("split") == "train"), "price")
    return rows.select(*ROW_KEYS, "price", F.lit(lam).alias("lambda"), T.yeo_johnson_column(F.col("price"), lam, m, s).alias("transformed"))


def box_cox_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box–Cox λ of positive train rents, halved, applied to every positive row."""
    rows = processed(spark, data_dir).filter(F.col("price") > 0)
    rows = with_split(rows, train_test_ids(processed(spark, data_dir)))
    lam = T.fit_box_cox(rows.filter(F.col("split") == "train"), "price")
    used = lam / 2
    return rows.select(*ROW_KEYS, "price", F.lit(lam).alias("lambda_fit"), F.lit(used).alias("lambda_used"),
                       T.box_cox_column(F.col("price"), used).alias("transformed"))


def price_density_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of rent for the train and test rows."""
    rows = processed(spark, data_dir)
    labelled = with_split(rows, train_test_ids(rows))
    return P.kernel_density(labelled, "price", "split", 200)


