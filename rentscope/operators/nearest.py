"""The nearest places of a layer to each point, by distance on the WGS-84 ellipsoid."""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.geodesy import WGS84_A, WGS84_F, with_vincenty_miles

# Worker-side functions of this module travel by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Places sent to every task at once; a larger layer is searched in several such blocks.
BLOCK_PLACES = 20_000
#: Points compared with a block at once.
BLOCK_POINTS = 1_000
#: Straight lines through the earth order places as their surface distances do, to well under this share.
MARGIN = 1.01


def _in_space(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Cartesian metres of points on the ellipsoid's surface."""
    lat, lon, e2 = np.radians(latitude), np.radians(longitude), WGS84_F * (2 - WGS84_F)
    n = WGS84_A / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    return np.stack([n * np.cos(lat) * np.cos(lon), n * np.cos(lat) * np.sin(lon), n * (1 - e2) * np.sin(lat)], axis=1)


def _candidates(places: pd.DataFrame, key: str, k: int):
    """Keys of all places that may be among the ``k`` nearest of one block."""
    keys, spots = places[key].to_numpy(), _in_space(places["latitude"].to_numpy(float), places["longitude"].to_numpy(float))
    last = min(k, len(keys)) - 1

    @F.pandas_udf("array<bigint>")
    def near(latitude: pd.Series, longitude: pd.Series) -> pd.Series:
        out = []
        at = _in_space(latitude.to_numpy(float), longitude.to_numpy(float))
        for i in range(0, len(at), BLOCK_POINTS):
            apart = np.sqrt(sum((at[i:i + BLOCK_POINTS, None, axis] - spots[None, :, axis]) ** 2 for axis in range(3)))
            reach = np.partition(apart, last, axis=1)[:, last] * MARGIN if last >= 0 else np.zeros(len(apart))
            out.extend(keys[row <= most] for row, most in zip(apart, reach))
        return pd.Series(out, dtype=object)

    return near


def nearest_places(points: DataFrame, places: DataFrame, point_key: str, place_key: str, k: int = 3) -> DataFrame:
    """(point key, place key, distance in miles, rank) of the ``k`` nearest places, ties to the lesser key.

    Points and places need latitude and longitude. Places are compared in
    blocks of bounded size; candidates of all blocks are then measured exactly.
    """
    blocks = max(1, math.ceil(places.count() / BLOCK_PLACES))
    spots = places.select(place_key, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    found = []
    for i in range(blocks):
        block = places.select(place_key, "latitude", "longitude").where(F.pmod(F.xxhash64(place_key), F.lit(blocks)) == i).toPandas()
        near = _candidates(block, place_key, k)
        found.append(points.select(point_key, "latitude", "longitude", F.explode(near("latitude", "longitude")).alias(place_key)))
    pairs = reduce(DataFrame.union, found).join(spots, place_key)
    measured = with_vincenty_miles(pairs, "latitude", "longitude", "distance", F.col("_lat"), F.col("_lon"))
    rank = F.row_number().over(Window.partitionBy(point_key).orderBy("distance", place_key))
    return measured.select(point_key, place_key, "distance", rank.alias("rank")).where(F.col("rank") <= k)
