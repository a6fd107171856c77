"""Readers for the tables a job starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources.schemas import RAW_ITEM, SNAPSHOT_COLUMNS

# An item inside a delivery file may carry the time it was scraped.
FILE_ITEM = T.StructType(RAW_ITEM.fields + [T.StructField("scraped_at", T.TimestampType())])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape items with their delivery file and position, in the declared column order."""
    return read_table(spark, data_dir, "listing_snapshots").select(*SNAPSHOT_COLUMNS)


def _no_scheme(uri: Column) -> Column:
    """A file's address as plain text, however many slashes follow its scheme."""
    return F.url_decode(F.replace(F.regexp_replace(uri, "^[A-Za-z][A-Za-z0-9+.-]*:/+", "/"), F.lit("+"), F.lit("%2B")))


def read_item_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Read delivery files, each one JSON array of items, with file name and position.

    Every file under ``root`` matching ``glob`` is one array. The array
    position is kept as ``file_pos`` and the path relative to ``root`` as
    ``source_file``, which together give the arrival order. The item schema is
    declared, never inferred; missing fields are null. A file that is not a
    valid JSON array of such items fails the job.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    folder = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri().toString()
    body = F.regexp_replace("value", r"^[\s\uFEFF]+|\s+$", "")
    items = F.when(body.startswith("[") & body.endswith("]"), F.from_json(body, T.ArrayType(FILE_ITEM), {"mode": "FAILFAST"}))
    raw = (
        spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob).text(root)
        .select(F.substring(_no_scheme(F.col("_metadata.file_path")), F.length(_no_scheme(F.lit(folder))) + 2, F.lit(2**31 - 1)).alias("source_file"),
                F.coalesce(items, F.raise_error(F.concat(F.lit("not a JSON array: "), F.col("_metadata.file_path")))).alias("items"))
    )
    return (
        raw.select("source_file", F.posexplode("items").alias("file_pos", "item"))
        .select(F.col("item.id").alias("id"), "source_file", F.col("file_pos").cast("int"), F.col("item.scraped_at").alias("scraped_at"),
                *[F.col(f"item.{f.name}").alias(f.name) for f in RAW_ITEM.fields if f.name != "id"])
        .select(*SNAPSHOT_COLUMNS)
    )
