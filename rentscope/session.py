"""Session construction and the shared work folder used to cut lineage."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "rentscope", shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and a UTC clock.

    On a cluster leave ``master`` as None so spark-submit decides. The web UI
    stays off: jobs are batch stages, not interactive sessions.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stage tables, model files and store versions go here so that any executor
    can read them after another one is lost. Without that setting the
    session's warehouse folder (shared storage on a cluster) is used, never
    a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_rentscope_work"
    return str(path).rstrip("/")


def stage_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark), "rentscope", *parts])


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return None if line is None else str(line).strip()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file; create() with overwrite replaces it whole."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of input paths with their total size, file count and modification time.

    Used to key saved stage tables, so a stage is rebuilt when an input changes.
    """
    h = hashlib.sha1()
    for p in paths:
        h.update(p.encode())
        fs, jpath = _fs(spark, p)
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


#: Part of every saved stage's name. Raise it when a rule that shapes stage tables changes.
STAGE_VERSION = 2


def saved_stage(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """Return a stage table saved under the work folder, building it when absent.

    ``build`` returns the stage DataFrame. It is written to a fresh attempt
    folder and only then named in the completion marker, so a stopped run
    leaves nothing that looks finished; a rerun writes a new attempt.
    """
    base = stage_path(spark, "stages", f"{name}-v{STAGE_VERSION}-{input_fingerprint(spark, inputs)}")
    marker = base + "/_COMPLETE"
    attempt = read_marker(spark, marker)
    if attempt:
        return spark.read.parquet(f"{base}/{attempt}")
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    build().write.mode("overwrite").parquet(f"{base}/{attempt}")
    write_marker(spark, marker, attempt)
    return spark.read.parquet(f"{base}/{attempt}")


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was
    running, and later steps that use the table twice don't compute it twice.
    """
    path = stage_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
