"""Clean scrape items continuously: the first item ever seen for an id decides it.

Each micro-batch keeps the first item per id in arrival order, drops ids
already decided by earlier micro-batches (the seen-id state), cleans the rest
and appends them to the cleaned table. Both the appended rows and the ids
they decide are written to folders named by the micro-batch number, so a
replayed micro-batch overwrites its own output instead of adding rows twice;
the state read for micro-batch ``e`` is only what batches before ``e`` wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.cleaning import ARRIVAL_ORDER, clean_listings
from rentscope.operators.dedupe import first_per_key
from rentscope.session import path_exists
from rentscope.sources.schemas import CLEANED_COLUMNS, SNAPSHOT_COLUMNS
from rentscope.streaming.upserts import item_stream


def _seen_before(spark: SparkSession, seen_root: str, epoch: int) -> DataFrame | None:
    if not path_exists(spark, seen_root):
        return None
    # A declared schema also reads a folder left by a run that stopped before its first row.
    seen = spark.read.schema("id long, epoch long").parquet(seen_root)
    return seen.filter(F.col("epoch") < epoch).select("id")


# Largest number of ids in one micro-batch that is broadcast to filter the seen-id state.
BROADCAST_BATCH_IDS = 2_000_000


def clean_micro_batch(spark: SparkSession, out_root: str, seen_root: str, broadcast_ids: int = BROADCAST_BATCH_IDS):
    """The ``foreachBatch`` function: decide new ids, clean their first items and append them.

    The seen-id state grows with every listing ever delivered, so it is not
    shuffled per micro-batch: when the batch's ids count under
    ``broadcast_ids`` they are broadcast and the state is only scanned.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        first = first_per_key(batch, "id", ARRIVAL_ORDER, [c for c in SNAPSHOT_COLUMNS if c != "id"]).select(*SNAPSHOT_COLUMNS).persist()
        seen = _seen_before(spark, seen_root, epoch)
        if seen is not None:
            ids = first.select("id")
            if ids.limit(broadcast_ids + 1).count() <= broadcast_ids:
                seen = seen.join(F.broadcast(ids), "id", "left_semi")
        fresh = first if seen is None else first.join(seen, "id", "left_anti")
        fresh = fresh.persist()
        clean_listings(fresh).write.mode("overwrite").parquet(f"{out_root}/epoch={epoch}")
        fresh.select("id").write.mode("overwrite").parquet(f"{seen_root}/epoch={epoch}")
        fresh.unpersist()
        first.unpersist()

    return apply


def start_clean_stream(spark: SparkSession, items_dir: str, out_root: str, state_root: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start the cleaning stream; with ``available_now`` it processes what has arrived and stops."""
    writer = (item_stream(spark, items_dir, files_per_batch).writeStream
              .foreachBatch(clean_micro_batch(spark, out_root, state_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_cleaned(spark: SparkSession, out_root: str) -> DataFrame:
    """The cleaned table written so far (all micro-batches)."""
    return spark.read.parquet(out_root).select(*CLEANED_COLUMNS)
