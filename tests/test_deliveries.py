"""Streams over many small delivery files, made up for these tests."""

from __future__ import annotations

import json
import os
from rentscope.streaming.clean import start_clean_stream


def _deliver(folder: str, files: int) -> None:
    os.makedirs(folder)
    for k in range(files):
        with open(f"{folder}/{k}.json", "w", encoding="utf-8") as out:
            json.dump([{"id": k, "price": "£2,000 pcm", "scraped_at": "2026-03-02T06:00:00.000000Z"}], out)
        os.utime(f"{folder}/{k}.json", (1_700_000_000 + k,) * 2)


def test_small_deliveries_are_cleaned_together(spark, tmp_path):
    _deliver(f"{tmp_path}/items", 5)
    start_clean_stream(spark, f"{tmp_path}/items", f"{tmp_path}/out", f"{tmp_path}/seen", f"{tmp_path}/checkpoint").awaitTermination()
    seen = spark.read.parquet(f"{tmp_path}/seen")
    assert {(r.id, r.epoch) for r in seen.collect()} == {(k, 0) for k in range(5)}
