"""Market reports, rejected listings and repost groups against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import statistics

import numpy as np
import pytest

from tests.conftest import data_dir

from rentscope.operators.cleaning import clean_listings, dedupe_listings, landing_rows, store_items
from rentscope.sources.tables import read_snapshots, read_table


def _price(text):
    digits = re.sub("[^0-9]", "", (text or "").split(" ")[0])
    return int(digits) if digits else None


def test_store_rows_clean_like_the_items_they_came_from(spark):
    first = dedupe_listings(read_snapshots(spark, data_dir("odd")))
    back = clean_listings(store_items(landing_rows(first, keep_arrival=False)))
    want = clean_listings(first)
    assert want.count() > 0 and back.exceptAll(want).isEmpty() and want.exceptAll(back).isEmpty()
