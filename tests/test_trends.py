"""Time on the market, the rent index and store changes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from rentscope.operators.cleaning import landing_rows
from rentscope.operators.effects import additive_effects
from rentscope.sources.tables import read_table


def test_effects_minimise_errors(spark):
    rng = random.Random(5)
    rows = [(rng.choice("xyz"), rng.choice(["a", "b", None]), rng.randrange(4), rng.random()) for _ in range(200)]
    got = additive_effects(spark.createDataFrame(rows, "month string, kind string, rooms int, y double"), "y", "month", ["kind", "rooms"])
    levels = sorted({(n, None if v is None else str(v)) for r in rows for n, v in zip(("month", "kind", "rooms"), r)}, key=repr)
    seen = [[float((n, None if v is None else str(v)) in zip(("month", "kind", "rooms"), (None if x is None else str(x) for x in r)))
             for n, v in levels] for r in rows]
    held = [[float(a == b and a[0] != "month") for b in levels] for a in levels]
    want = np.linalg.lstsq(np.array(seen + held), np.array([r[3] for r in rows] + [0.0] * len(levels)), rcond=None)[0]
    assert set(got) == set(levels) and np.allclose([got[x] for x in levels], want)
    assert additive_effects(spark.createDataFrame([], "month string, kind string, y double"), "y", "month", ["kind"]) == {}
