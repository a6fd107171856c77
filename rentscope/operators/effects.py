"""Additive effects of categories on a number, such as the part of a rent that is due to its borough."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def additive_effects(rows: DataFrame, target: str, free: str, shrunk: Sequence[str]) -> dict[tuple[str, str | None], float]:
    """Effects by (column, value as text) whose sums come nearest to ``target``.

    They minimise the squared errors plus the squared effects of the
    ``shrunk`` columns; those of ``free`` are not held back, which makes the
    solution unique. Null is a value like any other. Spark sums up how often
    values meet, so the driver gets one number per pair of distinct values,
    however many rows there are.
    """
    names = [free, *shrunk]
    alike = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("total"))
    levels = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in names])
    pairs = (alike.select("n", "total", levels.alias("levels")).select("n", "total", "levels", F.explode("levels").alias("a"))
             .select("n", "total", "a", F.explode("levels").alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    place = {level: k for k, level in enumerate(tuple(r.a) for r in pairs if r.a == r.b)}
    together, totals = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in pairs:
        a, b = place[tuple(r.a)], place[tuple(r.b)]
        together[a, b] = r.n
        if a == b:
            totals[a] = r.total
    held = np.diag([float(name != free) for name, _ in place])
    return dict(zip(place, np.linalg.solve(together + held, totals).tolist())) if place else {}
