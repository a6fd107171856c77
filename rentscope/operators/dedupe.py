"""Keep one row per key by an explicit arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None, latest: bool) -> DataFrame:
    columns = list(columns) if columns is not None else [c for c in df.columns if c != key]
    columns = [c for c in columns if c != key]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if latest else F.min_by
    return df.groupBy(key).agg(pick(payload, ordering).alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def first_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The whole first row of every key in ``order`` (ascending).

    A grouped ``min_by`` rather than a ranking window: the aggregate combines
    on the map side, so a key delivered many times ships one candidate per
    partition instead of every copy, and a hot key cannot pin one task.
    Identical copies are interchangeable, so ties between them do not matter.
    """
    return _pick(df, key, order, columns, latest=False)


def last_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The whole last row of every key in ``order``; see :func:`first_per_key`."""
    return _pick(df, key, order, columns, latest=True)
