"""Word loops inside documents: stretches that repeat themselves four times or more."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.hashing import WHITE, mix, row_pieces, text_buffer
from rentscope.llm.words import Words

#: A run holds its period at least so many times ...
MIN_PERIODS = 4
#: ... and at least so many words.
MIN_WORDS = 6
#: Words that the ends of a run's first and second period have in common at least, whatever the period.
_MIN_COMMON = MIN_WORDS - 1

RUNS = "array<struct<start: long, length: long, period: long>>"


def _rows_with_repeats(codes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Texts in which some ``_MIN_COMMON`` words in a row occur twice; only these can hold runs."""
    n = len(codes) - _MIN_COMMON + 1
    if n < 2:
        return np.zeros(0, np.int64)
    value = row[:n].astype(np.uint64)
    for k in range(_MIN_COMMON):
        value = mix(value * np.uint64(31) + codes[k : k + n].astype(np.uint64))
    inside = row[:n] == row[_MIN_COMMON - 1 :]
    value, row = value[inside], row[:n][inside]
    ordered = np.sort(value)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(twice, value), len(twice) - 1)
    return np.unique(row[twice[at] == value])


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, by doubling the compared length, and the common prefix of each with the one before.

    The last code must be unique.
    """
    n, width = len(codes), 1
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max(initial=0) < n - 1:
        key = ranks[-1] * (n + 1)
        key[: n - width] += ranks[-1][width:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1])
        width *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    common, left, right = np.zeros(n, np.int64), order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 2, -1, -1):
        equal = ranks[level][left] == ranks[level][right]
        step = equal * (1 << level)
        common[1:] += step
        left += step
        right += step
    return order, common


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run.

    ``codes`` may hold several texts, each ended by a code that occurs once.
    Suffix classes are united by decreasing common prefix, so that a class
    always holds the places where some words occur. Two places that become
    neighbours in a class, and lie no further apart than their common prefix
    allows, start two periods of a run. The run's first place is the one whose
    preceding words differ.
    """
    order, common = sorted_suffixes(codes)
    edges = np.flatnonzero(common >= _MIN_COMMON)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    places: dict[int, list[int]] = {}
    parent: dict[int, int] = {}

    def root(k: int) -> int:
        while (up := parent.get(k, k)) != k:
            parent[k] = k = parent.get(up, up)
        return k

    seeds = []
    suffixes, lengths = order.tolist(), common[edges].tolist()
    for edge, shared in zip(edges.tolist(), lengths):
        reach = shared // (MIN_PERIODS - 1)
        into, gone = root(edge - 1), root(edge)
        large = places.pop(into, None) or [suffixes[into]]
        small = places.pop(gone, None) or [suffixes[gone]]
        if len(large) < len(small):
            into, gone, large, small = gone, into, small, large
        parent[gone] = into
        last = len(small) - 1
        for k, place in enumerate(small):
            at = bisect_left(large, place)
            if at and place - large[at - 1] <= reach and (k == 0 or small[k - 1] < large[at - 1]):
                seeds.append((large[at - 1], shared, place - large[at - 1]))
            if at < len(large) and large[at] - place <= reach and (k == last or small[k + 1] > large[at]):
                seeds.append((place, shared, large[at] - place))
        if last == 0:
            large.insert(bisect_left(large, small[0]), small[0])
        else:
            large += small
            large.sort()
        places[into] = large
    return [(start, shared + period, period) for start, shared, period in seeds
            if shared + period >= MIN_WORDS and (start == 0 or codes[start - 1] != codes[start + period - 1])]


def _runs_of_rows(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of (text, start, length, period), in order; the start counts from the text's first word."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    chosen = _rows_with_repeats(codes, row)
    if not len(chosen):
        return np.zeros((0, 4), np.int64)
    sizes = bounds[chosen + 1] - bounds[chosen]
    firsts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.empty(sizes.sum() + len(chosen), np.int64)
    ends = firsts + sizes
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    joined[inside] = codes[np.isin(row, chosen)]
    joined[ends] = -1 - np.arange(len(chosen))
    runs = np.array(find_runs(joined), np.int64).reshape(-1, 3)
    which = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    runs = np.column_stack([chosen[which], runs[:, 0] - firsts[which], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for first, last in row_pieces(offsets):
            words = Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], WHITE)
            runs = _runs_of_rows(words.coded()[0], words.bounds)
            change = np.zeros(len(words) + 1, np.int64)
            start = words.bounds[runs[:, 0]] + runs[:, 1]
            np.add.at(change, start + runs[:, 3], 1)
            np.add.at(change, start + runs[:, 2], -1)
            kept = np.cumsum(change[:-1]) == 0
            ends = np.searchsorted(runs[:, 0], np.arange(last - first + 1)).astype(np.int32)
            columns = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, last - first), words.joined(kept).cast(pa.string()), pa.array(np.diff(words.bounds)),
                 pa.ListArray.from_arrays(pa.array(ends), columns)], names=["id", "text", "n_words", "runs"])


def collapse_loops(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find stretches of words that repeat themselves, and keep the first round of each.

    A run is a stretch of at least ``MIN_WORDS`` words that holds its smallest
    period ``MIN_PERIODS`` times or more and that no word beside it continues.
    Returns the id, the words outside all later rounds joined by one space,
    n_words (before), and the runs by start, then period, counted in words
    from 0. Words are what white space (ASCII) separates; case counts.

    Null, empty and blank texts give an empty text without runs. Every row is
    judged alone, so repeated rows and ids give repeated results. Texts are
    taken whole, a long one by itself. Other columns are not returned.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(_collapse, f"id {docs.schema[id_col].dataType.simpleString()}, text string, n_words long, runs {RUNS}")
    return found.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_words", "runs")


def loop_digests(collapsed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length = -F.col("longest.less")
    return collapsed.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(text_col, 256).alias("collapsed_sha256"))
