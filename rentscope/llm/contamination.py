"""Benchmark passages in documents, found by Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table
from rentscope.session import save_table

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many is part of a benchmark passage.
WORDS_PER_HIT = 20
#: Windows searched for at once. A larger benchmark is searched for in several passes.
TABLE_WINDOWS = 500_000

#: UTF-8 bytes outside 0-9, a-z and non-ASCII characters separate words; A-Z is lower-cased.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class WindowSearch:
    """Finds all word windows of one length at once.

    The last two words under the search position select a shift: how far the
    next possible end of a window lies. Only a shift of 0 opens the bucket of
    windows ending in those two words, and only a full comparison counts.
    """

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.skip), length - end)
            self.buckets[window[-self.block :]][window] = items

    def __call__(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        end, block, length, shift_of, skip = self.length, self.block, self.length, self.shifts.get, self.skip
        while end <= len(words):
            last = tuple(words[end - block : end])
            shift = shift_of(last, skip)
            if not shift:
                items = self.buckets[last].get(tuple(words[end - length : end]))
                if items is not None:
                    yield end - length, items
                shift = 1
            end += shift


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[list[tuple[tuple[bytes, ...], list[str]]]]:
    """Distinct windows with the items that hold them, in tables of at most TABLE_WINDOWS."""
    found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in items.select(F.col(id_col).cast("string"), text_col).distinct().toLocalIterator():
        words = words_of(text)
        for at in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            found[tuple(words[at : at + WINDOW_WORDS])].add(item)
        if len(found) >= TABLE_WINDOWS:
            yield [(k, sorted(x for x in v if x is not None)) for k, v in found.items()]
            found.clear()
    yield [(k, sorted(x for x in v if x is not None)) for k, v in found.items()]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _search(table: list[tuple[tuple[bytes, ...], list[str]]]) -> Callable[..., Column]:
    """A column function of (text, passages found so far) that adds those of one table."""
    searches: list[WindowSearch] = []

    @F.pandas_udf("n_words long, n_hit long, spans array<struct<start: int, end: int>>, items array<string>")
    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        if not searches:
            by_length: dict[int, dict] = defaultdict(dict)
            for window, items in table:
                by_length[len(window)][window] = items
            searches.extend(WindowSearch(n, windows) for n, windows in by_length.items())
        out = []
        for text, old_spans, old_items in zip(texts, earlier["spans"], earlier["items"]):
            words, spans, items = words_of(text), [(s["start"], s["end"]) for s in old_spans], set(old_items)
            for one in searches:
                for start, held in one(words):
                    spans.append((start, start + one.length))
                    items.update(held)
            spans = _joined(spans)
            out.append((len(words), sum(b - a for a, b in spans), [{"start": a, "end": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "spans", "items"])

    return search


def mark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", found_col: str = "passages") -> DataFrame:
    """Add the benchmark passages of every text: n_words, n_hit (words inside a passage),
    spans of word positions, and the ids of the items that hold them.

    A window is 13 consecutive words of an item; an item with fewer words is
    one window. Null and empty texts have no words. Items without an id are
    searched for but not listed. Windows are sent to the tasks in tables of
    bounded size. Each table but the last costs one more pass over the texts.
    """
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                    F.from_json(F.lit("[]"), "array<struct<start: int, end: int>>").alias("spans"),
                    F.array().cast("array<string>").alias("items"))
    docs = docs.withColumn(found_col, none)
    for table in benchmark_windows(items):
        docs = docs.withColumn(found_col, _search(table)(F.col(text_col), F.col(found_col)))
        if len(table) >= TABLE_WINDOWS:
            docs = save_table(docs, "passages")
    return docs


def is_contaminated(found: Column) -> Column:
    return (found["n_hit"] > 0) & (WORDS_PER_HIT * found["n_hit"] >= found["n_words"])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document, and whether they are enough to call it contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("passages")
    return mark_passages(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "passages.n_words", "passages.n_hit", F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found["items"]), 256).alias("items_sha256"), is_contaminated(found).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return mark_passages(docs, items, found_col="__passages").where(~is_contaminated(F.col("__passages"))).drop("__passages")
