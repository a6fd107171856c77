"""Repeated passages across a corpus, by sorting sparse suffixes and inducing the rest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.hashing import SliceHash, mix, row_pieces, text_buffer
from rentscope.llm.tables import read_table
from rentscope.session import save_table

#: A passage of so many bytes that starts earlier in the corpus is a repeat.
PASSAGE_BYTES = 100
#: Bytes that name an anchor.
NAME_BYTES = 32
#: Bytes looked at together. Longer texts are cut into overlapping parts.
PART_BYTES = 1 << 20
#: A run of passages around an anchor is at most this long.
_RUN = PASSAGE_BYTES - NAME_BYTES + 1
#: The low bits of a ranked name hold its place in the part.
_PLACES = np.uint64(2 * PART_BYTES - 1)


def anchored_runs(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut all passages into runs that hang on one anchor.

    The anchor of a passage is the leftmost place in it with the least name
    hash, so equal passages have equal anchors wherever they occur, and
    neighbouring passages mostly share theirs. ``valid`` marks where a passage
    may start. Returns per run: first passage, number of passages, name, and
    a hash of all its bytes.
    """
    hashed = SliceHash(data)
    names = mix(hashed.windows(NAME_BYTES))
    ranked = (names & ~_PLACES) | np.arange(len(names), dtype=np.uint64)
    width, least = 1, ranked
    while 2 * width <= _RUN:  # least over 2, 4, 8 ... places, then over the whole run
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (_RUN - width)], least[_RUN - width :])
    anchor = (least & _PLACES).astype(np.int64)
    starts = np.flatnonzero(valid[: len(anchor)])
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (anchor[starts[1:]] != anchor[starts[:-1]])
    first = starts[new]
    count = np.diff(np.append(np.flatnonzero(new), len(starts)))
    return first, count, names[anchor[first]], mix(hashed(first, first + count + PASSAGE_BYTES - 1))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of (document ids, bytes, offsets, byte position of each document's piece)."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        row = 0
        while row < len(batch):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART_BYTES, side="right")) - 1)
            last = min(last, len(batch))
            if last > row + 1 or offsets[last] - offsets[row] <= PART_BYTES:
                yield batch.column(0).slice(row, last - row), data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], np.zeros(last - row, np.int64)
            else:
                for at in range(offsets[row], offsets[last] - PASSAGE_BYTES + 1, PART_BYTES):
                    part = data[at : min(at + PART_BYTES + PASSAGE_BYTES - 1, offsets[last])]
                    yield batch.column(0).slice(row, 1), part, np.array([0, len(part)]), np.array([at - offsets[row]])
            row = last


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, data, offsets, skipped in _parts(batches):
        if len(data) < PASSAGE_BYTES:
            continue
        rows = np.repeat(np.arange(len(ids)), np.diff(offsets))
        valid = np.arange(len(data)) + PASSAGE_BYTES <= offsets[1:][rows]
        first, count, name, whole = anchored_runs(data, valid)
        row = rows[first]
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row)), pa.array((first - offsets[row] + skipped[row]) * 128 + count),
             pa.array(name.view(np.int64)), pa.array(whole.view(np.int64))], names=["id", "run", "name", "whole"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start and hash of every passage in the given runs of each text."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        ends, packed = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
        for a, b in row_pieces(offsets, PART_BYTES):
            hashes = mix(SliceHash(data[offsets[a] : offsets[b]]).windows(PASSAGE_BYTES))
            row, runs = np.repeat(np.arange(a, b), np.diff(ends[a : b + 1])), packed[ends[a] : ends[b]]
            counts = runs & 127
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            row, start = np.repeat(row, counts), np.repeat(runs >> 7, counts) + steps
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(hashes[start + offsets[row] - offsets[a]].view(np.int64))],
                names=["id", "start", "hash"])


_CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>"


def _cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    out = []
    for text, packed in zip(texts, runs):
        data = (text or "").encode("utf-8", "surrogatepass")
        spans: list[list[int]] = []
        for run in np.sort(np.asarray(packed)).tolist() if packed is not None else ():
            start, end = run >> 7, (run >> 7) + (run & 127) + PASSAGE_BYTES - 1
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        kept, at = hashlib.sha256(), 0
        for start, end in spans:
            kept.update(data[at:start])
            at = end
        kept.update(data[at:])
        out.append((len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest(), [{"start": a, "end": b} for a, b in spans]))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every byte covered by a 100-byte passage that starts earlier in the corpus.

    Documents are ordered by id. Returns id, n_bytes (UTF-8), n_removed,
    n_spans, kept_sha256 of what remains, and the byte spans themselves.

    Only anchored suffixes are sorted, about one for 35 bytes; Spark's sorted
    shuffle keeps them on disk. Suffixes whose name is unique can't repeat and
    drop out at once. Next to each other in the order, equal runs of passages
    are repeats of the first one. Where one name is followed or preceded by
    different bytes, the passages of the first run of each kind are induced
    from it and compared one by one.

    Null and short texts have no passages. Rows without an id lose nothing.
    Ids are expected once; if one repeats, passages shared by its rows count
    as repeats in each of them.
    """
    cut_out = F.pandas_udf(_cut, _CUT)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = texts.where("id is not null")
    runs = known.mapInArrow(_runs, "id long, run long, name long, whole long")
    same_name = Window.partitionBy("name")
    before = F.lag("whole").over(same_name.orderBy("whole", "id", "run"))
    ranked = runs.select("id", "run", "whole", before.alias("before"), F.max("whole").over(same_name).alias("greatest"))
    repeats = F.coalesce(F.col("before") == F.col("whole"), F.lit(False))
    ranked = save_table(ranked.select("id", "run", repeats.alias("repeats"), (F.col("before").isNotNull() | (F.col("greatest") != F.col("whole"))).alias("open"))
                        .where("repeats or open"), "repeats")

    opened = ranked.where("not repeats").groupBy("id").agg(F.collect_list("run").alias("runs"))
    passages = known.join(opened.hint("merge"), "id").mapInArrow(_passages, "id long, start long, hash long")
    earlier = F.lag("start").over(Window.partitionBy("hash").orderBy("id", "start"))
    single = passages.withColumn("earlier", earlier).where("earlier is not null").select("id", (F.col("start") * 128 + 1).alias("run"))
    cuts = ranked.where("repeats").select("id", "run").union(single).groupBy("id").agg(F.collect_list("run").alias("runs"))
    cut = known.join(cuts.hint("merge"), "id", "left").union(texts.where("id is null").withColumn("runs", F.lit(None).cast("array<long>")))
    return cut.select(F.col("id").alias(id_col), cut_out("text", "runs").alias("c")).select(id_col, "c.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one, or it itself, already holds."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
