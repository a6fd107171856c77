"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.components import connected_components
from rentscope.llm.hashing import mix, row_pieces, text_buffer, word_hashes
from rentscope.llm.tables import read_table
from rentscope.session import save_table

SHINGLE_WORDS = 5
#: Two documents are linked from this many hundredths of shared shingles on.
MIN_SHARED_PERCENT = 75
PERMUTATIONS = 64
#: Signature values in a band; both ends of a permutation count, so there are 32 bands.
BAND_VALUES = 4
#: Candidates compared in one task at once; larger groups are compared block by block.
BLOCK_DOCS = 4096

_RNG = np.random.default_rng(75)
_FACTORS = _RNG.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles and their number per row, repeats included.

    A row of fewer words is one shingle; a row without words has none.
    """
    words, counts = word_hashes(data, offsets)
    total = len(words)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - (np.arange(total) - first)  # words from here to the row's end
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    value = np.zeros(total, np.uint64)
    for k in range(SHINGLE_WORDS):
        value = mix(value + np.where(left > k, padded[k : k + total], np.uint64(k + 1)))
    whole = (left >= SHINGLE_WORDS) | (np.arange(total) == first)
    return value[whole], np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)


def min_max_signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row per document: the least and greatest value under every permutation."""
    out = np.zeros((len(counts), 2 * PERMUTATIONS), np.uint32)
    full = counts > 0
    starts = (np.cumsum(counts) - counts)[full]
    if len(starts):
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        for k in range(PERMUTATIONS):
            y = x * _FACTORS[k] + _SHIFTS[k]
            out[full, 2 * k] = np.minimum.reduceat(y, starts)
            out[full, 2 * k + 1] = np.maximum.reduceat(y, starts)
    return out


def shingle_sets(shingles: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingles of each document."""
    return [np.unique(x) for x in np.split(shingles, np.cumsum(counts)[:-1])] if len(counts) else []


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffer(batch.column(1))
        for a, b in row_pieces(offsets):
            shingles, counts = shingle_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            signatures = min_max_signatures(shingles, counts).reshape(b - a, -1, BAND_VALUES).astype(np.uint64)
            bands = np.zeros(signatures.shape[:2], np.uint64) + np.arange(signatures.shape[1], dtype=np.uint64)
            for k in range(BAND_VALUES):
                bands = mix(bands + signatures[:, :, k])
            sets = shingle_sets(shingles, counts)
            keys = np.array([[mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(s) if len(s) else 0] for s in sets], np.uint64).reshape(-1, 2)
            values = pa.array(bands.reshape(-1).view(np.int64))
            ends = pa.array(np.arange(b - a + 1, dtype=np.int32) * bands.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[:, 0].view(np.int64)),
                 pa.array(keys[:, 1].view(np.int64)), pa.ListArray.from_arrays(ends, values)],
                names=["id", "n_shingles", "key_sum", "key_xor", "bands"])


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= MIN_SHARED_PERCENT * (len(a) + len(b) - shared)


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Components of one group of candidates, as links from each document to its component's least id.

    Documents reached so far are expanded one by one against those not yet
    reached, so a group of like documents costs about one comparison each.
    """
    ids = group["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    data, offsets = text_buffer(pa.array(group["text"].to_numpy()[order], pa.large_string()))
    signatures, sets = [], []
    for a, b in row_pieces(offsets):
        shingles, counts = shingle_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        signatures.append(min_max_signatures(shingles, counts))
        sets += shingle_sets(shingles, counts)
    signatures = np.concatenate(signatures)
    sizes = np.array([len(s) for s in sets])
    # Four deviations below the agreement expected of a pair that is just similar enough.
    p = MIN_SHARED_PERCENT / 100
    least = (p - 4 * (p * (1 - p) / signatures.shape[1]) ** 0.5) * signatures.shape[1]
    rest, out = np.arange(len(ids)), []
    while len(rest):
        root, rest, queue = rest[0], rest[1:], deque([rest[0]])
        while queue and len(rest):
            at = queue.popleft()
            agree = (signatures[rest] == signatures[at]).sum(axis=1)
            near = (agree >= least) & (100 * np.minimum(sizes[rest], sizes[at]) >= MIN_SHARED_PERCENT * np.maximum(sizes[rest], sizes[at]))
            found = [i for i in rest[near] if _linked(sets[at], sets[i])]
            if found:
                queue.extend(found)
                out += [(ids[i], ids[root]) for i in found]
                rest = rest[~np.isin(rest, found)]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles, directly or through others.

    Returns id, n_shingles (distinct), component_id (least id reachable) and
    kept (the id is its component's least). Other columns are not read.

    1. Each text gets its exact shingle-set key and a min-max signature: both
       ends of every permutation, so 64 permutations give 128 values.
    2. Documents with equal sets fold into one representative.
    3. Representatives that agree in a band are candidates. Their groups are
       compared on full shingle sets, large groups block against block.

    Texts that are null, empty or white space have no shingles and stay
    alone. Rows that repeat an id are one document. A row without an id
    comes back alone, with a null component, and is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = save_table(texts.mapInArrow(_describe, "id long, n_shingles long, key_sum long, key_xor long, bands array<long>"), "signatures")
    key = ["key_sum", "key_xor", "n_shingles"]
    classes = save_table(described.where("id is not null and n_shingles > 0").groupBy(*key)
                         .agg(F.min("id").alias("rep"), F.min("bands").alias("bands")), "shingle-sets")
    folded = (described.where("id is not null and n_shingles > 0").join(classes.select(*key, "rep"), key)
              .where("id != rep").select(F.col("id").alias("a"), F.col("rep").alias("b")))
    links = folded.union(_compared_links(texts, classes))
    found = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")
    component = F.coalesce("component", "id")
    return (described.select("id", "n_shingles").join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def _compared_links(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between representatives, confirmed on their shingle sets."""
    posted = classes.select("rep", F.explode("bands").alias("band"))
    buckets = posted.groupBy("band").agg(F.min("rep").alias("least"), F.count("*").alias("n")).where("n > 1")
    near = posted.join(buckets, "band").where("rep != least").select("rep", "least")
    groups = save_table(connected_components(near, "rep", "least"), "candidates")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    # With several blocks, each document goes to every pair that holds its own block.
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))),
                        lambda k: F.struct(F.least(k, F.col("mine")).alias("i"), F.greatest(k, F.col("mine")).alias("j")))
    dealt = (groups.join(blocks, "component").withColumn("mine", mine)
             .select(F.col("node").alias("id"), "component", F.explode(pairs).alias("pair")))
    return (texts.join(dealt.hint("merge"), "id").groupBy("component", "pair.i", "pair.j")
            .applyInPandas(lambda group: _compare(group[["id", "text"]].drop_duplicates("id")), "a long, b long"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, and every row without an id."""
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
