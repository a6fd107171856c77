"""Set phrases of each language, from one word index per part of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.hashing import LOWER, SliceHash, mix, text_buffer
from rentscope.llm.tables import read_table
from rentscope.llm.words import Words
from rentscope.session import save_table

MAX_WORDS = 5
MIN_COUNT = 100
#: Phrases returned of each language.
TOP = 2000
#: Bytes of text in one index, unless a single document is longer.
SHARD_BYTES = 32 << 20
#: The language of texts that state none.
UNKNOWN = "und"

#: Phrases end at these bytes ...
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", 10, 11, 12, 13]] = True
#: ... and words also at these.
_GAPS = _STOPS.copy()
_GAPS[[9, 32]] = True

#: counts holds the occurrences of each word; codes the text, as 1 + a word's place in words, with 0 where a phrase ends.
_SHARD = "lang string, words array<string>, counts array<long>, codes binary"


def _gathered(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for row in range(0, len(batch), 100):
            part = batch.slice(row, 100)
            held.append(part)
            size += part.nbytes
            if size >= shard_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def encode(text: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The codes of some texts, their different words, and how often each occurs."""
    data, offsets = text_buffer(text)
    data, offsets = LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    words = Words(data, offsets, _GAPS)
    codes, names = words.coded()
    piece = np.searchsorted(np.flatnonzero(_STOPS[data]), words.starts)
    new = np.ones(len(words), bool)
    new[1:] = piece[1:] != piece[:-1]
    new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    out = np.zeros(len(codes) + new.sum() + 1, np.int32)
    out[np.arange(len(codes)) + np.cumsum(new)] = codes + 1
    return out, names, np.bincount(codes, minlength=len(names))


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    for table in _gathered(batches, shard_bytes):
        langs = table["lang"].combine_chunks()
        for lang in langs.unique():
            codes, words, counts = encode(table["text"].filter(pc.equal(langs, lang)))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()]), one(words.cast(pa.string())), one(pa.array(counts, pa.int64())), pa.array([codes.tobytes()], pa.binary())],
                names=["lang", "words", "counts", "codes"])


def phrases(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One place and the number of occurrences of every phrase of one word, two words, up to ``longest``.

    All places stand in the order of the words found there, so a phrase is an
    interval of that order. The words before the places of an interval (its
    part of the Burrows-Wheeler transform) say which phrases extend it to the
    left, and where their intervals lie; the words behind it split it into its
    extensions to the right. Phrases grow to the right and to the left in
    turn, and never over a 0.
    """
    start = np.flatnonzero(codes)
    interval, intervals, width = np.zeros(len(start), np.int64), 1, 0
    for size in range(1, longest + 1):
        leftward = size % 2 == 1 and size > 1
        word = codes[start - 1 if leftward else start + width].astype(np.int64)
        inside = word > 0
        word, interval, start = word[inside], interval[inside], start[inside] - leftward
        key = word * intervals + interval if leftward else interval * (int(codes.max(initial=0)) + 1) + word
        order = np.argsort(key)
        key, start = key[order], start[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        interval, width = np.cumsum(new) - 1, size
        firsts = np.flatnonzero(new)
        intervals = len(firsts)
        yield start[firsts], np.diff(np.append(firsts, len(key)))


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """One hash for every code; code 0 gets one too."""
    data, offsets = text_buffer(pa.concat_arrays([pa.array([lang], pa.string()), words]))
    hashes = mix(SliceHash(data)(offsets[:-1], offsets[1:]))
    return mix(hashes ^ (hashes[:1] * np.uint64(3)))


def _pair_keys(hashes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(hashes[left] * np.uint64(3) + hashes[right]).view(np.int64)


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array, np.ndarray]]:
    for batch in batches:
        words, codes = batch.column("words"), batch.column("codes")
        for row in range(len(batch)):
            rest = {name: batch.column(name)[row] for name in batch.schema.names if name not in ("words", "codes")}
            yield rest, words[row].values, np.frombuffer(codes[row].as_buffer(), np.int32)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of words occurs in a shard."""
    for rest, words, codes in _shard_rows(batches):
        *_, (start, count) = phrases(codes, 2)
        keys = _pair_keys(_word_hashes(rest["lang"].as_py(), words), codes[start], codes[start + 1])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), rest["shard"].as_py())), pa.array(keys), pa.array(count)], names=["shard", "pair", "count"])


def linked_text(codes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The text without the words that no link holds, cut wherever two words aren't linked.

    ``linked`` says of every place but the last whether it is linked to the next.
    """
    after = np.append(linked, False)
    kept = after.copy()
    kept[1:] |= linked
    ends = ~after[kept]
    out = np.zeros(kept.sum() + ends.sum() + 1, np.int32)
    out[1 + np.arange(kept.sum()) + np.cumsum(ends) - ends] = codes[kept]
    return out


def _frequent_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often phrases occur in a shard, of those made of frequent pairs only."""
    for rest, words, codes in _shard_rows(batches):
        lang, frequent = rest["lang"].as_py(), np.sort(rest["pairs"].values.to_numpy())
        keys = _pair_keys(_word_hashes(lang, words), codes[:-1], codes[1:])
        linked = frequent[np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)] == keys
        text = linked_text(codes, linked & (codes[:-1] > 0) & (codes[1:] > 0))
        for size, (start, count) in enumerate(phrases(text, MAX_WORDS), 1):
            if size > 1:
                parts = [words.take(pa.array(text[start + k] - 1)) for k in range(size)]
                phrase = pc.binary_join_element_wise(*parts, " ")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), phrase, pa.array(count)], names=["lang", "phrase", "count"])


def _exact(*factors: Column) -> Column:
    """A product that may pass 64 bits."""
    product = factors[0].cast("decimal(19,0)")
    for factor in factors[1:]:
        product = product * factor.cast("decimal(19,0)")
    return product


def scored_cuts(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the counts and the score of its weakest cut into two parts.

    A cut scores floor(1000 * a * n / (l * r)), for a phrase that occurs a
    times and parts that occur l and r times among n words.
    """
    words = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                     F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    left = parts.select("lang", F.col("part").alias("left"), F.col("count").alias("l"))
    right = parts.select("lang", F.col("part").alias("right"), F.col("count").alias("r"))
    cut = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    cut = cut.withColumn("over", _exact(F.col("a") * 1000, F.col("n"))).withColumn("under", _exact(F.col("l"), F.col("r")))
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r", "n"))
    return cut.groupBy("lang", "phrase", "a").agg(weakest.alias("w")).select("lang", "phrase", "a", "w.l", "w.r", "w.n", "w.score")


def find_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The strongest set phrases of every language.

    Phrases are 2 to ``MAX_WORDS`` words in a row, A-Z lower-cased, without
    punctuation or line ends between them, that occur at least ``MIN_COUNT``
    times. One that always occurs inside the same longer phrase is left out.
    They are ranked by how much more often they occur than their parts would
    meet by chance, for the cut where that is least; ties go to the more
    frequent phrase, then by text. Returns lang, rank, phrase, a (its
    occurrences), l and r (those of its parts), n (words of the language) and
    score.

    Each shard's word index counts its phrases, and the counts are summed. The
    first pass sums pairs; the second looks only at places where every pair is
    frequent, as it is in any frequent phrase.

    Rows without a language count as ``und``, null texts as empty; repeated
    rows count again. Texts are taken whole. Other columns are not used.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = save_table(texts.mapInArrow(partial(_shards, shard_bytes=SHARD_BYTES), _SHARD).withColumn("shard", F.monotonically_increasing_id()), "word-shards")
    pairs = shards.select("shard", "lang", "words", "codes").mapInArrow(_pairs, "shard long, pair long, count long")
    # A pair has one row a shard, so no window holds more rows than there are shards.
    pairs = pairs.withColumn("total", F.sum("count").over(Window.partitionBy("pair"))).where(F.col("total") >= MIN_COUNT)
    of_shard = pairs.groupBy("shard").agg(F.collect_list("pair").alias("pairs"))
    found = shards.select("shard", "lang", "words", "codes").join(of_shard.hint("merge"), "shard").mapInArrow(_frequent_phrases, "lang string, phrase string, count long")
    found = save_table(found.groupBy("lang", "phrase").agg(F.sum("count").alias("a")).where(F.col("a") >= MIN_COUNT), "phrases")

    counts = shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("part")).agg(F.sum("w.counts").alias("count"))
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    parts = counts.where(F.col("count") >= MIN_COUNT).union(found.select("lang", "phrase", "a"))

    # A longer phrase never occurs more often, so a phrase is always inside it if both counts are equal.
    longer = found.where(F.size(F.split("phrase", " ")) > 2)
    inner = longer.select("lang", F.explode(F.array(F.regexp_replace("phrase", "^[^ ]+ ", ""), F.regexp_replace("phrase", " [^ ]+$", ""))).alias("phrase"), "a")
    scored = scored_cuts(found.join(inner, ["lang", "phrase", "a"], "left_anti"), parts, totals)

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    piece = F.pmod(F.xxhash64("phrase"), F.lit(64))
    leading = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", piece).orderBy(*best))).where(F.col("place") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set phrases of all documents, for each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))
