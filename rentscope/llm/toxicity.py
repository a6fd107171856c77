"""Toxic passages: maximal scoring segments over word log-odds."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import read_table
from rentscope.session import save_table

#: Labelled documents that the model is fitted on, at most; drawn by a hash of their id.
MAX_LABELLED = 20_000
#: Every labelled document whose id hashes to 0 of so many folds is kept out of the fit.
FOLDS = 5
#: Weight of the Dirichlet prior, as a share of the sample; it gives every term the frequency it has in the whole sample.
PRIOR = 0.07
#: What every word takes off a passage, so that runs of neutral words end it.
STEP_DOWN = 1.2
#: Passages listed are those expected in at most so many clean documents of the same length.
MAX_EXPECTED = 0.05
#: Words whose weights a task remembers.
MAX_REMEMBERED = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")


class TermWeights:
    """Log-odds by hashed term in two arrays, which take 16 bytes a term."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def get(self, term: str) -> float | None:
        key = np.uint64(xxhash.xxh64_intdigest(term.encode("utf-8", "surrogatepass"), seed=42)).astype(np.int64)  # as Spark hashes it
        at = self.keys.searchsorted(key)
        return float(self.values[at]) if at < len(self.keys) and self.keys[at] == key else None


class ToxicityModel(NamedTuple):
    weights: TermWeights | dict[str, float]
    scale: float  # how fast high scores become rare in clean text
    log_chance: float  # log of the rate per word at which clean text reaches a score of 0
    slope: float
    intercept: float


def terms_of(word: str) -> tuple[str, ...]:
    """The word, then its beginnings, which stand in for inflected forms not seen in the sample."""
    return (word, *(f"{word[:n]}*" for n in (5, 4) if len(word) > n))


class _WordWeights(dict):
    """The log-odds of every word: its own, else those of its longest known beginning, else 0."""

    def __init__(self, weights: TermWeights | dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = found = next((w for t in terms_of(word) if (w := self.weights.get(t)) is not None), 0.0)
        return found


def segments(weights: Mapping[str, float], text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and all maximal scoring segments as (first word, end, score).

    A segment is maximal if no longer one scores more and none inside it
    does as well. Every segment knows the nearest earlier one that starts at
    a lower running total, the only kind it can join, so the scan takes
    linear time.
    """
    words = _WORD.findall((text or "").lower())
    found: list[tuple[int, int, float, float, int]] = []  # first word, end, running total before and after, earlier segment
    total = 0.0
    for at, word in enumerate(words):
        before, total = total, total + weights[word] - STEP_DOWN
        if total <= before:
            continue
        start, k = at, len(found) - 1
        while k >= 0:
            if found[k][2] >= before:
                k = found[k][4]
            elif found[k][3] >= total:
                break
            else:
                start, _, before, _, earlier = found[k]
                del found[k:]
                k = earlier
        found.append((start, at + 1, before, total, k))
    return len(words), [(a, b, after - before) for a, b, before, after, _ in found]


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct (term, next word) pairs: copies of a passage repeat its pairs, so they count once."""
    for batch in batches:
        seen = set()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = _WORD.findall((text or "").lower())
            for word, after in zip(words, [*words[1:], ""]):
                seen.update((term, after, toxic) for term in terms_of(word))
        yield pd.DataFrame(list(seen), columns=["term", "after", "toxic"])


def _log_odds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log-odds of each term in toxic against clean text, drawn in towards 0 by one standard deviation."""
    prior = PRIOR * (a + b)
    up, down = a + prior, b + prior
    with np.errstate(divide="ignore", invalid="ignore"):  # a sample of one term only
        odds = np.log(up / (up.sum() - up)) - np.log(down / (down.sum() - down))
    odds = np.sign(odds) * np.maximum(0, np.abs(odds) - np.sqrt(1 / up + 1 / down))
    return np.nan_to_num(odds, posinf=0.0, neginf=0.0)


def _log_sum(found: list[tuple[int, int, float]], scale: float) -> float:
    """Log of the summed exponentials of all scaled segment scores; 0 without segments."""
    best = scale * max((s for _, _, s in found), default=0.0)
    return best + math.log(sum(math.exp(scale * s - best) for _, _, s in found) or 1.0)


def _evidence(found: list[tuple[int, int, float]], n_words: int, model: ToxicityModel) -> float:
    """Log of 1 plus the odds of the segments against what chance makes in clean text of this length.

    It is 0 for a text without segments, however long or short.
    """
    if not found:
        return 0.0
    odds = _log_sum(found, model.scale) - model.log_chance - math.log(n_words)
    return max(odds, 0.0) + math.log1p(math.exp(-abs(odds)))


def _extreme_value_law(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Scale k and log c of P(best score <= x) = exp(-c n exp(-k x)), by greatest likelihood over clean documents.

    Documents without a segment only say that their best score is not above 0.
    """
    above = best[best > 0]
    if not len(above):
        return 1.0, -math.log(n_words.sum() + 1)
    low, high = 1e-3, 50.0
    for _ in range(60):
        k = (low * high) ** 0.5
        rare = n_words * np.exp(-k * best)
        low, high = (k, high) if 1 / k > above.mean() - (rare * best).sum() / rare.sum() else (low, k)
    return k, math.log(len(above) / (n_words * np.exp(-k * best)).sum())


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most MAX_LABELLED labelled documents outside the held-out fold.

    Terms get the log-odds of their distinct contexts in toxic against clean
    documents, shrunk by a Dirichlet prior. In clean text the best segment of
    n words then follows an extreme-value law, which is fitted to the clean
    documents. A logistic curve turns the evidence beyond it into a
    probability. Everything collected is bounded by the size of the sample.
    Without toxic or clean labels all scores are the share of toxic labels.
    Documents that repeat an id are all used, under the greatest label of the id.
    """
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = (usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    sample = save_table(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled")
    contexts = sample.select("text", "toxic").mapInPandas(_contexts, "term string, after string, toxic int").distinct()
    counts = contexts.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b")).select(
        F.xxhash64("term").alias("key"), "a", "b").toPandas()
    usable = counts["a"].any() and counts["b"].any()
    weights = TermWeights(counts["key"].to_numpy(), _log_odds(counts["a"].to_numpy(float), counts["b"].to_numpy(float))) if usable else {}
    clean = sample.where("toxic = 0").select(_best_udf(weights)("text").alias("s")).select("s.*").toPandas()
    law = ToxicityModel(weights, *_extreme_value_law(clean["best"].to_numpy(), clean["n_words"].clip(lower=1).to_numpy(float)), 0.0, 0.0)
    scored = sample.select("toxic", toxicity(F.col("text"), law)["evidence"].alias("evidence")).toPandas()
    slope, intercept = _logistic(scored["evidence"].tolist(), (scored["toxic"] == 1).tolist())
    return law._replace(slope=max(slope, 0.0), intercept=intercept)


def _logistic(x: list[float], y: list[bool]) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, with targets drawn in from 0 and 1 by one row each."""
    ones = sum(y)
    targets = [(ones + 1) / (ones + 2) if v else 1 / (len(y) - ones + 2) for v in y]
    slope, level = 0.0, math.log((ones + 0.5) / (len(y) - ones + 0.5))
    if not 0 < ones < len(y):
        return slope, level
    for _ in range(100):
        g0 = g1 = h00 = h01 = h11 = 1e-6
        for v, t in zip(x, targets):
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * v + level))))
            w = p * (1 - p) + 1e-9
            g0, g1, h00, h01, h11 = g0 + t - p, g1 + (t - p) * v, h00 + w, h01 + w * v, h11 + w * v * v
        det = h00 * h11 - h01 * h01
        up, more = (h00 * g1 - h01 * g0) / det, (h11 * g0 - h01 * g1) / det
        size = max(abs(up), abs(more), 1.0)
        slope, level = slope + up / size, level + more / size
        if size == 1.0 and abs(up) + abs(more) < 1e-6:
            break
    return slope, level


def _best_udf(weights: TermWeights | dict[str, float]):
    """Number of words and best segment score."""
    words = _WordWeights(weights)

    @F.pandas_udf("n_words long, best double")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [segments(words, text) for text in texts]
        return pd.DataFrame([(n, max((s for _, _, s in x), default=0.0)) for n, x in found], columns=["n_words", "best"])

    return search


def _segment_udf(model: ToxicityModel):
    words = _WordWeights(model.weights)

    @F.pandas_udf("n_words long, evidence double, score double, passages array<struct<start: int, end: int, score: double>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            n, found = segments(words, text)
            evidence = _evidence(found, n, model)
            score = 1 / (1 + math.exp(-max(-500.0, min(500.0, model.slope * evidence + model.intercept))))
            least = math.log(max(n, 1)) + model.log_chance - math.log(MAX_EXPECTED)
            out.append((n, evidence, score, [{"start": a, "end": b, "score": s} for a, b, s in found if model.scale * s >= least]))
        return pd.DataFrame(out, columns=["n_words", "evidence", "score", "passages"])

    return search


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """n_words, evidence, score (0 to 1) and the toxic passages of a text, by word positions.

    Null and empty texts have no words and the score of a text without any toxic term.
    """
    return _segment_udf(model)(text)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("found")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score under one half."""
    return docs.where(toxicity(F.col("text"), fit_toxicity(docs, labels))["score"] < 0.5)
