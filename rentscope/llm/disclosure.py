"""Personal data in texts, and the terms that give it away."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.minhash import near_duplicate_groups
from rentscope.llm.tables import read_table
from rentscope.session import save_table

KINDS = ("email", "ip", "card", "phone")
#: A term reveals a value if so many different documents hold both ...
MIN_CONTEXTS = 3
#: ... and they are at least this share of all documents that hold the term. For a value that many documents hold
#: anyway, the share has to lie as far up between the value's own share and 1.
MIN_SHARE = 0.5
#: Greatest probability that documents with the term hold the value by chance.
MAX_CHANCE = 0.001
#: Documents without a value that are added when its share is taken, as a small corpus says little about it.
PRIOR_DOCS = 100
#: Counts held at once while documents are summed up.
MAX_COUNTS = 200_000
#: Slots of the filter for candidate terms; it has this size however large the corpus is.
SLOTS = 1 << 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _email_spans(text: str) -> list[tuple[int, int]]:
    found, last = [], 0
    for m in _DOMAIN.finditer(text):  # from the @ outwards, so long words cost no rescans
        before = text[last : m.start()]
        start = last + len(before.rstrip(_LOCAL))
        if start < m.start():
            found.append((start, m.end()))
            last = m.end()
    return found


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every address, number and card, in order of start, then kind."""
    found = [(a, b, 0) for a, b in _email_spans(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), m.end(), 2))
    found += [(m.start(), m.end(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _slot(term: str) -> int:
    return zlib.crc32(term.encode("utf-8", "surrogatepass")) % SLOTS


def _lower(text: str) -> str:
    """Lower case with every letter at its old place; only the dotted capital I would become two."""
    return text.replace("\u0130", "i").lower()


def _terms(text: str) -> set[str]:
    """Distinct words outside email addresses, the only protected values that hold words."""
    words, at = set(), 0
    for start, end in _email_spans(text):
        words.update(_WORD.findall(_lower(text[at:start])))
        at = end
    return words.union(_WORD.findall(_lower(text[at:])))


def _inspect(texts: pd.Series) -> pd.DataFrame:
    out = []
    for text in texts:
        spans = personal_spans(text or "")
        out.append(([{"start": a, "end": b, "kind": k} for a, b, k in spans], list({text[a:b].lower() for a, b, _ in spans})))
    return pd.DataFrame(out, columns=["spans", "values"])


_INSPECTED = "spans array<struct<start: int, end: int, kind: string>>, values array<string>"


def _pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents that hold both a value and a term, by group of copies; documents without a copy are summed up at once."""
    def counted(pairs: Counter) -> pd.DataFrame:
        return pd.DataFrame([(v, t, _slot(t), None if g < 0 else g, n) for (v, t, g), n in pairs.items()],
                            columns=["value", "term", "slot", "copies", "n"]).astype({"copies": "Int64"})

    for batch in batches:
        pairs = Counter()
        for text, values, copies in zip(batch["text"], batch["values"], batch["copies"]):
            terms = _terms(text)
            for value in values:
                pairs.update((value, term, copies) for term in terms)
                if len(pairs) > MAX_COUNTS:
                    yield counted(pairs)
                    pairs = Counter()
        yield counted(pairs)


class _Wanted(dict):
    """Whether a word falls into a wanted slot, remembered per word."""

    def __init__(self, slots: np.ndarray):
        super().__init__()
        self.slots = np.zeros(SLOTS, bool)
        self.slots[slots] = True

    def __missing__(self, word: str) -> bool:
        self[word] = found = bool(self.slots[_slot(word)])
        return found


def _counter(slots: np.ndarray):
    """Documents that hold each wanted term, summed up within every batch."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted, total = _Wanted(slots), Counter()
            for text in batch["text"]:
                total.update(w for w in _terms(text or "") if wanted[w])
            yield pd.DataFrame(list(total.items()), columns=["term", "n"])

    return count


def _finder(slots: np.ndarray):
    """Every place of the wanted terms."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted, out = _Wanted(slots), []
            for doc, text in zip(batch["id"], batch["text"]):
                out += [(doc, m[0], m.start(), m.end()) for m in _WORD.finditer(_lower(text or "")) if wanted[m[0]]]
            yield pd.DataFrame(out, columns=["id", "term", "start", "end"])

    return find


def _slots(terms: DataFrame) -> np.ndarray:
    return terms.select("slot").distinct().toPandas()["slot"].to_numpy()


def _value_holders(inspected: DataFrame) -> DataFrame:
    """Return row, text, values and copies for documents with a value that enough documents hold.

    ``copies`` names the group of near-duplicates; it is -1 for a document without any.
    """
    held = inspected.select("row", F.explode("values").alias("value"))
    common = held.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_CONTEXTS)
    values = held.join(common, "value").groupBy("row").agg(F.collect_list(F.xxhash64("value")).alias("values"))
    holders = save_table(inspected.select("row", "text").where("text is not null").join(values, "row"), "value-holders")
    if holders.isEmpty():
        return holders.withColumn("copies", F.lit(-1).cast("long"))
    groups = save_table(near_duplicate_groups(holders, "row").select("row", "component_id"), "value-copies")
    copied = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id", F.col("component_id").alias("copies"))
    return holders.join(groups.join(copied, "component_id", "left").select("row", F.coalesce("copies", F.lit(-1)).alias("copies")), "row")


def _revealing_terms(texts: DataFrame, inspected: DataFrame) -> DataFrame | None:
    """Return term and slot of the words that give a value away; None if there are none."""
    holders = _value_holders(inspected)
    pairs = holders.select("text", "values", "copies").mapInPandas(_pair_up, "value long, term string, slot int, copies long, n long")
    together = save_table(
        pairs.groupBy("value", "term", "slot", "copies").agg(F.sum("n").alias("n")).groupBy("value", "term", "slot").agg(
            F.sum("n").alias("docs"), F.sum(F.when(F.col("copies").isNull(), F.col("n")).otherwise(1)).alias("contexts"))
        .where(F.col("contexts") >= MIN_CONTEXTS), "revealing")
    if together.isEmpty():
        return None
    total = texts.select("text").mapInPandas(_counter(_slots(together)), "term string, n long").groupBy("term").agg(F.sum("n").alias("total"))
    usual = holders.select(F.explode("values").alias("value")).groupBy("value").agg((F.count("*") / (inspected.count() + PRIOR_DOCS)).alias("usual"))
    revealing = together.join(total, "term").join(usual, "value").where(
        (F.col("docs") >= (MIN_SHARE + (1 - MIN_SHARE) * F.col("usual")) * F.col("total")) & (F.pow("usual", "contexts") <= MAX_CHANCE))
    revealing = save_table(revealing.select("term", "slot").distinct(), "revealing")
    return None if revealing.isEmpty() else revealing


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return id and spans (start, end, kind) in code points: personal data and revealing terms.

    Email addresses, IP addresses, card and phone numbers are found by
    pattern. The whole corpus then shows which words give a value away: a
    word that several different documents hold together with one value,
    however far apart, and that seldom occurs without it, is a span of kind
    ``term`` wherever it occurs. Near-duplicates count as one document.

    Null texts are empty. Rows need an id to be given terms; without one they
    keep their pattern spans. Rows that repeat an id share their terms.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    inspected = save_table(texts.select("id", "text", F.pandas_udf(_inspect, _INSPECTED)("text").alias("x")).select(
        F.monotonically_increasing_id().alias("row"), "id", "x.*", F.when(F.size("x.values") > 0, F.col("text")).alias("text")), "personal")
    revealing = _revealing_terms(texts, inspected)
    if revealing is None:
        return inspected.select(F.col("id").alias(id_col), "spans")
    seen = texts.where("id is not null").mapInPandas(_finder(_slots(revealing)), "id long, term string, start int, end int")
    terms = (seen.join(revealing.select("term"), "term").groupBy("id")
             .agg(F.collect_set(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms")))
    return inspected.join(terms, "id", "left").select(
        F.col("id").alias(id_col), F.concat("spans", F.coalesce("terms", F.array().cast("array<struct<start: int, end: int, kind: string>>"))).alias("spans"))


def sanitise(text: str | None, spans: list[tuple[int, int, str]]) -> str:
    """Generalise personal data to its kind, and remove revealing terms."""
    out, at = [], 0
    for start, end, kind in sorted(spans):
        if end > at:
            out += [(text or "")[at:max(at, start)], "" if kind == "term" else f"[{kind.upper()}]"]
            at = end
    return "".join([*out, (text or "")[at:]])


def _summary(rows: pd.Series) -> pd.DataFrame:
    order = {kind: k for k, kind in enumerate((*KINDS, "term"))}
    out = []
    for spans in rows:
        spans = sorted(((s["start"], order[s["kind"]], s["end"], s["kind"]) for s in spans))
        lines = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        base = [line for line in lines if not line.startswith("term")]
        counts = [sum(s[3] == kind for s in spans) for kind in KINDS]
        out.append((*counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(lines)))
    return pd.DataFrame(out, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def document_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    summary = F.pandas_udf(_summary, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    return find_disclosures(read_table(spark, data_dir, "documents")).select("doc_id", summary("spans").alias("s")).select("doc_id", "s.*")
