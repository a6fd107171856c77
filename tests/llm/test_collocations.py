"""Set phrases against brute force on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from rentscope.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, shard long"


def _rows() -> list[tuple]:
    rng = random.Random(7)
    rows = [(None, "en"), ("", "en"), ("", None), (".,\n", "xx"), ("one two", "zz"), ("no stop " * 5000, "long")]
    for i in range(600):
        words = rng.choices("of the in old mill by river town a hall".split(), k=30)
        at = rng.randrange(25)
        words[at : at + 4] = rng.choice([["Grand", "Old", "Duke", "of"], ["red", "kite"], ["red", "kite", "in", "flight,"], ["à", "La", "carte."]])
        rows.append((" ".join(words).replace("by", "by,\t"), ["en", "fr", None, "und"][i % 4]))
    return rows + rows[:50]


def _want(rows, top):
    counts, totals, want = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= 100 and len(p) > 1}
        inner = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= found[p[i : i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p), found[p[:k]], found[p[k:]]))
        want += [(lang, i, p, -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(want)


@pytest.mark.parametrize(("shard_bytes", "top"), [(32 << 20, 2000), (3000, 4)])
def test_phrases_of_every_language(spark, monkeypatch, shard_bytes, top):
    """Small shards give the same phrases. The extra columns have names that the operator uses itself."""
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    rows = _rows()
    docs = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in collocations.find_collocations(docs, top=top).collect())
    assert got == _want(rows, top) and len(got) >= 8


def test_no_phrases(spark):
    docs = spark.createDataFrame([(1, "of the", None, "x", 1)], SCHEMA)
    assert collocations.find_collocations(docs).count() == 0
    assert collocations.find_collocations(docs.where("false")).count() == 0


def test_products_beyond_64_bits(spark):
    """Made-up counts of a corpus far larger than any test could hold."""
    a, left, right, n = 9_000_000_000, 7_000_000_000_000, 80_000_000_011, 10**15
    phrases = spark.createDataFrame([("en", "new town", a)], "lang string, phrase string, a long")
    parts = spark.createDataFrame([("en", "new", left), ("en", "town", right)], "lang string, part string, count long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert collocations.scored_cuts(phrases, parts, totals).first().score == 1000 * a * n // (left * right)
