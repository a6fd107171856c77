"""Word loops against brute force on small made-up documents."""

from __future__ import annotations

import random

import numpy as np

from rentscope.llm.periods import collapse_loops, find_runs, loop_digests


def _want(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[at : end + period]
            if len(run) >= max(6, 4 * period) and all(run[d:] != run[:-d] for d in range(1, period)):
                found.append((at, len(run), period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "ü ü " * 7, "x\ty\r\n" * 5]
    for _ in range(400):
        words: list[str] = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 6))]
            words += (part * rng.randint(1, 9))[: rng.randint(1, 50)]
        texts.append(" ".join(words))
    return [*texts, texts[-1], "la " * 50000]


def test_runs_and_what_stays(spark):
    """The extra columns have names that the operator returns itself."""
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int").repartition(3)
    collapsed = collapse_loops(docs)
    got = {r.doc_id: r for r in collapsed.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = [w for w in (text or "").replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if w]
        runs, kept = _want(words), [True] * len(words)
        for start, length, period in runs:
            kept[start + period : start + length] = [False] * (length - period)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].n_words == len(words) and got[i].text == " ".join(w for w, k in zip(words, kept) if k)
    assert got[len(texts) - 1].text == "la"
    digest = {r.doc_id: r for r in loop_digests(collapsed).collect()}
    assert tuple(digest[5])[1:6] == (1, 0, 6, 1, 6000) and tuple(digest[0])[1:6] == (0, None, None, None, None)
    assert digest[0].runs_sha256 == digest[0].collapsed_sha256 == digest[3].runs_sha256
    assert collapse_loops(docs.where("false")).count() == 0


def test_runs_never_cross_texts():
    assert find_runs(np.array([1, 1, 1, 1, 1, -1, 1, 1, 1, -2])) == []
