"""Shared lines against brute force on small made-up documents."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rentscope.llm.lines import drop_repeated_lines

NOTE = "Copyright of the village paper"
ROWS = [(1, f"{NOTE}\nfirst\n\n"), (2, f"second\n \t{NOTE.upper()}\x0b\n{NOTE}"), (3, f"{NOTE}\r\nthird\n{NOTE}"), (4, None), (5, ""),
        (6, "É" * 20), (7, "é" * 20), (8, "É" * 20), (9, "short\nshort"), (10, "short"), (11, "short"),
        (12, "a line that is here twice\na line that is here twice"), (13, "A line that is here twice"), (14, "\n".join(f"line number {i} of a long text" for i in range(30000)))]


def _want(rows):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("partitions", [1, 5])
def test_shared_lines_stay_in_the_last_document(spark, partitions):
    """The extra columns have names that the operator uses itself."""
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, key string, pos int").repartition(partitions)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == _want(ROWS)


def test_repeated_ids_and_missing_ids(spark):
    rows = [(1, NOTE), (1, NOTE), (1, f"{NOTE}\nother"), (None, NOTE), (None, f"{NOTE}\nlost")]
    docs = lambda more: spark.createDataFrame([*rows, *more], "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(docs([])).collect())
    got = sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs([(2, NOTE)])).collect())
    assert got == [(0, ""), (0, "lost"), (1, ""), (1, ""), (1, "other"), (2, NOTE)]
    assert drop_repeated_lines(docs([]).where("false")).count() == 0
