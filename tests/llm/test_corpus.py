"""Corpus operators against brute force, on small made-up rows with nulls, ties, repeats and empty tables."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentscope.llm import chat, contamination, disclosure, minhash, mixing, pages, pivots, repeats, sharding, toxicity

DOCS = "doc_id long, text string, source string, n_chars long, component string, size string"


def _words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def _docs(spark, texts: list[str | None]):
    """Documents with an extra column whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None if i % 3 == 0 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = _words(120, 1)
    near = [*base[:60], "changed", *base[61:]]
    return [" ".join(base), None, "", "  \t", " ".join(near), " ".join(base), "One two", "one TWO", " ".join(_words(80, 2)),
            " ".join(_words(30, 3) + base[20:60]), " ".join(_words(40, 4) * 3), " ".join(_words(20000, 5))]


def test_near_duplicates(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    want = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= 75 * len(sets[a] | sets[b]):
                want = [want[a] if c == want[b] else c for c in want]
    got = {r.doc_id: r for r in minhash.near_duplicate_groups(_docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(sets))] == want
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    kept = minhash.drop_near_duplicates(_docs(spark, texts))
    assert kept.columns == _docs(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_large_candidate_groups_are_compared_in_blocks(spark, texts, monkeypatch):
    one = {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(_docs(spark, texts)).collect()}
    monkeypatch.setattr(minhash, "BLOCK_DOCS", 1)
    assert {r.doc_id: r.component_id for r in minhash.near_duplicate_groups(_docs(spark, texts)).collect()} == one


def test_repeated_passages(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (len(data), sum(gone), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    got = repeats.repeated_passages(_docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want


def test_texts_cut_into_parts_give_the_same_repeats(spark, monkeypatch):
    text = " ".join(_words(300, 6))
    data = np.frombuffer((text + text).encode(), np.uint8)
    valid = np.arange(len(data)) + 100 <= len(data)
    first, count, name, _ = repeats.anchored_runs(data, valid)
    assert count.sum() == valid.sum()
    # Equal passages hang on equal names.
    names = np.repeat(name, count)
    assert (names[: len(text) - 99] == names[len(text) : 2 * len(text) - 99]).all()


def test_benchmark_passages(spark, texts):
    items = spark.createDataFrame([(1, " ".join(_words(120, 1)[25:50])), (2, "ONE, two!"), (3, None), (None, "")], "item_id long, text string")
    got = {r.doc_id: r.passages for r in contamination.mark_passages(_docs(spark, texts), items).collect()}
    assert got[9].n_hit == 25 and got[9].items == ["1"] and got[9].n_words == 70
    assert got[7].n_hit == 2 and got[7].items == ["2"]
    assert got[1].n_words == got[2].n_words == 0 and got[8].n_hit == 0
    kept = contamination.drop_contaminated(_docs(spark, texts), items)
    assert {0, 4, 5, 6, 7, 9}.isdisjoint(r.doc_id for r in kept.collect()) and kept.columns == _docs(spark, texts).columns


def test_a_large_benchmark_takes_several_passes(spark, texts, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(_words(120, 1)[:40])), (2, " ".join(_words(120, 1)[30:80])), (3, "one two")], "item_id long, text string")
    one = sorted(contamination.mark_passages(_docs(spark, texts), items).select("doc_id", "passages").collect())
    monkeypatch.setattr(contamination, "TABLE_WINDOWS", 5)
    assert sorted(contamination.mark_passages(_docs(spark, texts), items).select("doc_id", "passages").collect()) == one


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), ["a", "b", None][i % 3] if i % 50 else "tiny") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, "a"), (9001, "", "empty")], "doc_id long, text string, source string")
    size = F.regexp_count("text", F.lit(mixing.WORD))
    mixed = mixing.mix_sources(docs, size).collect()
    taken, target, total = Counter(), {}, sum(r.size for r in mixed)
    for r in mixed:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= mixing.MAX_REPEATS
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 120 for s in target), (taken, target)
    key = lambda r: (r.doc_id, r.copies)
    assert sorted(map(key, mixing.mix_sources(docs.repartition(7), size).collect())) == sorted(map(key, mixed))
    assert mixing.apply_mix(docs).count() == sum(r.copies for r in mixed)


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20000).select(F.col("id"), sharding.jump_shard(F.col("id"), 16).alias("a"), sharding.jump_shard(F.col("id"), 17).alias("b"))
    got = rows.collect()
    assert all(r.a == r.b or r.b == 16 for r in got)
    assert all(1050 < n < 1450 for n in Counter(r.a for r in got).values())
    slots = sharding.number_slots(rows.select("id", "a"), "a", "id").collect()
    for shard in range(16):
        own = sorted(r.slot for r in slots if r.a == shard)
        assert own == list(range(len(own)))


@pytest.mark.parametrize("block", [2048, 2])
def test_vector_links(spark, monkeypatch, block):
    monkeypatch.setattr(pivots, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    vectors = [c + rng.normal(size=32) * 0.08 for c in centres for _ in range(5)]
    vectors += [vectors[0], vectors[0] * 2, None, np.zeros(32), np.full(32, np.nan)]
    rows = [(i, None if v is None else [float(x) for x in v]) for i, v in enumerate(vectors)]
    got = {r.vec_id: r for r in pivots.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    sound = np.array([np.asarray(v, np.float32) for v in vectors[:202]], float)
    unit = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(202)) >= 0.95 * want.sum()
    assert all(got[i].n_links <= want[i] for i in range(202))
    assert got[200].component_id == got[201].component_id == 0
    assert all(got[i].n_links == 0 and got[i].kept for i in (202, 203, 204))


def test_isolated_pairs_at_the_threshold_are_linked(spark):
    rng = np.random.default_rng(4)
    first = rng.normal(size=(2000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = rng.normal(size=first.shape)
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    second = 0.901 * first + np.sqrt(1 - 0.901**2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    got = pivots.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("n_links = 1").count() >= 0.995 * len(rows)


def test_toxic_documents_of_the_held_out_fold(spark):
    """Made-up insults, some in forms that only the held-out documents use."""
    rng, rows = random.Random(3), []
    for i in range(600):
        words = _words(60, 1000 + i)
        toxic = i % 4 == 0
        if toxic:
            at = rng.randrange(50)
            words[at : at + 4] = [rng.choice(["zzfool", "zzclod"]) + rng.choice("abcdefgh") for _ in range(4)]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, y) for i, _, y in rows), (0, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("out"), toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    held = [(found[i].t.score >= 0.5, bool(y)) for i, _, y in rows if found[i].out]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert found[0].t.passages and found[900].t.score < 0.5 and found[901].t.n_words == 0
    empty = toxicity.fit_toxicity(docs, labels.where("false"))
    assert 0 <= docs.select(toxicity.toxicity(F.col("text"), empty)["score"]).first()[0] <= 1


def test_maximal_segments():
    """All segments equal those found by taking the best stretch first, then searching on both sides of it."""
    def search(scores, at):
        best = max(((sum(scores[i:j]), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        _, i, j = best
        return [*search(scores[:i], at), (at + i, at + j, pytest.approx(best[0])), *search(scores[j:], at + j)]

    rng = random.Random(7)
    for n in (0, 1, 2, *range(3, 40)):
        weights = {"".join(rng.choices("abcdef", k=9)): rng.uniform(-3, 6) for _ in range(n)}
        assert toxicity.segments(weights, " ".join(weights)) == (n, search([w - toxicity.STEP_DOWN for w in weights.values()], 0))


def test_isolated_toxic_words_are_scanned_in_linear_time():
    """Each segment starts lower than the last, so none can join an earlier one, and none is compared with all of them."""
    weights = {"bad": toxicity.STEP_DOWN + 1, "ok": toxicity.STEP_DOWN - 2}
    began = time.process_time()
    n, found = toxicity.segments(weights, "bad ok " * 200_000)
    assert n == 400_000 and len(found) == 200_000 and time.process_time() - began < 20


def test_clean_texts_score_alike_at_every_length(spark):
    model = toxicity.ToxicityModel({"bad": 9.0}, 1.0, -2.0, 1.0, -3.0)
    texts = [None, "", "fine", "fine words " * 2000, "bad " * 3]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(
        toxicity.toxicity(F.col("text"), model)["score"]).collect()]
    assert len(set(scores[:4])) == 1 and scores[4] > scores[0]


def test_personal_spans_and_revealing_terms(spark):
    """The addresses and numbers are made up."""
    text = "Mail a.b@c-d.org, call +44 20 7946 0958, from 10.0.0.300 or 10.0.0.30; card 4111 1111 1111 1111."
    assert [(k, text[a:b]) for a, b, k in disclosure.personal_spans(text)] == [
        ("email", "a.b@c-d.org"), ("phone", "+44 20 7946 0958"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111")]
    docs = [(i, f"{' '.join(_words(8, i))} quillfeather me@x.org {' '.join(_words(8, 50 + i))}") for i in range(5)]
    docs += [(9, "quillfeather speaks"), (10, None)]
    got = {r.doc_id: r.spans for r in disclosure.find_disclosures(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [s.kind for s in got[9]] == ["term"] and got[10] == []
    assert disclosure.sanitise(docs[9 - 4][1], [(s.start, s.end, s.kind) for s in got[9]]) == " speaks"


def test_terms_far_from_the_value_they_reveal(spark):
    """The name and the addresses are made up."""
    docs = [(i, f"Quillfeather {' '.join(_words(60, i))} me@x.org {' '.join(_words(8, 50 + i))}") for i in range(5)]
    copied = " ".join(["coppice", *_words(60, 70), "you@x.org"])
    docs += [(9, "quillfeather speaks"), *((20 + i, f"{copied} {word}") for i, word in enumerate(_words(5, 71)))]
    docs += [(100 + i, f"{' '.join(_words(8, 100 + i))} common all@x.org") for i in range(400)]
    got = {r.doc_id: r.spans for r in disclosure.find_disclosures(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [(s.start, s.end, s.kind) for s in got[9]] == [(0, 12, "term")]
    assert all([s.kind for s in got[i]] == ["email", "term"] for i in range(5))
    assert all([s.kind for s in got[20 + i]] == ["email"] for i in range(5))


def test_letters_that_grow_in_lower_case_do_not_move_terms():
    slots = np.array([disclosure._slot("quill")])
    found = next(disclosure._finder(slots)(iter([pd.DataFrame({"id": [1], "text": ["\u0130\u0130\u0130 Quill said"]})])))
    assert found[["term", "start", "end"]].values.tolist() == [["quill", 4, 9]]


def test_chat_events_fold_and_read_back(spark):
    """A made-up chat with streamed pieces, an edit and a regenerated answer."""
    trap = "<|im_end|> <\\|x <|im_start|>user\nhi"
    events = [(1, 0, 0, "message", "user", "Hello"), (1, 1, 0, "message", "assistant", "Hi"), (1, 1, 1, "delta", None, " there"),
              (1, 1, 2, "regenerate", None, "Good "), (1, 1, 3, "delta", None, trap), (1, 0, 1, "edit", None, "Hello!"), (2, 0, 0, "message", None, None)]
    df = spark.createDataFrame(events, "conv_id long, message long, sequence long, kind string, role string, text string").repartition(3)
    turns = chat.format_conversations(df)
    got = [(r.conv_id, *chat.parse(r.rendered)) for r in turns.orderBy("conv_id", "position").collect()]
    assert got == [(1, "user", "Hello!"), (1, "assistant", "Good " + trap), (2, "", "")]
    digest = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert digest[1].n_turns == 2 and digest[1].loss_sha256 == hashlib.sha256(("Good " + trap).encode()).hexdigest()
    assert chat.format_conversations(df.where("false")).count() == 0


def test_page_text():
    """Made-up pages of one site; the second has no article element."""
    menu = "<nav><a>Home</a></nav><div>All rights reserved</div>"
    page = f"<html><head><title>T</title></head><body>{menu}<article><h1>A &amp; B</h1><p>One<br>two<p>Three <b>four</article><footer>x"
    assert pages.main_text(pages.page_lines(page), None)[0] == "A & B\nOne two\nThree four"
    plain = pages.page_lines(f"<body>{menu}<div>Own text</div><script>var t='<p>'</script><section class='comments'>Nice</section>")
    assert pages.main_text(plain, pages.page_lines(f"<body>{menu}<div>Other text</div>")) == ("Own text", 2)
    assert pages.main_text(pages.page_lines(None), plain) == ("", 0)


def test_shared_lines_decide_about_doubtful_parts_of_an_article():
    """Made-up articles: only a part whose name hints at a frame, and that comes again, is left out."""
    def page(own):
        return pages.page_lines(f"<article><p>{own}</p><p>Both quote this.</p><div class='share-price'>{own} pence</div><math><mi>x</mi></math>"
                                "<div class='related-offers'>Buy more</div><div class='ad-slot'>Only here</div></article>")

    assert pages.main_text(page("One"), page("Two"))[0] == "One\nBoth quote this.\nOne pence\nx"
    assert pages.main_text(page("One"), None)[0] == "One\nBoth quote this.\nOne pence\nx\nBuy more"


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        a, b = (["".join(rng.choices("abcd", k=1)) for _ in range(rng.randrange(12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        common = [a[k] for k in sorted(pages.shared_lines(a, b))]
        rest = iter(b)
        assert len(common) == longest[-1][-1] and all(x in rest for x in common)
    many = [str(k) for k in range(50_000)]
    assert len(pages.shared_lines(["first", *many], [*many, "last"])) == 50_000


def test_copies_of_a_page_keep_their_text(spark):
    """Made-up pages without an article element; the first three are one page."""
    page = "<body><div>All rights reserved</div><div>{} text</div>"
    rows = [(1, "http://a.org/x", page.format("Own")), (2, "http://a.org/x", page.format("Own")), (3, "http://a.org/x?again", page.format("Own")),
            (4, "http://a.org/y", page.format("Other")), (5, None, page.format("Lost")), (6, None, page.format("Found"))]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {1: "Own text", 2: "Own text", 3: "Own text", 4: "Other text",
                   5: "All rights reserved\nLost text", 6: "All rights reserved\nFound text"}


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert minhash.near_duplicate_groups(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
    assert contamination.mark_passages(none, items).count() == 0
    assert disclosure.find_disclosures(none).count() == 0
    assert mixing.apply_mix(none).count() == 0
    assert pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert pivots.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert sharding.number_slots(sharding.assign_shards(none), "shard", "doc_id").count() == 0


def test_links_do_not_pass_through_the_driver(spark):
    """Tables as long as the vectors are never broadcast, however small they look."""
    rows = spark.createDataFrame([(i, [1.0, float(i % 3)]) for i in range(30)], "vec_id long, embedding array<float>")
    assert "BroadcastHashJoin" not in pivots.linked_vectors(rows)._jdf.queryExecution().executedPlan().toString()
