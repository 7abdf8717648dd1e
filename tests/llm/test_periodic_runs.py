"""Periodic runs against a search of every period."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.periodic_runs import find_runs, periodic_runs, run_digests, word_codes
from tests.llm.rows import ODD, ODD_IDS, documents, words


def plain_runs(text, min_words=6, min_periods=4):
    found = []
    for period in range(1, len(text) // min_periods + 1):
        at = 0
        while at + period < len(text):
            start = at
            while at + period < len(text) and text[at] == text[at + period]:
                at += 1
            length = at + period - start
            if length >= max(min_words, min_periods * period) and not any(
                    text[start:start + length - p] == text[start + p:start + length] for p in range(1, period)):
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=12), st.text("abc", min_size=1, max_size=5),
                          st.integers(0, 12), st.text("abc", max_size=6)), min_size=1, max_size=3),
       st.sampled_from([(6, 4), (4, 2), (9, 3)]))
def test_all_runs_of_made_up_words_are_found(parts, least):
    texts = [[c.encode() for c in head + loop * times + tail] for head, loop, times, tail in parts]
    expected, at = [], 0
    for text in texts:
        expected += [(at + start, length, period) for start, length, period in plain_runs(text, *least)]
        at += len(text) + 1
    assert [tuple(r) for r in find_runs(word_codes(texts), *least).tolist()] == expected


def test_documents_keep_the_first_period_of_each_run(spark):
    loop = "one two three " * 50_000
    texts = [*ODD, "so " + "very " * 9 + "good", loop, words(300, 1) + "\n" + loop[:1400]]
    ids = [*ODD_IDS, 60, 61, 62]
    found = {r["id"]: r for r in periodic_runs(documents(spark, texts, ids)).collect()}
    assert len(found) == len(texts)
    assert tuple(found[60]["runs"][0]) == (1, 9, 1) and found[60]["collapsed"] == "so very good"
    assert tuple(found[61]["runs"][0]) == (0, 150_000, 3) and found[61]["collapsed"] == "one two three"
    assert tuple(found[62]["runs"][0]) == (300, 300, 3)
    plain = {i: b" ".join((t or "").encode().split()).decode() for i, t in zip(ODD_IDS, ODD)}
    assert {i: found[i]["collapsed"] for i in ODD_IDS} == plain
    assert not any(found[i]["runs"] for i in ODD_IDS)
    assert periodic_runs(documents(spark, []).limit(0)).count() == 0


def test_the_longest_run_wins_and_ties_go_to_the_first(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choice("ab") for _ in range(80)) + " c" * 7 + " d" * 7 for _ in range(20)] + [None]
    for r in run_digests(documents(spark, texts)).collect():
        runs = plain_runs((texts[r["doc_id"]] or "").split())
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
