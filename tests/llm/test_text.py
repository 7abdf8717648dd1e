"""Language, quality, tokens and packing on small tables."""

import base64
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import byte_bpe, language_id, packing, quality_rules
from tests.llm.rows import ODD, ODD_IDS, documents, words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
WORD_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def published():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_published_encoder_and_decode_again(spark, published):
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, ODD, ODD_IDS), RANKS), RANKS).collect()
    texts = dict(zip(ODD_IDS, ODD))
    assert len(rows) == len(ODD)
    for r in rows:
        text = texts[r["id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == published.encode_ordinary(text)
        assert r["octets"].decode() == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabbeehtn  \n'sé漢の1!"), max_size=60), max_size=5))
def test_any_text_encodes_like_the_published_encoder(published, texts):
    found = byte_bpe.encode_texts(texts, byte_bpe.piece_memo(byte_bpe.replay(RANKS)))
    assert [np.frombuffer(i, "<u4").tolist() for i in found] == [published.encode_ordinary(t) for t in texts]


def test_languages_of_held_out_texts(spark):
    tongues = {"aa": "the and with this that from", "bb": "der die und nicht mit ein",
               "cc": "que los para una con del"}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(tongues[lang].split(), 30)), lang)
            for i, lang in enumerate(sorted(tongues) * 40)]
    rows += [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "the with from", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 2 = 0"), sample=15, centroids=2)
    found = {r["id"]: r for r in language_id.predict(docs, model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:120])
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert found[900]["rejected"] and not found[0]["rejected"]
    empty = language_id.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predict(docs, empty).collect()} == {"und"}


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = words(400)
    whole = language_id.gram_counts(text)
    monkeypatch.setattr(language_id, "CHUNK", 100)
    assert np.abs(language_id.gram_counts(text) - whole).sum() < 0.2 * whole.sum()


def plain_measures(text):
    parts, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list)
    for i in range(len(parts) - 4):
        places[tuple(parts[i:i + 5])].append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(parts), sum(map(len, parts)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab  \n#é|"), max_size=120))
def test_measures_match_their_definition(text):
    assert quality_rules.measure(text.encode())[:5] == plain_measures(text)


def test_rules_reject_what_the_labels_call_poor(spark):
    good = [words(60, i) for i in range(150)]
    noisy = [words(60, 500 + i).replace(" ", " ### ") for i in range(50)]
    shouting = [words(60, 700 + i).upper() for i in range(50)]
    texts = good + noisy + shouting + [None, "", "few words", words(12, 3) + " " + words(12, 3)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(250)] + [(None, 1), (3, None), (4, 1)],
                                   "doc_id long, quality int")
    rules = quality_rules.learn(docs, labels)
    rows = {r["doc"]["doc_id"]: r for r in quality_rules.judge(docs, rules).collect()}
    assert all(rows[i]["kept"] == (i < 150) for i in range(254))
    assert all(rows[i]["base_failed"] for i in range(250, 254))
    assert rows[150]["rejected_by"] != rows[200]["rejected_by"]
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 150
    assert quality_rules.learn(docs, labels.limit(0)) == []
    assert quality_rules.judge(docs.limit(0), []).count() == 0


def test_word_ids_match_the_tokenizer(spark):
    model = Tokenizer.from_file(WORD_MODEL)
    model.encode_special_tokens = True
    pieces = packing.token_pieces(documents(spark, ODD, ODD_IDS), WORD_MODEL, max_tokens=512).collect()
    whole = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["id"], p["piece"])):
        assert p["start"] == len(whole[p["id"]]) and p["length"] <= 512
        whole[p["id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    for i, text in zip(ODD_IDS, ODD):
        assert whole[i] == model.encode(text or "", add_special_tokens=False).ids + [1]


def test_least_squares_finds_nonnegative_solutions():
    rng = np.random.default_rng(0)
    a, x = rng.random((12, 30)), np.where(rng.random(30) < 0.2, rng.random(30), 0)
    found = packing.nonnegative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x, atol=1e-6)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 10_000), max_size=40))
def test_plans_use_every_piece_once(histogram):
    made = packing.plan(histogram, size=256, steps=16)
    used = Counter()
    for lengths, times in made:
        assert sum(lengths) <= 256 and times > 0
        for n in lengths:
            used[n] += times
    assert used == histogram


def test_packing_is_gapless_and_tight(spark):
    rng = np.random.default_rng(0)
    rows = [(i, 0, int(n)) for i, n in enumerate(np.clip(rng.lognormal(5, 1, 4000), 1, 1024))]
    rows += [(5000 + i, 0, 700) for i in range(2000)]  # a hot length
    pieces = spark.createDataFrame(rows, "id long, piece int, length long").repartition(5)
    found = packing.pack(pieces, 1024).toPandas().sort_values(["sequence_id", "offset"])
    by = found.groupby("sequence_id")["length"]
    assert len(found) == len(rows) and by.sum().max() <= 1024
    assert (found["offset"] == by.cumsum() - found["length"]).all()
    rooms = np.full(len(rows), 1024)  # the longest piece first, each into the first sequence with room
    for n in sorted((n for *_, n in rows), reverse=True):
        rooms[np.argmax(rooms >= n)] -= n
    assert len(by) <= 1.01 * np.count_nonzero(rooms < 1024)
    assert packing.pack(pieces.limit(0)).count() == 0
