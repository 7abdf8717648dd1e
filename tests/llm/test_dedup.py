"""Exact, near and substring deduplication against brute force on small tables."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import exact_dedup, simhash, substring_dedup
from reelrank.llm.common import connected_components
from tests.llm.rows import ODD, ODD_IDS, documents, words


def plain_fingerprint(text):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i:i + 3]) for i in range(max(len(parts) - 2, min(len(parts), 1)))]
    votes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def components(links, ids):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_chains_stars_and_rings(spark):
    links = ([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)]
             + [(200, 201), (201, 202), (202, 200)] + [(300, 300)])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = components(links, {i for e in links if e[0] != e[1] for i in e} | {300})
    expected.pop(300)
    assert dict(found.collect()) == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_match_their_definition():
    for text in ODD[:12] + ["A B C a b c a b c", "Ä Ö Ü"]:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_every_link_within_three_bits_is_found(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    near = [int(b) for b in base]
    for b in base:  # flips in one half, in both halves, and chains of them
        for flips in (1, 2, 3, 4, 3):
            near.append(near[-1] ^ sum(1 << int(i) for i in rng.choice(64, flips, replace=False)))
    dense = [int(base[0]) ^ i for i in range(64)]  # one hot group whose members share a half
    fps = np.unique(np.array(near + dense, np.uint64))
    table = spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long").repartition(5)
    links = (table.mapInArrow(simhash._probes, "key long, fp long, own boolean")
             .repartition(4, "key").sortWithinPartitions("key")
             .mapInArrow(simhash._verify(3), "a long, b long"))
    pairs = np.argwhere(np.bitwise_count(fps[:, None] ^ fps[None]) <= 3)
    ids = fps.view(np.int64).tolist()
    expected = components([(ids[a], ids[b]) for a, b in pairs], ids)
    found = dict(connected_components(links).collect())
    assert {i: found.get(i, i) for i in ids} == expected


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD, ODD_IDS)
    found = {r["id"]: r["component"] for r in simhash.near_duplicates(docs).collect()}
    fps = {i: plain_fingerprint(t) for i, t in zip(ODD_IDS, ODD)}
    links = [(a, b) for a in fps for b in fps if (fps[a] ^ fps[b]).bit_count() <= 3]
    assert found == components(links, ODD_IDS)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(found.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_of_odd_rows(spark):
    docs = documents(spark, ODD + ["twice", "twice"], ODD_IDS + [60, 60])
    rows = exact_dedup.duplicates(docs).collect()
    same = {}
    for i, t in zip(ODD_IDS + [60, 60], ODD + ["twice", "twice"]):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = sorted((i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest())
                      for t, ids in same.items() for i in ids)
    assert sorted((r["id"], r["keep_id"], r["group_size"], r["digest"].hex()) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(same)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in same.values())
    assert exact_dedup.duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_a_digest_stay_apart(spark):
    docs = documents(spark, [c * n for n in (1, 2, 3) for c in "abca"])
    first_bits = lambda text: F.substring(exact_dedup.sha256(text), 1, 0)  # all digests are equal
    rows = exact_dedup.duplicates(docs, digest=first_bits).collect()
    assert len(rows) == 12 and sum(r["kept"] for r in rows) == 9
    assert {r["group_size"] for r in rows} == {1, 2}


def test_state_continues_over_runs(spark, tmp_path):
    landing, state, checkpoint = (str(tmp_path / n) for n in ("in", "state", "checkpoint"))
    for ids, texts, arrived, first in (([5, 6], ["a", "b"], 1, 5), ([3, 9], ["a", "a"], 3, 3)):
        exact_dedup.arrivals(documents(spark, texts, ids)).write.mode("append").parquet(landing)
        now = exact_dedup.update_state(spark, landing, state, checkpoint)
        known = {bytes(r["digest"]): r for r in now.collect()}[hashlib.sha256(b"a").digest()]
        assert (known["arrived"], known["first"]["id"]) == (arrived, first)


def test_gear_hash_covers_the_last_bytes():
    octets = np.frombuffer(words(50).encode(), np.uint8)
    found = substring_dedup.gear_hash(octets).tolist()
    for at in range(len(octets)):
        rolled = 0
        for byte in octets[max(at - substring_dedup.GRAM + 1, 0):at + 1].tolist():
            rolled = ((rolled << 1) + int(substring_dedup.GEAR[byte])) & 0xFFFFFFFF
        assert rolled == found[at]


def test_chunks_resist_insertions_and_cover_texts_without_spaces():
    def spans(text):
        return {text[a:b] for a, b in zip(*substring_dedup.chunk_spans(np.frombuffer(text, np.uint8)))}
    text = words(3000).encode()
    whole, moved = spans(text), spans(text[:9000] + b" inserted " + text[9000:])
    assert len(whole - moved) < 12 < len(whole) / 50
    blob = np.random.default_rng(1).integers(97, 123, 100_000, np.uint8).tobytes()
    later = spans(blob[777:])
    assert len(spans(blob) & later) > 0.9 * len(later) > 50
    assert len(spans(b"x" * 100_000)) > 0


@pytest.mark.parametrize("size,share", [(substring_dedup.MIN_BYTES, 0.85), (90, 0.95), (135, 0.99)])
def test_short_passages_are_found(spark, size, share):
    """Two hundred made-up passages of exactly ``size`` bytes, in whole words."""
    passages = [(words(40, 7000 + i)[:size - 2].rstrip() + "zzzzzzzz")[:size] for i in range(200)]
    texts = [f"{words(20, i)} {passages[i % 200]} {words(20, 600 + i)}" for i in range(400)]
    found = {r["id"]: r for r in substring_dedup.repeated_passages(documents(spark, texts)).collect()}
    assert len(found) >= share * 200 and min(found) >= 200
    assert all(r["size"] >= size for r in found.values())


def test_common_phrases_are_no_repeated_passage(spark):
    phrases = [words(7, 100 + i) for i in range(30)]
    order = np.random.default_rng(3)
    texts = [" ".join(phrases[i] for i in order.permutation(30)) for _ in range(60)]
    octets = [t.encode() for t in texts]
    found = substring_dedup.repeated_passages(documents(spark, texts)).collect()
    for r in found:  # what neighbours by chance in two texts may be cut, and nothing else
        assert octets[r["id"]][r["start"]:r["start"] + r["size"]] in octets[r["first_id"]]
    chained = [phrases[0] + " " + words(9, 1), words(9, 2) + " " + phrases[1], words(9, 3) + " " + phrases[2],
               " ".join([words(9, 4), *phrases[:3], words(9, 5)])]
    assert substring_dedup.repeated_passages(documents(spark, chained)).count() == 0


def test_whole_passages_are_cut(spark):
    passages = [words(51, 1000 + i) for i in range(200)]
    thai = "".join(np.random.default_rng(5).choice(list("กขคงจชดตถทนบปผพมยรลวสหอ"), 120))  # made up
    passages.append(thai)
    texts = [f"{words(30, i)} {p} {words(30, 500 + i)}" for i, p in enumerate(passages)]
    texts += [f"{words(30, 2000 + i)} {p} {words(30, 3000 + i)}" for i, p in enumerate(passages)]
    texts[200] = f"{words(30, 4001)} ก{thai}ก {words(30, 4002)}"
    texts[-1] = f"{words(30, 4003)} ข{thai}ข {words(30, 4004)}"
    docs = documents(spark, texts)
    left = {r["doc_id"]: r["text"] for r in substring_dedup.remove_passages(
        docs, substring_dedup.repeated_passages(docs)).collect()}
    for i, p in enumerate(passages):
        assert left[i] == texts[i]
        assert left[i + 201].split() == texts[i + 201].replace(p, "").split()


def test_shared_passages_are_cut_from_later_documents(spark):
    passages = [words(60, 1000 + i) for i in range(40)]
    texts = [f"{words(80, i)} {passages[i % 40]} {words(30, 500 + i)}" for i in range(80)]
    texts += [words(200, 9000 + i) for i in range(40)]
    docs = documents(spark, texts)
    found = substring_dedup.repeated_passages(docs).collect()
    assert {r["id"] for r in found} <= set(range(40, 80))  # first and clean documents stay whole
    assert len({r["id"] for r in found}) == 40
    assert all(r["first_id"] == r["id"] - 40 for r in found)
    left = {r["doc_id"]: r["text"] for r in substring_dedup.remove_passages(
        docs, substring_dedup.repeated_passages(docs)).collect()}
    assert all(left[i] == t for i, t in enumerate(texts) if not 40 <= i < 80)
    for r in found:
        assert left[r["id"]] == (texts[r["id"]][:r["start"]] + texts[r["id"]][r["start"] + r["size"]:])


def test_passages_of_odd_rows(spark):
    docs = documents(spark, ODD + [words(90, 7), words(91, 7)], ODD_IDS + [60, 60])
    left = substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(docs))
    assert left.columns == docs.columns and left.count() == docs.count()
    assert substring_dedup.repeated_passages(docs.limit(0)).count() == 0
