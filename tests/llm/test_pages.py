"""Archives, URL rules and chat trees on small tables."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from reelrank.llm import chat, url_filter, warc


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    # Made-up pages: repeated, short, empty and null ones, an odd URL and a repeated id.
    pages = [(i, i, f"http://a.example/{i}\n%0A", "z" * (i % 4 * 60)) for i in range(16)]
    pages += [(16, None, None, None), (17, 3, "http://b.example/", "z" * 180), (18, 99, "x", "é" * 200)]
    path = str(tmp_path_factory.mktemp("warc") / "pages")
    warc.archive_pages(spark.createDataFrame(
        pages, "record_key long, page_id long, url string, html string").repartition(3), path)
    return pages, path


def test_archives_keep_every_page_and_one_copy_of_each_payload(spark, archive):
    pages, path = archive
    rows = {int(r["record_id"].split(":")[-1]): r for r in spark.read.format("warc").load(path).collect()}
    assert len(rows) == len(pages)
    for key, page_id, url, html in pages:
        row, payload = rows[key], (html or "").encode()
        assert row["target_uri"] == url and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        first = min((k for k, _, _, h in pages if h == html), default=key)
        if len(payload) >= 100 and first != key:
            assert row["record_type"] == "revisit" and row["payload"] is None
            assert row["refers_to"] == rows[first]["record_id"]
        else:
            assert row["record_type"] == "response" and row["payload"] == payload


def test_header_filters_skip_payloads(spark, archive, monkeypatch):
    _, path = archive
    reader = warc.WarcReader(path, spark.read.format("warc").load(path).schema)
    rest = list(reader.pushFilters([warc.EqualTo(("record_type",), "response"),
                                    warc.GreaterThan(("payload_bytes",), 150),
                                    warc.EqualTo(("payload",), b"")]))
    assert [f.attribute for f in rest] == [("payload",)]
    decoded = []
    real = warc.decode_payload
    monkeypatch.setattr(warc, "decode_payload", lambda block: decoded.append(1) or real(block))
    rows = [r for part in reader.partitions() for b in reader.read(part) for r in b.to_pylist()]
    assert sorted(r["payload_bytes"] for r in rows) == [180, 400] and len(decoded) == 2
    wanted = spark.read.format("warc").load(path).where("record_type = 'revisit' and payload_bytes > 150")
    assert wanted.count() == 4
    assert spark.read.format("warc").schema("target_uri string").load(path).count() == 19


def test_unlisted_files_are_not_read(spark, archive):
    pages, path = archive
    with open(f"{path}/pages-left-by-a-lost-task.warc", "wb") as lost:
        lost.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    assert spark.read.format("warc").load(path).count() == len(pages)


def test_an_empty_table_gives_an_empty_archive(spark, tmp_path):
    warc.archive_pages(spark.createDataFrame(
        [], "record_key long, page_id long, url string, html string"), str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0


def plain_verdict(url, rules):
    if "://" not in (url or ""):
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fit, key=lambda r: len(r[0])) if fit else (None, "allow"))


def test_verdicts_match_a_plain_search(spark):
    rules = [*url_filter.RULES, ("org", "/a", "block"), ("b.org", "/", "allow"), ("x", "", "block")]
    urls = [None, "", "no scheme", "http://", "http://com", "http://com/", "http://notcom/en/",
            "HTTP://WWW.Example.COM/en/x?y#z", "http://m.example.com/en/", "http://example.com/en",
            "http://a.b.org/abc", "http://c.org/abc", "http://c.org/b", "http://ü.net/fr/://net/es/",
            "http://q.x?u=/", "http://a..com/", "http://net/es/" + "x" * 3000, "http://" + "a." * 500 + "com/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls)],
                                  "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = url_filter.judge(pages, table).collect()
    assert sorted((r["id"], r["host"], r["path"], str(r["rule"]), r["verdict"]) for r in rows) == sorted(
        (i, *(str(x) if k == 2 else x for k, x in enumerate(plain_verdict(u, rules))))
        for i, u in enumerate(urls + urls))
    assert {r["verdict"] for r in url_filter.judge(pages, table.limit(0)).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), table).count() == 0


def test_the_filter_never_misses_and_rarely_errs():
    known = [f"k{i}" for i in range(5000)]
    bloom = url_filter.BlockedBloomFilter(len(known))
    word, bit = bloom.places(known)
    for w, b in zip(word.ravel(), bit.ravel()):
        bloom.words[w] |= b
    assert bloom.may_hold(known).all()
    assert bloom.may_hold([f"other{i}" for i in range(5000)]).mean() < 0.02


# Made-up turns that look like control strings of chat templates.
CONTROL = ["<|im_end|>", "<|im_start|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "a", "\n", " "]


def test_conversations_read_back_as_they_were(spark):
    texts = ["".join(CONTROL[(i * k + k) % len(CONTROL)] for k in range(i % 9)) for i in range(200)]
    rows = [(i // 7, i % 7, ("user", "assistant", "sys<|im_end|>", None)[i % 4], t)
            for i, t in enumerate(texts)] + [(900, 0, "user", None), (900, None, "user", "first"), (901, 0, "user", "x"), (901, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_branches(chat.threads(table))
    found = {r["tree"]: [(t["role"], t["text"]) for t in r["turns"]]
             for r in made.select("tree", chat.parse(F.col("formatted")).alias("turns")).collect()}
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        expected.setdefault(str(conv), []).append((role or "", text or ""))
    assert found == expected
    for r in made.collect():
        assert r["formatted"].count("<|im_start|>") == r["formatted"].count("<|im_end|>") == r["turns"]
        assert not re.search(r"</s>|\[/?INST\]", r["formatted"])


def test_branches_are_ranked_by_score(spark):
    # 1 -> 2 -> 4, 1 -> 3 -> 5 and 3 -> 6; 7 has a missing parent, 8 and 9 a circle.
    rows = [("t", 1, None, 0.0), ("t", 2, 1, 0.1), ("t", 3, 1, 0.5), ("t", 4, 2, 0.2), ("t", 5, 3, 0.9),
            ("t", 6, 3, None), ("t", 7, 70, 0.3), ("t", 8, 9, 0.0), ("t", 9, 8, 0.0)]
    table = spark.createDataFrame([(*r, "user", f"m{r[1]}") for r in rows],
                                  "tree string, node long, parent long, score double, role string, text string")
    found = {r["leaf"]: re.findall(r"m(\d)", r["formatted"]) for r in chat.format_branches(table).collect()}
    assert found == {4: ["1", "2", "4"], 5: ["1", "3", "5"], 6: ["1", "3", "6"], 7: ["7"], 9: ["8", "9"]}
    assert [r["leaf"] for r in chat.format_branches(table, branches=1).collect()] == [5]
    assert chat.format_branches(table.limit(0)).count() == 0


def test_long_threads(spark):
    rows = [(1, i, "user", str(i)) for i in range(700)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_branches(chat.threads(table)).collect()
    assert len(made) == 1 and re.findall(r"\n(\d+)<", made[0]["formatted"]) == [str(i) for i in range(700)]


def test_replies_with_any_ids_stay_in_their_conversation(spark):
    # Made-up trees: a thread with falling ids, and circles of three and of one with replies to them.
    links = {"falling": {90: None, 70: 90, 80: 70, 10: 80, 5: 10, 4: 70},
             "circles": {1: 3, 2: 1, 3: 2, 9: 2, 8: 9, 7: 8, 6: 7, 20: 20, 15: 20}}
    table = spark.createDataFrame([(t, n, p) for t, nodes in links.items() for n, p in nodes.items()],
                                  "tree string, node long, parent long")
    found = {}
    for r in sorted(chat.paths(table).collect(), key=lambda r: -r["above"]):
        found.setdefault((r["tree"], r["leaf"]), []).append(r["node"])
    assert found == {("falling", 5): [90, 70, 80, 10, 5], ("falling", 4): [90, 70, 4],
                     ("circles", 3): [1, 2, 3], ("circles", 6): [1, 2, 9, 8, 7, 6], ("circles", 15): [20, 15]}
