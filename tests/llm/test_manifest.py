"""The Merkle manifest against trees built by plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import merkle
from tests.llm.rows import ODD, ODD_IDS, documents

LEAVES = "lang string, doc_id long, leaf string, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root and, for each node, the digests beside it on every level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            first = at - at % fanout
            paths[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
            own[i] = at // fanout
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def plain_manifest(rows, fanout):
    groups = {}
    for lang, key, leaf, _ in rows:
        groups.setdefault(lang, []).append((key is not None, key or 0, leaf, key))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([r[2] for r in sorted(groups[lang], key=lambda r: r[:3])], fanout) for lang in order]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return [(lang, r[3], r[2], subroot, root, path + up)
            for lang, (subroot, paths), up in zip(order, trees, above)
            for r, path in zip(sorted(groups[lang], key=lambda r: r[:3]), paths)]


@pytest.mark.parametrize("fanout,sizes", [(2, (70, 1, 2, 9)), (3, (28, 4))])
def test_roots_and_proofs_match_plain_trees(spark, fanout, sizes):
    pick = random.Random(fanout)
    rows = [(lang, pick.choice([None, *range(40)]), digest(str(pick.randrange(90))), "x")
            for lang, size in zip((None, "é", "a", "Z"), sizes) for _ in range(size)]
    rows += rows[:3]  # repeated rows are leaves of their own
    found = merkle.manifest(spark.createDataFrame(rows, LEAVES).repartition(4), "lang", "doc_id", fanout)
    got = merkle.verified(found, "leaf").collect()
    assert all(r["verified"] and r["text"] == "x" for r in got)
    assert (sorted(repr((r["lang"], r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]))
                   for r in got) == sorted(map(repr, plain_manifest(rows, fanout))))


def test_a_changed_value_fails_and_only_for_its_row(spark):
    docs = documents(spark, ODD, ODD_IDS)
    values = [F.col(c) for c in ("doc_id", "text", "lang")]
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*values).alias("leaf"),
                         merkle.row_digest(values[0], F.when(F.col("doc_id") == 21, "other").otherwise(values[1]),
                                           values[2]).alias("received"))
    got = {r["doc_id"]: r["verified"] for r in merkle.verified(merkle.manifest(leaves, "lang", "doc_id"),
                                                               "received").collect()}
    assert got == {i: i != 21 for i in ODD_IDS}


def test_digests_tell_null_empty_and_moved_values_apart(spark):
    rows = spark.createDataFrame([(None, ""), ("", None), ("-", ""), ("a", "b"), ("ab", "")], "a string, b string")
    found = [r[0] for r in rows.select(merkle.row_digest(F.col("a"), F.col("b"))).collect()]
    assert len(set(found)) == 5 and found[3] == digest("1:a1:b")


def test_one_row_and_none(spark):
    one = merkle.manifest(spark.createDataFrame([(None, 1, "ab", None)], LEAVES), "lang", "doc_id").collect()[0]
    assert (one["subroot"], one["root"], one["proof"]) == ("ab", "ab", [])
    assert merkle.manifest(spark.createDataFrame([], LEAVES), "lang", "doc_id").count() == 0
