"""Small tables for the corpus operators; all texts are made up for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, digest string"


def words(count: int, seed: int = 0) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeilnorstu", k=pick.randint(2, 8))) for _ in range(count))


def documents(spark, texts, ids=None):
    """Documents with further columns whose names clash with those the operators use."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), 1, "x")
                                  for i, t in zip(ids, texts)], DOCS).repartition(3)


# Nulls, blanks, odd white space, repeated rows and a very long text.
ODD = [None, "", " ", "\n\n", "one", "One", "one two", "one\ttwo", "a b c", words(40), words(40),
       words(40).replace(" ", "\n"), words(30_000, 5), "é漢字 ß x", "x" * 5000]
ODD_IDS = [5, 4, 3, 2, 1, 0, 10, 11, 12, 21, 20, 22, 30, 40, 50]
