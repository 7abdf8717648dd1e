"""Document quality by a learned decision list.

Every text is measured once.  From labelled documents, sequential covering learns rules that reject: a
rule grows by the threshold that best separates poor from good documents, is pruned on
documents it has not seen, and then covers its part of the poor ones; the next rule
handles the rest.  The list is a readable Spark expression, ``CASE WHEN ... THEN rule``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelrank.llm.common import read_documents
from reelrank.sources.tables import table_path

GOOD_WEIGHT = 20
SAMPLE = 20_000  # labelled documents that rules are learned from
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capitals", "n_digits", "n_marks"]
# What rules may test: a name and its definition from the measures.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "mean_word_length": "word_chars / n_words",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "marks_per_word": "n_marks / n_words",
    "words_per_line": "n_words / n_lines",
}


def _all_but(kept: bytes) -> bytes:
    return bytes(set(range(256)) - set(kept))


DROP = [_all_but(k) for k in (SYMBOLS, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?")]
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                0x85EBCA77C2B2AE63], np.uint64)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs at least twice."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = sum(codes[i:starts + i] * MIX[i] for i in range(window))
    order = np.sort(mixed)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    seen: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for at in np.flatnonzero(np.isin(mixed, twice)).tolist():
        key = tuple(words[at:at + window])  # compared as words: equal codes are not proof
        if (first := seen.setdefault(key, at)) != at:
            for spot in (first, at):
                covered[spot] += 1
                covered[spot + window] -= 1
    return int(np.count_nonzero(np.cumsum(covered)))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a UTF-8 text; zeros for null."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = np.frombuffer(joined, np.uint8)
    return (len(words), int(np.count_nonzero((chars & 0xC0) != 0x80)),
            len(text.translate(None, DROP[0])), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), *(len(text.translate(None, d)) for d in DROP[1:]))


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    """The measures of each text, given in binary form."""
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc, *MEASURES)`` for every row over its whole text; ``doc`` holds the row itself."""
    return (docs.select(F.struct("*").alias("doc"), measures(F.col(text_col).cast("binary")).alias("m"))
            .select("doc", "m.*"))


def feature(name: str) -> Column:
    top, bottom = FEATURES[name].split(" / ")
    return F.coalesce(F.try_divide(F.col(top).cast("double"), F.col(bottom)), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def column(self) -> Column:
        x = feature(self.feature)
        return x > self.threshold if self.above else x <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covers(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(size, bool))


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, most: int = 4) -> list[Condition]:
    """Add the condition that best parts poor from good until no good document is covered.

    Rejecting a good document costs as much as missing ``GOOD_WEIGHT`` poor ones.
    """
    rule: list[Condition] = []
    inside = np.ones(len(poor), bool)
    while len(rule) < most and (~poor & inside).any():
        best, gain = None, int((poor & inside).sum() - GOOD_WEIGHT * (~poor & inside).sum())
        for name, x in values.items():
            cuts = np.unique(np.quantile(x[inside], np.linspace(0, 1, 101)))
            for cut in (cuts[1:] + cuts[:-1]) / 2:
                high = inside & (x > cut)
                for above, part in ((True, high), (False, inside & ~high)):
                    g = int((poor & part).sum() - GOOD_WEIGHT * (~poor & part).sum())
                    if g > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.98,
                least: int = 3, most: int = 12) -> list[list[Condition]]:
    """An ordered list of rules; each rejects at least ``least`` unseen documents with ``precision``."""
    rules = []
    left = np.arange(len(poor))
    while len(rules) < most and poor[left].sum() >= 2 * least:
        pruning = np.arange(len(left)) % 3 == len(rules) % 3
        grown, unseen = left[~pruning], left[pruning]
        rule = _grow({k: v[grown] for k, v in values.items()}, poor[grown])
        seen = {k: v[unseen] for k, v in values.items()}

        def worth(part: list[Condition]) -> tuple[float, int]:
            hit = _covers(part, seen, len(unseen))
            p, n = (poor[unseen] & hit).sum(), (~poor[unseen] & hit).sum()
            return (p - n) / max(p + n, 1), int(p)

        heads = [rule[:i] for i in range(1, len(rule) + 1)]
        rule = max(heads, key=worth, default=[])
        value, hits = worth(rule) if rule else (0, 0)
        if hits < least or value < 2 * precision - 1:
            break
        rules.append(rule)
        left = left[~_covers(rule, {k: v[left] for k, v in values.items()}, len(left))]
    return rules


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[list[Condition]]:
    """Learn from ``labels (doc_id, quality)``, 0 for poor and 1 for good.

    At most ``sample`` labelled documents are used, chosen by a hash of their ids.  A
    document with both labels counts as poor.  Without enough poor ones the list is empty.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy(F.col("doc_id").alias("id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    known = (docs.select("doc_id", "text")
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("id"), "left_semi"))
    rows = (measured(known).withColumn("id", F.col("doc.doc_id"))
            .join(F.broadcast(chosen), "id").where("n_words > 0")
            .select("id", "quality", *(feature(f).alias(f) for f in FEATURES))
            .toPandas().sort_values(["id", *FEATURES]).drop_duplicates("id"))
    order = np.random.default_rng(0).permutation(len(rows))
    rows = rows.iloc[order]
    return learn_rules({f: rows[f].to_numpy(float) for f in FEATURES},
                       rows["quality"].to_numpy() == 0)


def decision(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects a measured document, from 1; null if none does."""
    found = F
    for number, rule in enumerate(rules, 1):
        found = found.when(reduce(Column.__and__, (c.column() for c in rule)), number)
    return F.lit(None).cast("int") if found is F else found


def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``(doc, *MEASURES, base_failed, rejected_by, kept)`` for every row of ``docs``.

    Texts with fewer than ``MIN_WORDS`` words or too many repeated ones fail outright, null texts
    among them; the learned rules decide on the rest.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measured(docs).withColumn("base_failed", failed)
            .withColumn("rejected_by", decision(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, by rules learned from ``labels``."""
    return judge(docs, learn(docs, labels)).where("kept").select("doc.*")


def judge_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict, by rules learned from the table of labels."""
    docs = read_documents(spark, data_dir)
    rules = learn(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return (judge(docs.select("doc_id", "text"), rules)
            .select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "rejected_by"))
