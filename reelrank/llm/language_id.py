"""Language identification by nearest centroid.

A text becomes a vector of hashed character n-grams (one to three characters, within words),
weighted by TF-IDF and scaled to length one.  Each language has several centroids, because
one language holds several kinds of text: k-means groups the language's sample, and a text gets
the language of the centroid with the highest cosine.  A text too far from every centroid
is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import read_documents

DIMS = 1 << 13  # hashed n-gram features
CENTROIDS = 8  # per language
SAMPLE_PER_LANGUAGE = 1000  # texts that k-means sees for each language
MIN_COSINE = 0.2  # below it a text is rejected
UNDETERMINED = "und"
MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
CHUNK = 1 << 18
LETTER = r"\p{L}"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs; everything but letters separates words."""
    total = np.zeros(DIMS)
    text = text.lower()
    for at in range(0, len(text), CHUNK):  # long texts in parts that overlap by two characters
        part = text[max(at - 2, 0):at + CHUNK]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = (codes >= 0xC0) | ((codes >= 97) & (codes <= 122))
        codes = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint32)
        one = codes * MIX[0]
        two = one[:-1] ^ (codes[1:] * MIX[1])
        three = two[:-1] ^ (codes[2:] * MIX[2])
        inner = codes != 0
        grams = np.concatenate([one[inner], two[inner[:-1] | inner[1:]], three[inner[1:-1]]])
        total += np.bincount((grams * MIX[2]) >> np.uint32(32 - 13), minlength=DIMS)
    return total


def unit_rows(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of n-gram counts as TF-IDF vectors of length one."""
    rows = (np.log1p(counts) * idf).astype(np.float32)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def cluster(rows: np.ndarray, k: int, steps: int = 15, least: float = 0.05) -> np.ndarray:
    """Up to ``k`` centroids of unit rows by spherical k-means from spread-out starts.

    Groups below a share of ``least`` are dissolved: they hold mislabelled texts.
    """
    centres = rows[:1]
    for _ in range(min(k, len(rows)) - 1):
        far = int(np.argmin((rows @ centres.T).max(axis=1)))
        centres = np.vstack([centres, rows[far]])
    for _ in range(steps):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = centres[sizes >= least * len(rows)]
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = sums[norms[:, 0] > 0] / norms[norms[:, 0] > 0]
    return centres


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from rows with a text and a language.

    Document frequencies cover all rows.  k-means uses at most ``sample`` texts of each
    language, chosen by a hash of their ids, and runs as one task per language.
    """
    rows = (docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).alias("lang"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(DIMS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                total += gram_counts(text.as_py()) > 0
                texts += 1
        yield pa.record_batch([pa.array([*range(DIMS), -1]), pa.array([*total.tolist(), texts])],
                              names=["gram", "n"])

    seen = dict(rows.select("text").mapInArrow(frequencies, "gram long, n long")
                .groupBy("gram").agg(F.sum("n")).collect())  # one row per hashed gram
    texts = seen.pop(-1, 0)
    idf = np.log((1 + texts) / (1 + np.array([seen.get(i, 0) for i in range(DIMS)]))) + 0.1

    # A hash thins each language to about twice its sample first, so that the ranking of a
    # very common language stays small.
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("id", F.lit("thin")), F.lit(1 << 30)) / (1 << 30)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select("id", "lang").join(F.broadcast(sizes), "lang")
              .where(place * F.col("size") < 2 * sample)
              .withColumn("at", F.row_number().over(order))
              .where(F.col("at") <= sample).select("id", "lang").distinct())

    def group(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id").head(sample)
        counts = np.stack([gram_counts(t).astype(np.float32) for t in part["text"]])
        found = cluster(unit_rows(counts, idf), centroids)
        return pd.DataFrame({"lang": key[0], "centroid": [c.tobytes() for c in found]})

    found = (rows.join(F.broadcast(chosen), ["id", "lang"])
             .groupBy("lang").applyInPandas(group, "lang string, centroid binary").collect())
    found = sorted(found, key=lambda r: (r["lang"], bytes(r["centroid"])))
    return LanguageModel([r["lang"] for r in found],
                         np.array([np.frombuffer(r["centroid"], np.float32) for r in found])
                         .reshape(-1, DIMS), idf)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
            min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, lang_pred, score, rejected)`` for every row.

    ``score`` is the cosine to the nearest centroid; ``rejected`` marks texts whose score is
    below ``min_cosine``.  A text without a letter, or a model without languages, gives
    ``und``, 0 and true.  Of equally near languages the first by name wins.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts = np.stack([gram_counts(t or "") for t in part.column(1).to_pylist()])
                known = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                if len(model.languages):
                    cosines = unit_rows(counts, model.idf) @ model.centroids.T
                    best = np.argmax(cosines, axis=1)
                    score = np.clip(cosines.max(axis=1), 0, 1).astype(float)
                else:
                    known &= False
                    best, score = np.zeros(len(known), int), np.zeros(len(known))
                score = np.where(known, score, 0.0)
                yield pa.record_batch([
                    part.column(0),
                    pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                             pa.string()),
                    pa.array(score), pa.array(score < min_cosine)],
                    names=["id", "lang_pred", "score", "rejected"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False)).alias("known"))
            .mapInArrow(run, "id long, lang_pred string, score double, rejected boolean"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their ids, never takes part in learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; learned without the held-out fifth."""
    docs = read_documents(spark, data_dir)
    model = fit(docs.where(~is_held_out(F.col("doc_id"))))
    return (predict(docs, model).withColumnRenamed("id", "doc_id")
            .withColumn("held_out", is_held_out(F.col("doc_id")))
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))
