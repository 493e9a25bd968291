"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.samples import held_out, labelled_sample
from pulseboard.sources.tables import read_table

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
STRETCH = 1 << 20  # characters hashed at a time
BLOCK = 1 << 13  # rows of the matrix taken at a time
UNKNOWN = "und"


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The bucket of every character n-gram of a text in lower case, a stretch and an order at a time."""
    text = text.lower()
    for start in range(0, len(text), STRETCH):
        piece = text[start : start + STRETCH + max(ORDERS) - 1]
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")
        for order in ORDERS:
            count = min(STRETCH, len(points) - order + 1)
            if count > 0:
                total = np.full(count, order, np.uint32)
                for i in range(order):
                    total = (total ^ points[i : i + count]) * np.uint32(0x9E3779B1)
                    total ^= total >> np.uint32(15)
                yield total & np.uint32(BUCKETS - 1)


def log_likelihoods(buckets: np.ndarray, log_probability: np.ndarray) -> np.ndarray:
    """The sum of the buckets' rows.  Long texts repeat buckets: each is counted first and looked up once."""
    if len(buckets) < BLOCK:
        return log_probability[buckets].sum(axis=0, dtype=np.float64)
    counts = np.bincount(buckets, minlength=BUCKETS).astype(np.float64)
    return sum(counts[i : i + BLOCK] @ log_probability[i : i + BLOCK] for i in range(0, BUCKETS, BLOCK))


def fit_languages(labelled: DataFrame, rows_per_language: int = 2_000) -> tuple[list[str], np.ndarray]:
    """Languages, and a matrix of log probabilities: a row for each bucket, a column for each language.

    Learns from the columns doc_id, text and lang, on a sample of at most about ``rows_per_language``
    documents of each language.  All languages are held equally likely beforehand.  Without labelled texts there is no language.
    """
    sample = labelled_sample(labelled.where(F.col("text").isNotNull()), "lang", rows_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in ngram_buckets(text.as_py()):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(own[used])],
                                             names=["lang", "bucket", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    totals = np.full((BUCKETS, len(languages)), 0.5)
    totals[counts["bucket"], np.searchsorted(languages, counts["lang"]) if languages else []] += counts["n"]
    return languages, np.log(totals / totals.sum(axis=0)).astype(np.float32)


def identify(documents: DataFrame, languages: list[str], log_probability: np.ndarray) -> DataFrame:
    """Columns doc_id, lang_pred and score (its probability, 0 to 1), a row per document.

    Whole texts are scored.  Null texts and those without a letter are ``und`` with score 0, as
    are all if no language was learned.
    """
    model = documents.sparkSession.sparkContext.broadcast(log_probability)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        totals = np.zeros((len(texts), len(languages)))
        for i, text in enumerate(texts):
            for buckets in ngram_buckets(text or ""):
                totals[i] += log_likelihoods(buckets, model.value)
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang_pred": np.array(languages, object)[best], "score": share})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if languages else F.lit(False)
    found = documents.select("doc_id", lettered.alias("lettered"), predict("text").alias("p")) if languages else documents.select(
        "doc_id", lettered.alias("lettered"), F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")).alias("p"))
    return found.select("doc_id", F.when(F.col("lettered"), F.col("p.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("p.score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read_table(spark, sf_dir, "documents")
    found = identify(documents, *fit_languages(documents.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
