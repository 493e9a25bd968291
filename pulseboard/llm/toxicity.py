"""Toxicity scores from a weighted lexicon, matched with an Aho-Corasick automaton."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.llm.decontaminate import word_hashes
from pulseboard.llm.files import stored
from pulseboard.llm.samples import held_out, labelled_sample
from pulseboard.sources.tables import read_table

# Cyrillic and Greek letters that look like Latin ones, and those Latin ones.
LOOKALIKES = str.maketrans("авеіјкмнорстухѕԁαβεικνορτυχ", "abeijkmhopctyxsdabeikvoptux")
GREEK_OR_CYRILLIC = re.compile("[\u0370-\u052f]")
ACCENTS = re.compile("[\u0300-\u036f]+")
# Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
SIGNS = re.compile(r"[@$]+(?=[^\W_])")
DIGITS = re.compile("[013457]+")
WORDS = re.compile(r"[^\W_]+")
# Harmless phrases that contain insulting words.
BENIGN = ("trash can", "trash bag", "trash bin", "circus clown", "clown fish")
PREFIXES = range(4, 8)
SKETCHES = tuple(np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64))


def _letters(digits: re.Match) -> str:
    before, after = digits.string[max(0, digits.start() - 1) : digits.start()], digits.string[digits.end() : digits.end() + 1]
    return digits[0].translate(SUBSTITUTES) if before.isalpha() or after.isalpha() else digits[0]


def fold(text: str | None) -> str:
    """Lower-case words between single spaces, without accents, lookalikes and digits for letters.

    Digits are read as letters next to a letter, and signs before a letter or digit.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = ACCENTS.sub("", unicodedata.normalize("NFKD", text))
        if GREEK_OR_CYRILLIC.search(text):
            text = text.translate(LOOKALIKES)
    if "@" in text or "$" in text:
        text = SIGNS.sub(lambda signs: signs[0].translate(SUBSTITUTES), text)
    return f" {' '.join(WORDS.findall(DIGITS.sub(_letters, text)))} "


@F.pandas_udf(T.ArrayType(T.LongType()))
def min_hashes(texts: pd.Series) -> pd.Series:
    """The smallest hashes of a text's five-word shingles under each of ``SKETCHES``; shorter texts use their words."""
    out = []
    for text in texts:
        words = word_hashes(text)
        shingles = sum((words[i : len(words) - 4 + i] * np.uint64(2 * i + 3) for i in range(5)), np.uint64(0)) if len(words) > 4 else words
        out.append([int((shingles * factor).min(initial=np.uint64(2**64 - 1)).view(np.int64)) for factor in SKETCHES])
    return pd.Series(out)


@dataclass
class Lexicon:
    """Terms with weights, harmless phrases, and the weight per word from which a text counts as toxic.

    Terms start with a space, so they match from the start of a word; those that end with one match whole words.
    """

    weights: dict[str, float]
    benign: tuple[str, ...] = BENIGN
    threshold: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.benign:
            found.add_word(folded := fold(phrase), (len(folded), None))
        found.make_automaton()
        return found


def density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """The total weight of the terms in a text outside harmless phrases, per word (ten at least)."""
    folded = fold(text)
    if not len(automaton):
        return 0.0
    found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
    ends = [end for _, end, weight in found if weight is None]
    # The earliest start of a harmless phrase among those that end with the i-th or later.
    starts = list(accumulate((start for start, _, weight in reversed(found) if weight is None), min))[::-1]
    total = sum(w for start, end, w in found if w is not None and not ((i := bisect_left(ends, end)) < len(ends) and starts[i] <= start))
    return total / max(10, folded.count(" ") - 1)


def fit_lexicon(documents: DataFrame, labels: DataFrame, rows_per_label: int = 5_000, min_evidence: float = 35.0, min_weight: float = 4.0) -> Lexicon:
    """Learn a lexicon from texts (doc_id, text) and their labels (doc_id, toxic: 1 or 0), without held-out documents.

    Words and beginnings of words are counted over a sample of at most about ``rows_per_label`` documents of
    either label.  Those that toxic documents hold more often than chance explains (a likelihood
    ratio of ``min_evidence``) are weighted by their log odds, ``min_weight`` at least; of terms that contain each other the
    best attested stays.  The threshold is the one that tells the sample's labels apart best.
    Copies and near-copies in the sample would make the rare words they share look telling, so one of
    those that agree in any of three min-hashes stays.  Without documents of both labels the lexicon is
    empty and every score is 0.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    # The limit holds for odd tables too, where one id has very many labels.
    chosen = labelled_sample(known, "toxic", rows_per_label).orderBy(F.xxhash64("doc_id", "toxic")).limit(4 * rows_per_label)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("doc_id", "toxic", "text", min_hashes("text").alias("sketch"))
    for i in range(len(SKETCHES)):
        alike = Window.partitionBy("toxic", F.col("sketch")[i]).orderBy("doc_id", "text")
        sample = sample.withColumn("nth", F.row_number().over(alike)).where("nth = 1").drop("nth")
    sample = stored(sample.select("toxic", "text"), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"], strict=True):
                words = set(fold(text.as_py()).split())
                seen[toxic].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n} | {""})
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    counts = sample.mapInArrow(count, "term string, clean bigint, toxic bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    documents = counts.where("term = ''").first()
    if documents is None or not documents.clean or not documents.toxic:
        return Lexicon({})
    share = documents.toxic / (documents.clean + documents.toxic)
    toxic, clean = F.col("toxic"), F.col("clean")
    expected = (toxic + clean) * share
    part = lambda seen, meant: F.when(seen > 0, seen * F.log(seen / meant)).otherwise(0.0)
    evidence = 2 * (part(toxic, expected) + part(clean, (toxic + clean) - expected))
    odds = F.log((toxic + 0.5) / documents.toxic) - F.log((clean + 0.5) / documents.clean)
    terms = counts.where("term <> ''").select("term", odds.alias("weight"), evidence.alias("evidence"), (toxic > expected).alias("more"))
    terms = terms.where(F.col("more") & (F.col("weight") >= min_weight) & (F.col("evidence") >= min_evidence))
    best = terms.orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").collect()
    weights: dict[str, float] = {}
    beginnings: set[str] = set()  # of the terms kept
    for term, weight, *_ in best:
        own = [term[:n] for n in range(1, len(term) + 1)]
        if term not in beginnings and weights.keys().isdisjoint(own):
            weights[term] = weight
            beginnings.update(own)
    lexicon = Lexicon(weights)
    scored = sample.select("toxic", text_density(F.col("text"), lexicon).alias("density")).toPandas().sort_values("density")
    # Cut where the share of clean documents below plus that of toxic ones above is highest.
    values, is_toxic = scored["density"].to_numpy(), scored["toxic"].to_numpy()
    gain = np.cumsum(1 - is_toxic) / max(1, (1 - is_toxic).sum()) - np.cumsum(is_toxic) / max(1, is_toxic.sum())
    gain[:-1][values[:-1] == values[1:]] = -1
    cut = int(gain.argmax())
    lexicon.threshold = float(values[cut] + values[min(cut + 1, len(values) - 1)]) / 2 or 1.0
    return lexicon


def text_density(text: Column, lexicon: Lexicon) -> Column:
    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([density(t, automaton) for t in texts], dtype="float64")

    return measure(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """A score from 0 to 1, 0.5 at the lexicon's threshold; null and empty texts score 0."""
    found = text_density(text, lexicon)
    return found / (found + lexicon.threshold)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    documents = read_table(spark, sf_dir, "documents")
    lexicon = fit_lexicon(documents, read_table(spark, sf_dir, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
