"""Prepare a training corpus: filter, remove duplicates, decontaminate, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step before
it kept and the folder of tables, and returns documents with the columns they came with; the last
returns what the token files hold.  Near-duplicates and leaks are decided for each row, also where
rows share a doc_id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.decontaminate import find_leaks
from pulseboard.llm.files import stored
from pulseboard.llm.mixing import mix, repeat_documents
from pulseboard.llm.simhash import near_duplicates
from pulseboard.llm.token_store import store_tokens
from pulseboard.llm.toxicity import fit_lexicon, toxicity
from pulseboard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents with a toxicity score of 0.5 or more."""
    lexicon = fit_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), lexicon) < 0.5)


def named(docs: DataFrame) -> DataFrame:
    """Add ``__name``, the doc_id and a digest of the text: rows that share a doc_id, or have none, are told apart.

    Names without a doc_id come last in order.  They are never null, and nulls inside them are equal.
    """
    digest = F.unhex(F.sha2("text", 256))
    return docs.withColumn("__name", F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), digest.alias("digest")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, once."""
    docs = named(docs)
    groups = near_duplicates(docs.select(F.col("__name").alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__name"))
    return docs.join(others, "__name", "left_anti").dropDuplicates(["__name"]).drop("__name")


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain passages of the benchmark."""
    docs = named(docs)
    leaks = find_leaks(docs.select(F.col("__name").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("__name")), "__name", "left_anti").drop("__name")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources take up their target shares."""
    return repeat_documents(docs, mix(docs))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and list them as read from the files."""
    return store_tokens(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
