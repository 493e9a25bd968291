"""Typed fields of stored payloads and the dimension normal form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.json_doc import allow_repeated_names, array_size_member, integer_member, string_member
from pulseboard.functions.text_normal import normal_form
from pulseboard.operators.parsing import settle


def payload_fields(archive: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and typed payload fields: ``event_type`` (top-level
    ``type`` string), ``actor_id`` (integer at ``actor.id``), ``repo_name``
    (string at ``repo.name``) and ``recipient_count`` (length of a top-level
    ``mails_group`` array).  Fields missing or of another JSON type are null."""
    docs = allow_repeated_names(archive).select(*keep, F.try_parse_json("payload").alias("_doc"))
    doc = F.col("_doc")
    return settle(docs, keep, [string_member(doc, "type").alias("event_type"),
                               integer_member(doc, "actor.id").alias("actor_id"),
                               string_member(doc, "repo.name").alias("repo_name"),
                               array_size_member(doc, "mails_group").alias("recipient_count")])


def _counted_spellings(rows: DataFrame, dimensions=("language", "nation")) -> DataFrame:
    """Rows per exact value of each dimension, with the value's normal form.

    Rows are counted first (a partial aggregate), so the Python normal form runs
    once per distinct value, not per row."""
    out = None
    for d in dimensions:
        counted = (rows.where(F.col(d).isNotNull()).groupBy(F.col(d).alias("variant"))
                   .agg(F.count(F.lit(1)).alias("rows")).withColumn("dimension", F.lit(d)))
        out = counted if out is None else out.unionByName(counted)
    return out.withColumn("normal", normal_form(F.col("variant")))


def spelling_variants(rows: DataFrame, dimensions=("language", "nation")) -> DataFrame:
    """Spellings of a dimension that share a normal form with another spelling."""
    spellings = Window.partitionBy("dimension", "normal")
    shared = _counted_spellings(rows, dimensions).withColumn("_n", F.count(F.lit(1)).over(spellings))
    return shared.where(F.col("_n") >= 2).select("dimension", "normal", "variant", "rows")


def elected_spellings(rows: DataFrame, dimensions=("language", "nation")) -> DataFrame:
    """Each spelling (``variant``) and the most frequent one of the same normal form (``spelling``);
    of equally frequent ones, the first in binary order."""
    by_votes = Window.partitionBy("dimension", "normal").orderBy(F.desc("rows"), "variant")
    return _counted_spellings(rows, dimensions).select("dimension", "variant", F.first("variant").over(by_votes).alias("spelling"), "rows")
