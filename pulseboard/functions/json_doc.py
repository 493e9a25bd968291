"""Strict JSON objects and typed access to their members.

``try_parse_json`` alone accepts trailing text after the first value
(``{"a":1} x``).  Wrapping the text in ``[`` ``]`` makes any trailing token a
syntax error, and requiring exactly one element rejects ``{..},{..}``.  The
result is a variant holding one JSON object, or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names schema_of_variant reports for JSON integers that fit in 64 bits.
INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def allow_repeated_names(rows: DataFrame) -> DataFrame:
    """Let the session of ``rows`` parse objects that repeat a member name, which
    is valid JSON; the last member counts.  Returns ``rows``."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows


def wrapped_json(text: Column) -> Column:
    """``text`` parsed as the only element of a JSON array (null if not valid)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def object_of(wrapped: Column, text: Column) -> Column:
    """The object inside ``wrapped_json(text)``; null unless the text is exactly
    one strict (RFC 8259) JSON object, surrounding white space allowed."""
    single = wrapped.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull()
    starts_as_object = text.rlike(r"^[ \t\n\r]*\{")
    return F.when(starts_as_object & single, F.variant_get(wrapped, "$[0]", "variant"))


def strict_object(text: Column) -> Column:
    """``object_of(wrapped_json(text), text)`` as one expression.  Jobs compute
    ``wrapped_json`` in a projection of its own so the parse runs once."""
    return object_of(wrapped_json(text), text)


def _path(name: str) -> str:
    return "$" + "".join(f'["{part}"]' for part in name.split("."))


def member(doc: Column, name: str) -> Column:
    """The member at a dotted path as a variant (SQL null when absent)."""
    return F.variant_get(doc, _path(name), "variant")


def string_member(doc: Column, name: str) -> Column:
    """The member's string value; null when absent, JSON null or not a string."""
    v = member(doc, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def integer_member(doc: Column, name: str) -> Column:
    """The member as a 64-bit integer when it is a JSON integer, else null."""
    v = member(doc, name)
    return F.when(F.schema_of_variant(v).isin(*INTEGRAL_TYPES), F.variant_get(v, "$", "bigint"))


def member_text(doc: Column, name: str) -> Column:
    """The member as text: a string's value, or the JSON text of any other
    non-null value; null when absent or JSON null."""
    v = member(doc, name)
    kind = F.schema_of_variant(v)
    return (F.when(kind == "STRING", F.variant_get(v, "$", "string"))
             .when(kind != "VOID", F.to_json(v)))


def array_size_member(doc: Column, name: str) -> Column:
    """Number of elements when the member is an array, else null."""
    return F.size(F.try_variant_get(doc, _path(name), "array<variant>")).cast("int")


def object_keys(doc: Column) -> Column:
    """Top-level member names of an object variant."""
    return F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))


def without_text_members(text: Column, names: list[str]) -> Column:
    """The text of a JSON object without its top-level members called ``names`` that hold a string or null.

    All else keeps its text: other numbers of digits, repeated names and nested members stay as they
    are.  ``text`` must be valid JSON.  Names spelled with escapes count as other names."""
    value = r'"(?:[^"\\]++|\\.)*+"'
    # Valid JSON holds no raw control characters, so one can mark where such members begin and end, at any depth.
    member = rf'((?:,\s*)?(?<=[\{{,\s])"(?:{"|".join(names)})"\s*:\s*(?:{value}|null))'
    pieces = F.split(F.regexp_replace(text, member, "\x01$1\x01"), "\x01")
    numbered = F.transform(pieces, lambda p, i: F.struct(p.alias("text"), (i % 2 == 1).alias("marked")))

    def depth(piece: Column) -> Column:
        bare = F.regexp_replace(piece, value, "")
        return F.length(F.translate(bare, "}]", "")) - F.length(F.translate(bare, "{[", ""))

    def step(state: Column, piece: Column) -> Column:
        drop = piece["marked"] & (state["depth"] == 1)
        # Behind a first member that was left out, the next comma goes too.
        rest = F.when(state["first"] & ~piece["marked"], F.regexp_replace(piece["text"], r"^\s*,\s*", "")).otherwise(piece["text"])
        return F.struct(F.when(drop, state["text"]).otherwise(F.concat(state["text"], rest)).alias("text"),
                        F.when(piece["marked"], state["depth"]).otherwise(state["depth"] + depth(piece["text"])).alias("depth"),
                        (state["first"] & (drop | (F.trim(piece["text"]) == "")) | drop & ~piece["text"].startswith(",")).alias("first"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"), F.lit(False).alias("first"))
    return F.aggregate(numbered, start, step, lambda s: s["text"])
