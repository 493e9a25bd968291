"""Collaborator lists of an event record, and the address check.

Two extraction modes:

* JSON mode (the default): the first place in the value text where the quoted
  key ``"mails_group"``, optional white space, ``:``, optional white space and a
  JSON array of strings or nulls occur, at any depth.  The rest of the text need
  not be valid JSON.  Elements are decoded (escapes resolved), order, repeats,
  empty strings and nulls are kept.
* Text mode: the original plain-text cut, quirks included: delete every double
  quote, find the first ``mails_group`` (not at the very start), take the text
  between the next ``[`` and the next ``]`` and split it on commas.  Kept for
  comparison with JSON mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[ \t\n\r]*"
# A JSON string literal: no control characters, and only JSON's own escapes.
# Possessive quantifiers keep long strings linear.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
_ELEMENT = rf"(?:{_STRING}|null)"
# Group 1 is the array text that follows the quoted key.
RECIPIENT_LIST = rf'"mails_group"{_WS}:{_WS}(\[{_WS}(?:{_ELEMENT}{_WS}(?:,{_WS}{_ELEMENT}{_WS})*+)?\])'

# Characters an address may not contain anywhere (besides white space).
_FORBIDDEN = r'<>()\[\],;:"'
# local@domain with exactly one '@', non-empty parts, no white space or
# forbidden characters, and a '.' inside the domain that is not at either end.
VALID_ADDRESS = rf"(?U)^[^@\s{_FORBIDDEN}]+@[^@\s{_FORBIDDEN}]+\.[^@\s{_FORBIDDEN}]+\z"


def recipients_json(text: Column) -> Column:
    """The decoded collaborator list (possibly empty), or null when none is found."""
    found = F.regexp_extract(text, RECIPIENT_LIST, 1)
    return F.when(found != "", F.from_json(found, "array<string>"))


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def recipients_text(text: Column) -> Column:
    """Text-mode extraction as ``struct<recipients array<string>, rejected boolean>``.

    Null when ``mails_group`` is absent or starts the text.  ``rejected`` is true
    (and ``recipients`` null) when no ``]`` follows or it comes before the body.
    Like Java's ``String.split``, trailing empty strings are dropped, while an
    empty body gives one empty string.
    """
    def from_key(unquoted: Column) -> Column:
        start = F.instr(unquoted, "mails_group")  # 1-based; 0 when absent
        return F.when(start > 1, F.substr(unquoted, start))

    def cut(rest: Column) -> Column:
        open_at, close_at = F.instr(rest, "["), F.instr(rest, "]")
        rejected = close_at <= open_at  # also when there is no ']'
        body = F.substr(rest, open_at + 1, close_at - open_at - 1)
        return F.when(rest.isNotNull(), F.struct(F.when(~rejected, _computed_once(body, parts)).alias("recipients"), rejected.alias("rejected")))

    def parts(body: Column) -> Column:
        trimmed = F.rtrim(body, F.lit(","))
        return (F.when(body == "", F.array(F.lit("")))
                 .when(trimmed == "", F.array().cast("array<string>"))
                 .otherwise(F.split(trimmed, ",", -1)))

    return _computed_once(_computed_once(F.replace(text, F.lit('"'), F.lit("")), from_key), cut)


def valid_address(recipient: Column) -> Column:
    """True for an address a transport can accept; false (never null) otherwise."""
    return F.coalesce(recipient.rlike(VALID_ADDRESS), F.lit(False))
