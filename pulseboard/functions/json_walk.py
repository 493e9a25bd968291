"""Walks over JSON texts of unknown depth, for use in Python workers."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},:]|[^\s"\[\]{},:]+')
KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", list: "array"}


def _refuse(constant: str) -> None:
    raise ValueError(constant)


class Members(list):
    """The members of an object as pairs, so that repeated names stay apart."""


def values_of(text: str) -> Iterator[tuple[str, str]]:
    """``path, type`` of every value below the top object, none if the text isn't one strict JSON object.

    A path joins member names with dots and has ``[]`` for each step into an array."""
    try:
        top = json.loads(text, object_pairs_hook=Members, parse_constant=_refuse)
    except ValueError:
        return
    if not isinstance(top, Members):
        return
    waiting = [("", top)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, Members):
            inside = [(f"{path}.{name}" if value is not top else name, v) for name, v in value]
        else:
            inside = [(f"{path}[]", v) for v in value]
        for place, v in inside:
            yield place, "object" if isinstance(v, Members) else KINDS[type(v)]
            if isinstance(v, list):
                waiting.append((place, v))


def without_elements(text: str, list_name: str, unwanted: set[str]) -> tuple[str, list[str | None], int]:
    """Take string elements out of every array that is a member called ``list_name``, at any depth.

    ``unwanted`` holds trimmed lower-case strings.  Returns the text, otherwise as it was, what those
    arrays still hold in text order (elements that are no strings as JSON text), and how many went."""
    arrays, stack, before, name = [], [], "", None
    for token in TOKEN.finditer(text):
        part = token.group()
        inside = stack[-1] if stack else None  # the elements of a wanted array, or None in any other container
        if inside is not None and part not in (",", "]"):
            inside.append([token.start(), token.end()])
        if part in ("{", "["):
            wanted = part == "[" and before == ":" and name == list_name
            stack.append([] if wanted else None)
            if wanted:
                arrays.append(stack[-1])
        elif part in ("}", "]"):
            stack.pop()
            if stack and stack[-1] is not None:
                stack[-1][-1][1] = token.end()  # an element that is a container ends here
        elif part[0] == '"' and before in ("{", ","):
            name = json.loads(part)
        before = part
    cuts, kept = [], []
    for elements in arrays:
        values = [json.loads(text[a:b]) for a, b in elements]
        gone = [isinstance(v, str) and v.strip().lower() in unwanted for v in values]
        kept += [v if v is None or isinstance(v, str) else text[a:b] for v, (a, b), g in zip(values, elements, gone, strict=True) if not g]
        last = max((i for i, g in enumerate(gone) if not g), default=-1)
        for i, ((a, b), g) in enumerate(zip(elements, gone, strict=True)):
            if g and i < last:
                cuts.append((a, elements[i + 1][0]))
        if last + 1 < len(elements):  # all behind the last one kept
            cuts.append((elements[last][1] if last >= 0 else elements[0][0], elements[-1][1]))
    out, at = [], 0
    for a, b in sorted(cuts):
        out.append(text[at:a])
        at = max(at, b)
    return "".join(out) + text[at:], kept, len(cuts)
