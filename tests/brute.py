"""Plain-Python statements of the parsing, recipient and address rules, used
to check the Spark jobs record by record on small tables."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z\Z", re.ASCII)


def _no_constants(name):
    raise ValueError(name)


def text_of(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


def strict_json(text: str | None):
    """(ok, parsed) for strict RFC 8259 JSON text."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return False, None


def json_object(value: bytes | None) -> dict | None:
    ok, obj = strict_json(text_of(value))
    return obj if ok and isinstance(obj, dict) else None


def instant(text) -> datetime | None:
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or "").ljust(3, "0")[:3]) * 1000
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=timezone.utc)
    except ValueError:
        return None


def parse(value: bytes | None):
    """(reason, event_time, language, nation, type) of one event record."""
    obj = json_object(value)
    if obj is None:
        return "bad_json", None, None, None, None
    t = instant(obj.get("timestamp"))
    if t is None:
        return "bad_timestamp", None, None, None, None

    def s(name):
        v = obj.get(name)
        return v if isinstance(v, str) else None
    return None, t, s("language"), s("nation"), s("type")


_KEY = '"mails_group"'
_decoder = json.JSONDecoder()


def recipients_json(value: bytes | None):
    """First JSON array of strings or nulls after the quoted key, at any depth."""
    text = text_of(value)
    if text is None:
        return None
    start = 0
    while True:
        i = text.find(_KEY, start)
        if i < 0:
            return None
        j = i + len(_KEY)
        while j < len(text) and text[j] in " \t\n\r":
            j += 1
        if j < len(text) and text[j] == ":":
            j += 1
            while j < len(text) and text[j] in " \t\n\r":
                j += 1
            if j < len(text) and text[j] == "[":
                try:
                    arr, _ = _decoder.raw_decode(text, j)
                    if all(x is None or isinstance(x, str) for x in arr):
                        return arr
                except ValueError:
                    pass
        start = i + 1


def recipients_text(value: bytes | None):
    """(recipients, rejected) of the plain-text cut, or None for no row."""
    text = text_of(value)
    if text is None:
        return None
    t = text.replace('"', "")
    i = t.find("mails_group")
    if i <= 0:
        return None
    rest = t[i:]
    lb = rest.find("[")
    b = lb + 1 if lb >= 0 else 0
    e = rest.find("]")
    if e < 0 or e < b:
        return None, True
    body = rest[b:e]
    if body == "":
        return [""], False
    parts = body.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts, False


_BAD = set('<>()[],;:"')


def valid_address(addr) -> bool:
    if addr is None or addr.count("@") != 1:
        return False
    if any(c.isspace() or c in _BAD for c in addr):
        return False
    local, domain = addr.split("@")
    return bool(local) and "." in domain[1:-1]


def key_id(key: bytes | None):
    if key is None or len(key) != 8:
        return None
    return int.from_bytes(key, "big", signed=True)


KEYED_FIELDS = {"event_id", "timestamp", "language", "nation"}


def conform_keyed(value: bytes | None):
    """(reason, event_id, timestamp, language, nation) of one keyed record."""
    obj = json_object(value)
    if obj is None:
        return "bad_json", None, None, None, None
    if set(obj) - KEYED_FIELDS:
        return "unknown_field", None, None, None, None
    eid = obj.get("event_id")
    if not isinstance(eid, int) or isinstance(eid, bool):
        return "null_key", None, None, None, None
    ts = obj.get("timestamp")
    t = None
    if ts is not None:
        t = instant(ts)
        if t is None:
            return "bad_timestamp", None, None, None, None

    def s(name):
        v = obj.get(name)
        return v if isinstance(v, str) else None
    return None, eid, t, s("language"), s("nation")


def distinct(records):
    """Records keyed by (topic, partition, offset)."""
    out = {}
    for r in records:
        out[(r["topic"], r["partition"], r["offset"])] = r
    return list(out.values())


def version_order(versions):
    """Versions of one event_id in version order."""
    if len({v["partition"] for v in versions}) == 1:
        return sorted(versions, key=lambda v: v["offset"])
    return sorted(versions, key=lambda v: (v["timestamp"], v["partition"], v["offset"]))


def keyed_versions(records):
    """event_id -> ordered valid versions (dicts with record fields and row)."""
    by_id = {}
    for r in distinct(records):
        reason, eid, t, lang, nation = conform_keyed(r["value"])
        if reason is None:
            by_id.setdefault(eid, []).append({**r, "row": (eid, t, lang, nation)})
    return {eid: version_order(vs) for eid, vs in by_id.items()}


def merged_store(store_rows, records):
    """event_id -> (event_id, timestamp, language, nation, written_at) after merging."""
    out = {r["event_id"]: (r["event_id"], r["timestamp"], r["language"], r["nation"], r["written_at"])
           for r in store_rows}
    for eid, vs in keyed_versions(records).items():
        last = vs[-1]
        out[eid] = (*last["row"], last["timestamp"])
    return out
