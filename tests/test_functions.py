"""Column functions on small rows built here, odd rows included."""

from datetime import datetime

import brute
from pyspark.sql import functions as F

from pulseboard.functions.envelope import key_id, utf8_flag, value_text
from pulseboard.functions.instants import parse_instant, utc_date, utc_hour
from pulseboard.functions.json_doc import integer_member, strict_object, string_member
from pulseboard.functions.recipients import recipients_json, recipients_text, valid_address

STRICT_CASES = [
    ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1} x', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},null', False), ("{'a':1}", False), ('{"a":01}', False), ('{"a":NaN}', False),
    ('{"a":1,}', False), ("[1]", False), ("null", False), ("1", False), ('"s"', False), ("", False),
    ('{"a":1', False), ('{/*c*/"a":1}', False), ('{"a":"\\u00e9"}', True),
]


def test_strict_object_matches_python(spark):
    df = spark.createDataFrame([(t,) for t, _ in STRICT_CASES], "t string")
    got = [r.ok for r in df.select(strict_object(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [ok for _, ok in STRICT_CASES]
    for text, ok in STRICT_CASES:
        assert (brute.json_object(text.encode()) is not None) == ok, text


INSTANTS = [
    "2025-03-01T02:03:13Z", "2025-03-01T02:03:13.1Z", "2025-03-01T02:03:13.123456789Z",
    "2024-02-29T23:59:59.999999Z", "2025-02-30T00:00:00Z", "2025-03-01T24:00:00Z", "2025-03-01T23:59:60Z",
    "2025-03-01", "2025-03-01T02:03:13+00:00", "2025-03-01T02:03:13", " 2025-03-01T02:03:13Z",
    "2025-03-01T02:03:13.Z", "2025-03-01T02:03:13.1234567890Z", "1742230854252", None,
]


def test_parse_instant_truncates_and_rejects(spark):
    df = spark.createDataFrame([(t,) for t in INSTANTS], "t string")
    got = [r.i for r in df.select(parse_instant(F.col("t")).alias("i")).collect()]
    want = [brute.instant(t) for t in INSTANTS]
    assert [g for g in got] == [w.replace(tzinfo=None) if w else None for w in want]
    assert got[2] == datetime(2025, 3, 1, 2, 3, 13, 123000)


def test_parse_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-01T02:03:13Z",)], "t string")
        row = df.select(F.unix_micros(parse_instant(F.col("t"))).alias("u"),
                        utc_date(parse_instant(F.col("t"))).alias("d"),
                        F.unix_micros(utc_hour(parse_instant(F.col("t")))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.u == 1740794593000000
    assert str(row.d) == "2025-03-01"
    assert row.h == 1740794400000000


def test_key_and_text_decoding(spark):
    rows = [(bytes.fromhex("0000000001313400"), b'{"a":1}'), (bytes.fromhex("ffffffffffffffff"), b"\xc3\x28"),
            (b"\x01\x02", None), (None, b""), (bytes.fromhex("8000000000000000"), "é".encode())]
    df = spark.createDataFrame(rows, "key binary, value binary")
    got = df.select(key_id("key").alias("k"), utf8_flag("value").alias("ok"), value_text("value").alias("t")).collect()
    assert [r.k for r in got] == [brute.key_id(k) for k, _ in rows]
    assert [r.ok for r in got] == [True, False, None, True, True]
    assert [r.t for r in got] == ['{"a":1}', None, None, "", "é"]


# Recipient lists of made-up event values, with the expected result of each mode.
RECIPIENT_CASES = [
    ('{"mails_group":["a@x","b@x"]}', ["a@x", "b@x"], (["a@x", "b@x"], False)),
    ('{"mails_group": ["a@x", "b@x"]}', ["a@x", "b@x"], (["a@x", " b@x"], False)),
    ('{"mails_group":["a@x","a@x"]}', ["a@x", "a@x"], (["a@x", "a@x"], False)),
    ('{"mails_group":[]}', [], ([""], False)),
    ('{"language":"Go"}', None, None),
    ('{"repo":{"mails_group":["a@x"]}}', ["a@x"], (["a@x"], False)),
    ('{"a":{"mails_group":["a@x"]},"b":{"mails_group":["b@x"]}}', ["a@x"], (["a@x"], False)),
    ('{"mails_group":null,"tags":["t"]}', None, (["t"], False)),
    ('{"note":"mails_group","tags":["t"]}', None, (["t"], False)),
    ('{"mails_group":["a@x",""]}', ["a@x", ""], (["a@x"], False)),
    ('{"mails_group":["",""]}', ["", ""], ([], False)),
    ('{"mails_group":["a@x",null]}', ["a@x", None], (["a@x", "null"], False)),
    ('{"mails_group":["Doe, J <j@x>"]}', ["Doe, J <j@x>"], (["Doe", " J <j@x>"], False)),
    ("mails_group:[a@x]", None, None),
    ('{"mails_group":["a\\"]b@x","\\u00e9@x"]}', ['a"]b@x', "é@x"], (["a\\"], False)),
    ('{"x":1,"mails_group":"none"}', None, (None, True)),
    ('{"mails_group":1,"y":{"mails_group" : [ "q@x" ] }}', ["q@x"], ([" q@x "], False)),
]


def test_recipient_modes(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in RECIPIENT_CASES], "t string")
    got = df.select(recipients_json(F.col("t")).alias("j"), recipients_text(F.col("t")).alias("c")).collect()
    for (text, want_json, want_text), row in zip(RECIPIENT_CASES, got):
        assert row.j == want_json, text
        cut = None if row.c is None else (row.c.recipients, row.c.rejected)
        assert cut == want_text, text
        assert brute.recipients_json(text.encode()) == want_json, text
        assert brute.recipients_text(text.encode()) == want_text, text


ADDRESSES = ["a@b.c", "dev1@example.com", "Dev1@Example.COM", " a@b.c", "a@b.c ", "a@@b.c", "a@b", "a@.bc",
             "a@bc.", "@b.c", "a@", "Doe, J <j@x.y>", "not-an-address", "a b@c.d", "ü@exämple.de", "a@b.c.d",
             "a;b@c.d", 'a"b@c.d', "a@b..c", "a@b .c", "", None]


def test_valid_address(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string")
    got = [r.v for r in df.select(valid_address(F.col("a")).alias("v")).collect()]
    assert got == [brute.valid_address(a) for a in ADDRESSES]


def test_typed_members(spark):
    df = spark.createDataFrame([('{"type":"X","actor":{"id":5},"n":null}',), ('{"type":5,"actor":{"id":"5"}}',),
                                ('{"actor":{"id":1.5}}',)], "t string")
    doc = strict_object(F.col("t"))
    got = df.select(string_member(doc, "type").alias("s"), integer_member(doc, "actor.id").alias("i"),
                    string_member(doc, "n").alias("n")).collect()
    assert [(r.s, r.i, r.n) for r in got] == [("X", 5, None), (None, None, None), (None, None, None)]


def test_line_ends_repeated_names_and_bad_escapes(spark):
    rows = [('{"timestamp":"2025-03-10T00:00:00Z\\n"}', "a@b.c\n", "a,,\n"),
            ('{"timestamp":"2025-03-10T00:00:00Z","language":"Go","x":1,"x":2}', "a@b.c", "a,,")]
    df = spark.createDataFrame(rows, "json string, address string, body string")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")  # as in a session of the user's own
    from pulseboard.functions.recipients import recipients_json, recipients_text, valid_address
    from pulseboard.operators.parsing import parse_records
    parsed = parse_records(df.select(F.col("json").cast("binary").alias("value"))).select("reason", "language").collect()
    assert [tuple(r) for r in parsed] == [("bad_timestamp", None), (None, "Go")]
    assert [r[0] for r in df.select(valid_address(F.col("address"))).collect()] == [False, True]
    cut = df.select(recipients_text(F.concat(F.lit(" mails_group["), "body", F.lit("]"))).recipients).collect()
    assert [r[0] for r in cut] == [["a", "", "\n"], ["a"]]
    text = F.lit('{"x":{"mails_group":["\\q"]},"mails_group":["a@b.c"]}')
    assert df.select(recipients_json(text)).first()[0] == ["a@b.c"]


def test_members_with_columns_leave_the_text(spark):
    # Made-up objects: only top-level strings and nulls go, all other text stays as it was.
    from pulseboard.functions.json_doc import without_text_members
    cases = {
        '{"id":1}': '{"id":1}',
        '{"timestamp":"x"}': '{}',
        '{"timestamp":"x","language":null , "nation": "é\\"}"}': '{ }',
        '{ "timestamp" : "x" , "id":12345678901234567890123, "language":"Go"}': '{ "id":12345678901234567890123}',
        '{"n":1.50,"language":5,"nation":["x"],"timestamp":"t"}': '{"n":1.50,"language":5,"nation":["x"]}',
        '{"repo":{"language":"C","x":[{"nation":null}]},"language":"C","a":1,"a":2}': '{"repo":{"language":"C","x":[{"nation":null}]},"a":1,"a":2}',
        '{"note":"{,\\"language\\":\\"C\\"","nation":"I","z":"[{"}': '{"note":"{,\\"language\\":\\"C\\"","z":"[{"}',
        '{"language":"language","nation":{"language":"q"},"timestamp":"t","k":"timestamp"}': '{"nation":{"language":"q"},"k":"timestamp"}',
        '{"m":"' + "long " * 20_000 + '","language":"C"}': '{"m":"' + "long " * 20_000 + '"}',
    }
    rows = spark.createDataFrame(list(cases.items()), "text string, expected string")
    for row in rows.withColumn("found", without_text_members(F.col("text"), ["timestamp", "language", "nation"])).collect():
        assert row.found == row.expected
