"""WARC archives and URL rules on small tables made up for the tests."""

import hashlib
import time

from pulseboard.llm.url_rules import LISTED_RULES, judge_urls, mine_rules
from pulseboard.llm.warc import read_archives, write_archives

PAGES = "page_id bigint, url string, html string, payload string, digest string"
LONG = "<p>Grüße</p>" * 20


def archived(spark, folder, rows):
    write_archives(spark.createDataFrame(rows, PAGES), f"{folder}/archives")
    return read_archives(spark, f"{folder}/archives").collect()


def test_equal_payloads_are_stored_once(spark, scratch_dir):
    rows = [(5, "http://a.example/", LONG, "x", "y"), (3, "http://b.example/", LONG, None, None), (9, None, LONG, None, None),
            (1, "http://a.example/\r\nX: 1", "short", None, None), (2, "u", "short", None, None), (4, "u", None, None, None),
            (6, "u", "a\r\n\r\nWARC/1.1\r\n" * 50, None, None), (None, "u", LONG, None, None), (3, "http://b.example/", LONG, None, None),
            (7, "u", "x" * 3_000_000, None, None)]
    found = archived(spark, scratch_dir, rows)
    assert len(found) == len(rows)
    html = {page_id: (text or "").encode() for page_id, _, text, *_ in rows}
    for row in found:
        payload = html[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = payload == LONG.encode() and row.page_id != 3
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert revisit or bytes(row.payload) == payload


def test_no_pages_make_no_archive(spark, scratch_dir):
    assert archived(spark, scratch_dir, []) == []


def test_the_longest_listed_rule_decides(spark):
    urls = {
        "https://x.EXAMPLE.net/en/1?q": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "a://b.org/fr/#x://y": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://ÄB.net/\n": ("Äb.net", "/\n", "net/", "block"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = judge_urls(pages, LISTED_RULES, []).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    assert judge_urls(pages.limit(0), LISTED_RULES, []).collect() == []


def test_mined_rules_block_token_combinations(spark):
    # Pages are bad only if both tokens meet.
    rows = [(f"http://{a}.example/{b}/{i}", a == "cheap" and b == "bets") for i in range(25) for a in ("cheap", "fine") for b in ("bets", "news")]
    rules = mine_rules(spark.createDataFrame([*rows, ("http://cheap.example/bets", None)], "url string, bad boolean"))
    assert {"cheap", "bets"} in [set(tokens) for tokens, _ in rules]
    pages = spark.createDataFrame([(1, "http://cheap.example/bets/99"), (2, "http://cheap.example/news/99"), (3, None)], "page_id int, url string")
    assert [r.verdict for r in judge_urls(pages, {}, rules).orderBy("page_id").collect()] == ["block", "allow", "allow"]
    assert mine_rules(spark.createDataFrame([], "url string, bad boolean")) == []


def test_many_shared_tokens_leave_room_for_other_rules(spark):
    # The 14 words of the first site make 16,383 token sets, all of them surely bad.
    shared = "/".join(f"w-{letter}" for letter in "abcdefghijklmn")
    rows = [(f"{shared}/{i}", True) for i in range(30)] + [(f"fine/extra/{i}", False) for i in range(30)]
    rows += [(f"small/extra/{i}" if i < 20 else f"small/{i}", i < 24) for i in range(30)]
    rules = mine_rules(spark.createDataFrame(rows, "url string, bad boolean"))
    assert dict(rules) == {frozenset([f"w-{letter}"]): 1.0 for letter in "abcdefghijklmn"} | {
        frozenset(["small"]): 0.8, frozenset(["small", "extra"]): 1.0}


def test_sites_with_many_shared_tokens_are_mined(spark):
    letters = "abcdefghijklmnopqrst"
    shared = "/".join(f"{side}-{letter}" for side in ("x", "y") for letter in letters)
    rows = [(f"{shared}/{i}", True) for i in range(20)] + [(f"fine/{i}", False) for i in range(20)]
    assert dict(mine_rules(spark.createDataFrame(rows, "url string, bad boolean"))) == {
        frozenset([f"{side}-{letter}"]): 1.0 for side in ("x", "y") for letter in letters}


def test_long_hosts_take_no_longer_than_others(spark):
    pages = spark.createDataFrame([(1, f"http://{'a.' * 500_000}example.net/en/"), (2, f"http://{'a.' * 500_000}net")], "page_id int, url string")
    start = time.monotonic()
    assert [(r.rule, r.verdict) for r in judge_urls(pages, LISTED_RULES, []).orderBy("page_id").collect()] == [("example.net/en/", "allow"), (None, "allow")]
    assert time.monotonic() - start < 30
