"""URL filtering by listed rules, and by token combinations mined from labelled pages."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.files import stored
from pulseboard.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rule as host and path prefix -> verdict.
LISTED_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BAD = "=bad"  # the label item of a transaction; no URL token contains "="


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct runs of letters and hyphens of two characters or more; numbers carry no pattern."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit(r"[\p{L}-]{2,}"), F.lit(0)))


def inseparable(baskets: DataFrame, least: int) -> dict[str, list[str]]:
    """Tokens found on exactly the same pages, ``least`` or more, keyed by the first of them.

    A sum of hashes tells sets of pages apart.  The driver gets at most (mean tokens of a page) x pages / ``least`` tokens."""
    page = F.xxhash64(F.array_sort("items")).cast("decimal(20,0)")
    found = baskets.select(page.alias("page"), F.explode("items").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("page").alias("which")).where(F.col("pages") >= least)
    groups = found.groupBy("pages", "which").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {r.tokens[0]: r.tokens for r in groups.select("tokens").collect()}


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_pages: int = 20, min_confidence: float = 0.6) -> list[tuple[frozenset[str], float]]:
    """Token sets that mark bad pages, with their confidence, from the columns ``url`` and ``bad``.

    FP-growth finds the token sets that occur with the label on at least ``min_support`` of
    the pages and on ``min_pages`` pages; those whose pages are bad less often than
    ``min_confidence`` are dropped.  So is a rule that with a token less is at least as confident: the
    shorter one fits all its URLs, so verdicts and confidences stay the same, and of the many sets of
    tokens that all URLs of a site share only single tokens remain.
    Tokens that never occur apart are mined as one, since FP-growth would list all their subsets; in
    the rules each of them may stand for the others.
    Pages with a null label teach nothing; without labels there are no rules.
    """
    known = labelled.where(F.col("bad").isNotNull())
    tokens = stored(known.select("bad", url_tokens(F.col("url")).alias("items")), "url_tokens")
    pages = tokens.count()
    if pages < min_pages:
        return []
    support = max(min_support, min_pages / pages)
    together = inseparable(tokens, math.ceil(support * pages))
    spare = [token for group in together.values() for token in group[1:]]
    items = F.filter("items", lambda token: ~token.isin(spare)) if spare else F.col("items")
    baskets = tokens.select(F.when(F.col("bad"), F.array_append(items, F.lit(BAD))).otherwise(items).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == BAD)
    rules = stored(found.select(F.array_sort("antecedent").alias("tokens"), "confidence"), "url_rules")
    shorter = rules.select(F.col("tokens").alias("longer"), F.col("confidence").alias("reached"),
                           F.explode(F.transform("tokens", lambda token: F.array_remove("tokens", token))).alias("tokens"))
    needless = shorter.join(rules, "tokens").where("confidence >= reached").select(F.col("longer").alias("tokens"))
    needed = rules.join(needless, "tokens", "left_anti")
    return [(frozenset(choice), r.confidence) for r in needed.collect() for choice in product(*(together.get(t, [t]) for t in r.tokens))]


def judge_urls(pages: DataFrame, listed: dict[str, str], mined: list[tuple[frozenset[str], float]]) -> DataFrame:
    """Columns page_id, host, path, rule, verdict and confidence.

    A listed rule fits its host and all subdomains if the path starts with the rule's path; the
    longest fitting rule decides.  Other URLs are blocked if they hold all tokens of a mined rule,
    whose confidence is given, and allowed otherwise.  Null and malformed URLs have an empty host
    and path, so no listed rule fits them.
    """
    by_host, longest = defaultdict(list), 1
    for rule in sorted(listed, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        by_host[host].append((slash + path, rule))
        longest = max(longest, host.count(".") + 1)
    # Each mined rule is filed under its rarest token, so a URL meets few rules that don't fit.
    uses = defaultdict(int)
    for tokens, _ in mined:
        for token in tokens:
            uses[token] += 1
    by_token = defaultdict(list)
    for tokens, confidence in mined:
        by_token[min(tokens, key=lambda t: (uses[t], t))].append((tokens, confidence))

    def listed_rule(host: str, path: str) -> str | None:
        labels = host.rsplit(".", longest)[-longest:]  # no listed host has more
        suffixes = (".".join(labels[i:]) for i in range(len(labels)))
        fitting = [rule for s in suffixes for prefix, rule in by_host.get(s, ()) if path.startswith(prefix)]
        return max(fitting, key=len, default=None)

    def mined_confidence(tokens: set[str]) -> float | None:
        return max((c for t in tokens for rule, c in by_token.get(t, ()) if rule <= tokens), default=None)

    @F.pandas_udf("rule string, verdict string, confidence double")
    def judge(host: pd.Series, path: pd.Series, tokens: pd.Series) -> pd.DataFrame:
        out = []
        for h, p, t in zip(host, path, tokens, strict=True):
            if rule := listed_rule(h, p):
                out.append((rule, listed[rule], None))
            else:
                confidence = mined_confidence(set(t))
                out.append((None, "allow" if confidence is None else "block", confidence))
        return pd.DataFrame(out, columns=["rule", "verdict", "confidence"]).astype({"confidence": "float64"})

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                         url_tokens(F.col("url")).alias("tokens"))
    judged = parts.withColumn("judged", judge("host", "path", "tokens"))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict", "judged.confidence")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's URL; pages labelled toxic or of low quality teach the mined rules."""
    pages, labels = read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "labels")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.select("page_id", "url").join(labels, F.col("page_id") == F.col("doc_id")).select("url", bad.alias("bad"))
    return judge_urls(pages, LISTED_RULES, mine_rules(labelled))
