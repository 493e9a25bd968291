"""Archive reports and rankings compared with SQL statements of the same results."""

import pytest
from tests.conftest import duck, normalize, rows_of
from pyspark.sql import functions as F

from pulseboard.plans import archive_rankings as AR
from pulseboard.plans import archive_reports as RP

CASES = [
    (AR.top_languages, AR.TOP_LANGUAGES_SQL), (AR.top_nations, AR.TOP_NATIONS_SQL),
    (AR.leaderboards, AR.LEADERBOARDS_SQL), (AR.sliding_leaderboards, AR.SLIDING_LEADERBOARDS_SQL),
    (AR.top_languages_per_nation, AR.TOP_LANGUAGES_PER_NATION_SQL),
    (RP.count_by_language, RP.COUNT_BY_LANGUAGE_SQL), (RP.count_by_nation, RP.COUNT_BY_NATION_SQL),
    (RP.daily_language_counts, RP.DAILY_LANGUAGE_COUNTS_SQL), (RP.daily_nation_counts, RP.DAILY_NATION_COUNTS_SQL),
    (RP.hourly_event_counts, RP.HOURLY_EVENT_COUNTS_SQL), (RP.language_nation_matrix, RP.LANGUAGE_NATION_MATRIX_SQL),
    (RP.event_type_counts, RP.EVENT_TYPE_COUNTS_SQL), (RP.daily_language_share, RP.DAILY_LANGUAGE_SHARE_SQL),
    (RP.null_dimension_rates, RP.NULL_DIMENSION_RATES_SQL), (RP.payload_fields, RP.PAYLOAD_FIELDS_SQL),
    (RP.top_accounts, RP.TOP_ACCOUNTS_SQL), (RP.scan_archive_range, RP.SCAN_ARCHIVE_RANGE_SQL),
    (RP.recent_events, RP.RECENT_EVENTS_SQL), (RP.daily_language_momentum, RP.DAILY_LANGUAGE_MOMENTUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    got = rows_of(job(spark, data_dir))
    want = normalize(duck(data_dir).execute(sql).fetchall())
    assert got == want


def test_counts_sum_to_rows(spark, data_dir):
    total = spark.read.parquet(f"{data_dir}/event_archive.parquet").count()
    for job in (RP.count_by_language, RP.count_by_nation):
        assert job(spark, data_dir).agg(F.sum("count")).first()[0] == total


def test_top_k_is_prefix_of_top_k_plus_one(spark, data_dir):
    for k in (1, 2, 3):
        a = AR.top_languages(spark, data_dir, window=86400 * 30, k=k).orderBy("rank").collect()
        b = AR.top_languages(spark, data_dir, window=86400 * 30, k=k + 1).orderBy("rank").collect()
        assert a == b[:k]


def test_window_boundary_is_strict_with_no_upper_bound(spark, scratch_dir):
    # Made-up archive rows around a cutoff of 12:00:00.000 on 2018-07-01.
    from datetime import datetime, timezone
    def t(s):
        return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)
    rows = [("a", t("2018-07-01T11:59:59.999"), "C", "Spain"), ("b", t("2018-07-01T12:00:00"), "C", "Spain"),
            ("c", t("2018-07-01T12:00:00.001"), "Java", "Italy"), ("d", t("2018-07-01T12:01:00"), "Java", "Italy"),
            ("e", t("2018-07-01T12:01:00"), "Java", "Italy"), ("f", t("2018-07-01T12:02:00"), None, "France"),
            ("g", t("2018-07-01T12:02:30"), None, "France"), ("h", t("2018-07-01T12:03:00"), "java", "Peru"),
            ("i", t("2018-07-01T12:10:00"), "Go", "Chile")]
    df = spark.createDataFrame(rows, "doc_id string, timestamp timestamp, language string, nation string")
    df = df.withColumn("payload", F.lit("{}")).withColumn("event_date", F.to_date("timestamp"))
    df.write.parquet(f"{scratch_dir}/event_archive.parquet")
    langs = [tuple(r) for r in AR.top_languages(spark, scratch_dir, as_of="2018-07-01T12:03:00Z").orderBy("rank").collect()]
    assert langs == [(1, "Java", 3), (2, None, 2), (3, "Go", 1)]
    nations = [tuple(r) for r in AR.top_nations(spark, scratch_dir, as_of="2018-07-01T12:03:00Z").orderBy("rank").collect()]
    assert nations == [(1, "Italy", 3), (2, "France", 2), (3, "Chile", 1)]
    assert AR.top_languages(spark, scratch_dir, as_of="2019-01-01T00:00:00Z").count() == 0


def test_spelling_variants(spark, data_dir):
    import unicodedata
    import pandas as pd
    rows = rows_of(RP.dimension_spelling_variants(spark, data_dir))
    pdf = pd.read_parquet(f"{data_dir}/event_archive.parquet")
    want = []
    for d in ("language", "nation"):
        counts = pdf[d].dropna().value_counts()
        norm = {v: unicodedata.normalize("NFKC", v).strip().lower() for v in counts.index}
        groups = {}
        for v, n in norm.items():
            groups.setdefault(n, []).append(v)
        for n, vs in groups.items():
            if len(vs) >= 2:
                want += [(d, n, v, int(counts[v])) for v in vs]
    assert rows == normalize(want)


def test_approx_accounts_within_tolerance(spark, data_dir):
    import json
    import pandas as pd
    pdf = pd.read_parquet(f"{data_dir}/event_archive.parquet")
    exact = {}
    for lang, payload in zip(pdf.language, pdf.payload):
        actor = json.loads(payload).get("actor")
        aid = actor.get("id") if isinstance(actor, dict) else None
        if isinstance(aid, int) and not isinstance(aid, bool):
            exact.setdefault(lang if isinstance(lang, str) else None, set()).add(aid)
    got = {r.language: r.approx_accounts for r in RP.approx_distinct_accounts_per_language(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)
