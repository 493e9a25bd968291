"""Properties checked on generated inputs."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulseboard.functions.recipients import recipients_json, recipients_text
from pulseboard.operators import rankings as R

# Plain made-up addresses: no quotes, commas, brackets or spaces.
PART = st.text(alphabet="abcdefghijklmnopqrstuvwxyz0123456789._-", min_size=1, max_size=12)
ADDRESS = st.builds(lambda a, b: f"{a}@{b}.example", PART, PART)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(ADDRESS, min_size=1, max_size=8), min_size=1, max_size=10))
def test_extractor_modes_agree_on_plain_lists(spark, lists):
    texts = [json.dumps({"id": i, "mails_group": lst}, separators=(",", ":")) for i, lst in enumerate(lists)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(recipients_json(F.col("t")).alias("j"), recipients_text(F.col("t")).alias("c")).collect()
    for lst, row in zip(lists, rows):
        assert row.j == lst
        assert row.c.recipients == lst and row.c.rejected is False


@settings(max_examples=20, deadline=None)
@given(st.lists(st.sampled_from(["Go", "go", " Go", "Java", "Réunion", "", None]), min_size=0, max_size=60),
       st.integers(min_value=1, max_value=5))
def test_counts_sum_and_top_k_prefix(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "language string")
    counts = R.count_by(df, ["language"])
    assert (counts.agg(F.sum("count")).first()[0] or 0) == len(values)
    top = [tuple(r) for r in R.ranking(df, "language", k).orderBy("rank").collect()]
    more = [tuple(r) for r in R.ranking(df, "language", k + 1).orderBy("rank").collect()]
    assert top == more[:k]
    assert [r[0] for r in top] == list(range(1, len(top) + 1))
