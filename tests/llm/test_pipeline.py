"""The corpus pipeline, stage by stage, on a few documents made up for the test."""

import random

from corpus_pipeline import STAGES, drop_leaked, drop_near_duplicates

INSULT = "zagwit"  # an invented insult


def test_each_stage_passes_on_what_it_keeps(spark, scratch_dir):
    draw = random.Random(5)
    text = lambda: " ".join("".join(draw.choices("aeioulmnrst", k=5)) for _ in range(50))
    item = text()
    rows = [(i, f"{text()} {INSULT} {INSULT}" if i % 4 == 0 else text()) for i in range(300)]
    rows += [(400, rows[1][1]), (1, rows[1][1]), (401, f"{text()} {item} {text()}"), (402, None), (None, "no id")]
    documents = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", None) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = {}
    for name, stage in STAGES:
        result = stage(spark, documents, scratch_dir)
        if name != "token_files":
            assert result.columns == documents.columns
        result.write.parquet(f"{scratch_dir}/{name}")
        documents = spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = sorted((r.doc_id for r in documents.select("doc_id").collect()), key=str)
    clean = [i for i in range(300) if i % 4]
    assert kept["toxicity"] == sorted([*clean, 1, 400, 401, 402, None], key=str)
    assert kept["near_duplicates"] == sorted([*clean, 401, 402, None], key=str)
    assert kept["decontamination"] == sorted([*clean, 402, None], key=str)
    assert set(kept["source_mix"]) <= set(kept["decontamination"]) and len(kept["source_mix"]) > 100
    assert kept["token_files"] == kept["source_mix"]


def test_rows_that_share_an_id_or_have_none_meet_their_own_decision(spark, scratch_dir):
    draw = random.Random(6)
    first, second, third, fourth, item = (" ".join("".join(draw.choices("aeioulmnrst", k=5)) for _ in range(50)) for _ in range(5))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, first), (2, first), (2, second), (2, item), (None, first), (None, third), (None, third), (None, fourth), (None, f"{item} {fourth}"), (3, None)]
    unique = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), scratch_dir)
    kept = [(1, first), (2, second), (2, item), (None, third), (None, fourth), (None, f"{item} {fourth}"), (3, None)]
    assert sorted(map(tuple, unique.collect()), key=str) == sorted(kept, key=str)
    clean = drop_leaked(spark, spark.createDataFrame(kept, "doc_id bigint, text string"), scratch_dir)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([r for r in kept if item not in (r[1] or "")], key=str)
