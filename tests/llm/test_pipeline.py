"""Stages from raw documents to training shards."""

from collections import Counter

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose
from txnrisk.llm.near_duplicates import min_matches
from txnrisk.llm.storage import stored


def edited(text, *places):
    """``text`` with made-up words at some places."""
    words = text.split()
    for i in places:
        words[i] = f"edit{i}"
    return " ".join(words)


def test_near_copies_from_80_percent_are_dropped(spark):
    # Three edits far apart change 15 of 146 shingles, so 131 of 161 are common: 81 %. Four leave 76 %.
    text = prose(1, 150, 4000)
    rows = [(1, text), (2, edited(text, 20, 60, 100)), (3, edited(prose(2, 150, 4000), 9)), (4, edited(prose(2, 150, 4000), 30, 60, 90, 120))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()) == [1, 3, 4]
    assert [min_matches(p) for p in (80, 85, 100)] == [16, 18, 32]


def test_rows_are_judged_one_by_one(spark):
    # Made-up rows whose ids are null or repeat with different texts; "junk" has too few words.
    texts = {i: prose(i, 100, 4000) for i in range(6)}
    rows = [(None, texts[0]), (None, "junk"), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, "junk"), (8, texts[3]), (9, texts[0]), (9, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA).repartition(3)
    good = corpus_pipeline.quality_rules(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in good.collect()) == Counter(r for r in rows if r[1] != "junk")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.near_dedup(spark, good, "").collect()]
    assert Counter(left) == Counter([(9, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4])])
    assert good.columns == docs.columns


def test_all_stages_follow_every_row(spark, tmp_path):
    # Made-up corpus: null and repeated ids, junk, a near copy, a repeated row and a text with a benchmark item in it.
    texts = {i: prose(i, 120, 4000) for i in range(1, 31)}
    item = prose(99, 40, 4000)
    rows = [(i if i % 5 else None, t, "en", f"s{i % 2}") for i, t in texts.items()]
    rows += [(7, prose(50, 120, 4000), "en", "s1"), (100, edited(texts[3], 60), "en", "s1"), (1, texts[1], "en", "s1")]
    rows += [(101, "junk", "en", "s0"), (102, None, None, None), (103, f"{prose(51, 60, 4000)} {item} {prose(52, 60, 4000)}", "en", "s0")]
    spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        left[name] = docs.collect()
    seen = {name: Counter((r.doc_id, r.text) for r in kept) for name, kept in left.items() if name != "token_shards"}
    good = Counter((i, t) for i, t, *_ in rows if i not in (101, 102))
    assert seen["quality_rules"] == good
    good[(100, edited(texts[3], 60))] = 0
    good[(1, texts[1])] = 1
    assert seen["near_dedup"] == +good
    good[(103, rows[-1][1])] = 0
    assert seen["decontamination"] == +good
    mixed = seen["source_mix"]
    assert set(mixed) <= set(+good) and max(mixed.values()) == 2
    assert abs(sum(n * len(t.split()) for (_, t), n in mixed.items()) - 1.5 * 120 * sum(good.values())) <= 240
    shards = left["token_shards"]
    assert sorted(r.slot for r in shards) == list(range(len(shards)))
    ends = Counter(r.doc_id for r in shards if r.nth == 0)
    assert ends == Counter(i for (i, _), n in mixed.items() for _ in range(n))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(shards)
