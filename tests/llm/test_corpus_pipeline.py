"""The stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.stages import staged
from tests.llm.rows import SCHEMA, frame, odd_documents


def row(key, text):
    return key, text, "en", "s1", len(text or "")


def test_copies_just_within_the_limit_go(spark):
    # One changed word of 50: 41 of 51 five-word shingles are shared, and 43 of 51 four-word ones.
    words = [f"w{i}" for i in range(50)]
    near = [*words[:25], "other", *words[26:]]
    farther = [*near[:12], "another", *near[13:]]
    docs = spark.createDataFrame([row(1, " ".join(words)), row(2, " ".join(near)), row(3, " ".join(reversed(farther)))], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {1, 3}


def test_different_texts_under_one_key_stay(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [row(None, text("a")), row(None, text("b")), row(7, text("c")), row(7, text("d")), row(7, text("d")), row(8, text("d")), row(None, None), row(None, None), row(9, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.text or "" for r in kept) == ["", "", "", text("a"), text("b"), text("c"), text("d")]


def test_a_rejected_text_leaves_others_of_its_key(spark, scratch):
    good = " ".join(f"word{i}" for i in range(30))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([row(1, good), row(1, "too short"), row(None, "short"), row(None, good)], SCHEMA)
    assert [r.text for r in corpus_pipeline.keep_good(spark, docs, scratch).collect()] == [good, good]


def test_all_stages_take_any_columns(spark, scratch):
    rows = odd_documents()
    spark.createDataFrame([(r[0], 1) for r in rows[:20]], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    extra = ("rejected", "other", "removed", "key", "document", "component_id", "first", "words", "low")
    for name, some in (("full", rows), ("none", [])):
        docs = frame(spark, some).withColumns({c: F.lit("own") for c in extra})
        for stage, step in corpus_pipeline.STAGES:
            docs_out = staged(step(spark, docs, scratch), f"{name}-{stage.replace(' ', '-')}")
            assert stage == "token ids" or docs_out.columns == docs.columns, stage
            docs = docs_out
        assert (docs.count() > 0) == bool(some)


def test_the_lowest_key_of_a_group_stays_even_where_keys_repeat(spark):
    same = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([row(k, same) for k in (9, 4, 6, None)] + [row(1, "other words entirely"), row(1, "one more text here")], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [1, 1, 4]


def test_control_strings_stay_text(spark):
    docs = spark.createDataFrame([row(1, "a <|endoftext|> b")], SCHEMA)
    ids = corpus_pipeline.encode(spark, docs, "").first().ids
    assert 49407 not in struct.unpack(f"<{len(ids) // 4}I", ids)
