"""Text and lemma records encode and decode without changing a single code point."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusflow.functions.codec import (
    decode_lemma_record,
    encode_lemma_record,
    encode_text_record,
    text_record_content,
)

# Made-up values for the test: decomposed accents, quotes, backslashes, control characters,
# a character outside the Basic Multilingual Plane, and an empty string.
TRICKY = ["café", 'say "hi"', "back\\slash", "tab\tnew\nline", "\u0000nul", "𝔘nicode", ""]


def test_lemma_records_round_trip(spark):
    df = spark.createDataFrame([(TRICKY,), ([],), (["a", "a", "b"],)], "lemmas ARRAY<STRING>")
    back = df.select("lemmas", decode_lemma_record(encode_lemma_record(F.col("lemmas"))).alias("again"))
    for r in back.collect():
        assert r.again == r.lemmas


def test_text_records_round_trip(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "content STRING")
    back = df.select("content", text_record_content(encode_text_record(F.col("content"))).alias("again"))
    for r in back.collect():
        assert r.again == r.content


def test_only_one_whole_object_is_a_text_record(spark):
    # Made-up records: the first group is valid, the second is not.
    valid = ['{"content":"x"}', ' {"content":"x"}\n', '{"content":"x","n":1,"n":2}', '{"content":"x","a":{"b":1,"b":2}}']
    broken = ['{"content":"x"} more', '{"content":"x"}{"content":"y"}', '{"content":"x"},{"content":"y"}',
              '{"content":"x"}}', '{"content":"x"}]', '{"content":"x"}, "w":{"content":"y"}', "{'content':'x'}", '{"content":5}']
    df = spark.createDataFrame([(t.encode(),) for t in valid + broken], "value binary")
    got = [r[0] for r in df.coalesce(1).select(text_record_content(F.col("value"))).collect()]
    assert got == ["x"] * len(valid) + [None] * len(broken)
