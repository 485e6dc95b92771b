"""Text decoding, tokenizing, lemmatizing and dead-letter routing."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from corpusflow.functions.text import alphabetic_tokens, letter_words, tokens
from corpusflow.operators.lemmatize import lemma_lookup, lemmatize, lemmatize_keys
from corpusflow.plans import texts as plans
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1)
DDL = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, "
       "value_uri STRING")


def messages(spark, values):
    rows = [("corpus-texts", 0, i, T0, k, v, u) for i, (k, v, u) in enumerate(values)]
    return spark.createDataFrame(rows, DDL)


def record(content):
    return json.dumps({"content": content}).encode()


def english_lexicon(spark):
    # A tiny made-up lexicon, just enough for the sentence below.
    stops = spark.createDataFrame([("one",), ("when",), ("from",)], "word STRING")
    forms = spark.createDataFrame([("woke", "wake"), ("dreams", "dream")], "form STRING, lemma STRING")
    return lemma_lookup(stops, forms)


def test_golden_sentence(spark):
    texts = spark.createDataFrame(
        [(1, "One morning, when Gregor Samsa woke from troubled dreams")], "id INT, content STRING")
    got = lemmatize(texts, ["id"], "content", english_lexicon(spark)).first().lemmas
    assert got == ["morning", "gregor", "samsa", "wake", "troubled", "dream"]


def test_tokens_and_alphabetic_filter(spark):
    texts = spark.createDataFrame(
        [(1, "abc123 42 Café"), (2, "well-known"), (3, "Gregor's don't can’t"), (4, "... !!!"),
         (5, "Café plain")], "id INT, content STRING")
    from corpusflow.operators.lemmatize import alphabetic_token_lists, token_lists

    raw = {r.id: r.tokens for r in token_lists(texts, "content").collect()}
    assert raw[1] == ["abc123", "42", "Café"] and raw[3] == ["Gregor", "do", "ca"] and raw[4] == []
    alpha = {r.id: r.tokens for r in alphabetic_token_lists(texts, "content").collect()}
    assert alpha == {1: ["café"], 2: ["well", "known"], 3: ["gregor", "do", "ca"], 4: [], 5: ["plain"]}


def test_dead_letter_routes(spark):
    # Made-up message values: a bare string that is not a record, a number as content,
    # invalid bytes, a null key, and a valid record.
    recs = messages(spark, [
        (b"k1", b"only a line of text", None),
        (b"k2", b'{"content": 5}', None),
        (b"k3", b"\xff\xfe{}", None),
        (None, record("fine text"), None),
        (b"k5", record("One morning"), None),
        (b"k6", None, None),
    ])
    c = plans.classified(recs)
    dead = {r.offset: r for r in plans.dead_letters(c).collect()}
    assert {o: dead[o].reason for o in dead} == {0: "undecodable", 1: "undecodable", 2: "undecodable",
                                                 3: "null_key", 5: "undecodable"}
    assert dead[0].input_value == "only a line of text" and dead[0].description == "Could not process text"
    assert dead[2].input_value == "��{}"
    ok = plans.lemma_lists(c, english_lexicon(spark)).collect()
    assert [(r.offset, r.lemmas) for r in ok] == [(4, ["morning"])]


def test_too_long_content(spark, monkeypatch):
    monkeypatch.setattr(plans, "MAX_CONTENT_CHARS", 5)
    c = plans.classified(messages(spark, [(b"k", record("abcdef"), None), (b"k", record("abcde"), None)]))
    assert {r.offset: r.reason for r in c.collect()} == {0: "too_long", 1: None}


def test_lemmas_and_dead_letters_cover_every_record(spark, small, scratch):
    got = plans.lemmatize_text_messages(spark, small, scratch)
    total = plans.restored_text_records(spark, small).count()
    assert got.count() == total
    assert got.select("topic", "partition", "offset").distinct().count() == total
    both = got.filter(F.col("lemmas").isNotNull() == F.col("description").isNotNull()).count()
    assert both == 0
    tokens = {(r.topic, r.partition, r.offset): r.lemmas for r in plans.lemmatize_tokens(spark, small).collect()}
    for r in got.filter(F.col("lemmas").isNotNull()).collect():
        assert tokens[(r.topic, r.partition, r.offset)] == r.lemmas
    stops = {r.word for r in spark.read.parquet(f"{small}/stop_words.parquet").collect()}
    for r in plans.drop_stop_words(spark, small).collect():
        assert not stops.intersection(r.tokens)


def test_jobs_match_sql(spark, small):
    assert_same(plans.dead_letter_counts(spark, small), small, plans.DEAD_LETTER_COUNTS_SQL)
    assert_same(plans.decode_text_records(spark, small), small, plans.DECODE_TEXT_RECORDS_SQL)
    assert_same(plans.restore_offloaded_payloads(spark, small), small, plans.RESTORE_OFFLOADED_PAYLOADS_SQL)
    assert_same(plans.latest_text_by_document(spark, small), small, plans.LATEST_TEXT_BY_DOCUMENT_SQL)
    assert_same(plans.tokenize_texts(spark, small), small, plans.TOKENIZE_TEXTS_SQL)
    assert_same(plans.keep_alphabetic_tokens(spark, small), small, plans.KEEP_ALPHABETIC_TOKENS_SQL)


def test_encode_text_records_round_trip(spark, small):
    plain = plans.encode_text_records(spark, small)
    assert plain.filter(F.col("value").cast("string") != F.col("content")).count() == 0
    rec = plans.encode_text_records(spark, small, as_text=True)
    from corpusflow.functions.codec import text_record_content

    back = rec.filter(~text_record_content(F.col("value")).eqNullSafe(F.col("content")))
    assert back.count() == 0


def test_letter_words_are_the_alphabetic_tokens(spark):
    parts = ["n", "N", "t", "T", "s", "ll", "re", "a", "'", "’", " ", "1", "\u0301", "Σ", "İ", "é", "-", "\n", "𝐀"]
    dice = random.Random(3)
    texts = spark.createDataFrame([("".join(dice.choices(parts, k=dice.randrange(12))),) for _ in range(5000)] + [(None,)], "c STRING")
    plain = F.array_join(alphabetic_tokens(tokens(F.col("c"))), " ")
    assert texts.where(~letter_words(F.col("c")).eqNullSafe(plain)).collect() == []


def test_lemmatizing_moves_no_tokens(spark):
    texts = spark.createDataFrame([(1, "When dreams woke, one ox' 2nd dream"), (2, ""), (3, None), (4, "one")], "id INT, content STRING")
    lemmas = lemmatize(texts, ["id"], "content", english_lexicon(spark))
    plan = lemmas._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
    found = {r.id: r.lemmas for r in lemmas.collect()}
    assert found == {1: ["dream", "wake", "ox", "dream"], 2: [], 3: [], 4: []}


def test_rows_that_share_a_key_become_one_list(spark):
    texts = spark.createDataFrame([(1, "a c"), (1, "b 2 d"), (2, "dreams"), (None, "x"), (None, "y")], "id INT, content STRING")
    found = {r.id: r.lemmas for r in lemmatize_keys(texts, "id", "content", english_lexicon(spark)).collect()}
    assert found == {1: ["a", "b", "c", "d"], 2: ["dream"], None: ["x", "y"]}


def test_a_filter_on_the_reason_decodes_no_value_again(spark):
    kept = plans.classified(messages(spark, [(b"k", record("a"), None)])).filter("reason IS NULL").select("content")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
    assert [r["content"] for r in kept.collect()] == ["a"]
