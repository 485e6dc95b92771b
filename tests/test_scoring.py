"""Arrival-order scoring: hand-built deliveries with known scores, laws, and SQL oracles."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from corpusflow.operators import scoring as ops
from corpusflow.operators.ordering import number_in_order
from corpusflow.plans import scoring as plans
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1)


def lemma_frame(spark, lists, topic="t", partition=0):
    rows = [(topic, partition, i, T0 + dt.timedelta(seconds=i), doc, lemmas)
            for i, (doc, lemmas) in enumerate(lists)]
    return spark.createDataFrame(
        rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, document STRING, "
              "lemmas ARRAY<STRING>")


def score(spark, lists, chunk_size=1 << 20):
    numbered = plans.numbered_deliveries(lemma_frame(spark, lists))
    return ops.score_deliveries(numbered, chunk_size)


def by_seq_term(df):
    return {(r.seq, r.term): r for r in df.collect()}


def test_three_documents_scored_on_arrival(spark):
    s = by_seq_term(score(spark, [("1", ["foo", "bar"]), ("2", ["baz", "baz", "qux"]),
                                  ("3", ["foo", "foo", "foo", "bar", "bar", "quux"])]))
    expected = {(1, "foo"): 0.0, (1, "bar"): 0.0, (2, "baz"): 0.693147, (2, "qux"): 0.346574,
                (3, "foo"): 0.405465, (3, "bar"): 0.270310, (3, "quux"): 0.366204}
    assert set(s) == set(expected)
    for k, v in expected.items():
        assert s[k].tf_idf == pytest.approx(v, abs=1e-6)
    assert s[(3, "bar")].tf == pytest.approx(2 / 3)
    assert s[(3, "foo")].df == 2 and s[(3, "foo")].document_count == 3


def test_top_terms_tie_goes_to_greater_term(spark):
    sc = score(spark, [("1", ["foo", "bar"]), ("2", ["baz", "baz", "qux"]),
                       ("3", ["foo", "foo", "foo", "bar", "bar", "quux"])])
    top = {r.document: r.term for r in ops.most_important_terms(sc).collect()}
    assert top == {"1": "foo", "2": "baz", "3": "foo"}


def test_empty_document_counts_but_gives_no_rows(spark):
    s = by_seq_term(score(spark, [("a", ["foo"]), ("b", []), ("c", ["foo", "bar"])]))
    assert {k[0] for k in s} == {1, 3}
    assert s[(3, "foo")].tf_idf == pytest.approx(math.log(3 / 2))
    assert s[(3, "bar")].tf_idf == pytest.approx(math.log(3))


def test_redelivery_counts_again_and_top_score_stays(spark):
    sc = score(spark, [("a", ["foo"]), ("b", ["bar"]), ("b", ["bar"])])
    s = by_seq_term(sc)
    assert s[(2, "bar")].tf_idf == pytest.approx(math.log(2))
    assert s[(3, "bar")].tf_idf == pytest.approx(math.log(3 / 2))
    top = {r.document: r.tf_idf for r in ops.most_important_terms(sc).collect()}
    assert top["b"] == pytest.approx(math.log(2))


def test_tie_on_score(spark):
    sc = score(spark, [("a", ["x"]), ("b", ["alpha", "zeta"])])
    top = {r.document: r.term for r in ops.most_important_terms(sc).collect()}
    assert top["b"] == "zeta"


def test_chunked_running_counts_match_single_chunk(spark):
    # Made-up lists with a term present in every delivery, so one term spans every chunk.
    lists = [(f"d{i % 5}", ["hot"] * (1 + i % 3) + [f"w{i % 7}", f"w{i % 4}"]) for i in range(60)]
    lists[10] = ("d0", [])
    big = {(r.seq, r.term): (r.df, round(r.tf_idf, 9)) for r in score(spark, lists).collect()}
    for chunk in (1, 7, 16):
        small = {(r.seq, r.term): (r.df, round(r.tf_idf, 9)) for r in score(spark, lists, chunk).collect()}
        assert small == big
    numbered = plans.numbered_deliveries(lemma_frame(spark, lists))
    sc = ops.score_deliveries(numbered)
    one = {(r.seq, r.document, r.term) for r in ops.top_term_changelog(sc, 1 << 20).collect()}
    few = {(r.seq, r.document, r.term) for r in ops.top_term_changelog(sc, 4).collect()}
    single = {(r.seq, r.document, r.term) for r in ops.top_term_changelog(sc, 1 << 20).collect()}
    assert one == few == single


def test_numbering_is_dense_and_follows_order(spark):
    df = spark.range(0, 1000).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.lit("x").alias("v"))
    numbered = number_in_order(df, ["k"], num_partitions=7)
    rows = numbered.select("k", "seq").collect()
    assert sorted(r.seq for r in rows) == list(range(1, 1001))
    assert all(r.seq == r.k + 1 for r in rows)


def test_scores_match_sql(spark, small):
    assert_same(plans.scores(spark, small), small, plans.ARRIVAL_SCORES_SQL)


def test_laws_on_scores(spark, small):
    s = plans.scores(spark, small)
    bad = s.filter((F.col("tf") <= 0) | (F.col("tf") > 1) | (F.col("df") < 1)
                   | (F.col("df") > F.col("document_count")) | (F.col("tf_idf") < 0))
    assert bad.count() == 0


@pytest.mark.parametrize("name,sql", [
    ("running_document_count", "RUNNING_DOCUMENT_COUNT_SQL"),
    ("term_counts", "TERM_COUNTS_SQL"),
    ("final_document_frequency", "FINAL_DF_SQL"),
    ("redelivered_documents", "REDELIVERED_SQL"),
    ("static_corpus_tf_idf", "STATIC_TF_IDF_SQL"),
    ("top_term_changelog", "TOP_TERM_CHANGELOG_SQL"),
    ("latest_score_by_document_term", "LATEST_SCORE_SQL"),
    ("quarantine_invalid_lemma_records", "QUARANTINE_SQL"),
    ("drop_replayed_records", "DISTINCT_LEMMA_RECORDS_SQL"),
])
def test_jobs_match_sql(spark, small, name, sql):
    assert_same(getattr(plans, name)(spark, small), small, getattr(plans, sql))


def test_most_important_terms_match_sql(spark, small, scratch):
    assert_same(plans.most_important_terms(spark, small, scratch), small, plans.TOP_TERMS_SQL)


def test_score_lemma_messages_writes_outputs(spark, small, scratch):
    got = plans.score_lemma_messages(spark, small, scratch)
    assert_same(got, small, plans.ARRIVAL_SCORES_SQL)
    counts = spark.read.parquet(f"{scratch}/document-counts")
    assert counts.select("key").distinct().count() == 1
    assert counts.agg(F.max("document_count")).first()[0] == counts.count()
    assert spark.read.parquet(f"{scratch}/dead-letters").count() > 0


def test_approximate_summaries(spark, small):
    exact = plans.final_document_frequency(spark, small)
    n = plans.running_document_count(spark, small).count()
    vocab = exact.count()
    approx = plans.approx_vocabulary_size(spark, small).first()
    assert approx.records == n
    assert abs(approx.distinct_terms - vocab) <= 0.03 * vocab
    # The default support takes the exact path here; a high support takes the summary path.
    for support, slack in ((0.01, 0.005), (0.3, 0.1)):
        listed = {r.term: r.df_estimate
                  for r in plans.approx_frequent_terms(spark, small, support, slack).collect()}
        for r in exact.collect():
            if r.df >= support * n:
                assert r.term in listed and abs(listed[r.term] - r.df) <= 0.001 * n
            if r.df < (support - slack) * n:
                assert r.term not in listed


def test_vocabulary_growth(spark, small):
    assert_same(plans.vocabulary_growth(spark, small), small, plans.VOCABULARY_GROWTH_SQL)
    chunked = plans.vocabulary_growth(spark, small, chunk_size=7).orderBy("seq").collect()
    whole = plans.vocabulary_growth(spark, small).orderBy("seq").collect()
    assert chunked == whole


def test_terms_are_counted_when_deliveries_are_numbered(spark):
    lists = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, ["é"])], "id INT, lemmas ARRAY<STRING>")
    got = lists.withColumns(ops.counted_lemmas()).orderBy("id").collect()
    assert [r[ops.COUNTS] for r in got] == [[("a", 1), ("b", 2)], None, [("é", 1)]]
