"""Search, weekly trends, pointer tracing and recovered dead letters."""

from __future__ import annotations

import datetime as dt

import pytest

from corpusflow.plans import search, texts, tracing, trends
from tests.compare import assert_same, rows_of


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, sql", [
    (search.search_documents, search.SEARCH_DOCUMENTS_SQL),
    (trends.weekly_term_trends, trends.WEEKLY_TERM_TRENDS_SQL),
    (tracing.trace_pointers_to_lemmas, tracing.TRACE_POINTERS_SQL),
    (texts.recover_dead_letters, texts.RECOVER_DEAD_LETTERS_SQL),
])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


def test_search_ranks_rare_words_first_and_leaves_out_common_ones(spark):
    documents = spark.createDataFrame(
        [(1, "1", ["sea", "boat"]), (2, "2", ["sea", "boat"]), (3, "3", ["sea", "gull"]), (4, "4", ["sea"])],
        "doc_id LONG, document STRING, lemmas ARRAY<STRING>")
    searches = spark.createDataFrame(
        [(7, ["gull", "boat", "boat"]), (8, ["sea"]), (9, [])], "item_id LONG, lemmas ARRAY<STRING>")
    got = search.best_matches(searches, documents, most=2)
    assert rows_of(got, ["item_id", "rank", "doc_id", "score"]) == [(7, 1, 3, 1.386294), (7, 2, 1, 0.693147)]


def test_trends_show_vanished_terms_and_gaps(spark):
    records = spark.createDataFrame(
        [(at(2), ["a", "a"]), (at(8, 23), ["b"]), (at(9), ["b"]), (at(23), [])], "timestamp TIMESTAMP, lemmas ARRAY<STRING>")
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    columns = ["week_start", "term", "deliveries", "share", "previous_share"]
    assert rows_of(trends.term_shares_by_week(records), columns) == [
        (first, "a", 1, 0.5, None), (first, "b", 1, 0.5, None), (second, "a", 0, 0.0, 0.5), (second, "b", 1, 1.0, 0.5)]


@pytest.mark.parametrize("span", [tracing.HOUR, 1000 * tracing.HOUR])
def test_next_event_counts_equal_times_and_crosses_windows(spark, span):
    rows = spark.createDataFrame(
        [(1, "x", at(1)), (2, "x", at(2)), (3, "x", at(9)), (4, "y", at(1)), (5, None, at(1)), (6, "x", None)],
        "id LONG, document STRING, since TIMESTAMP")
    events = spark.createDataFrame([("x", at(2)), ("x", at(2)), ("x", at(5)), (None, at(3))], "document STRING, timestamp TIMESTAMP")
    got = {r["id"]: r["next"] for r in tracing.with_next_time(rows, "since", events, "next", span).collect()}
    day = events.where("document IS NOT NULL").agg({"timestamp": "min"}).first()[0]
    assert got == {1: day, 2: day, 3: None, 4: None, 5: None, 6: None}
