"""Repair of stale document-count stamps on term-frequency records."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from corpusflow.plans import clamp as plans
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1)
DDL = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, term STRING, "
       "document STRING, tf DOUBLE, document_count BIGINT")


def frame(spark, rows):
    return spark.createDataFrame(
        [("tf", 0, o, T0, term, f"d{o}", tf, dc) for o, (term, tf, dc) in enumerate(rows)], DDL)


def test_stale_counts_in_one_lane(spark):
    recs = frame(spark, [("foo", 1.0, 1), ("foo", 1.0, 1), ("bar", 1.0, 5), ("baz", 0.5, 2)])
    got = {r.offset: r for r in plans.scored(plans.clamp(recs)).collect()}
    assert [got[i].n for i in range(4)] == [1, 2, 5, 5]
    assert got[2].tf_idf == pytest.approx(math.log(5))
    assert got[3].tf_idf == pytest.approx(0.5 * math.log(5))


def test_chunks_do_not_change_the_result(spark):
    # Made-up lane with one term in half of the records and stamps that jump around.
    rows = [("hot" if i % 2 else f"t{i % 5}", 1.0, (i * 37) % 11 + 1) for i in range(80)]
    recs = frame(spark, rows)
    base = {r.offset: (r.df, r.n) for r in plans.clamp(recs).collect()}
    for chunk in (1, 3, 10):
        assert {r.offset: (r.df, r.n) for r in plans.clamp(recs, chunk).collect()} == base


def test_later_run_continues_state(spark, scratch):
    rows = [("hot" if i % 2 else f"t{i % 5}", 1.0, (i * 37) % 11 + 1) for i in range(40)]
    whole = {r.offset: (r.df, r.n) for r in plans.clamp(frame(spark, rows)).collect()}
    recs = frame(spark, rows)
    first = plans.score_term_frequency_records(recs.filter("offset < 25"), scratch, run=0)
    first.count()
    second = plans.score_term_frequency_records(recs, scratch, run=1, state_in=f"{scratch}/state/run=0")
    got = {r.offset: (r.df, r.n) for r in second.collect()}
    assert set(got) == set(range(25, 40))
    assert got == {o: whole[o] for o in range(25, 40)}


def test_clamp_matches_sql(spark, small):
    assert_same(plans.clamp_document_counts(spark, small), small, plans.CLAMP_DOCUMENT_COUNTS_SQL)
    assert_same(plans.clamp_repairs_by_partition(spark, small), small,
                plans.CLAMP_REPAIRS_BY_PARTITION_SQL)


def test_scores_match_sql(spark, small, scratch):
    got = plans.score_term_frequency_messages(spark, small, scratch)
    assert_same(got, small, plans.TERM_FREQUENCY_SCORES_SQL)
    assert got.filter(F.col("tf_idf") < 0).count() == 0
