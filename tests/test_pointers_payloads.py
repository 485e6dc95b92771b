"""Pointer auditing and loading, payload offloading and restoring, lemma record encoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpusflow.functions.codec import decode_lemma_record
from corpusflow.plans import payloads
from corpusflow.plans import scoring as scoring_plans
from corpusflow.sources.objects import read_object_bytes
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1)


def test_offload_then_restore_gives_back_values(spark, small, scratch):
    moved = payloads.offload_large_payloads(spark, small, 4096, scratch)
    from corpusflow.plans.texts import restore_values, restored_text_records

    original = {(r.topic, r.partition, r.offset): r.value
                for r in restored_text_records(spark, small).collect()}
    rows = moved.collect()
    assert len(rows) == len(original)
    for r in rows:
        v = original[(r.topic, r.partition, r.offset)]
        if v is None:
            assert r.size is None and r.value is None and r.value_uri is None
        elif len(v) >= 4096:
            assert r.value is None and r.value_uri.startswith("s3://corpus-offload/corpus-texts/")
            assert read_object_bytes(f"{scratch}/store", r.value_uri) == bytes(v)
        else:
            assert bytes(r.value) == bytes(v) and r.value_uri is None and r.size == len(v)
    objects = payloads.offloaded_objects(spark, f"{scratch}/store", payloads.OFFLOAD_BASE, "corpus-texts")
    back = restore_values(moved.withColumn("timestamp", F.lit(T0)), objects)
    assert {(r.topic, r.partition, r.offset): r.value for r in back.collect()} == original


def test_offload_boundary(spark, scratch):
    recs = spark.createDataFrame([(0, 0, b"abc"), (0, 1, b"abcd"), (0, 2, "éé".encode())],
                                 "partition INT, offset INT, value BINARY")
    got = {r.offset: r for r in payloads.offload(recs, 4, "s3://o", "t", scratch).collect()}
    assert got[0].value_uri is None and got[1].value_uri and got[2].value_uri
    assert read_object_bytes(scratch, got[2].value_uri) == "éé".encode()


def test_lemma_records_round_trip(spark, small):
    enc = payloads.encode_lemma_records(spark, small)
    back = enc.filter(~decode_lemma_record(F.col("value")).eqNullSafe(F.col("lemmas")))
    assert back.count() == 0
    assert enc.filter(F.col("key").cast("string").isNull()).count() == 0


def test_write_keyed_output_appends_runs(spark, small, scratch):
    once = payloads.write_keyed_output(spark, small, scratch, run=0)
    n = once.count()
    assert n == scoring_plans.lemma_records(spark, small).count()
    assert payloads.write_keyed_output(spark, small, scratch, run=0).count() == n
    assert payloads.write_keyed_output(spark, small, scratch, run=1).count() == 2 * n


def test_offloaded_scoring_equals_inline(spark, small, scratch):
    got = payloads.score_offloaded_lemma_messages(spark, small, scratch)
    assert_same(got, small, scoring_plans.ARRIVAL_SCORES_SQL)
    import os
    names = os.listdir(f"{scratch}/store/corpus-offload/corpus-lemmas")
    n = scoring_plans.deliveries(spark, small).count()
    assert len([x for x in names if not x.startswith(".")]) == n


def test_objects_written_then_fetched_in_tasks(spark, scratch):
    from corpusflow.sources.objects import fetch_objects, write_objects

    bodies = spark.createDataFrame(
        [("s3://b/inbox/a b.txt", "héllo".encode()), ("s3://b/inbox/c.txt", b""), ("s3://b/x/y/z", b"\xff\x00")],
        "uri STRING, body BINARY")
    written = {r.uri: r.size for r in write_objects(bodies, f"{scratch}/store").collect()}
    assert written == {"s3://b/inbox/a b.txt": 6, "s3://b/inbox/c.txt": 0, "s3://b/x/y/z": 2}
    rows = spark.createDataFrame([(1, "s3://b/inbox/a b.txt"), (2, "s3://b/x/y/z"), (3, "s3://b/inbox/c.txt")],
                                 "id INT, uri STRING")
    got = {r.id: bytes(r.body) for r in fetch_objects(rows, f"{scratch}/store").collect()}
    assert got == {1: "héllo".encode(), 2: b"\xff\x00", 3: b""}
    missing = spark.createDataFrame([(4, "s3://b/none")], "id INT, uri STRING")
    with pytest.raises(Exception):
        fetch_objects(missing, f"{scratch}/store").collect()


def test_offload_limit_profile(spark, small):
    got = payloads.offload_limit_profile(spark, small)
    assert_same(got, small, payloads.OFFLOAD_LIMIT_PROFILE_SQL)
    rows = got.orderBy("limit_bytes").collect()
    assert rows[-1].records == 0 and all(a.records >= b.records for a, b in zip(rows, rows[1:]))
