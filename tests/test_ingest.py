"""Ingest: matching, object keys, staging, truncation and pointers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corpusflow.plans import ingest as plans
from corpusflow.sources.objects import read_object_bytes
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1)
FILES = "path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"
OBJECTS = "uri STRING, bucket STRING, object_key STRING, stored_at TIMESTAMP, size BIGINT, body BINARY"


def files(spark, rows):
    return spark.createDataFrame(
        [(p, T0 + dt.timedelta(minutes=i), len(b), b) for i, (p, b) in enumerate(rows)], FILES)


def store(spark, rows):
    return spark.createDataFrame(
        [(f"s3://corpus-landing/{k}", "corpus-landing", k, T0, len(b), b) for k, b in rows], OBJECTS)


def test_stage_new_files_and_point_to_all(spark, scratch):
    src = files(spark, [("/srv/corpus/inbox/a.txt", "héllo world".encode()),
                        ("/srv/corpus/inbox/b.txt", b"new"),
                        ("/srv/corpus/inbox/c.md", b"skip"),
                        ("/srv/corpus/inbox/sub/d.txt", b"deeper"),
                        ("/srv/corpus/inbox/.e.txt", b"hidden"),
                        ("/srv/corpus/inbox/_f.txt", b"underscore")])
    before = store(spark, [("inbox/b.txt", b"old")])
    root = f"{scratch}/store"
    report = {r.path: r for r in plans.ingest(src, before, f"{scratch}/out", root, truncate=5).collect()}
    assert set(report) == {"/srv/corpus/inbox/a.txt", "/srv/corpus/inbox/b.txt", "/srv/corpus/inbox/_f.txt"}
    assert bytes(report["/srv/corpus/inbox/a.txt"].staged_body) == "héllo".encode()
    assert report["/srv/corpus/inbox/b.txt"].already_present and report["/srv/corpus/inbox/b.txt"].staged_body is None
    assert read_object_bytes(root, "s3://corpus-landing/inbox/a.txt") == "héllo".encode()
    assert not os.path.exists(f"{root}/corpus-landing/inbox/b.txt")
    ptrs = spark.read.parquet(f"{scratch}/out/corpus-pointers").orderBy("position").collect()
    assert [p.value for p in ptrs] == ["s3://corpus-landing/inbox/a.txt", "s3://corpus-landing/inbox/b.txt",
                                       "s3://corpus-landing/inbox/_f.txt"]
    # A second run against the store after the first stages nothing and points to the same files.
    after = before.unionByName(store(spark, [("inbox/a.txt", "héllo".encode()), ("inbox/_f.txt", b"under")]))
    again = plans.ingest(src, after, f"{scratch}/out", root, truncate=5, run=1).collect()
    assert all(r.already_present and r.staged_body is None for r in again)
    assert spark.read.parquet(f"{scratch}/out/corpus-pointers").count() == 6


def test_missing_bucket_fails_before_writing(spark, scratch):
    src = files(spark, [("/srv/corpus/inbox/a.txt", b"x")])
    empty = spark.createDataFrame([], OBJECTS)
    with pytest.raises(plans.IngestError):
        plans.ingest(src, empty, f"{scratch}/out", f"{scratch}/store")
    assert not os.path.exists(f"{scratch}/out")


def test_truncation(spark):
    f = spark.createDataFrame([(1, "ab\r\ncd\ref".encode()), (2, b"\xefok"), (3, "﻿xy".encode())],
                              "id INT, content BINARY")
    got = {r.id: bytes(r.staged_body).decode() for r in plans.truncated_texts(f, 4).collect()}
    assert got == {1: "ab\ncd"[:4], 2: "�ok", 3: "﻿xy"}
    with pytest.raises(ValueError):
        plans.truncated_texts(f, -1)


def test_jobs_match_sql(spark, small, scratch):
    assert_same(plans.scan_source_files(spark, small), small, plans.SCAN_SOURCE_FILES_SQL)
    assert_same(plans.object_keys_for_files(spark, small), small, plans.OBJECT_KEYS_SQL)
    assert_same(plans.new_files_to_stage(spark, small), small, plans.NEW_FILES_SQL)
    assert_same(plans.stale_staged_objects(spark, small), small, plans.STALE_OBJECTS_SQL)
    assert_same(plans.emit_file_pointers(spark, small, scratch), small, plans.EMIT_POINTERS_SQL)
    assert_same(plans.ingest_source_folder(spark, small, f"{scratch}/i"), small, plans.INGEST_REPORT_SQL)
    assert_same(plans.stage_new_files(spark, small, f"{scratch}/s"), small, plans.STAGE_NEW_FILES_SQL)
    t = plans.truncate_file_texts(spark, small, 200)
    assert t.filter(F.length(F.col("staged_body").cast("string")) > 200).count() == 0
    assert t.count() == plans.new_files_to_stage(spark, small).count()
