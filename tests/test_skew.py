"""Hot keys: a term in every delivery, a document with 30% of deliveries, one lane with all records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from corpusflow.operators import scoring as ops
from corpusflow.plans import clamp
from corpusflow.plans import scoring as plans
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1)
N = 3000


def skewed_deliveries(spark):
    # Made-up deliveries: "hot" is in every list, "hot-doc" sends 30% of the deliveries.
    rows = spark.range(N).select(
        F.lit("t").alias("topic"), (F.col("id") % 6).cast("int").alias("partition"), F.col("id").alias("offset"),
        (F.lit(T0).cast("long") + F.col("id")).cast("timestamp").alias("timestamp"),
        F.when(F.col("id") % 10 < 3, F.lit("hot-doc")).otherwise(F.concat(F.lit("d"), F.col("id"))).alias("document"),
        F.array(F.lit("hot"), F.concat(F.lit("w"), F.col("id") % 37), F.concat(F.lit("v"), F.col("id") % 11),
                F.concat(F.lit("w"), F.col("id") % 37)).alias("lemmas"))
    return plans.numbered_deliveries(rows)


def test_hot_term_and_hot_document_in_chunks(spark):
    d = skewed_deliveries(spark)
    whole = ops.score_deliveries(d)
    pieces = ops.score_deliveries(d, chunk_size=256)
    key = ["seq", "term"]
    a = {(r.seq, r.term): (r.df, round(r.tf_idf, 12)) for r in whole.collect()}
    b = {(r.seq, r.term): (r.df, round(r.tf_idf, 12)) for r in pieces.collect()}
    assert a == b
    assert all(a[(i, "hot")][0] == i for i in range(1, N + 1))
    top_whole = {r.seq: (r.term, r.tf_idf) for r in ops.top_term_changelog(whole).collect()}
    top_pieces = {r.seq: (r.term, r.tf_idf) for r in ops.top_term_changelog(pieces, 256).collect()}
    assert top_whole == top_pieces
    assert pieces.select(*key).distinct().count() == pieces.count()


def test_one_lane_with_every_record(spark):
    # Made-up term-frequency records, all in one partition, with stale stamps.
    recs = spark.range(N).select(
        F.lit("tf").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit(T0).cast("timestamp").alias("timestamp"),
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("t"), F.col("id") % 13)).alias("term"),
        F.lit("doc").alias("document"), F.lit(1.0).alias("tf"),
        ((F.col("id") * 7) % 50 + 1).alias("document_count"))
    whole = {r.offset: (r.df, r.n) for r in clamp.clamp(recs).collect()}
    pieces = {r.offset: (r.df, r.n) for r in clamp.clamp(recs, chunk_size=200).collect()}
    assert whole == pieces
    ns = [pieces[o][1] for o in range(N)]
    assert ns == sorted(ns)


def test_records_of_a_term_share_a_folder_but_not_a_task(spark, small, scratch):
    got = plans.stamped_term_frequencies(spark, small, scratch, partitions=3)
    assert_same(got, small, plans.STAMPED_TF_SQL)
    written = spark.read.parquet(f"{scratch}/term-frequencies")
    assert written.groupBy("term").agg(F.count_distinct("lane").alias("n")).where("n > 1").isEmpty()
    assert written.select("lane").distinct().count() == 3
