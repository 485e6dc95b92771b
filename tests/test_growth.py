"""Jobs on more data than one chunk, one broadcast or one run: the result must not depend on that."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpusflow.operators.lemmatize import lemma_lookup, with_word_facts
from corpusflow.operators.records import distinct_records
from corpusflow.operators.running import running_count_in_slices
from corpusflow.plans import clamp, documents, incremental, ingest, tagged_texts
from corpusflow.plans import scoring as plans
from corpusflow.operators import scoring as ops
from tests.compare import assert_same

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture()
def large_plan(spark, monkeypatch):
    """Shuffle joins without coalesced partitions, as with a lexicon too large to broadcast."""
    monkeypatch.setattr("corpusflow.operators.lemmatize.BROADCAST_ROW_LIMIT", 0)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_documents_are_numbered_by_id_with_a_shuffled_lexicon(spark, small, large_plan):
    got = sorted((r["doc_id"], r["seq"]) for r in documents.document_deliveries(spark, small).collect())
    assert [seq for _, seq in got] == list(range(1, len(got) + 1)) and len(got) > 100


def test_a_frequent_word_is_shared_among_tasks_with_a_shuffled_lexicon(spark, large_plan):
    lookup = lemma_lookup(spark.createDataFrame([("the",)], "word string"),
                          spark.createDataFrame([("seas", "sea"), ("gulls", "gull")], "form string, lemma string"))
    # Half of the tokens are one made-up frequent word, nearly all others are null.
    tokens = spark.range(20_000).select("id", F.expr("CASE WHEN id % 2 = 0 THEN 'seas' WHEN id = 1 THEN 'the' WHEN id = 3 THEN 'oar' END").alias("token"))
    found = with_word_facts(tokens, "token", lookup, ["id"]).withColumn("task", F.spark_partition_id())
    facts = {(r["token"], r["is_stop"], r["lemma"]): r["count"] for r in found.groupBy("token", "is_stop", "lemma").count().collect()}
    assert facts == {("seas", False, "sea"): 10_000, ("the", True, None): 1, ("oar", None, None): 1, (None, None, None): 9_998}
    for token in (F.col("token") == "seas", F.col("token").isNull()):
        assert max(r["count"] for r in found.where(token).groupBy("task").count().collect()) < 6_000


def test_lemma_lists_do_not_depend_on_how_the_lexicon_is_joined(spark, small, large_plan):
    assert_same(documents.lemmatize_shared_documents(spark, small), small, documents.LEMMATIZE_SHARED_DOCUMENTS_SQL)
    assert_same(tagged_texts.compare_lemmatizers(spark, small), small, tagged_texts.COMPARE_LEMMATIZERS_SQL)


def test_late_records_are_scored_once(spark, scratch):
    # Made-up records of one lane; offsets 2 and 4 arrive after 0, 1 and 3.
    def records(*offsets):
        return spark.createDataFrame(
            [("tf", 0, o, T0, "t", "d", 1.0, 9) for o in offsets],
            "topic string, partition int, offset long, timestamp timestamp, term string, document string, tf double, "
            "document_count long")

    clamp.score_term_frequency_records(records(0, 1, 3), scratch, 0)
    second = clamp.score_term_frequency_records(records(1, 2, 3, 4, 40_000), scratch, 1, f"{scratch}/state/run=0")
    assert sorted((r["offset"], r["df"]) for r in second.collect()) == [(2, 4), (4, 5), (40_000, 6)]
    third = clamp.score_term_frequency_records(records(0, 2, 4, 40_000), scratch, 2, f"{scratch}/state/run=1")
    assert third.count() == 0


def test_backfill_goes_on_over_a_longer_history(spark, scratch, monkeypatch):
    # Made-up deliveries; the backfill breaks off in its third run and goes on when there are more.
    def numbered(n):
        rows = [("t", 0, i, T0 + dt.timedelta(seconds=i), f"d{i % 5}", ["hot", f"w{i % 3}"]) for i in range(n)]
        return plans.numbered_deliveries(spark.createDataFrame(
            rows, "topic string, partition int, offset long, timestamp timestamp, document string, lemmas array<string>"))

    whole, write = incremental.write_keyed, incremental.write_keyed

    def broken(df, folder, key, run=0):
        if run == "chunk-2":
            raise RuntimeError("stopped")
        return write(df, folder, key, run)

    monkeypatch.setattr(incremental, "write_keyed", broken)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.backfill(numbered(20), scratch, 4)
    monkeypatch.setattr(incremental, "write_keyed", whole)
    for n in (40, 43):
        want = {tuple(r) for r in ops.score_deliveries(numbered(n)).select("seq", "term", "df").collect()}
        got = [tuple(r) for r in incremental.backfill(numbered(n), scratch, 4).select("seq", "term", "df").collect()]
        assert set(got) == want and len(got) == len(want)


def test_second_ingest_stages_nothing_and_appends_its_pointers(spark, scratch):
    files = spark.createDataFrame(
        [(f"/srv/corpus/inbox/f{i}.txt", T0, 1, b"x") for i in range(25)],
        "path string, modified_at timestamp, length long, content binary")
    before = spark.createDataFrame(
        [("s3://corpus-landing/inbox/f0.txt", "corpus-landing")], "uri string, bucket string")
    run = lambda **k: ingest.ingest(files, before, scratch, f"{scratch}/store", **k)
    assert run().where("already_present").count() == 1
    assert run(run=0).where("already_present").count() == 1, "a repeated run reports its own files as new"
    assert run().where("staged_body is not null").count() == 0
    assert spark.read.parquet(f"{scratch}/corpus-pointers").count() == 50
    assert ingest.staged_objects(spark, scratch).count() == 24


def test_only_copies_of_records_move(spark):
    once = spark.range(0, 1000, 1, 8).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.spark_partition_id().alias("home"))
    got = distinct_records(once).withColumn("task", F.spark_partition_id()).collect()
    assert len(got) == 1000 and all(r["home"] == r["task"] for r in got)
    again = once.unionByName(once.where("offset % 10 = 0")).drop("home")
    assert sorted(r["offset"] for r in distinct_records(again).collect()) == list(range(1000))


def test_document_frequencies_need_no_shuffle_of_the_terms(spark):
    rows = [("t", 0, i, T0 + dt.timedelta(seconds=i), f"d{i}", ["a", "b", "a"] if i % 3 else ["c", "ß"] if i % 2 else []) for i in range(60)]
    d = plans.numbered_deliveries(spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, document string, lemmas array<string>"))
    plain = d.select("seq", "document", "lemmas")
    want = {tuple(r) for r in ops.score_deliveries(plain).collect()}
    scored = ops.score_deliveries(d)
    assert {tuple(r) for r in scored.collect()} == want
    assert "Window" not in scored._jdf.queryExecution().executedPlan().toString()

    # A stretch that begins and ends inside a slice goes on from the counts before it, also if all totals are shuffled.
    before = ops.score_deliveries(d.where("seq <= 17")).groupBy("term").agg(F.max("df").alias("df"))
    counts = ops.term_frequencies(d.where("seq > 17 and seq < 50"))
    for most in (0, 1 << 24):
        got = running_count_in_slices(counts, ["term"], "nth", ops.SLICE, "df", before, "df", most)
        assert {(r.seq, r.term, r.df) for r in got.collect()} == {(s, t, n) for s, _, t, _, n, *_ in want if 17 < s < 50}
