"""Scoring with state by key gives the batch result, in any split, after restarts and repeated batches."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from corpusflow.plans import scoring
from corpusflow.streaming.keyed import DocumentFrequency, stream_keyed_lemma_scoring, top_terms
from tests.compare import rows_of
from tests.test_streaming import ARRIVAL, SCORE_COLS, split_table


def test_scores_equal_the_batch_job_after_restarts(spark, small, scratch):
    out = f"{scratch}/out"
    for piece in range(3):  # each call goes on from the checkpoints, with a few records repeated
        tables = split_table(small, f"{scratch}/tables", "lemma_messages", ARRIVAL, 3, repeat_first=5 * (piece == 2), only=[piece])
        got = stream_keyed_lemma_scoring(spark, tables, out)
    assert rows_of(got, SCORE_COLS) == rows_of(scoring.scores(spark, small), SCORE_COLS)
    want = scoring.most_important_terms(spark, small, f"{scratch}/top")
    assert rows_of(top_terms(spark, out), ["document", "term", "tf_idf"]) == rows_of(want, ["document", "term", "tf_idf"])

    # However often a term occurs in a batch, it sends one row to the keyed state.
    totals = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/term-totals")
    assert totals.groupBy("batch", "term").count().where("count > 1").isEmpty()
    assert totals.agg(F.sum("deliveries")).first()[0] == got.count()


class Value:
    """A state value in memory."""

    def __init__(self):
        self.now = None

    def exists(self):
        return self.now is not None

    def get(self):
        return self.now

    def update(self, value):
        self.now = value


def test_totals_written_again_count_once():
    processor = DocumentFrequency()
    processor.init(SimpleNamespace(getValueState=lambda name, schema: Value()))
    send = lambda *rows: [tuple(r) for r in processor.handleInputRows(
        ("t",), iter([{"batch": b, "term": "t", "deliveries": n} for b, n in rows]), None)]
    assert send((1, 5), (0, 2)) == [(0, "t", 0), (1, "t", 2)]
    assert send((1, 5)) == []
    assert send((1, 5), (4, 1)) == [(4, "t", 7)]
    assert send((6, 1)) == [(6, "t", 8)]
