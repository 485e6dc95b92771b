"""Changes between repeated deliveries of a document."""

from __future__ import annotations

import os
import re

import pytest

from corpusflow.plans import revisions
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no table set {tables}")
    assert_same(revisions.document_revision_changes(spark, folder), folder, revisions.DOCUMENT_REVISION_CHANGES_SQL)


@pytest.mark.parametrize("chunk_size", [2, 1000])
def test_each_delivery_is_compared_with_the_one_before(spark, chunk_size):
    # Made-up deliveries: (document, lemmas) in order of arrival.
    sent = [("a", ["x", "x", "y"]), ("b", ["x"]), ("a", ["y", "x", "x"]), ("a", []), ("a", ["y", "z"]), ("b", ["x", "x"])]
    numbered = spark.createDataFrame(
        [("t", 0, i, d, i + 1, lemmas) for i, (d, lemmas) in enumerate(sent)],
        "topic STRING, partition INT, offset LONG, document STRING, seq LONG, lemmas ARRAY<STRING>")
    got = rows_of(revisions.term_changes(numbered, chunk_size), ["offset", "document", "term", "old_count", "new_count"])
    assert got == [(3, "a", "x", 2, 0), (3, "a", "y", 1, 0), (4, "a", "y", 0, 1), (4, "a", "z", 0, 1), (5, "b", "x", 1, 2)]
    assert revisions.term_changes(numbered.limit(0), chunk_size).count() == 0


def test_counts_are_not_shuffled_one_by_one(spark, data_root):
    changes = revisions.document_revision_changes(spark, os.path.join(data_root, "sf0.001"))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*term#", plan)
