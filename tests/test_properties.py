"""Scoring against a brute-force scorer on random deliveries, for any chunk size and split."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corpusflow.operators import scoring as ops
from corpusflow.plans import scoring as plans

T0 = dt.datetime(2026, 3, 1)

# Lists over a small vocabulary, so terms repeat within and across deliveries; empty lists and
# re-sent documents are included.
deliveries_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),
              st.lists(st.sampled_from(["x", "y", "z", "Z", "é", "é"]), max_size=6)),
    min_size=1, max_size=12)


def brute_force(lists):
    seen = Counter()
    rows = {}
    for i, (doc, lemmas) in enumerate(lists, start=1):
        counts = Counter(lemmas)
        for t in counts:
            seen[t] += 1
        top = max(counts.values(), default=0)
        for t, c in counts.items():
            tf = c / top
            rows[(i, t)] = (doc, tf, seen[t], tf * math.log(i / seen[t]))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lists=deliveries_strategy, chunk=st.sampled_from([1, 2, 5, 1 << 20]))
def test_scores_equal_brute_force(spark, lists, chunk):
    frame = spark.createDataFrame(
        [("t", i % 3, i, T0 + dt.timedelta(seconds=i), d, l) for i, (d, l) in enumerate(lists)],
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, document STRING, lemmas ARRAY<STRING>")
    got = {(r.seq, r.term): (r.document, r.tf, r.df, r.tf_idf)
           for r in ops.score_deliveries(plans.numbered_deliveries(frame), chunk).collect()}
    want = brute_force(lists)
    assert set(got) == set(want)
    for k, (doc, tf, df, score) in want.items():
        g = got[k]
        assert g[0] == doc and g[2] == df
        assert math.isclose(g[1], tf) and math.isclose(g[3], score, abs_tol=1e-12)
