import random

import numpy as np

from corpusflow.llm.periodic_runs import collapse_runs, find_runs, run_report


def plain_runs(words, least=24):
    """All runs by trying every period at every word."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    """Made-up words with runs inside runs, Fibonacci words and plain stretches."""
    words = []
    for _ in range(rng.randint(0, 5)):
        letters, kind = rng.choice([1, 2, 3, 1000]), rng.random()
        if kind < 0.3:
            words += [rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        elif kind < 0.8:
            base = [rng.randrange(letters) for _ in range(rng.randint(1, 60))]
            if rng.random() < 0.4:
                base = (base[:rng.randint(1, 5)] * 60)[:len(base)]
            words += (base * 9)[:rng.randint(len(base), 8 * len(base))]
        else:
            a, b = [0], [0, 1]
            for _ in range(rng.randint(1, 9)):
                a, b = b, b + a
            words += b
    return words


def test_runs_of_several_documents():
    rng = random.Random(0)
    for _ in range(250):
        docs = [periodic_words(rng) for _ in range(rng.randint(1, 4))]
        got = find_runs(np.array(sum(docs, []), np.int64), np.array([len(d) for d in docs]))
        want, begin = [], 0
        for words in docs:
            want += [(start + begin, length, period) for start, length, period in plain_runs(words)]
            begin += len(words)
        assert [tuple(r) for r in got.tolist()] == want


def test_long_texts():
    once = np.random.default_rng(3).integers(0, 50_000, 1000)
    assert find_runs(np.tile(once, 300), np.array([300_000])).tolist() == [[0, 300_000, 1000]]
    assert find_runs(np.zeros(300_000, np.int64), np.array([300_000])).tolist() == [[0, 300_000, 1]]
    # The Thue-Morse word holds no stretch of even two periods and a letter.
    assert not len(find_runs(np.array([k.bit_count() & 1 for k in range(1 << 17)]), np.array([1 << 17])))


def test_collapsed_documents(spark, docs, no_docs):
    rng = random.Random(4)
    texts = [" ".join(f"w{w}" for w in periodic_words(rng)) for _ in range(60)] + ["so it goes\n" * 5000]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(1000 + k, t) for k, t in enumerate(texts)]
    got = collapse_runs(docs.select("doc_id", "text", "row").union(
        spark.createDataFrame([(k, t, 0) for k, t in rows[-len(texts):]], "doc_id long, text string, row int"))).collect()

    def want(doc_id, text):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 3)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        return doc_id, len(words), runs, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()

    key = lambda row: (row[0] is None, row[0] or 0, row[3])
    assert sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got), key=key) == sorted(
        (want(*row) for row in rows), key=key)
    assert collapse_runs(no_docs).count() == 0


def test_report_names_the_strongest_run(spark):
    text = " ".join(["a b c"] * 10 + ["x y"] * 15 + ["x"] + ["p q"] * 15 + ["p"])
    row = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 30, 31, 2, 15_500)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1]["collapsed_sha256"] == row[1]["runs_sha256"]
