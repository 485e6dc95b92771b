import random
from collections import Counter

import numpy as np
import pytest

from corpusflow.llm.fm_index import FmIndex
from corpusflow.llm.substring_dedup import remove_repeated_words


def test_index_finds_all_repeated_windows():
    rng = random.Random(1)
    for _ in range(200):
        window, letters = rng.randint(1, 6), rng.choice([1, 2, 3, 50])
        parts = [[rng.randrange(letters) for _ in range(rng.randint(0, 25))] for _ in range(rng.randint(1, 12))]
        weights = np.array([rng.choice([1, 1, 1, 2]) for _ in parts])
        count = Counter()
        for part, weight in zip(parts, weights):
            for k in range(len(part) - window + 1):
                count[tuple(part[k:k + window])] += int(weight)
        want = {(j, k) for j, part in enumerate(parts) for k in range(len(part) - window + 1)
                if count[tuple(part[k:k + window])] > 1}
        index = FmIndex(np.array([t for p in parts for t in p], np.int64), np.array([len(p) for p in parts]), weights)
        got = {(int(j), k) for j, at, length in zip(*index.repeated(window)) for k in range(at, at + length - window + 1)}
        assert got == want


def plain(rows, window):
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    often = Counter(tuple(t[k:k + window]) for _, t in texts for k in range(len(t) - window + 1))
    want = Counter()
    for doc_id, words in texts:
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - window + 1):
            if often[tuple(words[k:k + window])] > 1:
                gone[k:k + window] = True
        want[doc_id, b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), int(gone.sum())] += 1
    return want


def result(docs, **options):
    return Counter((r["doc_id"], r["kept"], r["n_words"], r["n_removed"]) for r in remove_repeated_words(docs, **options).collect())


@pytest.mark.parametrize("most_segments", [2000, 2])
def test_repeated_words(docs, most_segments):
    want = plain([(r["doc_id"], r["text"]) for r in docs.collect()], 35)
    assert result(docs, most_segments=most_segments) == want
    assert sum(k[3] > 0 for k in want) > 10


@pytest.mark.parametrize("window,most_segments", [(1, 1), (5, 3), (12, 2000)])
def test_other_windows_and_texts_that_repeat_themselves(spark, window, most_segments):
    rng = random.Random(9)
    passage = [rng.choice("abcd") for _ in range(30)]
    texts = [" ".join(rng.choices("abcdefgh", k=20) + passage[:rng.randint(5, 30)] + rng.choices("xyz", k=9)) for _ in range(40)]
    texts += ["no " * 100, "so it goes " * 400, "\t".join(passage), " ".join(f"w{k % 40_000}" for k in range(70_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert result(docs, window=window, most_segments=most_segments) == plain(enumerate(texts), window)


def test_no_documents(no_docs):
    assert remove_repeated_words(no_docs).count() == 0
