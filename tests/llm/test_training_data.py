import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusflow.llm.grading import features, fit, grade_texts, train
from corpusflow.llm.mixing import balance, mix_sources, settle_longest, shares, take_mix
from corpusflow.llm.packing import first_fit_decreasing, pack_documents
from corpusflow.llm.token_counts import count_section_tokens
from corpusflow.llm.tokenizing import ByteTokenizer, tokenizer_file


def test_shares_stop_at_three_times_the_size():
    sizes = {"b": 10, "a": 1000, None: 500, "c": 0}
    targets = shares(sizes)  # weights: a 1, b 2, c 3, null 1
    assert targets["b"] == 30 and targets["c"] == 0
    assert targets["a"] == pytest.approx(740) and targets[None] == pytest.approx(740)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert shares({}) == {} and shares({"a": 0}) == {"a": 0}


def test_balance_keeps_documents_and_words():
    rng = random.Random(1)
    sizes = sorted((int(rng.paretovariate(1) * 50) for _ in range(3000)), reverse=True)
    taken = balance([0.37] * 3000, sizes, rng, land=True)
    assert set(taken) == {0.0, 1.0}
    assert abs(sum(taken) - 0.37 * 3000) < 30
    assert abs(np.dot(taken, sizes) - 0.37 * sum(sizes)) < 0.002 * sum(sizes)
    open_ = [c for c in balance([0.37] * 100, sizes[:100], rng, land=False) if 0 < c < 1]
    assert len(open_) <= 2


def test_every_document_has_its_chance():
    hits = np.sum([balance([0.3] * 60, list(range(660, 60, -10)), random.Random(s), land=True) for s in range(1000)], axis=0)
    assert (np.abs(hits / 1000 - 0.3) < 0.12).all()


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    units = mix_sources(docs, block_rows=100).collect()
    taken, target = defaultdict(int), {}
    for r in units:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"] * r["rows"]
        target[r["source"]] = r["target"]
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    again = {(r["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(2), block_rows=100).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in units}


@pytest.mark.parametrize("long", [[40_000], [150_000], [9_000, 8_000, 7_000, 50]])
def test_long_documents_of_a_large_source_are_weighed_up(spark, long):
    sizes = [40] * 3000 + long
    rows = [(i, "w " * n, "a") for i, n in enumerate(sizes)] + [(-1, "w " * (sum(sizes) // 2), "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    units = [r for r in mix_sources(docs, weights=(1, 2), block_rows=200).collect() if r["source"] == "a"]
    assert len(units) == len(sizes)
    target, best = units[0]["target"], 20
    if max(long) > sum(sizes) / 2:  # taken alone or left out, with all others, it can't reach the target
        best = min(abs(target - max(long)), abs(target - 40 * 3000))
    assert target == pytest.approx(sum(sizes) / 2, abs=1)
    assert abs(sum(r["copies"] * r["size"] for r in units) - target) <= best + 1


def test_longest_documents_keep_their_chance():
    taken = [settle_longest(0.3, [1000, 400], 20_000, random.Random(s)) for s in range(2000)]
    assert np.mean(taken, axis=0) == pytest.approx([0.3, 0.3], abs=0.05)
    # Nothing else in the source could make up for taking the first one.
    assert {tuple(settle_longest(0.3, [1000, 10], 100, random.Random(s)))[0] for s in range(50)} == {0.0}


def test_mixed_corpus_holds_the_documents_taken(docs):
    taken = Counter({(r["doc_id"], r["source"], r["content"]): r["copies"] * r["rows"] for r in mix_sources(docs).collect()})
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns
    got = Counter((r["doc_id"], r["source"], r["c"]) for r in mixed.selectExpr("doc_id", "source", "xxhash64(text) c").collect())
    assert got == +taken


def test_first_fit_decreasing_is_the_plain_rule():
    rng = random.Random(3)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    room, want = [], [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        want[k] = next((b for b, left in enumerate(room) if left >= sizes[k]), len(room))
        room += [100] * (want[k] == len(room))
        room[want[k]] -= sizes[k]
    bins, places = first_fit_decreasing(sizes, 100)
    assert bins == want
    for b in set(bins):
        inside = sorted((places[k], sizes[k]) for k in range(len(sizes)) if bins[k] == b)
        assert [p for p, _ in inside] == [sum(s for _, s in inside[:i]) for i in range(len(inside))]


def test_packed_documents_round_trip(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, room=64).collect()
    want = Counter((r["doc_id"], tuple(plain.encode(r["text"] or "", add_special_tokens=False).ids + [2])) for r in docs.collect())
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] <= 64
        by_doc[p["doc_id"], p["doc_tokens"]].setdefault(p["start"], []).append(ids)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for (doc_id, ids), n in want.items():
        parts = by_doc[doc_id, len(ids)]
        assert [i for start in sorted(parts) for i in parts[start][0]] == list(ids)
        assert all(len(p) == n for p in parts.values())
    assert sum(p["length"] for p in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    for inside in by_sequence.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= 64


@pytest.mark.parametrize("rule", ["first", "last"])
def test_section_tokens_add_up(docs, rule):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = ByteTokenizer(path).encoding
    sections = defaultdict(list)
    for r in count_section_tokens(docs, path, rule=rule).collect():
        sections[r["doc_id"]].append(r)
    seen = Counter(r["doc_id"] for r in docs.collect())
    for row in (r for r in docs.collect() if seen[r["doc_id"]] == 1):
        text, found = row["text"] or "", sorted(sections[row["doc_id"]], key=lambda r: r["section"])
        parts = [text[r["start"]:r["start"] + r["length"]] for r in found]
        assert "".join(parts) == text and all("\n" not in p[:-1] for p in parts)
        owners, crossing, at = Counter(), Counter(), 0
        ends = np.cumsum([len(p.encode()) for p in parts])
        for token in encoding.encode_ordinary(text):
            size = len(encoding.decode_single_token_bytes(token))
            first, last = (int(np.searchsorted(ends, b, side="right")) for b in (at, at + size - 1))
            owners[first if rule == "first" else last] += 1
            crossing[first if rule == "first" else last] += first != last
            at += size
        assert [r["n_tokens"] for r in found] == [owners[k] for k in range(len(found))]
        assert [r["n_crossing"] for r in found] == [crossing[k] for k in range(len(found))]


def test_graded_texts(spark):
    rng = random.Random(4)
    common = [f"word{k}" for k in range(200)]

    def text(grade):
        body = rng.choices(common, k=rng.randint(30, 200))
        body += [["vile"], ["dull***"] * 9, []][grade]
        rng.shuffle(body)
        return " ".join(body).encode()

    grades = np.array([rng.choice([0, 1, 2, 2, 2]) for _ in range(1500)])
    texts = [text(g) for g in grades]
    model = fit(texts[:1000], grades[:1000])
    assert (np.diff(model.thresholds) > 0).all()
    above = model.above(texts[1000:])
    assert (np.diff(above, axis=1) <= 0).all()
    assert (above.round().sum(axis=1) == grades[1000:]).mean() > 0.95
    df = spark.createDataFrame([(None,), ("",), (texts[0].decode(),)], "text string")
    for row in grade_texts(df, model, 2).collect():
        assert 0 <= row["tail_probability"] <= row["expected_grade"] <= 2
    assert len(features(b"")) == 3


def test_model_of_no_ratings(docs, no_docs):
    ratings = docs.selectExpr("doc_id", "cast(null as int) grade")
    model = train(docs, ratings)
    assert grade_texts(no_docs, model, 1).count() == 0


def test_empty_tables(no_docs):
    assert mix_sources(no_docs).count() == take_mix(no_docs).count() == 0
    assert pack_documents(no_docs, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert count_section_tokens(no_docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert os.environ["TOKENIZER_DIR"]


def test_packing_does_not_depend_on_the_order_of_rows(docs):
    places = lambda df: sorted(map(str, pack_documents(df, tokenizer_file("word_bpe_49k.json")).drop("ids").collect()))
    assert places(docs) == places(docs.orderBy(F.desc("doc_id")).coalesce(1))


def test_tokens_of_very_long_runs():
    """The same ids as another implementation of the tokenizer, which takes such texts whole."""
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoder = ByteTokenizer(tokenizer_file("byte_bpe_50k.tiktoken"))
    for run in (" " * 1_000_000, "\n" * 1_000_000, "\t 　\r\n" * 20_000, "a" * 200_000, "." * 200_000):
        for text in (run, f"ab{run}", f"{run}cd", f"ab {run} cd", f"x{run}.{run}y"):
            assert encoder.ids(text) == whole.encode(text, add_special_tokens=False).ids
