"""The trained lemmatizer, and documents grouped by subject."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpusflow.operators.tagging import tagging_model, tokens_in_context, with_model_lemmas
from corpusflow.plans import clusters, ingest, tagged_texts, texts
from tests.compare import assert_same


def test_neighbours_choose_the_lemma(spark):
    forms = spark.createDataFrame(
        [("saw", "saw", "see", None), ("left", None, "leave", "left")],
        "form STRING, noun STRING, verb STRING, adjective STRING")
    weights = spark.createDataFrame(
        [("word=saw", 1, 1, 9), ("previous=the", 5, -5, 0), ("previous=we", -5, 5, 0), ("next=it", 0, 3, 0), ("next=1", 0, 0, 2)],
        "feature STRING, noun BIGINT, verb BIGINT, adjective BIGINT")
    records = spark.createDataFrame([(1, "The saw. We saw it; saw"), (2, "left 1 left"), (3, "--")], "id INT, text STRING")
    rows = with_model_lemmas(tokens_in_context(records, ["id"], "text"), tagging_model(forms, weights))
    found = {(r["id"], r["position"]): r["model_lemma"] for r in rows.collect()}
    # A tie goes to the noun, then the verb; an adjective that "saw" never is can't win.
    assert found == {(1, 0): "the", (1, 1): "saw", (1, 2): "we", (1, 3): "see", (1, 4): "it", (1, 5): "saw",
                     (2, 0): "left", (2, 1): "1", (2, 2): "leave", (3, None): None}


def test_both_lemmatizers_keep_the_same_tokens(spark, small, scratch):
    compared = tagged_texts.compare_lemmatizers(spark, small)
    assert_same(compared, small, tagged_texts.COMPARE_LEMMATIZERS_SQL)
    total = compared.agg({"occurrences": "sum"}).first()[0]
    by_model = tagged_texts.model_lemmatize_texts(spark, small, f"{scratch}/m")
    by_lexicon = texts.lemmatize_text_messages(spark, small, f"{scratch}/l")
    sizes = "topic", "partition", "offset", "size(lemmas) AS n"
    assert sorted(map(tuple, by_model.selectExpr(*sizes).collect()), key=str) == \
        sorted(map(tuple, by_lexicon.selectExpr(*sizes).collect()), key=str)
    assert total == sum(r["n"] for r in by_model.where("lemmas IS NOT NULL").selectExpr(*sizes).collect())


def closeness(rows: list[tuple[object, dict]]) -> float:
    """Mean cosine between each vector and the mean vector of its group."""
    groups = {}
    for group, vector in rows:
        mean = groups.setdefault(group, {})
        for term, weight in vector.items():
            mean[term] = mean.get(term, 0) + weight
    length = {g: np.sqrt(sum(w * w for w in m.values())) for g, m in groups.items()}
    return float(np.mean([
        sum(w * groups[g].get(t, 0) for t, w in v.items()) / length[g] if length[g] else 0 for g, v in rows]))


def test_clusters_are_as_close_as_languages(spark, small):
    from corpusflow.plans.documents import document_lemmas

    langs = {str(r["doc_id"]): r["lang"] for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang").collect()}
    lists = {r["document"]: r["lemmas"] for r in document_lemmas(spark, small).collect() if r["lemmas"]}
    df = {}
    for lemmas in lists.values():
        for term in set(lemmas):
            df[term] = df.get(term, 0) + 1
    vectors = {}
    for document, lemmas in lists.items():
        weights = {t: lemmas.count(t) * np.log(len(lists) / df[t]) for t in set(lemmas)}
        size = np.sqrt(sum(w * w for w in weights.values()))
        vectors[document] = {t: w / size for t, w in weights.items()} if size else weights
    found = {r["document"]: r["cluster"] for r in clusters.cluster_documents(spark, small).collect()}
    assert found.keys() == lists.keys() and set(found.values()) <= {0, 1, 2, 3}
    got, want = (closeness([(g[d], v) for d, v in vectors.items()]) for g in (found, langs))
    assert got >= 0.9 * want


def test_clusters_of_few_documents(spark):
    rows = [("a", ["x"]), ("b", ["x"]), ("c", [])]
    few = spark.createDataFrame(rows, "document STRING, lemmas ARRAY<STRING>")
    assert {r["document"] for r in clusters.cluster_lemma_lists(few).collect()} == {"a", "b"}
    assert clusters.cluster_lemma_lists(few.where("document = 'c'")).count() == 0


@pytest.mark.parametrize("pattern, fits, fails", [
    ("*.txt", ["a.txt", "_b.txt", "a\n.txt"], ["a.TXT", ".a.txt", "a.txt\n", "a.txt.bak"]),
    ("[!_]*.m?", ["a.md", "a.x.mé"], ["_a.md", "a.m", ".a.md"]),
    (".*", [".a", "."], ["a."]),
    ("a+(b)?", ["a+(b)c"], ["aab", "a+(b)"]),
])
def test_patterns_fit_whole_names(spark, pattern, fits, fails):
    files = spark.createDataFrame([(f"/srv/corpus/inbox/{n}",) for n in fits + fails], "path STRING")
    found = ingest.matching_files(files, ingest.IngestSettings(pattern=pattern))
    assert sorted(r["file_name"] for r in found.collect()) == sorted(fits)


def test_runs_by_pattern_stage_each_name_once(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    assert_same(ingest.ingest_by_patterns(spark, tables, scratch), tables, ingest.INGEST_BY_PATTERNS_SQL)
    staged = ingest.staged_objects(spark, scratch)
    assert staged.count() == staged.select("uri").distinct().count() > 0
    files, before = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("corpus_files", "bucket_objects"))
    again = ingest.ingest(files, before, scratch, f"{scratch}/store", run=9)
    assert again.where("NOT already_present").count() == 0 < again.count()
    assert spark.read.parquet(f"{scratch}/corpus-pointers/run=9").count() == again.count()
