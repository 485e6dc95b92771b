"""Whole chains and pieced scoring against single-run results."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusflow.plans import chains, incremental, texts
from corpusflow.plans import scoring as scoring_plans
from tests.compare import assert_same, rows_of


def test_lemmatize_tokens_matches_sql(spark, small):
    assert_same(texts.lemmatize_tokens(spark, small), small, texts.LEMMATIZE_TOKENS_SQL)


def test_texts_to_scores(spark, small, scratch):
    got = chains.lemmatize_and_score_texts(spark, small, scratch)
    assert_same(got, small, texts.TEXT_SCORES_SQL)
    dead = spark.read.parquet(f"{scratch}/lemmatizer/dead-letters").count()
    lemmas = spark.read.parquet(f"{scratch}/lemmatizer/corpus-lemmas").count()
    assert dead + lemmas == texts.restored_text_records(spark, small).count()


def test_files_to_scores(spark, small, scratch):
    got = chains.files_to_scores(spark, small, scratch)
    cols = ["seq", "document", "term", "tf", "df", "document_count", "tf_idf"]
    lemmas = spark.read.parquet(f"{scratch}/lemmatizer/corpus-lemmas")
    pointers = spark.read.parquet(f"{scratch}/ingest/corpus-pointers")
    assert lemmas.count() == pointers.count()
    assert got.agg(F.max("seq")).first()[0] <= lemmas.count()
    bad = got.filter((F.col("df") < 1) | (F.col("df") > F.col("seq")) | (F.col("tf_idf") < 0))
    assert bad.count() == 0
    assert len(rows_of(got, cols)) == got.select("seq", "term").distinct().count()


def test_backfill_in_pieces_equals_one_run(spark, small, scratch):
    whole = rows_of(scoring_plans.scores(spark, small), ["seq", "term", "df", "tf_idf"])
    for k in (1, 3, 8):
        got = incremental.backfill_scores_in_chunks(spark, small, k, f"{scratch}/k{k}")
        assert rows_of(got, ["seq", "term", "df", "tf_idf"]) == whole


def test_backfill_resumes_after_a_stop(spark, small, scratch):
    numbered = scoring_plans.deliveries(spark, small)
    part = incremental.backfill(numbered.filter("seq <= 20"), f"{scratch}/b", 4)
    assert part.count() > 0
    # A resumed run skips finished pieces and keeps their rows.
    again = incremental.backfill(numbered.filter("seq <= 20"), f"{scratch}/b", 4)
    assert again.count() == part.count()


def test_append_equals_rows_of_one_run(spark, small, scratch):
    got = incremental.append_scores_incrementally(spark, small, out_dir=scratch)
    whole = scoring_plans.scores(spark, small).filter(F.col("seq") > F.lit(
        scoring_plans.deliveries(spark, small).filter(
            F.col("timestamp") < F.lit(incremental.CUT).cast("timestamp")).count()))
    cols = ["seq", "document", "term", "tf", "df", "document_count", "tf_idf"]
    assert rows_of(got, cols) == rows_of(whole, cols)
    top = spark.read.parquet(f"{scratch}/state/version=1/top")
    assert rows_of(top, ["document", "term", "tf_idf"]) == rows_of(
        scoring_plans.most_important_terms(spark, small, f"{scratch}/top"), ["document", "term", "tf_idf"])
    n = spark.read.parquet(f"{scratch}/state/version=1/count").first()[0]
    assert n == scoring_plans.deliveries(spark, small).count()
