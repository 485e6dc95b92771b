"""Whole chains in one batch run: texts to scores, and source files to scores.

Each chain calls the single-stage jobs in turn and writes every stage's outputs, exactly as the
stages would if they ran one after another on their topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schemas
from corpusflow.operators import scoring as ops
from corpusflow.plans import ingest as ingest_plans
from corpusflow.plans.pointers import TEXT_TOPIC, load_pointers, write_texts
from corpusflow.plans.scoring import numbered_deliveries, write_scoring_outputs
from corpusflow.plans.texts import lemmatize_text_records, lexicon, restored_text_records
from corpusflow.session import work_dir
from corpusflow.sources.tables import read_table
from corpusflow.sources.topics import read_keyed_output


def score_lemma_lists(lemmas: DataFrame, out_dir: str) -> DataFrame:
    """Number lemma lists (``document, topic, partition, offset, timestamp, lemmas``) in arrival
    order, score them, write the scorer's outputs and return the score rows."""
    spark = lemmas.sparkSession
    numbered = numbered_deliveries(lemmas)
    scored = ops.score_deliveries(numbered)
    write_scoring_outputs(numbered, scored, None, out_dir)
    return read_keyed_output(spark, f"{out_dir}/scores").select(*schemas.SCORE_COLUMNS)


def lemmatize_and_score_texts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Text records lemmatized (dead letters set aside) and scored in arrival order."""
    out_dir = out_dir or work_dir(spark, "lemmatize_and_score_texts")
    lemmas, _ = lemmatize_text_records(restored_text_records(spark, tables_dir), lexicon(spark, tables_dir),
                                       f"{out_dir}/lemmatizer")
    return score_lemma_lists(lemmas, f"{out_dir}/scorer")


def files_to_lemmas(
    files: DataFrame,
    before: DataFrame,
    lookup: DataFrame,
    out_dir: str,
    store_root: str,
    run: str | int = 0,
    position_start: int = 0,
) -> DataFrame:
    """Ingest ``files`` against the store ``before``, load the pointed texts as text records and
    lemmatize them.  Returns lemma lists whose arrival order is the file order (``offset`` is the
    pointer position minus one, ``timestamp`` the file's modification time)."""
    spark = files.sparkSession
    report = ingest_plans.ingest(files, before, f"{out_dir}/ingest", store_root, run=run,
                                 position_start=position_start)

    # The store after staging: what was there before, plus the newly staged bodies.
    staged = report.filter(F.col("staged_body").isNotNull()).select("uri", F.col("staged_body").alias("body"))
    after = before.select("uri", "body").unionByName(staged)

    ptrs = read_keyed_output(spark, f"{out_dir}/ingest/{ingest_plans.POINTER_TOPIC}").filter(
        F.col("run") == str(run))
    pointer_records = ptrs.select(
        F.lit(ingest_plans.POINTER_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        (F.col("position") - 1).alias("offset"), "timestamp",
        F.col("key").cast("binary").alias("key"), F.col("value").alias("value_text"))

    texts = load_pointers(pointer_records, after)
    write_texts(texts, f"{out_dir}/loader", as_text=True, run=run)
    loaded = read_keyed_output(spark, f"{out_dir}/loader/{TEXT_TOPIC}").filter(F.col("run") == str(run)).join(
        pointer_records.select("topic", "partition", "offset", "timestamp"), ["topic", "partition", "offset"])
    text_records = loaded.select("topic", "partition", "offset", "timestamp",
                                 F.col("key").cast("binary").alias("key"), "value",
                                 F.lit(None).cast("string").alias("value_uri"))
    lemmas, _ = lemmatize_text_records(text_records, lookup, f"{out_dir}/lemmatizer", run)
    return lemmas


def files_to_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage source files, emit pointers, load texts, lemmatize and score them in file order."""
    out_dir = out_dir or work_dir(spark, "files_to_scores")
    lemmas = files_to_lemmas(read_table(spark, tables_dir, "corpus_files"),
                             read_table(spark, tables_dir, "bucket_objects"), lexicon(spark, tables_dir),
                             out_dir, f"{out_dir}/store")
    return score_lemma_lists(lemmas, f"{out_dir}/scorer")
