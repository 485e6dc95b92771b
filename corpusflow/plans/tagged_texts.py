"""Text messages lemmatized by the trained model, and how its lemmas differ from the lexicon's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.records import RECORD_KEY
from corpusflow.operators.tagging import TaggingModel, kept_tokens, tagging_model, tokens_in_context, with_model_lemmas
from corpusflow.plans.texts import (
    CLASSIFIED_TEXTS_SQL,
    JAVA_LOWER,
    TOKENIZE_TEXTS_SQL,
    classified,
    lemmatize_text_records,
    lexicon,
    restored_text_records,
    text_outcomes,
)
from corpusflow.session import work_dir
from corpusflow.sources.tables import read_table


def stored_model(spark: SparkSession, tables_dir: str) -> TaggingModel:
    return tagging_model(read_table(spark, tables_dir, "tagged_forms"), read_table(spark, tables_dir, "tag_weights"))


def model_lemma_lists(records: DataFrame, lookup: DataFrame, model: TaggingModel) -> DataFrame:
    """The model's lemma list of every processable record; the lookup tells the stop words."""
    carry = ("timestamp", "document")
    rows = tokens_in_context(records.where("reason IS NULL"), RECORD_KEY, "content", carry)
    rows = with_model_lemmas(kept_tokens(rows, lookup), model)
    picked = F.collect_list(F.when(F.col("kept"), F.struct("position", "model_lemma")))
    return rows.groupBy(*RECORD_KEY, *carry).agg(F.array_sort(picked).alias("_picked")).select(
        *RECORD_KEY, *carry, F.transform("_picked", lambda p: p["model_lemma"]).alias("lemmas"))


def model_lemmatize_texts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each text record as its lemma list by the trained model, or as a dead letter."""
    out_dir = out_dir or work_dir(spark, "model_lemmatize_texts")
    model = stored_model(spark, tables_dir)
    return text_outcomes(*lemmatize_text_records(
        restored_text_records(spark, tables_dir), lexicon(spark, tables_dir), out_dir,
        lists=lambda records, lookup: model_lemma_lists(records, lookup, model)))


def compare_lemmatizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each kept token has which lemma by the lexicon and which by the model."""
    records = classified(restored_text_records(spark, tables_dir)).where("reason IS NULL")
    rows = kept_tokens(tokens_in_context(records, RECORD_KEY, "content"), lexicon(spark, tables_dir)).where("kept")
    return with_model_lemmas(rows, stored_model(spark, tables_dir)).groupBy("token", "lexicon_lemma", "model_lemma").agg(
        F.count(F.lit(1)).alias("occurrences"))


# -- the result in plain SQL (DuckDB dialect, tables registered as views under their own names) --

COMPARE_LEMMATIZERS_SQL = f"""
WITH listed AS (SELECT topic, "partition", "offset", list_transform(tokens, {JAVA_LOWER}) AS tokens,
                       list_transform(tokens, lambda t: regexp_full_match(t, '\\p{{L}}+')) AS letters
                FROM ({TOKENIZE_TEXTS_SQL}) JOIN (SELECT topic, "partition", "offset" FROM ({CLASSIFIED_TEXTS_SQL}) WHERE reason IS NULL)
                     USING (topic, "partition", "offset")),
t AS (SELECT unnest(tokens) AS token, unnest(list_prepend(NULL, tokens[:-2])) AS before,
             unnest(list_append(tokens[2:], NULL)) AS after, unnest(letters) AS letters
      FROM listed WHERE len(tokens) > 0),
s AS (
    SELECT t.token, coalesce(l.lemma, t.token) AS lexicon_lemma, f.noun, f.verb, f.adjective,
           coalesce(w.noun, 0) + coalesce(b.noun, 0) + coalesce(a.noun, 0) AS n,
           coalesce(w.verb, 0) + coalesce(b.verb, 0) + coalesce(a.verb, 0) AS v,
           coalesce(w.adjective, 0) + coalesce(b.adjective, 0) + coalesce(a.adjective, 0) AS j
    FROM t LEFT JOIN lemma_forms l ON l.form = t.token LEFT JOIN tagged_forms f ON f.form = t.token
    LEFT JOIN tag_weights w ON w.feature = 'word=' || t.token
    LEFT JOIN tag_weights b ON b.feature = 'previous=' || t.before
    LEFT JOIN tag_weights a ON a.feature = 'next=' || t.after
    WHERE t.letters AND t.token NOT IN (SELECT word FROM stop_words)
)
SELECT token, lexicon_lemma,
       CASE WHEN noun IS NOT NULL AND (verb IS NULL OR n >= v) AND (adjective IS NULL OR n >= j) THEN noun
            WHEN verb IS NOT NULL AND (adjective IS NULL OR v >= j) THEN verb
            ELSE coalesce(adjective, token) END AS model_lemma,
       count(*)::BIGINT AS occurrences
FROM s GROUP BY ALL
"""
