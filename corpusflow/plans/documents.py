"""Jobs over the shared ``documents`` table: each row is one delivery, arriving in ``doc_id`` order.

Lemmatizing comes first and in any order; only the finished lemma lists are range-partitioned on ``doc_id``
and numbered.  The numbers so never depend on how Spark joined the lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schemas
from corpusflow.functions.scoring import COMPARABLE_SQL
from corpusflow.operators import scoring as ops
from corpusflow.operators.lemmatize import lemma_lookup, lemmatize_keys
from corpusflow.operators.running import DEFAULT_CHUNK_SIZE
from corpusflow.sources.tables import read_table

ORDER = ["doc_id"]


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lemma_lookup(read_table(spark, tables_dir, "stop_words"), read_table(spark, tables_dir, "lemma_forms"))


def document_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, document, lemmas`` for every document with text."""
    docs = read_table(spark, tables_dir, "documents").filter(F.col("text").isNotNull())
    lemmas = lemmatize_keys(docs.select("doc_id", "text"), "doc_id", "text", lexicon(spark, tables_dir))
    return lemmas.withColumn("document", F.col("doc_id").cast("string"))


def lemmatize_shared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ordered lemma list (empty lists kept)."""
    return document_lemmas(spark, tables_dir).select("document", "lemmas")


def document_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma lists numbered ``seq`` by ``doc_id`` (checkpointed)."""
    return ops.number_deliveries(document_lemmas(spark, tables_dir), ORDER)


def score_shared_documents(
    spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Arrival-order TF-IDF score rows of the documents taken in id order."""
    return ops.score_deliveries(document_deliveries(spark, tables_dir), chunk_size).select(
        *schemas.SCORE_COLUMNS)


def top_terms_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's most important term when documents arrive in id order."""
    return ops.most_important_terms(score_shared_documents(spark, tables_dir))


# -- the results in plain SQL (DuckDB dialect, tables registered as views under their own names) --

SHARED_DOCUMENT_LEMMAS_SQL = r"""
WITH toks AS (
    SELECT doc_id,
           list_transform(
               list_filter(
                   list_filter(
                       list_transform(
                           regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+(?:[''’]\p{L}+)?'),
                           lambda t: regexp_replace(t, '(?i)(?:n[''’]t|[''’](?:s|m|d|ll|re|ve))$', '')),
                       lambda t: length(t) > 0),
                   lambda t: regexp_full_match(t, '\p{L}+')),
               lambda t: CASE WHEN suffix(t, 'Σ') AND length(t) > 1 THEN lower(replace(left(t, length(t) - 1), 'İ', 'i̇')) || 'ς' ELSE lower(replace(t, 'İ', 'i̇')) END) AS tokens
    FROM documents WHERE text IS NOT NULL
), flat AS (
    SELECT doc_id, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM toks
), mapped AS (
    SELECT f.doc_id, f.pos, coalesce(l.lemma, f.tok) AS lemma
    FROM flat f
    LEFT JOIN stop_words s ON s.word = f.tok
    LEFT JOIN lemma_forms l ON l.form = f.tok
    WHERE s.word IS NULL
)
SELECT t.doc_id, CAST(t.doc_id AS VARCHAR) AS document,
       coalesce(list(m.lemma ORDER BY m.pos) FILTER (WHERE m.lemma IS NOT NULL), []) AS lemmas
FROM toks t LEFT JOIN mapped m USING (doc_id)
GROUP BY t.doc_id
"""

LEMMATIZE_SHARED_DOCUMENTS_SQL = f"SELECT document, lemmas FROM ({SHARED_DOCUMENT_LEMMAS_SQL})"

SHARED_DOCUMENT_SCORES_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (ORDER BY doc_id) AS seq FROM ({SHARED_DOCUMENT_LEMMAS_SQL})),
t AS (SELECT seq, document, unnest(lemmas) AS term FROM d),
c AS (SELECT seq, document, term, count(*) AS cnt FROM t GROUP BY ALL),
tf AS (SELECT *, cnt / max(cnt) OVER (PARTITION BY seq) AS tf FROM c),
dfs AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq) AS df FROM tf)
SELECT seq::BIGINT AS seq, document, term, tf, df::BIGINT AS df, seq::BIGINT AS document_count,
       tf * ln(seq / df) AS tf_idf
FROM dfs
"""

SHARED_DOCUMENT_TOP_TERMS_SQL = f"""
SELECT document, arg_max(term, ({COMPARABLE_SQL}, term)) AS term,
       arg_max(tf_idf, ({COMPARABLE_SQL}, term)) AS tf_idf
FROM ({SHARED_DOCUMENT_SCORES_SQL}) GROUP BY document
"""
