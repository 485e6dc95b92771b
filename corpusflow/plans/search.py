"""Search the shared documents: the best matches for each search text by the TF-IDF weights of shared lemmas.

A document's score for a search is the sum of ``tf * ln(N / df)`` over the distinct lemmas of the search that
it contains, with ``N`` and ``df`` taken over all searched documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.operators import scoring as ops
from corpusflow.operators.lemmatize import lemmatize_keys
from corpusflow.plans.documents import SHARED_DOCUMENT_LEMMAS_SQL, document_lemmas, lexicon
from corpusflow.session import broadcast_if_small, checkpoint_root, shuffle_partitions
from corpusflow.sources.tables import read_table

SCORE_DECIMALS = 6


def best_matches(searches: DataFrame, documents: DataFrame, most: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: up to ``most`` documents with a score above 0 for each search.

    ``searches`` has ``item_id, lemmas``, ``documents`` has ``doc_id, document, lemmas``.  Equal scores rank by
    ``doc_id``.  Only lemmas that some search names leave the documents, and the rows of a document stay
    together, so that the scores are summed and cut to the best before they are shuffled by search.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    lists = documents.select(F.col("doc_id").alias("seq"), "document", ops.counted_lemmas()[ops.COUNTS].alias(ops.COUNTS)).checkpoint()
    wanted = searches.select("item_id", F.explode(F.array_distinct("lemmas")).alias("term")).checkpoint()
    found = ops.term_frequencies(lists).select(F.col("seq").alias("doc_id"), "term", "tf").join(
        broadcast_if_small(wanted.select("term").distinct()), "term", "left_semi").checkpoint()
    idf = F.log(F.lit(float(max(lists.count(), 1))) / F.col("df"))
    weights = found.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select("term", idf.alias("idf"))
    # A lemma of every document has weight 0 and can't change a score.
    weighted = wanted.join(weights.where("idf > 0"), "term").checkpoint()
    scores = (
        found.repartition(shuffle_partitions(spark), "doc_id").join(broadcast_if_small(weighted), "term")
        .groupBy("item_id", "doc_id")
        .agg(F.round(F.sum(F.col("tf") * F.col("idf")), SCORE_DECIMALS).alias("score")).where("score > 0"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark text."""
    texts = read_table(spark, tables_dir, "benchmark").where("text IS NOT NULL")
    searches = lemmatize_keys(texts, "item_id", "text", lexicon(spark, tables_dir))
    return best_matches(searches, document_lemmas(spark, tables_dir))


# -- the result in plain SQL (DuckDB dialect, tables registered as views under their own names) --

_SEARCH_LEMMAS_SQL = SHARED_DOCUMENT_LEMMAS_SQL.replace("doc_id", "item_id").replace("FROM documents", "FROM benchmark")

SEARCH_DOCUMENTS_SQL = f"""
WITH d AS ({SHARED_DOCUMENT_LEMMAS_SQL}),
c AS (SELECT doc_id, term, count(*) AS cnt FROM (SELECT doc_id, unnest(lemmas) AS term FROM d) GROUP BY ALL),
tf AS (SELECT *, cnt / max(cnt) OVER (PARTITION BY doc_id) AS tf, count(*) OVER (PARTITION BY term) AS df FROM c),
q AS (SELECT DISTINCT item_id, unnest(lemmas) AS term FROM ({_SEARCH_LEMMAS_SQL})),
s AS (
    SELECT item_id, doc_id, round(sum(tf * ln((SELECT count(*) FROM d) / df)), {SCORE_DECIMALS}) AS score
    FROM q JOIN tf USING (term) GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
