"""Jobs over the lemma topic capture (``lemma_messages``): arrival-order counting and TF-IDF scoring.

Every job starts from the same deliveries: one row per distinct (topic, partition, offset) record
with a document, a list and no null element, numbered ``seq`` from 1 by
(timestamp, topic, partition, offset).  Empty lists and re-sent documents count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schemas
from corpusflow.functions.scoring import COMPARABLE_SQL
from corpusflow.functions import scoring as S
from corpusflow.operators import scoring as ops
from corpusflow.operators.records import (
    ARRIVAL_ORDER,
    countable_lemma_records,
    distinct_records,
    quarantined_lemma_records,
)
from corpusflow.operators.running import DEFAULT_CHUNK_SIZE, running_sum
from corpusflow.session import work_dir
from corpusflow.sources.tables import read_table
from corpusflow.sources.topics import read_keyed_output, write_keyed, write_table

DOCUMENT_COUNT_KEY = 0  # the count changelog is published under this one constant key


def lemma_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct lemma record, nulls kept."""
    return distinct_records(read_table(spark, tables_dir, "lemma_messages"))


def numbered_deliveries(records: DataFrame, start: int = 0) -> DataFrame:
    """Countable lemma records numbered ``seq`` in arrival order (checkpointed)."""
    return ops.number_deliveries(countable_lemma_records(records), ARRIVAL_ORDER, start)


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_deliveries(lemma_records(spark, tables_dir))


# -- single-stage views ------------------------------------------------------------------------


def running_document_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each counted delivery with its arrival number and the document count after it.

    The count changelog is published under one constant key (``DOCUMENT_COUNT_KEY``).
    """
    out_dir = out_dir or work_dir(spark, "running_document_count")
    d = deliveries(spark, tables_dir)
    changelog = d.select("topic", "partition", "offset", "document", "seq", F.col("seq").alias("document_count"))
    write_keyed(changelog, f"{out_dir}/document-counts", F.lit(DOCUMENT_COUNT_KEY))
    return read_keyed_output(spark, f"{out_dir}/document-counts").select(
        "topic", "partition", "offset", "document", "seq", "document_count")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct lemma within each counted delivery."""
    return ops.term_counts(deliveries(spark, tables_dir)).select("seq", "document", "term", "cnt")


def normalized_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequency divided by the delivery's highest term count."""
    return ops.term_frequencies(deliveries(spark, tables_dir)).select("seq", "document", "term", "tf")


def stamped_term_frequencies(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             partitions: int = 6) -> DataFrame:
    """The term-keyed frequency output, each record stamped with the document count.

    Records are written keyed by term into ``partitions`` folders by the term's hash, as a keyed topic would
    hold them, so every record of one term lands in the same folder.  Each task writes its own files there: a term
    of most deliveries is never gathered in one task.
    """
    out_dir = out_dir or work_dir(spark, "stamped_term_frequencies")
    tf = ops.term_frequencies(deliveries(spark, tables_dir))
    stamped = tf.select("term", "seq", "document", "tf", F.col("seq").alias("document_count"))
    lane = F.pmod(F.hash("term"), F.lit(partitions))
    write_keyed(stamped.withColumn("lane", lane), f"{out_dir}/term-frequencies", "term", partition_by="lane")
    return read_keyed_output(spark, f"{out_dir}/term-frequencies").select(
        "term", "seq", "document", "tf", "document_count")


def running_document_frequency(
    spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """For each term of each delivery, the deliveries so far that contain it."""
    tf = ops.term_frequencies(deliveries(spark, tables_dir))
    return ops.document_frequencies(tf, chunk_size).select("seq", "term", "df")


def scores(spark: SparkSession, tables_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Score rows of every delivery, without writing outputs."""
    return ops.score_deliveries(deliveries(spark, tables_dir), chunk_size).select(*schemas.SCORE_COLUMNS)


# -- the scorer with all of its outputs ---------------------------------------------------------


def write_scoring_outputs(
    numbered: DataFrame,
    scored: DataFrame,
    quarantined: DataFrame | None,
    out_dir: str,
    run: str | int = 0,
    carried_top: DataFrame | None = None,
) -> dict[str, str]:
    """Write the scorer's outputs as run ``run`` of each output folder.

    ``carried_top`` (document, term, tf_idf) holds the best terms of deliveries scored before.

    * ``scores``                 TfIdfScore records keyed by document
    * ``term-frequencies``       TermFrequency records keyed by term
    * ``document-counts``        the count after each delivery, under one constant key
    * ``most-important-term``    top-term changelog keyed by document
    * ``dead-letters``           lemma records that could not be counted
    """
    out = {}
    out["scores"] = write_keyed(
        scored.select("document", "seq", "term", "tf_idf", "tf", "df", "document_count"),
        f"{out_dir}/scores", "document", run)
    # The other outputs derive from the written scores, so scoring runs once.
    scored = read_keyed_output(scored.sparkSession, f"{out_dir}/scores").filter(F.col("run") == str(run))
    out["term-frequencies"] = write_keyed(
        scored.select("term", "seq", "document", "tf", "document_count"),
        f"{out_dir}/term-frequencies", "term", run)
    out["document-counts"] = write_keyed(
        numbered.select("topic", "partition", "offset", "seq", F.col("seq").alias("document_count")),
        f"{out_dir}/document-counts", F.lit(DOCUMENT_COUNT_KEY), run)
    out["most-important-term"] = write_keyed(
        ops.top_term_changelog(scored, carried_top=carried_top).select("document", "seq", "term", "tf_idf"),
        f"{out_dir}/most-important-term", "document", run)
    if quarantined is not None:
        out["dead-letters"] = write_keyed(
            quarantined.select("document", "topic", "partition", "offset", "timestamp", "lemmas", "reason"),
            f"{out_dir}/dead-letters", "document", run)
    return out


def score_lemma_records(
    records: DataFrame, out_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE, quarantined: DataFrame | None = None
) -> DataFrame:
    """Score distinct lemma records, write every scorer output, and return the score rows.

    ``quarantined`` has the distinct records to set aside, if there is a cheaper way than looking through ``records``.
    """
    spark = records.sparkSession
    numbered = numbered_deliveries(records)
    scored = ops.score_deliveries(numbered, chunk_size)
    write_scoring_outputs(numbered, scored, quarantined_lemma_records(records) if quarantined is None else quarantined,
                          out_dir)
    written = read_keyed_output(spark, f"{out_dir}/scores")
    return written.select(*schemas.SCORE_COLUMNS)


def score_lemma_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every term of every lemma delivery against the deliveries up to and including it."""
    out_dir = out_dir or work_dir(spark, "score_lemma_messages")
    # Copies of a record are equal, so the few bad ones are picked before copies are dropped.
    bad = distinct_records(quarantined_lemma_records(read_table(spark, tables_dir, "lemma_messages")))
    return score_lemma_records(lemma_records(spark, tables_dir), out_dir, quarantined=bad)


# -- reductions of the score rows ---------------------------------------------------------------


def most_important_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per document key, the term with the highest score over all its deliveries, as a table."""
    out_dir = out_dir or work_dir(spark, "most_important_terms")
    top = ops.most_important_terms(scores(spark, tables_dir))
    write_table(top, f"{out_dir}/most-important-terms")
    return spark.read.parquet(f"{out_dir}/most-important-terms")


def top_term_changelog(spark: SparkSession, tables_dir: str,
                       chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """After each delivery with scores, the document's best term so far."""
    d = deliveries(spark, tables_dir)
    scored = ops.score_deliveries(d, chunk_size)
    return ops.top_term_changelog(scored, chunk_size).select(
        "seq", "document", "term", "tf_idf")


def latest_score_by_document_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score changelog read as a table: each (document, term)'s score from its latest delivery."""
    s = scores(spark, tables_dir)
    latest = s.groupBy("document", "term").agg(F.max(F.struct("seq", "tf_idf")).alias("_l"))
    return latest.select("document", "term", F.col("_l.seq").alias("seq"), F.col("_l.tf_idf").alias("tf_idf"))


def final_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary: each term's document frequency after all deliveries, first and last seq."""
    counts = ops.term_counts(deliveries(spark, tables_dir))
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("cnt").alias("occurrences"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def vocabulary_growth(spark: SparkSession, tables_dir: str,
                      chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Distinct terms seen after each delivery: how fast the df state a scorer keeps grows.

    One row per delivery: seq, new_terms (terms first seen in it) and vocabulary (distinct terms in
    deliveries up to it).  The running total is chunked like every other running value.
    """
    d = deliveries(spark, tables_dir)
    firsts = ops.term_counts(d).groupBy("term").agg(F.min("seq").alias("seq"))
    new = firsts.groupBy("seq").agg(F.count(F.lit(1)).alias("new_terms"))
    per_delivery = d.select("seq").join(new, "seq", "left").withColumn(
        "new_terms", F.coalesce(F.col("new_terms"), F.lit(0)).cast("long"))
    return running_sum(per_delivery, [], "seq", "new_terms", "vocabulary", chunk_size).select(
        "seq", "new_terms", F.col("vocabulary").cast("long").alias("vocabulary"))


def redelivered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document keys delivered more than once; each delivery is counted and scored again."""
    d = deliveries(spark, tables_dir)
    # A list's fingerprint: two hashes of the whole list, so distinct lists are counted without
    # shuffling the lists themselves.
    fingerprint = F.struct(F.xxhash64("lemmas"), F.sha2(F.to_json("lemmas"), 256))
    agg = d.groupBy("document").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.size("lemmas") == 0, 1)).alias("empty_deliveries"),
        F.count_distinct(fingerprint).alias("distinct_lists"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return agg.filter(F.col("deliveries") >= 2)


def static_corpus_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery rescored against the whole final corpus (df and N at the end)."""
    d = deliveries(spark, tables_dir)
    n = d.count()  # one number; the numbered deliveries are already checkpointed
    tf = ops.term_frequencies(d)
    # Kept apart from its aggregate, so that the join shuffles both sides and can split a frequent term.
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    return tf.join(df, "term").select(
        "seq", "document", "term", "tf", "df",
        S.tf_idf(F.col("tf"), F.lit(n), F.col("df")).alias("tf_idf"),
    )


def quarantine_invalid_lemma_records(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Lemma records the scorer must not count, with the first reason that applies."""
    out_dir = out_dir or work_dir(spark, "quarantine_invalid_lemma_records")
    bad = quarantined_lemma_records(lemma_records(spark, tables_dir))
    write_keyed(bad.select("document", "topic", "partition", "offset", "timestamp", "lemmas", "reason"),
                f"{out_dir}/dead-letters", "document")
    return read_keyed_output(spark, f"{out_dir}/dead-letters").select(
        "topic", "partition", "offset", "timestamp", "reason")


def drop_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (topic, partition, offset) of the lemma topic, columns unchanged."""
    return lemma_records(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", "document", "lemmas")


# -- approximate summaries ----------------------------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact record count and a HyperLogLog estimate of the distinct terms (relative sd ``rsd``).

    One aggregate over the exploded lists: a record yields one row with position 0 (or a null
    position when its list is empty), so counting those rows counts records exactly.
    """
    recs = countable_lemma_records(lemma_records(spark, tables_dir))
    exploded = recs.select(F.posexplode_outer("lemmas").alias("pos", "term"))
    return exploded.agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).cast("long").alias("records"),
        F.approx_count_distinct("term", rsd).cast("long").alias("distinct_terms"),
    )


def approx_frequent_terms(
    spark: SparkSession, tables_dir: str, support: float = 0.01, slack: float = 0.005
) -> DataFrame:
    """Terms in at least ``support`` of the deliveries, with their document frequency.

    A term's df is its number of (delivery, distinct term) pairs.  Terms are listed from
    ``support - slack / 2`` of the deliveries upward, between the thresholds that must and must not
    be listed, and each listed df is exact.

    Terms are counted before the shuffle, so one present in most deliveries costs a row per task.
    """
    recs = countable_lemma_records(lemma_records(spark, tables_dir))
    pairs = recs.select(F.explode(F.array_distinct("lemmas")).alias("term"))
    n = recs.count()
    threshold = n * (support - slack / 2)
    counted = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df_estimate"))
    return counted.filter(F.col("df_estimate") >= F.lit(threshold))


# -- the results in plain SQL --------------------------------------------------------------------
# Plain SQL (DuckDB dialect) over the tables registered as views under their own names.  They state
# what the jobs above return, one global window at a time, and serve as test oracles on small data.

COUNTED_DELIVERIES_SQL = """
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM lemma_messages
)
SELECT *, row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") AS seq
FROM recs
WHERE document IS NOT NULL AND lemmas IS NOT NULL
  AND len(list_filter(lemmas, lambda x: x IS NULL)) = 0
"""

TERM_COUNTS_SQL = f"""
WITH d AS ({COUNTED_DELIVERIES_SQL}),
t AS (SELECT seq, document, unnest(lemmas) AS term FROM d)
SELECT seq, document, term, count(*)::BIGINT AS cnt FROM t GROUP BY seq, document, term
"""

ARRIVAL_SCORES_SQL = f"""
WITH c AS ({TERM_COUNTS_SQL}),
tf AS (SELECT *, cnt / max(cnt) OVER (PARTITION BY seq) AS tf FROM c),
dfs AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq) AS df FROM tf)
SELECT seq, document, term, tf, df::BIGINT AS df, seq::BIGINT AS document_count,
       tf * ln(seq / df) AS tf_idf
FROM dfs
"""

RUNNING_DOCUMENT_COUNT_SQL = f"""
SELECT topic, "partition", "offset", document, seq::BIGINT AS seq, seq::BIGINT AS document_count
FROM ({COUNTED_DELIVERIES_SQL})
"""

NORMALIZED_TF_SQL = f"""
SELECT seq, document, term, tf FROM ({ARRIVAL_SCORES_SQL})
"""

STAMPED_TF_SQL = f"""
SELECT term, seq, document, tf, document_count FROM ({ARRIVAL_SCORES_SQL})
"""

RUNNING_DF_SQL = f"""
SELECT seq, term, df FROM ({ARRIVAL_SCORES_SQL})
"""

TOP_TERMS_SQL = f"""
SELECT document, arg_max(term, ({COMPARABLE_SQL}, term)) AS term,
       arg_max(tf_idf, ({COMPARABLE_SQL}, term)) AS tf_idf
FROM ({ARRIVAL_SCORES_SQL}) GROUP BY document
"""

TOP_TERM_CHANGELOG_SQL = f"""
WITH best AS (
    SELECT seq, document, max(({COMPARABLE_SQL}, term, tf_idf)) AS b
    FROM ({ARRIVAL_SCORES_SQL}) GROUP BY seq, document
), run AS (
    SELECT seq, document, max(b) OVER (PARTITION BY document ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
    FROM best
)
SELECT seq, document, r[2] AS term, r[3] AS tf_idf FROM run
"""

LATEST_SCORE_SQL = f"""
SELECT document, term, max(seq) AS seq, arg_max(tf_idf, seq) AS tf_idf
FROM ({ARRIVAL_SCORES_SQL}) GROUP BY document, term
"""

FINAL_DF_SQL = f"""
SELECT term, count(*)::BIGINT AS df, sum(cnt)::BIGINT AS occurrences,
       min(seq)::BIGINT AS first_seq, max(seq)::BIGINT AS last_seq
FROM ({TERM_COUNTS_SQL}) GROUP BY term
"""

REDELIVERED_SQL = f"""
SELECT document, count(*)::BIGINT AS deliveries,
       count(*) FILTER (WHERE len(lemmas) = 0)::BIGINT AS empty_deliveries,
       count(DISTINCT lemmas)::BIGINT AS distinct_lists,
       min(seq)::BIGINT AS first_seq, max(seq)::BIGINT AS last_seq
FROM ({COUNTED_DELIVERIES_SQL}) GROUP BY document HAVING count(*) >= 2
"""

STATIC_TF_IDF_SQL = f"""
WITH s AS ({ARRIVAL_SCORES_SQL}),
n AS (SELECT count(*) AS n FROM ({COUNTED_DELIVERIES_SQL})),
f AS (SELECT term, count(*) AS df FROM s GROUP BY term)
SELECT s.seq, s.document, s.term, s.tf, f.df::BIGINT AS df, s.tf * ln(n.n / f.df) AS tf_idf
FROM s JOIN f USING (term), n
"""

QUARANTINE_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM lemma_messages)
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN document IS NULL THEN 'null_document'
            WHEN lemmas IS NULL THEN 'null_lemmas'
            ELSE 'null_element' END AS reason
FROM recs
WHERE document IS NULL OR lemmas IS NULL OR len(list_filter(lemmas, lambda x: x IS NULL)) > 0
"""

DISTINCT_LEMMA_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       topic, "partition", "offset", "timestamp", document, lemmas
FROM lemma_messages
"""

VOCABULARY_GROWTH_SQL = f"""
WITH f AS (SELECT term, min(seq) AS first_seq FROM ({TERM_COUNTS_SQL}) GROUP BY term),
n AS (SELECT first_seq AS seq, count(*) AS new_terms FROM f GROUP BY first_seq),
d AS (SELECT seq FROM ({COUNTED_DELIVERIES_SQL}))
SELECT d.seq::BIGINT AS seq, coalesce(n.new_terms, 0)::BIGINT AS new_terms,
       (sum(coalesce(n.new_terms, 0)) OVER (ORDER BY d.seq))::BIGINT AS vocabulary
FROM d LEFT JOIN n USING (seq)
"""
