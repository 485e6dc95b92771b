"""Rising and falling terms: each term's share of the lemma deliveries, week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.records import countable_lemma_records
from corpusflow.plans.scoring import COUNTED_DELIVERIES_SQL, lemma_records
from corpusflow.session import checkpoint_root


def week_of(timestamp: Column) -> Column:
    """The Monday of a timestamp's week in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "week").cast("date")


def term_shares_by_week(records: DataFrame) -> DataFrame:
    """``week_start, term, deliveries, share, previous_share`` of countable lemma records.

    A term has a row in each week that has records and in which it occurs, or occurred the week before.
    ``previous_share`` is null if the week before has no records.
    """
    checkpoint_root(records.sparkSession)
    # A null stands for the record itself, so that one pass counts records and terms.
    marks = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("lemmas")))
    counts = (
        records.select(week_of(F.col("timestamp")).alias("week_start"), marks.alias("term"))
        .groupBy("week_start", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    weeks = counts.where("term IS NULL").select("week_start", F.col("n").alias("records"))
    terms = counts.where("term IS NOT NULL")
    next_week = F.date_add("week_start", 7)
    none = F.lit(0).cast("long")
    pairs = terms.select("week_start", "term", F.col("n").alias("now"), none.alias("before")).union(
        terms.select(next_week, "term", none, "n"))
    return (
        pairs.groupBy("week_start", "term").agg(F.sum("now").alias("deliveries"), F.sum("before").alias("before"))
        .join(weeks, "week_start")
        .join(weeks.select(next_week.alias("week_start"), F.col("records").alias("records_before")), "week_start", "left")
        .select("week_start", "term", "deliveries", (F.col("deliveries") / F.col("records")).alias("share"),
                (F.col("before") / F.col("records_before")).alias("previous_share")))


def weekly_term_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's share of a week's deliveries, next to its share in the week before."""
    return term_shares_by_week(countable_lemma_records(lemma_records(spark, tables_dir)))


# -- the result in plain SQL (DuckDB dialect, tables registered as views under their own names) --

WEEKLY_TERM_TRENDS_SQL = f"""
WITH r AS (
    SELECT date_trunc('week', "timestamp" AT TIME ZONE 'UTC')::DATE AS week_start, list_distinct(lemmas) AS terms
    FROM ({COUNTED_DELIVERIES_SQL})
),
n AS (SELECT week_start, count(*) AS records FROM r GROUP BY week_start),
c AS (SELECT week_start, term, count(*) AS k FROM (SELECT week_start, unnest(terms) AS term FROM r) GROUP BY ALL),
p AS (SELECT week_start, term FROM c UNION SELECT (week_start + 7)::DATE, term FROM c)
SELECT p.week_start, p.term, coalesce(c.k, 0)::BIGINT AS deliveries, coalesce(c.k, 0) / n.records AS share,
       CASE WHEN m.records IS NOT NULL THEN coalesce(b.k, 0) / m.records END AS previous_share
FROM p JOIN n ON n.week_start = p.week_start
LEFT JOIN c ON c.week_start = p.week_start AND c.term = p.term
LEFT JOIN c b ON b.week_start = p.week_start - 7 AND b.term = p.term
LEFT JOIN n m ON m.week_start = p.week_start - 7
"""
