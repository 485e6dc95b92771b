"""What changed each time a document was delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import scoring as ops
from corpusflow.operators.running import DEFAULT_CHUNK_SIZE, running_count
from corpusflow.plans.scoring import COUNTED_DELIVERIES_SQL, TERM_COUNTS_SQL, deliveries
from corpusflow.session import broadcast_if_small, checkpoint_root, shuffle_partitions


def term_changes(numbered: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Terms whose count differs between a delivery and the one before it of the same document.

    ``numbered`` holds countable deliveries with their arrival number ``seq``.  A document's first delivery
    gives no rows.  Every list of counts goes whole to its own delivery and to the next one of the document, where
    the two are compared; a document that is sent over and over so spreads over all tasks.
    """
    if ops.COUNTS not in numbered.columns:
        numbered = numbered.withColumns(ops.counted_lemmas())
    records = numbered.select("topic", "partition", "offset", "document", "seq")
    revisions = running_count(records, ["document"], "seq", "revision", chunk_size)
    following = revisions.select("document", (F.col("revision") - 1).alias("revision"), F.col("seq").alias("next"))
    places = revisions.join(following, ["document", "revision"], "left").select(
        "seq", F.when(F.col("revision") > 1, F.col("seq")).alias("own"), "next").where("own is not null or next is not null")
    checkpoint_root(numbered.sparkSession)
    lists = numbered.select("seq", ops.COUNTS).join(broadcast_if_small(places.checkpoint()), "seq")
    sides = F.inline(F.array(F.struct(F.col("own").alias("seq"), F.lit(1).alias("new")),
                             F.struct(F.col("next").alias("seq"), F.lit(0).alias("new"))))
    none = F.lit(0).cast("long")
    # Both lists of a delivery lie in one task before they become rows.
    partitions = shuffle_partitions(numbered.sparkSession)
    changed = (
        lists.select(sides, ops.COUNTS).where("seq is not null").repartition(partitions, "seq")
        .select("seq", "new", F.inline(ops.COUNTS)).groupBy("seq", "term")
        .agg(F.sum(F.when(F.col("new") == 0, F.col("cnt")).otherwise(none)).alias("old_count"),
             F.sum(F.when(F.col("new") == 1, F.col("cnt")).otherwise(none)).alias("new_count"))
        .where("old_count <> new_count"))
    return changed.join(records, "seq").select(
        "topic", "partition", "offset", "document", "term", "old_count", "new_count")


def document_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that came, went or changed in number with each repeated delivery of a document."""
    return term_changes(deliveries(spark, tables_dir))


DOCUMENT_REVISION_CHANGES_SQL = f"""
WITH sent AS (
    SELECT *, lag(seq) OVER (PARTITION BY document ORDER BY seq) AS before FROM ({COUNTED_DELIVERIES_SQL})
), counts AS ({TERM_COUNTS_SQL}),
now AS (SELECT s.seq, c.term, c.cnt FROM sent s JOIN counts c ON c.seq = s.seq WHERE s.before IS NOT NULL),
old AS (SELECT s.seq, c.term, c.cnt FROM sent s JOIN counts c ON c.seq = s.before)
SELECT s.topic, s."partition", s."offset", s.document, d.term, d.old_count, d.new_count
FROM (SELECT coalesce(now.seq, old.seq) AS seq, coalesce(now.term, old.term) AS term,
             coalesce(old.cnt, 0)::BIGINT AS old_count, coalesce(now.cnt, 0)::BIGINT AS new_count
      FROM now FULL JOIN old ON now.seq = old.seq AND now.term = old.term) d
JOIN sent s ON s.seq = d.seq
WHERE d.old_count <> d.new_count
"""
