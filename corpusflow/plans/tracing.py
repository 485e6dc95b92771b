"""Follow document pointers through the loader and the lemmatizer by the times at which messages appeared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import utf8_text
from corpusflow.operators.records import RECORD_KEY
from corpusflow.operators.running import running_max
from corpusflow.sources.tables import read_table
from corpusflow.sources.topics import POINTER_TOPICS, read_pointer_topics

HOUR = 3_600_000_000  # microseconds


def with_next_time(rows: DataFrame, since: str, events: DataFrame, out: str, span: int = HOUR) -> DataFrame:
    """Add ``out`` = the earliest event of the row's ``document`` at or after ``since``, or null.

    ``events`` has ``document, timestamp``.  Read backwards in time, the next event is a running value, so rows
    and events are merged and not joined.  A window task holds one document for ``span`` microseconds.
    """
    micros = F.unix_micros("timestamp")
    known = rows.where(F.col(since).isNotNull() & F.col("document").isNotNull())
    others = rows.where(F.col(since).isNull() | F.col("document").isNull())
    # Odd places are events: at equal times they come before the rows that look for them.
    looking = known.select(
        "document", (-2 * F.unix_micros(since)).alias("_place"), F.lit(None).cast("long").alias("_event"),
        F.struct(*rows.columns).alias("_row"))
    happened = events.where("document IS NOT NULL").select("document", micros.alias("_at")).distinct().select(
        "document", (-2 * F.col("_at") - 1).alias("_place"), (-F.col("_at")).alias("_event"),
        F.lit(None).cast(looking.schema["_row"].dataType).alias("_row"))
    merged = running_max(looking.union(happened), ["document"], "_place", "_event", "_next", 2 * span)
    return merged.where("_row IS NOT NULL").select("_row.*", F.timestamp_micros(-F.col("_next")).alias(out)).union(
        others.withColumn(out, F.lit(None).cast("timestamp")))


def trace_pointers_to_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each pointed document was loaded and lemmatized next; null where that never happened.

    Messages count whatever their values hold, and one may serve several pointers.
    """
    pointers = read_pointer_topics(spark, tables_dir, POINTER_TOPICS).where("document IS NOT NULL").select(
        *RECORD_KEY, "document", F.col("timestamp").alias("pointed_at"))
    texts = read_table(spark, tables_dir, "text_messages").select(utf8_text(F.col("key")).alias("document"), "timestamp")
    lemmas = read_table(spark, tables_dir, "lemma_messages").select("document", "timestamp")
    loaded = with_next_time(pointers, "pointed_at", texts, "loaded_at")
    return with_next_time(loaded, "loaded_at", lemmas, "lemmatized_at")


# -- the result in plain SQL (DuckDB dialect, tables registered as views under their own names) --

TRACE_POINTERS_SQL = """
WITH p AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(key) AS document,
           "timestamp" AS pointed_at
    FROM pointer_messages WHERE topic IN ('corpus-pointers', 'corpus-pointers-backfill') AND key IS NOT NULL
), t AS (
    SELECT p.*, min(m."timestamp") AS loaded_at
    FROM p LEFT JOIN text_messages m ON decode(m.key) = p.document AND m."timestamp" >= p.pointed_at GROUP BY ALL
)
SELECT t.*, min(m."timestamp") AS lemmatized_at
FROM t LEFT JOIN lemma_messages m ON m.document = t.document AND m."timestamp" >= t.loaded_at GROUP BY ALL
"""
