"""Record hygiene for topic captures: one row per record, and the lemma records the scorer may count."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.session import broadcast_if_small

# A topic record is named by (topic, partition, offset); rows sharing it are copies of one record.
RECORD_KEY = ["topic", "partition", "offset"]

# Arrival order of records across topics and partitions.
ARRIVAL_ORDER = ["timestamp", "topic", "partition", "offset"]

REASON_NULL_DOCUMENT = "null_document"
REASON_NULL_LEMMAS = "null_lemmas"
REASON_NULL_ELEMENT = "null_element"


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one copy of each record.

    Only keys are shuffled to find the repeated records.  All others stay where they are, however large they are.
    ``dropDuplicates`` plans as an aggregate with a map-side partial step, so even a record repeated
    across a third of the input is reduced to one row per task before the shuffle.
    """
    key = key or RECORD_KEY
    repeated = df.groupBy(*key).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in key])
    repeated = broadcast_if_small(repeated)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    copies = df.join(repeated, same, "left_semi").dropDuplicates(key)
    return df.join(repeated, same, "left_anti").unionByName(copies)


def lemma_record_problem(document: Column, lemmas: Column) -> Column:
    """Why a lemma record cannot be counted (first reason that applies), or null when it can."""
    return (
        F.when(document.isNull(), F.lit(REASON_NULL_DOCUMENT))
        .when(lemmas.isNull(), F.lit(REASON_NULL_LEMMAS))
        .when(F.exists(lemmas, lambda x: x.isNull()), F.lit(REASON_NULL_ELEMENT))
    )


def countable_lemma_records(records: DataFrame) -> DataFrame:
    """Lemma records with a document, a list and no null element; empty lists stay."""
    return records.filter(lemma_record_problem(F.col("document"), F.col("lemmas")).isNull())


def quarantined_lemma_records(records: DataFrame) -> DataFrame:
    """Lemma records the scorer must set aside, with the reason."""
    reason = lemma_record_problem(F.col("document"), F.col("lemmas"))
    return records.withColumn("reason", reason).filter(F.col("reason").isNotNull())
