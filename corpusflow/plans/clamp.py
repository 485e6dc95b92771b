"""Scoring of term-keyed frequency records whose document-count stamps may be stale.

A record of the term-frequency topic carries ``tf`` and the document count its producer believed.
Within each topic partition (a "lane"), ordered by offset::

    df  = records of the lane with the same term at or before this one
    n   = greatest(document_count, df, n of the previous record of the lane)   (0 before the first)
    tf_idf = tf * ln(n / df)

A lane can hold a large share of all records, so both running values are computed in offset chunks
(``operators.running``) rather than one window per lane.  State for a later run is the ``df`` per
(lane, term), the last ``n`` per lane, and a bitmap of the offsets scored, so that a replayed record is
skipped and a late one is scored when it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import scoring as S
from corpusflow.operators.records import distinct_records
from corpusflow.operators.running import DEFAULT_CHUNK_SIZE, running_count, running_max
from corpusflow.session import work_dir
from corpusflow.sources.tables import read_table
from corpusflow.sources.topics import read_keyed_output, write_keyed, write_table

LANE = ["topic", "partition"]


def term_frequency_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, "term_frequency_messages"))


def clamp(
    records: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    carried_df: DataFrame | None = None,
    carried_n: DataFrame | None = None,
) -> DataFrame:
    """Add ``df``, ``n`` and ``repaired`` to distinct term-frequency records.

    ``carried_df`` (topic, partition, term, df) and ``carried_n`` (topic, partition, n) continue an
    earlier run; these records count as arriving after it, whatever their offsets.
    """
    with_df = running_count(records, [*LANE, "term"], "offset", "df", chunk_size, carried_df, "df")
    stamped = with_df.withColumn("_stamp", F.greatest(F.col("document_count"), F.col("df")))
    with_n = running_max(stamped, LANE, "offset", "_stamp", "n", chunk_size, carried_n, "n")
    return with_n.drop("_stamp").withColumn("repaired", F.col("n") > F.col("document_count"))


def clamp_document_counts(spark: SparkSession, tables_dir: str,
                          chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Each record's stale stamp repaired from the term's df and the lane's previous count."""
    c = clamp(term_frequency_records(spark, tables_dir), chunk_size)
    return c.select("topic", "partition", "offset", "term", "document_count", "df", "n", "repaired")


def clamp_repairs_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lane: records, how many stamps were raised, the largest raise, and the last count."""
    c = clamp(term_frequency_records(spark, tables_dir))
    return c.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("repaired"), 1)).alias("repaired"),
        F.max(F.col("n") - F.col("document_count")).alias("max_raise"),
        F.max("n").alias("last_n"),
    )


def scored(clamped: DataFrame) -> DataFrame:
    return clamped.select(
        "topic", "partition", "offset", "document", "term", "tf", "df", "n",
        S.tf_idf(F.col("tf"), F.col("n"), F.col("df")).alias("tf_idf"),
    )


def _place(offset: Column) -> tuple[Column, Column]:
    """The bitmap that holds an offset, and its bit there."""
    return F.bitmap_bucket_number(offset + 1), F.bitmap_bit_position(offset + 1)


def not_yet_scored(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The records whose offset is not set in the lanes' ``bitmaps`` (topic, partition, bucket, bits)."""
    bucket, bit = _place(F.col("offset"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.col("bits").isNotNull() & (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1)
    return records.withColumn("bucket", bucket).join(bitmaps, [*LANE, "bucket"], "left").where(~known).drop("bucket", "bits")


def scored_offsets(scores: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Bitmaps of the offsets in ``scores`` and in ``earlier`` bitmaps."""
    bucket, bit = _place(F.col("offset"))
    new = scores.groupBy(*LANE, bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    if earlier is None:
        return new
    return earlier.unionByName(new).groupBy(*LANE, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def score_term_frequency_records(
    records: DataFrame,
    out_dir: str,
    run: int = 0,
    state_in: str | None = None,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Score distinct records, continuing the state at ``state_in`` if given.

    Writes scores keyed by document as run ``run`` of ``<out_dir>/scores`` and the new state to
    ``<out_dir>/state/run=<run>``; records that an earlier run scored are skipped.  Returns the scores of this run.
    """
    spark = records.sparkSession
    carried_df = carried_n = offsets = None
    if state_in is not None:
        carried_df = spark.read.parquet(f"{state_in}/df")
        lanes = spark.read.parquet(f"{state_in}/lanes")
        carried_n = lanes.select(*LANE, "n")
        offsets = spark.read.parquet(f"{state_in}/offsets")
        records = not_yet_scored(records, offsets)
    clamped = clamp(records, chunk_size, carried_df, carried_n)
    result = scored(clamped)
    write_keyed(result, f"{out_dir}/scores", "document", run)

    written = read_keyed_output(spark, f"{out_dir}/scores").filter(F.col("run") == str(run))
    new_df = written.groupBy(*LANE, "term").agg(F.max("df").alias("df"))
    new_lanes = written.groupBy(*LANE).agg(F.max("n").alias("n"))
    if state_in is not None:
        new_df = (
            carried_df.join(new_df.withColumnRenamed("df", "_new"), [*LANE, "term"], "full_outer")
            .select(*LANE, "term", F.coalesce("_new", "df").alias("df"))
        )
        old = spark.read.parquet(f"{state_in}/lanes")
        new_lanes = (
            old.join(new_lanes.withColumnRenamed("n", "_n"), LANE, "full_outer")
            .select(*LANE, F.coalesce("_n", "n").alias("n"))
        )
    state_out = f"{out_dir}/state/run={run}"
    write_table(new_df, f"{state_out}/df")
    write_table(new_lanes, f"{state_out}/lanes")
    write_table(scored_offsets(written, offsets), f"{state_out}/offsets")
    return written.select("topic", "partition", "offset", "document", "term", "tf", "df", "n", "tf_idf")


def score_term_frequency_messages(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Score term-keyed frequency records, repairing stale counts per lane."""
    out_dir = out_dir or work_dir(spark, "score_term_frequency_messages")
    return score_term_frequency_records(term_frequency_records(spark, tables_dir), out_dir)


# -- the results in plain SQL (DuckDB dialect, tables registered as views under their own names) --

CLAMP_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM term_frequency_messages),
d AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", term ORDER BY "offset") AS df FROM recs),
c AS (SELECT *, max(greatest(document_count, df)) OVER (
          PARTITION BY topic, "partition" ORDER BY "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM d)
SELECT topic, "partition", "offset", document, term, tf, document_count, df::BIGINT AS df, n::BIGINT AS n,
       n > document_count AS repaired, tf * ln(n / df) AS tf_idf
FROM c
"""

CLAMP_DOCUMENT_COUNTS_SQL = f"""
SELECT topic, "partition", "offset", term, document_count, df, n, repaired FROM ({CLAMP_SQL})
"""

CLAMP_REPAIRS_BY_PARTITION_SQL = f"""
SELECT topic, "partition", count(*)::BIGINT AS records, count(*) FILTER (WHERE repaired)::BIGINT AS repaired,
       max(n - document_count)::BIGINT AS max_raise, max(n)::BIGINT AS last_n
FROM ({CLAMP_SQL}) GROUP BY topic, "partition"
"""

TERM_FREQUENCY_SCORES_SQL = f"""
SELECT topic, "partition", "offset", document, term, tf, df, n, tf_idf FROM ({CLAMP_SQL})
"""
