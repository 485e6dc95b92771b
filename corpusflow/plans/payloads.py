"""Large message values moved to the object store and back, and lemma records as messages.

Offloading replaces a value of at least ``limit`` bytes by the URI of an object holding exactly those
bytes.  Names are fixed by the record and its bytes (partition, offset, SHA-256) under
``<base>/<topic>/``, so a retried task writes the same object under the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schemas
from corpusflow.functions.codec import decode_lemma_record, encode_lemma_record
from corpusflow.functions.text import utf8_text
from corpusflow.operators import scoring as ops
from corpusflow.operators.records import RECORD_KEY, countable_lemma_records
from corpusflow.plans.scoring import lemma_records, numbered_deliveries, write_scoring_outputs
from corpusflow.plans.texts import restored_text_records
from corpusflow.session import work_dir
from corpusflow.sources.objects import SCHEME, fetch_objects, write_objects
from corpusflow.sources.topics import read_keyed_output, write_keyed

OFFLOAD_BASE = "s3://corpus-offload"
TEXT_TOPIC = "corpus-texts"
LEMMA_TOPIC = "corpus-lemmas"
COPY_TOPIC = "corpus-lemmas-copy"


def offload_name(base: str, topic: str, value: Column) -> Column:
    """``<base>/<topic>/<partition>-<offset>-<sha256 of the bytes>``: one object per record, stable
    across retries, and distinct for distinct bytes."""
    return F.format_string(
        f"{base.rstrip('/')}/{topic}/%03d-%07d-%s", F.col("partition"), F.col("offset"), F.sha2(value, 256))


def offload(records: DataFrame, limit: int, base: str, topic: str, store_root: str) -> DataFrame:
    """Move values of at least ``limit`` bytes to objects under ``<base>/<topic>/``.

    Returns the records with ``size`` (bytes of the value), ``value`` (kept only when smaller than
    the limit) and ``value_uri`` (set when moved).  The objects are written before this returns.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    size = F.octet_length(F.col("value")).cast("long")
    moved = F.col("value").isNotNull() & (size >= F.lit(limit))
    sized = records.withColumn("size", size).withColumn(
        "value_uri", F.when(moved, offload_name(base, topic, F.col("value"))))
    # Names are fixed per record, and writing a name again writes the same bytes, so the bodies are
    # written where they are, without a shuffle.
    objects = sized.filter(F.col("value_uri").isNotNull()).select(
        F.col("value_uri").alias("uri"), F.col("value").alias("body"))
    write_objects(objects, store_root).write.mode("overwrite").parquet(
        f"{store_root.rstrip('/')}/_written/{topic}")
    return sized.withColumn("value", F.when(F.col("value_uri").isNull(), F.col("value")))


def offloaded_objects(spark: SparkSession, store_root: str, base: str, topic: str) -> DataFrame:
    """``(uri, body)`` of every object offloaded under ``<base>/<topic>/`` in ``store_root``."""
    folder = f"{store_root.rstrip('/')}/{base[len(SCHEME):]}/{topic}"
    files = spark.read.format("binaryFile").load(folder)
    name = F.substring_index(F.col("path"), "/", -1)
    return files.select(F.concat(F.lit(f"{base}/{topic}/"), name).alias("uri"), F.col("content").alias("body"))


def offload_large_payloads(spark: SparkSession, tables_dir: str, limit: int = 4096,
                           out_dir: str | None = None) -> DataFrame:
    """Text records with values of at least ``limit`` bytes moved under the offload bucket."""
    out_dir = out_dir or work_dir(spark, "offload_large_payloads")
    recs = restored_text_records(spark, tables_dir).select(*RECORD_KEY, "key", "value")
    moved = offload(recs, limit, OFFLOAD_BASE, TEXT_TOPIC, f"{out_dir}/store")
    write_keyed(moved.select("key", *RECORD_KEY, "size", "value", "value_uri"), f"{out_dir}/{TEXT_TOPIC}", "key")
    return read_keyed_output(spark, f"{out_dir}/{TEXT_TOPIC}").select(
        *RECORD_KEY, "key", "size", "value", "value_uri")


def offload_limit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes that would move to the object store at each power-of-two size limit.

    One row per limit from 1 KiB up to the first limit no value reaches: ``limit_bytes``,
    ``records`` (values of at least that size) and ``bytes`` (their total size).  Values are
    bucketed by their size's power of two in one aggregate; the cumulative sums run over the at
    most 64 bucket rows.
    """
    sizes = restored_text_records(spark, tables_dir).select(
        F.octet_length("value").cast("long").alias("size")).filter(F.col("size").isNotNull())
    bucket = F.when(F.col("size") > 0, F.floor(F.log2(F.col("size")))).otherwise(F.lit(-1)).cast("int")
    per_bucket = sizes.groupBy(bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("s")).collect()
    top = max((r.b for r in per_bucket), default=-1)
    rows, records, total = [], 0, 0
    by_bucket = {r.b: r for r in per_bucket}
    for b in range(max(top, 10), 9, -1):
        r = by_bucket.get(b)
        if r is not None:
            records, total = records + r.n, total + r.s
        rows.append((1 << b, records, total))
    rows.append(((1 << (max(top, 10) + 1)), 0, 0))
    return spark.createDataFrame(sorted(rows), "limit_bytes BIGINT, records BIGINT, bytes BIGINT")


def encode_lemma_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable lemma records as keyed messages whose value is a JSON lemma record."""
    recs = countable_lemma_records(lemma_records(spark, tables_dir))
    return recs.select(*RECORD_KEY, F.col("document").cast("binary").alias("key"), "lemmas",
                       encode_lemma_record(F.col("lemmas")).alias("value"))


def write_keyed_output(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       run: str | int = 0) -> DataFrame:
    """Append every distinct lemma record, keyed by document, to a named output and read it back."""
    out_dir = out_dir or work_dir(spark, "write_keyed_output")
    recs = lemma_records(spark, tables_dir).select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "document", "lemmas")
    write_keyed(recs, f"{out_dir}/{COPY_TOPIC}", "document", run)
    return read_keyed_output(spark, f"{out_dir}/{COPY_TOPIC}").select(
        "source_topic", "source_partition", "source_offset", "document", "lemmas")


def score_offloaded_lemma_messages(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Score lemma deliveries whose encoded values were all moved to the object store (limit 0).

    The lemma records are encoded as messages and every value is offloaded under the input topic's
    prefix; the scorer then fetches each value back by its name, decodes it, numbers and scores the
    deliveries, and writes its own outputs inline.
    """
    out_dir = out_dir or work_dir(spark, "score_offloaded_lemma_messages")
    store = f"{out_dir}/store"
    recs = countable_lemma_records(lemma_records(spark, tables_dir))
    messages = recs.select(*RECORD_KEY, "timestamp", F.col("document").cast("binary").alias("key"),
                           encode_lemma_record(F.col("lemmas")).alias("value"))
    offload(messages, 0, OFFLOAD_BASE, LEMMA_TOPIC, store).write.mode("overwrite").parquet(
        f"{out_dir}/{LEMMA_TOPIC}")

    offloaded = spark.read.parquet(f"{out_dir}/{LEMMA_TOPIC}")
    # Each offloaded value is read back from the store by its name inside the tasks; a missing
    # object fails the job.
    inline = offloaded.filter(F.col("value_uri").isNull()).withColumn("_body", F.lit(None).cast("binary"))
    fetched = fetch_objects(offloaded.filter(F.col("value_uri").isNotNull()), store, "value_uri", "_body")
    restored = inline.unionByName(fetched)
    decoded = restored.select(*RECORD_KEY, "timestamp", utf8_text(F.col("key")).alias("document"),
                              decode_lemma_record(F.coalesce("value", "_body")).alias("lemmas"))
    numbered = numbered_deliveries(decoded)
    scored = ops.score_deliveries(numbered)
    write_scoring_outputs(numbered, scored, None, f"{out_dir}/outputs")
    return read_keyed_output(spark, f"{out_dir}/outputs/scores").select(*schemas.SCORE_COLUMNS)


OFFLOAD_LIMIT_PROFILE_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_messages),
r AS (
    SELECT octet_length(coalesce(r.value, o.body)) AS size
    FROM recs r LEFT JOIN bucket_objects o ON r.value IS NULL AND o.uri = r.value_uri
),
sized AS (SELECT size FROM r WHERE size IS NOT NULL),
top AS (SELECT greatest(10, max(CASE WHEN size > 0 THEN floor(log2(size)) ELSE -1 END))::INT AS b FROM sized),
limits AS (SELECT (1::BIGINT << k) AS limit_bytes FROM top, range(10, top.b + 2) AS t(k))
SELECT l.limit_bytes, count(s.size)::BIGINT AS records, coalesce(sum(s.size), 0)::BIGINT AS bytes
FROM limits l LEFT JOIN sized s ON s.size >= l.limit_bytes
GROUP BY l.limit_bytes
"""
