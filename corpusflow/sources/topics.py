"""Keyed outputs ("topics") and keyed inputs.

An output is a folder of runs: ``<folder>/run=<id>/`` holds what one run or micro-batch appended.
Reading the folder returns every run, so appending again in a new run adds rows, while rewriting a
run id (a retried or replayed batch) replaces exactly that run's rows.  With a Kafka connector on
the classpath, ``write_keyed_kafka`` sends the same records to a broker topic instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import utf8_text
from corpusflow.operators.records import distinct_records
from corpusflow.sources.tables import read_table

RUN_COLUMN = "run"


def write_keyed(df: DataFrame, folder: str, key: Column | str, run: str | int = 0,
                partition_by: str | None = None) -> str:
    """Write ``df`` with a leading ``key`` column as run ``run`` of the output ``folder``.

    ``partition_by`` names a column whose values become sub-folders.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    rest = [c for c in df.columns if c != "key"]
    path = f"{folder.rstrip('/')}/{RUN_COLUMN}={run}"
    df.select(key_col.alias("key"), *rest).write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return path


def write_table(df: DataFrame, folder: str) -> str:
    """Replace a result table (not a changelog) at ``folder``."""
    df.write.mode("overwrite").parquet(folder)
    return folder


def read_keyed_output(spark: SparkSession, folder: str, ddl: str | None = None) -> DataFrame:
    """Every run of an output folder, with the ``run`` column."""
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(f"{ddl}, {RUN_COLUMN} STRING")
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{RUN_COLUMN}=*")


def write_keyed_kafka(df: DataFrame, servers: str, topic: str, key: Column, value: Column) -> None:
    """Send records to a Kafka topic (requires the Spark Kafka connector)."""
    (
        df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def read_kafka(spark: SparkSession, servers: str, topics: list[str], streaming: bool = True) -> DataFrame:
    """Topics of a Kafka cluster in the capture layout (topic, partition, offset, timestamp, key,
    value); requires the Spark Kafka connector.  Each topic partition is read in offset order."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select("topic", "partition", "offset", "timestamp", "key", "value")


def read_pointer_topics(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Pointer topics as one keyed stream: one row per record, key and value decoded as UTF-8.

    Re-sent pointers at other offsets all stay; only copies of one (topic, partition, offset) go.
    """
    pointers = read_table(spark, tables_dir, "pointer_messages")
    if topics:
        pointers = pointers.filter(F.col("topic").isin(topics))
    return decoded_pointers(distinct_records(pointers))


def decoded_pointers(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("document"),
        utf8_text(F.col("value")).alias("uri"),
    )


POINTER_TOPICS = ["corpus-pointers", "corpus-pointers-backfill"]
__all__ = [
    "POINTER_TOPICS",
    "decoded_pointers",
    "read_kafka",
    "read_keyed_output",
    "read_pointer_topics",
    "write_keyed",
    "write_keyed_kafka",
    "write_table",
]
