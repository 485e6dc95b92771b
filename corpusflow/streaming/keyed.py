"""Lemma scoring whose state lies by key in Spark's state store.

``jobs.stream_lemma_scoring`` keeps document frequencies and top terms as tables, which every micro-batch reads.
Here a micro-batch only reads the state of the terms and documents that occur in it.  Three streams run side by
side and exchange small tables:

1. ``count``   numbers the deliveries and counts each term within the micro-batch.  However often a term occurs, it
   sends one row with its total.
2. ``score``   keeps each term's document frequency and adds what came before to the counts of the micro-batch.
3. ``top``     keeps each document's most important term and sends it on when it changes.

State never expires.  The state store keeps only the versions that a restart may need
(``spark.sql.streaming.minBatchesToRetain``).  Every stream resumes from its own checkpoint; totals that the first one
writes again after a stop are known by their batch and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from corpusflow import schemas
from corpusflow.functions import scoring as S
from corpusflow.operators import scoring as ops
from corpusflow.operators.records import ARRIVAL_ORDER, RECORD_KEY, countable_lemma_records
from corpusflow.operators.running import DEFAULT_CHUNK_SIZE
from corpusflow.session import work_dir
from corpusflow.sources.objects import filesystem
from corpusflow.sources.tables import stream_table
from corpusflow.sources.topics import read_keyed_output, write_keyed, write_table
from corpusflow.streaming.jobs import planned_as_batch
from corpusflow.streaming.state import BatchState

_TOTALS = "batch BIGINT, term STRING, deliveries BIGINT"
_CARRIED = "batch BIGINT, term STRING, before BIGINT"
_BEST = "document STRING, term STRING, tf_idf DOUBLE, comparable DOUBLE"
_FREQUENCIES = "key STRING, seq BIGINT, document STRING, tf DOUBLE, df BIGINT, batch BIGINT"
_STORE = "spark.sql.streaming.stateStore.providerClass"


class DocumentFrequency(StatefulProcessor):
    """For each batch that has the term, in how many deliveries it occurred before that batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("frequency", "batch BIGINT, df BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last, df = self.state.get() if self.state.exists() else (-1, 0)
        for row in sorted(rows, key=lambda r: r["batch"]):
            if row["batch"] > last:  # else the batch was written again after a stop
                yield Row(batch=row["batch"], term=key[0], before=df)
                last, df = row["batch"], df + row["deliveries"]
        self.state.update((last, df))

    def close(self) -> None:
        pass


class TopTerm(StatefulProcessor):
    """The document's most important term, whenever a better one comes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("top", "comparable DOUBLE, term STRING")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        best = max(rows, key=lambda r: (r["comparable"], r["term"]))
        now = (best["comparable"], best["term"])
        if not self.state.exists() or now > tuple(self.state.get()):
            self.state.update(now)
            yield Row(document=key[0], term=best["term"], tf_idf=best["tf_idf"], comparable=best["comparable"])

    def close(self) -> None:
        pass


@contextmanager
def keyed_store(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which holds more keys than memory and changes them singly."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(_STORE) if before is None else spark.conf.set(_STORE, before)


def _arriving(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of an output folder as they are written."""
    system, path = filesystem(folder)
    system.create_dir(path, recursive=True)
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def count_batches(out_dir: str, chunk_size: int):
    state = BatchState(f"{out_dir}/state")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = state.write(batch, "inbox", batch_id)
        before = state.latest_before(batch_id)
        count = 0 if before is None else state.read(spark, "count", before).first()[0]
        numbered = ops.number_deliveries(countable_lemma_records(records), ARRIVAL_ORDER, count)
        counted = ops.document_frequencies(ops.term_frequencies(numbered), chunk_size)
        write_keyed(counted.select("term", "seq", "document", "tf", "df", F.lit(batch_id).cast("long").alias("batch")),
                    f"{out_dir}/frequencies", "term", batch_id)
        totals = _frequencies(spark, out_dir, [batch_id]).groupBy("batch", "term").agg(F.max("df").alias("deliveries"))
        write_table(totals, f"{out_dir}/term-totals/run={batch_id}")
        state.write(spark.createDataFrame([(count + numbered.count(),)], "document_count BIGINT"), "count", batch_id)
        state.commit(batch_id)

    return per_batch


def _frequencies(spark: SparkSession, out_dir: str, batches: list[int]) -> DataFrame:
    paths = [f"{out_dir}/frequencies/run={b}" for b in batches]
    return spark.read.schema(_FREQUENCIES).parquet(*paths).withColumnRenamed("key", "term")


def score_batches(out_dir: str):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = spark.read.schema(_CARRIED).parquet(write_table(batch, f"{out_dir}/carried/run={batch_id}"))
        batches = sorted(r["batch"] for r in carried.select("batch").distinct().collect())
        if not batches:
            return
        df = F.col("df") + F.col("before")
        scored = _frequencies(spark, out_dir, batches).join(carried, ["batch", "term"]).select(
            "document", "seq", "term", "tf", df.alias("df"), F.col("seq").alias("document_count"),
            S.tf_idf(F.col("tf"), F.col("seq"), df).alias("tf_idf"))
        write_keyed(scored, f"{out_dir}/scores", "document", batch_id)
        written = read_keyed_output(spark, f"{out_dir}/scores").where(F.col("run") == str(batch_id))
        best = ops.most_important_terms(written).withColumn("comparable", S.comparable(F.col("tf_idf")).cast("double"))
        write_table(best, f"{out_dir}/best-terms/run={batch_id}")

    return per_batch


def top_batches(out_dir: str):
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_keyed(batch.drop("comparable"), f"{out_dir}/top-terms", "document", batch_id)

    return per_batch


def start_scorer(source: DataFrame, out_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE, **trigger) -> Iterator[StreamingQuery]:
    """Start the three streams over lemma records, one after the other as the caller asks for them.

    ``trigger`` is that of ``DataStreamWriter.trigger``.  With ``availableNow`` wait for each stream before taking
    the next one, which then finds all that the one before has written.
    """
    spark = source.sparkSession

    def totals() -> DataFrame:
        arriving = _arriving(spark, f"{out_dir}/term-totals", _TOTALS)
        return arriving.groupBy("term").transformWithState(DocumentFrequency(), _CARRIED, "Append", "None")

    def tops() -> DataFrame:
        arriving = _arriving(spark, f"{out_dir}/best-terms", _BEST)
        return arriving.groupBy("document").transformWithState(TopTerm(), _BEST, "Append", "None")

    streams = {
        "count": (lambda: source.dropDuplicates(RECORD_KEY), count_batches(out_dir, chunk_size)),
        "score": (totals, score_batches(out_dir)),
        "top": (tops, top_batches(out_dir)),
    }
    for name, (rows, per_batch) in streams.items():
        with keyed_store(spark):
            query = (rows().writeStream.queryName(f"{name} {out_dir}").foreachBatch(planned_as_batch(source, per_batch))
                     .option("checkpointLocation", f"{out_dir}/checkpoints/{name}").trigger(**trigger).start())
        yield query


def score_by_key(source: DataFrame, out_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> None:
    """Score all lemma records that are available now, on top of what ``out_dir`` has seen before."""
    for query in start_scorer(source, out_dir, chunk_size, availableNow=True):
        query.awaitTermination()


def top_terms(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each document's most important term so far."""
    return ops.most_important_terms(read_keyed_output(spark, f"{out_dir}/top-terms"))


def stream_keyed_lemma_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of the lemma topic, written by streams that keep their state by key."""
    out_dir = out_dir or work_dir(spark, "stream_keyed_lemma_scoring")
    score_by_key(stream_table(spark, tables_dir, "lemma_messages"), out_dir)
    return read_keyed_output(spark, f"{out_dir}/scores").select(*schemas.SCORE_COLUMNS)
