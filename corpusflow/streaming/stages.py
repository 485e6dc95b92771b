"""The dataflow as deployed: loader, lemmatizer and scorer are streams of their own, linked by their topics.

The stages exchange no texts.  Each writes its encoded values to the object store and sends their URIs, so a
topic holds small records only.  When a stage has written a run of its topic, it announces the run's number in a
file; the next stage streams these files, and thus sees a run whole or not at all.  Runs keep their number through
all stages.  A stage that restarts repeats at most its last runs, under the same names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow.functions.codec import decode_lemma_record, encode_lemma_record, encode_text_record, text_record_content
from corpusflow.functions.text import utf8_text
from corpusflow.operators.records import RECORD_KEY
from corpusflow.plans import texts
from corpusflow.plans.ingest import POINTER_TOPIC
from corpusflow.plans.payloads import LEMMA_TOPIC, OFFLOAD_BASE, TEXT_TOPIC, offload
from corpusflow.session import work_dir
from corpusflow.sources.objects import fetch_objects, filesystem
from corpusflow.sources.tables import read_table, stream_table
from corpusflow.sources.topics import read_keyed_output, write_keyed
from corpusflow.streaming.jobs import ingest_batches, run_to_end, score_batch, start
from corpusflow.streaming.state import BatchState


def announce(folder: str, run: int) -> None:
    """Tell the readers of ``folder`` that a run is complete; a run announced again is not read again."""
    fsys, base = filesystem(folder)
    with fsys.open_output_stream(f"{base}/_{run}") as out:
        out.write(str(run).encode())
    fsys.move(f"{base}/_{run}", f"{base}/{run}")


def follow(spark: SparkSession, topic: str, handle: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Start a stream that hands every announced run of ``topic`` to ``handle``, in order."""
    announced = f"{topic}-runs"
    fsys, base = filesystem(announced)
    fsys.create_dir(base, recursive=True)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        for run in sorted(int(r["value"]) for r in batch.collect()):
            handle(batch.sparkSession.read.parquet(f"{topic}/run={run}"), run)

    return start(spark.readStream.text(announced), per_batch, checkpoint, "1 second")


def send_offloaded(records: DataFrame, out_dir: str, topic: str, run: int) -> None:
    """Store every ``value`` of the records as an object, then append their URIs to ``topic`` keyed by document."""
    kept = BatchState(f"{out_dir}/{topic}-values").write(records, "values", run)
    sent = offload(kept, 0, OFFLOAD_BASE, topic, f"{out_dir}/store")
    write_keyed(sent.select("document", *RECORD_KEY, "timestamp", "value_uri"), f"{out_dir}/{topic}", "document", run)
    announce(f"{out_dir}/{topic}-runs", run)


def load_run(pointers: DataFrame, before: DataFrame, out_dir: str, run: int) -> None:
    """Read the object that each pointer names, from the table ``before`` or else from the live store."""
    records = pointers.select(
        F.lit(POINTER_TOPIC).alias("topic"), F.lit(0).alias("partition"), (F.col("position") - 1).alias("offset"),
        "timestamp", F.col("key").alias("document"), F.col("value").alias("uri"))
    old = records.join(before.select("uri", "body"), "uri").select(*records.columns, "body")
    new = fetch_objects(records.join(before.select("uri"), "uri", "left_anti").select(records.columns), f"{out_dir}/store")
    loaded = old.unionByName(new).withColumn("value", encode_text_record(utf8_text(F.col("body"))))
    send_offloaded(loaded.drop("uri", "body"), out_dir, TEXT_TOPIC, run)


def lemmatize_run(messages: DataFrame, lookup: DataFrame, out_dir: str, run: int) -> None:
    """Send the lemma list of each text message; write the dead letters keyed by document."""
    fetched = fetch_objects(messages.drop("document"), f"{out_dir}/store", "value_uri", "value")
    records = texts.classified(fetched.withColumn("key", F.col("key").cast("binary")))
    write_keyed(texts.dead_letters(records), f"{out_dir}/dead-letters", "document", run)
    lists = texts.lemma_lists(records, lookup).withColumn("value", encode_lemma_record(F.col("lemmas")))
    send_offloaded(lists.drop("lemmas"), out_dir, LEMMA_TOPIC, run)


def score_run(messages: DataFrame, out_dir: str, run: int) -> None:
    """Decode the lemma lists of a run and write their scores inline."""
    fetched = fetch_objects(messages, f"{out_dir}/store", "value_uri", "value")
    state = BatchState(f"{out_dir}/scorer/state")
    records = fetched.select(*RECORD_KEY, "timestamp", F.col("key").alias("document"),
                             decode_lemma_record(F.col("value")).alias("lemmas"))
    score_batch(state.write(records, "inbox", run), state, f"{out_dir}/scorer", run)


def run_stages(files: DataFrame, before: DataFrame, lookup: DataFrame, out_dir: str) -> None:
    """Start the three stages, ingest the stream of ``files``, and stop when every stage has caught up."""
    spark = files.sparkSession
    stage_files = ingest_batches(out_dir, before)

    def ingest_and_announce(batch: DataFrame, batch_id: int) -> None:
        stage_files(batch, batch_id)
        announce(f"{out_dir}/{POINTER_TOPIC}-runs", batch_id)

    stages = [
        follow(spark, f"{out_dir}/{POINTER_TOPIC}", lambda rows, run: load_run(rows, before, out_dir, run),
               f"{out_dir}/loader/checkpoint"),
        follow(spark, f"{out_dir}/{TEXT_TOPIC}", lambda rows, run: lemmatize_run(rows, lookup, out_dir, run),
               f"{out_dir}/lemmatizer/checkpoint"),
        follow(spark, f"{out_dir}/{LEMMA_TOPIC}", lambda rows, run: score_run(rows, out_dir, run),
               f"{out_dir}/scorer/checkpoint"),
    ]
    try:
        run_to_end(files.dropDuplicates(["path"]), ingest_and_announce, f"{out_dir}/checkpoint")
        for stage in stages:
            stage.processAllAvailable()
    finally:
        for stage in stages:
            stage.stop()


def stream_offloaded_stages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every lemmatized file with the objects that hold its text and its lemma list, and what they decode to."""
    out_dir = out_dir or work_dir(spark, "stream_offloaded_stages")
    run_stages(stream_table(spark, tables_dir, "corpus_files"), read_table(spark, tables_dir, "bucket_objects"),
               texts.lexicon(spark, tables_dir), out_dir)
    sent = {t: read_keyed_output(spark, f"{out_dir}/{t}").select(*RECORD_KEY, "key", "value_uri") for t in (TEXT_TOPIC, LEMMA_TOPIC)}
    lists = sent[LEMMA_TOPIC].withColumnRenamed("value_uri", "lemmas_uri")
    both = lists.join(sent[TEXT_TOPIC].drop("key").withColumnRenamed("value_uri", "text_uri"), RECORD_KEY)
    bodies = fetch_objects(fetch_objects(both, f"{out_dir}/store", "text_uri", "_text"), f"{out_dir}/store", "lemmas_uri", "_lemmas")
    return bodies.select(
        F.col("key").alias("document"), "text_uri", text_record_content(F.col("_text")).alias("content"),
        "lemmas_uri", decode_lemma_record(F.col("_lemmas")).alias("lemmas"))
