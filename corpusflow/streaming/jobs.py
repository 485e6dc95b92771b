"""Structured Streaming versions of the dataflow's stages.

Every stream deduplicates records with Spark's streaming ``dropDuplicates`` on the record key
(``(topic, partition, offset)``, or the path for files).  There is no watermark, because a copy can
arrive at any time and the dataflow never forgets; the keys live in the state store (use the
RocksDB provider for large key sets).  Each micro-batch is then handed to ``foreachBatch``, which

1. writes the batch's records once to an inbox table, so the stateful part runs once per batch;
2. reads the state of the latest committed batch (``BatchState``);
3. runs the same batch functions as the batch jobs, writing outputs under ``run=<batch id>``;
4. writes the new state and commits.

Replaying a batch rewrites the same outputs; a restart resumes from the query checkpoint.  The
``(spark, tables_dir)`` functions stream a table folder to completion (``availableNow``) and return
what the stream wrote.  All files that lie there form one micro-batch, unless ``files_per_batch`` limits it: a
micro-batch costs many small jobs, and only files in arrival order may be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow import schemas
from corpusflow.functions.text import utf8_text
from corpusflow.operators import scoring as ops
from corpusflow.operators.records import RECORD_KEY, quarantined_lemma_records
from corpusflow.operators.running import DEFAULT_CHUNK_SIZE
from corpusflow.plans import chains, clamp, ingest, pointers, texts
from corpusflow.plans.scoring import numbered_deliveries, write_scoring_outputs
from corpusflow.session import work_dir
from corpusflow.sources.folders import folder_stream
from corpusflow.sources.objects import path_exists
from corpusflow.sources.tables import read_table, stream_table
from corpusflow.sources.topics import read_keyed_output, write_keyed, write_table
from corpusflow.streaming.state import BatchState

_ADAPTIVE = "spark.sql.adaptive.enabled"


def planned_as_batch(stream: DataFrame, per_batch):
    """``per_batch`` with adaptive plans, if the session of ``stream`` has them.

    Spark turns them off in the session of a stream, whose own state needs fixed partitions; the tables that a
    micro-batch reads and writes don't.
    """
    adaptive = stream.sparkSession.conf.get(_ADAPTIVE)

    def planned(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, adaptive)
        try:
            per_batch(batch, batch_id)
        finally:
            conf.set(_ADAPTIVE, before)

    return planned


def run_to_end(stream: DataFrame, per_batch, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop (raises if a batch fails)."""
    query = (
        stream.writeStream.foreachBatch(planned_as_batch(stream, per_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def start(stream: DataFrame, per_batch, checkpoint: str, interval: str = "10 seconds") -> StreamingQuery:
    """Run continuously, one micro-batch per ``interval``."""
    return (
        stream.writeStream.foreachBatch(planned_as_batch(stream, per_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


# -- lemma scoring -------------------------------------------------------------------------------


def highest_df(rows: DataFrame) -> DataFrame:
    """One row per term; a document frequency only grows, so the greatest is the latest."""
    return rows.groupBy("term").agg(F.max("df").alias("df"))


def score_batch(records: DataFrame, state: BatchState, out_dir: str, batch_id: int,
                chunk_size: int = DEFAULT_CHUNK_SIZE) -> None:
    """Score one micro-batch of distinct lemma records on top of the committed state."""
    spark = records.sparkSession
    prev = state.latest_before(batch_id)
    count = 0 if prev is None else state.read(spark, "count", prev).first()[0]
    carried_df = state.merged(spark, "df", batch_id, highest_df)
    carried_top = state.merged(spark, "top", batch_id, ops.most_important_terms)

    numbered = numbered_deliveries(records, count)
    scored = ops.score_deliveries(numbered, chunk_size, carried_df)
    write_scoring_outputs(numbered, scored, quarantined_lemma_records(records), out_dir, batch_id, carried_top)

    written = read_keyed_output(spark, f"{out_dir}/scores").filter(F.col("run") == str(batch_id))
    # The changelog has a row per delivery instead of one per term, and knows the earlier terms.
    changelog = read_keyed_output(spark, f"{out_dir}/most-important-term").filter(F.col("run") == str(batch_id))
    updates = ops.most_important_terms(changelog)
    if carried_top is not None:
        updates = updates.join(carried_top, ["document", "term", "tf_idf"], "left_anti")
    write_keyed(updates, f"{out_dir}/top-term-updates", "document", batch_id)
    updates = read_keyed_output(spark, f"{out_dir}/top-term-updates").filter(F.col("run") == str(batch_id))
    state.write_changes(updates.select("document", "term", "tf_idf"), "top", batch_id, ops.most_important_terms)
    state.write_changes(highest_df(written), "df", batch_id, highest_df)
    state.write(spark.createDataFrame([(count + numbered.count(),)], "document_count BIGINT"), "count", batch_id)
    state.commit(batch_id)


def lemma_scoring_batches(out_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE):
    state = BatchState(f"{out_dir}/state")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        records = state.write(batch, "inbox", batch_id)
        score_batch(records, state, out_dir, batch_id, chunk_size)

    return per_batch


def score_lemma_stream(source: DataFrame, out_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE) -> StreamingQuery:
    """Score a stream of lemma records to the end of what is available."""
    return run_to_end(source.dropDuplicates(RECORD_KEY), lemma_scoring_batches(out_dir, chunk_size),
                      f"{out_dir}/checkpoint")


def _scored_stream(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None, files_per_batch: int | None) -> str:
    out_dir = out_dir or work_dir(spark, job)
    score_lemma_stream(stream_table(spark, tables_dir, "lemma_messages", files_per_batch), out_dir)
    return out_dir


def stream_lemma_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Scores written by the streaming scorer over the lemma topic."""
    out_dir = _scored_stream(spark, tables_dir, "stream_lemma_scoring", out_dir, files_per_batch)
    return read_keyed_output(spark, f"{out_dir}/scores").select(*schemas.SCORE_COLUMNS)


def stream_top_term_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The most-important-term table kept by the streaming scorer, after its last micro-batch."""
    out_dir = _scored_stream(spark, tables_dir, "stream_top_term_table", out_dir, files_per_batch)
    state = BatchState(f"{out_dir}/state")
    return state.merged(spark, "top", None, ops.most_important_terms)


def stream_top_term_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """The top-term updates the streaming scorer emitted: per micro-batch, one row per document whose
    best term changed in it (``batch`` is the micro-batch id)."""
    out_dir = _scored_stream(spark, tables_dir, "stream_top_term_updates", out_dir, files_per_batch)
    updates = read_keyed_output(spark, f"{out_dir}/top-term-updates")
    return updates.select(F.col("run").cast("long").alias("batch"), "document", "term", "tf_idf")


def stream_document_frequency_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Per-term document frequency kept by the streaming scorer, with the document count."""
    out_dir = _scored_stream(spark, tables_dir, "stream_document_frequency_state", out_dir, files_per_batch)
    state = BatchState(f"{out_dir}/state")
    n = state.read(spark, "count", state.latest()).first()[0]
    return state.merged(spark, "df", None, highest_df).select("term", "df", F.lit(n).cast("long").alias("document_count"))


def stream_document_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The document-count changelog published by the streaming scorer."""
    out_dir = _scored_stream(spark, tables_dir, "stream_document_count", out_dir, files_per_batch)
    return read_keyed_output(spark, f"{out_dir}/document-counts").select(
        "topic", "partition", "offset", "seq", "document_count")


# -- lemmatizer ---------------------------------------------------------------------------------


def count_dead_letters(dead: DataFrame, state: BatchState, out_dir: str, batch_id: int) -> None:
    """Update the dead-letter monitor: records and distinct document keys per reason so far.

    State is the counts per reason and the (reason, document) pairs seen; a batch adds its own records and the
    pairs that are new, and publishes one row per reason as run ``batch_id``.
    """
    spark = dead.sparkSession
    prev = state.latest_before(batch_id)
    keys = dead.filter(F.col("document").isNotNull()).select("reason", "document").distinct()
    known = state.merged(spark, "dead-letter-keys", batch_id, DataFrame.distinct)
    new = state.write(keys if known is None else keys.join(known, ["reason", "document"], "left_anti"),
                      "new-dead-letter-keys", batch_id)
    state.write_changes(new, "dead-letter-keys", batch_id, DataFrame.distinct)
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    counts = dead.select("reason", one.alias("records"), none.alias("documents")).unionByName(
        new.select("reason", none.alias("records"), one.alias("documents")))
    if prev is not None:
        counts = counts.unionByName(state.read(spark, "dead-letter-counts", prev))
    counts = state.write(
        counts.groupBy("reason").agg(F.sum("records").alias("records"), F.sum("documents").alias("documents")),
        "dead-letter-counts", batch_id)
    write_keyed(counts, f"{out_dir}/dead-letter-counts", "reason", batch_id)


def lemmatizer_batches(out_dir: str, objects: DataFrame, lookup: DataFrame):
    state = BatchState(f"{out_dir}/state")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        records = state.write(batch, "inbox", batch_id)
        restored = texts.restore_values(records, objects)
        _, dead = texts.lemmatize_text_records(restored, lookup, out_dir, batch_id)
        count_dead_letters(dead, state, out_dir, batch_id)
        state.commit(batch_id)

    return per_batch


def stream_dead_letter_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Dead letters by reason as the streaming lemmatizer left them after its last micro-batch."""
    out_dir = out_dir or work_dir(spark, "stream_dead_letter_counts")
    per_batch = lemmatizer_batches(out_dir, read_table(spark, tables_dir, "bucket_objects"),
                                   texts.lexicon(spark, tables_dir))
    run_to_end(stream_table(spark, tables_dir, "text_messages", files_per_batch).dropDuplicates(RECORD_KEY), per_batch,
               f"{out_dir}/checkpoint")
    last = BatchState(f"{out_dir}/state").latest()
    published = read_keyed_output(spark, f"{out_dir}/dead-letter-counts")
    return published.filter(F.col("run") == str(last)).select("reason", "records", "documents")


def stream_lemmatize_texts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Lemma lists and dead letters written by the streaming lemmatizer over the text topic."""
    out_dir = out_dir or work_dir(spark, "stream_lemmatize_texts")
    per_batch = lemmatizer_batches(out_dir, read_table(spark, tables_dir, "bucket_objects"),
                                   texts.lexicon(spark, tables_dir))
    run_to_end(stream_table(spark, tables_dir, "text_messages", files_per_batch).dropDuplicates(RECORD_KEY), per_batch,
               f"{out_dir}/checkpoint")
    return texts.text_outcomes(read_keyed_output(spark, f"{out_dir}/{texts.LEMMA_TOPIC}"),
                               read_keyed_output(spark, f"{out_dir}/dead-letters"))


# -- loader ------------------------------------------------------------------------------------


def loader_batches(out_dir: str, objects: DataFrame, as_text: bool = False):
    state = BatchState(f"{out_dir}/state")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        records = state.write(batch.withColumn("value_text", utf8_text(F.col("value"))), "inbox", batch_id)
        loaded = pointers.load_pointers(records, objects)  # raises before writing on a bad pointer
        pointers.write_texts(loaded, out_dir, as_text, batch_id)
        state.commit(batch_id)

    return per_batch


def stream_load_texts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Texts written by the streaming loader; it stops at the first batch with a bad pointer."""
    out_dir = out_dir or work_dir(spark, "stream_load_texts")
    source = stream_table(spark, tables_dir, "pointer_messages", files_per_batch).filter(
        F.col("topic").isin(pointers.POINTER_TOPICS)).dropDuplicates(RECORD_KEY)
    run_to_end(source, loader_batches(out_dir, read_table(spark, tables_dir, "bucket_objects")),
               f"{out_dir}/checkpoint")
    return read_keyed_output(spark, f"{out_dir}/{pointers.TEXT_TOPIC}").select(
        *RECORD_KEY, F.col("key").alias("document"), utf8_text(F.col("value")).alias("content"))


# -- term-frequency scoring ---------------------------------------------------------------------


def clamp_batches(out_dir: str, chunk_size: int = DEFAULT_CHUNK_SIZE):
    state = BatchState(f"{out_dir}/state")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        records = state.write(batch, "inbox", batch_id)
        prev = state.latest_before(batch_id)
        state_in = None if prev is None else f"{out_dir}/state/run={prev}"
        clamp.score_term_frequency_records(records, out_dir, batch_id, state_in, chunk_size)
        state.commit(batch_id)

    return per_batch


def stream_term_frequency_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Scores written by the streaming scorer of the term-frequency topic."""
    out_dir = out_dir or work_dir(spark, "stream_term_frequency_scoring")
    run_to_end(stream_table(spark, tables_dir, "term_frequency_messages", files_per_batch).dropDuplicates(RECORD_KEY),
               clamp_batches(out_dir), f"{out_dir}/checkpoint")
    return read_keyed_output(spark, f"{out_dir}/scores").select(
        "topic", "partition", "offset", "document", "term", "tf", "df", "n", "tf_idf")


# -- watch-folder ingest and the whole chain -----------------------------------------------------


def watch_folder(spark: SparkSession, folder: str, out_dir: str, pattern: str = "*.txt") -> DataFrame:
    """Report the files that appeared in a real folder since the last call with this ``out_dir``.

    Returns all files reported so far with their bytes; ``run`` numbers the micro-batches that found some.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{out_dir}/files/run={batch_id}")

    run_to_end(folder_stream(spark, folder, f"{out_dir}/listings", pattern), per_batch, f"{out_dir}/checkpoint")
    schema = f"{schemas.CORPUS_FILES}, run BIGINT"
    if not path_exists(f"{out_dir}/files"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/files")


def _pointers_before(spark: SparkSession, state: BatchState, batch_id: int) -> int:
    prev = state.latest_before(batch_id)
    return 0 if prev is None else state.read(spark, "pointer-count", prev).first()[0]


def _count_pointers(spark: SparkSession, state: BatchState, folder: str, before: int, batch_id: int) -> None:
    emitted = before + spark.read.parquet(f"{folder}/run={batch_id}").count()
    state.write(spark.createDataFrame([(emitted,)], "pointers BIGINT"), "pointer-count", batch_id)


def ingest_batches(out_dir: str, before: DataFrame):
    state = BatchState(f"{out_dir}/state")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = state.write(batch, "inbox", batch_id)
        emitted = _pointers_before(spark, state, batch_id)
        ingest.ingest(files, before, out_dir, f"{out_dir}/store", run=batch_id, position_start=emitted)
        _count_pointers(spark, state, f"{out_dir}/{ingest.POINTER_TOPIC}", emitted, batch_id)
        state.commit(batch_id)

    return per_batch


def stream_watch_folder_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Per-file report of the streaming ingest: each new name staged once, every file pointed to."""
    out_dir = out_dir or work_dir(spark, "stream_watch_folder_ingest")
    source = stream_table(spark, tables_dir, "corpus_files", files_per_batch).dropDuplicates(["path"])
    run_to_end(source, ingest_batches(out_dir, read_table(spark, tables_dir, "bucket_objects")),
               f"{out_dir}/checkpoint")
    return spark.read.option("basePath", f"{out_dir}/report").parquet(f"{out_dir}/report/run=*").select(
        "path", "object_key", "uri", "already_present", "staged_body")


def file_chain_batches(out_dir: str, before: DataFrame, lookup: DataFrame,
                       chunk_size: int = DEFAULT_CHUNK_SIZE):
    state = BatchState(f"{out_dir}/state")
    scorer = BatchState(f"{out_dir}/scorer-state")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = state.write(batch, "inbox", batch_id)
        emitted = _pointers_before(spark, state, batch_id)
        lemmas = chains.files_to_lemmas(
            files, before, lookup, out_dir, f"{out_dir}/store", run=batch_id, position_start=emitted)
        _count_pointers(spark, state, f"{out_dir}/ingest/{ingest.POINTER_TOPIC}", emitted, batch_id)
        score_batch(lemmas, scorer, f"{out_dir}/scorer", batch_id, chunk_size)
        state.commit(batch_id)

    return per_batch


def stream_files_to_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Scores of the whole chain run as a stream over arriving source files."""
    out_dir = out_dir or work_dir(spark, "stream_files_to_scores")
    source = stream_table(spark, tables_dir, "corpus_files", files_per_batch).dropDuplicates(["path"])
    per_batch = file_chain_batches(out_dir, read_table(spark, tables_dir, "bucket_objects"),
                                   texts.lexicon(spark, tables_dir))
    run_to_end(source, per_batch, f"{out_dir}/checkpoint")
    return read_keyed_output(spark, f"{out_dir}/scorer/scores").select(*schemas.SCORE_COLUMNS)
