"""Streaming jobs: any in-order split into micro-batches, restarts and replays give the batch result."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from corpusflow.plans import clamp, scoring, texts
from corpusflow.streaming import jobs
from tests.compare import rows_of

SCORE_COLS = ["seq", "document", "term", "tf", "df", "document_count", "tf_idf"]


def split_table(src_dir, dst_dir, name, order, pieces, repeat_first=0, only=None):
    """Write ``name`` as ``pieces`` files in ``order``, oldest first; the last file also repeats
    the first ``repeat_first`` rows, as a consumer restart would."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in order]))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // pieces for i in range(pieces + 1)]
    now = time.time() - 1000
    for i in range(pieces):
        if only is not None and i not in only:
            continue
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == pieces - 1 and repeat_first:
            import pyarrow as pa
            part = pa.concat_tables([part, table.slice(0, repeat_first)])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (now + i * 10, now + i * 10))
    return dst_dir


ARRIVAL = ["timestamp", "topic", "partition", "offset"]


def test_document_frequency_state(spark, small, scratch):
    tables = split_table(small, f"{scratch}/tables", "lemma_messages", ARRIVAL, 3)
    got = jobs.stream_document_frequency_state(spark, tables, f"{scratch}/out", files_per_batch=1)
    want = scoring.final_document_frequency(spark, small)
    n = scoring.deliveries(spark, small).count()
    assert {(r.term, r.df) for r in got.collect()} == {(r.term, r.df) for r in want.collect()}
    assert {r.document_count for r in got.collect()} == {n}


def test_term_frequency_stream_equals_batch(spark, small, scratch):
    tables = split_table(small, f"{scratch}/tables", "term_frequency_messages",
                         ["offset", "topic", "partition"], 3, repeat_first=2)
    got = jobs.stream_term_frequency_scoring(spark, tables, f"{scratch}/out", files_per_batch=1)
    cols = ["topic", "partition", "offset", "term", "df", "n", "tf_idf"]
    assert rows_of(got, cols) == rows_of(clamp.scored(clamp.clamp(clamp.term_frequency_records(spark, small))), cols)


def test_lemmatizer_stream_equals_batch(spark, small, scratch):
    tables = split_table(small, f"{scratch}/tables", "text_messages", ARRIVAL, 3)
    for name in ("bucket_objects", "stop_words", "lemma_forms"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    got = jobs.stream_lemmatize_texts(spark, tables, f"{scratch}/out", files_per_batch=1)
    cols = ["topic", "partition", "offset", "document", "lemmas", "input_value", "description"]
    assert rows_of(got, cols) == rows_of(texts.lemmatize_text_messages(spark, small, f"{scratch}/b"), cols)


def test_dead_letter_monitor_equals_batch_counts(spark, small, scratch):
    # Made-up extra text messages so that every reason occurs: a null key, a bare string
    # that is not a record, and a record with a null content.
    import pyarrow as pa

    tables = split_table(small, f"{scratch}/tables", "text_messages", ARRIVAL, 2)
    for name in ("bucket_objects", "stop_words", "lemma_forms"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    base = pq.read_table(os.path.join(small, "text_messages.parquet"))
    ts = base.column("timestamp")[0]
    extra = pa.table({
        "topic": ["corpus-texts"] * 4, "partition": pa.array([9] * 4, pa.int32()),
        "offset": pa.array([0, 1, 2, 3], pa.int64()), "timestamp": pa.array([ts.as_py()] * 4, ts.type),
        "key": pa.array([None, b"k1", b"k1", b"k2"], pa.binary()),
        "value": pa.array([b'{"content": "x"}', b"NotARecord", b'{"content": null}', b'{"content": "ok"}'],
                          pa.binary()),
        "value_uri": pa.array([None] * 4, pa.string()),
    }).cast(base.schema)
    path = os.path.join(tables, "text_messages.parquet", "part-999.parquet")
    pq.write_table(extra, path)
    os.utime(path, (time.time(), time.time()))
    got = jobs.stream_dead_letter_counts(spark, tables, f"{scratch}/out", files_per_batch=1)
    merged = os.path.join(scratch, "merged")
    os.makedirs(merged)
    pq.write_table(pa.concat_tables([base, extra]), os.path.join(merged, "text_messages.parquet"))
    for name in ("bucket_objects", "stop_words", "lemma_forms"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(merged, f"{name}.parquet"))
    want = texts.dead_letter_counts(spark, merged)
    cols = ["reason", "records", "documents"]
    assert rows_of(got, cols) == rows_of(want, cols)
    assert {r.reason for r in got.collect()} == {"null_key", "undecodable"}


def test_loader_stream_stops_on_bad_pointer(spark, small, scratch):
    with pytest.raises(StreamingQueryException, match="UnresolvablePointers"):
        jobs.stream_load_texts(spark, small, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out/corpus-texts")


def test_watch_folder_and_file_chain(spark, small, scratch):
    from corpusflow.plans import chains, ingest

    tables = split_table(small, f"{scratch}/tables", "corpus_files", ["modified_at", "path"], 3)
    for name in ("bucket_objects", "stop_words", "lemma_forms"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    report_cols = ["path", "object_key", "uri", "already_present", "staged_body"]
    got = jobs.stream_watch_folder_ingest(spark, tables, f"{scratch}/w", files_per_batch=1)
    assert rows_of(got, report_cols) == rows_of(ingest.ingest_source_folder(spark, small, f"{scratch}/wi"),
                                                report_cols)
    scores = jobs.stream_files_to_scores(spark, tables, f"{scratch}/c", files_per_batch=1)
    assert rows_of(scores, SCORE_COLS) == rows_of(chains.files_to_scores(spark, small, f"{scratch}/cb"),
                                                  SCORE_COLS)
