"""The stages as separate streams give what the batch chain gives, and go on where they stopped."""

from __future__ import annotations

from corpusflow.plans import chains
from corpusflow.sources.objects import read_object_bytes
from corpusflow.sources.topics import read_keyed_output
from corpusflow.streaming import stages
from tests.compare import rows_of
from tests.test_streaming import SCORE_COLS, split_table


def test_stages_equal_the_batch_chain(spark, data_root, scratch):
    source, order = f"{data_root}/sf0.01", ["modified_at", "path"]
    tables = split_table(source, f"{scratch}/tables", "corpus_files", order, 3, only=[0, 1])
    for name in ("bucket_objects", "stop_words", "lemma_forms"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    out = f"{scratch}/out"
    part = stages.stream_offloaded_stages(spark, tables, out).count()
    split_table(source, f"{scratch}/tables", "corpus_files", order, 3, only=[2])
    found = {r["document"]: r for r in stages.stream_offloaded_stages(spark, tables, out).collect()}

    want_scores = chains.files_to_scores(spark, source, f"{scratch}/batch")
    want = read_keyed_output(spark, f"{scratch}/batch/lemmatizer/corpus-lemmas").collect()
    assert {d: r["lemmas"] for d, r in found.items()} == {r["document"]: r["lemmas"] for r in want}
    assert 0 < part < len(found)
    assert rows_of(spark.read.parquet(f"{out}/scorer/scores"), SCORE_COLS) == rows_of(want_scores, SCORE_COLS)
    loaded = read_keyed_output(spark, f"{scratch}/batch/loader/corpus-texts").collect()
    for r in loaded[:20]:
        row = found[r["key"]]
        assert row["text_uri"].startswith("s3://corpus-offload/corpus-texts/")
        assert row["lemmas_uri"].startswith("s3://corpus-offload/corpus-lemmas/")
        assert read_object_bytes(f"{out}/store", row["text_uri"]) == bytes(r["value"])
