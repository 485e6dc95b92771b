"""Each stage of the pipeline on small tables with odd rows and columns named like the stages' own."""

import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def tables(tmp_path_factory, spark):
    """Made-up documents of good, low-quality and toxic words, with labels."""
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(8)
    kinds = [[f"{kind}{k}" for k in range(30)] for kind in ("good", "junk", "vile")]
    rows = [(i, " ".join(rng.choices(kinds[i % 3], k=60)), f"s{i % 2}", "own", 0.5, "x") for i in range(300)]
    rows += [(300, None, None, None, None, None), (301, "", None, "own", 1.0, ""), rows[0], (303, rows[3][1].upper(), "s1", "own", 0.1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, tail_probability double, root string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 == 0), int(i % 3 == 2)) for i in range(0, 300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_rows_whole(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = Counter(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        left = Counter(docs.collect())
        assert docs.columns == ["doc_id", "text", "source", "kept", "tail_probability", "root"], name
        assert left and set(left) <= set(before), name
        before = left
    assert not any("junk" in (r["text"] or "") or "vile" in (r["text"] or "") for r in before)


def test_whole_pipeline(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.where("offset + length > 4096").isEmpty() and packed.count() > 50
