"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of ``docs``; the last returns the
packed sequences.  ``run`` writes every stage's result to the shared work folder and reads it back, so that a
stage is never computed twice and a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import table
from corpusflow.llm.exact_dedup import drop_copies
from corpusflow.llm.grading import grade_documents
from corpusflow.llm.mixing import take_mix
from corpusflow.llm.near_dedup import drop_near_copies
from corpusflow.llm.packing import pack_documents
from corpusflow.llm.tokenizing import tokenizer_file
from corpusflow.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than toxic or of low quality, with all of their columns.

    A null text counts as empty; repeated rows are judged alike.
    """
    # Under names of their own, so that none of them clashes with the grade's columns.
    others = {name: f"own {name}" for name in docs.columns if name not in ("doc_id", "text")}
    graded = grade_documents(spark, tables_dir, docs.withColumnsRenamed(others))
    return graded.where(F.col("kept")).select(*[F.col(f"`{others.get(c, c)}`").alias(c) for c in docs.columns])


def drop_exact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of equal texts the row with the largest id; null and empty texts are one group."""
    return drop_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies the row with the smallest id; texts without words are one group."""
    return drop_near_copies(docs, shingle=3, most_bits=2)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources at their target sizes; a document may be left out or taken up to three times.

    A null source is a source of its own, and texts without words are taken with the same chance as others.
    """
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all rows in sequences of at most 4096; a null text has only the id that ends it."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact),
    ("near dedup", drop_near),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
