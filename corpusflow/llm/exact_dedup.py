"""Remove exact copies of texts, ignoring the case of A-Z.

Each partition counts the 64-bit fingerprints of its texts in a counting quotient filter: the leading bits
pick a block, and the block holds the remaining bits in order, each with its count.  Blocks of different
partitions merge by their sorted remainders without loss, whatever a single text's number of copies is.
Only texts whose fingerprint has a count above one are compared, byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from corpusflow.llm.common import ascii_lower, byte_texts, pinned, signed, table, with_small_batches
from corpusflow.session import shuffle_partitions

_RUN = "quotient long, remainders binary, counts binary"


@F.arrow_udf(LongType())
def _fingerprint(text: pa.Array) -> pa.Array:
    return pa.array(signed([xxhash.xxh3_64_intdigest(t.lower()) for t in byte_texts(text)]))


@F.arrow_udf(StringType())
def _sha256(text: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(t.lower()).hexdigest() for t in byte_texts(text)])


def _runs(values: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """Sorted unsigned fingerprints as one row per block of the filter."""
    rest = np.uint64(64 - bits)
    quotients, starts = np.unique(values >> rest, return_index=True)
    remainders = values & np.uint64((1 << (64 - bits)) - 1)
    return pa.RecordBatch.from_arrays([
        pa.array(quotients.astype(np.int64)),
        pa.array([r.tobytes() for r in np.split(remainders, starts[1:])][:len(quotients)], pa.binary()),
        pa.array([c.tobytes() for c in np.split(counts, starts[1:])][:len(quotients)], pa.binary()),
    ], ["quotient", "remainders", "counts"])


def repeated_values(values: DataFrame, quotient_bits: int | None = None) -> DataFrame:
    """The 64-bit values (one long column) that occur more than once, as a column of the same name.

    One task merges a block at a time.  Without ``quotient_bits`` there are at least four blocks for every
    shuffle partition, so that blocks stay small where the session is set up for more data.
    """
    name = values.columns[0]
    if quotient_bits is None:
        quotient_bits = max(10, (4 * shuffle_partitions(values.sparkSession) - 1).bit_length())

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if parts:
            found, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield _runs(found, counts.astype(np.int64), quotient_bits)

    def merge(block: pa.Table) -> pa.Table:
        remainders = np.concatenate([np.frombuffer(r, np.uint64) for r in block["remainders"].to_pylist()])
        counts = np.concatenate([np.frombuffer(c, np.int64) for c in block["counts"].to_pylist()])
        found, place = np.unique(remainders, return_inverse=True)
        more = np.bincount(place, weights=counts) > 1
        quotient = np.uint64(block["quotient"][0].as_py() << (64 - quotient_bits))
        return pa.table({name: (found[more] | quotient).view(np.int64)})

    return values.mapInArrow(partial, _RUN).groupBy("quotient").applyInArrow(merge, f"{name} long")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the group of equal texts that it belongs to.

    ``keep_id`` is the group's largest doc_id and ``kept`` marks that row; of several rows with that id one is
    kept.  A null text equals an empty one.  Null ids lose against all others.
    """
    rows = pinned(with_small_batches(docs).select("doc_id", _fingerprint("text").alias("print"), _sha256("text").alias("text_sha256")))
    repeated = repeated_values(rows.select("print"))
    normal = ascii_lower(F.coalesce("text", F.lit("")))
    groups = (
        docs.select("doc_id", _fingerprint("text").alias("print"), normal.alias("normal"))
        .join(repeated, "print", "left_semi")
        .groupBy("normal").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(_sha256("normal").alias("text_sha256"), "keep_id", "group_size"))
    turn = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("print"))
    return (
        rows.withColumn("turn", turn).join(pinned(groups), "text_sha256", "left")
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest doc_id."""
    printed = with_small_batches(docs).withColumn("__print", _fingerprint("text"))
    repeated = pinned(repeated_values(printed.select("__print")))
    row = F.struct("doc_id", *[c for c in docs.columns if c != "doc_id"])
    singles = printed.join(repeated, "__print", "left_anti").select(docs.columns)
    kept = (
        printed.join(repeated, "__print", "left_semi")
        .groupBy(ascii_lower(F.coalesce("text", F.lit(""))).alias("__normal")).agg(F.max(row).alias("__row"))
        .select("__row.*").select(docs.columns))
    return singles.unionByName(kept)


def find_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact copies of every document."""
    return copy_groups(table(spark, tables_dir, "documents"))
