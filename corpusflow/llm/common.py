"""Helpers shared by the corpus jobs: reading tables, cutting lineage, ASCII-only text rules."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.session import checkpoint_root

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after lowering the session's size of Arrow batches to 2048 rows and 4 MiB if it allows more.

    Batches of whole texts are held by Spark and by Python at once, several times over; Spark's default of
    10,000 rows is made for short ones.  The settings stay, since Spark reads them when the result is computed.
    """
    conf = df.sparkSession.conf
    for name, most in (("maxRecordsPerBatch", 2048), ("maxBytesPerBatch", 4 << 20)):
        name = f"spark.sql.execution.arrow.{name}"
        now = re.match(r"-?\d+", conf.get(name))
        if not now or not 0 < int(now[0]) <= most:
            conf.set(name, most)
    return df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, _UPPER, _LOWER)


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts at a time become Python objects.

    At the end Arrow gives back the memory that it keeps for more; Spark's workers live on for other tasks.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def byte_texts(column: pa.Array, rows: int = 512) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; null counts as empty.

    ``bytes.split()``, ``strip()`` and ``lower()`` follow exactly the ASCII rules of this package.
    """
    for at in range(0, len(column), rows):
        for text in column.slice(at, rows).cast(pa.large_binary()).to_pylist():
            yield text or b""


def signed(values) -> np.ndarray:
    """Unsigned 64-bit values as the signed longs that Spark stores."""
    return np.asarray(values, dtype=np.uint64).view(np.int64)
