"""Dense 1-based arrival numbers without funnelling the table through one task.

Rows are range-partitioned on the order key and sorted within each partition, so partition ``p``
holds an ordered slice of the whole order.  Each row takes its index inside the slice, the slice
sizes (one number per partition) are added up into offsets, and ``seq = offset + index + 1``.

Range bounds come from sampling, so a re-run could cut the slices differently; the numbered rows
are therefore checkpointed to the session's reliable checkpoint folder before offsets are taken,
which also cuts the lineage for every consumer of ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.session import checkpoint_root, shuffle_partitions

_PART = "_slice"
_INDEX = "_slice_index"


def arrange(df: DataFrame, order: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order``; later per-key steps on ``order`` need no other shuffle."""
    n = num_partitions or shuffle_partitions(df.sparkSession)
    return df.repartitionByRange(n, *order)


def number_arranged(df: DataFrame, order: list[str], seq: str = "seq", start: int = 0,
                    extra: dict[str, Column] | None = None, slice_column: str | None = None) -> DataFrame:
    """Number rows of an ``arrange``-d frame densely by ``order``: ``start + 1``, ``start + 2``, ...

    ``order`` must identify a row.  ``extra`` columns are computed once, over the rows of each slice in their
    order, and stored with the rows.  ``slice_column`` keeps the number of the slice, from 0.  The result is read
    back from a reliable checkpoint.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.sortWithinPartitions(*order)
    for name, column in (extra or {}).items():
        df = df.withColumn(name, column)
    sliced = (
        df.withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id() puts the partition id in the upper 31 bits and the row's
        # position inside the partition in the lower 33 bits.
        .withColumn(
            _INDEX,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    sizes = {r[0]: r[1] for r in sliced.groupBy(_PART).agg(F.max(_INDEX) + 1).collect()}
    offsets, running = [], start
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                          F.col(_PART) + 1)
    numbered = sliced.withColumn(seq, offset + F.col(_INDEX) + 1).drop(_INDEX)
    return numbered.withColumnRenamed(_PART, slice_column) if slice_column else numbered.drop(_PART)


def number_in_order(
    df: DataFrame,
    order: list[str],
    seq: str = "seq",
    start: int = 0,
    num_partitions: int | None = None,
    extra: dict[str, Column] | None = None,
    slice_column: str | None = None,
) -> DataFrame:
    """``arrange`` then ``number_arranged``."""
    return number_arranged(arrange(df, order, num_partitions), order, seq, start, extra, slice_column)
