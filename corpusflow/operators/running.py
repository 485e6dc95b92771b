"""Running counts and running maxima per key, in two phases so that a hot key never fills one task.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task; a term that
occurs in most deliveries, or one Kafka partition, would then be processed by a single core.  Here
each key's rows are cut into chunks of consecutive ``order`` values (``order DIV chunk_size``):

1. the running value inside a chunk is a window over ``(key, chunk)``, at most ``chunk_size`` rows;
2. one row per ``(key, chunk)``, combined before the shuffle, carries the chunk's total (or maximum); a
   window over these small rows gives what all earlier chunks contribute, plus an optional carried-in value per key;
3. the two are combined after an equi-join on ``(key, chunk)``.

``(key, order)`` must identify a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import checkpoint_root

# Rows of one key handled by one window task at most.
DEFAULT_CHUNK_SIZE = 1 << 20

# Totals of chunks, counted as keys times chunks, that go to every task at most.
MOST_TOTALS = 1 << 24

_CHUNK = "_chunk"


def _chunked(rows: DataFrame, order: str, chunk_size: int) -> DataFrame:
    return rows.withColumn(_CHUNK, F.floor(F.col(order) / F.lit(chunk_size)).cast("long"))


def _earlier(totals: DataFrame, keys: list[str], value: Column, carried: DataFrame | None,
             carried_col: str | None, keep: list[str] | None = None) -> DataFrame:
    """``keys, _chunk, _prior, _carried``: what the chunks before each one add up to, and the carried value."""
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*keys, _CHUNK, *(keep or []), value.over(before).alias("_prior"))
    if carried is None:
        return prior.withColumn("_carried", F.lit(None))
    return prior.join(carried.select(*keys, F.col(carried_col).alias("_carried")), keys, "left")


def running_count(
    rows: DataFrame,
    keys: list[str],
    order: str,
    out: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    carried: DataFrame | None = None,
    carried_col: str | None = None,
) -> DataFrame:
    """Add ``out`` = number of rows of the same key with ``order`` at or before this row.

    ``carried`` (columns ``keys`` + ``carried_col``) adds a starting count per key, e.g. the
    document frequencies stored by an earlier run.
    """
    chunked = _chunked(rows, order, chunk_size)
    inside = F.row_number().over(Window.partitionBy(*keys, _CHUNK).orderBy(order))
    totals = chunked.groupBy(*keys, _CHUNK).agg(F.count(F.lit(1)).alias("_total"))
    prior = _earlier(totals, keys, F.sum("_total"), carried, carried_col)
    none = F.lit(0).cast("long")
    return (
        chunked.withColumn("_inside", inside).join(prior, [*keys, _CHUNK])
        .withColumn(out, F.col("_inside") + F.coalesce("_prior", none) + F.coalesce(F.col("_carried").cast("long"), none))
        .drop(_CHUNK, "_inside", "_prior", "_carried")
    )


def running_count_in_slices(
    rows: DataFrame,
    keys: list[str],
    nth: str,
    place: str,
    out: str,
    carried: DataFrame | None = None,
    carried_col: str | None = None,
    most_totals: int = MOST_TOTALS,
) -> DataFrame:
    """``running_count`` for rows that carry the count within their slice as ``nth``; drops ``nth`` and ``place``.

    ``place`` numbers the slices, which follow each other in the order counted.  ``rows`` may be a stretch of that
    order that begins or ends inside a slice.  Only totals are shuffled, unless they are too many for every task.
    """
    checkpoint_root(rows.sparkSession)
    totals = rows.groupBy(*keys, F.col(place).alias(_CHUNK)).agg(
        F.min(nth).alias("_first"), (F.max(nth) - F.min(nth) + 1).alias("_total"))
    # What to add to ``nth``: all before the slice, less what the slice had counted before these rows.
    none = F.lit(0).cast("long")
    before = _earlier(totals, keys, F.sum("_total"), carried, carried_col, ["_first"]).select(
        *keys, _CHUNK, (F.coalesce("_prior", none) + F.coalesce(F.col("_carried").cast("long"), none) + 1 - F.col("_first")).alias("_add")
    ).checkpoint()
    found, slices = before.agg(F.count_distinct(*keys), F.max(_CHUNK)).first()
    if found * ((slices or 0) + 1) > most_totals:
        joined = rows.withColumnRenamed(place, _CHUNK).join(before, [*keys, _CHUNK])
    else:
        by_slice = F.map_from_entries(F.collect_list(F.struct(_CHUNK, "_add")))
        every = F.transform(F.sequence(F.lit(0), F.lit(slices or 0)), lambda i: F.col("_by_slice")[i])
        lists = before.groupBy(*keys).agg(by_slice.alias("_by_slice")).select(*keys, every.alias("_adds"))
        joined = rows.join(F.broadcast(lists), keys).withColumn("_add", F.get("_adds", F.col(place)))
    return joined.withColumn(out, F.col(nth) + F.col("_add")).drop(nth, place, _CHUNK, "_add", "_adds")


def running_max(
    rows: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    carried: DataFrame | None = None,
    carried_col: str | None = None,
) -> DataFrame:
    """Add ``out`` = greatest ``value`` over rows of the same key at or before this row.

    ``value`` may be any orderable column, structs included (compared field by field).
    ``carried`` adds a starting maximum per key.
    """
    chunked = _chunked(rows, order, chunk_size)
    upto = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = chunked.groupBy(*keys, _CHUNK).agg(F.max(value).alias("_top"))
    prior = _earlier(totals, keys, F.max("_top"), carried, carried_col)
    kind = rows.schema[value].dataType
    return (
        chunked.withColumn("_inside", F.max(value).over(upto)).join(prior, [*keys, _CHUNK])
        .withColumn(out, F.greatest("_inside", "_prior", F.col("_carried").cast(kind)))
        .drop(_CHUNK, "_inside", "_prior", "_carried")
    )


def running_sum(
    rows: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key at or before this row.

    ``keys`` may be empty (one running total over all rows); chunks still bound every window task.
    """
    chunked = _chunked(rows, order, chunk_size)
    inside = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    whole_chunk = Window.partitionBy(*keys, _CHUNK)
    with_inside = (
        chunked.withColumn("_inside", F.sum(value).over(inside))
        .withColumn("_chunk_sum", F.sum(value).over(whole_chunk))
        .withColumn("_first", F.row_number().over(Window.partitionBy(*keys, _CHUNK).orderBy(order)))
    )
    sums = with_inside.filter(F.col("_first") == 1).select(*keys, _CHUNK, "_chunk_sum")
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = sums.withColumn("_prior", F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0))).select(
        *keys, _CHUNK, "_prior")
    return (
        with_inside.join(prior, [*keys, _CHUNK], "inner")
        .withColumn(out, F.col("_prior") + F.col("_inside"))
        .drop(_CHUNK, "_inside", "_prior", "_chunk_sum", "_first")
    )
