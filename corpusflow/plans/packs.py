"""Offload message values into few large objects, packs, instead of an object for each value.

Object stores charge for and slow down with the number of objects, and a message topic has many small values.  Here
values lie end to end in packs, and a message keeps its pack's URI with the first byte and the length.  The number of
packs depends on the bytes alone: values are laid on one line across all partitions, which is cut every
``PACK_BYTES``; a value goes where it starts, so a pack holds less than twice as much.  A larger value has a pack of
its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.records import RECORD_KEY
from corpusflow.plans.texts import restored_text_records
from corpusflow.session import checkpoint_root, work_dir
from corpusflow.sources.objects import BATCH_BYTES, SCHEME, filesystem

PACK_BYTES = 8 << 20
PACK_PREFIX = f"{SCHEME}corpus-offload/corpus-texts/pack-"


def placed(values: DataFrame, value: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Add ``pack`` (a name) and ``place`` (a number that orders the values of a pack) to rows with a value.

    One number per partition passes through the driver.
    """
    checkpoint_root(values.sparkSession)
    sizes = F.when(F.length(value) <= pack_bytes, F.length(value)).otherwise(0).cast("long")
    fixed = values.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id(), "_size": sizes}).checkpoint()
    totals = fixed.groupBy("_part").agg(F.sum("_size").alias("n")).orderBy("_part").collect()
    starts, start = [], 0
    for part in totals:
        starts.append((part["_part"], start))
        start += part["n"]
    known = F.broadcast(values.sparkSession.createDataFrame(starts, "_part INT, _start BIGINT"))
    # The rows of a partition come in the order of their numbers, so one pass adds up their sizes.
    schema = fixed.drop("_part", "_size").schema.add("_before", "long").add("_part", "integer")

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            places = []
            for size in batch.column("_size").to_pylist():
                places.append(before)
                before += size
            columns = [batch.column(f) if f != "_before" else pa.array(places, pa.int64()) for f in schema.names]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    at = F.col("_start") + F.col("_before")
    own = F.length(value) > pack_bytes
    pack = F.when(own, F.concat(F.lit("value-"), "_row")).otherwise(F.concat(F.lit("line-"), F.floor(at / pack_bytes)))
    return fixed.mapInArrow(running, schema).join(known, "_part").select(
        *values.columns, pack.alias("pack"), F.col("_row").alias("place"))


def write_packs(values: DataFrame, value: str, root: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Move the non-null column ``value`` of all rows into packs; adds ``pack_uri``, ``start`` and ``size`` instead.

    A pack is written under a temporary name and moved to its own before any of its rows is handed on.  A task
    that is repeated writes the same packs again.
    """
    rows = placed(values, value, pack_bytes).repartition("pack").sortWithinPartitions("pack", "place")
    kept = [c for c in values.columns if c != value]
    schema = values.select(*kept).schema.add("pack_uri", "string").add("start", "long").add("size", "long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = filesystem(root)
        name, bodies, parts = None, [], []

        def finished() -> pa.RecordBatch:
            uri = f"{PACK_PREFIX}{name}"
            path = f"{base}/{uri[len(SCHEME):]}"
            folder = path.rsplit("/", 1)[0]
            system.create_dir(folder, recursive=True)
            new = f"{folder}/.tmp-{uuid.uuid4().hex}"
            with system.open_output_stream(new) as out:
                for body in bodies:
                    out.write(body)
            system.move(new, path)
            sizes, starts = [len(b) for b in bodies], [0]
            for size in sizes[:-1]:
                starts.append(starts[-1] + size)
            table = pa.Table.from_batches(parts).combine_chunks()
            return table.append_column("pack_uri", pa.array([uri] * len(sizes), pa.string())).append_column(
                "start", pa.array(starts, pa.int64())).append_column("size", pa.array(sizes, pa.int64())).to_batches()[0]

        for batch in batches:
            names, first = batch.column("pack").to_pylist(), 0
            own = batch.select(kept)
            for row in range(1, batch.num_rows + 1):
                if row == batch.num_rows or names[row] != names[first]:
                    if name is not None and names[first] != name:
                        yield finished()
                        bodies, parts = [], []
                    name = names[first]
                    bodies += batch.column(value).slice(first, row - first).to_pylist()
                    parts.append(own.slice(first, row - first))
                    first = row
        if parts:
            yield finished()

    return rows.mapInArrow(write, schema)


def read_packed(rows: DataFrame, root: str, out: str = "value") -> DataFrame:
    """Add ``out``, the bytes that ``pack_uri``, ``start`` and ``size`` name; each pack is opened once per task."""
    schema = rows.withColumn(out, F.lit(None).cast("binary")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = filesystem(root)
        name, pack = None, None
        for batch in batches:
            first, held, bodies = 0, 0, []
            places = zip(*(batch.column(c).to_pylist() for c in ("pack_uri", "start", "size")))
            for row, (uri, start, size) in enumerate(places, 1):
                if uri != name:
                    if pack:
                        pack.close()
                    name, pack = uri, system.open_input_file(f"{base}/{uri[len(SCHEME):]}")
                bodies.append(pack.read_at(size, start))
                held += size
                if held >= BATCH_BYTES or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(first, row - first).columns, pa.array(bodies, pa.binary())], [*batch.schema.names, out])
                    first, held, bodies = row, 0, []
        if pack:
            pack.close()

    return rows.repartition("pack_uri").sortWithinPartitions("pack_uri", "start").mapInArrow(read, schema)


def pack_small_payloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All text message values moved into packs, and what reading them back gives."""
    out_dir = out_dir or work_dir(spark, "pack_small_payloads")
    records = restored_text_records(spark, tables_dir).select(*RECORD_KEY, "key", "value")
    packed = f"{out_dir}/packed"
    write_packs(records.where("value is not null"), "value", f"{out_dir}/store").write.mode("overwrite").parquet(packed)
    found = read_packed(spark.read.parquet(packed), f"{out_dir}/store")
    return found.unionByName(records.where("value is null"), allowMissingColumns=True)
