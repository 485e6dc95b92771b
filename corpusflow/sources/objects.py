"""Object store access: look objects up by URI, and write whole objects from executors.

An object ``s3://<bucket>/<key>`` lives at ``<root>/<bucket>/<key>`` of a store root that any
filesystem understood by ``pyarrow.fs`` can hold (``s3://`` itself on a cluster, a shared folder in
tests).  The store as it stood before a run is a table of ``(uri, bucket, object_key, stored_at,
size, body)`` rows; objects written by a run are reported back as rows of the same shape, so later
steps resolve URIs against ``before ∪ written`` without listing the store.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.session import broadcast_if_small

SCHEME = "s3://"

BATCH_BYTES = 16 << 20  # of object bodies that a task holds at once
SHARE_BYTES = 256 << 20  # of objects that belong to one task

WRITE_STATUS = "uri STRING, size BIGINT"


def filesystem(root: str):
    """``(pyarrow filesystem, path)`` for a folder given as a path or URI (``file:``, ``s3://``, ...)."""
    from pyarrow import fs as pafs

    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    if "://" not in root:
        return pafs.LocalFileSystem(), root.rstrip("/")
    fsys, path = pafs.FileSystem.from_uri(root)
    return fsys, path.rstrip("/")


def bucket_exists(root: str, objects_before: DataFrame, bucket: str) -> bool:
    """A bucket exists when the store already holds objects in it or its folder exists."""
    if objects_before.filter(F.col("bucket") == bucket).limit(1).count() > 0:
        return True
    from pyarrow import fs as pafs

    fsys, base = filesystem(root)
    return fsys.get_file_info(f"{base}/{bucket}").type == pafs.FileType.Directory


def write_objects(rows: DataFrame, root: str, uri: str = "uri", body: str = "body") -> DataFrame:
    """Write each ``body`` as one whole object at ``uri``; returns one ``(uri, size)`` row per object.

    Runs inside tasks (Arrow batches, one ``pyarrow.fs`` client per task).  Each object is written
    to a unique temporary name and then moved over its final name, so a retried task rewrites the
    same bytes under the same name and readers never see a partial object.
    """

    def write_batches(batches):
        fsys, base = filesystem(root)
        made = set()
        for batch in batches:
            uris = batch.column(uri).to_pylist()
            bodies = batch.column(body).to_pylist()
            sizes = []
            for u, b in zip(uris, bodies):
                path = f"{base}/{u[len(SCHEME):]}"
                parent = path.rsplit("/", 1)[0]
                if parent not in made:
                    fsys.create_dir(parent, recursive=True)
                    made.add(parent)
                tmp = f"{parent}/.tmp-{uuid.uuid4().hex}"
                with fsys.open_output_stream(tmp) as out:
                    out.write(b)
                fsys.move(tmp, path)
                sizes.append(len(b))
            yield pa.RecordBatch.from_arrays(
                [pa.array(uris, pa.string()), pa.array(sizes, pa.int64())], names=["uri", "size"]
            )

    return rows.select(F.col(uri).alias(uri), F.col(body).alias(body)).mapInArrow(write_batches, WRITE_STATUS)


def objects_in_store(uris: DataFrame, root: str) -> DataFrame:
    """Those rows of ``uris`` (one column ``uri``) whose object lies in the store, looked up inside tasks."""

    def look(batches):
        from pyarrow import fs as pafs

        fsys, base = filesystem(root)
        for batch in batches:
            found = fsys.get_file_info([f"{base}/{u[len(SCHEME):]}" for u in batch.column(0).to_pylist()])
            yield batch.filter(pa.array([f.type == pafs.FileType.File for f in found], pa.bool_()))

    return uris.mapInArrow(look, "uri STRING")


def fetch_objects(rows: DataFrame, root: str, uri: str = "uri", out: str = "body") -> DataFrame:
    """Add ``out`` = bytes of the object each row's ``uri`` names, read inside tasks.

    Rows keep their other columns.  A URI that names no object fails the task, and so the job.  A task hands on
    its rows as soon as it holds ``BATCH_BYTES`` of objects, however many it has to read.
    """
    fields = rows.schema.fields
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{out}` BINARY"

    def fetch(batches):
        fsys, base = filesystem(root)
        for batch in batches:
            start, size, bodies = 0, 0, []
            for row, u in enumerate(batch.column(uri).to_pylist(), 1):
                with fsys.open_input_stream(f"{base}/{u[len(SCHEME):]}") as f:
                    bodies.append(f.read())
                size += len(bodies[-1])
                if size >= BATCH_BYTES or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(start, row - start).columns, pa.array(bodies, pa.binary())],
                        names=[*batch.schema.names, out])
                    start, size, bodies = row, 0, []

    return rows.mapInArrow(fetch, ddl)


def sized_objects(uris: DataFrame, root: str) -> DataFrame:
    """``uri, size, share`` of each different non-null URI (one column); the size is null if there is no object.

    Objects with one ``share`` are ``SHARE_BYTES`` together, or a single larger one, for a task to read.
    """

    def look(batches):
        fsys, base = filesystem(root)
        share, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            found = fsys.get_file_info([f"{base}/{u[len(SCHEME):]}" for u in batch.column(0).to_pylist()])
            sizes, shares = [f.size if f.is_file else None for f in found], []
            for size in sizes:
                if filled and filled + (size or 0) > SHARE_BYTES:
                    share, filled = share + 1, 0
                filled += size or 0
                shares.append(share)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(shares, pa.int64())],
                                             names=["uri", "size", "share"])

    named = uris.select(F.col(uris.columns[0]).alias("uri")).where(F.col("uri").startswith(SCHEME)).distinct()
    return named.mapInArrow(look, "uri STRING, size BIGINT, share BIGINT")


def read_sized(objects: DataFrame, root: str) -> DataFrame:
    """``uri, size, body`` of the rows of ``sized_objects``; each object is read once."""
    return fetch_objects(objects.where("size is not null").repartition("share").select("uri", "size"), root)


def read_object_bytes(root: str, uri: str) -> bytes:
    """Bytes of one object (used by tests and small tools, never inside a query)."""
    fsys, base = filesystem(root)
    with fsys.open_input_stream(f"{base}/{uri[len(SCHEME):]}") as f:
        return f.read()


def resolve(rows: DataFrame, uri_col: str, objects: DataFrame, out: str, what: str) -> DataFrame:
    """Add ``out`` = body of the object named by ``uri_col``; a URI naming no object fails the job.

    Rows without a URI keep a null ``out``.  Only the rows that carry a URI are joined, so a null
    URI never piles up in one shuffle partition.  If they are few enough they go to the bodies, which then aren't
    shuffled; so ``rows`` should be narrow.
    """
    named = rows.filter(F.col(uri_col).isNotNull())
    unnamed = rows.filter(F.col(uri_col).isNull()).withColumn(out, F.lit(None).cast("binary"))
    bodies = objects.select(F.col("uri").alias("_obj_uri"), F.col("body").alias(out))
    found = broadcast_if_small(named).join(bodies, F.col(uri_col) == F.col("_obj_uri")).drop("_obj_uri")
    # The error depends on a column of the objects; else a filter on ``out`` would raise it before the join.
    absent = F.col("_obj_uri").isNull()
    missing = named.join(objects.select(F.col("uri").alias("_obj_uri")), F.col(uri_col) == F.col("_obj_uri"), "left").where(absent)
    failing = F.when(absent, F.raise_error(F.concat(F.lit(f"{what}: no object at "), F.col(uri_col)))).cast("binary")
    return found.unionByName(missing.withColumn(out, failing).drop("_obj_uri")).unionByName(unnamed)


def path_exists(path: str) -> bool:
    """Whether a file or folder exists (driver-side metadata check)."""
    from pyarrow import fs as pafs

    fsys, p = filesystem(path)
    return fsys.get_file_info(p).type != pafs.FileType.NotFound
