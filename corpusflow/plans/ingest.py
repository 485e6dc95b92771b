"""Ingest: stage a source folder's new text files into the object store and emit pointers.

A file matches when it is a direct child of the source folder (no recursion) and its whole name fits the
pattern (``*.txt``, case sensitive); a name that starts with a dot fits only a pattern that does too.  Its
object key is ``<prefix>/<file name>`` and its pointer URI ``s3://<bucket>/<object key>``.  A file whose URI is
already in the store is never restaged (names are compared, not bytes), but every matching file
gets a pointer on every run.

The store before the run is a table (``bucket_objects``) and the objects that lie in the store's folder; which
files are new is decided against both once, before anything is written, so a retried write never reports a file
as both new and present.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fnmatch import translate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import utf8_text
from corpusflow.operators.ordering import number_in_order
from corpusflow.session import work_dir
from corpusflow.sources.objects import bucket_exists, objects_in_store, path_exists, write_objects
from corpusflow.sources.tables import read_table
from corpusflow.sources.topics import read_keyed_output, write_keyed, write_table

FILE_ORDER = ["modified_at", "path"]
POINTER_TOPIC = "corpus-pointers"
# Text files first, then any spelling of the ending, then notes, then hidden files.
PATTERNS_IN_TURN = ("*.txt", "*.[Tt][Xx][Tt]*", "[!_]*.m?", ".*")


@dataclass(frozen=True)
class IngestSettings:
    folder: str = "/srv/corpus/inbox"
    pattern: str = "*.txt"
    bucket: str = "corpus-landing"
    prefix: str = "inbox"

    def uri_prefix(self) -> str:
        return f"s3://{self.bucket}/{self.prefix}/"


DEFAULTS = IngestSettings()


class IngestError(RuntimeError):
    """Raised before any write when the destination is missing or object keys collide."""


def whole_name(pattern: str) -> str:
    """A shell pattern as an expression for the JVM, whose ``\\Z`` would overlook a line feed at the end."""
    return "^" + translate(pattern).removesuffix(r"\Z").removesuffix(r"\z") + r"\z"


def file_name(path: F.Column) -> F.Column:
    return F.substring_index(path, "/", -1)


def matching_files(files: DataFrame, settings: IngestSettings = DEFAULTS) -> DataFrame:
    """Files directly inside the folder whose name fits the pattern."""
    folder = settings.folder.rstrip("/") + "/"
    fits = F.col("file_name").rlike(whole_name(settings.pattern))
    if not settings.pattern.startswith("."):
        fits &= ~F.col("file_name").startswith(".")
    rest = F.expr(f"substring(path, {len(folder) + 1})")
    return (
        files.filter(F.col("path").startswith(folder))
        .withColumn("file_name", rest)
        .filter(~F.col("file_name").contains("/") & (F.length("file_name") > 0))
        .filter(fits)
    )


def with_object_keys(files: DataFrame, settings: IngestSettings = DEFAULTS) -> DataFrame:
    object_key = F.concat(F.lit(f"{settings.prefix}/"), F.col("file_name"))
    return files.withColumn("object_key", object_key).withColumn(
        "uri", F.concat(F.lit(f"s3://{settings.bucket}/"), F.col("object_key")))


def corpus_files(spark: SparkSession, tables_dir: str, settings: IngestSettings = DEFAULTS) -> DataFrame:
    return with_object_keys(matching_files(read_table(spark, tables_dir, "corpus_files"), settings), settings)


def mark_present(files: DataFrame, objects_before: DataFrame) -> DataFrame:
    """Add ``already_present``: the store held the file's URI before the run."""
    present = objects_before.select(F.col("uri"), F.lit(True).alias("already_present"))
    return files.join(present, "uri", "left").withColumn(
        "already_present", F.coalesce(F.col("already_present"), F.lit(False)))


# -- single steps ------------------------------------------------------------------------------


def scan_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files an ingest run picks up, with their bytes."""
    files = matching_files(read_table(spark, tables_dir, "corpus_files"))
    return files.select("path", "file_name", "modified_at", "length", "content")


def object_keys_for_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object key and pointer URI of each matching file."""
    return corpus_files(spark, tables_dir).select("path", "object_key", "uri")


def new_files_to_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching files whose URI is not yet in the store (names compared exactly)."""
    objects = read_table(spark, tables_dir, "bucket_objects").select("uri")
    return corpus_files(spark, tables_dir).join(objects, "uri", "left_anti").select("path", "uri", "length")


def truncated_texts(files: DataFrame, n: int) -> DataFrame:
    """Add ``staged_body``: the first ``n`` characters of the text, line ends normalised to LF."""
    if n < 0:
        raise ValueError("a negative number of characters is not allowed")
    text = F.regexp_replace(utf8_text(F.col("content")), F.lit("\r\n?"), F.lit("\n"))
    return files.withColumn("staged_body", F.substring(text, 1, n).cast("binary"))


def truncate_file_texts(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """Shortened copies (first ``n`` characters) of the new matching files."""
    objects = read_table(spark, tables_dir, "bucket_objects").select("uri")
    new = corpus_files(spark, tables_dir).join(objects, "uri", "left_anti")
    return truncated_texts(new, n).select("path", "uri", "staged_body")


def stale_staged_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching files whose object exists with different bytes; ingest never restages them.

    Both sides are reduced to (length, SHA-256) before the join, so the bytes never cross a shuffle;
    equal length and equal digest stand for equal bytes.
    """
    objects = read_table(spark, tables_dir, "bucket_objects").select(
        "uri", "size", "stored_at", F.sha2("body", 256).alias("_object_digest"))
    files = corpus_files(spark, tables_dir).select(
        "path", "uri", "length", "modified_at", F.sha2("content", 256).alias("_file_digest"))
    joined = files.join(objects, "uri", "inner").filter(
        (F.col("length") != F.col("size")) | (F.col("_file_digest") != F.col("_object_digest")))
    return joined.select("path", "uri", F.col("length").alias("file_length"), F.col("size").alias("object_size"),
                         F.col("modified_at").alias("file_modified_at"), F.col("stored_at").alias("object_stored_at"))


def pointers_in_order(files: DataFrame, start: int = 0) -> DataFrame:
    """One pointer per matching file, ``position`` = ``start`` + rank by (modified_at, path),
    key = value = URI, ``timestamp`` = the file's modification time."""
    numbered = number_in_order(files.select(*FILE_ORDER, "uri"), FILE_ORDER, "position", start)
    return numbered.select(
        "position", F.col("uri").alias("key"), F.col("uri").alias("value"), F.col("modified_at").alias("timestamp"))


def emit_file_pointers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       run: str | int = 0) -> DataFrame:
    """Append one pointer per matching file, in file order, to the pointer topic."""
    out_dir = out_dir or work_dir(spark, "emit_file_pointers")
    ptrs = pointers_in_order(corpus_files(spark, tables_dir))
    write_keyed(ptrs.orderBy("position"), f"{out_dir}/{POINTER_TOPIC}", "key", run)
    return read_keyed_output(spark, f"{out_dir}/{POINTER_TOPIC}").filter(F.col("run") == str(run)).select(
        "position", "key", "value")


# -- the whole ingest run ----------------------------------------------------------------------


def check_destination(files: DataFrame, objects_before: DataFrame, store_root: str,
                      settings: IngestSettings) -> None:
    if not bucket_exists(store_root, objects_before, settings.bucket):
        raise IngestError(f"destination bucket {settings.bucket!r} does not exist")
    clash = files.groupBy("object_key").count().filter(F.col("count") > 1).limit(1).collect()
    if clash:
        raise IngestError(f"two matching files share the object key {clash[0]['object_key']!r}")


def next_run(out_dir: str) -> int:
    """The number of the first run that has not finished; pointers are a run's last output."""
    run = 0
    while path_exists(f"{out_dir}/{POINTER_TOPIC}/run={run}/_SUCCESS"):
        run += 1
    return run


def staged_objects(spark: SparkSession, out_dir: str) -> DataFrame:
    """``uri, size, run`` of all objects that the runs on ``out_dir`` have written."""
    schema = "uri STRING, size BIGINT, run INT"
    if not path_exists(f"{out_dir}/staged"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/staged")


def ingest(
    files: DataFrame,
    objects_before: DataFrame,
    out_dir: str,
    store_root: str,
    settings: IngestSettings = DEFAULTS,
    truncate: int | None = None,
    run: int | None = None,
    position_start: int = 0,
) -> DataFrame:
    """Stage new matching files, append one pointer per matching file, write the per-file report.

    ``run`` numbers the runs on ``out_dir``; without it, this is the first one that has not finished.  An
    object is present if ``objects_before`` has it or it lies in the store.  The report is fixed before any object
    is written, and a run that is repeated goes on from its report: its own files stay new, and it writes the same
    bytes again.
    ``files`` are scanned files (path, modified_at, length, content).  Returns the report read back:
    path, object_key, uri, already_present, staged_body (null for files already present).
    """
    run = next_run(out_dir) if run is None else run
    report = f"{out_dir}/report/run={run}"
    if not path_exists(f"{report}/_SUCCESS"):
        candidates = with_object_keys(matching_files(files, settings), settings)
        check_destination(candidates, objects_before, store_root, settings)
        stored = objects_in_store(candidates.select("uri"), store_root)
        marked = mark_present(candidates, objects_before.select("uri").unionByName(stored).distinct())
        marked = marked.withColumn("staged_body", F.col("content")) if truncate is None else truncated_texts(marked, truncate)
        write_table(
            marked.withColumn("staged_body", F.when(~F.col("already_present"), F.col("staged_body"))).select(
                "path", "object_key", "uri", "already_present", "staged_body", "modified_at"), report)
    fixed = files.sparkSession.read.parquet(report)
    staged = fixed.filter(F.col("staged_body").isNotNull()).select("uri", F.col("staged_body").alias("body"))
    write_objects(staged, store_root).write.mode("overwrite").parquet(f"{out_dir}/staged/run={run}")
    ptrs = pointers_in_order(fixed, position_start)
    write_keyed(ptrs.orderBy("position"), f"{out_dir}/{POINTER_TOPIC}", "key", run)
    return fixed.select("path", "object_key", "uri", "already_present", "staged_body")


def ingest_source_folder(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage the folder's new text files and emit one pointer per matching file, with a report."""
    out_dir = out_dir or work_dir(spark, "ingest_source_folder")
    return ingest(read_table(spark, tables_dir, "corpus_files"), read_table(spark, tables_dir, "bucket_objects"),
                  out_dir, f"{out_dir}/store")


def ingest_by_patterns(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       patterns: tuple[str, ...] = PATTERNS_IN_TURN) -> DataFrame:
    """One ingest run per pattern on the same store; each stages only what the store lacks by then.

    Returns one row per run (from 1) and matching file.
    """
    out_dir = out_dir or work_dir(spark, "ingest_by_patterns")
    files, before = (read_table(spark, tables_dir, t) for t in ("corpus_files", "bucket_objects"))
    for run, pattern in enumerate(patterns, 1):
        ingest(files, before, out_dir, f"{out_dir}/store", replace(DEFAULTS, pattern=pattern), run=run)
    return spark.read.parquet(f"{out_dir}/report").select(
        F.col("run").cast("int").alias("run"), "path", "uri", "already_present")


def stage_new_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every new matching file under its key; returns the store after the run (uri, size)."""
    out_dir = out_dir or work_dir(spark, "stage_new_files")
    before = read_table(spark, tables_dir, "bucket_objects")
    ingest(read_table(spark, tables_dir, "corpus_files"), before, out_dir, f"{out_dir}/store")
    staged = staged_objects(spark, out_dir)
    return before.select("uri", "size").unionByName(staged.select("uri", "size"))


# -- the results in plain SQL (DuckDB dialect, tables registered as views under their own names) --

_MATCHING_SQL = """
SELECT *, substr(path, length('/srv/corpus/inbox/') + 1) AS file_name,
       'inbox/' || substr(path, length('/srv/corpus/inbox/') + 1) AS object_key,
       's3://corpus-landing/inbox/' || substr(path, length('/srv/corpus/inbox/') + 1) AS uri
FROM corpus_files
WHERE starts_with(path, '/srv/corpus/inbox/')
  AND strpos(substr(path, length('/srv/corpus/inbox/') + 1), '/') = 0
  AND suffix(path, '.txt')
  AND NOT starts_with(substr(path, length('/srv/corpus/inbox/') + 1), '.')
"""

SCAN_SOURCE_FILES_SQL = f"SELECT path, file_name, modified_at, length, content FROM ({_MATCHING_SQL})"

OBJECT_KEYS_SQL = f"SELECT path, object_key, uri FROM ({_MATCHING_SQL})"

NEW_FILES_SQL = f"""
SELECT path, uri, length FROM ({_MATCHING_SQL}) WHERE uri NOT IN (SELECT uri FROM bucket_objects)
"""

STALE_OBJECTS_SQL = f"""
SELECT f.path, f.uri, f.length AS file_length, o.size AS object_size,
       f.modified_at AS file_modified_at, o.stored_at AS object_stored_at
FROM ({_MATCHING_SQL}) f JOIN bucket_objects o USING (uri) WHERE f.content <> o.body
"""

INGEST_REPORT_SQL = f"""
SELECT path, object_key, uri, uri IN (SELECT uri FROM bucket_objects) AS already_present,
       CASE WHEN uri IN (SELECT uri FROM bucket_objects) THEN NULL ELSE content END AS staged_body
FROM ({_MATCHING_SQL})
"""

STAGE_NEW_FILES_SQL = f"""
SELECT uri, size FROM bucket_objects
UNION ALL
SELECT uri, length AS size FROM ({_MATCHING_SQL}) WHERE uri NOT IN (SELECT uri FROM bucket_objects)
"""

EMIT_POINTERS_SQL = f"""
SELECT row_number() OVER (ORDER BY modified_at, path)::BIGINT AS position, uri AS key, uri AS value
FROM ({_MATCHING_SQL})
"""

INGEST_BY_PATTERNS_SQL = r"""
WITH patterns(run, fits) AS (VALUES (1, '.*\.txt'), (2, '.*\.[Tt][Xx][Tt].*'), (3, '[^_].*\.m.'), (4, '\..*')),
names AS (SELECT path, substr(path, length('/srv/corpus/inbox/') + 1) AS name FROM corpus_files
          WHERE starts_with(path, '/srv/corpus/inbox/')),
found AS (SELECT run, path, 's3://corpus-landing/inbox/' || name AS uri FROM names JOIN patterns
          ON regexp_full_match(name, fits, 's') AND strpos(name, '/') = 0 AND (run = 4 OR NOT starts_with(name, '.')))
SELECT run, path, uri, uri IN (SELECT uri FROM bucket_objects)
       OR row_number() OVER (PARTITION BY uri ORDER BY run) > 1 AS already_present
FROM found
"""
