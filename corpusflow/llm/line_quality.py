"""Reject documents that repeat themselves or consist of lines their source puts on many pages.

Menus, notices and footers recur across the documents of a source.  Each line is normalised and hashed, the
number of different documents of the source that hold it is counted, and lines above the limit are taken out.
A document that loses most of its words that way holds no text of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import byte_texts, pieces, pinned, signed, table, with_small_batches

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content long, lines array<struct<line:long,words:int>>"
)


def repeated_words(words: list) -> int:
    """Words that lie in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0  # words before upto are counted already
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, upto)
            upto = at + 3
    return covered


def _measure(text: bytes) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = {}
    for line in lines:
        parts = line.lower().split()
        distinct[xxhash.xxh3_64_intdigest(b" ".join(parts))] = len(parts)
    counts = Counter(xxhash.xxh3_64_intdigest(b" ".join(line.lower().split())) for line in lines) \
        if len(distinct) < len(lines) else {}
    hashes = signed(list(distinct)).tolist()
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).translate(None, _CONTINUATION_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "content": int(signed([xxhash.xxh3_64_intdigest(text)])[0]),
        "lines": [{"line": h, "words": n * counts.get(u, 1)} for h, (u, n) in zip(hashes, distinct.items())],
    }


def apply_line_rules(
    docs: DataFrame, most_documents: int = 20, least_words: int = 50, most_repeated: float = 0.5,
    least_left: float = 0.3,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): measures, ``base_failed``, ``words_left``, ``kept``.

    A line is removed when more than ``most_documents`` different texts of its source hold it; exact copies
    of a text count once.  A document stays if it has ``least_words`` words, repeats at most
    ``most_repeated`` of them, and keeps at least ``least_left`` of them after the removal.  A null text
    counts as empty and fails; a null source is a source of its own.  Repeated rows and ids are judged row by
    row, and other columns are ignored.
    """
    kind = pa.struct([("line", pa.int64()), ("words", pa.int32())])
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("source", pa.string())]
        + [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content")]
        + [("lines", pa.list_(kind))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = [_measure(t) for t in byte_texts(batch.column("text"))]
            kept = [batch.column(n).cast(schema.field(n).type) for n in ("row", "doc_id", "source")]
            yield pa.RecordBatch.from_arrays(
                kept + [pa.array([r[f.name] for r in rows], f.type) for f in list(schema)[3:]], schema=schema)

    rows = with_small_batches(docs).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("\0")).alias("source"), "text")
    measured = pinned(rows.mapInArrow(measure, f"row long, doc_id long, source string, {_MEASURES}"))
    lines = measured.select("row", "source", "content", F.inline("lines"))
    common = pinned(
        lines.groupBy("source", "line").agg(F.count_distinct("content").alias("documents"))
        .where(F.col("documents") > most_documents).select("source", "line"))
    removed = lines.join(common, ["source", "line"]).groupBy("row").agg(F.sum("words").alias("removed"))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (
        measured.drop("lines", "content", "source").join(removed, "row", "left")
        .withColumn("words_left", F.col("n_words") - F.coalesce("removed", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("words_left") >= least_left * F.col("n_words")))
        .drop("row", "removed")
    )


def judge_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return apply_line_rules(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
