"""Remove passages of at least 200 bytes that occur more than once in a corpus.

A string of that length starts at nearly every byte, far too many to compare one by one.  In three steps:

1. *Anchors.*  Of the short strings inside each 200-byte window the one with the smallest hash is its anchor.
   Equal windows have equal anchors, and neighbouring windows mostly share one, so a text falls into runs of
   windows, one for about every 80 bytes.  Runs whose anchor occurs once in the corpus hold nothing repeated.
2. *Equal runs* are merged and counted; all of their windows repeat if there are two.
3. *Different runs with one anchor* may still share some windows.  Laid over each other at their anchors, they
   are sorted as suffixes column by column from the right: each round puts one more symbol in front of every
   run, regroups the runs by it (the Burrows-Wheeler transform of that column) and updates how far neighbours
   agree.  A window repeats where a run agrees with a neighbour for 200 bytes.

An anchor with very many different runs is split among tasks; these settle most windows themselves and exchange
the hashes of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import byte_texts, pieces, pinned, table, with_small_batches
from corpusflow.llm.exact_dedup import repeated_values

WINDOW = 200
_ANCHOR = 40
_REACH = WINDOW - _ANCHOR  # the farthest that an anchor starts after its window
_PART = 1 << 18
_FACTOR, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_RUN = "doc_id long, content long, start long, windows int, lead int, anchor long, segment long"


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
    return letters, _powers(_FACTOR, size), _powers(_INVERSE, size)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


class SpanHashes:
    """Hashes of any spans of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(19, (len(data) + 1).bit_length())
        letters, self.up, self.down = _tables(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        return _mixed((self.sums[length:] - self.sums[:-length]) * self.down[:len(self.sums) - length])


def anchored_runs(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, in texts laid end to end: start, windows, lead, anchor, segment.

    ``lead`` is the anchor's distance from the start, ``segment`` a hash of all bytes that the windows cover.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    lengths = np.array([len(p) for p in parts], np.int64)
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SpanHashes(data)
    short = hashes.every(_ANCHOR)
    # The smallest hash of each window; its place breaks ties in favour of the first.
    least = short & np.uint64(0xFFFFFFFF00000000) | np.arange(len(short), dtype=np.uint64)
    width = 1
    while 2 * width <= _REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = _REACH + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    inside = np.arange(len(least)) + WINDOW <= np.repeat(np.cumsum(lengths), lengths)[:len(least)]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    found = least[starts]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (np.diff(starts) != 1)]))
    windows = np.diff(np.append(first, len(starts)))
    start, anchor = starts[first], (found[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # The smallest of many hashes begins with zeros; mixed again, anchors spread evenly over blocks of leading bits.
    return start, windows, anchor - start, _mixed(short[anchor]), hashes.of(start, start + windows + WINDOW - 1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[tuple]]]:
    """Texts in groups of about 256 KiB; longer texts in parts that share all but one byte of a window."""
    parts, owners, size = [], [], 0
    for batch in batches:
        keys = zip(batch.column("doc_id").to_pylist(), batch.column("content").to_pylist())
        for key, text in zip(keys, byte_texts(batch.column("text"))):
            for at in range(0, max(len(text) - WINDOW + 1, 0), _PART):
                parts.append(text[at:at + _PART + WINDOW - 1])
                owners.append((*key, at))
                size += len(parts[-1])
                if size >= _PART:
                    yield parts, owners
                    parts, owners, size = [], [], 0
    if parts:
        yield parts, owners


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts, _ in _parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array(anchored_runs(parts)[3].view(np.int64))], ["anchor"])


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts, owners in _parts(batches):
        start, windows, lead, anchor, segment = anchored_runs(parts)
        begins = np.cumsum([0] + [len(p) for p in parts])
        owner = np.searchsorted(begins, start, side="right") - 1
        doc_id, content, at = (pa.array(c, pa.int64()) for c in zip(*owners))
        place = start - begins[owner] + at.to_numpy()[owner]
        yield pa.RecordBatch.from_arrays([
            doc_id.take(pa.array(owner)), content.take(pa.array(owner)), pa.array(place),
            pa.array(windows.astype(np.int32)), pa.array(lead.astype(np.int32)),
            pa.array(anchor.view(np.int64)), pa.array(segment.view(np.int64)),
        ], [c.split()[0] for c in _RUN.split(", ")])


def shared_windows(segments: list[bytes], leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of each run occur in another run at the same distance from the anchor.

    Returns two matrices (runs x columns; a run's first window is in column ``_REACH - lead``): whether the
    window is shared, and whether it stands for all of its kind.
    """
    n, width = len(segments), _REACH + WINDOW
    lengths = np.array([len(s) for s in segments])
    symbols = np.full((width, n), 256, np.uint16)  # 256: outside the run
    row = np.repeat(np.arange(n), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(_REACH - leads, lengths)
    inside = column < width
    symbols[column[inside], row[inside]] = np.frombuffer(b"".join(segments), np.uint8)[inside]
    order = np.arange(n)
    agree = np.full(n + 1, width, np.int32)  # the column up to which each run agrees with the one before it
    shared, leader = np.zeros((n, _REACH + 1), bool), np.zeros((n, _REACH + 1), bool)
    for column in range(width - 1, -1, -1):
        now = symbols[column, order]
        by_symbol = np.argsort(now, kind="stable")
        agree[n] = width
        ends = np.minimum.reduceat(agree, by_symbol + 1)
        order, now = order[by_symbol], now[by_symbol]
        agree[1:n] = np.where((now[1:] == now[:-1]) & (now[1:] < 256), ends[:-1], column)
        agree[0] = column
        if column <= _REACH:
            same = agree[:n] - column >= WINDOW
            next_same = np.append(same[1:], False)
            shared[order, column] = same | next_same
            leader[order, column] = ~same
    return shared, leader


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared windows of runs sorted by anchor, as spans; of split anchors also the windows still open."""
    names = ["doc_id", "content", "start", "length", "settled", "group", "check"]

    def compared(runs: pa.Table) -> pa.RecordBatch:
        segments = runs["bytes"].to_pylist()
        start, windows, lead, split = (runs[c].to_numpy() for c in ("start", "windows", "lead", "slices"))
        shared, leader = shared_windows(segments, lead)
        column = np.arange(_REACH + 1)
        own = (column >= (_REACH - lead)[:, None]) & (column < (_REACH - lead + windows)[:, None])
        hit = np.pad(shared & own, ((0, 0), (1, 1))).astype(np.int8)
        step = np.diff(hit, axis=1)
        (row, begin), (_, end) = np.nonzero(step == 1), np.nonzero(step == -1)
        # A settled span needs no company: its place is its group.
        spans = [row, start[row] + begin - (_REACH - lead[row]), end - begin + WINDOW - 1, np.ones(len(row), bool),
                 start[row] + begin, row]
        wide = np.flatnonzero(split > 1)
        open_row, open_column = np.nonzero((leader & own)[wide])
        open_row = wide[open_row]
        if len(open_row):
            at = open_column - (_REACH - lead[open_row])
            begins = np.cumsum([0] + [len(s) for s in segments])[open_row] + at
            hashes = SpanHashes(np.frombuffer(b"".join(segments), np.uint8))
            middle = begins + WINDOW // 2
            more = [open_row, start[open_row] + at, np.full(len(at), WINDOW), np.zeros(len(at), bool),
                    hashes.of(begins, middle).view(np.int64), hashes.of(middle, begins + WINDOW).view(np.int64)]
            spans = [np.concatenate(pair) for pair in zip(spans, more)]
        owner = pa.array(spans[0])
        return pa.RecordBatch.from_arrays(
            [runs["doc_id"].combine_chunks().take(owner), runs["content"].combine_chunks().take(owner)]
            + [pa.array(s) for s in spans[1:]], names)

    waiting: list[pa.RecordBatch] = []
    for batch in pieces(batches, 5000):
        waiting.append(batch)
        runs = pa.Table.from_batches(waiting)
        if runs.num_rows < 10_000:
            continue
        group = runs["anchor"].to_numpy() ^ runs["slice"].to_numpy()
        last = int(np.flatnonzero(group != group[-1]).max(initial=-1)) + 1
        if last:
            yield compared(runs.slice(0, last))
            waiting = runs.slice(last).to_batches()
    if waiting and sum(b.num_rows for b in waiting):
        yield compared(pa.Table.from_batches(waiting))


def repeated_spans(keyed: DataFrame, most_runs: int = 5000) -> DataFrame:
    """Spans (doc_id, content, start, end) in bytes that cover all windows occurring more than once.

    ``keyed`` has doc_id, content (a hash of the text) and text.
    """
    anchors = pinned(repeated_values(keyed.mapInArrow(_anchors, "anchor long")))
    runs = pinned(keyed.mapInArrow(_all_runs, _RUN).join(anchors, "anchor", "left_semi"))
    kinds = pinned(
        runs.groupBy("anchor", "segment")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "content", "start", "windows", "lead")).alias("run")))
    equal = runs.join(kinds.where("n > 1").select("anchor", "segment"), ["anchor", "segment"]).select(
        "doc_id", "content", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))
    several = pinned(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    slices = F.ceil(F.col("kinds") / most_runs).cast("long")
    unlike = kinds.join(several, "anchor").select(
        "anchor", "run.*", slices.alias("slices"), F.pmod(F.xxhash64("segment"), slices).alias("slice"))
    covered = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), F.col("windows") + WINDOW - 1)
    same = keyed["doc_id"].eqNullSafe(unlike["doc_id"]) & (keyed["content"] == unlike["content"])
    compared = (
        keyed.join(unlike, same)
        .select(unlike["doc_id"], unlike["content"], "start", "windows", "lead", "anchor", "slice", "slices", covered.alias("bytes"))
        .repartition("anchor", "slice").sortWithinPartitions("anchor", "slice")
        .mapInArrow(_compare, "doc_id long, content long, start long, length long, settled boolean, group long, check long"))
    # A window that is open in one slice repeats if another slice has it too.
    grouped = compared.groupBy("group", "check", F.when(F.col("settled"), F.struct("doc_id", "content")).alias("own")).agg(
        F.collect_list(F.struct("doc_id", "content", "start", "length")).alias("spans"), F.first("settled").alias("settled"))
    partly = grouped.where(F.col("settled") | (F.size("spans") > 1)).select(F.inline("spans")).select(
        "doc_id", "content", "start", (F.col("start") + F.col("length")).alias("end"))
    return equal.union(partly)


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the spans, and the number of pieces removed."""
    kept, at, pieces = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not pieces:
            kept.append(text[at:start])
            pieces += 1
        at = max(at, end)
    return b"".join(kept) + text[at:], pieces


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed``, ``n_spans`` for each row of ``docs``.

    Every byte goes that lies in a 200-byte string which starts at another place too, in any document; this is
    judged on the input, so no copy stays behind.  A null text counts as empty.  Cuts may fall inside a
    character, hence bytes.  A repeated row counts as a second document.
    """
    keyed = with_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("content"),
                        F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(keyed, **options).groupBy("doc_id", "content").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    same = keyed["doc_id"].eqNullSafe(spans["doc_id"]) & (keyed["content"] == spans["content"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = list(byte_texts(batch.column("text")))
            rows = [cut_spans(t, [(s["start"], s["end"]) for s in spans or ()])
                    for t, spans in zip(texts, batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([k for k, _ in rows], pa.binary()),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([len(t) - len(k) for t, (k, _) in zip(texts, rows)], pa.int64()),
                pa.array([n for _, n in rows], pa.int64()),
            ], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return keyed.join(spans, same, "left").select(keyed["doc_id"], "text", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def remove_document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as sizes and a digest."""
    return remove_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
