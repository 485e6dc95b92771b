"""Remove passages of at least 35 words that occur more than once in a corpus.

Every stretch of 35 words, a window, has to be looked up among all others.  In three steps:

1. *Shards.*  Of the 8-word strings inside a window the one with the smallest hash is its anchor.  Equal windows
   have equal anchors, and neighbouring windows mostly share one, so a text falls into segments of windows with
   one anchor.  Segments whose anchor occurs once in the corpus hold nothing repeated; the others go to the shard
   of their anchor, equal ones as one segment with a weight.
2. *Index.*  Each shard builds a compressed index of its segments (``fm_index``), streams the segments through it
   and reports stretches that match elsewhere for 35 words or more.
3. *Hot anchors.*  An anchor with very many different segments is dealt to several shards.  These also exchange
   one hash for each of its windows, so that windows found in two shards are reported too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import byte_texts, pieces, pinned, table, with_small_batches
from corpusflow.llm.exact_dedup import repeated_values
from corpusflow.llm.fm_index import FmIndex
from corpusflow.llm.repeats import SpanHashes

_ANCHOR = 8
_PART = 1 << 15  # words looked at together
_SHARD = 10_000  # segments in an index, about
_RUN = "doc_id long, content long, start long, windows int, anchor long, segment long"
_SEGMENT = "anchor long, segment long, weight long, slices long, words binary"
_FOUND = "anchor long, segment long, at long, length long, open boolean, hash long, check long"


def _arrays(columns: list, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])


class WordHashes:
    """Hashes of any spans of words in word lists laid end to end."""

    def __init__(self, parts: list[list[bytes]]):
        data = np.frombuffer(b"".join(word + b" " for part in parts for word in part), np.uint8)
        self.ends = np.flatnonzero(data == 32)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends
        self.hashes = SpanHashes(data)

    def every(self, length: int) -> np.ndarray:
        count = max(len(self.ends) - length + 1, 0)
        return self.hashes.of(self.starts[:count], self.ends[len(self.ends) - count:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.hashes.of(self.starts[start], self.ends[end - 1])


def anchored_segments(parts: list[list[bytes]], window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, in word lists laid end to end: start, windows, anchor, segment.

    ``segment`` is a hash of all words that the run's windows cover.
    """
    lengths = np.array([len(p) for p in parts], np.int64)
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    if lengths.max(initial=0) < window:
        return none
    hashes = WordHashes(parts)
    gram = min(_ANCHOR, window)
    short = hashes.every(gram)
    # The smallest hash of each window; its place breaks ties in favour of the first.
    least = short & np.uint64(0xFFFFFFFF00000000) | np.arange(len(short), dtype=np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(least, window - gram + 1).min(axis=1)
    inside = np.arange(len(least)) + window <= np.repeat(np.cumsum(lengths), lengths)[:len(least)]
    starts = np.flatnonzero(inside)
    found = least[starts]
    first = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (np.diff(starts) != 1)]))
    windows = np.diff(np.append(first, len(starts)))
    start = starts[first]
    anchor = short[(found[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    # The smallest of many hashes begins with zeros; multiplied, anchors spread evenly over blocks of leading bits.
    return start, windows, anchor * np.uint64(0x9E3779B97F4A7C15), hashes.of(start, start + windows + window - 1)


def _parts(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[list[list[bytes]], list[tuple]]]:
    """Texts as word lists, some together; longer texts in parts that share all but one word of a window."""
    parts, owners, size = [], [], 0
    for batch in batches:
        keys = zip(batch.column("doc_id").to_pylist(), batch.column("content").to_pylist())
        for key, text in zip(keys, byte_texts(batch.column("text"))):
            words = text.split()
            for at in range(0, max(len(words) - window + 1, 0), _PART):
                parts.append(words[at:at + _PART + window - 1])
                owners.append((*key, at))
                size += len(parts[-1])
                if size >= _PART:
                    yield parts, owners
                    parts, owners, size = [], [], 0
    if parts:
        yield parts, owners


def _runs(keyed: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, owners in _parts(batches, window):
            start, windows, anchor, segment = anchored_segments(parts, window)
            begins = np.cumsum([0] + [len(p) for p in parts])
            owner = np.searchsorted(begins, start, side="right") - 1
            doc_id, content, at = (pa.array(c, pa.int64()) for c in zip(*owners))
            place = start - begins[owner] + at.to_numpy()[owner]
            yield _arrays([doc_id.take(pa.array(owner)), content.take(pa.array(owner)), place, windows.astype(np.int32),
                           anchor.view(np.int64), segment.view(np.int64)], _RUN)

    return keyed.mapInArrow(cut, _RUN)


def _anchors(keyed: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, _ in _parts(batches, window):
            yield _arrays([anchored_segments(parts, window)[2].view(np.int64)], "anchor long")

    return keyed.mapInArrow(cut, "anchor long")


def _look_up(segments: pa.Table, window: int) -> pa.RecordBatch:
    """What one shard finds about its segments: repeated stretches, and the windows of hot anchors."""
    words = [t.split(b" ") for t in segments["words"].to_pylist()]
    numbers: dict[bytes, int] = {}
    tokens = np.array([numbers.setdefault(w, len(numbers)) for part in words for w in part], np.int64)
    lengths = np.array([len(part) for part in words])
    row, at, length = FmIndex(tokens, lengths, segments["weight"].to_numpy()).repeated(window)
    none = np.zeros(len(row), np.int64)
    columns = [row, at, length, none.astype(bool), none, none]
    hot = np.flatnonzero(segments["slices"].to_numpy() > 1)
    if len(hot):
        counts = lengths[hot] - window + 1
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.repeat(np.cumsum(lengths[hot]) - lengths[hot], counts) + places
        hashes = WordHashes([words[k] for k in hot])
        middle = begin + window // 2 + 1
        left = hashes.of(begin, middle)
        right = hashes.of(middle - 1, begin + window)
        _, kinds = np.unique(left + np.uint64(3) * right, return_index=True)
        more = [np.repeat(hot, counts)[kinds], places[kinds], np.full(len(kinds), window), np.ones(len(kinds), bool),
                left[kinds].view(np.int64), right[kinds].view(np.int64)]
        columns = [np.concatenate(pair) for pair in zip(columns, more)]
    owner = pa.array(columns[0])
    return _arrays([segments[c].combine_chunks().take(owner) for c in ("anchor", "segment")] + columns[1:], _FOUND)


def _segments(keyed: DataFrame, runs: DataFrame, window: int, most_segments: int) -> DataFrame:
    """The words of each different segment, its number of copies, and over how many shards its anchor is dealt."""
    kinds = pinned(
        runs.groupBy("anchor", "segment")
        .agg(F.count("*").alias("weight"), F.min(F.struct("doc_id", "content", "start", "windows")).alias("run")))
    slices = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / most_segments).cast("long").alias("slices"))
    asked = F.struct("anchor", "segment", "weight", "slices", "run.start", "run.windows")
    wanted = kinds.join(slices, "anchor").groupBy("run.doc_id", "run.content").agg(F.collect_list(asked).alias("wanted"))
    same = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["content"] == wanted["content"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [c.split()[0] for c in _SEGMENT.split(", ")]
        for batch in pieces(batches, 64):
            lists = batch.column("wanted")
            found = lists.flatten()
            columns = {name: found.field(name) for name in ("anchor", "segment", "weight", "slices")}
            spans = zip(found.field("start").to_pylist(), found.field("windows").to_pylist())
            words = []
            for text, count in zip(byte_texts(batch.column("text")), lists.value_lengths().to_pylist()):
                whole = text.split()
                words += [b" ".join(whole[start:start + n + window - 1]) for _, (start, n) in zip(range(count), spans)]
            columns["words"] = pa.array(words, pa.binary())
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in kept})

    return keyed.join(wanted, same).select("text", "wanted").mapInArrow(cut, _SEGMENT)


def repeated_stretches(keyed: DataFrame, window: int = 35, most_segments: int = 2000) -> DataFrame:
    """Spans (doc_id, content, start, end) in words that cover all windows occurring more than once.

    ``keyed`` has doc_id, content (a hash of the text) and text.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in pieces(batches, _SHARD // 2):
            waiting.append(batch)
            segments = pa.Table.from_batches(waiting)
            if segments.num_rows < _SHARD:
                continue
            group = segments["anchor"].to_numpy() ^ segments["slice"].to_numpy()
            last = int(np.flatnonzero(group != group[-1]).max(initial=-1)) + 1
            if last:
                yield _look_up(segments.slice(0, last), window)
                waiting = segments.slice(last).to_batches()
        if waiting and sum(b.num_rows for b in waiting):
            yield _look_up(pa.Table.from_batches(waiting), window)

    anchors = pinned(repeated_values(_anchors(keyed, window)))
    runs = pinned(_runs(keyed, window).join(anchors, "anchor", "left_semi"))
    found = pinned(
        _segments(keyed, runs, window, most_segments)
        .withColumn("slice", F.pmod(F.xxhash64("segment"), "slices"))
        .repartition("anchor", "slice").sortWithinPartitions("anchor", "slice")
        .mapInArrow(search, _FOUND))
    place = F.struct("anchor", "segment", "at", "length")
    # A window of a hot anchor that two shards have is repeated.
    between = (
        found.where("open").groupBy("hash", "check").agg(F.collect_list(place).alias("places"))
        .where(F.size("places") > 1).select(F.inline("places")))
    stretches = found.where("not open").select("anchor", "segment", "at", "length").union(between)
    start = F.col("start") + F.col("at")
    return runs.join(stretches, ["anchor", "segment"]).select(
        "doc_id", "content", start.alias("start"), (start + F.col("length")).alias("end"))


def remove_repeated_words(docs: DataFrame, window: int = 35, most_segments: int = 2000) -> DataFrame:
    """``doc_id``, ``kept`` (the words left, joined by spaces), ``n_words``, ``n_removed`` for each row of ``docs``.

    Every word goes that lies in a passage of ``window`` words which starts at another place too, in the same
    document or in another; this is judged on the input, so no copy stays behind.  Words are separated by ASCII
    white space and compared as they are.  A null or empty text has no words.  A repeated row counts as a second
    document; other columns are ignored.  An anchor with more than ``most_segments`` different surroundings is
    shared among tasks, with the same result.
    """
    keyed = with_small_batches(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    spans = (
        repeated_stretches(keyed, window, most_segments).groupBy("doc_id", "content")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    same = keyed["doc_id"].eqNullSafe(spans["doc_id"]) & (keyed["content"] == spans["content"])
    names = "doc_id long, kept binary, n_words long, n_removed long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            kept, totals, removed = [], [], []
            for text, gone in zip(byte_texts(batch.column("text")), batch.column("spans").to_pylist()):
                words, left, at = text.split(), [], 0
                for start, end in sorted((s["start"], s["end"]) for s in gone or ()):
                    left += words[at:start]
                    at = max(at, end)
                left += words[at:]
                kept.append(b" ".join(left))
                totals.append(len(words))
                removed.append(len(words) - len(left))
            yield _arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(totals, pa.int64()),
                           pa.array(removed, pa.int64())], names)

    rows = keyed.join(spans, same, "left").select(keyed["doc_id"], "text", "spans").mapInArrow(cut, names)
    return rows.select("doc_id", F.col("kept").cast("string").alias("kept"), "n_words", "n_removed")


def remove_repeated_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 35 words, as sizes and a digest."""
    return remove_repeated_words(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
