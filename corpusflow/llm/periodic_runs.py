"""Find and collapse passages that repeat themselves: runs of words with a period.

A run is a stretch of words in which words one period apart are equal, at least three periods long and as long as
possible.  Short periods are read off directly by comparing the text with itself moved by the period.  Longer ones
are found at scales 8, 16, 32, ...: of the substrings of that many words some are selected by their hash alone, so
that equal surroundings select equal places (a string synchronising set).  A run selects the same places in each
of its periods, and two selected places with equal surroundings propose their distance as a period.  Inside a
stretch with a much smaller period nothing is selected; that period is known from before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from corpusflow.llm.common import byte_texts, pieces, with_small_batches

_SCALE = 8  # the first scale; periods below 1.5 times as much are read off directly
_BYTES = 1 << 20  # text looked at together, about


class Names:
    """Exact names for all substrings whose length is a power of two, in documents laid end to end."""

    def __init__(self, words: np.ndarray, last: np.ndarray):
        self.last = last  # for each word the end of its document
        self.levels = [words]
        longest = int((last - np.arange(len(words))).max(initial=0))
        while 2 << len(self.levels) - 1 <= longest:
            width = 1 << len(self.levels) - 1
            before = self.levels[-1]
            count = len(before) - width
            keys = before[:count] * (len(words) + 1) + before[width:]
            # A substring that leaves its document gets a name of its own.
            across = np.flatnonzero(np.arange(count) + 2 * width > last[:count])
            keys[across] = -1 - across
            self.levels.append(np.unique(keys, return_inverse=True)[1])

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal, within the document of ``b``, the later place."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, width = self.levels[level], 1 << level
            at = np.minimum(b + length, len(names) - 1)
            fits = b + length + width <= self.last[b]
            length += np.where(fits & (names[np.minimum(a + length, len(names) - 1)] == names[at]), width, 0)
        return length

    def equal_before(self, a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and ``b`` are equal, not going further than ``first``."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, width = self.levels[level], 1 << level
            x, y = a - length - width, b - length - width
            fits = x >= first
            length += np.where(fits & (names[np.where(fits, x, 0)] == names[np.where(fits, y, 0)]), width, 0)
        return length


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    step = np.diff(np.concatenate([[0], equal.astype(np.int8), [0]]))
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:])


def _selected(names: Names, level: int, periodic: np.ndarray) -> np.ndarray:
    """Places chosen by the hashes of the substrings of 2^level words around them."""
    width = 1 << level
    hashes = names.levels[level].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)
    none = np.uint64(2**64 - 2)
    hashes = np.where(periodic[:len(hashes)], none, hashes)
    least = _window_least(hashes, width + 1)
    count = len(least)
    chosen = (least != none) & ((least == hashes[:count]) | (least == hashes[width:]))
    return np.flatnonzero(chosen & (np.arange(count) + 2 * width <= names.last[:count]))


def find_runs(words: np.ndarray, lengths: np.ndarray, least: int = 24) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``least`` words and three periods.

    ``words`` are numbers, documents laid end to end; starts count from the first document's first word.
    Rows are sorted by start and period.
    """
    ends = np.cumsum(lengths)
    last, first = np.repeat(ends, lengths), np.repeat(ends - lengths, lengths)
    known = []
    for period in range(1, min(3 * _SCALE // 2, len(words))):
        same = (words[:-period] == words[period:]) & (last[:-period] == last[period:])
        start, end = _stretches(same)
        long = end - start >= 2 * period
        known.append(np.stack([start[long], end[long] + period, np.full(long.sum(), period)]))
    names, scale = None, _SCALE
    while 9 * scale // 2 <= lengths.max(initial=0):
        names = names or Names(words, last)
        level = scale.bit_length() - 1
        runs = np.concatenate(known, axis=1)
        small = runs[:, (3 * runs[2] <= scale) & (runs[1] - runs[0] >= scale)]
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, small[0], 1)
        np.add.at(edge, small[1] - scale + 1, -1)
        places = _selected(names, level, np.cumsum(edge)[:-1] > 0)
        context = names.levels[level + 1][places]
        order = np.argsort(context, kind="stable")
        context, places = context[order], places[order]
        found, near, step = [], np.arange(len(places)), 0
        while True:
            step += 1
            near = near[:np.searchsorted(near, len(places) - step)]
            distance = places[near + step] - places[near]
            near = near[(context[near + step] == context[near]) & (distance < 3 * scale)]
            if not len(near):
                break
            distance = places[near + step] - places[near]
            fits = (2 * distance >= 3 * scale - 1) & (last[places[near]] == last[places[near + step]])
            found.append(np.stack([places[near][fits], distance[fits]]))
        if found:
            at, period = np.concatenate(found, axis=1)
            start = at - names.equal_before(at, at + period, first[at])
            end = at + period + names.equal_after(at, at + period)
            long = end - start >= 3 * period
            known.append(np.unique(np.stack([start[long], end[long], period[long]]), axis=1))
        scale *= 2
    if not known:
        return np.zeros((0, 3), np.int64)
    start, end, period = np.concatenate(known, axis=1)
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # Multiples of a period cover the same stretch; the smallest comes first.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    kept = new & (end - start >= least)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort([period, start])
    return np.stack([start, end - start, period], axis=1)[order]


def after_first_period(runs: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in any run behind its first period."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edge)[:-1] > 0


_RUNS = "runs array<struct<start: long, length: long, period: long>>"


def collapse_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs`` (doc_id, text).

    ``runs`` lists every run of at least ``least`` words by start and period, counting words from 0; a run lies
    at least three periods in one document.  ``collapsed`` joins the words by spaces that no run holds behind its
    first period.  Words are separated by ASCII white space.  A null or empty text has no words and no runs.
    Repeated rows and ids are handled row by row; other columns are ignored.
    """

    def collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text.split() for text in byte_texts(batch.column("text"))]
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
        lengths = np.array([len(text) for text in texts], np.int64)
        found = find_runs(words, lengths, least)
        kept = ~after_first_period(found, len(words))
        begin = np.cumsum(lengths) - lengths
        left = [b" ".join(text if k.all() else [w for w, stays in zip(text, k) if stays])
                for text, k in zip(texts, np.split(kept, begin[1:]))]
        owner = np.searchsorted(begin, found[:, 0], side="right") - 1
        found[:, 0] -= begin[owner]
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), runs),
             pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            # Texts of a batch share their scales, so very long ones are looked at alone.
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            parts = np.flatnonzero(np.diff((np.cumsum(sizes) - 1) // _BYTES)) + 1
            for start, end in zip([0, *parts], [*parts, batch.num_rows]):
                yield collapsed(batch.slice(start, end - start))

    return with_small_batches(docs).selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        every, f"doc_id long, n_words long, {_RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has most periods; of equal ones the first counts.
    """
    strongest = """aggregate(runs, cast(null as struct<start: long, length: long, period: long>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))"""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return collapse_runs(docs).selectExpr("*", f"{strongest} strongest").selectExpr(
        "doc_id", "cast(size(runs) as long) n_runs", "strongest.start", "strongest.length", "strongest.period",
        "1000 * strongest.length div strongest.period exponent_milli",
        f"sha2({lines}, 256) runs_sha256", "sha2(collapsed, 256) collapsed_sha256")
