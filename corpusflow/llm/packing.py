"""Pack tokenized documents into sequences of fixed length.

Documents are dealt into groups at random, and each group is packed on its own: what is longer than a sequence
is cut, and the rests go into sequences largest first, each into the first sequence with room.  A tournament
tree over the room left in each sequence finds it in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import byte_texts, pieces, table, with_small_batches
from corpusflow.llm.tokenizing import tokenizer_file, word_tokenizer

_GROUP_TOKENS = 4_000_000
_PIECE = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def first_fit_decreasing(sizes: list[int], room: int) -> tuple[list[int], list[int]]:
    """The bin of each size and its place there; no size may exceed ``room``."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    best = [room] * (2 * leaves)  # the most room in any bin below each node
    bins, places = [0] * len(sizes), [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size, node = sizes[k], 1
        while node < leaves:
            node *= 2
            if best[node] < size:
                node += 1
        bins[k], places[k] = node - leaves, room - best[node]
        best[node] -= size
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
    return bins, places


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, room: int = 4096) -> DataFrame:
    """The pieces of all documents (doc_id, text) and their places in sequences of at most ``room`` tokens.

    ``ids`` holds a piece's token ids as little-endian 32-bit numbers, ``start`` the number of its document's
    ids before it, ``doc_tokens`` the document's ids with ``end_id``.  ``offset`` is the place in the sequence.
    A null text counts as empty and has ``end_id`` only.  Repeated rows are packed as often as they occur.
    """
    names = [part.split()[0] for part in _PIECE.split(", ")]

    width = 4  # bytes of an id

    def packed(group: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        cut = [(doc, at, ids[width * at:width * (at + room)], len(ids) // width)
                   for doc, ids in group for at in range(0, len(ids) // width, room)]
        sizes = [len(p[2]) // width for p in cut]
        bins, places = first_fit_decreasing(sizes, room)
        doc_ids, starts, ids, totals = zip(*cut)
        columns = [doc_ids, starts, sizes, ids, totals, [first + b for b in bins], places]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names), first + max(bins) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, group, tokens = word_tokenizer(tokenizer), [], 0
        end, sequence = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 40
        for batch in pieces(batches, 1024):
            doc_ids = batch.column("doc_id").to_pylist()
            for doc, ids in zip(doc_ids, encoder.ids(list(byte_texts(batch.column("text"))))):
                group.append((doc, ids + end))
                tokens += len(ids) // width + 1
                if tokens >= _GROUP_TOKENS:
                    result, sequence = packed(group, sequence)
                    group, tokens = [], 0
                    yield result
        encoder.forget()
        if group:
            yield packed(group, sequence)[0]

    # A fixed order in each partition, so that a repeated task puts its pieces in the same places.
    place = F.xxhash64("doc_id", "text")
    dealt = (
        with_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text", place.alias("place"))
        .repartition("place").sortWithinPartitions("place", "doc_id").select("doc_id", "text"))
    return dealt.mapInArrow(pack, _PIECE)


def pack_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
