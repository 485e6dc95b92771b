"""Find near copies by SimHash fingerprints that differ in at most two bits.

A fingerprint of 64 bits is cut into three segments.  With two differing bits at most, some neighbouring pair
of segments has an equal first part and at most one differing bit in the second.  The second part is decoded in
the binary Golay code, whose codewords lie so that every 23-bit string is within three bits of exactly one:
strings that differ in a bit share a codeword among the nearest one and those just beyond.  The first part and
such a codeword make a key, every fingerprint has up to eighteen, and only fingerprints that share a key are
compared.  Equal fingerprints are merged before, so copies never multiply.

Variants of one template page may share a key by the million.  Fingerprints under such a key get other ones:
themselves and all 64 fingerprints that are one bit away.  Two that differ in at most two bits still meet, and no
more than 65 can meet at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import byte_texts, pinned, signed, table, with_small_batches
from corpusflow.llm.components import forest, stars

_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
_GOLAY = 0b110001110101  # generator polynomial of the [23, 12] code
_MOST_LINKS = 2_000_000
_MOST_SHARED = 5_000  # fingerprints that are compared with each other under one key


def simhash(text: bytes, shingle: int = 3) -> int:
    """64 bits, each the majority over the hashes of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    parts = [b" ".join(p) for p in zip(*[words[k:] for k in range(shingle)])] or [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


@cache
def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each 23-bit string by the generator, and the error pattern of each remainder."""
    rest = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (_GOLAY << bit - 11)
    errors = np.zeros(1 << 11, np.int32)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[rest[pattern]] = pattern
    return rest.astype(np.int16), errors


def codewords(values: np.ndarray) -> np.ndarray:
    """The 12-bit index of the Golay codeword nearest to each 23-bit string."""
    rest, errors = _code_tables()
    return (values ^ errors[rest[values]]) >> 11


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as (place in ``prints``, key) without repeats.

    Any two fingerprints that differ in at most two bits share a key.
    """
    part = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in _SEGMENTS]
    places, keys = [], []
    for k in range(3):
        fuzzy, width = part[(k + 1) % 3], _SEGMENTS[(k + 1) % 3][1]
        near = np.sort([codewords(fuzzy)] + [codewords(fuzzy ^ (1 << b)) for b in range(width)], axis=0)
        new = np.vstack([np.ones((1, len(prints)), bool), near[1:] != near[:-1]])
        row, place = np.nonzero(new)
        places.append(place)
        keys.append(k << 40 | part[k][place] << 12 | near[row, place])
    return np.concatenate(places), np.concatenate(keys)


def surrounding_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint and its 64 neighbours at one bit, as (place in ``prints``, key)."""
    flips = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
    return np.repeat(np.arange(len(prints)), 65), (prints[:, None] ^ flips).ravel()


def close_pairs(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints that share a key and are close, as one tree per component."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    a = b = np.zeros(0, np.uint64)
    first, step = np.arange(len(keys)), 0
    while True:
        step += 1
        first = first[:np.searchsorted(first, len(keys) - step)]
        first = first[keys[first + step] == keys[first]]
        if not len(first):
            return forest(a, b)
        near = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= most_bits]
        a, b = np.concatenate([a, prints[near]]), np.concatenate([b, prints[near + step]])
        if len(a) > _MOST_LINKS:
            a, b = forest(a, b)


def _keyed(prints: DataFrame, keys_of) -> DataFrame:
    """(key, print) for all keys that ``keys_of`` gives the fingerprints."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            place, keys = keys_of(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values[place])], ["key", "print"])

    return prints.mapInArrow(spread, "key long, print long")


def linked_prints(prints: DataFrame, most_bits: int = 2, most_shared: int = _MOST_SHARED) -> DataFrame:
    """Components of different fingerprints (column ``print``): (node, root) for all but the roots.

    ``most_shared`` changes the amount of work, not the result: the fingerprints under a key that more of them
    share are dealt to other keys.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("the keys find fingerprints that differ in at most 2 bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
        if whole:
            keys, values = (np.concatenate(c) for c in zip(*whole))
            node, other = close_pairs(keys, values.view(np.uint64), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(other.view(np.int64))], ["node", "other"])

    links = lambda keyed: keyed.repartition("key").mapInArrow(compare, "node long, other long")
    keyed = _keyed(prints, bucket_keys)
    crowded = pinned(keyed.groupBy("key").count().where(F.col("count") > most_shared).select("key"))
    if crowded.isEmpty():
        return stars(links(keyed))
    moved = pinned(keyed.join(crowded, "key", "left_semi").select("print").distinct())
    return stars(links(keyed.join(crowded, "key", "left_anti")).union(links(_keyed(moved, surrounding_keys))))


def _printed(docs: DataFrame, shingle: int) -> DataFrame:
    @F.arrow_udf("long")
    def fingerprint(text: pa.Array) -> pa.Array:
        return pa.array(signed([simhash(t, shingle) for t in byte_texts(text)]))

    return pinned(with_small_batches(docs).select("doc_id", F.xxhash64("text").alias("content"), fingerprint("text").alias("print")))


def _members(rows: DataFrame, most_bits: int) -> DataFrame:
    """The component of each different fingerprint: its root and its smallest doc_id."""
    prints = pinned(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    linked = linked_prints(prints.select("print"), most_bits).withColumnRenamed("node", "print")
    rooted = pinned(prints.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return pinned(rooted.join(smallest, "root").select("print", "root", "component_id"))


def near_copy_groups(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` for each row of ``docs`` (doc_id, text).

    Documents belong together if a chain of fingerprints links them, each step of at most ``most_bits`` bits;
    ``component_id`` is the smallest doc_id among them.  Null and empty texts have fingerprint 0.  Repeated
    rows are repeated in the result.
    """
    rows = _printed(docs, shingle)
    return rows.join(_members(rows, most_bits), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest doc_id; null ids come last."""
    rows = _printed(docs, shingle)
    units = rows.groupBy("print", "doc_id", "content").agg(F.count("*").alias("n"))
    kept = pinned(
        units.join(_members(rows, most_bits), "print")
        .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content", "n")).alias("k"))
        .select(F.col("k.doc_id").alias("__id"), F.col("k.content").alias("__content"), F.col("k.n").alias("__n")))
    same = (F.xxhash64("text") == F.col("__content")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    result = docs.join(kept.where("__n = 1"), same, "left_semi")
    repeated = kept.where("__n > 1")
    if repeated.isEmpty():
        return result
    return result.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copy_groups(table(spark, tables_dir, "documents"))
