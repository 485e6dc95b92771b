"""Align the tokens of two tokenizers and score how widely each pair of tokens is linked.

Where tokens of both end at the same byte of a text, the text is cut into groups; all tokens of a group are
linked.  A corpus-wide index tells in how many documents two token ids are linked:

1. Documents are dealt into blocks.  For each pair of ids a block has compressed bitmaps of its documents, one per
   binary digit of the number of links there.  ORed together they mark the documents that link the pair.
2. Blocks hold different documents, so the ones counted in their merged bitmaps add up to the pair's count.
3. The counts go back to the postings, and these return them to their documents, digit by digit.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import byte_texts, pieces, pinned, table, with_small_batches
from corpusflow.llm.tokenizing import tokenizer_file

# A space between a sign and a letter or digit; neither tokenizer has a token that goes on over it.
_BETWEEN = re.compile(r"(?<=[^\s▁]) (?=[^\W_])")
_MOST_WORDS = 200_000  # words remembered with their ids
_PLACES = 1 << 16  # most documents in a block
_LINKS = 2_000_000  # links of different pairs, after which a block is full
_BYTES = 1 << 20  # text encoded together, about
_DOC = "place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_POSTING = "a int, b int, documents long, planes array<binary>"


class LinkedTokenizers:
    """A byte-level tokenizer (A) of a space and the text beside a piece tokenizer (B) that adds the space itself."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        # Byte-level vocabularies write printable bytes as they are and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        names = {number: name for name, number in self.a.get_vocab().items()}
        self.bytes_a = [bytes(byte_of[c] for c in names.get(k, "")) for k in range(max(names) + 1)]
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(k)]]
        # Some vocabularies have pieces of several words; their texts can't be cut.
        self.cuts = not any("▁" in self.b.id_to_piece(k).lstrip("▁") for k in range(self.b.get_piece_size()))
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.length_a, self.length_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # How each id is written inside its side of a group and at the end of it.
        self.signs = [f"{k}{end}" for size, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                      for k in range(size) for end in ends]

    def encode(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text; none where the tokens of either side don't add up to the text.

        Texts are encoded word by word, and words that come back are remembered.
        """
        words = [_BETWEEN.split(t.decode()) if self.cuts else [t.decode()] for t in texts]
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
        new = [w for w in set().union(*words) if w not in self.known]
        # A space and the word, as the text has it; the piece tokenizer adds the space itself.
        left = (e.ids for e in self.a.encode_batch_fast([" " + w for w in new], add_special_tokens=False))
        right = self.b.encode(new, num_threads=1)
        for word, a, b in zip(new, left, right):
            whole = b" " + word.encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            self.known[word] = (np.array(a, "<i4").tobytes(), np.array(b, "<i4").tobytes()) if same else (b"", b"")
        found_a, found_b = [], []
        for text, parts in zip(texts, words):
            pairs = [self.known[w] for w in parts] if text else []
            restored = all(a for a, _ in pairs)
            found_a.append(np.frombuffer(b"".join(a for a, _ in pairs if restored), "<i4"))
            found_b.append(np.frombuffer(b"".join(b for _, b in pairs if restored), "<i4"))
        return found_a, found_b


@cache
def linked_tokenizers(path_a: str, path_b: str) -> LinkedTokenizers:
    """One pair of tokenizers for all tasks of a worker process."""
    return LinkedTokenizers(path_a, path_b)


def _inside(owner: np.ndarray) -> np.ndarray:
    """The place of each element among those with the same owner; equal owners are neighbours."""
    counts = np.bincount(owner)
    return np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def align(tokens: LinkedTokenizers, texts: list[bytes]) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
    """Each text's counts and groups, and the links of all texts: owner, id of A, id of B."""
    lists_a, lists_b = tokens.encode(texts)
    n_a, n_b = (np.array([len(x) for x in lists], np.int64) for lists in (lists_a, lists_b))
    a, b = (np.concatenate(lists).astype(np.int64) for lists in (lists_a, lists_b))
    # Texts end in both, so that laid end to end they are cut apart by themselves.
    ends_a, ends_b = np.cumsum(tokens.length_a[a]), np.cumsum(tokens.length_b[b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    owner = np.repeat(np.arange(len(texts)), n_a)[np.cumsum(in_a) - 1]

    # A group's text has its ids of A, then those of B.
    written = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.isin(ends_a, cuts), np.isin(ends_b, cuts)
    written[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = 2 * a + last_a
    written[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = 2 * (len(tokens.bytes_a) + b) + last_b
    groups, at = [], 0
    for size in (n_a + n_b).tolist():
        text = "".join(map(tokens.signs.__getitem__, written[at:at + size].tolist()))
        groups.append(hashlib.sha256(text[:-1].encode()).hexdigest() if size else "")
        at += size

    repeat = in_b[group_a]
    link = np.repeat(np.arange(len(a)), repeat)
    link_b = b[(np.cumsum(in_b) - in_b)[group_a][link] + _inside(link)] if len(a) else b
    columns = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owner, minlength=len(texts)),
               "n_links": np.bincount(owner, weights=in_a * in_b, minlength=len(texts)).astype(np.int64), "groups": groups}
    return columns, np.repeat(np.arange(len(texts)), n_a)[link], a[link], link_b


def compressed(places: np.ndarray, size: int) -> bytes:
    """A bitmap of ``size`` documents: the places of its ones, or its bits if they are shorter."""
    if 16 * len(places) < size:
        return b"P" + places.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[places] = True
    return b"B" + np.packbits(bits, bitorder="little").tobytes()


def ones(bitmap: bytes) -> np.ndarray:
    if bitmap[:1] == b"P":
        return np.frombuffer(bitmap, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1), bitorder="little"))


def postings(pairs: np.ndarray, places: np.ndarray, links: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """The different pairs, in how many of ``size`` documents each is linked, and its bitmaps by digit.

    The arrays tell how many ``links`` the document at a place has for a pair.
    """
    order = np.lexsort([places, pairs])
    pairs, places, links = pairs[order], places[order], links[order]
    begin = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else order
    end = np.append(begin[1:], len(pairs))
    most = np.maximum.reduceat(links, begin) if len(begin) else links
    planes = []
    for first, last, top in zip(begin.tolist(), end.tolist(), most.tolist()):
        if top == 1:
            planes.append([compressed(places[first:last], size)])
        else:
            planes.append([compressed(places[first:last][links[first:last] >> digit & 1 == 1], size)
                           for digit in range(top.bit_length())])
    return pairs[begin], end - begin, planes


def _blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Rows of two kinds: documents (``place`` is set) and postings (``a`` is set), both with their ``block``."""
    doc_names, posting_names = ([c.split()[0] for c in s.split(", ")] for s in (_DOC, _POSTING))
    types = {"groups": pa.string(), "a": pa.int32(), "b": pa.int32(), "planes": pa.list_(pa.binary())}
    fields = [(n, types.get(n, pa.int64())) for n in ["block", *doc_names, *posting_names]]

    def rows(size: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in fields], [n for n, _ in fields])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = linked_tokenizers(path_a, path_b)
        width = len(tokens.bytes_b)
        block, used, open_links, found = TaskContext.get().partitionId() << 32, 0, 0, []

        def close() -> Iterator[pa.RecordBatch]:
            pairs, documents, planes = postings(*(np.concatenate(c) for c in zip(*found)), used)
            for at in range(0, len(pairs), 4096):
                part = slice(at, at + 4096)
                yield rows(len(pairs[part]), block=np.full(len(pairs[part]), block), a=pairs[part] // width,
                           b=pairs[part] % width, documents=documents[part], planes=planes[part])

        for doc_ids, texts in _text_groups(batches):
            if used + len(texts) > _PLACES or open_links > _LINKS:
                yield from close()
                block, used, open_links, found = block + 1, 0, 0, []
            columns, owner, a, b = align(tokens, texts)
            yield rows(len(texts), block=np.full(len(texts), block), place=np.arange(used, used + len(texts)), doc_id=doc_ids, **columns)
            keys, links = np.unique((a * width + b) * _PLACES + owner + used, return_counts=True)
            found.append((keys // _PLACES, keys % _PLACES, links))
            used, open_links = used + len(texts), open_links + len(keys)
        if found:
            yield from close()

    return docs.mapInArrow(index, f"block long, {_DOC}, {_POSTING}")


def _text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    doc_ids, texts, size = [], [], 0
    for batch in pieces(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), byte_texts(batch.column("text"))):
            doc_ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= _BYTES:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts


def _returned(block: pa.Table) -> pa.Table:
    """What the scored postings of a block add up to for each of its documents."""
    best, total = np.zeros(_PLACES, np.int64), np.zeros(_PLACES, np.int64)
    for planes, count, top in zip(block["planes"].to_pylist(), block["count"].to_pylist(), block["top"].to_pylist()):
        for digit, bitmap in enumerate(planes):
            places = ones(bitmap)
            total[places] += count << digit
            if count == top:
                best[places] += 1 << digit
    places = np.flatnonzero(total)
    return pa.table({"block": np.full(len(places), block["block"][0].as_py()), "place": places, "n_best": best[places], "count_sum": total[places]})


def score_alignments(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """How the tokens of two tokenizers align in each row of ``docs`` (doc_id, text), and how common their links are.

    ``tokenizer_a`` is the file of a byte-level tokenizer, which encodes a space and the text; ``tokenizer_b`` that
    of a piece tokenizer, which adds the space.  ``n_groups`` parts of the text hold ``n_links`` links.  A pair of
    ids counts as many documents as link it: ``count_sum`` adds up the counts of all links, and ``n_best`` of them
    have the highest count of their id of A.  ``groups_sha256`` digests all groups.  A null or empty text, or one
    that either side's tokens don't restore, has zeros and an empty digest.  Repeated rows count as documents of
    their own; other columns are ignored.
    """
    source = with_small_batches(docs).selectExpr("cast(doc_id as long) doc_id", "text")
    rows = pinned(_blocks(source, tokenizer_a, tokenizer_b))
    posted = rows.where("a is not null").select("block", "a", "b", "documents", "planes")
    counts = posted.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    counts = counts.withColumn("top", F.max("count").over(Window.partitionBy("a")))
    scores = (
        posted.join(counts, ["a", "b"]).select("block", "planes", "count", "top")
        .groupBy("block").applyInArrow(_returned, "block long, place long, n_best long, count_sum long"))
    documents = rows.where("place is not null").join(scores, ["block", "place"], "left")
    return documents.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), F.col("groups").alias("groups_sha256"))


def score_document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align in every document."""
    return score_alignments(
        table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
