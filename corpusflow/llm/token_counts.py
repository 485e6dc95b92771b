"""Count the tokens of each part of a document from one encoding of the whole.

Encoding parts on their own gives other tokens than the model sees, since a token may cross from one part to
the next.  So each document is encoded once, its tokens' places are joined with the places of its parts, and a
rule says which part has a token that lies in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import byte_texts, pieces, table, with_small_batches
from corpusflow.llm.tokenizing import ByteTokenizer, tokenizer_file


def line_ends(text: bytes) -> np.ndarray:
    """Byte offsets where the lines of a text end; a line holds its line feed, and an empty text is one line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if len(text) and text.endswith(b"\n") else np.append(ends, len(text))


def part_tokens(token_ends: np.ndarray, part_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each part, and how many of them also lie in another part.

    ``rule`` gives a crossing token to the part of its ``first`` or its ``last`` byte.
    """
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64) if len(token_ends) else token_ends
    first = np.searchsorted(part_ends, starts, side="right")
    last = np.searchsorted(part_ends, token_ends - 1, side="right")
    owner = first if rule == "first" else last
    size = len(part_ends)
    return np.bincount(owner, minlength=size), np.bincount(owner[first != last], minlength=size)


def count_section_tokens(docs: DataFrame, tokenizer: str, sections=line_ends, rule: str = "first") -> DataFrame:
    """One row per section of each row of ``docs`` (doc_id, text).

    ``section`` counts from 0; ``start`` and ``length`` are in characters; ``n_tokens`` adds up to the tokens
    of the whole text, and ``n_crossing`` of them also lie in another section.  ``sections`` gives the ends of a
    text's sections.  A null text counts as empty and has one section without tokens.  Repeated rows and ids
    are counted row by row; other columns are ignored.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule for crossing tokens: {rule}")
    names = ["doc_id", "section", "start", "length", "n_tokens", "n_crossing"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteTokenizer(tokenizer)
        for batch in pieces(batches):
            found = [[] for _ in names]
            for text in byte_texts(batch.column("text")):
                ends = sections(text)
                characters = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
                at = np.concatenate([[0], characters])[np.concatenate([[0], ends])]
                parts = (np.arange(len(ends)), at[:-1], np.diff(at), *part_tokens(encoder.ends(text), ends, rule))
                for column, values in zip(found[1:], parts):
                    column.append(values)
            ids = np.repeat(np.arange(batch.num_rows), [len(x) for x in found[1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(ids))]
                + [pa.array(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64)) for c in found[1:]], names)

    return with_small_batches(docs).select("doc_id", "text").mapInArrow(count, ", ".join(f"{n} long" for n in names))


def count_document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
