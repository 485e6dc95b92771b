"""Load public tokenizers inside tasks.

The tokenizer files stay where they are: callers give their path, or the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import cache

import numpy as np

_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile("([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,})")
_MOST_WORDS = 150_000
_LONGEST_WORD = 64
_TAIL = b".,;:!?*$%&#)"  # signs that often end a word


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def without_tail(word: bytes) -> tuple[bytes, bytes]:
    """A word and the signs at its end, if a letter or digit stands before them."""
    stem = word.rstrip(_TAIL)
    if len(stem) == len(word):
        return word, b""
    if not stem[-1:].isalnum():
        last = stem.decode()[-1:]
        if not last.isalpha() or len(last.lower()) > 1:
            return word, b""
    return stem, word[len(stem):]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Token ids of texts, for a tokenizer that ignores white space and case and keeps letters and signs apart.

    So a word can be encoded by itself, and again without the signs at its end.  Words that come back are
    remembered, with their ids as little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        # Spark runs a task per core already; more threads would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.seen_once: dict[bytes, bytes] = {}

    def _encoded(self, parts: set[bytes]) -> dict[bytes, bytes]:
        again = parts & self.seen_once.keys()
        self.known.update((p, self.seen_once.pop(p)) for p in again)
        new = parts - self.known.keys()
        # Only the model matters to words of the letters a-z; others are normalised and split first.
        simple = [p for p in new if p.isalpha() and p.islower()]
        model = self.tokenizer.model
        fresh = {p: _packed([t.id for t in model.tokenize(p.decode())]) for p in simple}
        other = list(new - fresh.keys())
        codes = self.tokenizer.encode_batch_fast([p.decode() for p in other], add_special_tokens=False)
        fresh.update((p, _packed(c.ids)) for p, c in zip(other, codes))
        found = {p: self.known[p] for p in parts if p not in fresh} | fresh
        for words in (self.known, self.seen_once):
            if len(words) > _MOST_WORDS:
                words.clear()
        self.seen_once.update((p, c) for p, c in fresh.items() if len(p) <= _LONGEST_WORD)
        return found

    def forget(self) -> None:
        """Drop the words that came once."""
        self.seen_once.clear()

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as bytes."""
        # A special token of the tokenizer counts only as it is written.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        parts = {word: without_tail(word) for word in set().union(*words)}
        codes = self._encoded({p for pair in parts.values() for p in pair})
        whole = {word: codes[stem] + codes[tail] for word, (stem, tail) in parts.items()}
        return [b"".join(map(whole.__getitem__, found)) for found in words]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return WordTokenizer(path)


class ByteTokenizer:
    """Token ends, as byte offsets, for a byte-level tokenizer whose tokens add up to the text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def ids(self, text: str) -> list[int]:
        """The ids of a text.

        Very long white space would overflow the stack of the pattern that splits texts.  Such a run is a piece
        of its own, but for its last character, which belongs to what follows.
        """
        parts = _LONG_SPACE.split(text)
        found, before = [], ""
        for k, part in enumerate(parts):
            if k % 2:
                before = part[-1] if k < len(parts) - 2 or parts[-1] else ""
                found += self.whole.encode_ordinary(part[:len(part) - len(before)])
            else:
                found += self.encoding.encode_ordinary(before + part)
        return found

    def ends(self, text: bytes) -> np.ndarray:
        return np.cumsum(self.lengths[self.ids(text.decode())])
