import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from corpusflow.llm.alignment import compressed, ones, postings, score_alignments
from corpusflow.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def test_bitmaps():
    rng = np.random.default_rng(1)
    for size in (1, 50, 5000):
        for share in (0, 0.01, 0.5, 1):
            places = np.flatnonzero(rng.random(size) < share)
            assert ones(compressed(places, size)).tolist() == places.tolist()


def test_digits_hold_the_number_of_links():
    triples = {(pair, place): (pair * place) % 6 + 1 for pair in (3, 7, 9) for place in range(0, 400, pair)}
    (pairs, places), links = zip(*triples), list(triples.values())
    found, documents, planes = postings(np.array(pairs), np.array(places), np.array(links), 400)
    got = Counter()
    for pair, digits in zip(found.tolist(), planes):
        for digit, bitmap in enumerate(digits):
            got.update({(pair, place): 1 << digit for place in ones(bitmap).tolist()})
    assert got == Counter(triples) and documents.tolist() == [134, 58, 45]


def plain(rows, path_a, path_b):
    """The same counts by plain loops over tokens, groups and links."""
    a_side, b_side = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a_side.encode_special_tokens = True
    grouped, holders = [], defaultdict(set)
    for number, (_, text) in enumerate(rows):
        groups = []
        if text:
            encoded = a_side.encode(" " + text, add_special_tokens=False)
            bytes_a = [b" " * len(t) for t in encoded.tokens]  # a character of a token stands for a byte
            ids_b = b_side.encode(text)
            bytes_b = [bytes([int(p[1:-1], 16)]) if b_side.is_byte(k) else p.replace("▁", " ").encode()
                       for k in ids_b for p in [b_side.id_to_piece(k)]]
            assert decoders.ByteLevel().decode(encoded.tokens) == " " + text
            if b"".join(bytes_b) == (" " + text).encode():
                ends_a, ends_b = (np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b))
                start = 0
                for cut in sorted(set(ends_a) & set(ends_b)):
                    groups.append(tuple([k for k, e in zip(ids, ends) if start < e <= cut]
                                        for ids, ends in ((encoded.ids, ends_a), (ids_b, ends_b))))
                    start = cut
        grouped.append(groups)
        for left, right in groups:
            for pair in ((a, b) for a in left for b in right):
                holders[pair].add(number)
    top = defaultdict(int)
    for (a, _), docs in holders.items():
        top[a] = max(top[a], len(docs))
    for (doc_id, _), groups in zip(rows, grouped):
        links = [(a, b) for left, right in groups for a in left for b in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(len(holders[p]) == top[p[0]] for p in links), sum(len(holders[p]) for p in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_scores(spark, docs, files):
    # Made-up texts with special tokens, rare characters, control characters and the sign that stands for a space.
    odd = ["<|endoftext|> <s> </s>", "日本語 🙂 ‍ x", "a▁b", "\x00\x01 tab\tline\r\n  two", "   ", "ﬁ é é", "<0x41>"]
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(900 + k, t) for k, t in enumerate(odd)]
    rows = [(k, t and t[:700]) for k, t in rows]
    got = score_alignments(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), *files).collect()
    assert Counter(tuple(r) for r in got) == Counter(plain(rows, *files))


def test_very_long_texts(spark, files):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "ab " * 300_000, "x" * 1_000_000]
    got = score_alignments(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *files).orderBy("doc_id").collect()
    assert all(r["n_groups"] and r["n_links"] >= max(r["n_a"], r["n_b"]) for r in got)


def test_no_documents(no_docs, files):
    assert score_alignments(no_docs, *files).count() == 0
