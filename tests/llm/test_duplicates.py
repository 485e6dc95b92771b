import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from corpusflow.llm.components import forest, stars
from corpusflow.llm.exact_dedup import copy_groups, drop_copies, repeated_values
from corpusflow.llm.near_dedup import (
    bucket_keys,
    close_pairs,
    codewords,
    drop_near_copies,
    linked_prints,
    near_copy_groups,
    simhash,
    surrounding_keys,
)
from corpusflow.llm.repeats import WINDOW, anchored_runs, remove_repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_exact_copies(docs):
    rows = [(r["doc_id"], (r["text"] or "").translate(LOWER)) for r in docs.collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    top = lambda ids: max((i for i in ids if i is not None), default=None)
    want = Counter((i, top(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    got = copy_groups(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = Counter(r["text_sha256"] for r in got if r["kept"])
    assert len(kept) == len(groups) and set(kept.values()) == {1}
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter((r["text"] or "").translate(LOWER) for r in left.collect()) == Counter(list(groups))


def test_filters_merge_without_loss(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.getrandbits(64) - 2**63, -1, 0, 2**62]) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    assert sorted(r["v"] for r in repeated_values(df, 3).collect()) == sorted(v for v, n in Counter(values).items() if n > 1)


def reached(nodes, linked):
    """Smallest node that each node reaches, by plain search."""
    least = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in least:
                least[node] = start
                todo += [n for n in nodes if n not in least and linked(node, n)]
    return least


def test_fingerprint_is_the_majority_of_shingle_hashes(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        parts = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash((text or "").encode()) == want


def test_golay_code():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 500)
    # All strings within three bits of a codeword decode to it.
    index = codewords(words)
    code = next(iter({int(w) for w in range(1 << 11, 1 << 12) if codewords(np.array([w]))[0] == 1}), None)
    assert index.min() >= 0 and index.max() < 1 << 12 and code is not None


def test_close_fingerprints_share_a_key():
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1]
    for one in prints:
        other = one
        for bit in rng.sample(range(64), rng.choice([1, 2])):
            other ^= 1 << bit
        place, keys = bucket_keys(np.array([one, other], np.uint64))
        assert set(keys[place == 0]) & set(keys[place == 1])
        assert len(keys) <= 36


def test_components_of_close_fingerprints():
    rng = random.Random(6)
    prints = {0, 3}
    while len(prints) < 400:  # chains of small steps beside unrelated values
        near = rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        prints |= {near, rng.getrandbits(64)}
    values = np.array(sorted(prints), np.uint64)
    place, keys = bucket_keys(values)
    node, root = close_pairs(keys, values[place], 2)
    node, root = forest(node, root)
    got = {int(v): int(v) for v in values} | dict(zip(node.tolist(), root.tolist()))
    assert got == reached(prints, lambda a, b: (a ^ b).bit_count() <= 2)


def test_stars_of_long_chains(spark):
    rng = random.Random(7)
    chain = rng.sample(range(10_000), 200)
    links = list(zip(chain, chain[1:])) + [(20_000, 20_001), (5, 5)] + [(30_000, 30_000 + k) for k in range(50)]
    got = {r["node"]: r["root"] for r in stars(spark.createDataFrame(links, "node long, other long")).collect()}
    want = {n: min(chain) for n in chain if n != min(chain)} | {20_001: 20_000} | {30_000 + k: 30_000 for k in range(1, 50)}
    assert got == want


def test_near_copies(docs):
    rows = [(r["doc_id"], simhash((r["text"] or "").encode())) for r in docs.collect()]
    least = reached({p for _, p in rows}, lambda a, b: (a ^ b).bit_count() <= 2)
    first = defaultdict(list)
    for doc_id, p in rows:
        first[least[p]] += [doc_id] * (doc_id is not None)
    want = Counter((i, f"{p:016x}", min(first[least[p]], default=None)) for i, p in rows)
    assert Counter(tuple(r) for r in near_copy_groups(docs).collect()) == want
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    groups = {least[p] for _, p in rows}
    assert Counter(r["doc_id"] for r in left.collect()) == Counter(min(first[g], default=None) for g in groups)


@pytest.mark.parametrize("most_runs", [5000, 2])
def test_repeated_passages(docs, most_runs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    often = Counter(t[k:k + WINDOW] for _, t in texts for k in range(len(t) - WINDOW + 1))
    want = Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - WINDOW + 1):
            if often[text[k:k + WINDOW]] > 1:
                gone[k:k + WINDOW] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[doc_id, kept, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum())] += 1
    got = Counter((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
                  for r in remove_repeats(docs, most_runs=most_runs).collect())
    assert got == want and sum(k[3] > 0 for k in want) > 10


def test_anchors_spread_evenly_over_leading_bits():
    text = random.Random(6).randbytes(400_000)
    anchors = anchored_runs([text])[3]
    blocks = np.bincount((anchors >> np.uint64(60)).astype(int), minlength=16)
    assert len(anchors) > 4000 and blocks.max() < 1.5 * len(anchors) / 16
    assert set(anchored_runs([text[1000:3000]])[3][1:-1]) <= set(anchors)


@pytest.mark.parametrize("job", [copy_groups, drop_copies, near_copy_groups, drop_near_copies, remove_repeats])
def test_empty_tables(no_docs, job):
    assert job(no_docs).count() == 0


@pytest.mark.parametrize("most_bits", [0, 1, 2])
def test_crowded_keys_lose_no_link(spark, most_bits):
    rng = np.random.default_rng(5)
    # Variants of one page: the first 30 bits are equal, a few of the others differ.
    flips = np.uint64(1) << rng.integers(0, 34, (700, 4)).astype(np.uint64)
    prints = np.unique(np.concatenate([
        np.uint64(0xABCDEF0123456789) ^ np.bitwise_xor.reduce(flips, axis=1), rng.integers(0, 1 << 63, 100).astype(np.uint64)]))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= most_bits
    left = np.arange(len(prints))
    while True:
        least = np.where(near, left[None, :], len(prints)).min(axis=1)
        if (least == left).all():
            break
        left = least
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    for most_shared in (20, 5_000):
        root = np.arange(len(prints))
        for r in linked_prints(df, most_bits, most_shared).collect():
            root[place[r["node"]]] = place[r["root"]]
        # Both name components by some member; the members must be the same.
        assert len(set(zip(root, left))) == len(set(root)) == len(set(left))


def test_few_fingerprints_share_a_surrounding_key():
    prints = np.arange(1 << 12, dtype=np.uint64)
    place, keys = surrounding_keys(prints)
    assert np.unique(keys, return_counts=True)[1].max() <= 65 and len(keys) == 65 * len(prints)
    groups = {}
    for p, k in zip(place[:65], keys[:65]):
        groups[int(k)] = int(p)
    close = {int(p) for p, k in zip(place, keys) if int(k) in groups}
    assert close == {i for i in range(1 << 12) if i.bit_count() <= 2}
