"""Values in packs come back byte for byte, and the number of packs depends on bytes alone."""

from __future__ import annotations

import os
import random

from corpusflow.plans.packs import PACK_BYTES, PACK_PREFIX, pack_small_payloads, read_packed, write_packs
from corpusflow.plans.texts import restore_offloaded_payloads


def test_text_messages_come_back(spark, small, scratch):
    rows = pack_small_payloads(spark, small, scratch).collect()
    key = lambda r: (r["topic"], r["partition"], r["offset"])
    want = {key(r): r["value"] for r in restore_offloaded_payloads(spark, small).collect()}
    assert len(rows) == len(want) and {key(r): r["value"] for r in rows} == want
    stored = [r for r in rows if r["value"] is not None]
    assert all(r["size"] == len(r["value"]) and r["pack_uri"].startswith(PACK_PREFIX) for r in stored)
    assert all(r["pack_uri"] is r["start"] is r["size"] is None for r in rows if r["value"] is None)
    assert len({r["pack_uri"] for r in stored}) <= 1 + sum(r["size"] for r in stored) / PACK_BYTES


def test_number_and_size_of_packs(spark, scratch):
    rng, limit = random.Random(2), 1000
    values = [rng.randbytes(rng.choice([0, 1, 30, 400, limit, limit + 1, 5000])) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, body binary").repartition(13)
    rows = read_packed(write_packs(df, "body", scratch, limit), scratch, "again").collect()
    assert {r["id"]: bytes(r["again"]) for r in rows} == dict(enumerate(values))
    packs = {}
    for r in rows:
        packs.setdefault(r["pack_uri"], []).append(r["size"])
    assert all(sum(sizes) <= 2 * limit or len(sizes) == 1 for sizes in packs.values())
    assert len(packs) <= 1 + sum(map(len, values)) / limit
    folder = f"{scratch}/corpus-offload/corpus-texts"
    assert len(os.listdir(folder)) == len(packs)
    assert write_packs(df.where("id < 0"), "body", f"{scratch}/none").count() == 0
