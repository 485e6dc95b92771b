"""Mix the sources of a corpus to target sizes by balanced sampling.

A source's target over its size says how often each of its documents is expected in the mix.  The whole part
of that number is taken outright; the fraction is a chance.  The cube method turns the chances into yes or no
and keeps two totals where they are, documents and words: it moves the chances of three documents at a time
along the direction that changes neither total until one of them reaches zero or one.  Blocks of documents do
this independently, and the one or two that each leaves open meet in the next, smaller level.

In a source of several blocks two things keep the words on target.  Its longest documents are settled first, and
the chances of all others make up for what that adds or takes off.  One block waits for the last level, so that
documents of every size are left there to weigh up the last open ones.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import WORD, pinned, table

_CLOSE = 1e-9


def shares(sizes: dict[str | None, int], weights=(1, 2, 3), most: float = 3.0) -> dict[str | None, float]:
    """Target words of each source: all words, shared by weight, at most ``most`` times a source's size.

    Sources take the weights in turn, in code point order with null last.  What a full source can't take is
    shared among the others in the same way.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets, left, open_ = {}, float(sum(sizes.values())), set(ordered)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else weight[s] * unit
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def _corrected(taken: np.ndarray, free: np.ndarray, weight: np.ndarray, off: float, low=0.0, high=0.0) -> np.ndarray:
    """Flip few of the ``free`` documents to bring ``off``, the words above target, between ``low`` and ``high``."""
    def miss(off):
        return np.maximum(np.maximum(low - off, off - high), 0)

    while free.any():
        change = (1 - 2 * taken) * weight
        after = np.where(free, miss(off + change), np.inf)
        best = int(after.argmin())
        if after[best] >= miss(off) - 0.5:
            break
        off += change[best]
        taken[best] = 1 - taken[best]
    return taken


def balance(chances: list[float], sizes: list[int], rng: random.Random, land: bool) -> list[float]:
    """Move chances to 0 or 1 with their sum and their size-weighted sum unchanged.

    At most two stay open, mostly large ones that nothing weighs up.  ``land`` closes those too; what that
    adds to the words or takes off is made good by the fewest other documents.
    """
    before, chances, open_ = np.array(chances, float), list(chances), []
    for k in range(len(chances)):
        if not _CLOSE < chances[k] < 1 - _CLOSE:
            chances[k] = float(round(chances[k]))
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[i] for i in open_)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - chances[i] if w > 0 else chances[i]) / abs(w) for i, w in zip(open_, way) if w)
        down = min((chances[i] if w > 0 else 1 - chances[i]) / abs(w) for i, w in zip(open_, way) if w)
        step = up if rng.random() * (up + down) < down else -down
        for i, w in zip(open_, way):
            chances[i] += step * w
            if not _CLOSE < chances[i] < 1 - _CLOSE:
                chances[i] = float(round(chances[i]))
        open_ = [i for i in open_ if 0 < chances[i] < 1]
    if not land:
        return chances
    free, weight = (before > _CLOSE) & (before < 1 - _CLOSE), np.array(sizes, float)
    taken = np.round(chances)
    off = float(((taken - np.where(free, before, taken)) * weight).sum())
    return _corrected(taken, free, weight, off).tolist()


def settle_longest(chance: float, sizes: list[int], others: int, rng: random.Random) -> list[float]:
    """Take or leave the longest documents of a source, all with one chance, before its other documents.

    The others hold ``others`` words and have the same chance.  What they can't make up for by taking all or
    none of them is made good among the longest.
    """
    weight = np.array(sizes, float)
    taken = np.array([float(rng.random() < c) for c in balance([chance] * len(sizes), sizes, rng, land=False)])
    free = np.full(len(sizes), _CLOSE < chance < 1 - _CLOSE)
    off = float(((taken - chance) * weight).sum())
    return _corrected(taken, free, weight, off, (chance - 1) * others, chance * others).tolist()


def mix_sources(
    docs: DataFrame, weights=(1, 2, 3), most: float = 3.0, seed: int = 17, block_rows: int = 2000,
) -> DataFrame:
    """How often the mix takes each document.

    One row per different (doc_id, source, text): ``content`` (a hash of the text), ``rows`` (how many equal
    rows there are, all treated alike), ``size`` in words, ``source_size``, ``target`` and ``copies``, from 0
    to ``most``.  A null text has no words, a null source is a source.  The choice depends on the rows and
    ``seed`` only, so a rerun agrees.  The totals per source pass through the driver: a mix gives each source a
    weight, and so has a list of them anyway.
    """
    text = F.coalesce("text", F.lit(""))
    units = pinned(
        docs.select("doc_id", "source", F.xxhash64("text").alias("content"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"))
        .groupBy("doc_id", "source", "content", "size").agg(F.count("*").alias("rows")))
    totals = {r["source"]: r for r in units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("words"), F.count("*").alias("n")).collect()}
    targets = shares({s: r["words"] for s, r in totals.items()}, weights, most)
    known = docs.sparkSession.createDataFrame(
        [(s, r["words"], targets[s], targets[s] / r["words"] if r["words"] else 0.0, -(-r["n"] // block_rows))
         for s, r in totals.items()],
        "known string, source_size long, target double, ratio double, blocks long")
    whole = F.floor(F.col("ratio") + _CLOSE)
    pending = (
        units.join(known, F.col("source").eqNullSafe(F.col("known"))).drop("known")
        .withColumns({"copies": whole, "chance": F.greatest(F.col("ratio") - whole, F.lit(0.0))}).drop("ratio"))
    columns = pending.schema

    def large_first(block: pa.Table) -> pa.Table:
        return block.sort_by([("size", "descending"), ("content", "ascending"), ("doc_id", "ascending")])

    def with_column(block: pa.Table, name: str, values) -> pa.Table:
        at = block.schema.get_field_index(name)
        return block.set_column(at, block.schema.field(at), [pa.array(values, block.schema.field(at).type)])

    def chance_of(key: tuple) -> random.Random:
        return random.Random(f"{seed} {tuple(k.as_py() for k in key)}")

    def longest(key: tuple, block: pa.Table) -> pa.Table:
        block = large_first(block)
        sizes = pc.multiply(block["size"], block["rows"]).to_pylist()
        others = block["source_size"][0].as_py() - sum(sizes)
        return with_column(block, "chance", settle_longest(block["chance"][0].as_py(), sizes, others, chance_of(key)))

    def flight(key: tuple, block: pa.Table) -> pa.Table:
        blocks = block["blocks"][0].as_py()
        if blocks == 1 or key[1].as_py() > 0:
            block = large_first(block)  # so that small ones are left for the end
            sizes = pc.multiply(block["size"], block["rows"]).to_pylist()
            block = with_column(block, "chance", balance(block["chance"].to_pylist(), sizes, chance_of(key), land=blocks == 1))
        return with_column(block, "blocks", [-(-2 * blocks // block_rows)] * block.num_rows)

    blocks, settled = max((-(-r["n"] // block_rows) for r in totals.values()), default=0), []
    if blocks > 1:
        # Fewer than block_rows documents can each hold more than that part of their source.
        words = F.col("size") * F.col("rows")
        long = (F.col("blocks") > 1) & (words * block_rows > F.col("source_size"))
        done = pinned(pending.where(long).groupBy("source").applyInArrow(longest, columns))
        settled.append(done)
        gone = done.groupBy(F.col("source").alias("known")).agg(
            F.sum(words).alias("words"), F.sum(words * F.col("chance")).alias("taken"))
        left = F.col("source_size") - F.col("words")
        chance = F.least(F.greatest((F.col("chance") * F.col("source_size") - F.col("taken")) / left, F.lit(0.0)), F.lit(1.0))
        pending = (
            pending.where(~long).join(F.broadcast(gone), F.col("source").eqNullSafe(F.col("known")), "left")
            .withColumn("chance", F.when(left > 0, chance).otherwise(F.col("chance"))).select(columns.names))
    # Blocks are ranges of one hash, so the first one keeps its documents from level to level.
    place = F.pmod(F.xxhash64("doc_id", "content", F.lit(seed)), F.lit(1 << 31))
    while blocks:
        block = F.shiftright(place * F.col("blocks"), 31)
        done = pinned(pending.groupBy("source", block.alias("block")).applyInArrow(flight, columns))
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~open_))
        pending = done.where(open_)
        blocks = -(-2 * blocks // block_rows) if blocks > 1 else 0
    result = pending
    for part in settled:
        result = result.union(part)
    return result.withColumn("copies", (F.col("copies") + F.col("chance")).cast("int")).drop("chance", "blocks")


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    taken = mix_sources(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("content").alias("__content"), "copies")
    same = (F.xxhash64("text") == F.col("__content")) & F.col("doc_id").eqNullSafe(F.col("__id")) \
        & F.col("source").eqNullSafe(F.col("__source"))
    times = F.explode(F.sequence(F.lit(1), taken["copies"]))
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns], times.alias("__time")).drop("__time")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    mixed = mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")
