"""Connected components: inside one task with numpy, and over links of any number with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import pinned


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b as one link from each node to the smallest node of its component."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while True:
        x, y = root[left], root[right]
        apart = x != y
        if not apart.any():
            break
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _nearest(near: DataFrame) -> DataFrame:
    """Every (node, other) with the smallest node among the node and all its others."""
    least = pinned(near.groupBy("node").agg(F.min("other").alias("least")))
    return near.join(least, "node").withColumn("least", F.least("least", "node"))


def stars(links: DataFrame) -> DataFrame:
    """Links (node, other) of any shape as (node, root), the root being the component's smallest node.

    Two steps alternate until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  The number of rounds grows with the logarithm of a component's size.
    """
    flat = pinned(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    sign = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    before, now = None, sign(flat)
    while now != before and now[0]:
        both = flat.union(flat.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _nearest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _nearest(pinned(large.distinct()))
        flat = pinned(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct())
        before, now = now, sign(flat)
    return flat.withColumnRenamed("other", "root")
