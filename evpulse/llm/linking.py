"""Linking at scale: groups too large for one task, spanning forests inside a task, connected components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evpulse.llm.common import checkpointed
from evpulse.operators.components import components

__all__ = ["components", "forest", "split_groups"]
#: Rows of the list of large groups that may be broadcast; a longer list is joined by shuffle.
BROADCAST_ROWS = 100_000


def split_groups(members: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """Adds ``part`` and ``inner``: each part of a group has about ``2 * limit`` rows at most, and every two members meet.

    A group over ``limit`` is dealt into blocks by a hash of ``member``; each block is an inner part, and so is no pair
    of different blocks. Members of one block meet in their inner part and, besides, wherever their block is paired.
    """
    large = members.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > limit)
    large = checkpointed(large.select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("blocks")))
    large = F.broadcast(large) if large.count() <= BROADCAST_ROWS else large
    dealt = members.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.least("block", "other") * F.col("blocks").cast("long") + F.greatest("block", "other")
    return dealt.withColumn("part", part).withColumn("inner", F.col("block") == F.col("other")).drop("other", "blocks")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b as stars: each linked node with the smallest node it is connected to, itself left out."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]
