"""Compare all members of groups with each other, large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: str, spread: str, weight: Column, most: int) -> DataFrame:
    """`members` with columns block, low and high.

    Members of the same `group`, `low` and `high` are to be compared with each
    other if low = high, else those of different blocks. Together they weigh
    `most` at most, single heavy members aside. `spread` decides a member's block.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.sum(weight) * 2 / most).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    return (members.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(spread), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def comparable(block: np.ndarray) -> np.ndarray:
    """Which pairs of members are to be compared here."""
    if (block == block[0]).all():
        return ~np.eye(len(block), dtype=bool)
    return block[:, None] != block


def smallest_reachable(found: np.ndarray) -> np.ndarray:
    """For each row the lowest row that links lead to."""
    label, (one, two) = np.arange(len(found)), np.nonzero(found)
    while True:
        lower = label.copy()
        np.minimum.at(lower, one, label[two])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
