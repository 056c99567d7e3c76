"""Tiled pairwise comparison that keeps task size bounded for groups of any size.

Each group is split into numbered blocks. A tile is one or two blocks, and a task holds only one tile at a time.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import register_modules_by_value

register_modules_by_value(__name__)


def assign_tree_tiles(members: DataFrame) -> DataFrame:
    """Add a ``tile`` column that pairs each ``block`` with its parent in a binary tree of ``blocks`` nodes.

    Each row is replicated to at most three tiles. In a group of one or two blocks, every pair of rows shares a tile.
    """
    block = F.col("block").cast("long")
    return members.withColumn(
        "tile", F.explode(F.array(block, 2 * block + 1, 2 * block + 2))
    ).filter("tile < blocks")


def assign_block_pair_tiles(members: DataFrame, limit_col: str = "blocks") -> DataFrame:
    """Add a ``tile`` column that pairs each block numbered below ``limit_col`` with itself and every other block."""
    block = F.col("block").cast("long")
    num_tiles = F.when(block < F.col(limit_col), F.col("blocks")).otherwise(
        F.col(limit_col)
    )
    paired = members.filter(F.col(limit_col) > 0).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return paired.withColumn(
        "tile", F.least(block, "tile") * F.col("blocks") + F.greatest(block, "tile")
    )


def min_reachable_ids(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id reachable from each member of a tile, given a symmetric adjacency matrix."""
    min_ids = ids
    for _ in ids:
        propagated = np.minimum(
            min_ids, np.where(adjacency, min_ids, min_ids.max()).min(axis=1)
        )
        if np.array_equal(propagated, min_ids):
            break
        min_ids = propagated
    return min_ids
