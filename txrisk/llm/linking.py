"""Pairwise comparison within cells, using bounded-size tasks without materializing all pairs."""

import numpy as np
from pyspark.sql import DataFrame

from txrisk.operators.joins import lookup_join
from txrisk.storage.scratch import materialize


def find_oversized_cells(members_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Return each ``cell`` larger than ``rows_per_part``, with the number of ``parts`` it needs."""
    oversized_df = members_df.groupBy("cell").count().filter(f"count > {rows_per_part}")
    return materialize(
        oversized_df.selectExpr("cell", f"ceil(count / {rows_per_part}) AS parts")
    )


def split_cells_into_tiles(members_df: DataFrame) -> DataFrame:
    """Hash-partition each cell into ``parts`` (1 if null) and assign a ``tile`` per pair of parts."""
    return members_df.selectExpr(
        "node",
        "cell",
        "pmod(xxhash64(node), coalesce(parts, 1)) AS own",
        "explode(sequence(0L, coalesce(parts, 1) - 1)) AS other",
    ).selectExpr(
        "node", "xxhash64(cell, least(own, other), greatest(own, other)) AS tile"
    )


def assign_tiles(members_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Map ``(node, cell)`` rows to ``(node, tile)`` rows.

    Any two nodes in a cell share a tile. A cell with at most ``rows_per_part`` nodes forms a single
    tile. Larger cells are split into parts of about that size, with one tile per pair of parts.
    """
    return split_cells_into_tiles(
        lookup_join(members_df, find_oversized_cells(members_df, rows_per_part), "cell")
    )


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each member to the minimum of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        roots = self.roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        self.roots = roots

    def spanning_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges of a spanning forest as arrays of non-root members and their roots."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]
