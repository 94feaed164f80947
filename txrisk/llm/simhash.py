"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

Each distinct fingerprint gets a vector of Hamming distances to fixed pivots. By the triangle
inequality, two fingerprints within k bits differ by at most k in every coordinate of that vector.
Pairs with a larger difference are pruned, and only the remaining candidates are verified.

To distribute the work without missing pairs, the 64 bits are split into k + 2 blocks. Fingerprints
within k bits match on at least two blocks, so they share at least one cell. An oversized cell is
refined recursively by splitting its remaining bits into k + 1 blocks, one of which must match.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from txrisk.llm.batches import (
    as_bytes,
    apply_arrow_kernel,
    map_batches,
    quoted_col,
    random_uint64,
    text_or_empty,
    rebatch_by_key,
)
from txrisk.llm.components import assign_component_ids
from txrisk.llm.linking import UnionFind, find_oversized_cells, split_cells_into_tiles
from txrisk.operators.joins import lookup_join
from txrisk.storage.scratch import materialize, scratch_scope

_HASH_SEED = 42
_PIVOTS = random_uint64(seed=7, count=32)
_MATCHING_BLOCKS = 2
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a UTF-8 text, or 0 if it has no words.

    The text is ASCII-lowercased and split on ASCII whitespace. A text shorter than
    ``shingle_words`` words forms one shingle. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    counts, num_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * counts > num_shingles), "little", signed=True)


def with_simhash(
    df: DataFrame, text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``simhash`` column computed over the full text, treating nulls as empty."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [simhash(text, shingle_words) for text in as_bytes(texts)]

    fingerprint = apply_arrow_kernel(
        df, compute_fingerprints, "long", text_or_empty(text_column)
    )
    return df.withColumn("simhash", fingerprint)


def link_by_pivots(
    tiles: np.ndarray, fingerprints: np.ndarray, most_bits: int
) -> UnionFind:
    """Union the unsigned fingerprints that share a tile and differ in at most ``most_bits`` bits.

    The pivot distance table is sorted by tile and first coordinate. Each row is compared with
    subsequent rows until the tile ends or that coordinate alone rules out the rest.
    """
    table = np.bitwise_count(fingerprints[:, None] ^ _PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], tiles))
    tiles = tiles[order]
    fingerprints = fingerprints[order]
    table = table[order]
    forest = UnionFind(len(order))
    rows = np.arange(len(order))
    for offset in range(1, len(order)):
        rows = rows[rows + offset < len(order)]
        in_range = table[rows + offset, 0] - table[rows, 0] <= most_bits
        rows = rows[in_range & (tiles[rows] == tiles[rows + offset])]
        if not len(rows):
            break
        candidates = rows[
            np.abs(table[rows] - table[rows + offset]).max(axis=1) <= most_bits
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        verified = candidates[distances <= most_bits]
        forest.unite(order[verified], order[verified + offset])
    return forest


def _build_block_masks(most_bits: int) -> list[int]:
    """Return a signed 64-bit mask for each block combination that near-duplicates may match on."""
    num_blocks = most_bits + _MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, _MATCHING_BLOCKS)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refined_masks_expr(num_blocks: int) -> str:
    """Build a SQL expression for an array of masks that each extend ``mask`` by one block.

    The unset bits of ``mask`` are assigned round-robin to ``num_blocks`` blocks.
    """
    unset_bits = "filter(sequence(0, 63), place -> getbit(mask, place) = 0)"
    block_bits = f"filter({unset_bits}, (place, turn) -> turn % {num_blocks} = block)"
    refined_mask = (
        f"aggregate({block_bits}, mask, (bits, place) -> bits | shiftleft(1L, place))"
    )
    return f"transform(sequence(0, {num_blocks - 1}), block -> {refined_mask})"


def assign_hamming_tiles(
    nodes_df: DataFrame, most_bits: int, part_rows: int
) -> DataFrame:
    """Return (``node``, ``tile``) rows such that fingerprints within ``most_bits`` share a tile.

    Tiling replicates a cell once per part, while refining replicates it once per block. Cells are
    refined as long as that is clearly cheaper, which avoids a cost quadratic in the cell size.
    """
    num_blocks = most_bits + 1
    exceeds_limit = f"coalesce(parts, 1) > {2 * num_blocks}"
    should_refine = F.expr(f"{exceeds_limit} AND bit_count(~mask) >= {num_blocks}")
    masks = ", ".join(f"{mask}L" for mask in _build_block_masks(most_bits))
    members_df = nodes_df.selectExpr("node", f"explode(array({masks})) AS mask")
    tile_dfs = []
    while True:
        members_df = members_df.selectExpr("*", "xxhash64(mask, node & mask) AS cell")
        oversized_df = find_oversized_cells(members_df, part_rows)
        members_df = lookup_join(members_df, oversized_df, "cell")
        tile_dfs.append(split_cells_into_tiles(members_df.filter(~should_refine)))
        if oversized_df.filter(exceeds_limit).isEmpty():
            return reduce(DataFrame.union, tile_dfs)
        refined_mask = f"explode({_refined_masks_expr(num_blocks)}) AS mask"
        members_df = materialize(
            members_df.filter(should_refine).selectExpr("node", refined_mask)
        )


def find_hamming_edges(
    df: DataFrame, most_bits: int = 3, part_rows: int = 1_024
) -> DataFrame:
    """Return near-duplicate edges between distinct fingerprints (``node``).

    The edges form the same connected components as all pairs within ``most_bits``. A task compares
    at most about ``2 * part_rows`` fingerprints with each other and emits a spanning forest of the
    matches.
    """
    if not 0 <= most_bits <= 64 - _MATCHING_BLOCKS:
        raise ValueError(f"fingerprints cannot be linked at {most_bits} differing bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            hashes = batch["node"].to_numpy()
            forest = link_by_pivots(
                batch["tile"].to_numpy(), hashes.view(np.uint64), most_bits
            )
            members, roots = forest.spanning_links()
            yield pa.record_batch({"node": hashes[members], "other": hashes[roots]})

    tiles_df = assign_hamming_tiles(df, most_bits, part_rows)
    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return map_batches(partitioned_df, find_edges, "node long, other long")


def _assign_components(hashes_df: DataFrame, most_bits: int) -> DataFrame:
    """Add ``root`` and ``component_id`` to a materialized DataFrame of ``id`` and ``node``."""
    with scratch_scope(hashes_df.sparkSession) as persist:
        nodes_df = materialize(
            hashes_df.groupBy("node").agg(F.min("id").alias("first_id"))
        )
        groups_df = persist(
            assign_component_ids(nodes_df, find_hamming_edges(nodes_df, most_bits))
        )
    return lookup_join(hashes_df, groups_df, "node")


def group_by_simhash(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    most_bits: int = 3,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within Hamming distance ``most_bits`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0, which is
    treated like any other. Each input row produces one output row, including duplicates, and other
    columns are ignored. ``component_id`` is null only if all ids in the component are null.
    """
    texts_df = df.select(
        quoted_col(id_column).alias("id"), quoted_col(text_column).alias("text")
    )
    hashes_df = with_simhash(texts_df, shingle_words=shingle_words).selectExpr(
        "id", "simhash AS node"
    )
    return _assign_components(materialize(hashes_df), most_bits).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    most_bits: int = 3,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each ``group_by_simhash`` group.

    Null ids sort last. Ties on id are broken by a hash of all columns, and identical rows are
    deduplicated.
    """
    values = [quoted_col(name).cast("string") for name in df.columns]
    row_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    ranked_df = df.select(
        F.struct(
            quoted_col(id_column).isNull().alias("unnamed"),
            quoted_col(id_column).alias("id"),
            row_hash.alias("content"),
        ).alias("rank"),
        quoted_col(text_column).alias("text"),
        F.struct("*").alias("original"),
    )
    with scratch_scope(df.sparkSession) as persist:
        hashes_df = with_simhash(ranked_df, shingle_words=shingle_words)
        hashes_df = materialize(
            hashes_df.selectExpr("rank", "rank.id", "simhash AS node")
        )
        groups = _assign_components(hashes_df, most_bits).groupBy("root")
        min_keys_df = persist(
            groups.agg(F.min("rank").cast("string").alias("key")).select("key")
        )
    # A string key needs no cast in the join, so deduplication and the join share one shuffle.
    deduped_df = ranked_df.selectExpr("string(rank) AS key", "original").dropDuplicates(
        ["key"]
    )
    return deduped_df.join(min_keys_df, "key").select("original.*")
