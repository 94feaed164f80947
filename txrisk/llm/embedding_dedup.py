"""Group near-duplicate vectors using a small-world graph index per shard.

1. Identical vectors are deduplicated into one node. Nodes are hash-partitioned into shards of
   bounded size, each with its own graph. Nodes connected by high-similarity edges form a cluster
   (the ``clump`` column).
2. Every node queries every shard, one block at a time. Each task first increases its beam width
   until it passes a recall audit against brute force. It emits pairs of clusters rather than pairs
   of vectors, so the beam width does not cap a vector's matches and a large group of
   near-duplicates produces only a few rows.
3. The members of each candidate cluster pair are compared in double precision. This yields each
   vector's match count and a spanning forest for computing connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import as_bytes, map_batches, quoted_col, runs, rebatch_by_key
from txrisk.llm.components import assign_component_ids
from txrisk.llm.linking import UnionFind
from txrisk.llm.small_world import NO_NODE, SmallWorld, compute_layer_sizes
from txrisk.operators.joins import lookup_join
from txrisk.operators.layout import get_shuffle_partitions
from txrisk.storage.scratch import materialize, scratch_scope
from txrisk.storage.shipping import ship_package

# Search tasks receive unit vectors in half precision. This changes cosine similarity by less than
# 0.001, so searches also return candidates within this margin below the threshold.
_DIRECTION_TYPE = np.dtype("<f2")
_PRECISION_MARGIN = 2e-3
_ROWS_PER_BATCH = 128
_CLUSTER_BITS = 24


@dataclass(frozen=True)
class GraphSettings:
    """Settings for indexing and searching shards.

    Every vector queries every shard, so set ``shard_rows`` as high as task memory allows.
    Each search task audits recall on ``audit_queries`` real queries and as many synthetic probes
    at the similarity threshold. It doubles the beam width until both sets reach ``recall``.
    """

    shard_rows: int = 16_384
    links: int = 16
    build_beam: int = 40
    first_beam: int = 8
    recall: float = 0.95
    audit_queries: int = 256
    seed: int = 42


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a matrix.

    Each row is scaled by a power of two to avoid overflow and underflow when squared.
    """
    values = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _decode_unit_vectors(table: pa.Table) -> np.ndarray:
    fp16_values = np.frombuffer(b"".join(as_bytes(table["direction"])), _DIRECTION_TYPE)
    return _l2_normalize(fp16_values.reshape(len(table), -1).astype(np.float32))


def _make_probe_queries(
    vectors: np.ndarray, threshold: float, settings: GraphSettings
) -> np.ndarray:
    """Generate worst-case queries whose cosine similarity to a random node is ``threshold``."""
    rng = np.random.default_rng(settings.seed)
    anchors = vectors[rng.integers(len(vectors), size=settings.audit_queries)]
    noise = rng.normal(size=anchors.shape)
    orthogonal = _l2_normalize(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return _l2_normalize(threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal)


def _measure_recall(
    graph: SmallWorld,
    clusters: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    min_cosine: float,
) -> float:
    """Return the mean per-query recall of the graph search relative to brute force."""
    expected = queries @ graph.vectors.T >= min_cosine
    has_match = expected.any(axis=1)
    if not has_match.any():
        return 1.0
    queries = queries[has_match]
    expected = expected[has_match]
    query_idx, nodes = graph.search(queries, beam_width, min_cosine)
    hits = np.zeros(expected.shape, bool)
    hits[query_idx, clusters[nodes]] = True
    return float(
        np.mean((expected & hits[:, clusters]).sum(axis=1) / expected.sum(axis=1))
    )


def search_with_recall_audit(
    graph: SmallWorld,
    clusters: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    settings: GraphSettings,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return query indices, their matching clusters and the audited recall.

    Falls back to a full scan if the audit still fails once the beam width reaches the shard size.
    """
    min_cosine = threshold - _PRECISION_MARGIN
    samples = queries[: settings.audit_queries], _make_probe_queries(
        graph.vectors, threshold, settings
    )
    beam_width = settings.first_beam
    while True:
        recall = min(
            _measure_recall(graph, clusters, sample, beam_width, min_cosine)
            for sample in samples
        )
        if recall >= settings.recall:
            query_idx, nodes = graph.search(queries, beam_width, min_cosine)
            return query_idx, clusters[nodes], recall
        if beam_width >= len(clusters):
            hits = [
                np.unique(clusters[graph.vectors @ query >= min_cosine])
                for query in queries
            ]
            return (
                np.repeat(np.arange(len(hits)), list(map(len, hits))),
                np.concatenate(hits),
                1.0,
            )
        beam_width *= 2


def _assign_shards(nodes: DataFrame, shard_rows: int) -> DataFrame:
    """Add each node's ``shard``, plus ``first_shard`` and the ``shards`` count for its dimension."""
    nodes = nodes.withColumn("length", F.size("vector"))
    # The unpartitioned window is cheap because there is only one row per distinct dimension.
    shard_ranges = (
        nodes.groupBy("length")
        .agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
        .selectExpr("*", "sum(shards) OVER (ORDER BY length) - shards AS first_shard")
    )
    joined = lookup_join(nodes, materialize(shard_ranges), "length")
    return joined.withColumn(
        "shard", F.expr("first_shard + pmod(xxhash64(node), shards)")
    )


def _build_index(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build a graph index for each shard.

    Adds ``place`` (the node's position in its graph), ``direction`` (its unit vector),
    ``neighbours`` and ``clump`` (its cluster id).
    """

    def build_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        vectors = _l2_normalize(_to_scaled_matrix(table["vector"]))
        graph = SmallWorld.build(vectors, settings.links, settings.build_beam)
        positions = np.arange(len(table))
        union_find = UnionFind(len(table))
        for dst in graph.layers[0].T:
            is_match = (dst != NO_NODE) & (
                (vectors * vectors[dst]).sum(axis=1) >= threshold
            )
            union_find.unite(positions[is_match], dst[is_match])
        neighbours = [
            np.concatenate([layer[pos] for layer in graph.layers if pos < len(layer)])
            for pos in positions
        ]
        clusters = table["shard"].to_numpy() << _CLUSTER_BITS | union_find.roots
        return (
            table.append_column("place", pa.array(positions))
            .append_column(
                "direction", pa.array(map(bytes, vectors.astype(_DIRECTION_TYPE)))
            )
            .append_column("neighbours", pa.array(neighbours, pa.list_(pa.int32())))
            .append_column("clump", pa.array(clusters))
        )

    sharded = _assign_shards(nodes, settings.shard_rows)
    sharded = sharded.select(
        "node", "vector", "copies", "shard", "first_shard", "shards"
    )
    index_fields = "place long, direction binary, neighbours array<int>, clump long"
    by_shard = sharded.repartition(get_shuffle_partitions(nodes), "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        build_graph, f"{sharded.schema.toDDL()}, {index_fields}"
    )


def _load_graph(table: pa.Table, links: int) -> SmallWorld:
    layers = []
    for level, size in enumerate(compute_layer_sizes(len(table), links)):
        adjacency = pc.list_slice(
            table["neighbours"][:size], 2 * links * level, 2 * links * (level + 1)
        )
        layers.append(pc.list_flatten(adjacency).to_numpy().reshape(size, -1))
    return SmallWorld(_decode_unit_vectors(table), layers)


def _find_candidate_pairs(
    index: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return candidate cluster pairs (``low``, ``high``), plus a ``recall``-only row per task."""

    def search_graph(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        queries = queries.sort_by("place")
        graph = _load_graph(nodes, settings.links)
        cluster_offset = nodes["shard"][0].as_py() << _CLUSTER_BITS
        clusters = nodes["clump"].to_numpy() - cluster_offset
        query_idx, hits, recall = search_with_recall_audit(
            graph, clusters, _decode_unit_vectors(queries), threshold, settings
        )
        pairs = np.stack(
            [queries["clump"].to_numpy()[query_idx], cluster_offset + hits]
        )
        low, high = np.unique(np.sort(pairs, axis=0), axis=1).tolist()
        return pa.table(
            {
                "low": pa.array([None, *low], pa.int64()),
                "high": pa.array([None, *high], pa.int64()),
                "recall": np.full(len(low) + 1, recall),
            }
        )

    def group_by_task(*columns: str):
        df = index.selectExpr("place", "direction", "clump", *columns)
        partitioned = df.repartition(get_shuffle_partitions(index), "shard", "block")
        return partitioned.groupBy("shard", "block")

    all_shards_expr = "explode(sequence(first_shard, first_shard + shards - 1))"
    graphs = group_by_task("neighbours", "shard", f"{all_shards_expr} AS block")
    blocks = group_by_task("shard AS block", f"{all_shards_expr} AS shard")
    return graphs.cogroup(blocks).applyInArrow(
        search_graph, "low long, high long, recall double"
    )


def _verify_pair(
    vectors: np.ndarray, copies: np.ndarray, num_left: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the first ``num_left`` rows with the rest and return match counts and roots.

    If there are no other rows, the first ``num_left`` are compared with each other.
    """
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    counts = np.zeros(len(vectors), np.int64)
    union_find = UnionFind(len(vectors))
    right = np.arange(num_left % len(vectors), len(vectors))
    for start in range(0, num_left, _ROWS_PER_BATCH):
        left = np.arange(start, min(start + _ROWS_PER_BATCH, num_left))
        cosines = (
            vectors[left] @ vectors[right[0] :].T / np.outer(norms[left], norms[right])
        )
        is_match = (cosines >= threshold) & (left[:, None] < right)
        counts[left] += is_match @ copies[right]
        counts[right] += copies[left] @ is_match
        rows, columns = np.nonzero(is_match)
        union_find.unite(left[rows], right[columns])
    return counts, union_find.roots


def _verify_candidate_pairs(
    index: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return each matched node's match count (``links``) and root (``other``) per cluster pair."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "pair"):
            copies = rows["copies"].to_numpy()
            is_left = rows["side"].to_numpy() == 0
            counts, roots = np.zeros((2, len(rows)), np.int64)
            for start, end in runs(rows["pair"].to_numpy()):
                vectors = _to_scaled_matrix(rows["vector"][start:end])
                num_left = is_left[start:end].sum()
                pair_counts, pair_roots = _verify_pair(
                    vectors, copies[start:end], num_left, threshold
                )
                counts[start:end], roots[start:end] = pair_counts, start + pair_roots
            nodes = rows["node"].combine_chunks()
            edges = pa.record_batch(
                {"node": nodes, "other": nodes.take(roots), "links": counts}
            )
            yield edges.filter(counts > 0)

    self_pairs = (
        index.groupBy("clump").count().filter("count > 1").select("clump", "clump")
    )
    pairs = (
        candidates.filter("low < high")
        .select("low", "high")
        .distinct()
        .union(self_pairs)
    )
    pairs = materialize(pairs.withColumn("pair", F.xxhash64("low", "high")))
    clusters_expr = "array_distinct(array(low, high))"
    sides = pairs.selectExpr("pair", f"posexplode({clusters_expr}) AS (side, clump)")
    members = sides.join(index.select("clump", "node", "vector", "copies"), "clump")
    by_pair = members.repartition("pair").sortWithinPartitions("pair", "side", "node")
    return map_batches(by_pair, verify_batches, "node string, other string, links long")


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    Two vectors match if the search finds them and their cosine similarity is at least
    ``threshold``. ``n_links`` counts a vector's direct matches, ``component_id`` is the smallest id
    in its connected component, and ``kept`` flags that id. ``audited_recall`` is the minimum recall
    measured across all tasks in the run.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements or
    of different dimensions. The output has one row per input row. Duplicate rows match each other,
    null ids are never flagged as ``kept``, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine threshold must lie above 0 and at most at 1")
    if settings.links < 2 or not 0 < settings.shard_rows < 1 << (_CLUSTER_BITS - 1):
        raise ValueError(f"no graphs can be built with {settings}")
    ship_package(embeddings.sparkSession)
    is_valid = (
        "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) "
        "AND exists(vector, x -> x != 0)"
    )
    digest = (
        "concat_ws('-', hex(xxhash64(vector)), hex(xxhash64(size(vector), vector)))"
    )
    df = embeddings.select(
        quoted_col(id_column).alias("id"), quoted_col(vector_column).alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    df = df.selectExpr("*", f"if({is_valid}, {digest}, NULL) AS node")

    with scratch_scope(embeddings.sparkSession) as persist_result:
        members = materialize(df.drop("vector"))
        nodes = materialize(
            df.filter(is_valid)
            .groupBy("node")
            .agg(
                F.min("id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        index = materialize(_build_index(nodes, threshold, settings))
        candidates = materialize(_find_candidate_pairs(index, threshold, settings))
        [(recall,)] = candidates.selectExpr("coalesce(min(recall), 1D)").collect()
        verified = materialize(_verify_candidate_pairs(index, candidates, threshold))

        match_counts = verified.select("node", "links").union(
            nodes.selectExpr("node", "copies - 1")
        )
        groups = assign_component_ids(nodes, verified.select("node", "other"))
        groups = materialize(
            groups.join(match_counts.groupBy("node").sum("links"), "node")
        )
        component_id = F.coalesce("component_id", "id")
        return persist_result(
            lookup_join(members, groups, "node").select(
                F.col("id").alias(id_column),
                F.coalesce("sum(links)", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
                F.lit(recall).alias("audited_recall"),
            )
        )
