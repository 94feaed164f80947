"""Text fingerprints that embed edit distance into Hamming distance (the CGK embedding).

At each step, a random walk emits the current character and advances if the random bit for that step
and character is set. All texts use the same bits. After an edit, the walks over two texts diverge
until they realign by chance, so k edits change about k squared steps (Chakraborty et al.,
"Streaming algorithms for embedding and computing edit distance in the low distance regime", 2016).

A fingerprint samples four bits at each of up to 256 evenly spaced steps of the walk. Its format is
``LL:`` followed by one hex digit per sample, where 2 ** LL is the sampling interval. LSH bands over
the samples generate candidate pairs, which are verified by exact edit distance. Walks rarely
realign after many edits, so corpus-wide searches also use candidates from ``edit_bands``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import (
    as_texts,
    apply_arrow_kernel,
    map_batches,
    splitmix64,
    quoted_col,
    compute_offsets,
    random_uint64,
    concat_ranges,
    runs,
    text_or_empty,
    rebatch_by_key,
)
from txrisk.llm.components import assign_component_ids, connected_components
from txrisk.llm.edit_bands import EditLimit, grams
from txrisk.llm.edit_screen import pair_counts, screened_links, sketched
from txrisk.llm.linking import UnionFind, assign_tiles
from txrisk.operators.joins import lookup_join
from txrisk.storage.scratch import materialize, scratch_scope

_NUM_SAMPLES = 256
_HEADER_LENGTH = len("00:")
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_POSITION_WEIGHTS = random_uint64(seed=0, count=_NUM_SAMPLES).view(np.int64)
# The random bits repeat after this many steps, far more than the offset between walks that realign.
_PERIOD = 2_048
# Walks are vectorized only while enough remain active to amortize the NumPy overhead.
_MIN_VECTORIZED_WALKS = 32
_PAIR_BUCKETS = 512
_FILTER_NGRAM_SIZE = 4
# Below this edit limit, the n-gram filter costs about as much as computing the distance.
_FILTER_MIN_EDITS = 128
_MIN_VECTORIZED_DIAGONALS = 4
_MIN_VECTORIZED_PAIRS = 4
_STRIDES = (4, 32, 256)
_CHARACTERS_PER_BATCH = 1_000_000
_SLICE_BYTES = 12 * 1024 * 1024
# Number of sketches that fit in a tile in place of one full text.
_SKETCHES_PER_TEXT = 32


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_code_points(text: str) -> np.ndarray:
    codes = _code_points(text)
    return (codes ^ (codes >> 8)).astype(np.uint8)


@dataclass(frozen=True)
class EditEmbedding:
    """A seeded CGK embedding. Fingerprints are comparable only if they use the same seed."""

    seed: int = 42
    bands: int = 24
    band_samples: int = 10

    @cached_property
    def coins(self) -> np.ndarray:
        """Random bits, indexed by step and character, that decide whether the walk advances."""
        return (
            (random_uint64(self.seed, _PERIOD * 256) & 1)
            .astype(bool)
            .reshape(_PERIOD, 256)
        )

    @cached_property
    def _stays(self) -> np.ndarray:
        """Number of steps spent on a character, indexed by ``arrival_step << 8 | character``."""
        steps = np.arange(2 * _PERIOD)[:, None]
        advance_steps = np.where(np.tile(self.coins, (2, 1)), steps, 2 * _PERIOD)
        repeats = np.minimum.accumulate(advance_steps[::-1])[::-1] - steps + 1
        return repeats[:_PERIOD].astype(np.uint8).ravel()

    @cached_property
    def _band_places(self) -> list[np.ndarray]:
        """The sample positions in each band, indexed by the number of samples.

        Each band takes the first positions in its own fixed random order, so texts of similar
        length mostly use the same positions.
        """
        priorities = random_uint64(self.seed + 1, self.bands * _NUM_SAMPLES).reshape(
            self.bands, -1
        )
        orders = (
            priorities[:, :count].argsort(axis=1) for count in range(_NUM_SAMPLES + 1)
        )
        return [order[:, : self.band_samples].copy() for order in orders]

    def walks(self, texts: list[str]) -> list[np.ndarray]:
        """Return, for each text, the number of times its walk emits each character."""
        offsets = compute_offsets(texts)
        wrap_mask = (_PERIOD << 8) - 1
        buffer = np.concatenate([np.zeros(0, np.uint8), *map(_hash_code_points, texts)])
        longest_first = np.argsort(-np.diff(offsets))
        pos = offsets[:-1][longest_first]
        ends = offsets[1:][longest_first].tolist()
        rows = np.zeros(len(texts), np.int64)
        num_active = len(texts)
        while num_active >= _MIN_VECTORIZED_WALKS:
            pos, rows = pos[:num_active], rows[:num_active]
            for _ in range(ends[num_active - 1] - pos[-1]):
                buffer[pos] = repeats = self._stays.take(rows + buffer.take(pos))
                rows += repeats * np.int64(256)
                rows &= wrap_mask
                pos += 1
            num_active -= 1

        table = self._stays.tobytes()
        for start, end, row in zip(pos[:num_active].tolist(), ends, rows.tolist()):
            tail_repeats = bytearray()
            for column in buffer[start:end].tobytes():
                tail_repeats.append(count := table[row + column])
                row = (row + 256 * count) & wrap_mask
            buffer[start:end] = np.frombuffer(tail_repeats, np.uint8)
        return np.split(buffer, offsets[1:])[:-1]

    def fingerprints(self, texts: list[str]) -> list[str]:
        results = []
        for text, repeats in zip(texts, self.walks(texts)):
            end_steps = np.cumsum(repeats, dtype=np.int64)
            length = int(end_steps[-1]) if text else 0
            level = (max(length - 1, 0) // _NUM_SAMPLES).bit_length()
            steps = np.arange(0, length, 1 << level)
            sampled_codes = _code_points(text)[
                end_steps.searchsorted(steps, side="right")
            ]
            bits = (
                splitmix64((steps << 21 | sampled_codes).view(np.uint64) + self.seed)
                >> 60
            )
            results.append(f"{level:02d}:{_HEX_DIGITS[bits].tobytes().decode()}")
        return results

    def band_keys(self, fingerprint: str) -> set[int]:
        """Return a key per band at both the fingerprint's sampling interval and twice that.

        The doubled interval allows matches with slightly longer texts.
        """
        level = int(fingerprint[:2])
        digits = np.frombuffer(fingerprint[_HEADER_LENGTH:].encode(), "u1")
        keys = set()
        for key_level, samples in (level, digits), (level + 1, digits[::2]):
            terms = _POSITION_WEIGHTS[: len(samples)] * samples
            keys.update(
                (
                    terms[self._band_places[len(samples)]].sum(axis=1) + key_level
                ).tolist()
            )
        return keys


# A single walk may never realign after an early edit, and adding bands does not recover that recall.
INDEPENDENT_WALKS = tuple(EditEmbedding(seed, bands=8) for seed in (42, 44, 46))


def _common_prefix_length(left: str, right: str, left_pos: int, right_pos: int) -> int:
    """Return the common prefix length from the given positions, using galloping search."""
    max_length = min(len(left) - left_pos, len(right) - right_pos)
    length = 0
    size = 1
    while size := min(size, max_length - length):
        if left.startswith(
            right[right_pos + length : right_pos + length + size], left_pos + length
        ):
            length, size = length + size, 2 * size
        else:
            size //= 2
    return length


def edit_distance(left: str, right: str, most_edits: int) -> int | None:
    """Return the Levenshtein distance (Ukkonen's algorithm), or None if above ``most_edits``."""
    target = len(right) - len(left)
    if abs(target) > most_edits:
        return None
    frontier = {0: -1}
    for edits in range(most_edits + 1):
        prev_frontier, frontier = frontier, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            pos = max(
                prev_frontier.get(diagonal, -2) + 1,
                prev_frontier.get(diagonal + 1, -2) + 1,
                prev_frontier.get(diagonal - 1, -1),
            )
            pos = min(pos, len(left), len(right) - diagonal)
            frontier[diagonal] = pos + _common_prefix_length(
                left, right, pos, pos + diagonal
            )
        if frontier.get(target) == len(left):
            return edits
    return None


def within_edits(left: str, right: str, most_edits: int) -> bool:
    """Return whether the edit distance is at most ``most_edits``.

    Vectorized across diagonals to handle large edit limits.
    """
    target = len(right) - len(left)
    center = most_edits + 1
    if abs(target) > most_edits:
        return False
    # Terminate each text with a sentinel that never matches.
    left_codes = np.append(_code_points(left), -1)
    right_codes = np.append(_code_points(right), -2)
    frontier = np.full(2 * center + 1, -2)
    frontier[center] = -1
    for edits in range(most_edits + 1):
        low = max(-edits, -len(left), target - most_edits + edits)
        high = min(edits, len(right), target + most_edits - edits)
        diagonals = np.arange(low, high + 1)
        window = frontier[center + low - 1 : center + high + 2]
        pos = np.maximum(np.maximum(window[1:-1], window[2:]) + 1, window[:-2])
        pos = np.minimum(np.minimum(pos, len(left)), len(right) - diagonals)
        active = (left_codes[pos] == right_codes[pos + diagonals]).nonzero()[0]
        while len(active) >= _MIN_VECTORIZED_DIAGONALS:
            pos[active] = next_pos = pos[active] + 1
            active = active[
                left_codes[next_pos] == right_codes[next_pos + diagonals[active]]
            ]
            if len(active) == len(next_pos):
                break
        for i, start in zip(active.tolist(), pos[active].tolist()):
            pos[i] += _common_prefix_length(left, right, start, start + low + i)
        window[1:-1] = pos
        if frontier[center + target] == len(left):
            return True
    return False


def batch_within_edits(
    text: str, candidates: list[str], most_edits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for ``text`` against each candidate, vectorized across pairs."""
    if len(candidates) < _MIN_VECTORIZED_PAIRS:
        return np.fromiter(
            map(within_edits, repeat(text), candidates, most_edits.tolist()), bool
        )
    lengths = np.diff(compute_offsets(candidates))
    center = int(most_edits.max()) + 1
    starts = np.cumsum(lengths + 1) - lengths - 1
    targets = lengths - len(text)
    padding = " " * _STRIDES[-1]
    left, right = (
        _code_points(" ".join([*texts, padding])).astype(np.int32)
        for texts in ([text], candidates)
    )
    # Terminate each text with a sentinel that never matches.
    left[len(text)], right[starts + lengths] = -1, -2
    views = [
        [sliding_window_view(codes, stride) for codes in (left, right)]
        for stride in _STRIDES
    ]
    frontier = np.full((len(candidates), 2 * center + 1), -2)
    found = np.zeros(len(candidates), bool)
    frontier[:, center] = -1
    for edits in range(center):
        low = np.maximum(max(-edits, -len(text)), targets - most_edits + edits)
        high = np.minimum(np.minimum(edits, lengths), targets + most_edits - edits)
        widths = np.where(found | (high < low), 0, high - low + 1)
        pairs = np.arange(len(candidates)).repeat(widths)
        diagonals = concat_ranges(low, widths)
        flat_idx = pairs * frontier.shape[1] + center + diagonals
        shifts = starts[pairs] + diagonals
        pos = np.maximum(frontier.take(flat_idx), frontier.take(flat_idx + 1)) + 1
        pos = np.maximum(pos, frontier.take(flat_idx - 1))
        pos = np.minimum(np.minimum(pos, len(text)), lengths[pairs] - diagonals)
        active = (left.take(pos) == right.take(pos + shifts)).nonzero()[0]
        for left_windows, right_windows in chain(views, repeat(views[-1])):
            if not len(active):
                break
            matches = (
                left_windows[pos[active]] == right_windows[pos[active] + shifts[active]]
            )
            all_match = matches.all(axis=1)
            pos[active] += np.where(all_match, matches.shape[1], matches.argmin(axis=1))
            active = active[all_match]
        frontier.put(flat_idx, pos)
        found[pairs[(pos == len(text)) & (diagonals == targets[pairs])]] = True
        if found.all():
            break
    return found


def likeness(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints as the fraction (0 to 1) of matching walk steps.

    Samples are compared at the coarser of the two sampling intervals. Steps present in only one
    walk count as mismatches, and the score is corrected for random 4-bit hash collisions.
    """

    def align_samples(fingerprint: Column, other: Column) -> Column:
        level_diff = other.substr(1, 2).cast("int") - fingerprint.substr(1, 2).cast(
            "int"
        )
        gap = F.ceil(F.least(F.pow(F.lit(2), level_diff), F.lit(_NUM_SAMPLES))) - 1
        pattern = F.concat(F.lit("(.).{0,"), gap.cast("string"), F.lit("}"))
        digits = F.substr(fingerprint, F.lit(_HEADER_LENGTH + 1))
        downsampled = F.regexp_replace(digits, pattern, F.lit("$1"))
        return F.when(level_diff > 0, downsampled).otherwise(digits).cast("binary")

    def compute_match_rate(pair: Column) -> Column:
        left_samples = pair["one"]
        right_samples = pair["other"]
        count = F.greatest(F.length(left_samples), F.length(right_samples), F.lit(1))
        matches = F.filter(
            F.sequence(F.lit(1), count),
            lambda pos: left_samples.substr(pos, F.lit(1))
            == right_samples.substr(pos, F.lit(1)),
        )
        return F.size(matches) / count

    # Wrap the pair in a single-element array so the samples are evaluated once, not per step.
    aligned = F.struct(
        align_samples(left, right).alias("one"),
        align_samples(right, left).alias("other"),
    )
    match_rate = F.transform(F.array(aligned), compute_match_rate)[0]
    corrected_rate = F.greatest((16 * match_rate - 1) / 15, F.lit(0.0))
    return F.when(left == right, 1.0).when(left != right, corrected_rate)


def with_edit_fingerprint(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` column computed over the full text.

    Identical texts get identical fingerprints. Null is treated as the empty string.
    """

    def compute_fingerprints(texts: pa.Array) -> list[str]:
        return embedding.fingerprints(as_texts(texts))

    text = text_or_empty(text_column)
    fingerprint = apply_arrow_kernel(
        docs, compute_fingerprints, "string", text, slice_bytes=_SLICE_BYTES
    )
    return docs.withColumn("fingerprint", fingerprint)


def compare_texts(
    pairs: DataFrame,
    left_column: str,
    right_column: str,
    most_edits: int = 32,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Compare two text columns, such as document versions, by fingerprint and edit distance.

    Adds ``left_fingerprint``, ``right_fingerprint``, ``likeness`` (their similarity), ``candidate``
    (whether they share a band) and ``edit_distance`` (set for candidates within ``most_edits``).
    Each row is compared independently, without truncation. Null is treated as the empty string.
    """

    def compare_batch(left_array: pa.Array, right_array: pa.Array) -> list[tuple]:
        left_texts = as_texts(left_array)
        right_texts = as_texts(right_array)
        fingerprints = embedding.fingerprints(left_texts + right_texts)
        results = []
        for left, right, *pair in zip(
            left_texts, right_texts, fingerprints, fingerprints[len(left_texts) :]
        ):
            is_candidate = not set.isdisjoint(*map(embedding.band_keys, pair))
            distance = edit_distance(left, right, most_edits) if is_candidate else None
            results.append((*pair, is_candidate, distance))
        return results

    schema = "struct<left: string, right: string, candidate: boolean, distance: int>"
    texts = text_or_empty(left_column), text_or_empty(right_column)
    result = apply_arrow_kernel(
        pairs, compare_batch, schema, *texts, slice_bytes=_SLICE_BYTES
    )
    return pairs.withColumns(
        {
            "left_fingerprint": result["left"],
            "right_fingerprint": result["right"],
            "candidate": result["candidate"],
            "edit_distance": result["distance"],
        }
    ).withColumn(
        "likeness", likeness(F.col("left_fingerprint"), F.col("right_fingerprint"))
    )


def _redundant_pair_mask(buckets: list[list[int]]) -> np.ndarray:
    """Flag pairs that share a bucket with a lower key than the first one common to the tile."""
    keys, columns, counts = np.unique(
        np.hstack(buckets), return_inverse=True, return_counts=True
    )
    membership = np.zeros((len(buckets), len(keys)), bool)
    membership[np.repeat(np.arange(len(buckets)), list(map(len, buckets))), columns] = (
        True
    )
    lower_buckets = membership[:, np.flatnonzero(counts[: counts.argmax()] > 1)].astype(
        np.float32
    )
    return lower_buckets @ lower_buckets.T > 0


def _cluster_by_edit_distance(
    texts: list[str], limit: EditLimit, buckets: list[list[int]], bands: list[list[int]]
) -> UnionFind:
    """Cluster texts that share a band and are within the edit ``limit``.

    Count filtering prunes most pairs. Already connected pairs are skipped, so the most likely match
    is verified first, on its own. Pairs sharing several ``buckets`` are handled only in the lowest.
    """

    @lru_cache(maxsize=64)
    def get_ngrams(i: int) -> np.ndarray:
        return grams(_code_points(texts[i]), _FILTER_NGRAM_SIZE)

    def passes_ngram_filter(i: int, j: int, most_edits: int) -> bool:
        if most_edits < _FILTER_MIN_EDITS:
            return True
        ngrams = get_ngrams(i), get_ngrams(j)
        num_unmatched = max(map(len, ngrams)) - len(
            np.intersect1d(*ngrams, assume_unique=True)
        )
        return num_unmatched <= _FILTER_NGRAM_SIZE * most_edits

    union_find = UnionFind(len(texts))
    pair_mask = np.tril(~_redundant_pair_mask(buckets), -1)
    if not pair_mask.any():
        return union_find
    counts = np.array([pair_counts(text, _PAIR_BUCKETS) for text in texts])
    lengths = np.diff(compute_offsets(texts))
    for i in np.flatnonzero(pair_mask.any(axis=1)).tolist():
        most_edits = limit.edits(np.maximum(lengths, lengths[i]))
        candidates = np.flatnonzero(
            pair_mask[i] & (abs(lengths - lengths[i]) <= most_edits)
        )
        excess = (
            abs(counts[candidates] - counts[i]).sum(axis=1) - 4 * most_edits[candidates]
        )
        candidates = candidates[excess.argsort()[: np.count_nonzero(excess <= 0)]]
        query_bands, batch_size = set(bands[i]), 1
        while len(
            candidates := candidates[
                union_find.roots[candidates] != union_find.roots[i]
            ]
        ):
            hits = (
                j
                for j in candidates[:batch_size].tolist()
                if not query_bands.isdisjoint(bands[j])
            )
            batch = np.array(
                [j for j in hits if passes_ngram_filter(i, j, most_edits[j])], np.int64
            )
            is_match = batch_within_edits(
                texts[i], [texts[j] for j in batch], most_edits[batch]
            )
            union_find.unite(np.full(is_match.sum(), i), batch[is_match])
            candidates = candidates[batch_size:]
            batch_size = min(
                32 * batch_size, _CHARACTERS_PER_BATCH // (len(texts[i]) + 1) + 1
            )
    return union_find


def _deduplicate_cells(members: DataFrame) -> DataFrame:
    """Keep one bucket (``cell``) per distinct node set, since near-duplicates share most bands."""
    digests = (f"bit_xor(xxhash64({salt}, node)) AS digest{salt}" for salt in (1, 2))
    buckets = members.groupBy("cell").agg(*map(F.expr, digests))
    return buckets.groupBy("digest1", "digest2").agg(F.min("cell").alias("cell"))


def _get_candidate_members(members: DataFrame) -> DataFrame:
    """Return the (``node``, ``cell``) rows of deduplicated buckets with at least two nodes."""
    shared_buckets = materialize(
        members.groupBy("cell").count().filter("count > 1").select("cell")
    )
    candidates = materialize(lookup_join(members, shared_buckets, "cell", "left_semi"))
    distinct_buckets = materialize(_deduplicate_cells(candidates).select("cell"))
    return materialize(lookup_join(candidates, distinct_buckets, "cell", "left_semi"))


def _split_cells_by_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Split buckets by connected component and return the candidates with their ``root``."""
    components = connected_components(edges)
    roots = components.selectExpr(
        "explode(array(node, root)) AS node", "root"
    ).distinct()
    with_roots = lookup_join(members, materialize(roots), "node", "inner")
    split_members = with_roots.selectExpr(
        "node", "root", "xxhash64(cell, root) AS cell"
    )
    return _get_candidate_members(materialize(split_members))


def _regroup_by_root(members: DataFrame, part_rows: int) -> DataFrame:
    """Merge all nodes of a ``root`` into one bucket, unless that increases text replication."""
    sizes = members.groupBy("root").agg(
        F.expr("count(*) AS copies"), F.expr("count(DISTINCT node) AS nodes")
    )
    dense_roots = sizes.filter(f"nodes * ceil(nodes / {part_rows}) <= copies")
    merged_buckets = materialize(
        dense_roots.selectExpr("root", "xxhash64(root) AS merged")
    )
    joined = lookup_join(members, merged_buckets, "root")
    return materialize(
        joined.selectExpr("node", "coalesce(merged, cell) AS cell").distinct()
    )


def _find_verified_edges(tiles: DataFrame, limit: EditLimit) -> DataFrame:
    """Return spanning forest edges for texts that share a tile and are within ``limit``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, "tile"):
            for start, end in runs(rows["tile"].to_numpy()):
                nodes = rows["node"][start:end].combine_chunks()
                buckets, bands = (
                    rows[name][start:end].to_pylist() for name in ("cells", "bands")
                )
                union_find = _cluster_by_edit_distance(
                    as_texts(rows["text"][start:end]), limit, buckets, bands
                )
                members, roots = union_find.spanning_links()
                if len(members):
                    yield pa.record_batch(
                        {"node": nodes.take(members), "other": nodes.take(roots)}
                    )

    by_tile = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(by_tile, verify_batches, "node string, other string")


def edit_distance_groups(
    docs: DataFrame,
    limit: EditLimit = EditLimit(),
    embeddings: Sequence[EditEmbedding] = INDEPENDENT_WALKS,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_rows: int = 512,
) -> DataFrame:
    """Return each document's id and ``component_id``, the smallest id in its connected component.

    Texts are connected if they share a band and are within ``limit``, with no false positives.
    A matching pair is missed only if it shares none of the bands from ``limit`` and its walks
    diverge under all ``embeddings``. Identical texts are always connected, and null is treated as
    the empty string. The output has one row per input row, including duplicates and null ids.
    Other columns are ignored.
    """

    def compute_band_keys(values: pa.Array) -> list[np.ndarray]:
        texts = as_texts(values)
        embedding_keys = (
            map(emb.band_keys, emb.fingerprints(texts)) for emb in embeddings
        )
        limit_keys = (limit.band_keys(_code_points(text)) for text in texts)
        return [
            np.fromiter(set.union(*key_sets), np.int64)
            for key_sets in zip(limit_keys, *embedding_keys)
        ]

    df = docs.select(
        quoted_col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    df = df.withColumn("node", F.sha2("text", 256).substr(1, 32))
    with scratch_scope(docs.sparkSession) as persist_result:
        members = persist_result(df.select("id", "node"))
        nodes = materialize(
            df.groupBy("node").agg(
                F.min("id").alias("first_id"), F.first("text").alias("text")
            )
        )
        keys = apply_arrow_kernel(
            nodes,
            compute_band_keys,
            "array<long>",
            nodes.text,
            slice_bytes=_SLICE_BYTES,
        )
        banded = materialize(nodes.select("node", F.explode_outer(keys).alias("cell")))
        bucket_members = _get_candidate_members(banded)
        sketches = materialize(sketched(nodes))
        sketch_tiles = assign_tiles(bucket_members, _SKETCHES_PER_TEXT * part_rows)
        screened = materialize(
            screened_links(lookup_join(sketch_tiles, sketches, "node"), limit)
        )
        confirmed, unverified = (
            screened.filter(cond).drop("is_sure") for cond in ("is_sure", "NOT is_sure")
        )

        component_members = _split_cells_by_component(bucket_members, unverified)
        candidates = _regroup_by_root(component_members, part_rows)
        tiles = materialize(assign_tiles(candidates, part_rows))
        buckets = candidates.groupBy("node").agg(F.collect_set("cell").alias("cells"))
        bands = component_members.groupBy("node").agg(
            F.collect_set("cell").alias("bands")
        )
        texts = materialize(
            nodes.drop("first_id").join(buckets.join(bands, "node"), "node")
        )
        verified_edges = _find_verified_edges(lookup_join(tiles, texts, "node"), limit)
        groups = persist_result(
            assign_component_ids(nodes, verified_edges.union(confirmed))
        )
    return lookup_join(members, groups, "node").select(
        F.col("id").alias(id_column), "component_id"
    )
