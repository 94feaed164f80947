"""Seeded samples, splits and folds with exact sizes, independent of partitioning.

Each row gets a pseudorandom value that depends only on its key and the seed. Distributed
selection finds the values at the boundary ranks, and rows are assigned by comparing against
them, which avoids a global sort or single-partition row numbering.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import bin_number, deterministic_uniform
from txrisk.operators.joins import lookup_join
from txrisk.operators.layout import replicate_rows
from txrisk.operators.tally import NumericTally
from txrisk.schema import SEED
from txrisk.storage.scratch import materialize

TEST_FRACTION = 0.2
NUM_FOLDS = 3
# Random values can tie at a split boundary; each retry rehashes all keys with a new salt.
_MAX_SAMPLING_ATTEMPTS = 5
# A row with this many expected sample hits gets under a quarter of them with probability ~1e-13.
_EXPECTED_SAMPLE_HITS = 64


def _random_split_expr(
    df: DataFrame,
    key_cols: Sequence[str],
    get_split_ranks: Callable[[int], Sequence[int]],
    seed: int,
    label_col: str | None = None,
) -> str:
    """Build a SQL expression that assigns a zero-based split index to rows with unique keys.

    ``get_split_ranks(n)`` returns how many of n rows precede each boundary. If a 0/1
    ``label_col`` is given, the split is stratified by class.
    """
    stratum_expr = (
        f"CAST(CAST({quoted(label_col)} AS INT) AS STRING)" if label_col else "'0'"
    )
    for attempt in range(_MAX_SAMPLING_ATTEMPTS):
        rand_expr = deterministic_uniform(seed, str(attempt), *map(quoted, key_cols))
        rand_df = df.selectExpr(
            f"{stratum_expr} AS column_name", f"{rand_expr} AS value", "1L AS row_count"
        )
        boundaries = _find_split_boundaries(
            NumericTally(rand_df, ["0", "1"]), get_split_ranks
        )
        if boundaries is not None:
            cases = " ".join(
                f"WHEN '{s}' THEN {bin_number(rand_expr, edges)}"
                for s, edges in boundaries.items()
            )
            return f"(CASE {stratum_expr} {cases} END - 1)"
    raise ValueError(f"cannot deal the rows exactly: {list(key_cols)} repeats")


def _find_split_boundaries(
    tally: NumericTally, get_split_ranks: Callable[[int], Sequence[int]]
) -> dict[str, list[float]] | None:
    """Return the last random value before each boundary, or None if a tie spans a boundary."""
    sizes = {stratum: stats.value_count for stratum, stats in tally.extents.items()}
    rank_values = tally.at_ranks(
        {
            stratum: [
                rank
                for cutoff in get_split_ranks(size)
                for rank in (cutoff - 1, cutoff)
                if 0 <= rank < size
            ]
            for stratum, size in sizes.items()
        }
    )
    edges = {}
    for stratum, size in sizes.items():
        edges[stratum] = [
            rank_values.get((stratum, cutoff - 1), -1.0)
            for cutoff in get_split_ranks(size)
        ]
        if any(
            edge == rank_values.get((stratum, cutoff))
            for edge, cutoff in zip(edges[stratum], get_split_ranks(size))
        ):
            return None
    return edges


def with_train_test_split(
    df: DataFrame,
    key_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    distinct_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``side``: 'test' for exactly ``ceil(test_fraction * n)`` of the n keys, else 'train'.

    If keys are not unique, pass ``distinct_keys``; rows sharing a key go to the same split.
    The keys are scanned several times, so they should come from a materialized table.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("the test share must lie between 0 and 1")
    fraction = Fraction(str(test_fraction))
    keys_df = df if distinct_keys is None else distinct_keys
    split_expr = _random_split_expr(
        keys_df, [key_col], lambda size: [math.ceil(size * fraction)], seed
    )
    return df.selectExpr("*", f"if({split_expr} = 0, 'test', 'train') AS side")


def with_fold(
    df: DataFrame,
    key_col: str,
    label_col: str,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based, stratified ``fold``; sizes differ by at most one row per 0/1 label."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")

    def get_split_ranks(size: int) -> list[int]:
        return [size * fold // num_folds for fold in range(1, num_folds)]

    return df.selectExpr(
        "*",
        f"{_random_split_expr(df, [key_col], get_split_ranks, seed, label_col)} AS fold",
    )


def take_first_by_key(df: DataFrame, key_col: str, num_rows: int) -> DataFrame:
    """Return the ``num_rows`` rows with the smallest keys. Keys must not be null.

    The keys are collected first so the full-width scan can benefit from predicate pushdown.
    """
    column = F.col(quoted(key_col))
    keys = [
        value
        for (value,) in df.select(column).orderBy(column).limit(num_rows).collect()
    ]
    return df.filter(column.isin(keys)).orderBy(column).limit(num_rows)


def _row_hash_expr(df: DataFrame) -> str:
    """Build a SQL expression that hashes every column together with its null flag."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        is_hashable = "map<" not in dtype and "variant" not in dtype
        column = quoted(name)
        hash_inputs += [
            column if is_hashable else f"to_json({column})",
            f"{column} IS NULL",
        ]
    return f"xxhash64({', '.join(hash_inputs)})"


def exact_sample(df: DataFrame, size: int | None, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement.

    All rows are returned if ``size`` is None, 0 or at least the row count. Duplicates are sampled
    individually, so every row has the same inclusion probability. About 8 * sqrt(n * size) of the
    n rows are shuffled; a seeded hash filters out the rest during the scan.
    """
    if size is not None and size < 0:
        raise ValueError("the sample size must not be negative")
    if not size or (total_rows := df.count()) <= size:
        return df
    hashed_df = df.selectExpr(
        "struct(*) AS row", f"{_row_hash_expr(df)} AS fingerprint"
    )
    oversample_size = size + 6 * math.sqrt(size) + 20
    while (
        candidates_df := _bernoulli_sample(
            hashed_df, min(oversample_size / total_rows, 1), seed
        )
    ).count() < size:
        oversample_size *= 2
    split_expr = _random_split_expr(
        candidates_df, ["fingerprint", "copy_no"], lambda _: [size], seed
    )
    return candidates_df.filter(f"{split_expr} = 0").select("row.*")


def sample_candidates(
    hashed_df: DataFrame, first_sampled_expr: str, fraction: float, seed: int
) -> DataFrame:
    """Prefilter to rows that could have a copy in a sample of the given ``fraction``.

    ``first_sampled_expr`` gives the index of a row's first sampled copy. For a row to be sampled,
    either that index is within a threshold or the row has more copies than the threshold. A pilot
    sample detects these heavy hitters; it only decides which rows are counted, not which copies
    are sampled.
    """
    copy_threshold = math.ceil(math.sqrt(_EXPECTED_SAMPLE_HITS / fraction))
    if copy_threshold <= _EXPECTED_SAMPLE_HITS:
        return hashed_df
    pilot_counts_df = (
        hashed_df.sample(_EXPECTED_SAMPLE_HITS / copy_threshold, seed)
        .groupBy("fingerprint")
        .count()
    )
    heavy_hitters_df = materialize(
        pilot_counts_df.filter(f"count >= {_EXPECTED_SAMPLE_HITS // 4}")
    )
    flagged_df = lookup_join(hashed_df, heavy_hitters_df, "fingerprint")
    return flagged_df.filter(
        f"count IS NOT NULL OR {first_sampled_expr} <= {copy_threshold}"
    ).drop("count")


def _bernoulli_sample(hashed_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability ``fraction``, distinguishing duplicates by ``copy_no``."""
    first_sampled_expr = "1"
    if fraction < 1:
        rand_expr = deterministic_uniform(seed, "fingerprint")
        first_sampled_expr = f"(1 + floor(log1p(-{rand_expr}) / {literals.double(math.log1p(-fraction))}))"
    is_sampled = f"{deterministic_uniform(seed, 'fingerprint', 'copy_no')} < {literals.double(fraction)}"
    counts_df = (
        sample_candidates(hashed_df, first_sampled_expr, fraction, seed)
        .groupBy("fingerprint")
        .agg(F.expr("count(*) AS copies"), F.expr("first(row) AS row"))
        .filter(f"copies >= {first_sampled_expr}")
    )
    sample_filter = f"copy_no = {first_sampled_expr} OR copy_no > {first_sampled_expr} AND {is_sampled}"
    return materialize(
        replicate_rows(materialize(counts_df), "copies").filter(sample_filter)
    )
