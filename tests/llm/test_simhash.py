import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.helpers import get_physical_plan
from tests.llm.helpers import (
    brute_force_edges,
    documents,
    generate_text,
    reference_components,
    with_conflicting_columns,
)
from txrisk.llm import queries
from txrisk.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    assign_hamming_tiles,
    simhash,
    group_by_simhash,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints: dict, max_distance: int = 3) -> dict:
    edges = brute_force_edges(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0😀", max_size=30))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("most_bits", [3, 5])
def test_hamming_edges_preserve_components_in_skewed_buckets(spark, most_bits):
    rng = random.Random(most_bits)
    fingerprints = set()
    for centre in [0, *(rng.getrandbits(64) for _ in range(4))]:
        for _ in range(120):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(2, 7))
            )
            fingerprints.add(flipped - 2**64 * (flipped >> 63))
    nodes_df = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = find_hamming_edges(nodes_df, most_bits, part_rows=4).collect()
    expected = reference_simhash_groups(
        {value: value for value in fingerprints}, most_bits
    )
    assert 5 < len(set(expected.values())) < len(fingerprints)
    assert reference_components(fingerprints, edges) == expected


def test_oversized_bucket_is_split_without_losing_pairs(spark):
    rng, rows_per_block = random.Random(1), 2
    bit_positions = [bit for bit in range(64) if bit % 5 > 1]
    fingerprints = set()
    while len(fingerprints) < 1_500:
        value = sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(3, 12)))
        fingerprints |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(bit_positions, 3)),
        }
    fingerprints = {value - 2**64 * (value >> 63): value for value in fingerprints}
    nodes_df = spark.createDataFrame([(node,) for node in fingerprints], "node long")
    tiles_by_node = defaultdict(set)
    for node, tile in (
        assign_hamming_tiles(nodes_df, 3, rows_per_block)
        .toArrow()
        .to_pandas()
        .to_numpy()
        .tolist()
    ):
        tiles_by_node[node].add(tile)
    edges = brute_force_edges(fingerprints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(edges) >= 750 and all(
        tiles_by_node[a] & tiles_by_node[b] for a, b in edges
    )
    assert (
        sum(map(len, tiles_by_node.values()))
        < len(fingerprints) ** 2 / rows_per_block / 5
    )


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        long_text,
        long_text + " end",
        "one",
        "ONE",
        "one",
        "two words",
        "apart",
        "x",
    ]
    ids = [5, 4, 6, 11, 10, 20, None, 20, None, 30, 30]
    return with_conflicting_columns(documents(spark, texts, ids))


def test_grouping_handles_edge_case_rows(odd_documents):
    rows = group_by_simhash(odd_documents).collect()
    expected = [
        (5, 4),
        (4, 4),
        (6, 4),
        (11, 10),
        (10, 10),
        (20, 20),
        (None, 20),
        (20, 20),
    ]
    expected += [(None, None), (30, 30), (30, 30)]
    assert sorted(((r.doc_id, r.component_id) for r in rows), key=str) == sorted(
        expected, key=str
    )
    assert {row.fingerprint for row in rows if row.component_id == 4} == {"0" * 16}


def test_deduplication_keeps_one_row_per_group(odd_documents, no_broadcast):
    deduped_df = drop_near_duplicates(odd_documents)
    assert (
        get_physical_plan(deduped_df).count("Exchange") == 2
    ), "one for the texts and one for the winners"
    assert deduped_df.columns == odd_documents.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        10,
        20,
        30,
        30,
        4,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_by_simhash(documents(spark, [])).collect() == []


def test_simhash_near_duplicates_query_matches_brute_force(
    spark, tiny_data, no_broadcast
):
    docs = spark.read.parquet(f"{tiny_data}/documents.parquet").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    groups = reference_simhash_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(queries.simhash_near_duplicates(spark, tiny_data).collect()) == expected
    )
