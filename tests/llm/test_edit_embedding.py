import random
from statistics import fmean

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import documents, generate_text, with_conflicting_columns
from txrisk.llm.edit_embedding import (
    EditEmbedding,
    compare_texts,
    batch_within_edits,
    edit_distance,
    edit_distance_groups,
    likeness,
    with_edit_fingerprint,
    within_edits,
)

EMBEDDING = EditEmbedding()


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Deliberately corrupt test text with random deletions, substitutions and insertions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_batched_and_single_random_walks_match_sequential_reference():
    texts = ["", *(generate_text(seed, 10 * seed) + "é" for seed in range(45))]
    for text, repeat_counts in zip(texts, EMBEDDING.walks(texts), strict=True):
        expected_counts, pos, step = [0] * len(text), 0, 0
        while pos < len(text):
            expected_counts[pos] += 1
            pos += EMBEDDING.coins[step % len(EMBEDDING.coins), ord(text[pos])]
            step += 1
        assert repeat_counts.tolist() == expected_counts
    assert EMBEDDING.fingerprints(texts) == [
        EMBEDDING.fingerprints([text])[0] for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 8))
def test_edit_distance_matches_reference(left, right, max_edits):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )
    assert within_edits(left, right, max_edits) == (distance <= max_edits)


@settings(deadline=None, max_examples=200)
@given(
    st.text("a é", max_size=14),
    st.lists(
        st.tuples(st.text("a é", max_size=14), st.integers(0, 8)),
        min_size=4,
        max_size=8,
    ),
    st.integers(0, 700),
)
def test_batch_within_edits_matches_reference(text, candidates, suffix_length):
    expected = [
        reference_edit_distance(text, other) <= limit for other, limit in candidates
    ]
    suffix = generate_text(1, 200)[:suffix_length]
    limits = np.array([limit for _, limit in candidates])
    actual = batch_within_edits(
        text + suffix, [other + suffix for other, _ in candidates], limits
    )
    assert actual.tolist() == expected


def test_similarity_of_known_fingerprints(spark):
    pairs = [
        ("00:", "00:"),
        ("00:", "00:ab"),
        ("00:abcd", "00:ab"),
        ("00:a0b0c0", "01:abc"),
    ]
    pairs += [("12:ab", "00:a0"), (None, "00:")]
    df = spark.createDataFrame(pairs, "a string, b string")
    actual = [value for (value,) in df.select(likeness(df.a, df.b)).collect()]
    assert actual == [1, 0, 7 / 15, 1, 7 / 15, None]


def test_similarity_decreases_with_edit_count_and_candidates_are_verified(spark):
    texts = [generate_text(seed, 500) for seed in range(30)]
    rows = [
        (n, old, apply_random_edits(old, n, i))
        for n in (0, 2, 20, 400)
        for i, old in enumerate(texts)
    ]
    pairs_df = spark.createDataFrame(rows, "edits int, old string, new string")
    results = compare_texts(pairs_df, "old", "new").drop("old", "new").collect()
    means = [
        fmean(row.likeness for row in results if row.edits == n)
        for n in (0, 2, 20, 400)
    ]
    assert 1 == means[0] > means[1] > 0.85 > means[2] > 0.3 > means[3]
    assert sum(row.edit_distance in (1, 2) for row in results if row.edits == 2) >= 27
    assert all(row.edit_distance is None for row in results if row.edits == 400)


def test_fingerprints_handle_edge_case_rows_and_cover_full_text(spark):
    long_text = generate_text(1, 80_000)
    texts = [
        None,
        "",
        long_text,
        long_text,
        long_text[:-30_000] + long_text[:30_000],
        "😀",
    ]
    docs = with_conflicting_columns(documents(spark, texts, [1, 2, 3, 3, 4, None]))
    fingerprints = [row.fingerprint for row in with_edit_fingerprint(docs).collect()]
    assert (
        fingerprints[0] == fingerprints[1] == "00:"
        and fingerprints[2] == fingerprints[3] != fingerprints[4]
    )
    assert max(map(len, fingerprints)) <= 259
    assert with_edit_fingerprint(docs.limit(0)).collect() == []


def test_groups_contain_only_near_duplicates(spark):
    originals = [generate_text(seed, 300 + 7 * seed) for seed in range(40)]
    near_duplicates = [
        apply_random_edits(text, 3, i) for i, text in enumerate(originals)
    ]
    non_duplicates = [text + " " + generate_text(99, 12) for text in originals]
    docs = documents(
        spark,
        [*originals, *near_duplicates, *non_duplicates, None, "", ""],
        [*range(121), 121, 121],
    )
    rows = edit_distance_groups(with_conflicting_columns(docs), part_rows=2).collect()
    groups = dict(rows)
    assert len(rows) == 123 and groups[121] == 120
    assert all(groups[i] == i and groups[80 + i] == 80 + i for i in range(40))
    assert all(groups[40 + i] in (i, 40 + i) for i in range(40))
    assert sum(groups[40 + i] == i for i in range(40)) >= 36


def test_edit_threshold_scales_with_length_and_is_inclusive(spark):
    def apply_evenly_spaced_edits(text: str, num_edits: int) -> str:
        # Deliberately corrupt the text to create synthetic test data.
        positions = {i * len(text) // num_edits for i in range(num_edits)}
        return "".join("#" if i in positions else char for i, char in enumerate(text))

    thresholds = [(400, 32), (900, 32), (3_600, 72), (10_000, 200)] * 8
    texts = []
    for seed, (length, max_edits) in enumerate(thresholds):
        text_a, text_b = (generate_text(2 * seed + i, length)[:length] for i in (0, 1))
        texts += [
            text_a,
            apply_evenly_spaced_edits(text_a, max_edits),
            text_b,
            apply_evenly_spaced_edits(text_b, max_edits + 1),
        ]
    groups = dict(edit_distance_groups(documents(spark, texts)).collect())
    assert groups == {i: i - (i % 4 == 1) for i in range(len(texts))}


def test_empty_input_returns_no_groups(spark):
    assert edit_distance_groups(documents(spark, [])).collect() == []
