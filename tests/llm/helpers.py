"""Shared test data builders and brute-force reference implementations for the corpus tests."""

import random
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id node root rank count key salt range digest others original cell tile host path rule "
    "verdict simhash fingerprint component_id secrets score lang_pred token_ids replaced start "
    "length offset vector links kept a.b"
).split()


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
):
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "test", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    exprs = (
        f"'clash' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *exprs)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aetonirslu"))


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def brute_force_edges(values: dict, is_match: Callable) -> list[tuple]:
    return [
        (a, b) for a, b in combinations(values, 2) if is_match(values[a], values[b])
    ]
