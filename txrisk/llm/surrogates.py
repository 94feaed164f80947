"""Pseudonymise PII with keyed surrogates that preserve its type, gender, script and format.

Each entity maps to one surrogate across the corpus, which preserves referential integrity.
Surrogates are unique, and generated values never match a real value in the corpus: candidates are
checked against each other and against all real entities, and regenerated on collision. Listed given
names and dates of birth have too few possible values for this, so they are permuted within their
own list or decade instead.
"""

import hmac
from collections.abc import Iterable, Mapping
from datetime import date
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.batches import as_texts, apply_arrow_kernel, quoted_col, text_or_empty
from txrisk.llm.personal_data import (
    GIVEN_NAMES,
    PiiDetector,
    generate_surrogate,
    apply_original_format,
)
from txrisk.operators.joins import lookup_join
from txrisk.storage.scratch import materialize, scratch_scope

_MAX_ATTEMPTS = 64
_PERMUTED_KINDS = ("given", "birth")
_REWRITE_SCHEMA = "struct<text: string, spans: array<struct<kind: string, start: bigint, end: bigint>>>"


def _build_cyclic_permutation(key: bytes, values: Iterable[str]) -> dict[str, str]:
    """Map each value to its successor in a keyed cycle, giving a bijection with no fixed points."""
    cycle = sorted(values, key=lambda value: hmac.digest(key, value.encode(), "sha256"))
    return dict(zip(cycle, cycle[1:] + cycle[:1]))


@lru_cache(maxsize=32)
def birthday_swaps(key: bytes, decade: int) -> dict[str, str]:
    """Permute a decade's dates. Days after the 12th cannot be months, so get a separate cycle."""
    start = date(decade, 1, 1).toordinal()
    end = date(decade + 10, 1, 1).toordinal()
    days = list(map(date.fromordinal, range(start, end)))
    ambiguous_map = _build_cyclic_permutation(
        key, (day.isoformat() for day in days if day.day <= 12)
    )
    return ambiguous_map | _build_cyclic_permutation(
        key, (day.isoformat() for day in days if day.day > 12)
    )


def _build_given_name_mapping(
    key: bytes, given_names: Mapping[tuple[str, str], str]
) -> dict[str, str]:
    name_map = {}
    for name_list in given_names.values():
        names = set(name_list.lower().split())
        if len(names) < 2 or not names.isdisjoint(name_map):
            raise ValueError(
                "each list of given names needs two names or more, all its own"
            )
        name_map |= _build_cyclic_permutation(key, names)
    return name_map


def _with_candidate_surrogates(
    entities: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    def generate_candidates(values: pa.Array) -> list[str]:
        return [generate_surrogate(key, entity, attempt) for entity in as_texts(values)]

    candidate = apply_arrow_kernel(
        entities, generate_candidates, "string", F.col("entity")
    )
    return materialize(entities.withColumn("surrogate", candidate))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign unique surrogates, returning ``surrogate``, ``entity`` and the successful ``attempt``.

    ``entities`` must be deduplicated and materialized. A candidate is rejected if it matches a real
    entity or is already assigned. If several entities generate the same candidate, it goes to the
    first in sort order. Raises ``ValueError`` if a format has too few unused values.
    """
    pending = entities
    reserved = entities.toDF("surrogate")
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        available = _with_candidate_surrogates(pending, key, attempt).join(
            reserved, "surrogate", "left_anti"
        )
        accepted = materialize(
            available.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        )
        assignments.append(accepted.withColumn("attempt", F.lit(attempt)))
        reserved = reserved.union(accepted.select("surrogate"))
        pending = materialize(pending.join(accepted, "entity", "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
    raise ValueError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _get_retries_by_text(df: DataFrame, detector: PiiDetector, key: bytes) -> DataFrame:
    """Return ``redraws`` per text ``digest``: the retried entities and their successful attempts.

    All other surrogates can be derived from the key alone, so the rewrite joins only this table.
    """

    def extract_entities(texts: pa.Array) -> list[list[str]]:
        detections = map(detector.mentions, as_texts(texts))
        return [
            list({m.entity for m in matches if m.kind not in _PERMUTED_KINDS})
            for matches in detections
        ]

    entities = apply_arrow_kernel(
        df, extract_entities, "array<string>", text_or_empty("text")
    )
    with scratch_scope(df.sparkSession) as persist_result:
        mentions = df.select("digest", F.explode_outer(entities).alias("entity"))
        mentions = materialize(mentions).dropna()
        assignments = assign_surrogates(
            materialize(mentions.select("entity").distinct()), key
        )
        retries = assignments.filter("attempt > 0").select("entity", "attempt")
        by_text = (
            lookup_join(mentions, retries, "entity", "inner")
            .distinct()
            .groupBy("digest")
        )
        return persist_result(
            by_text.agg(F.collect_list(F.struct("entity", "attempt")).alias("redraws"))
        )


def replace_personal_data(
    docs: DataFrame,
    key: bytes,
    text_column: str = "text",
    given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII throughout each text and add ``replaced`` spans (``kind``, ``start``, ``end``).

    Offsets are in code points of the rewritten text. Keep ``key`` secret: anyone who has it can
    verify guesses of the original values. All rows and other columns are preserved, and duplicate
    rows get the same text. Texts without PII, including null and empty ones, are unchanged and
    have no spans.
    """
    if not key:
        raise ValueError("surrogates need a key")
    detector = PiiDetector(given_names)
    name_map = _build_given_name_mapping(key, given_names)

    def rewrite_text(text: str, attempts: dict[str, int]) -> tuple[str, list[tuple]]:
        parts, spans, cursor, shift = [], [], 0, 0
        for mention in detector.mentions(text):
            start, end, kind, value = mention
            if kind == "given":
                value = name_map[value]
            elif kind == "birth":
                value = birthday_swaps(key, int(value[:3]) * 10)[value]
            else:
                attempt = attempts.get(mention.entity, 0)
                value = generate_surrogate(key, mention.entity, attempt).partition(":")[
                    2
                ]
            surrogate = apply_original_format(text[start:end], kind, value)
            parts += text[cursor:start], surrogate
            spans.append((kind, start + shift, start + shift + len(surrogate)))
            cursor = end
            shift = shift + len(surrogate) - (end - start)
        return "".join(parts) + text[cursor:], spans

    def rewrite_batch(texts: pa.Array, retries: pa.Array) -> list[tuple]:
        attempt_maps = (
            {r["entity"]: r["attempt"] for r in entries or ()}
            for entries in retries.to_pylist()
        )
        return [
            rewrite_text(text, attempts) if is_valid else (None, [])
            for text, attempts, is_valid in zip(
                as_texts(texts), attempt_maps, texts.is_valid().to_pylist()
            )
        ]

    text = quoted_col(text_column).cast("string")
    passthrough_cols = [
        quoted_col(name) for name in docs.columns if name != text_column
    ]
    df = docs.select(
        text.alias("text"),
        F.xxhash64(text).alias("digest"),
        F.struct(*passthrough_cols),
    )
    df = df.toDF("text", "digest", "others")
    joined = lookup_join(df, _get_retries_by_text(df, detector, key), "digest")
    result = apply_arrow_kernel(
        joined, rewrite_batch, _REWRITE_SCHEMA, F.col("text"), F.col("redraws")
    )
    columns = {
        name: F.col("others")[name]
        for name in docs.columns
        if name.lower() != "replaced"
    }
    columns |= {text_column: result["text"], "replaced": result["spans"]}
    return joined.select(*(column.alias(name) for name, column in columns.items()))
