"""Secret detection and redaction, matching all rules in a single pass over a text's bytes.

The rules are compiled into one automaton that scans the text backward and marks every position
where a match starts. A second automaton scans forward from those few positions to find where each
match ends. The cost per byte is therefore independent of the rule count, and no shuffle is needed.
"""

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.llm.automaton import SEPARATOR, compile_patterns
from txrisk.llm.batches import (
    as_texts,
    apply_arrow_kernel,
    quoted_col,
    compute_offsets,
    text_or_empty,
)


class Rule(NamedTuple):
    """A detection rule that finds the leftmost-longest, non-overlapping matches of ``pattern``.

    Matches that do not also fully match ``confirm`` are dropped. Put length constraints there,
    since counted repetition in ``pattern`` multiplies the states of the scanning automaton.
    """

    kind: str
    pattern: str
    confirm: str | None = None


def _prefixed_token_rule(
    kind: str, prefix: str, char_class: str, min_length: int
) -> Rule:
    return Rule(
        kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
    )


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

BASE_RULES = (
    _prefixed_token_rule("assign", _ASSIGNMENT_PATTERN, "[A-Za-z0-9+/_.=-]", 12),
    _prefixed_token_rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Credentials identified by a documented prefix or format.
FORMAT_RULES = (
    _prefixed_token_rule("github", "(gh[pousr]|github_pat)_", "[A-Za-z0-9_]", 36),
    _prefixed_token_rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    _prefixed_token_rule("google", "AIza", "[A-Za-z0-9_-]", 35),
    _prefixed_token_rule("stripe", "[rs]k_live_", "[A-Za-z0-9]", 24),
    _prefixed_token_rule("bearer", "Authorization: Bearer ", "[A-Za-z0-9+/_.=-]", 20),
    _prefixed_token_rule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16
    ),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=]+)+"),
)
RULES = BASE_RULES + FORMAT_RULES

Span = tuple[str, int, int]


class Scanner:
    """Scans texts for secrets using automata compiled from the rules."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        patterns = [rule.pattern for rule in rules]
        self.kinds = [rule.kind for rule in rules]
        self.starts = compile_patterns(patterns, find_starts=True)
        self.ends = compile_patterns(
            patterns + [rule.confirm or rule.pattern for rule in rules]
        )
        # For each state and rule, whether an accepting state is still reachable.
        self.alive = self.ends.accepts[:, : len(rules)]
        while (
            newly_alive := self.alive[self.ends.moves].any(axis=1) & ~self.alive
        ).any():
            self.alive = self.alive | newly_alive

    def _longest_match(self, data: bytes, start: int, rule_id: int) -> tuple[int, bool]:
        """Return the end offset of a rule's longest match and whether the match is confirmed."""
        transitions = self.ends.moves
        accepts = self.ends.accepts
        state, pos, end, end_state = 0, start, start, 0
        while self.alive.item(state, rule_id):
            state = transitions.item(state, data[pos])
            pos = pos + 1
            if accepts.item(state, rule_id):
                end, end_state = pos, state
        return end, end > start and accepts.item(end_state, len(self.kinds) + rule_id)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's (kind, start, end) spans in code points, sorted by start and rule."""
        encoded = [text.encode() + SEPARATOR for text in texts]
        offsets = compute_offsets(encoded)
        data = b"".join(encoded)
        byte_values = np.frombuffer(data, np.uint8)
        states = self.starts.run(byte_values[::-1])[::-1]
        match_starts = np.flatnonzero(self.starts.accepts.any(axis=1)[states])
        start_indices, rule_ids = np.nonzero(self.starts.accepts[states[match_starts]])
        continuations = np.flatnonzero((byte_values & 0xC0) == 0x80)

        spans_by_row: list[list[Span]] = [[] for _ in texts]
        last_match_end = [0] * len(self.kinds)
        for start, rule_id in zip(
            match_starts[start_indices].tolist(), rule_ids.tolist()
        ):
            if start < last_match_end[rule_id]:
                continue
            last_match_end[rule_id], confirmed = self._longest_match(
                data, start, rule_id
            )
            if confirmed:
                row = offsets.searchsorted(start, side="right") - 1
                byte_pos = np.array([offsets[row], start, last_match_end[rule_id]])
                base, begin, end = (
                    byte_pos - continuations.searchsorted(byte_pos)
                ).tolist()
                spans_by_row[row].append(
                    (self.kinds[rule_id], begin - base, end - base)
                )
        return spans_by_row


_get_scanner = lru_cache(maxsize=4)(Scanner)


def find_secrets(
    df: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) structs, sorted by start and rule.

    Offsets are in code points, and the end is exclusive. Spans of different rules may overlap.
    Each row is scanned independently and in full; a null or empty text has no spans.
    """
    scanner = df.sparkSession.sparkContext.broadcast(_get_scanner(tuple(rules)))

    def scan(texts: pa.Array) -> list[list[Span]]:
        return scanner.value.spans(as_texts(texts))

    schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    return df.withColumn(
        "secrets", apply_arrow_kernel(df, scan, schema, text_or_empty(text_column))
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_secrets(
    df: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``mask``.

    All rows and other columns are preserved. Nulls and texts without secrets are unchanged.
    """
    scanner = df.sparkSession.sparkContext.broadcast(_get_scanner(tuple(rules)))

    def redact(values: pa.Array) -> pa.Array:
        texts = as_texts(values)
        masked = [
            _mask_spans(*pair, mask) for pair in zip(texts, scanner.value.spans(texts))
        ]
        return pa.array(masked, pa.string(), mask=np.asarray(values.is_null()))

    text = quoted_col(text_column).cast("string")
    return df.withColumn(text_column, apply_arrow_kernel(df, redact, "string", text))
