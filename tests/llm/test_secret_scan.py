"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import documents, with_conflicting_columns
from txrisk.llm import queries
from txrisk.llm.automaton import compile_patterns
from txrisk.llm.secret_scan import RULES, Rule, Scanner, find_secrets, redact_secrets

BASE_KINDS = ("assign", "access", "hex")
FRAGMENTS = (
    "token|Secret|API_KEY|apikey|passwd|=|:| |'|\"|AKIA|ABCDEFG1|0123abcd|ff|xyz/+._-|é|😀|\n|"
    "ghp_|eyJ|.|://|@|a:b"
).split("|")


def reference_secret_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def scanner():
    return Scanner()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join), max_size=5)
)
def test_single_pass_scan_matches_individual_regexes(scanner, texts):
    for text, spans in zip(texts, scanner.spans(texts), strict=True):
        expected = [
            (rule.kind, *match.span())
            for rule in RULES
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if re.fullmatch(rule.confirm or rule.pattern, match[0], re.ASCII)
        ]
        assert spans == sorted(expected, key=lambda span: span[1])
        assert [
            span for span in spans if span[0] in BASE_KINDS
        ] == reference_secret_spans(text)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('é😀 TOKEN = "0123456789abcdef"', [("assign", 3, 28), ("hex", 12, 28)]),
        ("password: elevenchars", []),
        ("token=secret = abcdefghijklmnop", []),
        ("token==elevenchars", [("assign", 0, 18)]),
        ("AKIA" + "X" * 13 + " AKIA" + "X" * 14, [("access", 18, 36)]),
        ("secret" + " " * 2_000 + "=" + " " * 900 + "x" * 12, [("assign", 0, 2_919)]),
        ("ghp_" + "x" * 36, [("github", 0, 40)]),
        ("see db://user:pass@host", [("url_login", 6, 19)]),
        (
            "-----BEGIN RSA PRIVATE KEY-----\nTWFkZQ\ndXA=\n-----END",
            [("private_key", 0, 43)],
        ),
    ],
    ids=range(9),
)
def test_scanner_returns_expected_spans(scanner, text, spans):
    assert scanner.spans([text]) == [spans]


def test_matches_do_not_cross_document_boundaries(scanner):
    assert (
        scanner.spans(["01234567", "89abcdef", "token =", "abcdefghijklmnop"])
        == [[]] * 4
    )


def test_automaton_is_minimal():
    # Four states track the matched prefix of "abb", and one handles any other byte.
    assert len(compile_patterns(["(a|b)*abb"]).moves) == 5
    assert len(compile_patterns(["a+|aa*|a{1,3}a*"]).moves) == 3


def test_vectorized_run_matches_sequential_run_when_state_depends_on_full_prefix():
    automaton = compile_patterns(["(aaa)*"])
    data = b"a" * 20_000
    state = 0
    expected_states = []
    for byte in data:
        expected_states.append(state := automaton.moves[state, byte])
    assert automaton.run(np.frombuffer(data, np.uint8)).tolist() == expected_states


@pytest.mark.parametrize("pattern", [r"(a)\1", "^a", "a(?=b)", "a+?", "(a"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Scanner([Rule("own", pattern)])


def test_handles_edge_case_rows(spark):
    long_text = "é " * 400_000 + "f" * 16
    docs = documents(
        spark, [None, "", long_text, long_text, "clean"], [1, 2, 3, 3, None]
    )
    rows = find_secrets(with_conflicting_columns(docs)).select("secrets").collect()
    trailing_spans = [("hex", 800_000, 800_016)]
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        [],
        [],
        trailing_spans,
        trailing_spans,
        [],
    ]
    assert find_secrets(docs.limit(0), RULES[:1]).collect() == []


def test_redaction_merges_overlapping_spans(spark):
    texts = ['ü token="0123456789abcdef" and deadbeefdeadbeef.', "clean", "", None]
    redacted = [row.text for row in redact_secrets(documents(spark, texts)).collect()]
    assert redacted == ['ü [REDACTED]" and [REDACTED].', "clean", "", None]


def test_secret_spans_query_matches_regex_reference(spark, small_data):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    rows = queries.secret_spans(spark, small_data).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = tuple(sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
