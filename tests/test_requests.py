"""Tests for JSON request validation. The malformed payloads are synthetic."""

import json

from tests.helpers import (
    REQUEST,
    collect_by_key,
    column,
    make_call_log,
    make_request_json,
)
from txrisk.schema import PARTNER_COLUMN_MAPPING, REQUEST_FIELDS, TIME
from txrisk.sources.requests import (
    validate_batch_calls,
    validate_requests,
    get_valid_requests,
)


def make_request_with_raw_field(field: str, raw_json: str) -> str:
    """Build a request with one field set to the given JSON text verbatim."""
    return make_request_json(**{field: "RAW"}).replace('"RAW"', raw_json)


def collect_request_errors(spark, payloads) -> list[dict]:
    rows = (
        validate_requests(make_call_log(spark, payloads))
        .orderBy("request_id")
        .collect()
    )
    return [dict(row.faults) for row in rows]


def collect_batch_call_errors(spark, payloads) -> list[dict]:
    rows = (
        validate_batch_calls(make_call_log(spark, payloads, key="call_id"))
        .orderBy("call_id")
        .collect()
    )
    return [dict(row.faults) for row in rows]


def test_equivalent_payloads_parse_to_same_record(spark):
    payloads = [
        make_request_json(),
        json.dumps(dict(reversed(REQUEST.items())), indent=2),
        make_request_json(
            amount="100.0", transaction_count="3", pricing_strategy="2.00"
        ),
        make_request_json(transaction_count=3.0, amount=100),
        make_request_with_raw_field("transaction_count", "30e-1"),
        make_request_with_raw_field("amount", "1E2"),
        make_request_with_raw_field("customer_id", r'"c1"'),
        make_request_json(
            extra={"amount": [None, {"deep": "x" * 10_000}]}, AMOUNT="other"
        ),
        make_request_with_raw_field("extra", '{"twice": 1, "twice": 2}'),
    ]
    parsed_df = get_valid_requests(make_call_log(spark, payloads))
    assert [row.asDict() for row in parsed_df.select(*REQUEST_FIELDS).collect()] == [
        REQUEST
    ] * 9


def test_strings_resembling_other_json_types_remain_strings(spark):
    values = ["7", "true", "{}", "[1]", "", "null", " spaced "]
    parsed_df = get_valid_requests(
        make_call_log(spark, [make_request_json(customer_id=value) for value in values])
    )
    assert [
        row.customer_id for row in parsed_df.orderBy("request_id").collect()
    ] == values


def test_integer_fields_accept_full_int64_range(spark):
    limits = [2**63 - 1, -(2**63), str(2**63 - 1)]
    parsed_df = get_valid_requests(
        make_call_log(spark, [make_request_json(transaction_count=n) for n in limits])
    )
    assert column(parsed_df, "transaction_count", order="request_id") == list(
        map(int, limits)
    )


def test_type_mismatches_are_reported(spark):
    cases = [
        *(
            ("customer_id", raw)
            for raw in ("7", "-1.5e300", "1e999", "true", "[]", '{"a": "b"}')
        ),
        *(
            ("amount", raw)
            for raw in ('""', '"many"', '"1e2"', '"NaN"', '" 1"', "false", "[1]")
        ),
        *(
            ("transaction_count", raw)
            for raw in ("3.5", '"3.5"', "35e-1", "1e19", str(2**63))
        ),
        ("transaction_count", f'"{2**63}"'),
        *(("transaction_count", raw) for raw in ("3.00000000000000000001e0", "1e-400")),
        *(("transaction_count", f"1e{sign}{'9' * 30}") for sign in "+-"),
        ("amount", '{"a": 1, "a": 2}'),
        ("transaction_start_time", "1770000000"),
    ]
    payloads = [make_request_with_raw_field(field, raw) for field, raw in cases]
    expected = [{field: "wrong_type"} for field, _ in cases]
    assert collect_request_errors(spark, payloads) == expected
    assert (
        collect_batch_call_errors(spark, [f"[{payload}]" for payload in payloads])
        == expected
    )


def test_integers_are_parsed_without_precision_loss(spark):
    parsed_df = get_valid_requests(
        make_call_log(
            spark,
            [make_request_with_raw_field("transaction_count", "9007199254740993e0")],
        )
    )
    assert column(parsed_df, "transaction_count") == [9007199254740993]


def test_extra_fields_allow_deep_nesting_and_long_values(spark):
    payloads = [
        make_request_with_raw_field("extra", "[" * 1_100 + "]" * 1_100),
        make_request_with_raw_field("extra", "7" * 1_200),
    ]
    assert collect_request_errors(spark, payloads) == [{}, {}]
    assert collect_batch_call_errors(
        spark, [f"[{payload}]" for payload in payloads]
    ) == [{}, {}]


def test_nested_json_is_validated_at_any_depth(spark):
    prefix = '[{"]\\"":' * 30_000
    suffix = "}]" * 30_000
    extras = [
        f"{prefix}1{suffix}",
        f"{prefix}01{suffix}",
        f"{prefix}[1}}{suffix}",
        f"{prefix}1{suffix[2:]}",
        prefix,
    ]
    payloads = [make_request_with_raw_field("extra", extra) for extra in extras] + [
        make_request_with_raw_field("amount", extras[0])
    ]
    expected = [{}, *[{"*": "not_object"}] * 4, {"amount": "wrong_type"}]
    assert collect_request_errors(spark, payloads) == expected


def test_payloads_with_trailing_content_are_rejected(spark):
    valid_json = make_request_json()
    request_payloads = [f"{valid_json},{tail}] junk" for tail in ("null", valid_json)]
    assert collect_request_errors(spark, request_payloads) == [{"*": "not_object"}] * 2
    batch_payloads = [
        f"[{valid_json}],{tail}] junk" for tail in ("null", f"[{valid_json}]")
    ]
    assert collect_batch_call_errors(spark, batch_payloads) == [{"*": "not_array"}] * 2


def test_field_aliases_require_explicit_column_mapping(spark):
    aliased_request = {
        field.title().replace("_", ""): value for field, value in REQUEST.items()
    }
    log_df = make_call_log(spark, [json.dumps(aliased_request)])
    assert get_valid_requests(log_df).isEmpty()
    assert (
        get_valid_requests(log_df, PARTNER_COLUMN_MAPPING)
        .select(*REQUEST_FIELDS)
        .first()
        .asDict()
        == REQUEST
    )


def test_all_validation_errors_are_reported_per_request(spark):
    payload = make_request_json(
        amount=None, transaction_start_time="2026-02-30T00:00:00Z"
    )
    [mixed_errors, empty_object_errors] = collect_request_errors(
        spark, [payload.replace("channel_id", "Channel_Id"), "{}"]
    )
    assert mixed_errors == {
        TIME: "bad_time",
        "channel_id": "absent",
        "amount": "absent",
    }
    assert empty_object_errors == dict.fromkeys(REQUEST_FIELDS, "absent")


def test_payload_must_be_a_single_json_object(spark):
    valid_json = make_request_json()
    payloads = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "timed out",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
    ]
    payloads += [
        f"{valid_json},{valid_json}",
        f"{valid_json}]",
        valid_json.replace('"', "'"),
        make_request_with_raw_field("amount", "NaN"),
    ]
    assert collect_request_errors(spark, payloads) == [{"*": "not_object"}] * len(
        payloads
    )


def test_object_detection_matches_python_json_on_corrupted_payloads(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_json = make_request_json(extra={"list": [1, {"text": "a"}]})
    payloads = [valid_json[:i] for i in range(len(valid_json))] + [
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for replacement in ("", '"', ",", "}", "]", "{", "\\", "\n", "0")
    ]
    request_errors = collect_request_errors(spark, payloads)
    assert [
        p
        for p, errors in zip(payloads, request_errors)
        if ("*" in errors) == is_json_object(p)
    ] == []


def test_truncated_batch_payloads_are_rejected(spark):
    payload = f"[{make_request_json()}, {make_request_json()}]"
    calls_df = make_call_log(
        spark, [payload[:i] for i in range(len(payload))], key="call_id"
    )
    errors = column(
        validate_batch_calls(calls_df).selectExpr("inline(faults)"), "problem"
    )
    assert errors == ["not_array"] * len(payload)


def test_requests_are_deduplicated(spark):
    log_df = make_call_log(spark, [make_request_json()])
    assert get_valid_requests(log_df.union(log_df)).count() == 1


def test_batch_calls_are_validated_per_record(spark):
    valid_json = make_request_json()
    coercible_json = make_request_json(amount="5")
    invalid_json = make_request_json(amount="x")
    arrays = [
        f"[{valid_json},{valid_json}]",
        f"[{valid_json},{invalid_json},{coercible_json},null]",
        "[]",
    ]
    calls_df = make_call_log(
        spark, [*arrays, None, valid_json, f"[{valid_json},3]"], key="call_id"
    )
    validated_df = validate_batch_calls(calls_df.union(calls_df))
    records = collect_by_key(
        validated_df.selectExpr("struct(call_id, record_no) AS at", "*"), "at"
    )
    assert {key: (row.amount, dict(row.faults)) for key, row in records.items()} == {
        (0, 1): (100, {}),
        (0, 2): (100, {}),
        (1, 1): (100, {}),
        (1, 2): (None, {"amount": "wrong_type"}),
        (1, 3): (5, {}),
        (1, 4): (None, {"*": "not_object"}),
        (3, None): (None, {"*": "not_array"}),
        (4, None): (None, {"*": "not_array"}),
        (5, None): (None, {"*": "not_array"}),
    }
