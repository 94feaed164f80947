"""Parse raw JSON scoring requests and validate each field.

Spark first parses each payload against the declared schema, which handles nearly all records.
This fast path cannot tell why a field is null, coerces values like ``7`` to strings and rounds
long numbers. Only payloads it cannot confirm as valid fall back to a strict parser, which runs
in Arrow batches.

``column_mapping`` maps key aliases to canonical names, e.g. ``schema.PARTNER_COLUMN_MAPPING``.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from txrisk.functions import literals, times
from txrisk.operators.layout import project_with_pushdown_barrier
from txrisk.schema import CUSTOMER, REQUEST_FIELDS, TIME, to_ddl
from txrisk.sources.strict_json import parse_records
from txrisk.storage.shipping import ship_package

IS_VALID = "size(faults) = 0"
# A record's validation errors as a comma-separated string.
ERROR_SUMMARY = (
    "array_join(transform(faults, f -> concat(f.field_name, ':', f.problem)), ', ')"
)

_TYPED_RECORD_SCHEMA = f"struct<{to_ddl(REQUEST_FIELDS)}>"
_STRICT_RECORDS_SCHEMA = (
    f"array<struct<{to_ddl(REQUEST_FIELDS)}, absent array<string>>>"
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Matches strings that Spark may have coerced from a JSON number, boolean, array or object.
_POSSIBLE_NON_STRING_PATTERN = r"""r'^([\[{"]|(true|false|-?\d[\d.eE+-]*)\z)'"""


def _parse_with_schema(as_array: bool) -> str:
    """Build SQL to parse ``payload`` as a record or an array of records; null if parsing fails.

    Spark's parser ignores content after the first value. To detect trailing content, the payload
    is wrapped in a two-element array and followed by a sentinel. The sentinel contains the
    payload's own hash, so the payload cannot forge it.
    """
    sentinel = f"""'{{"{CUSTOMER}":"', sha2(payload, 256), '"}}'"""
    schema = _TYPED_RECORD_SCHEMA
    parsed_sentinel = "pair[1]"
    if as_array:
        sentinel = f"'[', {sentinel}, ']'"
        schema = f"array<{schema}>"
        parsed_sentinel = f"get({parsed_sentinel}, 0)"
    pair = f"from_json(concat('[', payload, ',', {sentinel}, ']'), 'array<{schema}>', {_STRICT_JSON_OPTIONS})"
    is_fully_parsed = (
        f"size(pair) = 2 AND {parsed_sentinel}.{CUSTOMER} = sha2(payload, 256)"
    )
    return literals.let(f"CASE WHEN {is_fully_parsed} THEN pair[0] END", pair=pair)


def _is_definitely_valid(record: str) -> str:
    """Build a SQL predicate for records that are known to be valid without strict parsing."""

    def build_field_check(name: str, dtype: str) -> str:
        if name == TIME:
            return times.is_valid(f"{record}.{name}")
        condition = (
            f"NOT RLIKE {_POSSIBLE_NON_STRING_PATTERN}"
            if dtype == "string"
            else "IS NOT NULL"
        )
        return f"{record}.{name} {condition}"

    return f"coalesce({' AND '.join(build_field_check(*field) for field in REQUEST_FIELDS.items())}, false)"


def _parse_strictly(
    payload: Column, as_array: bool, column_mapping: Mapping[str, str] | None
) -> Column:
    result_type = DataType.fromDDL(_STRICT_RECORDS_SCHEMA)
    aliases = dict(column_mapping or {})

    @F.arrow_udf(result_type)
    def parse_payloads(payloads: pa.Array) -> pa.Array:
        raw_payloads = payloads.cast(pa.large_binary()).to_pylist()
        parsed = [
            parse_records(raw, as_array, aliases) if raw else None
            for raw in raw_payloads
        ]
        return pa.array(parsed, to_arrow_type(result_type))

    return parse_payloads(payload)


def _with_parsed_payload(
    requests_df: DataFrame, as_array: bool, column_mapping: Mapping[str, str] | None
) -> DataFrame:
    """Replace ``payload`` with ``typed`` (fast path) and ``exact`` (strict fallback) columns."""
    ship_package(requests_df.sparkSession)
    is_valid = _is_definitely_valid("record")
    is_valid = (
        f"forall(given, record -> {is_valid})"
        if as_array
        else _is_definitely_valid("given")
    )
    typed_expr = literals.let(
        f"CASE WHEN {is_valid} THEN given END", given=_parse_with_schema(as_array)
    )
    fallback_payload = F.expr("CASE WHEN typed IS NULL THEN payload END")
    parsed_df = project_with_pushdown_barrier(
        requests_df, requests_df.columns, typed=typed_expr
    )
    return parsed_df.withColumn(
        "exact", _parse_strictly(fallback_payload, as_array, column_mapping)
    ).drop("payload")


def _build_validated_columns_sql(
    typed_record: str, strict_record: str, missing_record_reason: str
) -> str:
    """Build SQL for a record's 17 typed fields and ``faults`` from either parse result.

    The columns come from a generator expression, so a downstream filter cannot make Spark
    repeat the parsing.
    """

    def build_field_error(name: str) -> str:
        bad_time_case = (
            f"WHEN NOT {times.is_valid(f'{strict_record}.{name}')} THEN 'bad_time'"
        )
        problem = f"""CASE
            WHEN array_contains({strict_record}.absent, '{name}') THEN 'absent'
            WHEN {strict_record}.{name} IS NULL THEN 'wrong_type' {bad_time_case if name == TIME else ""} END"""
        return literals.struct(field_name=f"'{name}'", problem=problem)

    def with_errors(record: str, errors: str) -> str:
        return literals.struct(
            **{c: f"{record}.{c}" for c in REQUEST_FIELDS}, faults=errors
        )

    record_error = literals.struct(field_name="'*'", problem=missing_record_reason)
    field_errors = f"filter({literals.array(map(build_field_error, REQUEST_FIELDS))}, f -> f.problem IS NOT NULL)"
    strict_result = with_errors(
        strict_record,
        f"if({strict_record} IS NULL, array({record_error}), {field_errors})",
    )
    return f"inline(array(if({typed_record} IS NULL, {strict_result}, {with_errors(typed_record, 'array()')})))"


def validate_requests(
    requests_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse single-record requests into typed fields and a ``faults`` array (empty if valid).

    Also supports streaming DataFrames.
    """
    validated_columns = _build_validated_columns_sql(
        "typed", "exact[0]", "'not_object'"
    )
    return _with_parsed_payload(requests_df, False, column_mapping).selectExpr(
        "* EXCEPT (typed, exact)", validated_columns
    )


def get_valid_requests(
    requests_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the distinct requests that pass validation."""
    return (
        validate_requests(requests_df, column_mapping)
        .where(IS_VALID)
        .drop("faults")
        .distinct()
    )


def get_validation_errors(
    requests_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per distinct request and invalid field, with the error code in ``problem``."""
    return (
        validate_requests(requests_df, column_mapping)
        .selectExpr("request_id", "inline(faults)")
        .distinct()
    )


def validate_batch_calls(
    calls_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Deduplicate batch calls and explode them into one validated row per record.

    Each row has ``record_no``, the typed fields and ``faults``. A payload that is not an array of
    objects produces one row with a null ``record_no``, and an empty array produces no rows. The
    output stays partitioned by ``call_id``, so per-call aggregations need no shuffle.
    """
    zipped_records = "arrays_zip(coalesce(typed, array()), coalesce(exact, array()))"
    missing_record_reason = "if(at IS NULL, 'not_array', 'not_object')"
    return (
        _with_parsed_payload(
            calls_df.select("call_id", "received_at", "payload"), True, column_mapping
        )
        .dropDuplicates(["call_id"])
        .selectExpr(
            "*",
            "typed IS NULL AND exact IS NULL AS is_broken",
            f"{zipped_records} AS records",
        )
        .selectExpr(
            "* EXCEPT (typed, exact, records)",
            "posexplode_outer(records) AS (at, record)",
        )
        .where("at IS NOT NULL OR is_broken")
        .selectExpr(
            "call_id",
            "received_at",
            "at + 1 AS record_no",
            _build_validated_columns_sql(
                "record.`0`", "record.`1`", missing_record_reason
            ),
        )
    )
