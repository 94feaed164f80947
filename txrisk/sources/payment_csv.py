"""Parse payment CSV files line by line so that malformed lines do not affect valid ones.

Input DataFrames have one row per line: ``file_id``, 1-based ``line_no``, ``delivered_at`` and
``line_text``. Column order can vary between files, which Spark's CSV reader does not support,
so fields are resolved against each file's own header.

A *valid header* is a first line with exactly the 16 payment column names. A *record* is a later
line with 16 fields, a transaction ID, and numeric fields that are empty or plain numbers. If a
``column_mapping`` such as ``schema.PARTNER_COLUMN_MAPPING`` is given, headers may also use its
aliases.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.numbers import parse_number
from txrisk.operators.joins import lookup_join
from txrisk.operators.layout import project_with_pushdown_barrier
from txrisk.schema import PAYMENT_COLUMNS, PAYMENT_ID
from txrisk.storage.scratch import materialize

# Sort keys that order records by delivery; later deliveries supersede earlier ones.
DELIVERY_ORDER = ("delivered_at", "file_id", "line_no")
MISSING_FIRST_LINE = "first_line_not_delivered"

_COLUMN_COUNT = len(PAYMENT_COLUMNS)
_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in PAYMENT_COLUMNS.items() if dtype != "string"
}
_COLUMN_NAMES = literals.array(f"'{name}'" for name in PAYMENT_COLUMNS)
# Matches a field and its trailing comma. The field is fully quoted or does not start with a quote.
_FIELD_PATTERN = r"""r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),' """


def split_fields(line: str) -> str:
    """Build SQL to split a line into unquoted, untrimmed fields; null if quoting is malformed."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {_FIELD_PATTERN}, 1)"
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN array_join({raw_fields}, ',') = {line} THEN transform({raw_fields}, f -> {unquoted}) END"""


def _parse_headers(
    lines_df: DataFrame, column_mapping: Mapping[str, str] | None
) -> DataFrame:
    """Return the payment column positions for each file that has a first line.

    The ``positions`` array is empty if the header is invalid.
    """
    header = split_fields("line_text")
    if column_mapping:
        alias_map = f"map({', '.join(literals.text(name) for pair in column_mapping.items() for name in pair)})"
        header = f"transform({header}, given -> coalesce(try_element_at({alias_map}, given), given))"
    is_valid = f"size(names) = {_COLUMN_COUNT} AND size(array_except({_COLUMN_NAMES}, names)) = 0"
    positions = f"transform({_COLUMN_NAMES}, name -> int(array_position(names, name)))"
    headers_df = project_with_pushdown_barrier(
        lines_df.filter("line_no = 1"), ["file_id"], names=header
    )
    return headers_df.selectExpr(
        "file_id", f"if({is_valid}, {positions}, array()) AS positions"
    )


def _extract_named_fields(
    lines_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``header_ok``, ``field_count`` and each payment column as a string (null if empty)."""
    joined_df = lookup_join(
        lines_df, materialize(_parse_headers(lines_df, column_mapping)), "file_id"
    )
    split_df = project_with_pushdown_barrier(
        joined_df, joined_df.columns, fields=split_fields("line_text")
    )
    return split_df.selectExpr(
        *lines_df.columns,
        "array_size(positions) > 0 AS header_ok",
        "array_size(fields) AS field_count",
        *(
            f"nullif(try_element_at(fields, get(positions, {index})), '') AS {name}"
            for index, name in enumerate(PAYMENT_COLUMNS)
        ),
    )


def _filter_complete_lines(lines_df: DataFrame) -> DataFrame:
    """Keep valid headers and their data lines that have the expected field count."""
    return _extract_named_fields(lines_df).filter(
        f"header_ok AND field_count = {_COLUMN_COUNT}"
    )


def classify_lines(
    lines_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Label each line with an ``outcome`` of 'header', 'record' or 'bad'.

    Records include the typed payment columns, and bad lines include a rejection ``reason``.
    """
    fields_df = _extract_named_fields(lines_df, column_mapping)
    numeric_exprs = {
        f"{c}_number": parse_number(c, dtype) for c, dtype in _NUMERIC_COLUMNS.items()
    }
    bad_number_cases = " ".join(
        f"WHEN {name} IS NOT NULL AND {name}_number IS NULL THEN 'bad_number:{name}'"
        for name in _NUMERIC_COLUMNS
    )
    reason = f"""CASE
        WHEN header_ok IS NULL THEN '{MISSING_FIRST_LINE}'
        WHEN NOT header_ok THEN 'no_proper_header'
        WHEN line_no = 1 THEN NULL
        WHEN field_count IS NULL THEN 'broken_quoting'
        WHEN field_count <> {_COLUMN_COUNT} THEN 'wrong_field_count'
        WHEN {PAYMENT_ID} IS NULL THEN 'no_transaction_id'
        {bad_number_cases} END"""
    typed_columns = (
        f"{c}_number AS {c}" if c in _NUMERIC_COLUMNS else c for c in PAYMENT_COLUMNS
    )
    outcome = "if(reason IS NULL, if(line_no = 1, 'header', 'record'), 'bad')"
    return (
        project_with_pushdown_barrier(fields_df, fields_df.columns, **numeric_exprs)
        .selectExpr(*lines_df.columns, *typed_columns, f"{reason} AS reason")
        .selectExpr("*", f"{outcome} AS outcome")
    )


def parse_payment_records(lines_df: DataFrame) -> DataFrame:
    """Return valid, typed payment records with their delivery time, file ID and line number."""
    records_df = classify_lines(lines_df).filter("outcome = 'record'")
    return records_df.select(*DELIVERY_ORDER, *PAYMENT_COLUMNS)


def coerce_numbers(lines_df: DataFrame) -> DataFrame:
    """Parse the numeric fields of complete data lines, filling empty or invalid values with 0."""
    data_lines_df = _filter_complete_lines(lines_df).filter("line_no > 1")
    parsed_df = data_lines_df.selectExpr(
        "file_id",
        "line_no",
        *(f"{parse_number(name)} AS {name}" for name in _NUMERIC_COLUMNS),
    )
    return parsed_df.selectExpr(
        "file_id",
        "line_no",
        *(f"coalesce({name}, 0D) AS {name}" for name in _NUMERIC_COLUMNS),
        " + ".join(f"int({name} IS NULL)" for name in _NUMERIC_COLUMNS)
        + " AS zero_filled",
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file.

    A column with no values is reported as 'empty', including in header-only files.
    """
    fields = literals.array(PAYMENT_COLUMNS)
    type_names = "array('empty', 'bigint', 'double', 'string')"
    type_rank = f"""CASE
        WHEN field IS NULL OR line_no = 1 THEN 0
        WHEN {parse_number("field")} IS NULL THEN 3
        WHEN {parse_number("field", "bigint")} IS NULL THEN 2
        ELSE 1 END"""
    return (
        _filter_complete_lines(lines_df)
        .selectExpr("file_id", "line_no", f"posexplode({fields}) AS (at, field)")
        .groupBy("file_id", "at")
        .agg(
            F.expr(f"{type_names}[max({type_rank})] AS inferred_type"),
            F.expr("count(field) FILTER (WHERE line_no > 1) AS value_count"),
            F.expr("count(*) - count(field) AS empty_count"),
        )
        .selectExpr(
            "file_id", f"{_COLUMN_NAMES}[at] AS column_name", "* EXCEPT (file_id, at)"
        )
    )
