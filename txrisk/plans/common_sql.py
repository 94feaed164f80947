"""Common table expressions shared by the DuckDB SQL for the named queries."""

from txrisk.schema import NUMERIC_FEATURES, PAYMENT_COLUMNS, REQUEST_FIELDS

NUMERIC_COLUMNS = [name for name, dtype in PAYMENT_COLUMNS.items() if dtype != "string"]
TEXT_COLUMNS = [name for name, dtype in PAYMENT_COLUMNS.items() if dtype == "string"]
ALL_COLUMNS = ", ".join(PAYMENT_COLUMNS)

NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"'\d\d\d\d-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(Z|[+-]{_HOUR_MINUTE_PATTERN})?'"


def unpivot_sql(table: str, columns, dtype: str, id_columns_sql: str = "") -> str:
    """Build SQL that unpivots columns into ``column_name`` and ``v``, keeping nulls."""
    return " UNION ALL ".join(
        f"SELECT {id_columns_sql} '{name}' AS column_name, {name}::{dtype} AS v FROM {table}"
        for name in columns
    )


def clock(column: str) -> str:
    """Build SQL that parses a local timestamp, ignoring its UTC offset; null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, {_TIMESTAMP_PATTERN}) AND {column}[:4] <> '0000'
        THEN try_cast({column}[:19] AS TIMESTAMP) END"""


def half_even_percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half-even to two decimal places."""
    return f"round_even(10000::DOUBLE * {numerator} / {denominator}, 0) / 100"


def date_features_sql(timestamp: str) -> str:
    """Build SQL that extracts the hour, day, month and year from a timestamp."""
    parts = ("hour", "day", "month", "year")
    return ", ".join(
        f"{part}({timestamp})::INT AS transaction_{part}" for part in parts
    )


def parsed_times_cte(cte_name: str, source: str) -> str:
    """Build a CTE that converts NaN to null and adds ``clock`` (local) and ``instant`` (UTC)."""
    return f"""{cte_name} AS (
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount,
                      if(isnan(transaction_value), NULL, transaction_value) AS transaction_value),
        {clock("transaction_start_time")} AS clock,
        clock - to_minutes(coalesce(
            try_cast(transaction_start_time[20:22] AS INT) * 60
            + try_cast(transaction_start_time[20] || transaction_start_time[24:25] AS INT), 0
        )) AS instant
    FROM {source})"""


def numeric_features_cte(
    cte_name: str, source: str, group_by: str = "customer_id"
) -> str:
    """Build a CTE that adds the nine numeric features to payments with parsed timestamps.

    Aggregates are rounded so that floating-point error does not make equal values differ.
    """
    return f"""{cte_name} AS (
    SELECT *, {date_features_sql("clock")}
    FROM {source} LEFT JOIN (
        SELECT {group_by},
            round(coalesce(fsum(amount), 0), 6) AS total_transaction_amount,
            round(fsum(amount) / count(amount), 9) AS average_transaction_amount,
            count(amount) AS transaction_count,
            round(stddev_samp(amount), 8) AS transaction_variability
        FROM {source} GROUP BY ALL
    ) USING ({group_by}))"""


def rfm_sql(source: str) -> str:
    """Build SQL for each customer's recency, frequency and monetary value (RFM).

    ``source`` must contain payments with parsed timestamps.
    """
    return f"""SELECT customer_id,
        date_diff('second', max(instant), (SELECT max(instant) FROM {source})) // 86400 AS recency,
        count(*) AS frequency, coalesce(fsum(amount), 0) AS monetary
    FROM {source} WHERE customer_id IS NOT NULL GROUP BY customer_id"""


PAYMENTS_CTE = parsed_times_cte("pay", "payments")
FEATURES_CTE = f"{PAYMENTS_CTE}, {numeric_features_cte('feat', 'pay')}"
NUMERIC_VALUES_CTE = (
    f"{PAYMENTS_CTE}, nums AS ({unpivot_sql('pay', NUMERIC_COLUMNS, 'DOUBLE')})"
)
TEXT_VALUES_CTE = f"texts AS ({unpivot_sql('payments', TEXT_COLUMNS, 'VARCHAR')})"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_NAMED_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in PAYMENT_COLUMNS
)
_INVALID_NUMBER_CASES = " ".join(
    f"""WHEN NOT regexp_full_match({name}, {NUMBER_PATTERN})
        OR '{dtype}' = 'int' AND contains({name}, '.')
        OR {name} IS NOT NULL AND try_cast({name} AS {dtype}) IS NULL THEN 'bad_number:{name}'"""
    for name, dtype in PAYMENT_COLUMNS.items()
    if dtype != "string"
)
_TYPED_FIELDS = ", ".join(
    f"try_cast({c} AS {dtype}) AS {c}" for c, dtype in PAYMENT_COLUMNS.items()
)


def csv_records_cte(
    lines_table: str, column_mapping: dict[str, str] | None = None
) -> str:
    """Build CTEs that parse raw CSV lines into ``classified`` lines and typed ``records``."""
    header = (
        f"[coalesce((MAP {column_mapping})[f], f) FOR f IN fields]"
        if column_mapping
        else "fields"
    )
    return f"""split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})*') THEN [
        if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM {lines_table}),
named AS (
    SELECT *, {_NAMED_FIELDS}
    FROM split LEFT JOIN (
        SELECT file_id, {header} AS header FROM split
        WHERE line_no = 1 AND list_sort(header) = {sorted(PAYMENT_COLUMNS)}
    ) USING (file_id)),
full_lines AS (FROM named WHERE header IS NOT NULL AND line_no > 1 AND len(fields) = 16),
classified AS (
    SELECT *, CASE WHEN header IS NULL THEN 'no_proper_header' WHEN line_no = 1 THEN NULL
        WHEN fields IS NULL THEN 'broken_quoting' WHEN len(fields) <> 16 THEN 'wrong_field_count'
        WHEN transaction_id IS NULL THEN 'no_transaction_id' {_INVALID_NUMBER_CASES} END AS reason
    FROM named),
records AS (
    SELECT delivered_at, file_id, line_no, {_TYPED_FIELDS}
    FROM classified WHERE reason IS NULL AND line_no > 1)"""


CSV_CTE = csv_records_cte("payment_csv")


def validated_records_cte(keys: str) -> str:
    """Build CTEs that validate ``docs(<keys>, doc)``.

    ``faults`` holds each record's validation errors and ``valid`` holds the typed valid records.
    """
    field_specs = ", ".join(
        f"{{'name': '{c}', 'kind': '{dtype}'}}" for c, dtype in REQUEST_FIELDS.items()
    )
    casts = ", ".join(
        f"try_cast(doc ->> '{c}' AS {dtype}) AS {c}"
        for c, dtype in REQUEST_FIELDS.items()
    )
    return f"""faults AS (
    SELECT {keys}, '*' AS field_name, 'not_object' AS problem
    FROM docs WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT {keys}, name, CASE
        WHEN given IS NULL THEN 'absent'
        WHEN kind = 'string' THEN CASE WHEN held <> 'VARCHAR' THEN 'wrong_type'
            WHEN name = 'transaction_start_time' AND {clock("given")} IS NULL THEN 'bad_time' END
        WHEN held NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND NOT regexp_full_match(given, {NUMBER_PATTERN}) THEN 'wrong_type'
        WHEN kind = 'bigint' AND (try_cast(given AS BIGINT) IS NULL
            OR try_cast(given AS DOUBLE) % 1 <> 0) THEN 'wrong_type' END AS problem
    FROM (SELECT *, doc ->> name AS given, json_type(doc, name) AS held
          FROM (SELECT *, unnest([{field_specs}], recursive := true)
                FROM docs WHERE json_type(doc) = 'OBJECT'))
    WHERE problem IS NOT NULL),
valid AS (SELECT * EXCLUDE (doc), {casts} FROM docs ANTI JOIN faults USING ({keys}))"""


_PAYLOAD_JSON = "CASE WHEN json_valid(payload) THEN payload::JSON END"
_RECOMPUTED_DATE_FEATURES = f"""* EXCLUDE (transaction_hour, transaction_day, transaction_month, transaction_year),
    {date_features_sql(clock("transaction_start_time"))},
    NULL::DOUBLE AS transaction_value, NULL::INT AS fraud_result"""

REQUESTS_CTE = f"""docs AS (
    SELECT request_id, received_at, {_PAYLOAD_JSON} AS doc
    FROM (SELECT DISTINCT * FROM score_requests)),
{validated_records_cte("request_id")},
requests AS (SELECT {_RECOMPUTED_DATE_FEATURES} FROM valid)"""

CALLS_CTE = f"""calls AS (
    SELECT call_id, {_PAYLOAD_JSON} AS doc,
        coalesce(json_type(doc) = 'ARRAY'
            AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$[*]')), false) AS is_array
    FROM (SELECT DISTINCT * FROM batch_requests)),
docs AS (
    SELECT call_id, generate_subscripts(doc -> '$[*]', 1)::INT AS record_no,
        unnest(doc -> '$[*]') AS doc
    FROM calls WHERE is_array),
{validated_records_cte("call_id, record_no")},
accepted AS (SELECT {_RECOMPUTED_DATE_FEATURES} FROM valid ANTI JOIN faults USING (call_id))"""


def decile_bins_cte(source: str) -> str:
    """Build CTEs for decile ``edges`` and ``bins`` (one row per bin) from unpivoted features."""
    return f"""sorted AS (
    SELECT column_name, list(v ORDER BY v) AS vs, count(*) - 1 AS last
    FROM {source} WHERE v IS NOT NULL GROUP BY ALL),
edges AS (
    SELECT column_name, list_sort(list_distinct([
        vs[last * k // 10 + 1]
        + (vs[(last * k + 9) // 10 + 1] - vs[last * k // 10 + 1]) * (last * k % 10) / 10
        FOR k IN range(11)])) AS cuts
    FROM sorted),
bins AS (
    SELECT column_name, bin_no::INT AS bin_no, cuts[bin_no] AS lo, cuts[bin_no + 1] AS hi,
        if(bin_no = 1, '-Infinity', lo) AS above,
        if(bin_no + 1 = len(cuts), 'Infinity', hi) AS up_to
    FROM (SELECT *, unnest(range(1, len(cuts))) AS bin_no FROM edges))"""


WOE_CTE = f"""{FEATURES_CTE},
labelled AS (FROM feat LEFT JOIN risk_labels USING (customer_id)),
unfilled AS ({unpivot_sql("labelled", NUMERIC_FEATURES, "DOUBLE", "is_high_risk,")}),
medians AS (SELECT column_name, median(v) AS middle FROM unfilled GROUP BY ALL),
filled AS (
    SELECT column_name, is_high_risk, coalesce(v, middle) AS v
    FROM unfilled JOIN medians USING (column_name)),
{decile_bins_cte("filled")},
woe AS (
    SELECT *, ln((good + 0.5) / all_good / ((bad + 0.5) / all_bad)) AS woe
    FROM (SELECT b.*, count(*) FILTER (is_high_risk = 0) AS good,
              count(*) FILTER (is_high_risk = 1) AS bad,
              (SELECT count(*) FROM labelled WHERE is_high_risk = 0) AS all_good,
              (SELECT count(*) FROM labelled WHERE is_high_risk = 1) AS all_bad
          FROM bins b LEFT JOIN filled f
              ON b.column_name = f.column_name AND v > above AND v <= up_to
          GROUP BY ALL)
    JOIN medians USING (column_name))"""
