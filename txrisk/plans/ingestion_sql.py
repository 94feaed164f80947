"""DuckDB SQL for the queries over delivered CSV files and logged requests."""

from txrisk.plans.common_sql import (
    ALL_COLUMNS,
    CALLS_CTE,
    CSV_CTE,
    NUMERIC_COLUMNS,
    PAYMENTS_CTE,
    NUMBER_PATTERN,
    REQUESTS_CTE,
    unpivot_sql,
    rfm_sql,
    parsed_times_cte,
)
from txrisk.schema import PAYMENT_COLUMNS

_LATEST_RECORDS_CTE = """latest AS (
    FROM records QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1)"""

INGEST_PAYMENT_CSV = f"WITH {CSV_CTE} SELECT file_id, {ALL_COLUMNS} FROM records"

QUARANTINED_LINES = f"""WITH {CSV_CTE}
SELECT file_id, line_no, reason, line_text FROM classified WHERE reason IS NOT NULL"""

INFER_CSV_SCHEMA = f"""WITH {CSV_CTE}
SELECT file_id, column_name,
    CASE WHEN count(v) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+'))
            AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, {NUMBER_PATTERN})) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(v) AS value_count, count(line_no) - count(v) AS empty_count
FROM (SELECT file_id, unnest(header) AS column_name FROM named WHERE line_no = 1)
LEFT JOIN ({unpivot_sql("full_lines", PAYMENT_COLUMNS, "VARCHAR", "file_id, line_no,")})
    USING (file_id, column_name)
GROUP BY file_id, column_name"""

_IS_NUMERIC_EXPRS = {
    name: f"regexp_full_match({name}, {NUMBER_PATTERN})" for name in NUMERIC_COLUMNS
}
COERCE_NUMERIC = f"""WITH {CSV_CTE}
SELECT file_id, line_no,
    {", ".join(f"if({is_numeric}, try_cast({c} AS DOUBLE), 0) AS {c}" for c, is_numeric in _IS_NUMERIC_EXPRS.items())},
    {" + ".join(f"if({is_numeric}, 0, 1)" for is_numeric in _IS_NUMERIC_EXPRS.values())} AS zero_filled
FROM full_lines"""

MERGE_PAYMENT_CSV = f"""WITH {PAYMENTS_CTE}, {CSV_CTE}, {_LATEST_RECORDS_CTE}
SELECT DISTINCT {ALL_COLUMNS}, 'kept' AS change_kind
FROM pay ANTI JOIN latest USING (transaction_id)
UNION ALL
SELECT {ALL_COLUMNS},
    if(transaction_id IN (SELECT transaction_id FROM payments), 'replaced', 'inserted')
FROM latest"""

REFRESH_CUSTOMER_RFM = f"""WITH {CSV_CTE}, {_LATEST_RECORDS_CTE},
standing AS (
    FROM payments ANTI JOIN latest USING (transaction_id)
    UNION ALL SELECT {ALL_COLUMNS} FROM latest),
{parsed_times_cte("timed", "standing")}
SELECT *, NOT EXISTS (FROM payments WHERE payments.customer_id = rfm.customer_id) AS is_new
FROM ({rfm_sql("timed")}) AS rfm"""

PARSE_REQUESTS = f"WITH {REQUESTS_CTE} FROM valid"

REQUEST_REJECTS = f"WITH {REQUESTS_CTE} FROM faults"

BATCH_CALL_REJECTS = f"""WITH {CALLS_CTE}
FROM faults
UNION ALL
SELECT call_id, NULL, '*', 'not_array' FROM calls WHERE NOT is_array"""
