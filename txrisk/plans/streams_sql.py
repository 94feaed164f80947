"""DuckDB SQL for the expected result of each streaming query once all input is processed."""

from txrisk.plans.common_sql import (
    CSV_CTE,
    FEATURES_CTE,
    NUMERIC_COLUMNS,
    PAYMENTS_CTE,
    REQUESTS_CTE,
    unpivot_sql,
)
from txrisk.plans.evaluation_sql import RISK_LEVEL
from txrisk.plans.scoring_sql import (
    DECISION_COLUMNS,
    RESPONSE_COLUMNS,
    SCORED_REQUESTS,
    build_scoring_ctes,
)
from txrisk.schema import CUSTOMER_FIGURES

STREAM_DELIVERY_AUDIT = f"""WITH {CSV_CTE}
SELECT file_id, bool_and(header IS NOT NULL) AS header_ok, count(*) AS line_count,
    count(records.transaction_id) AS record_count, count(reason) AS bad_count,
    count(DISTINCT records.transaction_id) AS id_count,
    coalesce(fsum(records.amount), 0) AS amount_total
FROM classified LEFT JOIN records USING (file_id, line_no) GROUP BY file_id"""

STREAM_CUSTOMER_FIGURES = f"""WITH {FEATURES_CTE}
SELECT customer_id, max(instant) AS last_time, count(*) AS frequency, {", ".join(CUSTOMER_FIGURES)}
FROM feat WHERE customer_id IS NOT NULL GROUP BY ALL"""

_PAYMENT_DAY = "coalesce(strftime(instant, '%Y-%m-%d'), 'unknown') AS payment_day,"
STREAM_DAILY_PROFILE = f"""WITH {PAYMENTS_CTE}
SELECT payment_day, column_name, count(*) AS row_count, count(*) - count(v) AS missing_count,
    favg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, max(v) AS max_value
FROM ({unpivot_sql("pay", NUMERIC_COLUMNS, "DOUBLE", _PAYMENT_DAY)}) GROUP BY ALL"""

SCORE_REQUEST_STREAM = f"""WITH {SCORED_REQUESTS}
SELECT request_id, customer_id, {RESPONSE_COLUMNS} FROM scored"""

_TRUSTED_FIGURES = ", ".join(
    f"if(known.customer_id IS NULL, requests.{c}, known.{c}) AS {c}"
    for c in CUSTOMER_FIGURES
)
STREAM_SCORE_WITH_HISTORY = f"""WITH {REQUESTS_CTE},
refigured AS (
    SELECT requests.* REPLACE ({_TRUSTED_FIGURES}), known.customer_id IS NOT NULL AS known_customer
    FROM requests LEFT JOIN ({STREAM_CUSTOMER_FIGURES}) AS known
        ON requests.customer_id = known.customer_id),
{build_scoring_ctes("refigured")}
SELECT request_id, customer_id, known_customer, round(probability, 4) AS probability_of_default,
    {RISK_LEVEL} AS risk_level
FROM scored"""

STREAM_HOURLY_DECISIONS = f"""WITH {SCORED_REQUESTS}
SELECT date_trunc('hour', docs.received_at) AS hour_start, count(*) AS request_count,
    count(*) - count(probability) AS invalid_count,
    count(*) FILTER ({RISK_LEVEL} = 'Low') AS low_count,
    count(*) FILTER ({RISK_LEVEL} = 'Medium') AS medium_count,
    count(*) FILTER ({RISK_LEVEL} = 'High') AS high_count,
    avg(probability) AS mean_probability
FROM docs LEFT JOIN scored USING (request_id) GROUP BY ALL"""

STREAM_LATEST_DECISION = f"""WITH {SCORED_REQUESTS}
SELECT customer_id, request_id, received_at, {DECISION_COLUMNS}
FROM scored
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) = 1"""
