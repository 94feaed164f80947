"""DuckDB SQL equivalents of the scoring queries. Each row is expanded to one row per model term."""

from txrisk.plans.common_sql import (
    CALLS_CTE,
    FEATURES_CTE,
    REQUESTS_CTE,
    csv_records_cte,
    unpivot_sql,
    numeric_features_cte,
    parsed_times_cte,
)
from txrisk.plans.evaluation_sql import RECOMMENDATION, RISK_LEVEL
from txrisk.schema import (
    CATEGORY_COLUMNS,
    NUMERIC_FEATURES,
    PARTNER_COLUMN_MAPPING,
    PASSTHROUGH_COLUMNS,
)

_NUMERIC_CASES = " ".join(
    f"WHEN '{c}' THEN {c}::DOUBLE" for c in NUMERIC_FEATURES + PASSTHROUGH_COLUMNS
)
_CATEGORY_CASES = " ".join(
    f"WHEN '{name}' THEN {name}::VARCHAR" for name in CATEGORY_COLUMNS
)
_TERM_INPUT = f"""CASE t.feature {_NUMERIC_CASES} WHEN 'amount_vs_avg' THEN ratio END AS x,
    coalesce(CASE t.kind
        WHEN 'binned' THEN if(x IS NULL, NULL, t.woe[1 + len([e FOR e IN t.edges IF e < x])])
        WHEN 'indicator' THEN (CASE t.feature {_CATEGORY_CASES} END = t.category)::DOUBLE
        ELSE x END, t.if_missing) AS input_value"""

DECISION_COLUMNS = f"""round(probability, 4) AS probability_of_default, {RISK_LEVEL} AS risk_level,
    {RECOMMENDATION} AS recommendation"""
RESPONSE_COLUMNS = f"""{DECISION_COLUMNS}, (SELECT model_name FROM model) AS model_used,
    (SELECT model_version FROM model) AS model_version"""


def _build_model_cte(versions_back: int = 0) -> str:
    return f"""model AS (
    FROM model_registry WHERE model_name = 'payer_risk'
    ORDER BY model_version DESC LIMIT 1 OFFSET {versions_back})"""


def build_scoring_ctes(
    table: str,
    mean_expr: str = "(SELECT amount_mean FROM model)",
    versions_back: int = 0,
) -> str:
    """Build the ``model``, ``inputs`` (per row and term) and ``scored`` CTEs."""
    return f"""{_build_model_cte(versions_back)},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, amount / nullif({mean_expr}, 0) AS ratio FROM {table}),
inputs AS (
    SELECT *, concat_ws('_', t.feature, t.category) AS feature_name, {_TERM_INPUT}
    FROM (SELECT * EXCLUDE (terms), unnest(terms) AS t, generate_subscripts(terms, 1) AS term_no
          FROM (SELECT *, (SELECT terms FROM model) AS terms FROM numbered))),
scored AS (
    FROM numbered JOIN (
        SELECT row_no, 1 / (1 + exp(-(SELECT intercept FROM model) - fsum(t.weight * input_value)))
            AS probability
        FROM inputs GROUP BY row_no
    ) USING (row_no))"""


SCORED_REQUESTS = f"{REQUESTS_CTE}, {build_scoring_ctes('requests')}"

SCORE_BATCH_CALLS = f"""WITH {CALLS_CTE},
refigured AS (
    SELECT * REPLACE (
        sum(amount) OVER own AS total_transaction_amount,
        avg(amount) OVER own AS average_transaction_amount,
        count(amount) OVER own AS transaction_count,
        stddev_samp(amount) OVER own AS transaction_variability)
    FROM accepted WINDOW own AS (PARTITION BY call_id, customer_id)),
{build_scoring_ctes("refigured", "round(avg(amount) OVER (PARTITION BY call_id), 10)")}
SELECT call_id, record_no, customer_id, {RESPONSE_COLUMNS} FROM scored"""

RESCORE_PAYMENT_HISTORY = f"""WITH {FEATURES_CTE}, {build_scoring_ctes("feat", "avg(amount) OVER ()")}
SELECT transaction_id, customer_id, {RESPONSE_COLUMNS} FROM scored"""

SCORE_PARTNER_FILES = f"""WITH {csv_records_cte("partner_csv", PARTNER_COLUMN_MAPPING)},
{parsed_times_cte("timed", "records")}, {numeric_features_cte("feat", "timed", "file_id, customer_id")},
{build_scoring_ctes("feat", "round(avg(amount) OVER (PARTITION BY file_id), 10)")}
SELECT file_id, line_no, transaction_id, customer_id, {RESPONSE_COLUMNS} FROM scored"""

SCORE_THROUGH_OUTAGE = f"""WITH {SCORED_REQUESTS}
SELECT request_id, customer_id, {RESPONSE_COLUMNS},
    if(received_at < '2026-02-19', 'registry', 'fallback') AS model_source
FROM scored"""

BACKTEST_MODEL_VERSIONS = f"""WITH {FEATURES_CTE},
versions AS (FROM model_registry WHERE model_name = 'payer_risk'),
examples AS (
    SELECT DISTINCT *, amount / (SELECT nullif(round(favg(amount), 12), 0) FROM pay) AS ratio
    FROM feat JOIN risk_labels USING (customer_id)),
scored AS (
    SELECT model_version, transaction_id, is_high_risk = 1 AS bad,
        1 / (1 + exp(-any_value(intercept) - sum(t.weight * input_value ORDER BY term_no))) AS p
    FROM (SELECT *, {_TERM_INPUT} FROM examples, (
        SELECT model_version, intercept, unnest(terms) AS t,
            generate_subscripts(terms, 1) AS term_no
        FROM versions))
    GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY p)
        + (count(*) OVER (PARTITION BY model_version, p) - 1) / 2 AS mid_rank
    FROM scored)
SELECT model_version, count(p) AS example_count,
    count(*) FILTER (bad AND p > 0.5) AS tp, count(*) FILTER (NOT bad AND p > 0.5) AS fp,
    count(*) FILTER (bad AND p <= 0.5) AS fn, count(*) FILTER (NOT bad AND p <= 0.5) AS tn,
    (tp + tn) / greatest(example_count, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision_score,
    tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    (avg(mid_rank) FILTER (bad) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc
FROM versions LEFT JOIN ranked USING (model_version) GROUP BY model_version"""

ALIGN_FEATURES = f"""WITH {SCORED_REQUESTS}
SELECT request_id, term_no::INT AS term_no, feature_name, input_value
FROM inputs WHERE input_value <> 0"""

SCORE_REASONS = f"""WITH {SCORED_REQUESTS}
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY t.weight * input_value DESC, term_no))::INT
        AS place,
    feature_name, t.weight * input_value AS contribution
FROM inputs SEMI JOIN (FROM scored WHERE probability >= 0.4) USING (row_no)
WHERE contribution > 0 QUALIFY place <= 3"""


def _build_risk_levels_sql(versions_back: int) -> str:
    return f"""(WITH {build_scoring_ctes("requests", versions_back=versions_back)}
    SELECT request_id, customer_id, probability, {RISK_LEVEL} AS level FROM scored)"""


COMPARE_MODEL_VERSIONS = f"""WITH {REQUESTS_CTE}
SELECT earlier.level AS old_level, later.level AS new_level, count(*) AS request_count,
    count(DISTINCT later.customer_id) AS customer_count,
    avg(earlier.probability) AS mean_old, avg(later.probability) AS mean_new
FROM {_build_risk_levels_sql(1)} AS earlier JOIN {_build_risk_levels_sql(0)} AS later USING (request_id) GROUP BY ALL"""

REQUEST_FEATURE_DRIFT = f"""WITH {FEATURES_CTE}, {REQUESTS_CTE}, {_build_model_cte()},
bins AS (
    SELECT t.feature, t.edges, unnest(range(1, len(t.edges) + 2))::INT AS bin_no
    FROM (SELECT unnest(terms) AS t FROM model) WHERE t.kind = 'binned'),
stacked AS (
    {unpivot_sql("feat", NUMERIC_FEATURES, "DOUBLE", "false AS is_request,")}
    UNION ALL {unpivot_sql("requests", NUMERIC_FEATURES, "DOUBLE", "true,")}),
counted AS (
    SELECT feature, bin_no, count(v) FILTER (NOT is_request) AS history_count,
        count(v) FILTER (is_request) AS request_count
    FROM bins LEFT JOIN stacked ON feature = column_name
        AND v > coalesce(edges[bin_no - 1], '-Infinity')
        AND v <= coalesce(edges[bin_no], 'Infinity')
    GROUP BY ALL),
shares AS (
    SELECT *, (history_count + 0.5) / sum(history_count + 0.5) OVER own AS history_share,
        (request_count + 0.5) / sum(request_count + 0.5) OVER own AS request_share
    FROM counted WINDOW own AS (PARTITION BY feature))
SELECT *, sum((request_share - history_share) * ln(request_share / history_share))
    OVER (PARTITION BY feature) AS feature_drift
FROM shares"""
