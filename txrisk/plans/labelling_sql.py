"""DuckDB SQL for the labelling queries that involve no clustering or random sampling."""

from txrisk.plans.common_sql import PAYMENTS_CTE, rfm_sql

CUSTOMER_RFM = f"WITH {PAYMENTS_CTE} {rfm_sql('pay')}"

_STANDARDISED_RFM = ", ".join(
    f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1)"
    for c in ("recency", "frequency", "monetary")
)
HIGH_RISK_LABEL = f"""WITH points AS (
    SELECT customer_id, [{_STANDARDISED_RFM}] AS point FROM ({CUSTOMER_RFM}) WHERE recency IS NOT NULL),
placed AS (
    SELECT customer_id, [list_distance(point, centre::DOUBLE[])
        FOR centre IN [[1.2, -0.2, -0.1], [-0.6, 0, 0], [-0.7, 3, 2]]] AS distances
    FROM points)
SELECT transaction_id, customer_id, list_position(distances, list_min(distances)) - 1 AS segment,
    (segment = 0)::INT AS is_high_risk
FROM payments LEFT JOIN placed USING (customer_id)"""

ATTACH_LABEL = """SELECT transaction_id, customer_id, is_high_risk
FROM payments LEFT JOIN risk_labels USING (customer_id)"""

VALIDATE_TRAINING_SET = f"""WITH labelled AS ({ATTACH_LABEL})
SELECT 'not_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM labelled
UNION ALL SELECT 'all_labelled', count(*), count(*) = 0 FROM labelled WHERE is_high_risk IS NULL
UNION ALL SELECT 'no_label_feature', count(*), count(*) = 0
    FROM (DESCRIBE payments) WHERE column_name = 'is_high_risk'
UNION ALL SELECT 'two_classes', count(DISTINCT is_high_risk) AS n, n = 2 FROM labelled"""

CLASS_WEIGHTS = f"""WITH sizes AS (
    SELECT is_high_risk, count(DISTINCT transaction_id) AS payment_count
    FROM ({ATTACH_LABEL}) WHERE is_high_risk IS NOT NULL GROUP BY ALL)
SELECT *, sum(payment_count) OVER () / (2 * payment_count) AS balanced_weight,
    sum(payment_count * (1 - is_high_risk)) OVER ()
        / nullif(sum(payment_count * is_high_risk) OVER (), 0) AS negative_to_positive
FROM sizes"""
