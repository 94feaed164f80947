"""DuckDB SQL for the queries that evaluate tracked training runs."""

_SCORES_CTE = """scores AS (SELECT DISTINCT * FROM holdout_scores WHERE NOT isnan(probability)),
usable AS (FROM scores WHERE actual IS NOT NULL)"""

CLASSIFICATION_METRICS = f"""WITH {_SCORES_CTE}
SELECT run_id,
    count(*) FILTER (actual = 1 AND probability > 0.5) AS tp,
    count(*) FILTER (actual = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (actual = 1 AND probability <= 0.5) AS fn,
    count(*) FILTER (actual = 0 AND probability <= 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
    if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc_hard
FROM usable GROUP BY run_id"""

ROC_AUC = f"""WITH {_SCORES_CTE},
ranked AS (
    SELECT *, (rank() OVER run + count(*) OVER run) / 2 AS mid_rank
    FROM usable WINDOW run AS (PARTITION BY run_id ORDER BY probability))
SELECT run_id, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
    (sum(mid_rank * actual) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY run_id"""

THRESHOLD_SWEEP = f"""WITH {_SCORES_CTE}
SELECT run_id, cutoff::INT AS cutoff_pct,
    count(*) FILTER (actual = 1 AND probability >= cutoff / 100) AS tp,
    count(*) FILTER (actual = 0 AND probability >= cutoff / 100) AS fp,
    if(tp = 0, 0, tp / sum(actual)) AS recall_score,
    if(fp = 0, 0, fp / sum(1 - actual)) AS false_positive_rate,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_score
FROM (SELECT *, unnest(range(101)) AS cutoff FROM usable) GROUP BY run_id, cutoff"""

RISK_LEVEL = """CASE WHEN probability >= 0.7 THEN 'High' WHEN probability >= 0.4 THEN 'Medium'
    WHEN probability < 0.4 THEN 'Low' END"""
RECOMMENDATION = f"""CASE {RISK_LEVEL} WHEN 'High' THEN 'Strongly Reject'
    WHEN 'Medium' THEN 'Manual Review Required' WHEN 'Low' THEN 'Approve' END"""

RISK_BAND_OUTCOMES = f"""WITH {_SCORES_CTE}
SELECT run_id, {RISK_LEVEL} AS risk_level, {RECOMMENDATION} AS recommendation,
    count(*) AS example_count, avg(probability) AS mean_probability, count(actual) AS known_count,
    count(*) FILTER (actual = 1) AS bad_count, avg(actual) AS bad_rate
FROM scores GROUP BY ALL"""

REGISTER_BEST_RUNS = f"""WITH winners AS (
    FROM training_runs JOIN ({CLASSIFICATION_METRICS}) USING (run_id) WHERE f1_score > 0
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY f1_score DESC, run_order) = 1)
SELECT session_id, run_id, candidate, f1_score,
    ((SELECT coalesce(max(model_version), 0) FROM model_registry WHERE model_name = 'payer_risk')
        + row_number() OVER (ORDER BY started_at, session_id))::INT AS model_version
FROM winners"""
