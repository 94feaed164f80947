"""DuckDB SQL equivalents of the profiling queries."""

from txrisk.plans.common_sql import (
    CSV_CTE,
    FEATURES_CTE,
    NUMERIC_VALUES_CTE,
    NUMERIC_COLUMNS,
    PAYMENTS_CTE,
    TEXT_COLUMNS,
    TEXT_VALUES_CTE,
    half_even_percent_sql,
    unpivot_sql,
)
from txrisk.schema import NUMERIC_FEATURES, PAYMENT_COLUMNS

_MISSING_COUNTS_CTE = """gaps AS (
    SELECT column_name, count(*) AS row_count, count(*) - count(v) AS missing_count
    FROM (FROM texts UNION ALL SELECT column_name, v::VARCHAR FROM nums) GROUP BY ALL)"""
MISSING_COUNTS_CTES = f"{NUMERIC_VALUES_CTE}, {TEXT_VALUES_CTE}, {_MISSING_COUNTS_CTE}"

_STATS_CTE = """stats AS (
    SELECT column_name, count(v) AS n, count(DISTINCT v) AS kinds, min(v) AS low, max(v) AS high,
        favg(v) AS mean, median(v) AS median, stddev_samp(v) AS std,
        CASE WHEN n >= 3 THEN coalesce(skewness(v) FILTER (varies), 0) END AS skew,
        CASE WHEN n >= 4 THEN coalesce(kurtosis(v) FILTER (varies), 0) END AS kurtosis,
        quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT *, min(v) OVER own < max(v) OVER own AS varies
          FROM nums WINDOW own AS (PARTITION BY column_name))
    GROUP BY column_name)"""
_IS_OUTLIER = "(v < lower_fence OR v > upper_fence)"
_ROUNDED_STATS = ", ".join(
    f"round({stat}, 4) AS {stat}"
    for stat in ("mean", "median", "std", "skew", "kurtosis")
)
_INSIGHT = """concat_ws(' | ',
    CASE WHEN stats.skew > 1 THEN printf('Highly right-skewed (skew=%.2f)', stats.skew)
        WHEN stats.skew < -1 THEN printf('Highly left-skewed (skew=%.2f)', stats.skew)
        ELSE 'Symmetric' END,
    CASE WHEN stats.kurtosis > 3 THEN printf('Leptokurtic (kurt=%.2f)', stats.kurtosis)
        WHEN stats.kurtosis < -1 THEN printf('Platykurtic (kurt=%.2f)', stats.kurtosis) END)"""

_RANKED_TEXT_VALUES_CTE = """ranked AS (
    SELECT column_name, v, count(*) AS n, count(*) OVER (PARTITION BY column_name) AS kinds,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v))::INT AS place
    FROM texts WHERE v IS NOT NULL GROUP BY column_name, v)"""

PROFILE_RUN = f"""WITH {MISSING_COUNTS_CTES}, {_STATS_CTE}, {_RANKED_TEXT_VALUES_CTE}
SELECT column_name, if(column_name IN {NUMERIC_COLUMNS}, 'numeric', 'text') AS kind,
    row_count, missing_count, {_ROUNDED_STATS}, outlier_count, mode_value
FROM gaps LEFT JOIN stats USING (column_name)
LEFT JOIN (SELECT column_name, count(*) FILTER {_IS_OUTLIER} AS outlier_count
           FROM nums JOIN stats USING (column_name) GROUP BY ALL) USING (column_name)
LEFT JOIN (SELECT column_name, v AS mode_value FROM ranked WHERE place = 1) USING (column_name)"""


def _build_comparison_sql(columns: list[str], sql_type: str, median_input: str) -> str:
    return f"""SELECT column_name,
        100 * avg((v IS NULL)::INT) FILTER (is_old) AS old_missing_pct,
        100 * avg((v IS NULL)::INT) FILTER (NOT is_old) AS new_missing_pct,
        count(DISTINCT v) FILTER (is_old) AS old_distinct,
        count(DISTINCT v) FILTER (NOT is_old) AS new_distinct,
        count(DISTINCT v) - old_distinct AS unseen_count,
        median({median_input}) FILTER (is_old) AS old_median,
        median({median_input}) FILTER (NOT is_old) AS new_median
    FROM ({unpivot_sql("pay", columns, sql_type, "true AS is_old,")}
          UNION ALL {unpivot_sql("records", columns, sql_type, "false,")})
    GROUP BY column_name"""


COMPARE_PROFILE_RUNS = f"""WITH {PAYMENTS_CTE}, {CSV_CTE}
{_build_comparison_sql(NUMERIC_COLUMNS, "DOUBLE", "v")}
UNION ALL {_build_comparison_sql(TEXT_COLUMNS, "VARCHAR", "NULL::DOUBLE")}"""

PREVIEW_ROWS = "FROM payments ORDER BY transaction_id LIMIT 5"

SELECT_BY_TYPE = f"SELECT {', '.join(NUMERIC_COLUMNS)} FROM payments"

_BYTE_SIZE_TEMPLATES = {
    "string": "coalesce(sum(strlen({})), 0)",
    "int": "4 * count({})",
    "double": "8 * count({})",
}
_COLUMN_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
        count(*) AS row_count, 16 AS column_count,
        ({_BYTE_SIZE_TEMPLATES[data_type].format(name)})::BIGINT AS payload_bytes FROM pay"""
    for position, (name, data_type) in enumerate(PAYMENT_COLUMNS.items(), start=1)
)
TABLE_OVERVIEW = f"""WITH {PAYMENTS_CTE}
SELECT *, round(sum(payload_bytes) OVER () / 1048576, 2) AS table_mb FROM ({_COLUMN_SIZES})"""

NUMERIC_SUMMARY = f"""WITH {NUMERIC_VALUES_CTE}, {_STATS_CTE}
SELECT column_name, {_ROUNDED_STATS}, {_INSIGHT} AS insight FROM stats"""

DISTRIBUTION_INSIGHTS = (
    f"SELECT column_name, skew, kurtosis, insight FROM ({NUMERIC_SUMMARY})"
)

MISSING_REPORT = f"""WITH {MISSING_COUNTS_CTES}
SELECT column_name, missing_count,
    {half_even_percent_sql("missing_count", "row_count")} AS missing_pct,
    CASE WHEN missing_pct < 5 THEN 'Impute (mean/median/mode)'
        WHEN missing_pct < 30 THEN 'Advanced imputation or drop'
        ELSE 'High missing rate - consider dropping column' END AS advice,
    (row_number() OVER (ORDER BY missing_pct DESC, column_name))::INT AS place
FROM gaps WHERE missing_count > 0"""

DROP_CONSTANT_COLUMNS = f"""WITH {NUMERIC_VALUES_CTE}
SELECT column_name, min(v) AS min_value, max(v) AS max_value, count(DISTINCT v) > 1 AS kept
FROM nums GROUP BY ALL"""

IQR_OUTLIERS = f"""WITH {NUMERIC_VALUES_CTE}, {_STATS_CTE}
SELECT column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER {_IS_OUTLIER} AS outlier_count,
    {half_even_percent_sql("outlier_count", "count(*)")} AS outlier_pct
FROM nums JOIN stats USING (column_name) GROUP BY ALL"""

BOX_STATS = f"""WITH {NUMERIC_VALUES_CTE}, {_STATS_CTE}
SELECT column_name, low AS min_value, min(v) FILTER (NOT {_IS_OUTLIER}) AS whisker_low,
    q1, median, q3, max(v) FILTER (NOT {_IS_OUTLIER}) AS whisker_high, high AS max_value,
    count(*) FILTER (v < lower_fence) AS below_count,
    count(*) FILTER (v > upper_fence) AS above_count
FROM nums JOIN stats USING (column_name) WHERE n > 0 GROUP BY ALL"""

OUTLIER_PAYMENTS = f"""WITH {NUMERIC_VALUES_CTE}, {_STATS_CTE}
SELECT DISTINCT transaction_id, column_name, customer_id, v AS outlier_value,
    if(v < lower_fence, 'low', 'high') AS side,
    if(v < lower_fence, lower_fence, upper_fence) AS fence
FROM ({unpivot_sql("pay", NUMERIC_COLUMNS, "DOUBLE", "transaction_id, customer_id,")})
JOIN stats USING (column_name) WHERE {_IS_OUTLIER}"""


def _build_correlation_sql(table: str, columns: list[str]) -> str:
    entries = (
        "[" + ", ".join(f"{{'name': '{c}', 'v': {c}::DOUBLE}}" for c in columns) + "]"
    )
    return f"""pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS pair_count,
        round(nullif(corr(a.v, b.v), 'NaN'), 3) AS correlation
    FROM (SELECT a, unnest(entries) AS b
          FROM (SELECT {entries} AS entries, unnest({entries}) AS a FROM {table}))
    GROUP BY ALL),
varied AS (SELECT column_a FROM pairs WHERE column_a = column_b AND correlation IS NOT NULL),
matrix AS (FROM pairs WHERE column_a IN (FROM varied) AND column_b IN (FROM varied))"""


CORRELATION_MATRIX = (
    f"WITH {PAYMENTS_CTE}, {_build_correlation_sql('pay', NUMERIC_COLUMNS)} FROM matrix"
)

CORRELATION_RANKING = f"""WITH {FEATURES_CTE},
{_build_correlation_sql("feat", sorted({*NUMERIC_COLUMNS, *NUMERIC_FEATURES}))}
SELECT column_a AS column_name, round(avg(abs(correlation)), 6) AS mean_abs_correlation,
    (row_number() OVER (ORDER BY mean_abs_correlation DESC, column_a))::INT AS place
FROM matrix GROUP BY column_a QUALIFY place <= 10"""

DISTINCT_COUNTS = f"""WITH {NUMERIC_VALUES_CTE}, {TEXT_VALUES_CTE}
SELECT column_name, count(DISTINCT v) AS distinct_count,
    if(distinct_count <= 10, 'counts', 'histogram') AS chart
FROM nums GROUP BY column_name
UNION ALL
SELECT column_name, count(DISTINCT v) AS kinds, if(kinds <= 25, 'all_values', 'top_10')
FROM texts GROUP BY column_name"""

CATEGORICAL_MODES = f"""WITH {TEXT_VALUES_CTE}, {_RANKED_TEXT_VALUES_CTE}
SELECT column_name, v AS mode_value, n AS mode_count, coalesce(kinds, 0) AS distinct_count
FROM (SELECT DISTINCT column_name FROM texts)
LEFT JOIN (FROM ranked WHERE place = 1) USING (column_name)"""

CATEGORY_FREQUENCIES = f"""WITH {TEXT_VALUES_CTE}, {_RANKED_TEXT_VALUES_CTE}
SELECT column_name, v AS column_value, n AS row_count, place
FROM ranked WHERE kinds <= 25 OR place <= 10"""

DISCRETE_COUNTS = f"""WITH {NUMERIC_VALUES_CTE}, {_STATS_CTE}
SELECT column_name, v AS column_value, count(*) AS row_count
FROM nums JOIN stats USING (column_name) WHERE kinds <= 10 AND v IS NOT NULL GROUP BY ALL"""

NUMERIC_HISTOGRAMS = f"""WITH {NUMERIC_VALUES_CTE}, {_STATS_CTE},
bins AS (
    SELECT column_name, bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 40 AS lo,
        low + (high - low) * bin_no / 40 AS hi
    FROM (SELECT *, unnest(range(1, 41)) AS bin_no FROM stats WHERE kinds > 10))
SELECT bins.*, count(v) AS row_count
FROM bins LEFT JOIN nums
    ON bins.column_name = nums.column_name AND v >= lo AND (v < hi OR bin_no = 40)
GROUP BY ALL"""

DENSITY_CURVES = f"""WITH {NUMERIC_VALUES_CTE}, {_STATS_CTE},
grid AS (
    SELECT *, low + (high - low) * (point - 1) / 199 AS grid_value, std * n ** -0.2 AS bandwidth
    FROM (SELECT *, unnest(range(1, 201)) AS point FROM stats WHERE kinds > 10))
SELECT column_name, point::INT AS point_no, grid_value, bandwidth,
    round(fsum(exp(-0.5 * ((v - grid_value) / bandwidth) ** 2) * (high - low) / 40)
        / (bandwidth * sqrt(2 * pi())), 6) AS curve_height
FROM grid JOIN nums USING (column_name) GROUP BY column_name, point, grid_value, bandwidth"""
