"""DuckDB SQL for the feature queries."""

from txrisk.plans.common_sql import (
    CSV_CTE,
    FEATURES_CTE,
    PAYMENTS_CTE,
    REQUESTS_CTE,
    WOE_CTE,
    date_features_sql,
    decile_bins_cte,
    unpivot_sql,
    numeric_features_cte,
    parsed_times_cte,
)
from txrisk.plans.profiling_sql import MISSING_COUNTS_CTES
from txrisk.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_FIGURES,
    NUMERIC_FEATURES,
    PAYMENT_COLUMNS,
)

_AMOUNT_RATIO = "amount / (SELECT nullif(favg(amount), 0) FROM pay) AS amount_vs_avg"
_MEDIANS = {
    name: f"(SELECT median({name}::DOUBLE) FROM feat)" for name in NUMERIC_FEATURES
}
_MODES = {
    name: f"""(SELECT {name} FROM payments WHERE {name} IS NOT NULL
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"""
    for name in CATEGORY_COLUMNS
}
_WOE_COLUMNS = ", ".join(
    f"""(SELECT woe FROM woe WHERE column_name = '{name}' AND coalesce({name}, middle) > above
        AND coalesce({name}, middle) <= up_to) AS woe_{name}"""
    for name in NUMERIC_FEATURES
)
_INDICATOR_NAMES = ", ".join(
    f"""(SELECT '{name}_' || level FROM (SELECT DISTINCT {name} AS level FROM payments)
        WHERE level = coalesce({name}, {mode}) AND level > (SELECT min({name}) FROM payments))"""
    for name, mode in _MODES.items()
)
_ENCODED_COLUMNS = f"""{_WOE_COLUMNS},
    coalesce(list_aggregate(list_sort([{_INDICATOR_NAMES}]), 'string_agg', '|'), '') AS indicators,
    {_AMOUNT_RATIO}"""


def _impute_sql(table: str, fill_exprs: dict[str, str]) -> str:
    columns = ", ".join(
        f"coalesce({name}, {expr}) AS {name}" for name, expr in fill_exprs.items()
    )
    imputed_flags = (
        f"(t.{name} IS NULL AND {expr} IS NOT NULL)::INT"
        for name, expr in fill_exprs.items()
    )
    count_expr = " + ".join(imputed_flags)
    return (
        f"SELECT transaction_id, {columns}, {count_expr} AS filled_count FROM {table} t"
    )


DROP_SPARSE_COLUMNS = f"""WITH {MISSING_COUNTS_CTES}
SELECT column_name, missing_count, missing_count / row_count AS missing_share,
    missing_count * 10 > row_count * 7 AS dropped,
    CASE WHEN NOT dropped THEN row_number() OVER (
        PARTITION BY dropped ORDER BY list_position({list(PAYMENT_COLUMNS)}, column_name)
    ) END::INT AS kept_no
FROM gaps"""

CUSTOMER_AGGREGATES = f"""WITH {FEATURES_CTE}
SELECT transaction_id, customer_id, {", ".join(CUSTOMER_FIGURES)} FROM feat"""

AMOUNT_VS_AVG = f"WITH {PAYMENTS_CTE} SELECT transaction_id, {_AMOUNT_RATIO} FROM pay"

TIME_FEATURES = f"""WITH {PAYMENTS_CTE}
SELECT transaction_id, clock IS NOT NULL AS time_valid, {date_features_sql("clock")} FROM pay"""

IMPUTE_MEDIAN = f"WITH {FEATURES_CTE} {_impute_sql('feat', _MEDIANS)}"

IMPUTE_MODE = _impute_sql("payments", _MODES)

_SCALED_COLUMNS = ", ".join(
    f"({c} - avg({c}) OVER ()) / coalesce(nullif(stddev_pop({c}) OVER (), 0), 1) AS {c}"
    for c in NUMERIC_FEATURES
)
STANDARD_SCALE = (
    f"WITH {FEATURES_CTE} SELECT transaction_id, {_SCALED_COLUMNS} FROM feat"
)

ONE_HOT_ENCODE = f"WITH {CSV_CTE} " + " UNION ALL ".join(
    f"""SELECT file_id, line_no, '{name}' AS column_name, '{name}_' || {name} AS indicator, level_no
    FROM records JOIN (
        SELECT {name}, (row_number() OVER (ORDER BY {name}) - 1)::INT AS level_no
        FROM payments WHERE {name} IS NOT NULL GROUP BY {name}
    ) USING ({name}) WHERE level_no > 0"""
    for name in CATEGORY_COLUMNS
)

QUANTILE_BINS = f"""WITH {FEATURES_CTE},
stacked AS ({unpivot_sql("feat", NUMERIC_FEATURES, "DOUBLE")}), {decile_bins_cte("stacked")}
SELECT bins.column_name AS feature, bin_no, lo, hi, count(v) AS row_count
FROM bins LEFT JOIN stacked ON bins.column_name = stacked.column_name AND v > above AND v <= up_to
GROUP BY ALL"""

WOE_TABLE = f"WITH {WOE_CTE} SELECT column_name AS feature, bin_no, lo, hi, good, bad, woe FROM woe"

INFORMATION_VALUE = f"""WITH {WOE_CTE}
SELECT column_name AS feature, count(bin_no)::INT AS bin_count,
    coalesce(sum((good / all_good - bad / all_bad) * woe), 0) AS information_value,
    (row_number() OVER (ORDER BY round(information_value, 12) DESC, column_name))::INT AS place
FROM medians LEFT JOIN woe USING (column_name) GROUP BY column_name"""

WOE_ENCODE_REQUESTS = (
    f"WITH {WOE_CTE}, {REQUESTS_CTE} SELECT request_id, {_WOE_COLUMNS} FROM requests"
)

FEATURE_TABLE = f"WITH {WOE_CTE} SELECT transaction_id, {_ENCODED_COLUMNS} FROM feat"

ENCODE_DELIVERIES = f"""WITH {WOE_CTE}, {CSV_CTE},
{parsed_times_cte("timed", "records")}, {numeric_features_cte("delivered", "timed")}
SELECT file_id, line_no, {_ENCODED_COLUMNS} FROM delivered"""
