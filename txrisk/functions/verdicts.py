"""Threshold rules for risk bands, missing-value recommendations and distribution shapes."""

from txrisk.functions.literals import double

REJECT_THRESHOLD = 0.7
REVIEW_THRESHOLD = 0.4

# Each band is (minimum probability of default, risk level, recommendation).
RISK_BANDS = (
    (REJECT_THRESHOLD, "High", "Strongly Reject"),
    (REVIEW_THRESHOLD, "Medium", "Manual Review Required"),
    (float("-inf"), "Low", "Approve"),
)

# Each entry is (exclusive upper bound on the missing percentage, recommendation).
MISSING_VALUE_RECOMMENDATIONS = (
    (5, "Impute (mean/median/mode)"),
    (30, "Advanced imputation or drop"),
    (float("inf"), "High missing rate - consider dropping column"),
)

# Skewness and excess kurtosis thresholds for flagging a distribution's shape.
SKEW_THRESHOLD = 1.0
KURTOSIS_THRESHOLD = 3.0
LOW_KURTOSIS_THRESHOLD = -1.0


def risk_band(probability: str) -> dict[str, str]:
    """Map an unrounded probability to ``risk_level`` and ``recommendation``, or null if missing."""
    level_expr = recommendation_expr = f"CASE WHEN isnan({probability}) THEN NULL"
    for lower_bound, level, recommendation in RISK_BANDS:
        when_clause = f" WHEN {probability} >= {double(lower_bound)} THEN "
        level_expr += f"{when_clause}'{level}'"
        recommendation_expr += f"{when_clause}'{recommendation}'"
    return {
        "risk_level": f"{level_expr} END",
        "recommendation": f"{recommendation_expr} END",
    }


def recommend_missing_value_action(missing_pct: str) -> str:
    """Return the recommended action for a column's percentage of missing values."""
    when_clauses = (
        f"WHEN {missing_pct} < {double(upper_bound)} THEN '{action}'"
        for upper_bound, action in MISSING_VALUE_RECOMMENDATIONS
    )
    return f"CASE {' '.join(when_clauses)} END"


def describe_distribution_shape(
    skew: str,
    kurtosis: str,
    skew_threshold: float = SKEW_THRESHOLD,
    kurtosis_threshold: float = KURTOSIS_THRESHOLD,
) -> str:
    """Describe a distribution's skewness, and its kurtosis if that is outside the thresholds."""

    def format_label(template: str, value: str) -> str:
        return f"format_string('{template}', bround({value}, 2))"

    skew_limit = double(skew_threshold)
    return f"""concat_ws(' | ',
        CASE WHEN {skew} > {skew_limit} THEN {format_label("Highly right-skewed (skew=%.2f)", skew)}
             WHEN -{skew} > {skew_limit} THEN {format_label("Highly left-skewed (skew=%.2f)", skew)}
             ELSE 'Symmetric' END,
        CASE WHEN {kurtosis} > {double(kurtosis_threshold)}
             THEN {format_label("Leptokurtic (kurt=%.2f)", kurtosis)}
             WHEN {kurtosis} < {double(LOW_KURTOSIS_THRESHOLD)}
             THEN {format_label("Platykurtic (kurt=%.2f)", kurtosis)} END)"""
