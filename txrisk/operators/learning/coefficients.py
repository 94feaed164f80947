"""An auditable logistic regression on Weight of Evidence only, fitted to a tight tolerance."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.operators.features.derived import PaymentHistory
from txrisk.operators.features.woe import WoeBins
from txrisk.operators.learning.candidates import logistic_regression
from txrisk.operators.learning.checks import compute_balanced_weights
from txrisk.schema import LABEL, NUMERIC_FEATURES
from txrisk.storage.scratch import cached, materialize

log = logging.getLogger(__name__)

AUDITED_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name != "transaction_year"
)
# Small coefficients converge long after the loss plateaus, so iterate to double precision.
_TOLERANCE = 1e-15


class Coefficients(NamedTuple):
    """The fitted coefficients and the solver's convergence status."""

    weights: dict[str, float]
    intercept: float
    iterations: int
    converged: bool


def fit_woe_coefficients(
    history: PaymentHistory, features: Sequence[str] = AUDITED_FEATURES, c: float = 1.0
) -> Coefficients:
    """Fit a class-balanced, L2-regularized logistic regression on all labelled rows.

    Rows with the same bins and label are aggregated into one weighted example. The optimum is
    unchanged, and the cost of each iteration is bounded by the number of bin combinations.
    """
    bins = WoeBins.from_tally(history.tally)

    def feature_expr(name: str) -> str:
        # The intercept absorbs a constant feature, so zero it to keep the solver stable.
        non_empty_bins = sum(
            good + bad > 0 for good, bad in zip(bins.good[name], bins.bad[name])
        )
        return f"{bins.column(name) if non_empty_bins > 1 else '0D'} AS {name}"

    labelled = bins.transform(history.features().filter(f"{LABEL} IS NOT NULL"))
    inputs = labelled.selectExpr(LABEL, *map(feature_expr, features))
    grouped_counts = inputs.groupBy(LABEL, *features).count()
    weights = compute_balanced_weights({0: bins.total_good, 1: bins.total_bad})
    class_weight = (
        f"if({LABEL} = 1, {literals.double(weights[1])}, {literals.double(weights[0])})"
    )
    examples = materialize(grouped_counts).select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(LABEL).alias("label"),
        F.expr(f"count * {class_weight} AS weight"),
    )
    estimator = logistic_regression(bins.total_good + bins.total_bad, c)
    with cached(examples):
        model = estimator.setWeightCol("weight").setTol(_TOLERANCE).fit(examples)
    iterations = model.summary.totalIterations
    converged = iterations < estimator.getMaxIter()
    level, outcome = (
        (logging.INFO, "converged") if converged else (logging.WARNING, "stopped")
    )
    log.log(
        level, "the logistic regression %s after %d iterations", outcome, iterations
    )
    weights_by_name = dict(zip(features, model.coefficients.toArray().tolist()))
    return Coefficients(weights_by_name, model.intercept, iterations, converged)
