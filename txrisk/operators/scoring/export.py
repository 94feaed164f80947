"""Export a trained logistic regression as a scorecard for explainability and monitoring."""

from pyspark.ml.classification import LogisticRegressionModel

from txrisk.operators.features.encoder import FeatureModel
from txrisk.operators.learning.model import RiskModel
from txrisk.operators.scoring.scorecard import BINNED, INDICATOR, PLAIN, Scorecard, Term


def to_scorecard(model: RiskModel) -> Scorecard:
    """Build a scorecard with the same probabilities. Imputed values become ``if_missing``."""
    if not isinstance(model.classifier, LogisticRegressionModel):
        raise ValueError(
            f"only a logistic regression makes a scorecard, not {model.candidate}"
        )
    if not isinstance(model.features, FeatureModel):
        raise ValueError(
            "only a model with its own bins and categories makes a scorecard"
        )
    features = model.features
    bins = model.features.bins
    indicators = {
        indicator.name: indicator for indicator in features.levels.indicators()
    }

    def build_term(name: str, weight: float) -> Term:
        if name in bins.edges:
            inner_edges = bins.edges[name][1:-1]
            woe = bins.woe[name] or [0.0]
            return Term(
                BINNED,
                name,
                None,
                inner_edges,
                woe,
                bins.woe_of_gap(name) or 0.0,
                weight,
            )
        if name in indicators:
            source_col, category, _ = indicators[name]
            is_mode = float(features.modes.modes[source_col] == category)
            return Term(
                INDICATOR, source_col, str(category), None, None, is_mode, weight
            )
        return Term(PLAIN, name, None, None, None, 0.0, weight)

    terms = list(
        map(
            build_term,
            features.inputs(),
            model.classifier.coefficients.toArray().tolist(),
        )
    )
    intercept = model.classifier.intercept
    return Scorecard(model.name, model.version, intercept, features.amount_mean, terms)
