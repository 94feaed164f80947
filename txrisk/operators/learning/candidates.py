"""Candidate classifiers for model selection and their hyperparameter grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from txrisk.operators.learning.boosting import BoostingInBlocks
from txrisk.operators.learning.forests import BatchedRandomForest
from txrisk.schema import SEED

Hyperparameters = Mapping[str, Any]

# Fixed hyperparameters, excluded from the grid search.
NUM_TREES = 100
BOOSTED_DEPTH = 6
LOGISTIC_MAX_ITERATIONS = 5_000

# A forest trained in a single batch caches about 5 GB when rows * trees reaches this value.
_MAX_SAMPLES_PER_BATCH = 250_000_000
# Below this, the per-pass startup cost of Python tasks cancels the gain from block-wise boosting.
_MIN_ROWS_FOR_BLOCKS = 500_000


def format_hyperparameters(params: Hyperparameters) -> str:
    """Format hyperparameters as a compact string, such as ``depth=5``."""
    return ",".join(f"{name}={value}" for name, value in params.items())


@dataclass(frozen=True)
class Candidate:
    """A named classifier family and the hyperparameter combinations to evaluate.

    ``build(rows, **params)`` creates the Spark ML classifier for a training set of that many rows.
    The classifier must output probabilities. Classes are balanced if it supports sample weights.
    """

    name: str
    build: Callable[..., Estimator]
    settings: Sequence[Hyperparameters]

    @classmethod
    def from_grid(
        cls, name: str, classifier: Estimator, **grid: Sequence
    ) -> "Candidate":
        """Create a candidate that tries a Spark ML classifier with every ``grid`` combination."""

        def build(rows: int, **params: Any) -> Estimator:
            estimator = classifier.copy()
            for param_name, value in params.items():
                estimator.set(estimator.getParam(param_name), value)
            return estimator

        return cls(
            name, build, [dict(zip(grid, values)) for values in product(*grid.values())]
        )

    def at(self, **params: Any) -> "Candidate":
        """Return a copy with a single, fixed hyperparameter combination."""
        return replace(self, settings=[params])


def logistic_regression(rows: float, c: float) -> LogisticRegression:
    """Build a logistic regression with inverse L2 strength ``c`` and no standardization.

    Spark applies regularization to the mean loss, whereas ``c`` is relative to the summed loss.
    """
    return LogisticRegression(
        regParam=1 / (c * rows), standardization=False, maxIter=LOGISTIC_MAX_ITERATIONS
    )


def decision_tree(rows: int, depth: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=depth, seed=SEED)


def random_forest(
    rows: int, depth: int, trees: int = NUM_TREES
) -> RandomForestClassifier:
    """Build a random forest that trains in batches on large datasets.

    Batching changes the random samples, so the choice must not depend on the cluster.
    """
    forest_cls = (
        BatchedRandomForest
        if rows * trees > _MAX_SAMPLES_PER_BATCH
        else RandomForestClassifier
    )
    return forest_cls(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=SEED,
    )


def boosted_trees(rows: int, rate: float, trees: int = NUM_TREES) -> GBTClassifier:
    """Build a gradient-boosted trees classifier.

    Balanced class weights scale each positive by the negative-to-positive ratio.
    """
    booster_cls = BoostingInBlocks if rows >= _MIN_ROWS_FOR_BLOCKS else GBTClassifier
    return booster_cls(maxIter=trees, stepSize=rate, maxDepth=BOOSTED_DEPTH, seed=SEED)


# The standard candidates and their grids, in execution order.
LOGISTIC = Candidate("logistic", logistic_regression, [{"c": 0.1}, {"c": 1}])
TREE = Candidate("tree", decision_tree, [{"depth": 5}, {"depth": 10}])
FOREST = Candidate("forest", random_forest, [{"depth": 5}, {"depth": 10}])
BOOSTED = Candidate("boosted", boosted_trees, [{"rate": 0.1}])

STANDARD_CANDIDATES = (LOGISTIC, TREE, FOREST, BOOSTED)
