"""Batched random forests for datasets too large to cache training state for all trees at once.

Spark ML caches a sample count and a few node IDs per row and tree, and reads them at every level.
The trees are independent, so they can be trained in batches instead.
"""

from collections.abc import Sequence
from random import Random

from pyspark.ml import Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.literals import quoted

# Smaller batches save little memory because the binned features then dominate the cache.
TREES_PER_BATCH = 10


class JoinedForest(Model):
    """An ensemble of forests on the same features, weighting trees equally in ``probability``."""

    def __init__(self, parts: Sequence[RandomForestClassificationModel]):
        super().__init__()
        self.parts = list(parts)

    @property
    def getNumTrees(self) -> int:
        return sum(forest.getNumTrees for forest in self.parts)

    @property
    def featureImportances(self) -> DenseVector:
        weighted_sum = sum(
            forest.featureImportances.toArray() * forest.getNumTrees
            for forest in self.parts
        )
        return DenseVector(weighted_sum / (weighted_sum.sum() or 1))

    def _transform(self, vectors: DataFrame) -> DataFrame:
        input_cols = [*map(quoted, vectors.columns)]
        scored = vectors.withColumn("_votes", F.lit(0.0))
        for forest in self.parts:
            votes = F.col("_votes") + vector_to_array("rawPrediction")[1]
            scored = forest.transform(scored).select(*input_cols, votes.alias("_votes"))
        prob = F.col("_votes") / self.getNumTrees
        return scored.select(
            *input_cols, array_to_vector(F.array(1 - prob, prob)).alias("probability")
        )


class BatchedRandomForest(RandomForestClassifier):
    """Trains ``TREES_PER_BATCH`` trees at a time, each on its own bootstrap sample of all rows."""

    def _fit(self, examples: DataFrame) -> JoinedForest:
        num_trees = self.getNumTrees()
        rng = Random(self.getSeed())
        forests = []
        for offset in range(0, num_trees, TREES_PER_BATCH):
            batch_size = min(TREES_PER_BATCH, num_trees - offset)
            estimator = self.copy(
                {self.numTrees: batch_size, self.seed: rng.getrandbits(31)}
            )
            forests.append(RandomForestClassifier._fit(estimator, examples))
        return JoinedForest(forests)
