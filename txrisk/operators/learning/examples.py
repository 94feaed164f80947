"""Build training examples from labelled payments and fit class-balanced models on them."""

from collections.abc import Callable
from copy import copy
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.operators.features.derived import PaymentHistory
from txrisk.operators.features.encoder import (
    FeatureEncoder,
    FeatureModel,
    PreparedFeatures,
)
from txrisk.operators.layout import (
    compute_partition_count,
    repartition_deterministically,
    spread,
)
from txrisk.operators.learning.candidates import Candidate, Hyperparameters
from txrisk.operators.learning.checks import compute_balanced_weights
from txrisk.operators.learning.forests import TREES_PER_BATCH, BatchedRandomForest
from txrisk.operators.sampling import (
    NUM_FOLDS,
    TEST_FRACTION,
    with_fold,
    with_train_test_split,
)
from txrisk.schema import (
    AMOUNT,
    CATEGORY_COLUMNS,
    CUSTOMER,
    LABEL,
    PAYMENT_ID,
    PASSTHROUGH_COLUMNS,
    SEED,
    TIME,
)
from txrisk.storage.scratch import checkpoint_table, materialize

IS_TRAIN = "side = 'train'"
IS_TEST = "side = 'test'"

_RAW_COLUMNS = (
    PAYMENT_ID,
    CUSTOMER,
    AMOUNT,
    TIME,
    *CATEGORY_COLUMNS,
    *PASSTHROUGH_COLUMNS,
)
# Declaring the number of classes avoids a scan to infer it on every fit.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Trees cache a bin per feature, and a forest adds a sample count and a few node IDs per tree.
_BYTES_PER_INPUT = 8
_BYTES_PER_TREE = 16


def build_labelled_examples(history: PaymentHistory) -> DataFrame:
    """Deduplicate the labelled payments, add numeric features and materialize the result for reuse.

    The partition count scales with the input to bound task size, regardless of the session's
    shuffle partitions.
    """
    raw_df = history.payments.select(
        *(c for c in _RAW_COLUMNS if c in history.payments.columns)
    )
    num_partitions = compute_partition_count(raw_df, raw_df.count())
    deduplicated = spread(raw_df, num_partitions, PAYMENT_ID, CUSTOMER, TIME).distinct()
    # Copy so the caller's history does not reference scratch tables the enclosing scope deletes.
    return materialize(
        copy(history)
        .features(deduplicated, num_partitions)
        .filter(f"{LABEL} IS NOT NULL")
    )


def split_examples(
    examples: DataFrame,
    by: str = PAYMENT_ID,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a train/test ``side`` column, holding out single payments or whole ``by`` groups.

    Customer aggregates repeat across a customer's payments, so only a split by customer measures
    performance on unseen customers.
    """
    keys = None if by == PAYMENT_ID else materialize(examples.select(by).distinct())
    return with_train_test_split(examples, by, test_share, seed, keys)


def build_fold_splits(
    examples: DataFrame,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[DataFrame]:
    """Split materialized examples once per stratified fold, with that fold as the test ``side``.

    All splits contain the same rows, so ``preprocess`` runs their shared processing only once.
    """
    folds_df = with_fold(examples.drop("side"), PAYMENT_ID, LABEL, num_folds, seed)
    if folds_df.select("fold", LABEL).distinct().count() < 2 * num_folds:
        raise ValueError("cross-validation needs both classes in every fold")
    folds_df = preprocess(folds_df)
    split_exprs = (
        f"if(fold = {fold}, 'test', 'train') AS side" for fold in range(num_folds)
    )
    return [
        folds_df.selectExpr("* EXCEPT (fold)", split_expr) for split_expr in split_exprs
    ]


def _select_train_split(examples: DataFrame) -> DataFrame:
    return (
        examples.filter(IS_TRAIN).drop("side")
        if "side" in examples.columns
        else examples
    )


class EncodedExamples(NamedTuple):
    """Vectorized examples, with the feature model and class sizes of their training split.

    Without a ``side`` column, all examples are used for training.
    """

    features: FeatureModel | PreparedFeatures
    vectors: DataFrame
    class_sizes: dict[int, int]

    @classmethod
    def of(
        cls, features: FeatureModel | PreparedFeatures, vectors: DataFrame
    ) -> "EncodedExamples":
        """Checkpoint deterministically partitioned vectors and compute class sizes once."""
        return cls.of_checkpointed(features, checkpoint_table(vectors))

    @classmethod
    def of_checkpointed(
        cls, features: FeatureModel | PreparedFeatures, vectors: DataFrame
    ) -> "EncodedExamples":
        """Like ``of``, but for vectors that are already checkpointed."""
        class_sizes = dict(
            _select_train_split(vectors).groupBy(LABEL).count().collect()
        )
        if set(class_sizes) != {0, 1}:
            raise ValueError("training needs examples of both classes")
        return cls(features, vectors, class_sizes)

    def fit(self, candidate: Candidate, params: Hyperparameters) -> Model:
        """Fit a candidate with ``params`` on the training split, using balanced class weights."""
        weights = compute_balanced_weights(self.class_sizes)
        weight_expr = f"if({LABEL} = 1, {literals.double(weights[1])}, {literals.double(weights[0])})"
        classifier = candidate.build(sum(self.class_sizes.values()), **params)
        if classifier.hasParam("weightCol"):
            classifier.set(classifier.getParam("weightCol"), "weight")
        return classifier.fit(
            _select_train_split(self.vectors).select(
                "features",
                F.col(LABEL)
                .cast("double")
                .alias("label", metadata=_BINARY_LABEL_METADATA),
                F.expr(weight_expr).alias("weight"),
            )
        )

    def cached_bytes(self, candidate: Candidate, params: Hyperparameters) -> int:
        """Estimate the bytes cached on executors while fitting a candidate with ``params``."""
        num_rows = sum(self.class_sizes.values())
        classifier = candidate.build(num_rows, **params)
        num_trees = (
            classifier.getOrDefault("numTrees")
            if classifier.hasParam("numTrees")
            else 1
        )
        if isinstance(classifier, BatchedRandomForest):
            num_trees = min(num_trees, TREES_PER_BATCH)
        return num_rows * (
            _BYTES_PER_INPUT * len(self.features.inputs()) + _BYTES_PER_TREE * num_trees
        )

    def held_out_scores(self, classifier: Model) -> DataFrame:
        """Score the test split, returning each example's ``actual`` label and ``probability``."""
        scored = with_probability(classifier, self.vectors.filter(IS_TEST).drop("side"))
        return scored.withColumnRenamed(LABEL, "actual")


def encode_examples(
    examples: DataFrame, encoder: FeatureEncoder | None = None
) -> EncodedExamples:
    """Fit the feature encoder on the training split and apply it to all examples."""
    features = (encoder or FeatureEncoder()).fit(_select_train_split(examples))
    retained_cols = [
        name for name in (PAYMENT_ID, LABEL, "side") if name in examples.columns
    ]
    vectors = features.vectorize(
        repartition_deterministically(examples, PAYMENT_ID)
    ).select(*retained_cols, "features")
    return EncodedExamples.of(features, vectors)


def with_probability(classifier: Model, vectors: DataFrame) -> DataFrame:
    """Replace ``features`` with the predicted ``probability`` of label 1."""
    retained_cols = [
        literals.quoted(name) for name in vectors.columns if name != "features"
    ]
    probability = vector_to_array("probability")[1].alias("probability")
    return classifier.transform(vectors).select(*retained_cols, probability)
