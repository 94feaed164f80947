import numpy as np
import pytest

from tests.helpers import assert_same_rows, column
from txrisk.operators.features.encoder import PreparedFeatures
from txrisk.operators.learning.candidates import FOREST
from txrisk.operators.learning.examples import EncodedExamples, with_probability
from txrisk.operators.learning.model import RiskModel
from txrisk.schema import LABEL
from txrisk.storage.files import Location

SMALL_FOREST = FOREST.at(depth=3, trees=23)


@pytest.fixture(scope="module")
def examples(spark):
    """Return a small training set with class sizes overridden to simulate 20 million rows."""
    df = spark.range(1_000, numPartitions=2).selectExpr(
        "id",
        "id % 10 + id % 3 AS x",
        "id % 5 + id % 7 AS y",
        f"int(id % 10 = 9) AS {LABEL}",
    )
    features = PreparedFeatures(["x", "y"])
    encoded = EncodedExamples.of(features, features.vectorize(df))
    return encoded._replace(class_sizes={0: 18_000_000, 1: 2_000_000})


@pytest.fixture(scope="module")
def model(examples):
    return RiskModel.fit(examples, SMALL_FOREST)


def predict_probabilities(classifier, examples) -> np.ndarray:
    return np.array(
        column(with_probability(classifier, examples.vectors), "probability", "id")
    )


def test_cache_size_does_not_grow_with_tree_count_on_large_data(examples):
    bytes_100_trees, bytes_10_trees = (
        examples.cached_bytes(FOREST, {"depth": 10, "trees": n}) for n in (100, 10)
    )
    assert bytes_100_trees == bytes_10_trees


def test_all_trees_are_trained_and_weighted_equally(model, examples):
    subforests = model.classifier.parts
    tree_counts = [forest.getNumTrees for forest in subforests]
    assert (
        tree_counts == [10, 10, 3]
        and len({forest.getSeed() for forest in subforests}) == 3
    )
    params = {
        (f.getMaxDepth(), f.getFeatureSubsetStrategy(), f.getWeightCol())
        for f in subforests
    }
    assert params == {(3, "sqrt", "weight")}

    trees = [tree for forest in subforests for tree in forest.trees]
    rows = examples.vectors.filter("id < 10").orderBy("id").collect()
    tree_probs = [
        [tree.predictProbability(row.features)[1] for tree in trees] for row in rows
    ]
    np.testing.assert_allclose(
        predict_probabilities(model.classifier, examples)[:10], np.mean(tree_probs, 1)
    )
    importances = np.mean([tree.featureImportances.toArray() for tree in trees], axis=0)
    assert dict(model.top_features()) == pytest.approx(dict(zip("xy", importances)))


def test_subforest_scores_are_unchanged_after_refit_or_reload(
    spark, model, examples, tmp_path
):
    refit_model = RiskModel.fit(examples, SMALL_FOREST)
    model.save(Location(spark, tmp_path / "model"))
    df = examples.vectors.drop("features")
    for other_model in (
        refit_model,
        RiskModel.load(Location(spark, tmp_path / "model")),
    ):
        assert_same_rows(other_model.score(df), model.score(df))
