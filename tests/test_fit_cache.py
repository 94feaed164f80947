import time

import pytest
from txrisk.operators.features.encoder import PreparedFeatures
from txrisk.operators.learning.candidates import FOREST, TREE
from txrisk.operators.learning.examples import EncodedExamples
from txrisk.schema import LABEL
from txrisk.session import ResourceBudget


@pytest.fixture(scope="module")
def examples(spark):
    num_rows = 400 * spark.sparkContext.defaultParallelism
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id % 7 AS x",
        f"int(id % 7 > 4) AS {LABEL}",
        "if(id % 5 = 0, 'test', 'train') AS side",
    )
    features = PreparedFeatures(["x"])
    return EncodedExamples.of(features, features.vectorize(df))


@pytest.fixture
def fits_at_once(spark, monkeypatch):
    """Record the concurrent fit count as each fit starts, with a cache too small for any fit."""
    active_fits = []
    concurrency_counts = []
    original_fit = EncodedExamples.fit

    def track_fit(*args):
        active_fits.append(args)
        concurrency_counts.append(len(active_fits))
        time.sleep(0.2)
        classifier = original_fit(*args)
        active_fits.pop()
        return classifier

    monkeypatch.setattr(EncodedExamples, "fit", track_fit)
    spark.conf.set("spark.txrisk.fit.rowsPerPartition", "1")
    yield concurrency_counts
    spark.conf.unset("spark.txrisk.fit.rowsPerPartition")


def test_forest_requires_more_cache_than_tree(examples):
    forest_bytes, tree_bytes = (
        examples.cached_bytes(candidate, {"depth": 5}) for candidate in (FOREST, TREE)
    )
    assert forest_bytes > 10 * tree_bytes


def test_resource_budget_is_shared_and_released_on_failure():
    budget = ResourceBudget(10)
    with pytest.raises(ZeroDivisionError), budget.taken(4), budget.taken(6):
        raise ZeroDivisionError
    with budget.taken(99):
        pass
