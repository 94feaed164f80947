import pytest

from txrisk.operators.features.encoder import PreparedFeatures
from txrisk.operators.layout import fit_partitions, repartition_deterministically
from txrisk.operators.learning.candidates import FOREST
from txrisk.operators.learning.examples import EncodedExamples
from txrisk.operators.learning.model import RiskModel
from txrisk.schema import LABEL


@pytest.fixture
def small_partitions(spark):
    spark.conf.set("spark.txrisk.fit.rowsPerPartition", "200")
    yield
    spark.conf.unset("spark.txrisk.fit.rowsPerPartition")


def make_encoded_examples(spark, num_rows: int, partitions: int = 2) -> EncodedExamples:
    df = spark.range(num_rows, numPartitions=partitions).selectExpr(
        "id", "id % 7 AS x", "id % 11 AS y", f"int(id % 7 + id % 3 > 4) AS {LABEL}"
    )
    features = PreparedFeatures(["x", "y"])
    return EncodedExamples.of(
        features, features.vectorize(repartition_deterministically(df, "id"))
    )


@pytest.mark.parametrize("rows, partitions", [(400, 2), (401, 4), (6_000, 32)])
def test_partition_count_scales_with_row_count(
    spark, small_partitions, rows, partitions
):
    sizes = (
        repartition_deterministically(spark.range(rows), "id")
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (len(sizes), sum(sizes)) == (partitions, rows) and max(sizes) < 260


def test_partitions_are_bounded_by_default(spark):
    assert [fit_partitions(spark, rows) for rows in (0, 500_000, 150_000_000)] == [
        2,
        2,
        1_024,
    ]


def test_saved_partition_count_reproduces_forest(spark, small_partitions, setting):
    forest = FOREST.at(depth=3, trees=3)
    model = RiskModel.fit(make_encoded_examples(spark, 1_000), forest)
    assert model.fit_partitions == 8
    setting("spark.txrisk.fit.partitions", "8")
    refitted = RiskModel.fit(make_encoded_examples(spark, 1_000, partitions=5), forest)
    assert dict(refitted.top_features()) == pytest.approx(dict(model.top_features()))
