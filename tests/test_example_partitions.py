import pytest

from tests.helpers import assert_same_rows
from txrisk.operators.features.derived import PaymentHistory
from txrisk.operators.learning.examples import build_labelled_examples
from txrisk.schema import AMOUNT, CUSTOMER, LABEL, PAYMENT_ID, TIME


@pytest.mark.parametrize(
    "broadcast_limit, hot_rows", [("10m", 0), ("-1", 0), ("-1", 1_500)]
)
def test_task_count_scales_with_payment_count(
    spark, setting, broadcast_limit, hot_rows
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    payments = spark.range(4_000, numPartitions=1).selectExpr(
        f"if(id % 10 = 0, NULL, string(id)) AS {PAYMENT_ID}",
        f"string(nullif(if(id < {hot_rows}, 1, id % 1000), 7)) AS {CUSTOMER}",
        f"double(id) AS {AMOUNT}",
        f"concat(date_add('2020-01-01', int(id)), 'T10:00:00Z') AS {TIME}",
    )
    labels = spark.range(990).selectExpr(
        f"string(id) AS {CUSTOMER}", f"int(id % 2) AS {LABEL}"
    )
    history = PaymentHistory(payments.union(payments.filter(f"{AMOUNT} < 400")), labels)
    expected = build_labelled_examples(history)
    spark.conf.set("spark.txrisk.fit.rowsPerPartition", "200")
    try:
        examples = build_labelled_examples(history)
    finally:
        spark.conf.unset("spark.txrisk.fit.rowsPerPartition")
    rows_per_file = (
        examples.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(row_count for _, row_count in rows_per_file.collect()) < 300
    assert_same_rows(examples, expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_task_size_is_bounded_with_many_shuffle_partitions(
    spark, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    setting("spark.sql.shuffle.partitions", "50")
    payments = spark.range(4_400, numPartitions=1).selectExpr(
        f"string(id % 4000) AS {PAYMENT_ID}",
        f"string(id % 2000) AS {CUSTOMER}",
        f"double(id % 4000) AS {AMOUNT}",
        f"concat(date_add('2020-01-01', int(id % 4000)), 'T10:00:00Z') AS {TIME}",
    )
    labels = spark.range(2_000).selectExpr(
        f"string(id) AS {CUSTOMER}", f"int(id % 2) AS {LABEL}"
    )
    spark.conf.set("spark.txrisk.fit.rowsPerPartition", "200")
    try:
        examples = build_labelled_examples(PaymentHistory(payments, labels))
    finally:
        spark.conf.unset("spark.txrisk.fit.rowsPerPartition")
    rows_per_file = (
        examples.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    sizes = [row_count for _, row_count in rows_per_file.collect()]
    assert sum(sizes) == 4_000 and max(sizes) < 300
