"""Training set validation and class balance statistics."""

from pyspark.sql import DataFrame

from txrisk.schema import CUSTOMER, LABEL, PAYMENT_ID
from txrisk.storage.tables import create_small_table


def count_rows_by_label(
    payments: DataFrame, labels: DataFrame
) -> dict[int | None, int]:
    """Count payments by their customer's label, with unlabelled payments under ``None``.

    Payments are pre-aggregated by customer, so the join processes one row per customer.
    """
    customer_counts = payments.groupBy(CUSTOMER).count()
    return dict(
        customer_counts.join(labels, CUSTOMER, "left")
        .groupBy(LABEL)
        .sum("count")
        .collect()
    )


def compute_balanced_weights(class_sizes: dict[int, int]) -> dict[int, float]:
    """Return sample weights that give each of the two classes half of the total weight."""
    total = sum(class_sizes.values())
    return {label: total / (2 * size) for label, size in class_sizes.items()}


def class_weights(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Report the class imbalance and balanced weights of the deduplicated labelled payments."""
    sizes = count_rows_by_label(
        payments.select(PAYMENT_ID, CUSTOMER).distinct(), labels
    )
    sizes.pop(None, None)
    ratio = sizes.get(0, 0) / sizes[1] if 1 in sizes else None
    return create_small_table(
        payments.sparkSession,
        (
            (label, sizes[label], weight, ratio)
            for label, weight in compute_balanced_weights(sizes).items()
        ),
        f"{LABEL} int, payment_count bigint, balanced_weight double, negative_to_positive double",
    )


def validate_training_set(
    payments: DataFrame, labels: DataFrame, strict: bool = False
) -> DataFrame:
    """Check that the data is non-empty, fully labelled, free of label leakage and has two classes.

    All four checks are reported. With ``strict``, the first failure raises ``ValueError``.
    """
    sizes = count_rows_by_label(payments, labels)
    num_rows = sum(sizes.values())
    num_unlabelled = sizes.pop(None, 0)
    num_label_cols = payments.columns.count(LABEL)
    checks = [
        ("not_empty", num_rows, num_rows > 0),
        ("all_labelled", num_unlabelled, num_unlabelled == 0),
        ("no_label_feature", num_label_cols, num_label_cols == 0),
        ("two_classes", len(sizes), len(sizes) == 2),
    ]
    for name, observed, passed in checks:
        if strict and not passed:
            raise ValueError(
                f"the training set fails the check {name}: observed {observed}"
            )
    schema = "check_name string, observed bigint, passed boolean"
    return create_small_table(payments.sparkSession, checks, schema)
