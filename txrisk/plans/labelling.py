"""Named queries that segment customers, label payments and prepare them for training."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions import literals
from txrisk.jobs import training_table
from txrisk.operators import sampling
from txrisk.operators.features import customers, derived
from txrisk.operators.joins import lookup_join
from txrisk.operators.learning import checks
from txrisk.operators.learning.segments import (
    INITIAL_CENTROIDS,
    MAX_ITERATIONS,
    Centroids,
    Segmenter,
    Segments,
    cluster_customers,
    refine_segments,
)
from txrisk.plans.features import WOE_COLUMNS
from txrisk.schema import AMOUNT_RATIO, CUSTOMER, LABEL, PAYMENT_ID, SEED
from txrisk.sources.payment_csv import parse_payment_records
from txrisk.sources.tables import read_table
from txrisk.storage.scratch import materialize, resolve_output_folder, scratch_scope
from txrisk.storage.tables import create_small_table


def _read_payments_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "payments"), read_table(
        spark, data_dir, "risk_labels"
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return customers.compute_customer_rfm(read_table(spark, data_dir, "payments"))


def rfm_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save three k-means customer segments, flagging the least active as high risk."""
    rfm = customer_rfm(spark, data_dir)
    model = Segmenter().fit(rfm)
    model.save(resolve_output_folder(spark, output, "rfm_segments").path)
    return model.transform(rfm.filter("recency IS NOT NULL"))


def refine_rfm_segments(
    spark: SparkSession, data_dir: str, centres: Centroids = INITIAL_CENTROIDS
) -> DataFrame:
    """Re-cluster customers starting from the given centroids, so segment IDs stay stable."""
    rfm = customer_rfm(spark, data_dir).filter("recency IS NOT NULL")
    model, profiles = refine_segments(rfm, centres)
    sizes = {profile.segment: profile.size for profile in profiles}
    sizes_expr = literals.array(f"{sizes.get(i, 0)}L" for i in range(len(centres)))
    return model.transform(rfm).selectExpr(
        CUSTOMER, "segment", f"{sizes_expr}[segment] AS segment_size", LABEL
    )


def high_risk_label(
    spark: SparkSession, data_dir: str, centres: Centroids = INITIAL_CENTROIDS
) -> DataFrame:
    """Label each payment by assigning its customer to the nearest pre-fitted centroid."""
    payments = read_table(spark, data_dir, "payments")
    rfm = customers.compute_customer_rfm(payments)
    labels = (
        Segments.around(rfm, centres).transform(rfm).select(CUSTOMER, "segment", LABEL)
    )
    return lookup_join(payments.select(PAYMENT_ID, CUSTOMER), labels, CUSTOMER)


def label_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    centres: Centroids = INITIAL_CENTROIDS,
) -> DataFrame:
    """Fit and save segments on the history, then label delivered records with the saved model."""
    folder = resolve_output_folder(spark, output, "label_deliveries")
    with scratch_scope(spark):
        rfm = customer_rfm(spark, data_dir).filter("recency IS NOT NULL")
        if rfm.count() < len(centres):
            raise ValueError(f"clustering needs at least {len(centres)} customers")
        # The last iteration only assigns clusters, giving at most MAX_ITERATIONS centroid updates.
        model, _ = refine_segments(rfm, centres, MAX_ITERATIONS + 1)
        Segments.at(model.scales, model.centres).save((folder / "segments").path)
        records = materialize(
            parse_payment_records(read_table(spark, data_dir, "payment_csv"))
        )
        labelled_df = training_table.label_payments(
            records, folder / "segments", folder / "records"
        )
    keys = ("file_id", "line_no", PAYMENT_ID, CUSTOMER)
    return labelled_df.select(*keys, *customers.RFM_COLUMNS, "segment", LABEL)


def segment_count_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    counts: range = range(2, 7),
) -> DataFrame:
    """Report sums of squares, cluster sizes and the high-risk customer count for each k."""
    folder = resolve_output_folder(spark, output, "segment_count_sweep")
    rows = []
    for model, profiles in cluster_customers(customer_rfm(spark, data_dir), counts):
        sizes = [profile.size for profile in profiles]
        model.save((folder / f"k={len(sizes)}").path)
        # A standardised feature has variance 1, or 0 if it is constant.
        total_ss = sum(sizes) * sum(
            stddev > 0 for stddev in model.scales.deviations.values()
        )
        within_ss = sum(profile.scatter for profile in profiles)
        k = len(sizes)
        customer_count = sum(sizes)
        high_risk_count = sizes[model.high_risk]
        rows.append(
            (
                k,
                customer_count,
                float(total_ss),
                within_ss,
                min(sizes),
                max(sizes),
                high_risk_count,
            )
        )
    return create_small_table(
        spark,
        rows,
        "k int, customer_count bigint, total_scatter double, within_scatter double,"
        " smallest_size bigint, largest_size bigint, high_risk_count bigint",
    )


def build_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write a labelled, model-ready table from raw payments."""
    folder = resolve_output_folder(spark, output, "build_training_table")
    training_df = training_table.build_training_table(
        read_table(spark, data_dir, "payments"), folder
    )
    return training_df.select(
        PAYMENT_ID, CUSTOMER, LABEL, *WOE_COLUMNS, "indicators", AMOUNT_RATIO
    )


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer risk labels to payments without dropping or duplicating rows."""
    payments, labels = _read_payments_and_labels(spark, data_dir)
    return derived.attach_label(payments.select(PAYMENT_ID, CUSTOMER), labels)


def validate_training_set(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the four data quality checks that payments and labels should pass before training."""
    return checks.validate_training_set(
        *_read_payments_and_labels(spark, data_dir), strict
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance ratio and balanced class weights for training."""
    return checks.class_weights(*_read_payments_and_labels(spark, data_dir))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = sampling.TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split deduplicated payments deterministically into exactly sized train and test sets."""
    deduplicated_df = (
        read_table(spark, data_dir, "payments").select(PAYMENT_ID, CUSTOMER).distinct()
    )
    return sampling.with_train_test_split(
        materialize(deduplicated_df), PAYMENT_ID, test_share, seed
    )


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = sampling.NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign deduplicated, labelled payments to folds stratified by label."""
    labelled_df = (
        attach_label(spark, data_dir).select(PAYMENT_ID, LABEL).dropna().distinct()
    )
    return sampling.with_fold(materialize(labelled_df), PAYMENT_ID, LABEL, folds, seed)
