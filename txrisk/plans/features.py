"""Named queries that derive, impute, scale, bin and encode features."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators.features import woe
from txrisk.operators.features.categories import IndicatorEncoder, ModeImputer
from txrisk.operators.features.cleaning import (
    Medians,
    Scales,
    SparseColumnDropper,
    input_array_expr,
    with_filled_count,
)
from txrisk.operators.features.derived import (
    PaymentHistory,
    compute_mean_amount,
    with_amount_ratio,
    with_date_features,
)
from txrisk.operators.features.encoder import FeatureEncoder, FeatureModel
from txrisk.operators.features.woe import WoeBins
from txrisk.schema import (
    AMOUNT_RATIO,
    CATEGORY_COLUMNS,
    CUSTOMER,
    CUSTOMER_FIGURES,
    DATE_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PAYMENT_ID,
)
from txrisk.sources.payment_csv import parse_payment_records
from txrisk.sources.requests import get_valid_requests
from txrisk.sources.tables import read_table
from txrisk.storage.scratch import materialize, resolve_output_folder
from txrisk.storage.tables import create_small_table, write_table

WOE_COLUMNS = tuple(map(WoeBins.column, NUMERIC_FEATURES))


def labelled_history(spark: SparkSession, data_dir: str) -> PaymentHistory:
    """Load the payment history with the risk labels from an earlier review."""
    labels = read_table(spark, data_dir, "risk_labels")
    return PaymentHistory(read_table(spark, data_dir, "payments"), labels)


def _load_payment_history(spark: SparkSession, data_dir: str) -> PaymentHistory:
    return PaymentHistory(read_table(spark, data_dir, "payments"))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write payments without sparse columns, save the fitted model and report on each column."""
    payments = read_table(spark, data_dir, "payments")
    dropper = SparseColumnDropper().fit(payments)
    folder = resolve_output_folder(spark, output, "drop_sparse_columns")
    dropper.save((folder / "dropped").path)
    retained_columns = write_table(
        dropper.transform(payments), folder / "payments"
    ).columns
    positions = {
        name: position for position, name in enumerate(retained_columns, start=1)
    }
    return create_small_table(
        spark,
        (
            (
                name,
                count,
                count / dropper.row_count,
                name in dropper.dropped,
                positions.get(name),
            )
            for name, count in dropper.missing_counts.items()
        ),
        "column_name string, missing_count bigint, missing_share double, dropped boolean,"
        " kept_no int",
    )


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its customer's amount sum, mean, count and standard deviation."""
    return (
        _load_payment_history(spark, data_dir)
        .features()
        .select(PAYMENT_ID, CUSTOMER, *CUSTOMER_FIGURES)
    )


def amount_vs_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each payment amount to the global mean."""
    payments = read_table(spark, data_dir, "payments")
    return with_amount_ratio(payments, compute_mean_amount(payments)).select(
        PAYMENT_ID, AMOUNT_RATIO
    )


def time_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract the hour, day, month and year from each payment's local timestamp."""
    features_df = with_date_features(read_table(spark, data_dir, "payments"), strict)
    return features_df.select(PAYMENT_ID, "time_valid", *DATE_FEATURES)


def impute_median(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing numeric features with their exact medians and save the medians."""
    history = _load_payment_history(spark, data_dir)
    medians = Medians.from_tally(history.tally)
    medians.save(resolve_output_folder(spark, output, "impute_median").path)
    imputed_df = medians.transform(
        with_filled_count(history.features(), medians.medians)
    )
    return imputed_df.select(PAYMENT_ID, *NUMERIC_FEATURES, "filled_count")


def impute_mode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing categorical values with each column's mode and save the modes."""
    payments = read_table(spark, data_dir, "payments")
    modes = ModeImputer().fit(payments)
    modes.save(resolve_output_folder(spark, output, "impute_mode").path)
    imputed_df = modes.transform(with_filled_count(payments, modes.modes))
    return imputed_df.select(PAYMENT_ID, *CATEGORY_COLUMNS, "filled_count")


def standard_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale numeric features to zero mean and unit variance and save the fitted scaler."""
    history = _load_payment_history(spark, data_dir)
    scaler = Scales.from_tally(history.tally)
    scaler.save(resolve_output_folder(spark, output, "standard_scale").path)
    return scaler.transform(history.features()).select(PAYMENT_ID, *NUMERIC_FEATURES)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode delivered records using the categories in the payment history.

    Save the encoder and the encoded records, and return the indicators equal to 1.
    """
    encoder = IndicatorEncoder().fit(read_table(spark, data_dir, "payments"))
    encoded_df = encoder.transform(
        parse_payment_records(read_table(spark, data_dir, "payment_csv"))
    )
    folder = resolve_output_folder(spark, output, "one_hot_encode")
    encoder.save((folder / "levels").path)
    return encoder.active_rows(
        write_table(encoded_df, folder / "records"), keep=["file_id", "line_no"]
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each numeric feature at its exact deciles and count the rows per bin."""
    return woe.compute_quantile_bins(_load_payment_history(spark, data_dir).tally)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Weight of Evidence (WoE) per numeric feature and decile bin."""
    return WoeBins.from_tally(labelled_history(spark, data_dir).tally).bin_table(spark)


def approx_woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Weight of Evidence per bin using approximate deciles."""
    features_df = (
        labelled_history(spark, data_dir).features().select(*NUMERIC_FEATURES, LABEL)
    )
    return WoeBins.from_sketch(materialize(features_df)).bin_table(spark)


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by Information Value (separation of good and bad customers)."""
    return WoeBins.from_tally(labelled_history(spark, data_dir).tally).ranking(spark)


def woe_encode_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save WoE bins on the history, then encode requests using only the reloaded bins."""
    model_path = resolve_output_folder(spark, output, "woe_encode_requests").path
    WoeBins.from_tally(labelled_history(spark, data_dir).tally).save(model_path)
    requests = with_date_features(
        get_valid_requests(read_table(spark, data_dir, "score_requests"))
    )
    return (
        WoeBins.load(model_path).transform(requests).select("request_id", *WOE_COLUMNS)
    )


def _encode_features(
    feature_model: FeatureModel, df: DataFrame, *keys: str
) -> DataFrame:
    indicators = f"{feature_model.levels.active_text()} AS indicators"
    return feature_model.transform(df).selectExpr(
        *keys, *WOE_COLUMNS, indicators, AMOUNT_RATIO
    )


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the feature pipeline, save it as a single model and return the encoded payments."""
    history = labelled_history(spark, data_dir)
    feature_model = FeatureEncoder().fit_history(history)
    feature_model.save(resolve_output_folder(spark, output, "feature_table").path)
    return _encode_features(feature_model, history.features(), PAYMENT_ID)


def encode_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the feature pipeline on the history, reload it and encode delivered records.

    Customer aggregates are computed from the delivered records themselves.
    """
    model_path = resolve_output_folder(spark, output, "encode_deliveries").path
    FeatureEncoder().fit_history(labelled_history(spark, data_dir)).save(model_path)
    records = materialize(
        parse_payment_records(read_table(spark, data_dir, "payment_csv"))
    )
    return _encode_features(
        FeatureModel.load(model_path), records, "file_id", "line_no"
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the label and classifier inputs, excluding IDs, country, currency and year."""
    history = labelled_history(spark, data_dir)
    feature_model = FeatureEncoder().fit_history(history)
    input_columns = list(feature_model.inputs().values())
    encoded_df = feature_model.levels.transform(
        feature_model.transform(history.features())
    )
    assembled_df = encoded_df.selectExpr(
        LABEL, f"{input_array_expr(encoded_df, input_columns)} AS inputs"
    )
    return assembled_df.selectExpr(
        LABEL, *(f"get(inputs, {i}) AS {c}" for i, c in enumerate(input_columns))
    )
