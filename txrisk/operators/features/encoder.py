"""The feature pipeline, which is fitted once, saved, and applied to new data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.features.base import FittedStep, Step
from txrisk.operators.features.categories import Levels, Modes, count_levels
from txrisk.operators.features.cleaning import (
    SPARSITY_THRESHOLD,
    Medians,
    Scales,
    SparseColumnDropper,
    SparseColumns,
    input_array_expr,
)
from txrisk.operators.features.derived import (
    PaymentHistory,
    label_weight_exprs,
    compute_mean_amount,
    with_amount_ratio,
)
from txrisk.operators.features.woe import WoeBins
from txrisk.operators.tally import NumericTally
from txrisk.schema import (
    AMOUNT,
    AMOUNT_RATIO,
    CATEGORY_COLUMNS,
    CUSTOMER,
    CUSTOMER_FIGURES,
    DATE_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PASSTHROUGH_COLUMNS,
    TIME,
)
from txrisk.session import run_concurrently

# These are encoded, but describe the market and the period rather than the payer.
_EXCLUDED_FEATURES = ("transaction_year", "currency_code")


def _with_numeric_features(df: DataFrame) -> DataFrame:
    """Derive customer aggregates and date features from ``df`` unless all are already present."""
    is_raw = not set(NUMERIC_FEATURES) <= set(df.columns)
    return PaymentHistory(df).features() if is_raw else df


def _with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Attach size metadata so Spark ML need not read the first row, which fails on a stream."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def _assemble_dense_vector(df: DataFrame, columns: Sequence[str], name: str) -> Column:
    return _with_vector_size(
        array_to_vector(F.expr(input_array_expr(df, columns))), name, len(columns)
    )


@dataclass
class PreparedFeatures(FittedStep):
    """Columns passed directly to a classifier. Missing and unparseable values become 0."""

    columns: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df

    def inputs(self) -> dict[str, str]:
        return {name: name for name in self.columns}

    def vector(self, df: DataFrame) -> Column:
        """Assemble the columns into a ``features`` vector."""
        return _assemble_dense_vector(df, self.columns, "features")

    def vectorize(self, df: DataFrame) -> DataFrame:
        return df.select("*", self.vector(df))


@dataclass
class FeatureModel(FittedStep):
    """The fitted pipeline: drop sparse columns, derive, impute, scale, encode Weight of Evidence.

    Bins are computed on unscaled values. Scaling is monotonic, so bin membership is the same, and
    the edges stay interpretable as amounts, counts and hours. One-hot encoding can produce many
    columns, so it is applied only on request, through ``levels`` or within ``vectorize``.
    """

    sparse: SparseColumns
    amount_mean: float | None
    medians: Medians
    modes: Modes
    levels: Levels
    scales: Scales
    bins: WoeBins
    plain_inputs: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        df = _with_numeric_features(self.sparse.transform(df))
        if AMOUNT_RATIO not in df.columns:
            df = with_amount_ratio(df, self.amount_mean)
        for step in (self.medians, self.modes, self.scales, self.bins):
            df = step.transform(df)
        return df

    def inputs(self) -> dict[str, str]:
        """Map the name of each classifier input to its encoded column, in vector order.

        IDs, the label, the country, the currency and the year are always excluded.
        """
        binned = (name for name in self.bins.edges if name not in _EXCLUDED_FEATURES)
        indicators = (
            i for i in self.levels.indicators() if i.source not in _EXCLUDED_FEATURES
        )
        return (
            {name: self.bins.column(name) for name in binned}
            | {indicator.name: indicator.column for indicator in indicators}
            | {name: name for name in self.plain_inputs}
        )

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Append ``inputs`` to ``df`` as a ``features`` vector, with remaining nulls set to 0."""
        woe_cols = [
            self.bins.column(name)
            for name in self.bins.edges
            if name not in _EXCLUDED_FEATURES
        ]
        category_cols = [
            name for name in self.levels.levels if name not in _EXCLUDED_FEATURES
        ]
        encoded = self.transform(df.selectExpr("*", "struct(*) AS _given"))
        encoded, indicators = self.levels.with_vectors(encoded, category_cols)
        passthrough = (
            [_assemble_dense_vector(encoded, self.plain_inputs, "_plain")]
            if self.plain_inputs
            else []
        )
        woe = _assemble_dense_vector(encoded, woe_cols, "_woe")
        vectors = encoded.select("_given", woe, *indicators, *passthrough)
        assembled = VectorAssembler(
            inputCols=vectors.columns[1:], outputCol="_joined"
        ).transform(vectors)
        return assembled.select(
            "_given.*",
            _with_vector_size(F.col("_joined"), "features", len(self.inputs())),
        )


@dataclass
class FeatureEncoder(Step):
    """Fits a ``FeatureModel`` on payments with a 0/1 ``label``.

    ``plain_inputs`` are passed through to the classifier alongside the WoE and one-hot features.
    ``most_levels`` optionally limits cardinality to catch ID columns used as categories. The input
    is scanned several times, so it should be materialized.
    """

    label: str = LABEL
    threshold: float = SPARSITY_THRESHOLD
    plain_inputs: Sequence[str] = (AMOUNT_RATIO, *PASSTHROUGH_COLUMNS)
    most_levels: int | None = None

    def _fit(self, df: DataFrame) -> FeatureModel:
        def compute_tally() -> NumericTally:
            weights = label_weight_exprs(label=self.label)
            return NumericTally.of(
                _with_numeric_features(df), NUMERIC_FEATURES, weights
            )

        raw_df = df.drop(self.label, *CUSTOMER_FIGURES, *DATE_FEATURES)
        return self._fit_steps(raw_df, compute_tally)

    def fit_history(self, history: PaymentHistory) -> FeatureModel:
        """Fit on a full labelled history without joining customer aggregates to its payments."""
        return self._fit_steps(history.payments, lambda: history.tally)

    def _fit_steps(
        self, payments: DataFrame, compute_tally: Callable[[], NumericTally]
    ) -> FeatureModel:
        """Fit all steps, running their independent scans concurrently."""

        def fit_categorical() -> tuple[SparseColumns, dict]:
            sparse = SparseColumnDropper(self.threshold).fit(payments)
            if dropped_required := [
                name for name in (CUSTOMER, AMOUNT, TIME) if name in sparse.dropped
            ]:
                raise ValueError(
                    f"the required {dropped_required} are more than {self.threshold:.0%} missing"
                )
            category_cols = [
                name
                for name in CATEGORY_COLUMNS
                if name in sparse.transform(payments).columns
            ]
            return sparse, count_levels(payments, category_cols, self.most_levels)

        def fit_numeric() -> tuple[WoeBins, Scales]:
            tally = compute_tally()
            bins = WoeBins.from_tally(tally)
            return bins, Scales.from_tally(tally, prefix="scaled_", fills=bins.medians)

        (bins, scales), (sparse, levels), amount_mean = run_concurrently(
            payments.sparkSession,
            [fit_numeric, fit_categorical, lambda: compute_mean_amount(payments)],
        )
        available_cols = {AMOUNT_RATIO, *sparse.transform(payments).columns}
        return FeatureModel(
            sparse=sparse,
            amount_mean=amount_mean,
            medians=Medians(list(NUMERIC_FEATURES), bins.medians),
            modes=Modes.from_levels(levels),
            levels=Levels.from_levels(levels),
            scales=scales,
            bins=bins,
            plain_inputs=[name for name in self.plain_inputs if name in available_cols],
        )
