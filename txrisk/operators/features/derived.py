"""The nine numeric payment features: the amount, customer aggregates and date features."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals, money, times
from txrisk.functions.numbers import number
from txrisk.operators.features.customers import summarize_customers
from txrisk.operators.joins import lookup_join
from txrisk.operators.tally import NumericTally, count_numeric_values
from txrisk.schema import (
    AMOUNT,
    AMOUNT_RATIO,
    CUSTOMER,
    CUSTOMER_FIGURES,
    DATE_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TIME,
)
from txrisk.storage.scratch import materialize


def with_date_features(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``time_valid`` and the four date features, overwriting any that already exist.

    A malformed timestamp yields nulls, or fails the job if ``strict``. A null timestamp never fails.
    """
    time_expr = TIME
    if strict:
        error_expr = f"raise_error(concat('malformed {TIME}: ', {TIME}))"
        time_expr = (
            f"if({TIME} IS NULL OR {times.is_valid(TIME)}, {TIME}, {error_expr})"
        )
    features = {"time_valid": times.is_valid(time_expr)} | times.date_features(
        time_expr
    )
    return df.withColumns({name: F.expr(sql) for name, sql in features.items()})


def compute_mean_amount(payments: DataFrame) -> float | None:
    """Return the mean payment amount, ignoring missing values."""
    amounts = payments.selectExpr(f"{number(AMOUNT)} AS {AMOUNT}")
    [(mean,)] = amounts.selectExpr(money.mean(AMOUNT)).collect()
    return mean


def with_amount_ratio(df: DataFrame, mean: float | None) -> DataFrame:
    """Add ``amount_vs_avg``, which is null for a missing amount or a mean of 0."""
    ratio = f"try_divide({number(AMOUNT)}, {literals.double(mean)})"
    return df.withColumn(AMOUNT_RATIO, F.expr(ratio))


def attach_label(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join customer labels onto payments. Unmatched payments get a null label."""
    return lookup_join(payments, labels.select(CUSTOMER, LABEL), CUSTOMER)


def label_weight_exprs(weight: str = "1", label: str = LABEL) -> dict[str, str]:
    """Return weight expressions for counting all, good (label 0) and bad (label 1) rows."""
    return {
        "row_count": weight,
        "good": f"if({literals.quoted(label)} = 0, {weight}, 0)",
        "bad": f"if({literals.quoted(label)} = 1, {weight}, 0)",
    }


class PaymentHistory:
    """Payments with their customer aggregates and optional customer labels.

    The aggregates are computed once, materialized and joined back. This avoids the skew of a
    window partitioned by customer, which would send all the largest customer's payments to one task.
    """

    def __init__(
        self,
        payments: DataFrame,
        labels: DataFrame | None = None,
        stored_summary: DataFrame | None = None,
    ):
        if labels is not None and LABEL in payments.columns:
            raise ValueError(
                f"the payments hold {LABEL}, which would leak into the features"
            )
        self.payments = payments
        self.labels = labels
        self._stored_summary = stored_summary

    @cached_property
    def customers(self) -> DataFrame:
        """One materialized row per customer: ``frequency``, the four aggregates and any label."""
        has_stored_summary = self._stored_summary is not None
        summary = (
            self._stored_summary
            if has_stored_summary
            else summarize_customers(self.payments)
        )
        aggregates = summary.select(CUSTOMER, "frequency", *CUSTOMER_FIGURES)
        if self.labels is not None:
            aggregates = aggregates.join(
                self.labels.select(CUSTOMER, LABEL), CUSTOMER, "left"
            )
        return materialize(aggregates)

    def features(
        self, payments: DataFrame | None = None, num_partitions: int = 0
    ) -> DataFrame:
        """Return ``payments`` (default: all payments) with the nine numeric features and any label.

        If set, ``num_partitions`` is the partition count used when the join needs a shuffle.
        """
        payments = self.payments if payments is None else payments
        payments_with_dates = with_date_features(payments).drop("time_valid")
        return self._join(
            payments_with_dates, self.customers.drop("frequency"), num_partitions
        )

    def _join(
        self, payments: DataFrame, customer_lookup: DataFrame, num_partitions: int = 0
    ) -> DataFrame:
        key_counts = self.customers.select(CUSTOMER, "frequency")
        return lookup_join(
            payments, customer_lookup, CUSTOMER, "left", key_counts, num_partitions
        )

    def feature_counts(self) -> DataFrame:
        """Count payments per value of each numeric feature, and by label if labels are available.

        Customer aggregates count once per payment. Weighting each customer's row by its payment
        count achieves this without joining the aggregates to the payments.
        """
        df = with_date_features(self.payments)
        payment_weights = {"row_count": "1"}
        customer_weights = {"row_count": "frequency"}
        if self.labels is not None:
            df = self._join(df, self.customers.select(CUSTOMER, LABEL))
            payment_weights = label_weight_exprs()
            customer_weights = label_weight_exprs("frequency")
        payment_counts = count_numeric_values(
            df, (AMOUNT, *DATE_FEATURES), payment_weights
        )
        return payment_counts.unionByName(
            count_numeric_values(self.customers, CUSTOMER_FIGURES, customer_weights)
        )

    @cached_property
    def tally(self) -> NumericTally:
        """Materialized ``feature_counts`` for computing quantiles and moments."""
        return NumericTally(materialize(self.feature_counts()), NUMERIC_FEATURES)
