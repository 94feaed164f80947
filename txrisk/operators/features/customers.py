"""Per-customer amount aggregates and recency, frequency and monetary value (RFM) features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import money, times
from txrisk.functions.numbers import number
from txrisk.schema import AMOUNT, CUSTOMER, TIME
from txrisk.storage.scratch import materialize

RFM_COLUMNS = ("recency", "frequency", "monetary")


def customer_figures(amount: str, over_clause: str = "") -> dict[str, str]:
    """Return SQL expressions for the four customer aggregates, keyed by feature name."""
    return {
        "total_transaction_amount": money.total(amount, over_clause),
        "average_transaction_amount": money.mean(amount, over_clause),
        "transaction_count": f"count({amount}) {over_clause}",
        "transaction_variability": money.sample_stddev(amount, over_clause),
    }


def summarize_customers(payments: DataFrame) -> DataFrame:
    """Compute ``last_instant``, ``frequency`` (row count) and the four aggregates per customer.

    Payments with a null customer form one extra row, whose four aggregates are null. Every
    aggregate combines on the map side, so skew adds no cost, even if one customer has a third of
    all payments. Also supports streaming DataFrames.
    """
    parsed = payments.selectExpr(
        CUSTOMER,
        f"{number(AMOUNT)} AS {AMOUNT}",
        f"{times.to_epoch_seconds(TIME)} AS instant",
    )
    return parsed.groupBy(CUSTOMER).agg(
        F.expr("max(instant) AS last_instant"),
        F.expr("count(*) AS frequency"),
        *(
            F.expr(f"CASE WHEN {CUSTOMER} IS NOT NULL THEN {agg_expr} END AS {name}")
            for name, agg_expr in customer_figures(AMOUNT).items()
        ),
    )


def select_customer_activity(summary: DataFrame) -> DataFrame:
    """Select the customer summary columns needed to compute RFM."""
    return summary.selectExpr(
        CUSTOMER, "last_instant", "frequency", "total_transaction_amount AS monetary"
    )


def with_recency(activity: DataFrame) -> DataFrame:
    """Replace ``last_instant`` with ``recency``, in whole days before the latest timestamp.

    ``activity`` should be materialized. The null-customer row counts towards the latest timestamp
    but is excluded from the result.
    """
    snapshot_time = activity.select(F.max("last_instant")).scalar()
    passthrough_cols = [
        name for name in activity.columns if name not in (CUSTOMER, "last_instant")
    ]
    return (
        activity.filter(f"{CUSTOMER} IS NOT NULL")
        .withColumn("idle_seconds", snapshot_time - F.col("last_instant"))
        .selectExpr(
            CUSTOMER,
            f"idle_seconds DIV {times.SECONDS_PER_DAY} AS recency",
            *passthrough_cols,
        )
    )


def compute_customer_rfm(payments: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value in one scan of the payments."""
    return with_recency(
        materialize(select_customer_activity(summarize_customers(payments)))
    )
