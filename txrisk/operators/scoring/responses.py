"""Build responses from validated requests using a scorecard or a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import literals, money, verdicts
from txrisk.operators.features.customers import customer_figures
from txrisk.operators.features.derived import with_date_features
from txrisk.operators.joins import lookup_join
from txrisk.operators.scoring.models import ServingModel
from txrisk.schema import AMOUNT, AMOUNT_RATIO, CUSTOMER, CUSTOMER_FIGURES
from txrisk.storage.scratch import materialize

RESPONSE_COLUMNS = {
    "probability_of_default": "double",
    "risk_level": "string",
    "recommendation": "string",
    "model_used": "string",
    "model_version": "int",
}


def with_decision(scored_df: DataFrame, model: ServingModel) -> DataFrame:
    """Add the ``RESPONSE_COLUMNS``. The risk band is based on the unrounded ``probability``."""
    return scored_df.selectExpr(
        "*",
        "round(probability, 4) AS probability_of_default",
        *(
            f"{sql} AS {name}"
            for name, sql in verdicts.risk_band("probability").items()
        ),
        f"{literals.text(model.name)} AS model_used",
    ).withColumn("model_version", F.lit(model.version).cast("int"))


def build_responses(requests: DataFrame, model: ServingModel) -> DataFrame:
    """Score typed requests, replacing any supplied date features with ones from the timestamp."""
    return with_decision(model.score(with_date_features(requests)), model)


def with_call_aggregates(records_df: DataFrame) -> DataFrame:
    """Overwrite the supplied customer aggregates with per-call ones and add ``amount_vs_avg``.

    Each call arrives as a single row, which bounds the size of the window partitions.
    """
    agg_exprs = customer_figures(AMOUNT, f"OVER (PARTITION BY call_id, {CUSTOMER})")
    call_mean = money.mean(AMOUNT, "OVER (PARTITION BY call_id)")
    agg_exprs[AMOUNT_RATIO] = f"try_divide({AMOUNT}, {call_mean})"
    return records_df.withColumns(
        {name: F.expr(sql) for name, sql in agg_exprs.items()}
    )


def with_file_aggregates(records_df: DataFrame) -> DataFrame:
    """Add customer aggregates and ``amount_vs_avg``, computed per source file.

    File size is unbounded, so this aggregates and joins back instead of using a window.
    """
    join_key_expr = f"CASE WHEN {CUSTOMER} IS NOT NULL THEN to_json(struct(file_id, {CUSTOMER})) END"
    keyed_df = records_df.withColumn("payer", F.expr(join_key_expr))
    agg_exprs = (
        F.expr(sql).alias(name) for name, sql in customer_figures(AMOUNT).items()
    )
    customer_aggs_df = materialize(
        keyed_df.filter("payer IS NOT NULL").groupBy("payer").agg(*agg_exprs)
    )
    file_means_df = materialize(
        records_df.groupBy("file_id").agg(F.expr(f"{money.mean(AMOUNT)} AS mean"))
    )
    joined_df = lookup_join(
        lookup_join(keyed_df, customer_aggs_df, "payer"), file_means_df, "file_id"
    )
    return joined_df.withColumn(AMOUNT_RATIO, F.try_divide(AMOUNT, "mean")).drop(
        "payer", "mean"
    )


def with_history_figures(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace supplied aggregates with stored ones where available, and add ``known_customer``."""
    history_df = customers.selectExpr(
        CUSTOMER, f"struct({', '.join(CUSTOMER_FIGURES)}) AS stored"
    )
    resolved_cols = {
        c: F.expr(f"if(stored IS NULL, {c}, stored.{c})") for c in CUSTOMER_FIGURES
    }
    return (
        lookup_join(requests, history_df, CUSTOMER)
        .withColumns(resolved_cols | {"known_customer": F.expr("stored IS NOT NULL")})
        .drop("stored")
    )
