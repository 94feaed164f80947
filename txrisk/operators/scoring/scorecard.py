"""Scorecards: logistic regression models stored as table rows, with fixed bins and categories.

A scorecard has only a few dozen parameters. They are inlined into the query as literals, so
scoring is a single projection with no join, shuffle or Python UDF.
"""

from collections import Counter, defaultdict
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import literals
from txrisk.functions.literals import quoted
from txrisk.functions.numbers import map_bins, number
from txrisk.operators.features.derived import with_amount_ratio
from txrisk.schema import AMOUNT_RATIO, MODEL_NAME
from txrisk.storage.tables import create_small_table

BINNED = "binned"
INDICATOR = "indicator"
PLAIN = "plain"

SCORECARD_SCHEMA = (
    "model_name string, model_version int, intercept double, amount_mean double,"
    " terms array<struct<kind string, feature string, category string, edges array<double>,"
    " woe array<double>, if_missing double, weight double>>"
)


@dataclass(frozen=True)
class Term:
    """A weighted model input: a bin's WoE, a category's 0/1 indicator, or a raw numeric value."""

    kind: str
    feature: str
    category: str | None
    edges: list[float] | None
    woe: list[float] | None
    if_missing: float
    weight: float

    @property
    def name(self) -> str:
        return (
            f"{self.feature}_{self.category}"
            if self.kind == INDICATOR
            else self.feature
        )

    def input(self) -> str:
        """Build a SQL expression for the term's input, using ``if_missing`` for missing values."""
        column = quoted(self.feature)
        if_missing = literals.double(self.if_missing)
        if self.kind == BINNED:
            woe = [literals.double(value) for value in self.woe]
            return map_bins(
                column,
                self.edges,
                woe,
                literals.without_whole_stage_codegen(if_missing),
            )
        if self.kind == INDICATOR:
            matches_category = f"string({column}) = {literals.text(self.category)}"
            return f"coalesce(double({matches_category}), {if_missing})"
        if self.kind == PLAIN:
            return f"coalesce({number(column)}, {if_missing})"
        raise ValueError(f"unknown kind of term: {self.kind}")


@dataclass(frozen=True)
class Scorecard:
    """A single version of a stored scorecard model."""

    name: str
    version: int
    intercept: float
    amount_mean: float
    terms: list[Term]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this version as a single-row DataFrame with ``SCORECARD_SCHEMA``."""
        return create_small_table(
            spark, [list(asdict(self).values())], SCORECARD_SCHEMA
        )

    def complete(self, df: DataFrame) -> DataFrame:
        """Add missing feature columns. The amount ratio uses the training mean; others are null."""
        if AMOUNT_RATIO not in df.columns:
            df = with_amount_ratio(df, self.amount_mean)
        missing_cols = sorted({term.feature for term in self.terms} - set(df.columns))
        return df.selectExpr("*", *(f"NULL AS {quoted(name)}" for name in missing_cols))

    def inputs(self) -> str:
        """Build a SQL array of all term inputs, to evaluate on the output of ``complete``."""
        return literals.array(term.input() for term in self.terms)

    def probability(self) -> str:
        """Build a SQL expression for the probability of default on the output of ``complete``.

        A column's indicators are mutually exclusive, so they are combined into a single lookup.
        """
        logit_terms = [literals.double(self.intercept)]
        weights = defaultdict(Counter)
        missing_weights = Counter()
        for term in self.terms:
            if term.kind == INDICATOR:
                weights[term.feature][term.category] += term.weight
                missing_weights[term.feature] += term.weight * term.if_missing
            else:
                logit_terms.append(f"{literals.double(term.weight)} * {term.input()}")
        for feature, category_weights in weights.items():
            lookup_expr = literals.lookup(
                f"string({quoted(feature)})", category_weights
            )
            missing_expr = literals.double(missing_weights[feature])
            logit_terms.append(
                f"if({quoted(feature)} IS NULL, {missing_expr}, coalesce({lookup_expr}, 0D))"
            )
        return f"1 / (1 + exp(-({' + '.join(logit_terms)})))"

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unrounded ``probability`` of default to rows containing the numeric features."""
        probability_expr = f"{self.probability()} AS probability"
        return self.complete(df).selectExpr(*map(quoted, df.columns), probability_expr)


def load_latest_scorecards(
    registry_df: DataFrame, num_versions: int, name: str = MODEL_NAME
) -> list[Scorecard]:
    """Load the latest ``num_versions``, newest first. Raise ``LookupError`` if there are fewer."""
    versions_df = registry_df.filter(F.col("model_name") == name).orderBy(
        F.desc("model_version")
    )
    rows = versions_df.limit(num_versions).collect()
    if len(rows) < num_versions:
        raise LookupError(
            f"the registry has {len(rows)} versions of {name}; {num_versions} are needed"
        )
    return [
        Scorecard(
            row.model_name,
            row.model_version,
            row.intercept,
            row.amount_mean,
            [Term(**term.asDict()) for term in row.terms],
        )
        for row in rows
    ]
