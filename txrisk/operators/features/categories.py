"""Mode imputation and one-hot encoding for categorical columns.

Levels are compared exactly and sorted by native type: numbers by value and strings by code point.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from txrisk.functions import literals
from txrisk.functions.kinds import NUMERIC, get_columns_by_kind, null_if_missing
from txrisk.functions.literals import quoted
from txrisk.operators.features.base import FittedStep, Step
from txrisk.operators.tally import count_text_values
from txrisk.schema import CATEGORY_COLUMNS

log = logging.getLogger(__name__)

_MAX_LEVEL_NAME_LENGTH = 40

Level = str | int | float


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cleaned = df.selectExpr(
        *(f"{null_if_missing(df.schema[c])} AS {quoted(c)}" for c in columns)
    )
    return count_text_values(cleaned, columns).filter("value IS NOT NULL")


def _parse_level(df: DataFrame, column: str, value: str) -> Level:
    data_type = df.schema[column].dataType
    if isinstance(data_type, IntegralType):
        return int(value)
    return float(value) if isinstance(data_type, NumericType) else value


def _cast_level_expr(df: DataFrame, column: str, level: Level) -> str:
    return f"try_cast({literals.constant(level)} AS {df.schema[column].dataType.simpleString()})"


def count_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int | None = None
) -> dict[str, dict[Level, int]]:
    """Count rows per level of each column. Raise if the total levels exceed ``max_levels``, if set."""
    counts = _count_categories(df, columns)
    rows = (counts if max_levels is None else counts.limit(max_levels + 1)).collect()
    if max_levels is not None and len(rows) > max_levels:
        raise ValueError(
            f"{list(columns)} have more than {max_levels} levels; is one an id?"
        )
    level_counts = {name: {} for name in columns}
    for name, value, row_count in rows:
        level_counts[name][_parse_level(df, name, value)] = row_count
    return level_counts


@dataclass
class Modes(FittedStep):
    """Imputes missing values with each column's mode. Columns with no fitted mode are unchanged."""

    modes: dict[str, Level]

    @classmethod
    def from_levels(cls, level_counts: dict[str, dict[Level, int]]) -> "Modes":
        return cls(
            {
                c: max(sorted(counts), key=counts.get)
                for c, counts in level_counts.items()
                if counts
            }
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        def impute_expr(name: str, mode: Level) -> str:
            return f"coalesce({null_if_missing(df.schema[name])}, {_cast_level_expr(df, name, mode)})"

        applicable_modes = {
            name: mode for name, mode in self.modes.items() if name in df.columns
        }
        return df.withColumns(
            {c: F.expr(impute_expr(c, mode)) for c, mode in applicable_modes.items()}
        )


@dataclass
class ModeImputer(Step):
    """Learns each column's mode at any cardinality, breaking ties by the smallest value."""

    columns: Sequence[str] = CATEGORY_COLUMNS

    def _fit(self, df: DataFrame) -> Modes:
        is_numeric = F.col("column_name").isin(get_columns_by_kind(df, NUMERIC))
        numeric_value = F.when(is_numeric, F.col("value").try_cast("double"))
        mode = F.min_by("value", F.struct(-F.col("row_count"), numeric_value, "value"))
        rows = (
            _count_categories(df, self.columns)
            .groupBy("column_name")
            .agg(mode)
            .collect()
        )
        return Modes(
            {name: _parse_level(df, name, value) for name, value in sorted(rows)}
        )


class Indicator(NamedTuple):
    """A dummy variable for one categorical level other than the first (reference) level."""

    source: str
    level: Level
    level_no: int

    @property
    def name(self) -> str:
        return f"{self.source}_{self.level}"

    @property
    def column(self) -> str:
        """The output column name, sanitised if ``name`` could be ambiguous or invalid in Spark."""
        level = str(self.level)
        slug = re.sub(r"[^a-z0-9]+", "_", level.lower())[:_MAX_LEVEL_NAME_LENGTH].strip(
            "_"
        )
        return self.name if slug == level else f"{self.source}_{slug}__{self.level_no}"


@dataclass
class Levels(FittedStep):
    """Adds a 0/1 column per indicator. The first level and missing or unseen values give all zeros.

    A column missing from the input also gives all zeros and logs a warning. ``with_vectors``,
    ``active_rows`` and ``active_text`` are sparse forms whose cost does not grow with cardinality.
    """

    levels: dict[str, list[Level]]

    @classmethod
    def from_levels(cls, level_counts: dict[str, dict[Level, int]]) -> "Levels":
        return cls({name: sorted(counts) for name, counts in level_counts.items()})

    def indicators(self, source: str | None = None) -> list[Indicator]:
        """Return the indicators for all columns, or only for ``source``, in level order."""
        return [
            Indicator(name, level, level_no)
            for name, levels in self.levels.items()
            if source in (None, name)
            for level_no, level in enumerate(levels[1:], start=1)
        ]

    def _key(self, source: str) -> str:
        """Build SQL that converts a value to a string lookup key via its column's fitted type."""
        column = quoted(source)
        levels = self.levels[source]
        if all(isinstance(level, str) for level in levels):
            return f"string({column})"
        as_double = f"try_cast({column} AS DOUBLE)"
        as_bigint = f"try_cast({column} AS BIGINT)"
        if all(isinstance(level, int) for level in levels):
            return f"CASE WHEN {as_bigint} = {as_double} THEN string({as_bigint}) END"
        position = f"array_position({literals.array(map(literals.double, levels))}, {as_double})"
        return literals.name_at_index(
            map(str, levels), f"int(nullif({position}, 0)) - 1"
        )

    def active(self, source: str) -> dict[str, str]:
        """Return SQL expressions for a column's active ``indicator`` and its ``level_no``."""
        key = self._key(source)
        level_no = literals.position(
            key, [str(level) for level in self.levels[source][1:]]
        )
        name = f"CASE WHEN {level_no} > 0 THEN concat({literals.text(source)}, '_', {key}) END"
        return {"indicator": name, "level_no": level_no}

    def _level_numbers(self, df: DataFrame, sources: Sequence[str]) -> dict[str, str]:
        """Return the ``level_no`` expression for each source column that has indicators."""
        sources = [name for name in sources if len(self.levels[name]) > 1]
        if missing_cols := [name for name in sources if name not in df.columns]:
            log.warning(
                "the input lacks these categories, which count as 0: %s", missing_cols
            )
        return {
            c: "int(NULL)" if c in missing_cols else self.active(c)["level_no"]
            for c in sources
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        def indicator_expr(indicator: Indicator) -> str:
            level_no = f"_level_no_{list(level_exprs).index(indicator.source)}"
            return f"tinyint({level_no} <=> {indicator.level_no}) AS {quoted(indicator.column)}"

        level_exprs = self._level_numbers(df, list(self.levels))
        aliased_exprs = (
            f"{sql} AS _level_no_{i}" for i, sql in enumerate(level_exprs.values())
        )
        indexed = df.selectExpr("*", *aliased_exprs)
        return indexed.selectExpr(
            *map(quoted, df.columns), *map(indicator_expr, self.indicators())
        )

    def with_vectors(
        self, df: DataFrame, sources: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Add a sparse one-hot vector per source. Return the DataFrame and the new column names."""
        index_cols = {}
        for i, (source, level_no) in enumerate(
            self._level_numbers(df, sources).items()
        ):
            # OneHotEncoder drops the last category, so that index means no indicator is active.
            num_levels = len(self.levels[source])
            metadata = {"ml_attr": {"type": "nominal", "num_vals": num_levels}}
            index_col = F.expr(f"coalesce({level_no}, {num_levels}) - 1")
            index_cols[f"_slot_{i}"] = index_col.alias(f"_slot_{i}", metadata=metadata)
        if not index_cols:
            return df, []
        indexed = df.select("*", *index_cols.values())
        vector_cols = [f"{name}_set" for name in index_cols]
        encoder = OneHotEncoder(inputCols=list(index_cols), outputCols=vector_cols).fit(
            indexed
        )
        return encoder.transform(indexed).drop(*index_cols), vector_cols

    def active_rows(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the encoding in long format, with one row per input row and active indicator."""
        entries = literals.array(
            literals.struct(column_name=literals.text(name), **self.active(name))
            for name in self.levels
        )
        exploded = df.selectExpr(*map(quoted, keep), f"inline({entries})")
        return exploded.filter("indicator IS NOT NULL")

    def active_text(self) -> str:
        """Build SQL for a row's active indicator names, pipe-delimited and sorted by column."""
        names = (self.active(name)["indicator"] for name in sorted(self.levels))
        return "concat_ws(" + ", ".join(["'|'", *names]) + ")"


@dataclass
class IndicatorEncoder(Step):
    """Learns each categorical column's levels. Set ``most_levels`` to guard against id columns."""

    columns: Sequence[str] = CATEGORY_COLUMNS
    most_levels: int | None = None

    def _fit(self, df: DataFrame) -> Levels:
        return Levels.from_levels(count_levels(df, self.columns, self.most_levels))
