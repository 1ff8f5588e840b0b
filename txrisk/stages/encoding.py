"""Stages for categorical columns: binning, one-hot encoding and weight of evidence (WoE) encoding."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from txrisk import defaults
from txrisk.frames import (
    aggregate,
    collect_at_most,
    melt,
    require_columns,
    create_small_df,
    string_columns,
    with_columns,
)
from txrisk.functions.sql import case_when, literal, quote
from txrisk.operators.evidence import rank_information_values, compute_woe
from txrisk.operators.joins import Lookup, row_size_expr
from txrisk.operators.numbering import with_row_number
from txrisk.operators.profile import top_text_values
from txrisk.schema import CATEGORICAL_COLUMNS, FRAUD_COL
from txrisk.session import materialize
from txrisk.stages.base import Learner, Step, resolve_input_columns

log = logging.getLogger(__name__)

MAX_INDICATOR_COLUMNS = 10_000


@dataclass(eq=False)
class CategoryBinnerModel(Step):
    """Maps every value not in `kept` to 'Other', including nulls and unseen categories."""

    kept: dict[str, list[str]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_bin_expr(column: str) -> str:
            value_expr = f"string({quote(column)})"
            in_list = ", ".join(map(literal, self.kept[column] or [None]))
            return f"if({value_expr} IN ({in_list}), {value_expr}, {literal(defaults.OTHER_CATEGORY)})"

        return with_columns(
            dataset,
            {
                column: build_bin_expr(column)
                for column in self.kept
                if column in dataset.columns
            },
        )


@dataclass(eq=False)
class CategoryBinner(Learner):
    """Finds the `n_kept[column]` most frequent values of each column, breaking ties by code point order."""

    n_kept: Mapping[str, int] = field(default_factory=defaults.TOP_CATEGORY_COUNTS.copy)

    def _fit(self, dataset: DataFrame) -> CategoryBinnerModel:
        top_categories = {
            column: [] for column in self.n_kept if column in dataset.columns
        }
        ranked_rows = (
            top_text_values(
                dataset, list(top_categories), max(self.n_kept.values())
            ).collect()
            if top_categories
            else []
        )
        for row in sorted(ranked_rows):
            if row.value_rank <= self.n_kept[row.column_name]:
                top_categories[row.column_name].append(row.category)
        return CategoryBinnerModel(top_categories)


@dataclass(eq=False)
class OneHotEncoderModel(Step):
    """One-hot encodes columns using the `indicators` vocabulary (feature, category, position, name).

    A null category represents missing values. `transform` produces one boolean column per indicator.
    For vocabularies too large to expand into columns, `with_positions` provides a sparse encoding.
    """

    indicators: DataFrame
    null_positions: dict[str, int]
    sizes: dict[str, int]

    @property
    def n_indicators(self) -> int:
        """Total number of indicators across all encoded columns."""
        return max(self.null_positions.values()) + 1

    def with_positions(
        self, dataset: DataFrame, output_col: str = "true_positions"
    ) -> DataFrame:
        """Add an array column with the indices of each row's active indicators, in ascending order."""
        joined_df = _look_up(dataset, self.indicators, self.sizes, "position")
        position_exprs = [
            f"if({quote(column)} IS NULL, {null_position}, coalesce({quote(f'{column}_position')}, -1))"
            for column, null_position in self.null_positions.items()
        ]
        # Use `array_remove` with a -1 sentinel because it supports codegen, unlike `array_compact`.
        encoded_df = with_columns(
            joined_df,
            {output_col: f"array_remove(array({', '.join(position_exprs)}), -1)"},
        )
        return encoded_df.drop(*(f"{column}_position" for column in self.sizes))

    def indicator_columns(self) -> dict[str, tuple[str, str | None]]:
        """Map each indicator column produced by `transform` to its (feature, category) pair."""
        rows = collect_at_most(
            self.indicators,
            MAX_INDICATOR_COLUMNS,
            "indicator columns; use with_positions instead",
        )
        rows.sort(key=lambda row: row.position)
        return dict(
            zip(
                _disambiguate_column_names(row.name for row in rows),
                ((row.feature, row.category) for row in rows),
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicator_cols = [
            expr(f"string({quote(feature)}) <=> {literal(category)}").alias(name)
            for name, (feature, category) in self.indicator_columns().items()
        ]
        return dataset.select(
            *(quote(c) for c in dataset.columns if c not in self.null_positions),
            *indicator_cols,
        )


@dataclass(eq=False)
class OneHotEncoder(Learner):
    """Builds the one-hot vocabulary, ordered by column and then by category in code point order, with null last."""

    columns: Sequence[str] = CATEGORICAL_COLUMNS
    drop_first: bool = True

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        require_columns(dataset, self.columns)
        melted_df = melt(
            dataset,
            {c: f"string({quote(c)})" for c in self.columns},
            ("feature", "category"),
        )
        levels_df = materialize(melted_df.distinct())
        if self.drop_first:
            first_levels_df = aggregate(
                levels_df, ["feature"], category="min(category)"
            )
            levels_df = levels_df.join(
                broadcast(first_levels_df), ["feature", "category"], "left_anti"
            )
        null_levels_df = create_small_df(
            dataset.sparkSession,
            [(c, None) for c in self.columns],
            "feature string, category string",
        )
        feature_index_expr = case_when(
            "feature", {column: index for index, column in enumerate(self.columns)}
        )
        vocab_df = levels_df.unionByName(null_levels_df).selectExpr(
            "*", f"{feature_index_expr} AS place", "category IS NULL AS is_null"
        )
        indicators_df = with_row_number(
            vocab_df, ["place", "is_null", "category"], "position"
        ).selectExpr(
            "feature",
            "category",
            "int(position) AS position",
            "concat(feature, '_', coalesce(category, 'nan')) AS name",
        )
        summary_df = aggregate(
            indicators_df,
            ["feature"],
            last="max(position)",
            size=f"sum({row_size_expr(indicators_df)})",
        )
        rows = sorted(summary_df.collect(), key=lambda row: row.last)
        return OneHotEncoderModel(
            indicators_df,
            {r.feature: r.last for r in rows},
            {r.feature: r.size for r in rows},
        )


@dataclass(eq=False)
class WoeEncoderModel(Step):
    """Adds `<column>_woe` from the fitted `weights`. Null and unseen categories are encoded as 0."""

    weights: DataFrame
    sizes: dict[str, int]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes = {
            column: size
            for column, size in self.sizes.items()
            if column in dataset.columns
        }
        return _look_up(dataset, self.weights, sizes, "woe").selectExpr(
            *map(quote, dataset.columns),
            *(
                f"coalesce({quote(f'{c}_woe')}, 0D) AS {quote(f'{c}_woe')}"
                for c in sizes
            ),
        )

    def information_values(self) -> DataFrame:
        """Return the encoded columns ranked by descending information value."""
        return rank_information_values(self.weights)


@dataclass(eq=False)
class WoeEncoder(Learner):
    """Computes WoE for `columns` (default: all string features). Encodes nothing if the target column is missing."""

    columns: Sequence[str] | None = None
    target: str = FRAUD_COL

    def _fit(self, dataset: DataFrame) -> WoeEncoderModel:
        columns = (
            resolve_input_columns(dataset, None, string_columns)
            if self.columns is None
            else self.columns
        )
        if columns and self.target not in dataset.columns:
            log.warning(
                "There is no %s to learn weights of evidence from; nothing is encoded",
                self.target,
            )
        if not columns or self.target not in dataset.columns:
            ddl = "feature string, category string, woe double, contribution double"
            return WoeEncoderModel(create_small_df(dataset.sparkSession, [], ddl), {})
        if not dataset.filter(f"{quote(self.target)} NOT IN (0, 1)").isEmpty():
            log.warning(
                "%s is not binary; rows with other values than 0 and 1 are left out",
                self.target,
            )
        weights_df = materialize(compute_woe(dataset, columns, self.target))
        size_expr = f"sum({row_size_expr(weights_df.select('category', 'woe'))})"
        sizes = dict(aggregate(weights_df, ["feature"], size=size_expr).collect())
        if unfitted_cols := [column for column in columns if column not in sizes]:
            log.warning(
                "%s lacks a class for %s; their weights are 0",
                self.target,
                ", ".join(unfitted_cols),
            )
        return WoeEncoderModel(weights_df, dict.fromkeys(columns, 0) | sizes)


def _look_up(
    df: DataFrame, lookup_df: DataFrame, sizes: Mapping[str, int], value_col: str
) -> DataFrame:
    """Add `<feature>_<value_col>` for each feature by joining a long-format lookup table.

    `sizes` holds the measured size of each feature's rows in the lookup table.
    """
    for feature in sorted(sizes, key=sizes.get, reverse=True):
        feature_lookup_df = lookup_df.filter(
            f"feature = {literal(feature)}"
        ).selectExpr(
            "category AS _category", f"{value_col} AS {quote(f'{feature}_{value_col}')}"
        )
        keyed_df = with_columns(df, {"_category": f"string({quote(feature)})"})
        df = Lookup(feature_lookup_df, sizes[feature]).join_to(keyed_df, "_category")
    return df.drop("_category")


def _disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix names that collide under Spark's case-insensitive resolution: `web`, `Web` become `web`, `Web_2`."""
    seen, unique_names = set(), []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names
