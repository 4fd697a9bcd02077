"""Fit feature encodings on training data.

Numeric features are imputed with the median and scaled by the interquartile range. Categorical
features are imputed with the mode and one-hot encoded, with rare categories sharing one indicator.
All statistics are exact and are computed for multiple models in the same pass.
A feature has at most twenty frequent categories. Rare ones are unbounded, so they stay in a DataFrame.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from turnout.functions.expressions import (
    aggregate,
    create_literal_df,
    flag,
    literal,
    with_columns,
)
from turnout.operators.groups import WindowGroups, count_of, min_of, cumulative, sum_of
from turnout.operators.skew import apply_per_key, profile_keys
from turnout.runtime import (
    MAX_COLLECT_ROWS,
    collect_small,
    run_concurrently,
    materialize,
)
from turnout.sources.folders import PartitionDirectory

RARE_BELOW_PERCENT = 5
_MAX_INDICATORS = 100 // RARE_BELOW_PERCENT + 1
_BROADCAST_BYTES = 1_000_000
_RARE_LEVELS_SCHEMA = "input_name string, category string"
_SKETCH_ACCURACY = 1_000
_QUARTILE_PERCENTS = (25, 50, 75)
_NON_NULL_COUNT = sum_of("IF(value IS NULL, 0, tally)")
_NULL_COUNT = sum_of("IF(value IS NULL, tally, 0)")


def split_inputs(
    df: DataFrame, input_cols: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split input columns into numeric and categorical lists by data type."""
    types = {field.name: field.dataType for field in df.schema}
    numeric_cols = [
        name for name in input_cols if isinstance(types.get(name), NumericType)
    ]
    categorical_cols = [
        name
        for name in input_cols
        if isinstance(types.get(name), StringType | BooleanType)
    ]
    invalid_cols = [
        name for name in input_cols if name not in numeric_cols + categorical_cols
    ]
    if invalid_cols:
        raise ValueError(
            f"inputs must be numeric, text or boolean columns: {', '.join(invalid_cols)}"
        )
    return numeric_cols, categorical_cols


def unpivot(
    df: DataFrame,
    input_cols: Sequence[str],
    value_type: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot input columns into ``input_name`` and ``value`` rows, casting the values to a common type."""
    structs = ", ".join(
        f"struct({literal(name)}, CAST({name} AS {value_type}) AS value)"
        for name in input_cols
    )
    return df.selectExpr(
        *id_cols,
        f"inline(CAST(array({structs}) AS array<struct<input_name: string, value: {value_type}>>))",
    )


def _count_values(
    df: DataFrame, input_cols: Sequence[str], value_type: str, group_cols: Sequence[str]
) -> DataFrame:
    return aggregate(
        unpivot(df, input_cols, value_type, group_cols).groupBy(
            *group_cols, "input_name", "value"
        ),
        tally="count(*)",
    )


def _include_all_inputs(stats_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    names_df = create_literal_df(
        stats_df.sparkSession, [(name,) for name in input_cols], "input_name string"
    )
    return names_df.join(stats_df, "input_name", "left")


def _rank_value_counts(
    df: DataFrame, input_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    def add_cumulative_counts(counts_df: DataFrame, groups: WindowGroups) -> DataFrame:
        return groups.within(*group_cols).fold(
            counts_df,
            ["value"],
            through=cumulative(_NON_NULL_COUNT),
            filled=_NON_NULL_COUNT,
            nulls=_NULL_COUNT,
        )

    return apply_per_key(
        _count_values(df, input_cols, "double", group_cols),
        "input_name",
        add_cumulative_counts,
    )


def deciles(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Return each numeric feature's distinct exact deciles, as rows of ``input_name`` and ``value``."""
    is_decile = "exists(sequence(1, 9), k -> 10 * (through - tally) < k * filled AND k * filled <= 10 * through)"
    deciles_df = _rank_value_counts(df, input_cols, ()).filter(
        f"value IS NOT NULL AND {is_decile}"
    )
    return deciles_df.select("input_name", "value")


def _compute_scaling_stats(
    df: DataFrame, input_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact quantiles from cumulative value counts, so no task has to hold all of a feature's values.

    Median imputation inserts values at the midpoint of the sorted data. The quartiles of the
    imputed data can therefore be looked up in the same ranking as the median itself.
    """

    def value_at(position: str) -> str:
        return f"min(IF(through > {position}, value, NULL))"

    median = f"({value_at('(filled - 1) DIV 2')} / 2 + {value_at('filled DIV 2')} / 2)"

    def imputed_value_at(position: str) -> str:
        original_position = f"""CASE WHEN {position} < filled DIV 2 THEN {position}
            WHEN {position} >= filled DIV 2 + nulls THEN {position} - nulls END"""
        return f"coalesce({value_at(original_position)}, {median})"

    def build_quartile_expr(quartile: int) -> str:
        scaled_rank = f"({quartile} * (filled + nulls - 1))"
        low = imputed_value_at(f"{scaled_rank} DIV 4")
        high = imputed_value_at(f"({scaled_rank} + 3) DIV 4")
        return f"{low} + max({scaled_rank} % 4) / 4 * ({high} - {low})"

    stats_df = aggregate(
        _rank_value_counts(df, input_cols, group_cols).groupBy(
            *group_cols, "input_name"
        ),
        filled_rows="max(filled)",
        null_rows="max(nulls)",
        centre=median,
        q1=build_quartile_expr(1),
        q3=build_quartile_expr(3),
    )
    return with_columns(stats_df, spread="IF(q3 = q1, 1, q3 - q1)")


def numeric_scaling(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Return each numeric feature's ``centre``, quartiles and ``spread``, or nulls if it has no values."""
    return _include_all_inputs(
        _compute_scaling_stats(df, input_cols, ()), input_cols
    ).fillna(0, subset=["filled_rows", "null_rows"])


def approx_quartiles(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Estimate each numeric feature's quartiles to within 0.1% rank error, using a sketch to avoid a sort."""
    estimates_df = aggregate(
        unpivot(df, input_cols, "double").groupBy("input_name"),
        filled_rows="count(value)",
        estimates=f"percentile_approx(value, array{tuple(p / 100 for p in _QUARTILE_PERCENTS)}, {_SKETCH_ACCURACY})",
    )
    quartiles_df = _include_all_inputs(estimates_df, input_cols).selectExpr(
        "*", f"posexplode(array{_QUARTILE_PERCENTS}) AS (position, quantile_percent)"
    )
    return quartiles_df.selectExpr(
        "input_name",
        "quantile_percent",
        "coalesce(filled_rows, 0) AS filled_rows",
        "estimates[position] AS estimate",
    )


def category_levels(
    df: DataFrame, input_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each category's count after imputation and its indicator index. Rare categories share the last index."""

    def index_categories(counts_df: DataFrame, groups: WindowGroups) -> DataFrame:
        groups = groups.within(*group_cols)
        most_frequent = min_of("struct(-tally, value)", "value IS NOT NULL")
        totals_df = groups.fold(
            counts_df,
            all_rows=sum_of("tally"),
            nulls=_NULL_COUNT,
            most_frequent=most_frequent,
        )
        row_count = "tally + IF(value = most_frequent.value, nulls, 0)"
        levels_df = with_columns(
            totals_df.filter("value IS NOT NULL"),
            row_count=row_count,
            is_rare=f"({row_count}) * 100 < all_rows * {RARE_BELOW_PERCENT}",
        )
        frequent_count = count_of("NOT is_rare")
        return groups.fold(
            levels_df,
            ["value"],
            common_so_far=cumulative(frequent_count),
            common=frequent_count,
        )

    return apply_per_key(
        _count_values(df, input_cols, "string", group_cols),
        "input_name",
        index_categories,
    ).selectExpr(
        *group_cols,
        "input_name",
        "value AS category",
        "row_count",
        "value = most_frequent.value AS is_fill_value",
        "is_rare",
        "int(IF(is_rare, common, common_so_far - 1)) AS column_no",
    )


class EncodedFeature(NamedTuple):
    """One feature vector element, as SQL. For a rare-category indicator, ``rare_bytes`` estimates the lookup size."""

    input_name: str
    sql: str
    rare_bytes: int = 0


def _build_scaled_feature(stats: Row) -> EncodedFeature:
    name = stats.input_name
    return EncodedFeature(
        name,
        f"coalesce(({name} - {literal(stats.centre)}) / {literal(stats.spread)}, 0)",
    )


def _build_indicator_feature(level: Row) -> EncodedFeature:
    name = level.input_name
    condition = (
        f"_rare_{name} IS NOT NULL"
        if level.rare_bytes
        else f"string({name}) = {literal(level.category)}"
    )
    return EncodedFeature(
        name,
        flag(f"{condition} OR {name} IS NULL" if level.is_fill_value else condition),
        level.rare_bytes,
    )


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing: numeric features first, then indicators. Unseen categories are encoded as all zeros."""

    elements: tuple[EncodedFeature, ...]
    rare_levels: DataFrame = field(compare=False, repr=False)

    def mark_rare(self, df: DataFrame) -> DataFrame:
        """Flag categories that were rare in training, adding the columns that the feature expressions require."""
        can_broadcast = (
            sum(feature.rare_bytes for feature in self.elements) <= _BROADCAST_BYTES
        )
        for name in (
            feature.input_name for feature in self.elements if feature.rare_bytes
        ):
            # Include the column name in the join key so that all features reuse one broadcast.
            join_key = f"concat('{name}=', string({name}))"
            lookup_df = self.rare_levels.selectExpr(
                f"concat(input_name, '=', category) AS _rare_{name}"
            )
            if can_broadcast:
                df = df.join(
                    F.broadcast(lookup_df), F.expr(f"{join_key} = _rare_{name}"), "left"
                )
            else:
                keyed_df = with_columns(df, _value=join_key)
                [key_profile] = profile_keys(keyed_df, ["_value"])
                df = key_profile.join(
                    keyed_df,
                    with_columns(lookup_df, _value=f"_rare_{name}"),
                    "left",
                    "*",
                ).drop("_value")
        return df

    @property
    def array(self) -> str:
        """The feature vector as a single SQL array expression."""
        return f"CAST(array({', '.join(feature.sql for feature in self.elements)}) AS array<double>)"

    def save(self, path: str) -> None:
        """Write the encoding to a new directory."""
        self.rare_levels.write.parquet(path)
        PartitionDirectory(self.rare_levels.sparkSession, path).write_note(
            self.elements
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """Read a saved encoding."""
        features = tuple(
            EncodedFeature(*feature)
            for feature in PartitionDirectory(spark, path).read_note()
        )
        return cls(features, spark.read.schema(_RARE_LEVELS_SCHEMA).parquet(path))


def _indicator_levels(
    df: DataFrame, input_cols: Sequence[str]
) -> tuple[list[Row], DataFrame]:
    """Return one collected row per model and indicator, and a DataFrame of rare categories."""
    levels_df = materialize(category_levels(df, input_cols, ["model_name"]))
    indicators_df = aggregate(
        levels_df.groupBy("model_name", "input_name", "column_no"),
        category="max(IF(is_rare, NULL, category))",
        is_fill_value="any(is_fill_value)",
        rare_bytes="sum(IF(is_rare, octet_length(category) + 16, 0))",
    )
    max_rows = MAX_COLLECT_ROWS * len(input_cols) * _MAX_INDICATORS
    return collect_small(indicators_df, "indicators", max_rows), levels_df.filter(
        "is_rare"
    )


def fit_encodings(df: DataFrame, input_cols: Sequence[str]) -> dict[str, Encoding]:
    """Fit an encoding for each ``model_name`` in the data. All-null features are omitted."""
    numeric_cols, categorical_cols = split_inputs(df, input_cols)
    scaling_stats, (levels, rare_df) = run_concurrently(
        df.sparkSession,
        [
            lambda: collect_small(
                _compute_scaling_stats(df, numeric_cols, ["model_name"]),
                "scales",
                MAX_COLLECT_ROWS * len(numeric_cols),
            ),
            lambda: _indicator_levels(df, categorical_cols),
        ],
    )
    features_by_model = defaultdict(list)
    for stats in sorted(
        scaling_stats, key=lambda row: numeric_cols.index(row.input_name)
    ):
        if stats.centre is not None:
            features_by_model[stats.model_name].append(_build_scaled_feature(stats))
    for level in sorted(
        levels, key=lambda row: (categorical_cols.index(row.input_name), row.column_no)
    ):
        features_by_model[level.model_name].append(_build_indicator_feature(level))
    return {
        name: Encoding(
            tuple(features),
            rare_df.filter(f"model_name = {literal(name)}").select(
                "input_name", "category"
            ),
        )
        for name, features in features_by_model.items()
    }


def fit_encoding(df: DataFrame, input_cols: Sequence[str]) -> Encoding:
    """Fit a single encoding on all rows."""
    encodings = fit_encodings(with_columns(df, model_name="''"), input_cols)
    return (
        encodings[""]
        if encodings
        else Encoding((), create_literal_df(df.sparkSession, [], _RARE_LEVELS_SCHEMA))
    )
