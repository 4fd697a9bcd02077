"""Tests for fitting and applying feature preprocessing."""

import random

import numpy as np
import pytest

from tests.support import column, frame, collect_records
from turnout.models import encoding


def make_numeric_columns():
    rng = random.Random(13)
    columns = {
        f"x{non_null_count}": [
            rng.choice([1.0, 2.0, rng.uniform(-50, 50)]) for _ in range(non_null_count)
        ]
        + [None] * (102 - non_null_count)
        for non_null_count in (1, 2, 3, 50, 51, 52, 53, 80, 101, 102)
    }
    return columns | {"constant": [7.0] * 102, "never": [None] * 102}


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    if request.param == "split groups":
        request.getfixturevalue("split_heavy_keys")


def make_numeric_df(spark, columns):
    return frame(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def test_scaling_is_exact(spark, either_way):
    columns = make_numeric_columns()
    scaling_df = encoding.numeric_scaling(
        make_numeric_df(spark, columns), list(columns)
    )
    stats_by_feature = {
        row.pop("input_name"): row for row in collect_records(scaling_df)
    }
    assert list(stats_by_feature.pop("never").values()) == [
        0,
        102,
        None,
        None,
        None,
        None,
    ]
    assert len(stats_by_feature) == len(columns) - 1
    for name, row in stats_by_feature.items():
        non_null_values = [value for value in columns[name] if value is not None]
        median = np.median(non_null_values)
        q1, q3 = np.quantile(
            [median if value is None else value for value in columns[name]],
            [0.25, 0.75],
        )
        assert list(row.values()) == pytest.approx(
            [
                len(non_null_values),
                102 - len(non_null_values),
                median,
                q1,
                q3,
                q3 - q1 or 1,
            ]
        )


def test_approx_quartiles_are_within_one_percent_rank_error(spark):
    df = spark.range(200_000).selectExpr(
        "double(id * 7919 % 200000) AS spread", "double(NULL) AS never"
    )
    quartiles = collect_records(encoding.approx_quartiles(df, ["spread", "never"]))
    assert len(quartiles) == 6
    for row in quartiles:
        expected = (200_000, pytest.approx(2_000 * row["quantile_percent"], abs=2_000))
        assert (row["filled_rows"], row["estimate"]) == (
            expected if row["input_name"] == "spread" else (0, None)
        )


def test_category_levels_group_categories_under_five_percent(spark, either_way):
    values = (
        ["b"] * 25
        + ["a"] * 25
        + [None] * 11
        + ["Z"] * 5
        + ["four"] * 4
        + [f"once {n}" for n in range(30)]
    )
    df = frame(spark, [(value, None) for value in values], "kind string, never string")
    level_rows = collect_records(encoding.category_levels(df, ["kind", "never"]))
    levels = {row["category"]: tuple(row.values())[2:] for row in level_rows}
    assert levels == {
        "Z": (5, False, False, 0),
        "a": (36, True, False, 1),
        "b": (25, False, False, 2),
        "four": (4, False, True, 3),
        **{f"once {n}": (1, False, True, 3) for n in range(30)},
    }


def collect_feature_vectors(encoder, df):
    return column(
        encoder.mark_rare(df).selectExpr("id", f"{encoder.array} AS inputs"),
        "inputs",
        "id",
    )


def test_nulls_are_encoded_as_rare_when_all_categories_are_rare(spark):
    encoder = encoding.fit_encoding(
        spark.range(30).selectExpr("string(id) AS kind"), ["kind"]
    )
    assert collect_feature_vectors(
        encoder, frame(spark, enumerate(["7", None, "unseen"]), "id int, kind string")
    ) == [[1], [1], [0]]


def test_vectors_use_only_training_statistics(spark):
    schema = "id int, kind string, size int, never double, fresh boolean"
    train_rows = [
        (n, "it's" if n < 30 else "b" if n < 40 else "rare", n, None, n < 10)
        for n in range(41)
    ]
    encoder = encoding.fit_encoding(
        frame(spark, train_rows, schema), ["kind", "never", "fresh", "size"]
    )
    holdout_rows = [
        (0, "b", 60, 1.0, True),
        (1, None),
        (2, "rare", 10, None, False),
        (3, "unseen", 20, None, False),
    ]
    assert collect_feature_vectors(encoder, frame(spark, holdout_rows, schema)) == [
        [2, 1, 0, 0, 0, 1],
        [0, 0, 1, 0, 1, 0],
        [-0.5, 0, 0, 1, 1, 0],
        [0, 0, 0, 0, 1, 0],
    ]


@pytest.mark.parametrize(("inputs", "length"), [(["size"], 1), (["kind"], 2)])
def test_supports_numeric_only_or_categorical_only_features(spark, inputs, length):
    df = frame(spark, [("a", 1), ("b", 2)], "kind string, size int")
    assert len(encoding.fit_encoding(df, inputs).elements) == length


def test_encodings_are_fitted_independently_per_model(spark):
    rows = [("small", "a", 1), ("small", "a", 3), ("large", "b", 100)]
    df = frame(spark, rows, "model_name string, kind string, size int")
    encoders = encoding.fit_encodings(df, ["size", "kind"])
    assert (
        encoders["small"]
        == encoding.fit_encoding(df.filter("size < 10"), ["size", "kind"])
        != encoders["large"]
    )


def test_error_lists_unsupported_and_missing_features(spark):
    with pytest.raises(ValueError, match="slot_date, typo"):
        encoding.split_inputs(
            frame(spark, [], "slot_date date, age double"), ["slot_date", "age", "typo"]
        )
