"""End-to-end tests for every model query, using a shared set of stored models."""

import math
from dataclasses import replace
from pathlib import Path
from statistics import mean

import pytest

from tests.scores import brute_force_auc
from tests.support import (
    assert_same_rows,
    day,
    group_rows_by,
    index_rows_by,
    collect_records,
    query_duckdb,
)
from turnout.functions.call_calendar import get_call_window
from turnout.models.risk_model import BoostingParams
from turnout.operators.slots import SLOT_KEY
from turnout.plans import jobs, stages
from turnout.queries import DEFAULT_SETTINGS, datasets, models
from turnout.queries.plain_sql import SQL_FOLDER, load_statements
from turnout.sources.readers import Sources
from turnout.sources.schemas import MUTATIONS


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="module")
def fits(spark, medium_dir, folder):
    return index_rows_by(
        collect_records(models.train_risk_models(spark, medium_dir, output_dir=folder)),
        "model_name",
    )


@pytest.fixture(scope="module")
def pooled(spark, medium_dir, folder):
    return collect_records(
        models.train_pooled_model(spark, medium_dir, output_dir=folder)
    )


@pytest.fixture
def run(spark, medium_dir, folder, fits, pooled, monkeypatch):
    """Yield a query runner with model fitting disabled, then check that no new output versions were written."""
    initial_versions = set(Path(folder).rglob("version=*"))
    monkeypatch.delattr(BoostingParams, "classifier")
    yield lambda query: collect_records(query(spark, medium_dir, output_dir=folder))
    assert set(Path(folder).rglob("version=*")) == initial_versions


def test_pooled_model_scores_holdout_identically_after_reload(medium_dir, pooled):
    assert len(pooled) == len(
        query_duckdb(medium_dir, load_statements(SQL_FOLDER)["create_holdout_set"])
    )
    assert all(row["score"] == row["reloaded_score"] for row in pooled)
    assert brute_force_auc(pooled) > 0.65


def test_evaluation_queries_use_stored_pooled_model(run, pooled):
    def get_scores_by_slot(rows):
        return {
            key: row["score"] for key, row in index_rows_by(rows, *SLOT_KEY).items()
        }

    labelled_rows = [row for row in pooled if row["label"] is not None]
    backtest_rows = run(models.holdout_backtest)
    log_loss = mean(
        -math.log(row["score"] if row["label"] else 1 - row["score"])
        for row in labelled_rows
    )
    assert get_scores_by_slot(backtest_rows) == get_scores_by_slot(pooled)
    assert mean(row["chance"] for row in backtest_rows if row["label"] == 1) > 0.3
    assert run(models.boosting_round_curve)[-1]["holdout_loss"] == pytest.approx(
        log_loss
    )
    assert run(models.input_importance)[0]["base_auc"] == pytest.approx(
        brute_force_auc(labelled_rows)
    )
    binned_score_sum = sum(
        row["slots"] * row["mean_score"] for row in run(models.score_calibration)
    )
    assert binned_score_sum == pytest.approx(sum(row["score"] for row in labelled_rows))


def test_only_trained_clinic_models_produce_scores(spark, medium_dir, run, fits):
    assert (
        fits["Alles"]["sampled_rows"]
        == datasets.cap_rows_per_patient(spark, medium_dir).count()
    )
    trained_models = {name for name, row in fits.items() if row["status"] == "trained"}
    assert all(fits[name]["train_auc"] > 0.65 for name in trained_models)
    for query, column in (
        (models.score_by_clinic, "score"),
        (models.clinic_versus_cluster_models, "auc"),
    ):
        rows = run(query)
        assert rows and all(
            (row[column] is not None) == (row["model_name"] in trained_models)
            for row in rows
        )


def test_stored_inputs_reproduce_stored_scores(spark, folder, run):
    rows = run(models.store_prediction_inputs)
    outputs = jobs.Outputs.in_folder(spark, folder)
    assert (
        len(rows)
        == outputs.predictions.read().count()
        == outputs.prediction_inputs.read().count()
    )
    assert group_rows_by(rows, "run_date").keys() == {
        day("2022-06-15"),
        day("2022-06-16"),
    }
    assert any(row["score"] for row in rows) and all(
        row["replayed_score"] == row["score"] for row in rows
    )


def test_explanations_rank_all_features_for_each_scored_slot(run):
    scored_slots = index_rows_by(
        (row for row in run(models.daily_call_list) if row["score"] is not None),
        *SLOT_KEY
    )
    effects = run(models.explain_risk_scores)
    assert group_rows_by(effects, *SLOT_KEY).keys() == scored_slots.keys()
    for key, rows in group_rows_by(effects, *SLOT_KEY).items():
        ranked_effects = sorted(
            rows, key=lambda row: (-row["effect"], row["input_name"])
        )
        assert [row["place"] for row in ranked_effects] == list(range(1, 16))
        assert all(
            row["effect"] == scored_slots[key]["score"] - row["typical_score"]
            for row in rows
        )
    assert {row["effect"] for row in effects if row["is_missing"]} == {0}
    assert any(row["effect"] for row in effects if row["input_name"] == "age")


def test_daily_call_list_is_unchanged_by_heavy_key_splitting(
    spark, medium_dir, folder, run, tmp_path, request
):
    expected = run(models.daily_call_list)
    request.getfixturevalue("split_heavy_keys")
    outputs = replace(
        jobs.Outputs.in_folder(spark, str(tmp_path)),
        models=jobs.Outputs.in_folder(spark, folder).models,
    )
    jobs.predict(Sources.in_folder(spark, medium_dir), outputs, DEFAULT_SETTINGS)
    assert_same_rows(collect_records(outputs.predictions.read()), expected)


def test_weighted_model_increases_mean_score(spark, medium_dir, pooled):
    weighted_predictions = collect_records(
        models.train_weighted_model(spark, medium_dir)
    )
    assert mean(row["score"] for row in weighted_predictions) > 1.5 * mean(
        row["score"] for row in pooled
    )
    assert brute_force_auc(weighted_predictions) > 0.6


def test_hyperparameter_tuning_selects_highest_recall(spark, medium_dir):
    report = collect_records(models.tune_model_parameters(spark, medium_dir))
    [best_trial] = [row for row in report if row["is_best"]]
    assert (
        best_trial["recall"] == pytest.approx(max(row["recall"] for row in report))
        and best_trial["recall"] > 0.25
    )


def test_reviewed_trees_respect_min_node_size_and_gain(spark, medium_dir, folder, fits):
    nodes = collect_records(
        models.review_model_trees(spark, medium_dir, output_dir=folder)
    )
    assert [row["training_rows"] for row in nodes if row["node_no"] == 1] == [
        fits["Alles"]["sampled_rows"]
    ] * 20
    assert all(row["training_rows"] >= 20 and row["holdout_auc"] > 0.6 for row in nodes)
    assert all(
        row["gain"] >= 0.001 and row["input_name"] in DEFAULT_SETTINGS.inputs
        for row in nodes
        if row["input_name"]
    )


def test_leakage_free_models_outperform_random_baseline(spark, medium_dir, pooled):
    report = index_rows_by(
        collect_records(models.evaluate_feature_leakage(spark, medium_dir)), "input_set"
    )
    labelled_count = sum(row["label"] is not None for row in pooled)
    assert (
        labelled_count
        > report["usual"]["holdout_rows"]
        == report["known_at_call"]["holdout_rows"]
        > 500
    )
    assert all(row["auc"] > 0.6 and row["recall"] > 0.25 for row in report.values())


def test_leakage_free_features_are_point_in_time_correct(spark, medium_dir):
    current_sources = Sources.in_folder(spark, medium_dir)
    call_date = day("2022-03-09")
    as_of_sources = current_sources.replacing(
        {
            MUTATIONS: lambda: current_sources.log.filter(
                "mutation_ts <= TIMESTAMP_NTZ'2022-03-09 17:00:00'"
            )
        }
    )
    settings = replace(
        DEFAULT_SETTINGS, inputs=(*models.LEAKAGE_FREE_FEATURES, "is_live")
    )
    window = get_call_window(call_date)
    as_of_features = index_rows_by(
        collect_records(
            stages.build_dataset(
                as_of_sources, replace(settings, run_date=call_date), window
            )
        ),
        *SLOT_KEY
    )
    holdout_features = index_rows_by(
        collect_records(
            stages.build_dataset(
                current_sources, settings, settings.holdout_range
            ).filter("is_live")
        ),
        *SLOT_KEY
    )
    common_keys = as_of_features.keys() & holdout_features.keys()
    assert any(as_of_features[key]["past_visits"] for key in common_keys)
    assert all(
        as_of_features[key][name] == holdout_features[key][name]
        for key in common_keys
        for name in models.LEAKAGE_FREE_FEATURES
    )
