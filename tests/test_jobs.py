"""End-to-end tests that run the jobs in sequence from a settings file, as in production."""

import json
from dataclasses import replace
from pathlib import Path
from statistics import mean

import pytest

from tests.support import (
    day,
    index_rows_by,
    collect_records,
    query_duckdb,
    write_sources,
)
from turnout.__main__ import main
from turnout.operators.slots import SLOT_KEY
from turnout.plans import jobs, modes
from turnout.plans.jobs import JobResult
from turnout.queries import DEFAULT_SETTINGS, datasets, models
from turnout.queries.plain_sql import SQL_FOLDER, load_statements
from turnout.settings import Settings
from turnout.sources.readers import Sources
from turnout.sources.schemas import MUTATIONS

STATEMENTS = load_statements(SQL_FOLDER)


def write_settings_file(folder, data_dir, **config):
    environment = {
        "sources": {"folder": data_dir},
        "outputs": {"folder": str(folder / "outputs")},
    }
    path = folder / "settings.json"
    config = {
        "mode": "create_train",
        "run_date": "2022-06-15",
        "environments": {"development": environment},
        **config,
    }
    path.write_text(json.dumps(config, indent=2))
    return str(path)


@pytest.fixture(scope="module")
def service(spark, awkward_dir, tmp_path_factory):
    """Train the models, then return a job runner and its outputs."""
    folder = tmp_path_factory.mktemp("service")
    path = write_settings_file(
        folder, awkward_dir, inputs=[*DEFAULT_SETTINGS.inputs, "is_holiday"]
    )
    assert modes.run(spark, path, {"MODUS": "refresh_postcodes"}) == (
        "refresh_postcodes",
        JobResult("done", 4),
    )
    train_count = len(query_duckdb(awkward_dir, STATEMENTS["create_train_set"]))
    assert modes.run(spark, path, {"MODUS": ""}) == (
        "create_train",
        JobResult("done", train_count),
    )
    assert modes.run(spark, path, {"MODUS": "train"}) == (
        "train",
        JobResult("done", 0, 2),
    )
    outputs = jobs.Outputs.in_folder(spark, str(folder / "outputs"))
    return lambda **overrides: modes.run(spark, path, {}, **overrides)[1], outputs


def test_predict_writes_one_call_list_per_working_day(service, awkward_dir):
    run_job, outputs = service
    results = [
        run_job(mode="voorspel", run_date=date)
        for date in ("2022-06-15", "2022-06-16", "2022-06-18", "2022-06-15")
    ]
    assert [result.status for result in results] == [
        "done",
        "done",
        "empty",
        "already_done",
    ]

    predictions = collect_records(outputs.predictions.read())
    assert len(predictions) == sum(result.rows_written for result in results)
    assert {
        row["slot_date"] for row in predictions if row["run_date"] == day("2022-06-16")
    } == {day("2022-06-21")}
    first_day_predictions = [
        row for row in predictions if row["run_date"] == day("2022-06-15")
    ]
    expected_slots = query_duckdb(awkward_dir, STATEMENTS["callable_cohort_slots"])
    assert (
        index_rows_by(first_day_predictions, *SLOT_KEY).keys()
        == index_rows_by(expected_slots, *SLOT_KEY).keys()
    )
    assert {(row["model_name"], row["score"] is None) for row in predictions} == {
        ("Alles", False),
        ("Diëtetiek", False),
        ("Keel/neus 't oor", True),
    }
    selection_probabilities = {
        (row["patient_id"], row["slot_date"]): row["chance"]
        for row in predictions
        if row["score"] is not None
    }
    assert mean(selection_probabilities.values()) == pytest.approx(0.2)


def test_backtest_uses_stored_holdout_table(service):
    run_job, outputs = service
    assert [
        run_job(mode=mode).status for mode in ("backtest", "create_holdout", "backtest")
    ] == ["empty", "done", "done"]
    backtest_rows = collect_records(outputs.backtest.read())
    assert (
        len(backtest_rows)
        == outputs.holdout.read()
        .filter("clinic IN ('Radiologie', 'Diëtetiek')")
        .count()
    )
    assert mean(
        row["chance"]
        for row in index_rows_by(backtest_rows, "patient_id", "slot_date").values()
    ) == pytest.approx(0.2)


def test_baseline_does_not_require_a_model(service, awkward_dir):
    run_job, outputs = service
    expected = query_duckdb(awkward_dir, STATEMENTS["baseline_predictions"])
    assert run_job(mode="predict_baseline") == JobResult("done", len(expected))
    assert sorted(
        map(str, collect_records(outputs.baseline_predictions.read()))
    ) == sorted(map(str, expected))


def test_empty_sources_leave_outputs_unchanged(spark, service, tmp_path):
    _, outputs = service
    empty_sources = Sources.in_folder(spark, write_sources(tmp_path))
    train_count = outputs.train.read().count()
    friday_settings = replace(DEFAULT_SETTINGS, run_date=day("2022-06-17"))
    assert [
        job(empty_sources, outputs, friday_settings)
        for job in (jobs.create_train, jobs.predict)
    ] == [JobResult("empty")] * 2
    assert outputs.train.read().count() == train_count and not outputs.predictions.has(
        friday_settings.run_date
    )


def test_queries_persist_results_to_output_dir(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "outputs")
    empty_dir = write_sources(tmp_path / "empty")
    call_list = collect_records(
        models.daily_call_list(spark, awkward_dir, output_dir=output_dir)
    )
    assert (
        call_list
        and collect_records(
            models.daily_call_list(spark, empty_dir, output_dir=output_dir)
        )
        == call_list
    )
    assert datasets.create_train_set(spark, empty_dir, output_dir=output_dir).isEmpty()
    assert not jobs.Outputs.in_folder(spark, output_dir).train.read().isEmpty()


def test_predict_resumes_from_stored_inputs_after_failure(
    spark, service, awkward_dir, monkeypatch
):
    run_job, outputs = service
    with monkeypatch.context() as patch:
        patch.delattr(jobs, "call_list")
        with pytest.raises(NameError):
            run_job(mode="predict", run_date="2022-06-10")
    inputs_df = outputs.prediction_inputs.read_part(day("2022-06-10"))
    sources_without_log = Sources.in_folder(spark, awkward_dir).replacing(
        {MUTATIONS: lambda: pytest.fail("log read again")}
    )
    assert "is_holiday" in inputs_df.columns and not outputs.predictions.has(
        day("2022-06-10")
    )
    resumed_result = jobs.predict(
        sources_without_log,
        outputs,
        replace(DEFAULT_SETTINGS, run_date=day("2022-06-10")),
    )
    assert resumed_result == JobResult("done", inputs_df.count())


def test_cli_reports_status_and_exit_code(
    spark, awkward_dir, tmp_path, capsys, monkeypatch
):
    path = write_settings_file(tmp_path, awkward_dir)
    monkeypatch.setenv("MODUS", "tra")
    assert (main([path]), main([path, "--mode", "train"])) == (2, 0)
    results = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(result["mode"], result["status"]) for result in results] == [
        ("tra", "unknown_mode"),
        ("train", "empty"),
    ]
    assert not (tmp_path / "outputs").exists()


def test_example_settings_match_defaults():
    config = json.loads(
        (Path(__file__).parent.parent / "settings.example.json").read_text()
    )
    assert config.pop("mode") in modes.JOBS and config.pop("environment") in config.pop(
        "environments"
    )
    assert Settings.from_mapping(config) == Settings()


@pytest.mark.parametrize(
    "values",
    [
        {"train_range": ["2022-01-02", "2022-01-01"]},
        {"listing": {"list_share": 20}},
        {"history_days": 0},
        {"no_such_setting": 30},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_mapping(values)


def test_holdout_vectors_use_training_statistics(spark, awkward_dir):
    scaling = {
        row["input_name"]: row
        for row in query_duckdb(awkward_dir, STATEMENTS["fit_numeric_scaling"])
    }
    levels = query_duckdb(awkward_dir, STATEMENTS["fit_category_levels"])

    def encode(name, value):
        if name in scaling:
            return [
                (
                    0
                    if value is None
                    else (value - scaling[name]["centre"]) / scaling[name]["spread"]
                )
            ]
        feature_levels = [level for level in levels if level["input_name"] == name]
        category = value or next(
            level["category"] for level in feature_levels if level["is_fill_value"]
        )
        active_indices = [
            level["column_no"]
            for level in feature_levels
            if level["category"] == category
        ]
        return [
            float(index in active_indices)
            for index in sorted({level["column_no"] for level in feature_levels})
        ]

    vectors = index_rows_by(
        collect_records(datasets.assemble_input_vectors(spark, awkward_dir)), *SLOT_KEY
    )
    holdout_rows = query_duckdb(awkward_dir, STATEMENTS["create_holdout_set"])
    assert len(vectors) == len(holdout_rows) > 0
    for row in holdout_rows:
        expected = [
            element
            for name in DEFAULT_SETTINGS.inputs
            for element in encode(name, row[name])
        ]
        assert vectors[row["patient_id"], row["slot_ts"]]["inputs"] == pytest.approx(
            expected, abs=1e-6
        )
