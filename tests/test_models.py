"""Tests for risk model training, persistence, routing and evaluation, using data with a known no-show predictor."""

import math
import random
from dataclasses import replace
from datetime import datetime, time, timedelta
from statistics import mean

import pytest

from tests.scores import brute_force_auc
from tests.support import (
    assert_same_rows,
    column,
    day,
    frame,
    group_rows_by,
    index_rows_by,
    collect_records,
)
from turnout.models import inspection, portfolio, studies
from turnout.models.portfolio import ModelSpec
from turnout.models.risk_model import (
    BoostingParams,
    ModelStore,
    balance_labels,
    train_model,
)
from turnout.settings import Settings

SCHEMA = """patient_id string, slot_ts timestamp_ntz, appointment_id bigint, slot_date date, clinic string, label int,
    age double, constant int, consult_type string"""
FEATURE_COLUMNS = ("age", "constant", "consult_type")
FAST_BOOSTING_CONFIG = BoostingParams(n_estimators=3, max_depth=2, learning_rate=0.3)
PARAMETERS = {"n_estimators": 2, "max_depth": 2, "subsample": None}
SPECS = [
    ModelSpec("all", True, ("A", "B/ü"), ("A",), PARAMETERS),
    ModelSpec("A", False, ("A",), (), {"max_depth": -1}),
    ModelSpec("B/ü", False, ("B/ü",), ("B/ü",), PARAMETERS),
    ModelSpec("C", False, ("C",), ("C",), None),
    ModelSpec("D", False, ("D",), ("D",), PARAMETERS),
]


def make_rows(spark, seed):
    """Generate labelled appointments with a no-show rate of 50% for patients under 25 and 5% otherwise."""
    rng, rows = random.Random(seed), []
    for row_id in range(1_500):
        age = rng.choice([None, *range(10, 90)])
        slot_date = day("2022-01-03") + timedelta(rng.randrange(10))
        label = int(rng.random() < (0.5 if age and age < 25 else 0.05))
        clinic = rng.choice(["A", "B/ü", "C", "inactive"])
        consult_type = rng.choice(["E", "H", None, f"seen in {seed}"])
        slot_ts = datetime.combine(slot_date, time(9))
        rows.append(
            (
                str(row_id),
                slot_ts,
                row_id,
                slot_date,
                clinic,
                label,
                age,
                1,
                consult_type,
            )
        )
    return frame(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def training(spark):
    return make_rows(spark, 1)


@pytest.fixture(scope="module")
def holdout(spark):
    return make_rows(spark, 2)


@pytest.fixture(scope="module")
def model(training):
    return train_model(training, FEATURE_COLUMNS, FAST_BOOSTING_CONFIG, 42)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return ModelStore(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def fits(training, store):
    return portfolio.train_models(training, SPECS, FEATURE_COLUMNS, store, 42)


def test_model_ranks_holdout_absences_higher(model, holdout):
    rows = collect_records(model.score(holdout))
    assert list(rows[0]) == [*holdout.columns, "score", "prediction"]
    assert all(
        0 <= row["score"] <= 1 and row["prediction"] == (row["score"] > 0.5)
        for row in rows
    )
    assert brute_force_auc(rows) > 0.75


def test_training_is_independent_of_row_order_and_partitioning(training, holdout):
    params = replace(FAST_BOOSTING_CONFIG, subsample=0.7)
    reordered_df = training.orderBy("age").repartition(5)
    base_model, reordered_model = (
        train_model(df, FEATURE_COLUMNS, params, 42) for df in (training, reordered_df)
    )
    assert_same_rows(
        collect_records(base_model.score(holdout)),
        collect_records(reordered_model.score(holdout)),
    )


def test_train_model_returns_none_for_empty_input(training):
    assert (
        train_model(training.limit(0), FEATURE_COLUMNS, FAST_BOOSTING_CONFIG, 42)
        is None
    )


def test_trains_on_single_class_data(training, holdout):
    single_class_model = train_model(
        training.filter("label = 0"), FEATURE_COLUMNS, FAST_BOOSTING_CONFIG, 42
    )
    assert {
        row["prediction"] for row in collect_records(single_class_model.score(holdout))
    } == {0}


def test_balanced_class_weights_increase_scores(training, holdout, model):
    weighted_df = balance_labels(training)
    weight_totals = [
        sum(row["weights"] for row in rows)
        for rows in group_rows_by(collect_records(weighted_df), "label").values()
    ]
    assert weight_totals == pytest.approx([750, 750])
    predictions = [
        collect_records(fitted.score(holdout))
        for fitted in (
            model,
            train_model(weighted_df, FEATURE_COLUMNS, FAST_BOOSTING_CONFIG, 42),
        )
    ]
    unweighted_score, balanced_score = (
        mean(row["score"] for row in rows) for rows in predictions
    )
    assert balanced_score > 1.5 * unweighted_score


def test_unsupported_parameters_are_rejected():
    with pytest.raises(TypeError, match="reg_lambda"):
        BoostingParams.from_mapping({"reg_lambda": 2.0})


def test_store_loads_latest_model_version(spark, tmp_path, model, fits, holdout):
    store = ModelStore(spark, str(tmp_path))
    assert store.load("../odd *name*") is None
    store.save("../odd *name*", fits[0].model)
    store.save("../odd *name*", model)
    assert collect_records(
        store.load("../odd *name*").score(holdout)
    ) == collect_records(model.score(holdout))


def test_scoring_model_override_is_ignored_unless_it_names_a_cluster(spark):
    clinic_rows = [
        ("A", True, "all"),
        ("B", True, "A"),
        ("C", True, None),
        ("both", True, None),
        ("gone", False, "all"),
    ]
    clinics_df = frame(
        spark,
        [{"clinic": c, "active": a, "scoring_model": m} for c, a, m in clinic_rows],
        "clinic_settings",
    )
    model_rows = [
        ("all", ["B", "gone", "B", None]),
        ("A", None),
        ("both", ["A"]),
        ("gone", None),
    ]
    models_df = frame(spark, model_rows, "model_settings")
    specs = portfolio.model_specs(clinics_df, models_df)
    assert {
        spec.name: (
            spec.is_cluster,
            spec.clinics,
            spec.scores,
            spec.parameters is not None,
        )
        for spec in specs
    } == {
        "all": (True, ("B", "gone"), ("A",), True),
        "both": (True, ("A",), ("both",), True),
        "A": (False, ("A",), (), True),
        "B": (False, ("B",), ("B",), False),
        "C": (False, ("C",), ("C",), False),
    }


def test_failed_clinic_model_is_skipped(fits):
    assert [fit.status for fit in fits] == [
        "trained",
        "failed",
        "trained",
        "no_settings",
        "no_rows",
    ]
    assert fits[0].model.trees.getNumTrees == 2


def test_failed_cluster_model_aborts_training(training, store):
    mislabelled_df = training.selectExpr("* EXCEPT (label)", "2 AS label")
    assert (
        portfolio.train_models(mislabelled_df, SPECS[2:3], FEATURE_COLUMNS, store, 42)[
            0
        ].status
        == "failed"
    )
    with pytest.raises(Exception, match="Labels MUST"):
        portfolio.train_models(mislabelled_df, SPECS[:1], FEATURE_COLUMNS, store, 42)


@pytest.mark.parametrize("name", ["max_depth", "reg_lambda"])
def test_invalid_cluster_parameter_raises_before_training(
    training, store, monkeypatch, name
):
    monkeypatch.delattr(portfolio, "fit_encodings")
    with pytest.raises(ValueError, match=f"model all .*{name}"):
        portfolio.train_models(
            training,
            [SPECS[2], replace(SPECS[0], parameters={name: -1})],
            FEATURE_COLUMNS,
            store,
            42,
        )


def test_unrelated_model_settings_columns_are_ignored(spark):
    models_df = frame(spark, [("all", ["A"], 5)], "model_settings").selectExpr(
        "*", "'new' AS comment", "0.5D AS gamma"
    )
    [spec] = portfolio.model_specs(frame(spark, [], "clinic_settings"), models_df)
    assert BoostingParams.from_mapping(spec.parameters) == BoostingParams(
        n_estimators=5, gamma=0.5
    )


def test_min_child_weight_and_gamma_constrain_splits(training):
    def fit_tree_nodes(**constraints):
        model = train_model(
            training,
            FEATURE_COLUMNS,
            replace(FAST_BOOSTING_CONFIG, max_depth=3, **constraints),
            42,
        )
        return index_rows_by(
            collect_records(inspection.tree_nodes(model, training)),
            "tree_no",
            "node_no",
        )

    nodes = fit_tree_nodes(min_child_weight=150, gamma=0.001)
    assert (
        len(nodes) > 3
        and nodes[1, 1]["training_rows"] == 1_500
        and nodes[1, 1]["input_name"] == "age"
    )
    for (tree_no, node_no), node in nodes.items():
        children = [
            nodes[key]
            for key in ((tree_no, 2 * node_no), (tree_no, 2 * node_no + 1))
            if key in nodes
        ]
        assert node["training_rows"] >= 150 and len(children) == (
            0 if node["gain"] is None else 2
        )
        for count_column in ("training_rows", "absences") if children else ():
            assert node["gain"] >= 0.001 and node[count_column] == sum(
                child[count_column] for child in children
            )
    assert len(fit_tree_nodes(min_child_weight=800)) == 3


def test_random_state_overrides_the_seed(spark):
    assert [
        BoostingParams(random_state=state).classifier(42, 100).getSeed()
        for state in (None, 0)
    ] == [42, 0]


def test_high_cardinality_rare_categories_are_stored_in_a_lookup_table(spark, store):
    training_df = spark.range(400_000).selectExpr(
        "string(id) AS patient_id",
        "0 AS slot_ts",
        "int(id % 2) AS label",
        "IF(label = 1, string(id), 'E') AS kind",
    )
    store.save(
        "many levels",
        train_model(
            training_df, ["kind"], replace(FAST_BOOSTING_CONFIG, n_estimators=1), 42
        ),
    )
    model = store.load("many levels")
    assert (
        len(str(model.encoding.elements)) < 300
        and model.encoding.rare_levels.count() == 200_000
    )
    scored_df = model.score(
        frame(spark, enumerate(["E", "399999", "unseen", None]), "id int, kind string")
    )
    encoded_df = model.encoding.mark_rare(scored_df).selectExpr(
        "id", f"struct({model.encoding.array}, prediction) AS found"
    )
    actual = [tuple(row.values()) for row in column(encoded_df, "found", "id")]
    assert [vector for vector, _ in actual] == [[1, 0], [0, 1], [0, 0], [1, 0]] and (
        actual[0][1],
        actual[1][1],
    ) == (0, 1)


def test_training_report(fits, training):
    report = index_rows_by(
        collect_records(studies.training_report(fits, training, training)), "model_name"
    )
    cluster_rows = collect_records(
        fits[0].model.score(training.filter("clinic IN ('A', 'B/ü')"))
    )
    assert (
        report["all"]["labelled_rows"]
        == report["all"]["sampled_rows"]
        == len(cluster_rows)
    )
    assert report["all"]["absences"] == sum(row["label"] for row in cluster_rows)
    assert report["all"]["train_auc"] == pytest.approx(brute_force_auc(cluster_rows))
    assert tuple(report["D"].values()) == ("D", False, 0, 0, 0, "no_rows", None)


def test_rows_are_scored_by_the_model_assigned_to_their_clinic(
    fits, store, holdout, caplog
):
    scored_df = portfolio.score_by_clinic(holdout, SPECS, store)
    routes = {
        (row["clinic"], row["model_name"], row["score"] is None)
        for row in collect_records(scored_df)
    }
    assert routes == {("A", "all", False), ("B/ü", "B/ü", False), ("C", "C", True)}
    assert "Model C is missing" in caplog.text and "Model D" not in caplog.text
    expected_df = fits[0].model.score(holdout.filter("clinic = 'A'"))
    assert_same_rows(
        collect_records(scored_df.filter("clinic = 'A'").drop("model_name")),
        collect_records(expected_df),
    )


def test_comparison_marks_one_best_model_per_clinic(fits, store, holdout):
    report = index_rows_by(
        collect_records(studies.compare_models(holdout, SPECS, store, 0.2)),
        "clinic",
        "model_name",
    )
    assert report.keys() == {
        ("A", "all"),
        ("A", "A"),
        ("B/ü", "all"),
        ("B/ü", "B/ü"),
        ("C", "C"),
    }
    best_model = min(
        ["B/ü", "all"], key=lambda name: -round(report["B/ü", name]["recall"], 12)
    )
    assert {key for key, row in report.items() if row["is_best"]} == {
        ("A", "all"),
        ("B/ü", best_model),
        ("C", "C"),
    }
    assert (report["A", "A"]["auc"], report["A", "A"]["recall"]) == (None, None)
    scored_rows = collect_records(fits[0].model.score(holdout.filter("clinic = 'A'")))
    assert report["A", "all"]["holdout_rows"] == len(scored_rows)
    assert report["A", "all"]["auc"] == pytest.approx(brute_force_auc(scored_rows))


def test_tuning_breaks_ties_by_candidate_order(training, holdout):
    candidates = [
        replace(FAST_BOOSTING_CONFIG, max_depth=0),
        FAST_BOOSTING_CONFIG,
        FAST_BOOSTING_CONFIG,
    ]
    report = collect_records(
        studies.tune(training, holdout, candidates, Settings(inputs=FEATURE_COLUMNS))
    )
    assert [row["is_best"] for row in report] == [False, True, False]
    assert report[0]["recall"] == pytest.approx(0.2) and report[1]["recall"] > 0.55


def test_final_round_loss_matches_model_log_loss(model, training, holdout):
    curve = collect_records(studies.loss_curve(model, training, holdout))
    log_loss = mean(
        -math.log(row["score"] if row["label"] else 1 - row["score"])
        for row in collect_records(model.score(holdout))
    )
    assert [row["round_no"] for row in curve] == [1, 2, 3]
    assert (
        curve[-1]["holdout_loss"] == pytest.approx(log_loss)
        and curve[-1]["train_loss"] < curve[0]["train_loss"]
    )


def test_permutation_importance_identifies_predictive_feature(model, holdout):
    report = index_rows_by(
        collect_records(
            studies.permutation_importance(model, holdout, FEATURE_COLUMNS, 42)
        ),
        "input_name",
    )
    assert report["age"]["base_auc"] == pytest.approx(
        brute_force_auc(collect_records(model.score(holdout)))
    )
    assert report["age"]["auc_drop"] > 0.2 and report["constant"]["auc_drop"] == 0


def test_studies_handle_missing_model(training, holdout):
    assert collect_records(studies.loss_curve(None, training, holdout)) == []
    assert {
        row["auc_drop"]
        for row in collect_records(
            studies.permutation_importance(None, holdout, FEATURE_COLUMNS, 42)
        )
    } == {None}
    report = collect_records(
        studies.tune(
            training.limit(0),
            holdout,
            [FAST_BOOSTING_CONFIG, FAST_BOOSTING_CONFIG],
            Settings(inputs=FEATURE_COLUMNS),
        )
    )
    assert [(row["recall"], row["is_best"]) for row in report] == [
        (None, True),
        (None, False),
    ]
