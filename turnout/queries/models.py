"""Queries that train, apply and evaluate risk models.

Only the ``train_`` queries overwrite a stored model. The others reuse the tables and models in their ``output_dir``,
and build only the missing artifacts from the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.expressions import literal, with_columns
from turnout.models import inspection, portfolio, studies
from turnout.models.risk_model import BoostingParams, score_if_trained
from turnout.operators.history import PAST_VISITS
from turnout.operators.metrics import calibration, roc_area
from turnout.operators.selection import backtest_selection
from turnout.operators.slots import SLOT_KEY
from turnout.plans.experiment import LABELLED, Experiment
from turnout.plans.stages import DATASET_COLUMNS
from turnout.queries import DEFAULT_SETTINGS
from turnout.runtime import materialize
from turnout.settings import Settings

TUNING_CANDIDATES = tuple(
    BoostingParams(n_estimators=10, max_depth=depth, learning_rate=rate)
    for depth, rate in product((2, 4), (0.1, 0.3))
)
REVIEWED_MODEL = "reviewed"
REVIEWED_PARAMETERS = {
    "n_estimators": 20,
    "max_depth": 4,
    "learning_rate": 0.2,
    "subsample": 0.8,
    "min_child_weight": 20,
    "gamma": 0.001,
    "random_state": 7,
}
VALIDATION_START = date(2021, 7, 1)
LEAKAGE_FREE_FEATURES = (
    *PAST_VISITS,
    "distance_m",
    "age",
    "weekday",
    "month_name",
    "consult_type",
)


def train_risk_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model per clinic and per clinic cluster, and return a training report."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    fit_results = experiment.fit_clinic_models()
    return studies.training_report(
        fit_results, experiment.train_set.filter(LABELLED), experiment.sample
    )


def score_by_clinic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each holdout row with the stored model that its clinic is routed to."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    specs, holdout = experiment.with_holdout(experiment.ensure_clinic_models)
    scored = portfolio.score_by_clinic(holdout, specs, experiment.outputs.models)
    return scored.selectExpr(
        *SLOT_KEY, "clinic", "label", "model_name", "score", "prediction"
    )


def daily_call_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the run date's call list, building it with the stored models and appending it if it does not exist yet."""
    return Experiment(spark, data_dir, settings, output_dir).predictions(
        settings.run_date
    )


def store_prediction_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    days_ahead: Sequence[int] = (0, 1, 0),
) -> DataFrame:
    """Return the stored features for the given call list runs, with a ``replayed_score`` from the current models.

    ``days_ahead`` gives each run's offset from the run date; repeating a stored run is a no-op. A replayed score
    equals the stored score as long as its model has not been retrained.
    """
    experiment = Experiment(spark, data_dir, settings, output_dir)
    predictions = experiment.predictions_with_inputs(
        *(settings.run_date + timedelta(days) for days in days_ahead)
    )
    snapshot = materialize(predictions.withColumnRenamed("score", "given_score"))
    return portfolio.rescore(snapshot, experiment.outputs.models).selectExpr(
        "run_date",
        *SLOT_KEY,
        "appointment_id",
        "clinic",
        *settings.inputs,
        "model_name",
        "given_score AS score",
        "listed",
        "score AS replayed_score",
    )


def explain_risk_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute per-feature score contributions for each appointment scored on the run date."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    predictions = experiment.predictions_with_inputs(settings.run_date)
    return inspection.input_effects(
        predictions, settings.inputs, experiment.outputs.models
    )


def clinic_versus_cluster_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the holdout performance of clinic-level and cluster-level models for each clinic."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    specs, holdout = experiment.with_holdout(experiment.ensure_clinic_models)
    labelled = holdout.filter(LABELLED)
    return studies.compare_models(
        labelled, specs, experiment.outputs.models, settings.listing.list_share
    )


def train_pooled_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train one model for all clinics and score the holdout rows before and after a save/load round trip."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    model, holdout = experiment.with_holdout(experiment.fit_pooled_model)
    with_reloaded_score = score_if_trained(
        experiment.pooled_model(), holdout
    ).withColumnRenamed("score", "reloaded_score")
    scored = score_if_trained(model, with_reloaded_score)
    return scored.selectExpr(
        *SLOT_KEY, "clinic", "label", "score", "reloaded_score", "prediction"
    )


def train_weighted_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model with balanced class weights, since no-shows are rare, and score the holdout rows."""
    experiment = Experiment(spark, data_dir, replace(settings, balance_labels=True))
    model, holdout = experiment.with_holdout(experiment.fit_pooled_model)
    return score_if_trained(model, holdout).selectExpr(
        *SLOT_KEY, "clinic", "label", "score", "prediction"
    )


def holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the call list over the holdout period with the stored pooled model, and report daily recall."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    model, holdout = experiment.with_holdout(experiment.pooled_model)
    columns = (*DATASET_COLUMNS, "score", "prediction")
    backtest = backtest_selection(
        score_if_trained(model, holdout).selectExpr(*columns), settings.listing
    )
    return backtest.selectExpr(*columns, "chance", "listed", "day_recall")


def tune_model_parameters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    validation_start: date = VALIDATION_START,
) -> DataFrame:
    """Compare boosting hyperparameters by daily recall on a validation split at the end of the training period."""
    experiment = Experiment(spark, data_dir, settings)
    is_validation = f"slot_date >= {literal(validation_start)}"
    train = experiment.sample.filter(f"NOT {is_validation}")
    validation = experiment.train_set.filter(f"{LABELLED} AND {is_validation}")
    return studies.tune(train, validation, TUNING_CANDIDATES, settings).selectExpr(
        "max_depth",
        "int(round(learning_rate * 100)) AS learning_rate_percent",
        "validation_rows",
        "absences",
        "recall",
        "is_best",
    )


def boosting_round_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the pooled model's training and holdout loss per boosting round, to choose the number of trees."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    model, holdout = experiment.with_holdout(experiment.pooled_model)
    return studies.loss_curve(model, experiment.sample, holdout.filter(LABELLED))


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare predicted and observed no-show rates per clinic and risk band, since clinics share one ranked list."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    return calibration(
        score_if_trained(*experiment.with_holdout(experiment.pooled_model))
    )


def input_importance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the pooled model's permutation feature importance on the holdout table."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    model, holdout = experiment.with_holdout(experiment.pooled_model)
    return studies.permutation_importance(
        model, holdout.filter(LABELLED), settings.inputs, settings.seed
    )


def review_model_trees(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    parameters: Mapping[str, object] = REVIEWED_PARAMETERS,
) -> DataFrame:
    """Return the tree nodes and holdout ROC AUC of a pooled model with a minimum leaf weight and split gain."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    boosting_params = BoostingParams.from_mapping(parameters)
    model, holdout = experiment.with_holdout(
        lambda: experiment.pooled_model(REVIEWED_MODEL, boosting_params)
    )
    scored = with_columns(
        score_if_trained(model, holdout), model_name=literal(REVIEWED_MODEL)
    )
    auc_row = roc_area(scored, ["model_name"]).first()
    nodes = inspection.tree_nodes(model, experiment.sample)
    return with_columns(
        nodes, holdout_auc=f"double({literal(auc_row and auc_row.auc)})"
    )


def evaluate_feature_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare holdout performance using the standard features versus only those available at call time.

    Only slots still active at call time are evaluated, since the others would never trigger a call. The gap
    bounds how much the backtest overestimates production performance.
    """
    feature_sets = {"usual": settings.inputs, "known_at_call": LEAKAGE_FREE_FEATURES}
    input_columns = (*settings.inputs, *LEAKAGE_FREE_FEATURES, "is_live")
    experiment = Experiment(spark, data_dir, replace(settings, inputs=input_columns))
    sample, holdout = experiment.with_holdout(lambda: experiment.sample)
    return studies.compare_inputs(
        sample, holdout.filter(f"{LABELLED} AND is_live"), feature_sets, settings
    )
