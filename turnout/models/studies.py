"""Experiments for model selection, hyperparameter tuning and feature selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import zip_longest

from pyspark.sql import DataFrame

from turnout.functions.expressions import (
    aggregate,
    create_literal_df,
    literal,
    with_columns,
)
from turnout.models.encoding import fit_encoding
from turnout.models.portfolio import (
    FitResult,
    ModelSpec,
    expand_rows_per_model,
    score_with_models,
)
from turnout.models.risk_model import (
    BoostingParams,
    ModelStore,
    RiskModel,
    fit_trees,
    score_if_trained,
    train_model,
)
from turnout.operators.metrics import pooled_recall, roc_area
from turnout.operators.sampling import with_permuted_columns
from turnout.operators.slots import SLOT_KEY
from turnout.runtime import collect_small, run_concurrently, materialize
from turnout.settings import Settings


def training_report(
    fit_results: Sequence[FitResult], labelled_df: DataFrame, sample_df: DataFrame
) -> DataFrame:
    """Return each model's row counts, fit status and training ROC AUC."""
    status_df = create_literal_df(
        sample_df.sparkSession,
        [
            (fit.spec.name, fit.spec.is_cluster, fit.sampled_rows, fit.status)
            for fit in fit_results
        ],
        "model_name string, is_cluster boolean, sampled_rows bigint, status string",
    )
    counts_df = aggregate(
        expand_rows_per_model(labelled_df, [fit.spec for fit in fit_results]).groupBy(
            "model_name"
        ),
        labelled_rows="count(*)",
        absences="count_if(label = 1)",
    )
    scored_df = score_with_models(
        sample_df,
        [
            (fit.spec.name, fit.model, fit.spec.clinics)
            for fit in fit_results
            if fit.model
        ],
    )
    report_df = status_df.join(counts_df, "model_name", "left").join(
        roc_area(scored_df, ["model_name"]), "model_name", "left"
    )
    return report_df.selectExpr(
        "model_name",
        "is_cluster",
        "coalesce(labelled_rows, 0) AS labelled_rows",
        "coalesce(absences, 0) AS absences",
        "sampled_rows",
        "status",
        "auc AS train_auc",
    )


def _judge(scored_df: DataFrame, keys: list[str], list_share: float) -> DataFrame:
    """Compute row counts, ROC AUC and daily recall for each group of scored, labelled rows."""
    required_columns = [
        *keys,
        *SLOT_KEY,
        "appointment_id",
        "slot_date",
        "clinic",
        "label",
        "score",
    ]
    df = materialize(scored_df.selectExpr(*dict.fromkeys(required_columns)))
    counts_df = aggregate(
        df.groupBy(*keys), holdout_rows="count(*)", absences="count_if(label = 1)"
    )
    return counts_df.join(roc_area(df, keys), keys, "left").join(
        pooled_recall(df, keys, list_share), keys, "left"
    )


def compare_models(
    labelled_df: DataFrame,
    specs: Sequence[ModelSpec],
    store: ModelStore,
    list_share: float,
) -> DataFrame:
    """Evaluate each stored model on the clinics it covers, and flag the model with the best recall per clinic."""
    models = store.load_all([spec.name for spec in specs])
    scored_df = score_with_models(
        labelled_df,
        [(spec.name, model, spec.clinics) for spec, model in zip(specs, models)],
    )
    metrics_df = _judge(scored_df, ["clinic", "model_name"], list_share)
    rank_window = "PARTITION BY clinic ORDER BY recall DESC NULLS LAST, model_name"
    return with_columns(metrics_df, is_best=f"row_number() OVER ({rank_window}) = 1")


def _validation_recalls(
    train_df: DataFrame,
    validation_df: DataFrame,
    candidates: Sequence[BoostingParams],
    settings: Settings,
) -> dict[int, float | None]:
    row_count = train_df.count()
    if row_count == 0:
        return {}
    fit_candidate = partial(
        fit_trees,
        train_df,
        row_count,
        fit_encoding(train_df, settings.inputs),
        seed=settings.seed,
    )
    models = run_concurrently(
        train_df.sparkSession, [partial(fit_candidate, params) for params in candidates]
    )
    scored_dfs = (
        with_columns(model.score(validation_df), candidate=str(i))
        for i, model in enumerate(models)
    )
    recall_df = pooled_recall(
        reduce(DataFrame.union, scored_dfs), ["candidate"], settings.listing.list_share
    )
    return dict(collect_small(recall_df, "candidates"))


def tune(
    train_df: DataFrame,
    validation_df: DataFrame,
    candidates: Sequence[BoostingParams],
    settings: Settings,
) -> DataFrame:
    """Fit each candidate, report its daily validation recall and flag the best. Ties go to the first candidate."""
    recalls = _validation_recalls(train_df, validation_df, candidates, settings)
    best_index = max(range(len(candidates)), key=lambda i: recalls.get(i) or 0)
    counts = validation_df.selectExpr("count(*)", "count_if(label = 1)").first()
    return create_literal_df(
        validation_df.sparkSession,
        [
            (
                params.n_estimators,
                params.max_depth,
                params.learning_rate,
                *counts,
                recalls.get(i),
                i == best_index,
            )
            for i, params in enumerate(candidates)
        ],
        """n_estimators int, max_depth int, learning_rate double, validation_rows bigint, absences bigint,
        recall double, is_best boolean""",
    )


def compare_inputs(
    sample_df: DataFrame,
    labelled_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: Settings,
) -> DataFrame:
    """Train one model per named feature set and return its ROC AUC and daily recall on the labelled rows."""
    tasks = [
        partial(train_model, sample_df, features, BoostingParams(), settings.seed)
        for features in feature_sets.values()
    ]
    scored_dfs = [
        with_columns(score_if_trained(model, labelled_df), input_set=literal(name))
        for name, model in zip(
            feature_sets, run_concurrently(sample_df.sparkSession, tasks)
        )
    ]
    return _judge(
        reduce(DataFrame.union, scored_dfs), ["input_set"], settings.listing.list_share
    )


def loss_curve(
    model: RiskModel | None, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Return the training and holdout log loss after each boosting iteration."""
    holdout_count = holdout_df.count()
    train_losses = model.loss_by_tree(train_df) if model else []
    holdout_losses = model.loss_by_tree(holdout_df) if model and holdout_count else []
    return create_literal_df(
        holdout_df.sparkSession,
        [
            (i, holdout_count, *losses)
            for i, losses in enumerate(
                zip_longest(train_losses, holdout_losses), start=1
            )
        ],
        "round_no int, holdout_rows bigint, train_loss double, holdout_loss double",
    )


def permutation_importance(
    model: RiskModel | None, labelled_df: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Measure the drop in ROC AUC when each feature in turn is permuted across rows."""
    row_count = labelled_df.count()
    auc_by_feature = {}
    if model is not None:
        variants_df = with_columns(
            with_permuted_columns(labelled_df, features, row_count, seed),
            input_name=f"explode(array('', {', '.join(map(literal, features))}))",
        )
        permuted_exprs = {
            name: f"IF(input_name = {literal(name)}, donor.{name}, {name})"
            for name in features
        }
        scored_df = model.score(with_columns(variants_df, **permuted_exprs))
        auc_by_feature = dict(
            collect_small(roc_area(scored_df, ["input_name"]), "inputs")
        )
    importance_df = create_literal_df(
        labelled_df.sparkSession,
        [
            (name, row_count, auc_by_feature.get(""), auc_by_feature.get(name))
            for name in features
        ],
        "input_name string, holdout_rows bigint, base_auc double, shuffled_auc double",
    )
    return with_columns(importance_df, auc_drop="base_auc - shuffled_auc")
