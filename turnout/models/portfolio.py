"""Train one model per clinic and per clinic cluster, and route rows to their assigned model for scoring."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from turnout.functions.expressions import aggregate, is_one_of, literal, with_columns
from turnout.models.encoding import fit_encodings
from turnout.models.risk_model import BoostingParams, ModelStore, RiskModel, fit_trees
from turnout.runtime import collect_small, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for one model.

    Attributes:
        clinics: The clinics whose data it is trained on.
        scores: The active clinics that it scores.
        parameters: Its boosting parameters, or None if the settings have no row for it.
    """

    name: str
    is_cluster: bool
    clinics: tuple[str, ...]
    scores: tuple[str, ...]
    parameters: Mapping[str, object] | None


@dataclass(frozen=True)
class FitResult:
    """The result of training a model, with status 'trained', 'no_settings', 'no_rows' or 'failed'."""

    spec: ModelSpec
    status: str
    sampled_rows: int
    model: RiskModel | None = None


def model_specs(
    clinic_settings: DataFrame, model_settings: DataFrame
) -> list[ModelSpec]:
    """Build a model spec for each active clinic and each cluster. A name used for both is treated as a cluster.

    A clinic is scored by its ``scoring_model`` if that names a cluster, and otherwise by its own model.
    Model settings columns that are not boosting parameters, such as comments, are ignored.
    """
    requested_models = dict(
        collect_small(
            clinic_settings.filter("active").selectExpr("clinic", "scoring_model"),
            "clinics",
        )
    )
    parameters, clusters = {}, {}
    for row in collect_small(model_settings, "models"):
        parameters[row.model_name] = {
            key: value
            for key, value in row.asDict().items()
            if BoostingParams.is_parameter(key)
        }
        if row.member_clinics is not None:
            clusters[row.model_name] = tuple(sorted(set(row.member_clinics) - {None}))
    model_by_clinic = {
        clinic: model if model in clusters else clinic
        for clinic, model in requested_models.items()
    }
    return [
        ModelSpec(
            name=name,
            is_cluster=name in clusters,
            clinics=clusters.get(name, (name,)),
            scores=tuple(
                sorted(
                    clinic for clinic, model in model_by_clinic.items() if model == name
                )
            ),
            parameters=parameters.get(name),
        )
        for name in sorted({*requested_models, *clusters})
    ]


def expand_rows_per_model(rows: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Explode each row into one row per model that trains on its clinic, identified by ``model_name``."""
    name_exprs = ", ".join(
        f"IF({is_one_of('clinic', spec.clinics)}, {literal(spec.name)}, NULL)"
        for spec in specs
    )
    exploded_df = with_columns(
        rows, model_name=f"explode(CAST(array({name_exprs}) AS array<string>))"
    )
    return exploded_df.filter("model_name IS NOT NULL")


def _validate_parameters(spec: ModelSpec) -> BoostingParams | None:
    """Parse a model's parameters. If they are invalid, raise for a cluster, or log and return None for a clinic."""
    try:
        return BoostingParams.from_mapping(spec.parameters)
    except (TypeError, ValueError) as error:
        if spec.is_cluster:
            raise ValueError(
                f"model {spec.name} has a wrong parameter: {error}"
            ) from error
        logger.error("Model %s has a wrong parameter: %s", spec.name, error)
        return None


def train_models(
    sample_df: DataFrame,
    specs: Sequence[ModelSpec],
    inputs: Sequence[str],
    store: ModelStore,
    seed: int,
) -> list[FitResult]:
    """Fit and save all models concurrently.

    A clinic whose fit fails is logged and skipped, and keeps any previous model. Many clinics depend on a
    cluster, so its failure is raised. All parameters are validated before the first fit.
    """
    boosting_params = {
        spec.name: _validate_parameters(spec)
        for spec in specs
        if spec.parameters is not None
    }
    expanded_df = expand_rows_per_model(sample_df, specs)
    row_counts = dict(
        collect_small(
            aggregate(expanded_df.groupBy("model_name"), row_count="count(*)"), "models"
        )
    )
    encodings = fit_encodings(expanded_df, inputs)

    def train_model(spec: ModelSpec) -> FitResult:
        row_count = row_counts.get(spec.name, 0)
        if spec.parameters is None or row_count == 0:
            status = "no_settings" if spec.parameters is None else "no_rows"
            logger.warning("Model %s is not trained: %s", spec.name, status)
            return FitResult(spec, status, row_count)
        if boosting_params[spec.name] is None:
            return FitResult(spec, "failed", row_count)
        try:
            train_df = sample_df.filter(is_one_of("clinic", spec.clinics))
            model = fit_trees(
                train_df,
                row_count,
                encodings[spec.name],
                boosting_params[spec.name],
                seed,
            )
        except Exception:
            if spec.is_cluster:
                raise
            logger.exception("Model %s could not be trained", spec.name)
            return FitResult(spec, "failed", row_count)
        store.save(spec.name, model)
        return FitResult(spec, "trained", row_count, model)

    return run_concurrently(
        sample_df.sparkSession, [partial(train_model, spec) for spec in specs]
    )


def score_with_models(
    rows: DataFrame,
    assignments: Sequence[tuple[str, RiskModel | None, Sequence[str]]],
    routing_col: str = "clinic",
) -> DataFrame:
    """Score each row with the model assigned to its ``routing_col`` value. A missing model produces null scores."""

    def score_subset(
        name: str | None, model: RiskModel | None, values: Sequence[str]
    ) -> DataFrame:
        subset_df = with_columns(
            rows.filter(is_one_of(routing_col, values)),
            model_name=f"string({literal(name)})",
        )
        return (
            model.score(subset_df)
            if model
            else with_columns(subset_df, score="double(NULL)", prediction="int(NULL)")
        )

    return reduce(
        DataFrame.unionByName,
        (score_subset(*item) for item in assignments),
        score_subset(None, None, ()),
    )


def rescore(rows: DataFrame, store: ModelStore) -> DataFrame:
    """Score each row with the stored model identified by its ``model_name``."""
    names = [
        row.model_name
        for row in collect_small(rows.select("model_name").distinct(), "models")
    ]
    return score_with_models(
        rows,
        [(name, model, [name]) for name, model in zip(names, store.load_all(names))],
        "model_name",
    )


def score_by_clinic(
    rows: DataFrame, specs: Sequence[ModelSpec], store: ModelStore
) -> DataFrame:
    """Score each row with the stored model assigned to its clinic. Rows from inactive clinics are dropped."""
    is_active = is_one_of(
        "clinic", [clinic for spec in specs for clinic in spec.scores]
    )
    clinics_to_score = {
        row.clinic
        for row in collect_small(
            rows.filter(is_active).select("clinic").distinct(), "clinics"
        )
    }
    required_specs = [
        spec for spec in specs if clinics_to_score.intersection(spec.scores)
    ]
    models = store.load_all([spec.name for spec in required_specs])
    for spec, model in zip(required_specs, models):
        if model is None:
            logger.warning(
                "Model %s is missing, so %s gets no scores",
                spec.name,
                ", ".join(spec.scores),
            )
    return score_with_models(
        rows,
        [
            (spec.name, model, spec.scores)
            for spec, model in zip(required_specs, models)
        ],
    )
