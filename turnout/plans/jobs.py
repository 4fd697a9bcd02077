"""Jobs of the reminder service. Jobs exchange data through persisted outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.call_calendar import get_call_window
from turnout.functions.expressions import (
    parse_column_types,
    create_literal_df,
    with_columns,
)
from turnout.models.portfolio import (
    FitResult,
    model_specs,
    score_by_clinic,
    train_models,
)
from turnout.models.risk_model import ModelStore, balance_labels
from turnout.operators.context import postcode_dimension
from turnout.operators.sampling import cap_rows_per_patient
from turnout.operators.selection import call_list, backtest_selection
from turnout.operators.slots import SLOT_KEY
from turnout.operators.suppression import unreadable_documents
from turnout.plans import stages
from turnout.runtime import materialize
from turnout.settings import DateRange, Settings
from turnout.sources.readers import Sources
from turnout.sources.tables import (
    AppendOnlyTable,
    PartitionedTable,
    OverwriteTable,
    VersionedTable,
)

logger = logging.getLogger(__name__)

PREDICTIONS_SCHEMA = """
    patient_id string, slot_ts timestamp_ntz, run_date date, appointment_id bigint, slot_date date, clinic string,
    model_name string, score double, prediction int, per_clinic_arm int, chance double, listed int, called int,
    by_call_centre int"""
# Schema for the default model inputs. Each daily partition is written with the inputs its run used.
INPUTS_SCHEMA = """
    run_date date, patient_id string, slot_ts timestamp_ntz, appointment_id bigint, slot_date date, clinic string,
    distance_m double, age double, appts_that_day bigint, median_minutes_early double, lead_days int,
    days_since_show double, appt_patient_moves bigint, prior_absences bigint, prior_patient_moves bigint,
    prior_shows bigint, days_since_absence double, previous_outcome string, weekday string, month_name string,
    consult_type string"""
BASELINE_SCHEMA = """
    run_date date, patient_id string, slot_ts timestamp_ntz, appointment_id bigint, slot_date date, clinic string,
    score double"""
ALL_CLINICS_COLUMNS = (
    *SLOT_KEY,
    "appointment_id",
    "slot_date",
    "clinic",
    "agenda",
    "label",
)
_LOGGED_IDS = 1_000


@dataclass(frozen=True)
class Outputs:
    """The output tables and model store that the jobs write to."""

    train: OverwriteTable
    holdout: OverwriteTable
    all_clinics: OverwriteTable
    postcodes: OverwriteTable
    backtest: OverwriteTable
    predictions: AppendOnlyTable
    prediction_inputs: AppendOnlyTable
    baseline_predictions: AppendOnlyTable
    unreadable_opt_outs: AppendOnlyTable
    models: ModelStore

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Outputs:
        """Create file-based outputs under one folder."""

        def create_daily_table(name: str, schema: str) -> PartitionedTable:
            return PartitionedTable(spark, f"{folder}/{name}", schema, "run_date")

        return cls(
            train=VersionedTable(spark, f"{folder}/train"),
            holdout=VersionedTable(spark, f"{folder}/holdout"),
            all_clinics=VersionedTable(spark, f"{folder}/all_clinics"),
            postcodes=VersionedTable(spark, f"{folder}/postcodes"),
            backtest=VersionedTable(spark, f"{folder}/backtest"),
            predictions=create_daily_table("predictions", PREDICTIONS_SCHEMA),
            prediction_inputs=create_daily_table("prediction_inputs", INPUTS_SCHEMA),
            baseline_predictions=create_daily_table(
                "baseline_predictions", BASELINE_SCHEMA
            ),
            unreadable_opt_outs=create_daily_table(
                "unreadable_opt_outs", "run_date date, document_id string"
            ),
            models=ModelStore(spark, f"{folder}/models"),
        )


@dataclass(frozen=True)
class JobResult:
    """The result of a job run. Its status is 'done', 'empty', 'already_done' or 'unknown_mode'."""

    status: str
    rows_written: int = 0
    models_written: int = 0

    @classmethod
    def after_writing(cls, rows: int = 0, models: int = 0) -> JobResult:
        """Create the result for a completed job, with status 'empty' if nothing was written."""
        return cls("done" if rows or models else "empty", rows, models)


def _build_dataset(
    sources: Sources,
    outputs: Outputs,
    settings: Settings,
    period: DateRange,
    described_by: tuple[str, ...] = stages.DATASET_COLUMNS,
) -> DataFrame:
    postcodes = outputs.postcodes.read() if outputs.postcodes.exists() else None
    return stages.build_dataset(sources, settings, period, postcodes, described_by)


def _score_rows(rows: DataFrame, sources: Sources, outputs: Outputs) -> DataFrame:
    return score_by_clinic(
        rows,
        model_specs(sources["clinic_settings"], sources["model_settings"]),
        outputs.models,
    )


def refresh_postcodes(
    sources: Sources, outputs: Outputs, settings: Settings
) -> JobResult:
    """Write the postcode dimension, which later jobs use instead of the address points."""
    return JobResult.after_writing(
        outputs.postcodes.replace(postcode_dimension(sources["postcodes"]))
    )


def create_train(sources: Sources, outputs: Outputs, settings: Settings) -> JobResult:
    """Overwrite the training table, unless the period has no rows."""
    train_df = _build_dataset(sources, outputs, settings, settings.train_range)
    return JobResult.after_writing(outputs.train.replace(train_df))


def create_holdout(sources: Sources, outputs: Outputs, settings: Settings) -> JobResult:
    """Overwrite the holdout table, unless the period has no rows."""
    holdout_df = _build_dataset(sources, outputs, settings, settings.holdout_range)
    return JobResult.after_writing(outputs.holdout.replace(holdout_df))


def create_all_clinics(
    sources: Sources, outputs: Outputs, settings: Settings
) -> JobResult:
    """Overwrite a second training table for use with ``any_clinic``; ``agenda`` distinguishes unserved clinics."""
    all_clinics_df = _build_dataset(
        sources, outputs, settings, settings.train_range, ALL_CLINICS_COLUMNS
    )
    return JobResult.after_writing(outputs.all_clinics.replace(all_clinics_df))


def draw_training_sample(train_df: DataFrame, settings: Settings) -> DataFrame:
    """Sample labelled rows for model training, once for all clinics."""
    labelled_df = train_df.filter("label IS NOT NULL")
    sample_df = materialize(
        cap_rows_per_patient(labelled_df, settings.rows_per_patient, settings.seed)
    )
    return balance_labels(sample_df) if settings.balance_labels else sample_df


def fit_and_store(
    sample_df: DataFrame, sources: Sources, outputs: Outputs, settings: Settings
) -> list[FitResult]:
    """Fit and save every model defined in the settings tables, using the given training sample."""
    specs = model_specs(sources["clinic_settings"], sources["model_settings"])
    return train_models(
        sample_df, specs, settings.inputs, outputs.models, settings.seed
    )


def train(sources: Sources, outputs: Outputs, settings: Settings) -> JobResult:
    """Train and save all models from the stored training table."""
    if not outputs.train.exists():
        logger.warning("There is no training table to learn from")
        return JobResult("empty")
    fit_results = fit_and_store(
        draw_training_sample(outputs.train.read(), settings), sources, outputs, settings
    )
    return JobResult.after_writing(
        models=sum(result.model is not None for result in fit_results)
    )


def backtest(sources: Sources, outputs: Outputs, settings: Settings) -> JobResult:
    """Backtest daily call list selection on the holdout table with the saved models, and write the results."""
    if not outputs.holdout.exists():
        logger.warning("There is no holdout table to replay")
        return JobResult("empty")
    scored_df = _score_rows(outputs.holdout.read(), sources, outputs).filter(
        "score IS NOT NULL"
    )
    predictions = scored_df.selectExpr(
        *stages.DATASET_COLUMNS, "model_name", "score", "prediction"
    )
    return JobResult.after_writing(
        outputs.backtest.replace(backtest_selection(predictions, settings.listing))
    )


def report_unreadable_opt_outs(
    documents: DataFrame, outputs: Outputs, run_date: date
) -> None:
    """Write the IDs of any unparseable opt-out documents to the run date's partition and log a warning."""
    unreadable_df = unreadable_documents(documents).selectExpr(
        "string(document_id) AS document_id"
    )
    example_ids = sorted(row.document_id for row in unreadable_df.take(_LOGGED_IDS))
    if example_ids:
        outputs.unreadable_opt_outs.append(run_date, unreadable_df)
        logger.warning(
            "Patients in unreadable opt-out documents may be phoned; see unreadable_opt_outs: %s",
            example_ids,
        )


def _append_once_per_day(
    table: AppendOnlyTable,
    settings: Settings,
    build_df: Callable[[DateRange], DataFrame],
) -> JobResult:
    if table.has(settings.run_date):
        logger.info("The predictions of %s are stored already", settings.run_date)
        return JobResult("already_done")
    call_window = get_call_window(settings.run_date, settings.call_period_days)
    if call_window is None:
        logger.info("Nobody is phoned at the weekend")
        return JobResult("empty")
    return JobResult.after_writing(
        table.append(settings.run_date, build_df(call_window))
    )


def predict(sources: Sources, outputs: Outputs, settings: Settings) -> JobResult:
    """Append the run date's call list, scored by the saved models.

    Suppressed patients are removed before ranking, so they do not count towards the quota. The day's inputs are written
    first and the list is built from them, so both tables stay consistent even if the job stops between the writes.
    """

    def build_call_list(call_window: DateRange) -> DataFrame:
        inputs_table = outputs.prediction_inputs
        run_date = settings.run_date
        if not inputs_table.has(run_date):
            report_unreadable_opt_outs(sources["opt_out_documents"], outputs, run_date)
            served_slots = _build_dataset(
                sources, outputs, settings, call_window
            ).filter("clinic IS NOT NULL")
            if not inputs_table.append(
                run_date,
                stages.filter_callable_slots(served_slots, sources, settings).drop(
                    "label"
                ),
            ):
                return create_literal_df(sources.spark, [], PREDICTIONS_SCHEMA)
        inputs_df = with_columns(inputs_table.read_part(run_date), label="int(NULL)")
        call_list_df = call_list(
            _score_rows(inputs_df, sources, outputs), settings.listing
        )
        return call_list_df.selectExpr(*parse_column_types(PREDICTIONS_SCHEMA))

    return _append_once_per_day(outputs.predictions, settings, build_call_list)


def predict_baseline(
    sources: Sources, outputs: Outputs, settings: Settings
) -> JobResult:
    """Append the run date's callable slots, scored by the patient's historical no-show rate instead of a model."""

    def build_baseline_predictions(call_window: DateRange) -> DataFrame:
        return stages.rate_scored_calls(sources, settings).selectExpr(
            *parse_column_types(BASELINE_SCHEMA)
        )

    return _append_once_per_day(
        outputs.baseline_predictions, settings, build_baseline_predictions
    )
