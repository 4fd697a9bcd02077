"""Queries that build and preprocess the training and holdout tables."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from turnout.models import encoding, inspection
from turnout.operators.slots import SLOT_KEY
from turnout.plans import jobs
from turnout.plans.experiment import LABELLED, Experiment
from turnout.queries import DEFAULT_SETTINGS
from turnout.settings import Settings

ALL_CLINICS_SETTINGS = Path(__file__).with_name("all_clinics.json")


def create_train_set(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the labelled training table from the raw change log, write it and read it back."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    return experiment.rebuild(jobs.create_train, experiment.outputs.train)


def create_holdout_set(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the out-of-time holdout table from the raw change log, write it and read it back."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    return experiment.rebuild(jobs.create_holdout, experiment.outputs.holdout)


def create_all_clinics_set(
    spark: SparkSession,
    data_dir: str,
    settings_file: str | Path = ALL_CLINICS_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a second training table, by default hospital-wide and with a slot's own reschedule excluded from its features."""
    settings = Settings.from_mapping(json.loads(Path(settings_file).read_text()))
    experiment = Experiment(spark, data_dir, settings, output_dir)
    return experiment.rebuild(
        jobs.create_all_clinics,
        experiment.outputs.all_clinics,
        jobs.ALL_CLINICS_COLUMNS,
    )


def input_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure each feature's drift between the training and holdout periods, per clinic."""
    experiment = Experiment(spark, data_dir, settings, output_dir)
    return inspection.input_drift(
        *experiment.with_holdout(lambda: experiment.train_set), settings.inputs
    )


def cap_rows_per_patient(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training sample, capped at ten rows per patient so that frequent visitors do not dominate."""
    sample = Experiment(spark, data_dir, settings).sample
    return sample.selectExpr(
        *SLOT_KEY, "appointment_id", "clinic", "label", "patient_rows"
    )


def fit_numeric_scaling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact imputation value, centre and scale of each numeric feature in the training table."""
    labelled = create_train_set(spark, data_dir, settings).filter(LABELLED)
    numeric_columns, _ = encoding.split_inputs(labelled, settings.inputs)
    return encoding.numeric_scaling(labelled, numeric_columns)


def approx_input_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate quartiles of each numeric feature, for training tables too large to sort."""
    labelled = create_train_set(spark, data_dir, settings).filter(LABELLED)
    numeric_columns, _ = encoding.split_inputs(labelled, settings.inputs)
    return encoding.approx_quartiles(labelled, numeric_columns)


def fit_category_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the imputation value and one-hot columns of each categorical feature in the training table."""
    labelled = create_train_set(spark, data_dir, settings).filter(LABELLED)
    _, categorical_columns = encoding.split_inputs(labelled, settings.inputs)
    return encoding.category_levels(labelled, categorical_columns)


def assemble_input_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Encode the holdout rows as feature vectors, using only statistics from the training table."""
    experiment = Experiment(spark, data_dir, settings)
    encoder, holdout = experiment.with_holdout(
        lambda: encoding.fit_encoding(
            experiment.train_set.filter(LABELLED), settings.inputs
        )
    )
    return encoder.mark_rare(holdout).selectExpr(
        *SLOT_KEY, "label", f"{encoder.array} AS inputs"
    )
