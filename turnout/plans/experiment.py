"""Run the jobs end to end in one folder to experiment with data, settings and models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import cached_property, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.expressions import is_one_of
from turnout.models.portfolio import FitResult, ModelSpec, model_specs
from turnout.models.risk_model import BoostingParams, RiskModel, train_model
from turnout.operators.slots import SLOT_KEY
from turnout.plans import jobs, stages
from turnout.runtime import run_concurrently, new_scratch_path
from turnout.settings import Settings
from turnout.sources.readers import Sources
from turnout.sources.tables import OverwriteTable

Result = TypeVar("Result")
Job = Callable[[Sources, jobs.Outputs, Settings], jobs.JobResult]

LABELLED = "label IS NOT NULL"
POOLED_MODEL = "pooled"


class Experiment:
    """Datasets, models and predictions for one folder of source tables.

    Existing outputs are reused as is. Missing outputs are built and saved on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        output_dir: str | None = None,
    ) -> None:
        self.settings = settings
        self.sources = Sources.in_folder(spark, data_dir)
        self.outputs = jobs.Outputs.in_folder(
            spark, output_dir or new_scratch_path(spark, "experiment")
        )

    def rebuild(
        self,
        job: Job,
        table: OverwriteTable,
        columns: tuple[str, ...] = stages.DATASET_COLUMNS,
    ) -> DataFrame:
        """Run a job that overwrites a dataset and return its output, or an empty DataFrame if it wrote no rows."""
        if job(self.sources, self.outputs, self.settings).rows_written:
            return table.read()
        return stages.build_dataset(
            self.sources, self.settings, self.settings.train_range, described_by=columns
        ).limit(0)

    def _stored(self, job: Job, table: OverwriteTable) -> DataFrame:
        return table.read() if table.exists() else self.rebuild(job, table)

    @cached_property
    def train_set(self) -> DataFrame:
        """The stored training table."""
        return self._stored(jobs.create_train, self.outputs.train)

    @cached_property
    def holdout_set(self) -> DataFrame:
        """The stored holdout table."""
        return self._stored(jobs.create_holdout, self.outputs.holdout)

    @cached_property
    def sample(self) -> DataFrame:
        """The training sample used to fit models."""
        return jobs.draw_training_sample(self.train_set, self.settings)

    def fit_clinic_models(self) -> list[FitResult]:
        """Train and save the models for all clinics and clusters."""
        return jobs.fit_and_store(
            self.sample, self.sources, self.outputs, self.settings
        )

    def ensure_clinic_models(self) -> list[ModelSpec]:
        """Return the clinic and cluster model specs, training the models only if none of them has been saved."""
        specs = model_specs(
            self.sources["clinic_settings"], self.sources["model_settings"]
        )
        if not any(self.outputs.models.has(spec.name) for spec in specs):
            self.fit_clinic_models()
        return specs

    def fit_pooled_model(
        self,
        name: str = POOLED_MODEL,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> RiskModel | None:
        """Train one model on all clinics and save it as ``name``; return None if there are no training rows."""
        model = train_model(
            self.sample, self.settings.inputs, boosting_params, self.settings.seed
        )
        if model is not None:
            self.outputs.models.save(name, model)
        return model

    def pooled_model(
        self,
        name: str = POOLED_MODEL,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> RiskModel | None:
        """Load the pooled model for all clinics, training it first if none is saved as ``name``."""
        if not self.outputs.models.has(name):
            self.fit_pooled_model(name, boosting_params)
        return self.outputs.models.load(name)

    def predictions(self, *run_dates: date) -> DataFrame:
        """Return the stored call lists for the given run dates, generating any missing ones in order."""
        for run_date in run_dates:
            if not self.outputs.predictions.has(run_date):
                self.ensure_clinic_models()
                jobs.predict(
                    self.sources,
                    self.outputs,
                    replace(self.settings, run_date=run_date),
                )
        return self.outputs.predictions.read().filter(is_one_of("run_date", run_dates))

    def predictions_with_inputs(self, *run_dates: date) -> DataFrame:
        """Return the call lists for the given run dates, joined with the stored model inputs for each score."""
        predictions = self.predictions(*run_dates)
        inputs_table = self.outputs.prediction_inputs
        input_dfs = [
            inputs_table.read_part(run_date)
            for run_date in set(run_dates)
            if inputs_table.has(run_date)
        ] or [inputs_table.read()]
        join_keys = ["run_date", *SLOT_KEY]
        return predictions.join(
            reduce(
                DataFrame.union,
                (df.select(*join_keys, *self.settings.inputs) for df in input_dfs),
            ),
            join_keys,
        )

    def with_holdout(self, train_fn: Callable[[], Result]) -> tuple[Result, DataFrame]:
        """Run ``train_fn`` and build the holdout table concurrently, and return both results."""
        train_result, holdout_df = run_concurrently(
            self.sources.spark, [train_fn, lambda: self.holdout_set]
        )
        return train_result, holdout_df
