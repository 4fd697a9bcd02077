"""Single entry point for all jobs, configured by a JSON settings file."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

from turnout.plans import jobs
from turnout.plans.environments import open_outputs, open_sources
from turnout.plans.jobs import JobResult
from turnout.settings import Settings

logger = logging.getLogger(__name__)

MODE_VARIABLE = "MODUS"
DEFAULT_ENVIRONMENT = "development"
JOBS = {
    "create_train": jobs.create_train,
    "create_holdout": jobs.create_holdout,
    "create_all_clinics": jobs.create_all_clinics,
    "train": jobs.train,
    "backtest": jobs.backtest,
    "voorspel": jobs.predict,
    "predict": jobs.predict,
    "predict_baseline": jobs.predict_baseline,
    "refresh_postcodes": jobs.refresh_postcodes,
}


def run(
    spark: SparkSession,
    settings_path: str,
    env_vars: Mapping[str, str] = os.environ,
    **overrides: object,
) -> tuple[str, JobResult]:
    """Run the job for the configured mode, and return the mode and the job result.

    The ``MODUS`` environment variable overrides the file's mode, and keyword arguments override both.
    """
    config = json.loads(spark.read.text(settings_path, wholetext=True).first().value)
    if env_vars.get(MODE_VARIABLE):
        config["mode"] = env_vars[MODE_VARIABLE]
    config |= overrides

    mode = config.pop("mode")
    if mode not in JOBS:
        logger.warning("Unknown mode %r; choose one of %s", mode, ", ".join(JOBS))
        return mode, JobResult("unknown_mode")
    environment = config.pop("environments")[
        config.pop("environment", DEFAULT_ENVIRONMENT)
    ]
    settings = Settings.from_mapping(config)
    logger.info("Running %s for %s", mode, settings.run_date)
    sources = open_sources(spark, environment["sources"])
    outputs = open_outputs(spark, environment["outputs"])
    return mode, JOBS[mode](sources, outputs, settings)
