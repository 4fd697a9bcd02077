"""Predefined queries over a directory of source tables.

Each takes a SparkSession and the directory, and returns a DataFrame. Those that depend on a run date or
other parameters also take :class:`~turnout.settings.Settings`. Queries that persist output write it
to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

from turnout.settings import Settings

# Default query settings. The run date is fixed so that results are reproducible.
DEFAULT_SETTINGS = Settings(run_date=date(2022, 6, 15))
