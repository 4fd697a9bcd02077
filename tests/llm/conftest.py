"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import make_edge_case_documents_df
from tests.support import configured, index_rows_by, collect_records
from turnout.llm.queries import read_table


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    return make_edge_case_documents_df(spark)


@pytest.fixture(scope="session")
def sample(spark: SparkSession, medium_dir: str) -> dict[int, dict]:
    """Return the sample documents keyed by ``doc_id``."""
    return index_rows_by(collect_records(read_table(spark, medium_dir)), "doc_id")


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
