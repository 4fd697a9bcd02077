"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnout.sources.schemas import SCHEMAS

parse_timestamp = datetime.fromisoformat
day = date.fromisoformat


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def track_materialized_dataframes(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[DataFrame]:
    """Return a list that records every DataFrame subsequently checkpointed or written as Parquet."""
    materialized_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: materialized_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: materialized_dfs.append(df) or original_write(df)),
    )
    return materialized_dfs


def plan_text(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame, where `schema` is a DDL string or the name of a source table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_sources(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all source tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts. Uses Arrow so the local time zone does not affect wall-clock timestamps."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str, order_by: str) -> list:
    """Collect the values of one column, sorted by the `order_by` column."""
    return [
        row[name] for row in sorted(collect_records(df), key=lambda row: row[order_by])
    ]


def index_rows_by(rows: Iterable[dict], *key_cols: str) -> dict:
    """Index rows by a single column or a composite key."""
    return {itemgetter(*key_cols)(row): row for row in rows}


def group_rows_by(rows: Iterable[dict], *key_cols: str) -> dict[object, list[dict]]:
    """Group rows by a single column or a composite key."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_cols)(row)].append(row)
    return groups


def query_duckdb(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(statement)
        column_names = [description[0] for description in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(found)
            and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(found: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal within floating-point tolerance. Row order is ignored; column order must match."""
    assert len(found) == len(expected)
    for found_row, expected_row in zip(
        sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(found_row) == list(expected_row)
        assert all(
            map(_values_match, found_row.values(), expected_row.values())
        ), f"\n{found_row}\n{expected_row}"
