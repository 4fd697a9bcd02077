"""Helpers for writing DataFrame transformations with Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PLAIN_TEXT = re.compile(r"[\w ()-]*")


def literal(value: object) -> str:
    """Format a Python value as a SQL literal.

    Strings with quotes, escapes or other punctuation are hex-encoded to prevent SQL injection
    through values that come from data.
    """
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    raise TypeError(f"no SQL literal for {value!r}")


def is_one_of(value: str, choices: Iterable[object]) -> str:
    """Build an ``IN`` predicate over constants, or ``false`` if ``choices`` is empty."""
    literals = ", ".join(map(literal, choices))
    return f"{value} IN ({literals})" if literals else "false"


def flag(condition: str) -> str:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinity with null."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(grouped: GroupedData, **expressions: str) -> DataFrame:
    """Compute named aggregates, each given as a SQL expression."""
    return grouped.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in expressions.items())
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Apply a null-safe semi-join or anti-join on all columns of ``keys``."""
    condition = " AND ".join(
        f"candidate.{name} <=> sought.{name}" for name in keys.columns
    )
    return df.alias("candidate").join(keys.alias("sought"), F.expr(condition), how)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into a mapping of column name to data type."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
