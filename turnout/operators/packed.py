"""Pack wide rows to reduce shuffle size, and unpack them losslessly afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions.expressions import with_columns

_SEPARATOR = "chr(31)"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


class PackedTable:
    """A table whose ``rows`` have the string columns concatenated into one and the ``derived`` columns dropped.

    In a shuffle even a one-character string takes 16 bytes. Rows whose strings would not round-trip fall back to
    an array. The ``key`` column is unchanged, and each derived column is a SQL expression over the other columns.
    """

    def __init__(self, df: DataFrame, key: str, **derived: str) -> None:
        self._columns, self._derived = df.columns, derived
        self._texts = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name not in (key, *derived)
        ]
        self.rows = df.drop(*derived)
        if string_cols := list(map(_quote_identifier, self._texts)):
            cols_sql = ", ".join(string_cols)
            coalesced_sql = ", ".join(f"coalesce({col}, '')" for col in string_cols)
            concat_expr = f"concat_ws({_SEPARATOR}, {coalesced_sql})"
            conditions = [
                f"is_valid_utf8({concat_expr})",
                f"NOT contains(concat_ws('', {cols_sql}), {_SEPARATOR})",
            ]
            can_round_trip = " AND ".join(
                [*conditions, *(f"NOT {col} <=> ''" for col in string_cols)]
            )
            packed_cols = {
                "_joined": f"IF({can_round_trip}, {concat_expr}, NULL)",
                "_apart": f"IF({can_round_trip}, NULL, array({cols_sql}))",
            }
            self.rows = with_columns(self.rows, **packed_cols).drop(*self._texts)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the original columns for any subset of the packed rows."""
        string_exprs = (
            f"coalesce(_apart[{index}], nullif(_parts[{index}], '')) AS {_quote_identifier(name)}"
            for index, name in enumerate(self._texts)
        )
        if self._texts:
            df = with_columns(df, _parts=f"split(_joined, {_SEPARATOR})").selectExpr(
                "*", *string_exprs
            )
        return with_columns(df, **self._derived).selectExpr(
            *map(_quote_identifier, self._columns)
        )
