"""Tests that packing and unpacking a PackedTable is lossless."""

from itertools import product

import pytest

from tests.support import assert_same_rows, frame, collect_records
from turnout.operators.packed import PackedTable

# Synthetic values: null, blank and ordinary strings, the delimiter, and deliberately invalid UTF-8.
TEXTS = (None, b"", b" ", b"F", "é😀".encode(), b"\x1f", b"a\x1fb", b"\xc3", b"\xa9")


def test_round_trip_preserves_arbitrary_strings_across_a_shuffle(spark):
    rows = [(f"{n}", *pair) for n, pair in enumerate(product(TEXTS, TEXTS))]
    binary_df = frame(spark, rows, "id string, a binary, b binary")
    input_df = binary_df.selectExpr(
        "string(a) AS `odd.name`", "id", "length(id) AS digits", "string(b) AS b"
    )
    packed = PackedTable(input_df, "id", digits="length(id)")
    unpacked_df = packed.unpack(packed.rows.repartition("id"))
    assert (
        set(packed.rows.columns) & set(input_df.columns) == {"id"}
        and unpacked_df.dtypes == input_df.dtypes
    )
    comparison_exprs = ("id", "digits", "binary(`odd.name`) AS a", "binary(b) AS b")
    assert_same_rows(
        collect_records(unpacked_df.selectExpr(*comparison_exprs)),
        collect_records(input_df.selectExpr(*comparison_exprs)),
    )


@pytest.mark.parametrize("columns", [["id"], ["id", "code"]])
def test_round_trip_with_zero_or_one_string_column(spark, columns):
    input_df = frame(spark, [(1, None), (2, ""), (3, "A")], "id long, code string")[
        columns
    ]
    packed = PackedTable(input_df, "id")
    assert_same_rows(
        collect_records(packed.unpack(packed.rows)), collect_records(input_df)
    )
