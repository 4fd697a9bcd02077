"""Strict parsing of JSON objects with Spark's built-in parser.

By default, ``from_json`` coerces unquoted numbers to strings, even though an unquoted patient ID has
lost its leading zeros, and it ignores content after the first value. To distinguish strings from other
values, every quoted string is first prefixed with a marker. To detect trailing content, the input is
parsed as the first element of a two-element array that must end with an unmarked sentinel.
"""

from __future__ import annotations

from collections.abc import Mapping

from turnout.functions.expressions import let

_STRING_MARKER = "_"
_QUOTED_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# Pattern that a raw value must match to be cast to each non-string type.
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": rf"(?:[-\d].*|{_STRING_MARKER}(?:NaN|-?Infinity))",
    "date": rf"{_STRING_MARKER}[-+]?\d{{4,}}-\d\d-\d\d",
    "timestamp_ntz": rf"{_STRING_MARKER}[-+]?\d{{4,}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?",
}


def parse_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse JSON into a struct of raw values, which are all null unless the input is exactly one JSON object.

    Each field is declared as ``string`` or ``array<string>``; use :func:`read_as` to cast a value to its target type.
    """
    marked_json = f"""regexp_replace({text}, r'{_QUOTED_STRING_PATTERN}', '"{_STRING_MARKER}$1"')"""
    fields_ddl = ", ".join(
        f"{_STRING_MARKER}{name} {dtype}" for name, dtype in fields.items()
    )
    parsed = f"""from_json(
        concat('[', {marked_json}, ', {{"sentinel": true}}]'), 'array<struct<{fields_ddl}, sentinel boolean>>', {_OPTIONS})"""
    values = ", ".join(f"parsed[0].{_STRING_MARKER}{name} AS {name}" for name in fields)
    return let(
        "parsed",
        parsed,
        f"IF(size(parsed) = 2 AND get(parsed, 1).sentinel, struct({values}), NULL)",
    )


def read_as(value: str, dtype: str) -> str:
    """Cast a raw value to ``dtype``, returning null if its JSON type or format does not match."""
    text = f"IF(startswith({value}, '{_STRING_MARKER}'), substring({value}, {len(_STRING_MARKER) + 1}), NULL)"
    if dtype == "string":
        return text
    return rf"IF({value} RLIKE r'\A{_TYPE_PATTERNS[dtype]}\z', try_cast(coalesce({text}, {value}) AS {dtype}), NULL)"
