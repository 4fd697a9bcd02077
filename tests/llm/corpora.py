"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = (
    "address",
    "component_id",
    "content",
    "count",
    "doc",
    "exception",
    "fingerprint",
    "found",
    "hit",
    "leak",
    "part",
    "payload",
    "position",
    "row_id",
    "score",
    "shard",
    "size",
    "span",
    "spans",
    "start",
    "turn",
    "verdict",
    "words",
)
LONG_ID, REPEATED_ID = 5, 6


def generate_words(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate reproducible random words of 3 to 8 characters."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def replace_words(words: list[str], *indices: int) -> list[str]:
    """Return a copy of ``words`` with a suffix appended to the words at the given indices."""
    return [
        f"{word}x{index}" if index in indices else word
        for index, word in enumerate(words)
    ]


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER))


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | list[str] | None],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame from texts or word lists, with sequential IDs starting at 0."""
    rows = enumerate(
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return frame(spark, rows, "doc_id long, text string").repartition(
        num_partitions, "doc_id"
    )


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ten edge-case documents.

    Covers null IDs, texts and labels; blank, very long and invalid UTF-8 texts; a duplicate row; and
    conflicting column names.
    """
    duplicate_row = (REPEATED_ID, " ".join(generate_words(2, 80)), "en")
    rows = [
        (1, None, "en"),
        (2, "", None),
        (3, " \t\r\n", "en"),
        (4, "12 34 !?", "de"),
        (LONG_ID, " ".join(generate_words(1, 200_000)), "en"),
        duplicate_row,
        duplicate_row,
        (None, " ".join(generate_words(3, 60)), None),
        (-(2**63), "É😀 " + "z" * 100_000, "fr"),
    ]
    invalid_utf8_df = spark.sql(
        "SELECT 7L, concat('bad ', string(X'C328FF'), ' bytes'), 'en'"
    )
    docs = frame(spark, rows, "doc_id long, text string, lang string").union(
        invalid_utf8_df
    )
    return docs.selectExpr(
        "*", *(f"'kept' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    ).coalesce(2)
