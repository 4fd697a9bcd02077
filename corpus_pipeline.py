"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. All stages except the
last preserve the input columns, regardless of their names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.expressions import with_columns
from turnout.llm.decontamination import drop_contaminated
from turnout.llm.pii import fit_detector, made_up_examples
from turnout.llm.queries import (
    train_language_identifier,
    build_packing_plan,
    read_table,
)
from turnout.llm.simhash import drop_near_duplicates
from turnout.runtime import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in the input."""
    return train_language_identifier(docs).keep_identified(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Duplicate rows collapse to one row, and all blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. All rows are kept; null text stays null."""
    redacted_df = fit_detector(made_up_examples(spark)).redact(docs)
    return (
        with_columns(redacted_df, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a training sequence and offset. Null text is encoded as a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
