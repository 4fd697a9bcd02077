"""Join helpers for skewed keys and large text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import create_literal_df, with_columns
from turnout.llm.common.texts import select_texts_with_id
from turnout.runtime import broadcast_if_small, get_shuffle_partitions

_SAMPLES_PER_TASK = 100
_MIN_ROWS_PER_TASK = 200


def _estimate_salt_counts(df: DataFrame, join_key: str) -> list[tuple[int, int]]:
    """Return the hash and estimated salt count of each skewed key.

    A key is skewed if it has more than one task's share of the rows, so there are fewer skewed keys than tasks.
    """
    rows_per_task = max(
        df.count() / get_shuffle_partitions(df.sparkSession), _MIN_ROWS_PER_TASK
    )
    sample = df.selectExpr(f"xxhash64({join_key}) AS key_hash").sample(
        _SAMPLES_PER_TASK / rows_per_task, seed=0
    )
    skewed_keys = (
        sample.groupBy("key_hash").count().filter(f"count > {_SAMPLES_PER_TASK}")
    )
    key_counts = skewed_keys.take(get_shuffle_partitions(df.sparkSession))
    return [
        (key_hash, sample_count // _SAMPLES_PER_TASK + 1)
        for key_hash, sample_count in key_counts
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized DataFrame to a lookup table with few rows per key.

    Each skewed key is salted in proportion to its row count.
    """
    salt_counts = _estimate_salt_counts(df, join_key)
    if not salt_counts:
        return df.join(lookup_df, join_key, how)

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        salts = F.broadcast(
            create_literal_df(df.sparkSession, salt_counts, "key_hash long, salts int")
        )
        joined = input_df.join(
            salts, F.expr(f"xxhash64({join_key}) = key_hash"), "left"
        ).fillna({"salts": 1})
        return with_columns(joined, salt=salt_expr).drop("key_hash", "salts")

    salted = add_salt(df, f"int(pmod(xxhash64({spread_by}), salts))")
    return salted.join(
        add_salt(lookup_df, "explode(sequence(0, salts - 1))"), [join_key, "salt"], how
    ).drop("salt")


def get_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one text for each document listed in the single-column DataFrame ``ids``.

    If ``ids`` is small enough to broadcast, unmatched texts are never shuffled. Rows with the same ID
    are deduplicated by taking ``max(text)``.
    """
    matched = select_texts_with_id(docs).join(
        broadcast_if_small(ids.toDF("doc_id").distinct()), "doc_id", "left_semi"
    )
    return (
        matched.repartition("doc_id")
        .groupBy("doc_id")
        .agg({"text": "max"})
        .toDF(*ids.columns, "text")
    )
