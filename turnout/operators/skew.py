"""Detect heavy keys that are too large for one task, and mitigate the resulting skew in windows and joins.

Heavy keys are detected from a small sample. The sample only affects partitioning: a key produces the
same result whether or not it is treated as heavy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import aggregate, is_one_of, with_columns
from turnout.operators.groups import WindowGroups, SplitWindowGroups
from turnout.runtime import materialize, get_shuffle_partitions, materialize_as_parquet

HEAVY_KEY_ROWS_SETTING = "spark.turnout.heavyKeyRows"
ROWS_PER_TASK_SETTING = "spark.turnout.rowsPerTask"
_DEFAULT_HEAVY_KEY_ROWS = 100_000
_DEFAULT_ROWS_PER_TASK = 600_000
_SAMPLED_ROWS_PER_HEAVY_KEY = 50
# Any key outside the top 10,000 accounts for less than 0.01% of the rows.
_MAX_HEAVY_KEYS = 10_000

Step = Callable[[DataFrame, WindowGroups], DataFrame]


def estimate_sort_partitions(materialized_df: DataFrame) -> int | None:
    """Estimate the partition count to sort a materialized table in memory, or return None if the default suffices.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed size. A task
    with too many rows spills all of them again for each sort order that its windows require.
    """
    spark = materialized_df.sparkSession
    required_partitions = math.ceil(
        materialized_df.count()
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    return (
        max(required_partitions, shuffle_partitions)
        if required_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


@dataclass(frozen=True)
class KeyProfile:
    """Skew profile of a key column: heavy key hashes and, for large tables, a shuffle partition count (``tasks``)."""

    key: str
    heavy: tuple[int, ...] = ()
    tasks: int | None = None

    @property
    def is_heavy(self) -> str:
        """SQL predicate that matches rows with a heavy key."""
        return is_one_of(f"xxhash64({self.key})", self.heavy)

    def apply(self, df: DataFrame, *steps: Step) -> DataFrame:
        """Apply per-key transformation steps to the profiled table or one derived from it.

        Without heavy keys, this is lazy and needs a single shuffle. Otherwise the table is materialized and read
        twice, once for non-heavy keys and once for heavy keys, so pass only the required columns.
        """
        return self.apply_to_stored(
            materialize_as_parquet(df) if self.heavy else df, *steps
        )

    def apply_to_stored(self, materialized_df: DataFrame, *steps: Step) -> DataFrame:
        """Apply all steps, using one shuffle for non-heavy keys and splitting heavy keys across partitions."""
        if not self.heavy:
            return self.apply_to_ordinary(materialized_df, *steps)
        non_heavy_df = self.apply_to_ordinary(
            materialized_df.filter(f"NOT {self.is_heavy}"), *steps
        )
        return non_heavy_df.unionByName(
            _apply_steps(
                materialized_df.filter(self.is_heavy),
                SplitWindowGroups((self.key,)),
                steps,
            )
        )

    def apply_to_ordinary(self, df: DataFrame, *steps: Step) -> DataFrame:
        """Apply all steps in one shuffle to a DataFrame that has no heavy keys."""
        return _apply_steps(self._by_key(df), WindowGroups((self.key,)), steps)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key so windows over bounded subgroups share one shuffle, unless there are heavy keys."""
        return df if self.heavy else self._by_key(df)

    def join(
        self, df: DataFrame, lookup: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Join a lookup table with one row per key, salting heavy keys by an expression that varies within them."""
        if not self.heavy:
            # The left side is shuffled to match the lookup's partitioning, unless the lookup is broadcast.
            return df.join(
                self._by_key(lookup) if self.tasks else lookup, self.key, how
            )
        salt_count_expr = (
            f"IF({self.is_heavy}, {get_shuffle_partitions(df.sparkSession)}, 1)"
        )
        salted_df = with_columns(
            df, _salt=f"int(pmod(xxhash64({spread_by}), {salt_count_expr}))"
        )
        replicated_lookup = with_columns(
            lookup, _salt=f"explode(sequence(0, {salt_count_expr} - 1))"
        )
        return salted_df.join(replicated_lookup, [self.key, "_salt"], how).drop("_salt")

    def _by_key(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.tasks, self.key)
            if self.tasks
            else df.repartition(self.key)
        )


def profile_keys(
    df: DataFrame, keys: Sequence[str], copies_once: bool = False
) -> list[KeyProfile]:
    """Detect the heavy values of each key column in a single pass over those columns.

    A value is heavy if its row count exceeds both ``spark.turnout.heavyKeyRows`` and the average per shuffle
    partition. With ``copies_once``, the sample is deduplicated so that duplicate rows do not make a key heavy.
    """
    spark = df.sparkSession
    heavy_key_threshold = int(
        spark.conf.get(HEAVY_KEY_ROWS_SETTING, str(_DEFAULT_HEAVY_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / heavy_key_threshold)
    hash_exprs = ", ".join(f"xxhash64({key})" for key in keys)
    sample = df.sample(fraction, seed=0)
    if copies_once:
        sample = sample.distinct()
    # The extra null is counted for every sampled row, so the largest count is the sample size.
    hashed = sample.selectExpr(
        f"posexplode(array({hash_exprs}, NULL)) AS (key_no, key_hash)"
    )
    counts = aggregate(hashed.groupBy("key_no", "key_hash"), sampled="count(*)")
    sorted_counts = counts.filter(
        f"sampled > {fraction * heavy_key_threshold}"
    ).orderBy(F.desc("sampled"))
    candidates = sorted_counts.take(_MAX_HEAVY_KEYS * len(keys))
    shuffle_partitions = get_shuffle_partitions(spark)
    heavy_keys = [
        row
        for row in candidates
        if row.sampled * shuffle_partitions > candidates[0].sampled
    ]
    return [
        KeyProfile(
            key, tuple(row.key_hash for row in heavy_keys if row.key_no == key_index)
        )
        for key_index, key in enumerate(keys)
    ]


def _apply_steps(
    df: DataFrame, groups: WindowGroups, steps: Sequence[Step]
) -> DataFrame:
    for step in steps:
        df = step(df, groups)
    return df


def apply_per_key(df: DataFrame, key: str, *steps: Step) -> DataFrame:
    """Materialize a DataFrame, detect its heavy keys and apply the steps per key."""
    materialized_df = materialize(df)
    [profile] = profile_keys(materialized_df, [key])
    return profile.apply_to_stored(materialized_df, *steps)


class LogProfile(NamedTuple):
    """Skew profiles for the key columns of a change log, also used for the slots derived from it."""

    appointments: KeyProfile
    patients: KeyProfile
    postcodes: KeyProfile

    @classmethod
    def of(cls, change_log: DataFrame) -> LogProfile:
        """Profile a sample of a raw or cleaned change log. Empty strings are treated as null, as in cleaning."""
        keys_df = change_log.selectExpr(
            "seq",
            "appointment_id",
            "nullif(patient_id, '') AS patient_id",
            "nullif(postcode, '') AS postcode",
        )
        return cls(
            *profile_keys(
                keys_df, ["appointment_id", "patient_id", "postcode"], copies_once=True
            )
        )

    def spread_over(self, tasks: int | None) -> LogProfile:
        """Return a copy with the shuffle partition count set for the appointment and patient keys."""
        return self._replace(
            appointments=replace(self.appointments, tasks=tasks),
            patients=replace(self.patients, tasks=tasks),
        )
