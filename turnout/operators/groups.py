"""Per-key window calculations that stay parallel when the data is skewed.

A window puts all rows of a key into one task. That works for a real patient, but not for a placeholder
patient ID or the single date of a daily run. Transformations are therefore written against
:class:`WindowGroups`, which has two implementations with identical results: plain windows, and
:class:`SplitWindowGroups` for hot keys. :mod:`turnout.operators.skew` routes rows between them::

    patients.fold(slots, ["slot_ts"], number=cumulative(count_of()), total=count_of(), before=lag_of("outcome"))
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from turnout.functions.clock import WeekdayLag
from turnout.functions.expressions import aggregate, flag, with_columns
from turnout.runtime import materialize

_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowAggregate:
    """A window function that supports partial aggregation. The frame defaults to the whole group."""

    function: str
    value: str
    frame: str = _ALL_ROWS_FRAME

    @property
    def aggregate(self) -> str:
        """The SQL function call, without an ``OVER`` clause."""
        return f"{self.function}({self.value})"

    def over(self, keys: Sequence[str], order_by: Sequence[str] = ()) -> str:
        """Build the SQL window expression."""
        order_clause = (
            f"ORDER BY {', '.join(order_by)} {self.frame}" if order_by else ""
        )
        window_expr = (
            f"{self.aggregate} OVER (PARTITION BY {', '.join(keys)} {order_clause})"
        )
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def signed(self, sign: str) -> WindowAggregate:
        """Exclude rows whose sign is 0. For sums, also subtract rows whose sign is -1."""
        value = (
            f"{sign} * ({self.value})"
            if self.function == "sum"
            else f"IF({sign} = 0, NULL, {self.value})"
        )
        return replace(self, value=value)

    def merge(self, left: str, right: str) -> str:
        """Build the expression that merges two partial aggregates."""
        return {"sum": "{} + {}", "max": "greatest({}, {})", "min": "least({}, {})"}[
            self.function
        ].format(left, right)


def sum_of(value: str) -> WindowAggregate:
    """Sum an integer expression, returning 0 for an empty frame."""
    return WindowAggregate("sum", value)


def count_of(condition: str = "true") -> WindowAggregate:
    """Count the rows that meet a condition."""
    return sum_of(flag(condition))


def max_of(value: str, where: str = "true") -> WindowAggregate:
    """Find the maximum value among the rows that meet a condition."""
    return WindowAggregate("max", f"IF({where}, {value}, NULL)")


def min_of(value: str, where: str = "true") -> WindowAggregate:
    """Find the minimum value among the rows that meet a condition."""
    return WindowAggregate("min", f"IF({where}, {value}, NULL)")


def cumulative(agg: WindowAggregate) -> WindowAggregate:
    """Restrict the frame to the rows up to and including the current row."""
    return replace(agg, frame=_CUMULATIVE_FRAME)


def over_preceding_rows(agg: WindowAggregate) -> WindowAggregate:
    """Restrict the frame to the rows before the current row."""
    return replace(agg, frame=_PRECEDING_ROWS_FRAME)


def lag_of(value: str) -> WindowAggregate:
    """Take a value from the previous row. The ordering must have no ties."""
    return WindowAggregate("lag", value, frame="")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark also applies this limit before the shuffle (a partial ``WindowGroupLimit``), so each
    input task emits at most one row per key, regardless of the number of duplicates.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(df, _rank=rank).filter("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class WindowGroups:
    """Per-key calculations implemented with plain window functions."""

    keys: tuple[str, ...]

    def within(self, *keys: str) -> WindowGroups:
        """Subdivide the groups by additional partition keys."""
        return replace(self, keys=self.keys + keys)

    def fold(
        self, df: DataFrame, order_by: Sequence[str] = (), **aggs: WindowAggregate
    ) -> DataFrame:
        """Add a column for each window aggregate. The ``order_by`` expressions must be ascending."""
        return with_columns(
            df, **{name: agg.over(self.keys, order_by) for name, agg in aggs.items()}
        )

    def as_of(
        self,
        df: DataFrame,
        clock: str,
        cutoff: str,
        days: int | None = None,
        **aggs: WindowAggregate,
    ) -> DataFrame:
        """For each row, aggregate the rows in its group whose ``clock`` is at or before the row's ``cutoff``.

        Each row is exploded into an event at ``clock`` and a lookup at ``cutoff``. The as-of join then
        needs only one sort, whereas an inequality join would compare all pairs of rows. Sums can be
        limited to the last ``days``: each event is then subtracted once it reaches that age.
        """
        if days is not None and any(agg.function != "sum" for agg in aggs.values()):
            raise ValueError("only sums can be limited in time")
        signs = (
            {clock: 1}
            if days is None
            else {clock: 1, f"{clock} + INTERVAL {days} DAYS": -1}
        )
        entries = ", ".join(
            f"struct({ts} AS _when, {sign} AS _sign)"
            for ts, sign in [*signs.items(), (cutoff, 0)]
        )
        event_aggs = {
            name: cumulative(agg.signed("_sign")) for name, agg in aggs.items()
        }
        aggregated = self.fold(
            df.selectExpr("*", f"inline(array({entries}))"),
            ["_when", "_sign = 0"],
            **event_aggs,
        )
        return aggregated.filter("_sign = 0").drop("_when", "_sign")

    def lagged(
        self,
        df: DataFrame,
        clock: str,
        aggs_by_lag: Mapping[WeekdayLag, Mapping[str, WindowAggregate]],
    ) -> DataFrame:
        """Like :meth:`as_of`, with cutoffs a whole number of days before the row's own ``clock`` value.

        The frames are expanding, so Spark updates them in constant time per row.
        """

        def build_when_clause(days: int, agg: WindowAggregate) -> str:
            frame = (
                f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{days}' DAY PRECEDING"
            )
            return (
                f"WHEN {days} THEN {replace(agg, frame=frame).over(self.keys, [clock])}"
            )

        columns = {
            name: f"CASE {lag.days(clock)} {' '.join(build_when_clause(days, agg) for days in set(lag.by_weekday))} END"
            for lag, aggs in aggs_by_lag.items()
            for name, agg in aggs.items()
        }
        return with_columns(df, **columns)


class SplitWindowGroups(WindowGroups):
    """Skew-tolerant window calculations that distribute each group across many tasks.

    Each group is split into blocks of consecutive rows. Windows run within each block, and a second
    window over one summary row per block supplies the partial aggregates of the other blocks.
    """

    def fold(
        self, df: DataFrame, order_by: Sequence[str] = (), **aggs: WindowAggregate
    ) -> DataFrame:
        # Rewrite lag as the maximum (position, value) struct over the preceding rows.
        position = f"struct({', '.join(order_by)}) AS position"
        lag_aggs = {
            name: WindowAggregate(
                "max",
                f"struct({position}, {agg.value} AS value)",
                _PRECEDING_ROWS_FRAME,
            )
            for name, agg in aggs.items()
            if agg.function == "lag"
        }
        aggregated = self._fold_in_blocks(df, order_by, aggs | lag_aggs)
        return with_columns(aggregated, **{name: f"{name}.value" for name in lag_aggs})

    def lagged(
        self,
        df: DataFrame,
        clock: str,
        aggs_by_lag: Mapping[WeekdayLag, Mapping[str, WindowAggregate]],
    ) -> DataFrame:
        """Compute lagged aggregates over one narrow summary row per key and ``clock`` value, then join them back."""
        keyed = materialize(
            with_columns(
                df,
                _tick=f"struct(struct({', '.join(self.keys)}) AS key, {clock} AS clock)",
            )
        )
        aggs = {
            name: agg
            for lag_aggs in aggs_by_lag.values()
            for name, agg in lag_aggs.items()
        }
        summaries = aggregate(
            keyed.groupBy("_tick"),
            **{name: agg.aggregate for name, agg in aggs.items()},
        )
        merge_aggs = {
            lag: {name: replace(aggs[name], value=name) for name in lag_aggs}
            for lag, lag_aggs in aggs_by_lag.items()
        }
        if isinstance(df.schema[clock].dataType, DateType):
            # With one row per day, group size is bounded by the date range, so a plain window is safe.
            results = WindowGroups(("key",)).lagged(
                summaries.selectExpr("*", "_tick.*"), "clock", merge_aggs
            )
        else:
            results = self._lagged_ticks(summaries, merge_aggs)
        return keyed.join(results.selectExpr("_tick", *aggs), "_tick").drop("_tick")

    @staticmethod
    def _lagged_ticks(
        summaries: DataFrame,
        aggs_by_lag: Mapping[WeekdayLag, Mapping[str, WindowAggregate]],
    ) -> DataFrame:
        """Compute all lags from one timeline of events (``_question = 0``) and lookups (one per lag)."""
        timestamps = ["_tick.clock"]
        event_aggs = {}
        result_exprs = {}
        for lag_index, (lag, aggs) in enumerate(aggs_by_lag.items(), start=1):
            timestamps.append(
                f"_tick.clock - make_dt_interval({lag.days('_tick.clock')})"
            )
            event_aggs |= {
                name: cumulative(agg.signed("int(_question = 0)"))
                for name, agg in aggs.items()
            }
            result_exprs |= {
                name: f"max(IF(_question = {lag_index}, {name}, NULL))" for name in aggs
            }
        timeline = summaries.selectExpr(
            "*", f"posexplode(array({', '.join(timestamps)})) AS (_question, _when)"
        )
        aggregated = SplitWindowGroups(("_tick.key",)).fold(
            timeline, ["_when", "_question"], **event_aggs
        )
        return aggregate(
            aggregated.filter("_question > 0").groupBy("_tick"), **result_exprs
        )

    def _fold_in_blocks(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        aggs: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        running_aggs = {
            name: agg for name, agg in aggs.items() if agg.frame != _ALL_ROWS_FRAME
        }
        blocks = self._blocks(self._in_ranges(df, order_by) if running_aggs else df)

        per_block = {}
        across_blocks = {}
        result_exprs = {}
        for name, agg in aggs.items():
            partial_col = f"_carried_{name}"
            frame = _PRECEDING_ROWS_FRAME if name in running_aggs else _ALL_ROWS_FRAME
            per_block[partial_col] = agg.aggregate
            across_blocks[partial_col] = WindowAggregate(
                agg.function, partial_col, frame
            ).over(["_block.key"], ["_block.number"])
            result_exprs[name] = (
                agg.merge(partial_col, agg.over(["_block"], order_by))
                if name in running_aggs
                else partial_col
            )

        summaries = with_columns(
            aggregate(blocks.groupBy("_block"), **per_block), **across_blocks
        )
        return with_columns(blocks.join(summaries, "_block"), **result_exprs).drop(
            "_block", *per_block
        )

    def _in_ranges(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Range-partition the rows. A row hash breaks ties, so long runs of equal values can be split too."""
        partition_exprs = map(F.expr, [*self.keys, *order_by, "_tie"])
        return (
            with_columns(df, _tie="xxhash64(*)")
            .repartitionByRange(*partition_exprs)
            .drop("_tie")
        )

    def _blocks(self, df: DataFrame) -> DataFrame:
        """Assign a block ID per key and partition, and materialize so that retried tasks see the same blocks."""
        block_id = f"struct(struct({', '.join(self.keys)}) AS key, spark_partition_id() AS number)"
        return materialize(with_columns(df, _block=block_id))
