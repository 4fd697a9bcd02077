"""Determine whether agenda time released by a reschedule or cancellation was booked again.

A range join between releases and overlapping bookings would be quadratic in a busy agenda. Instead, each sub-agenda's
timeline is split into segments at every planned start and end, and each segment's bookings and releases are scanned
once in reverse chronological order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions.clock import hours_between, seconds_between
from turnout.functions.codes import IS_CANCELLATION, IS_RESCHEDULE
from turnout.functions.expressions import aggregate, with_columns
from turnout.operators.groups import (
    WindowGroups,
    count_of,
    over_preceding_rows,
    min_of,
    lag_of,
    cumulative,
)
from turnout.operators.skew import KeyProfile, apply_per_key, profile_keys
from turnout.runtime import materialize, materialize_as_parquet

_START_EPOCH_SECONDS = "bigint({})".format(
    seconds_between("TIMESTAMP_NTZ'1970-01-01'", "plan.planned_ts")
)


def _bookings_and_releases(
    mutations: DataFrame, appointment_profile: KeyProfile
) -> DataFrame:
    """Return one event for each ``plan`` that a mutation books in advance or releases."""
    occupies_slot = f"planned_ts IS NOT NULL AND subagenda IS NOT NULL AND duration > 0 AND NOT {IS_CANCELLATION}"
    plans = mutations.selectExpr(
        "seq",
        "appointment_id",
        "mutation_ts",
        f"{IS_RESCHEDULE} OR {IS_CANCELLATION} AS gives_up",
        f"IF({occupies_slot}, struct(subagenda, planned_ts, duration), NULL) AS held",
    )
    transitions = appointment_profile.apply(
        plans, lambda df, groups: groups.fold(df, ["seq"], held_before=lag_of("held"))
    )
    events = transitions.filter(
        "NOT held.planned_ts <=> held_before.planned_ts"
    ).selectExpr(
        "seq",
        "appointment_id",
        "mutation_ts",
        """stack(2,
            true, IF(mutation_ts < held.planned_ts, held, NULL),
            false, IF(gives_up, held_before, NULL)) AS (is_booking, plan)""",
    )
    return with_columns(
        events.filter("plan IS NOT NULL"),
        opens=f"struct(plan.subagenda, {_START_EPOCH_SECONDS} AS second)",
        closes=f"struct(plan.subagenda, {_START_EPOCH_SECONDS} + 60L * plan.duration AS second)",
    )


def _index_segment_boundaries(cuts: DataFrame, subagendas: WindowGroups) -> DataFrame:
    indexed = subagendas.fold(
        cuts, ["second"], number=cumulative(count_of()), since=lag_of("second")
    )
    return indexed.selectExpr(
        "struct(subagenda, second) AS cut", "number", "second - since AS seconds"
    )


def _first_refills(segments: DataFrame, groups: WindowGroups) -> DataFrame:
    """For each release, return the minimum ``seq`` among the segment's later bookings by other appointments.

    This is the overall minimum (``leader``), unless that booking belongs to the releasing appointment. In that case
    it is the minimum from any other appointment (``runner_up``).
    """
    newest_first = ["TIMESTAMP_NTZ'1970-01-01' - mutation_ts", "is_booking", "seq"]
    with_leader = groups.fold(
        segments,
        newest_first,
        leader=over_preceding_rows(min_of("struct(seq, appointment_id)", "is_booking")),
    )
    runner_up_agg = min_of(
        "greatest(seq, leader.seq)",
        "is_booking AND appointment_id <> leader.appointment_id",
    )
    releases = groups.fold(
        with_leader, newest_first, runner_up=over_preceding_rows(runner_up_agg)
    ).filter("NOT is_booking")
    refill_seq_expr = (
        "IF(appointment_id = leader.appointment_id, runner_up, leader.seq)"
    )
    return releases.selectExpr(
        "seq", "segment", f"{refill_seq_expr} AS refill_seq"
    ).filter("refill_seq IS NOT NULL")


def freed_slot_refills(
    mutations: DataFrame, appointment_profile: KeyProfile
) -> DataFrame:
    """Return each release with its notice period, first overlapping rebooking and total refilled minutes."""
    events = materialize_as_parquet(
        _bookings_and_releases(mutations, appointment_profile)
    )
    endpoints = events.selectExpr("inline(array(opens, closes))").distinct()
    boundaries = materialize(
        apply_per_key(endpoints, "subagenda", _index_segment_boundaries)
    )
    indexed_events = events
    for endpoint_profile in profile_keys(events, ["opens", "closes"]):
        boundary_lookup = boundaries.selectExpr(
            f"cut AS {endpoint_profile.key}", f"number AS {endpoint_profile.key}_at"
        )
        indexed_events = endpoint_profile.join(
            indexed_events, boundary_lookup, "inner", spread_by="seq"
        )
    # A segment is identified by the index of its end boundary.
    segment_expr = "explode(transform(sequence(opens_at + 1, closes_at), n -> struct(plan.subagenda, n AS number)))"
    segments = materialize_as_parquet(
        indexed_events.selectExpr(
            "seq",
            "appointment_id",
            "mutation_ts",
            "is_booking",
            f"{segment_expr} AS segment",
        )
    )
    [segment_profile] = profile_keys(segments, ["segment"])
    segment_durations = boundaries.selectExpr(
        "struct(cut.subagenda, number) AS segment", "seconds"
    )
    refilled_segments = segment_profile.join(
        segment_profile.apply_to_stored(segments, _first_refills),
        segment_durations,
        "inner",
        spread_by="seq",
    )
    refills = aggregate(
        refilled_segments.groupBy("seq"),
        refill_seq="min(refill_seq)",
        seconds="sum(seconds)",
    )
    releases = events.filter("NOT is_booking").join(refills, "seq", "left")
    return releases.selectExpr(
        "seq",
        "appointment_id",
        "plan.subagenda",
        "plan.planned_ts AS freed_ts",
        "plan.duration AS freed_minutes",
        f"{hours_between('mutation_ts', 'plan.planned_ts')} AS notice_hours",
        "refill_seq",
        "coalesce(seconds / 60, 0) AS refilled_minutes",
    )
