"""Reconstruct historical agenda states, which the scheduling system overwrites in place."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions.call_calendar import call_timestamp
from turnout.functions.codes import IN_PERSON, IS_CANCELLATION, IS_RESCHEDULE
from turnout.functions.expressions import aggregate, with_columns
from turnout.operators.groups import WindowGroups, count_of, max_of, lag_of, cumulative

_PLAN_COLUMNS = ("planned_ts", "duration", "code", "contact_type", "is_cancelled")
STATE_COLUMNS = (
    "patient_id",
    "mutation_ts",
    "mutation_type",
    "planned_ts",
    "contact_type",
    "outcome",
)


def appointment_versions(mutations: DataFrame, appointments: WindowGroups) -> DataFrame:
    """Build an SCD Type 2 appointment history, with one row per run of consecutive mutations with the same plan."""
    plan_expr = f"struct({', '.join(_PLAN_COLUMNS)})"
    lagged_df = appointments.fold(
        with_columns(mutations, is_cancelled=IS_CANCELLATION),
        ["seq"],
        prev_plan=lag_of(plan_expr),
        position=cumulative(count_of()),
        all_mutations=count_of(),
    )
    versions_df = appointments.fold(
        lagged_df.filter(f"NOT {plan_expr} <=> prev_plan"),
        ["-position"],
        valid_to=lag_of("mutation_ts"),
        next_position=lag_of("position"),
        from_last=cumulative(count_of()),
        all_versions=count_of(),
    )
    return versions_df.selectExpr(
        "appointment_id",
        "int(all_versions - from_last + 1) AS version_no",
        "seq AS first_seq",
        "mutation_ts AS valid_from",
        "valid_to",
        *_PLAN_COLUMNS,
        "coalesce(next_position, all_mutations + 1) - position AS mutations",
    )


def agenda_at_call_moment(
    mutations: DataFrame, appointments: WindowGroups
) -> DataFrame:
    """Return the in-person plans that were active as of their reminder call time, with their final status."""
    plans_df = with_columns(
        mutations, call_ts=call_timestamp("planned_date"), is_cancelled=IS_CANCELLATION
    )
    with_final_state_df = appointments.fold(
        plans_df, final=max_of("struct(seq, is_cancelled, planned_date)")
    )
    active_df = appointments.as_of(
        with_final_state_df, "mutation_ts", "call_ts", standing_seq=max_of("seq")
    ).filter(f"seq = standing_seq AND {IN_PERSON} AND NOT is_cancelled")
    final_status_expr = """CASE
        WHEN final.is_cancelled THEN 'cancelled'
        WHEN final.planned_date = planned_date THEN 'kept'
        ELSE 'changed'
    END"""
    return active_df.selectExpr(
        "appointment_id",
        "planned_date",
        "call_ts",
        "seq",
        "patient_id",
        "planned_ts",
        f"{final_status_expr} AS fate",
    )


def appointment_state(mutations: DataFrame) -> DataFrame:
    """Return the latest mutation for each appointment, with its mutation and reschedule counts."""
    state_df = aggregate(
        mutations.groupBy("appointment_id"),
        latest=f"max_by(struct(seq AS last_seq, {', '.join(STATE_COLUMNS)}), seq)",
        mutations="count(*)",
        moves=f"count_if({IS_RESCHEDULE})",
    )
    return state_df.selectExpr("appointment_id", "latest.*", "mutations", "moves")
