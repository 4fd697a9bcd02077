"""Rebuild from the change log every time slot that was reserved for a patient, and how it ended.

The scheduling system overwrites an appointment when it is moved, so the slots that it vacated on
the way exist only in the log.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from turnout.functions.clock import at_time, days_between, hours_between
from turnout.functions.codes import (
    ABSENCE,
    IN_PERSON,
    IS_CANCELLATION,
    IS_MOVE,
    SHOW,
    unused_slot_outcome,
)
from turnout.functions.expressions import aggregate, literal, with_columns
from turnout.operators.groups import Groups, first_per_key, max_of, min_of, previous
from turnout.operators.skew import KeyProfile, Step
from turnout.settings import DateRange

SLOT_KEY = ("patient_id", "slot_ts")
# How a slot can end, in the order of preference when several share a moment.
KINDS = ("attended", "missed", "rescheduled", "cancelled", "planned")
PLANNING_HORIZON_DAYS = 30

# Combined appointments record the arrival on one of their parts, and that part stands for the visit.
_PREFERENCE = (
    "arrival_time IS NULL",
    "arrival_time",
    f"array_position(array{KINDS}, kind)",
    "appointment_id",
    "seq",
)
# Columns that describe the mutation behind a slot and are of no use once the slot is built.
_MUTATION_ONLY = (
    "mutation_ts",
    "mutation_type",
    "entry_date",
    "contact_type",
    "without_patient",
    "in_person",
    "same_day",
    "planned_date",
    "planned_time",
    "planned_ts",
    "prev_planned_date",
    "prev_planned_ts",
    "prev_duration",
    "prev_code",
)


def relevant_mutations(mutations: DataFrame, appointments: Groups) -> DataFrame:
    """Keep the mutations that shape an appointment: its first, its last and every move."""
    bounded = appointments.fold(
        mutations, ["seq"], _first_seq=min_of("seq"), _last_seq=max_of("seq")
    )
    return bounded.filter(f"seq IN (_first_seq, _last_seq) OR {IS_MOVE}").drop(
        "_first_seq", "_last_seq"
    )


def mutation_steps(mutations: DataFrame, appointments: Groups) -> DataFrame:
    """Give each relevant mutation the plan it replaced, the notice it gave and its booking lead.

    A move books a new time itself. Any other mutation inherits the lead of the step before it.
    """
    days_ahead = f"int(rint({days_between('mutation_ts', 'planned_ts')}))"
    steps = appointments.fold(
        with_columns(relevant_mutations(mutations, appointments), _ahead=days_ahead),
        ["seq"],
        prev_duration=previous("duration"),
        prev_code=previous("code"),
        prev_planned_date=previous("planned_date"),
        prev_planned_ts=previous("planned_ts"),
        _prev_ahead=previous("_ahead"),
    )
    return with_columns(
        steps,
        notice_hours=hours_between("mutation_ts", "prev_planned_ts"),
        same_day="coalesce(date(planned_ts) = date(prev_planned_ts), false)",
        lead_days=f"IF({IS_MOVE}, _ahead, coalesce(_prev_ahead, _ahead))",
        in_person=IN_PERSON,
    ).drop("_ahead", "_prev_ahead")


def _slots_of_steps(
    steps: DataFrame, appointments: Groups, run_date: date
) -> DataFrame:
    past = f"slot_date <= {literal(run_date)}"
    upcoming = DateRange(run_date, run_date + timedelta(PLANNING_HORIZON_DAYS)).covers(
        "slot_date"
    )
    latest = {
        "_last_show": max_of("seq", f"outcome = '{SHOW}' AND {past}"),
        "_last_absence": max_of("seq", f"outcome = '{ABSENCE}' AND {past}"),
        "_last_cancellation": max_of("seq", f"{IS_CANCELLATION} AND {past}"),
        "_last_step": max_of("seq"),
    }
    gives_slot = {
        "attended": "seq = _last_show",
        "missed": "seq = _last_absence",
        "rescheduled": f"{IS_MOVE} AND NOT same_day AND {past}",
        "cancelled": "seq = _last_cancellation",
        "planned": f"seq = _last_step AND {upcoming}",
    }
    kinds = ", ".join(f"IF({gives_slot[kind]}, '{kind}', NULL)" for kind in KINDS)
    marked = appointments.fold(steps.filter("in_person"), **latest)
    slots = (
        marked.selectExpr("*", f"explode(array({kinds})) AS kind")
        .filter("kind IS NOT NULL")
        .drop(*latest)
    )

    vacated = "kind = 'rescheduled'"
    given_up = "kind IN ('rescheduled', 'cancelled')"
    return with_columns(
        slots,
        slot_date=f"IF({vacated}, prev_planned_date, slot_date)",
        slot_ts=f"IF({vacated}, {at_time('prev_planned_date', 'slot_time')}, slot_ts)",
        duration=f"IF({vacated}, prev_duration, duration)",
        code=f"IF({vacated}, prev_code, code)",
        action_ts=f"IF({given_up}, mutation_ts, slot_ts)",
        arrival_time=f"IF({given_up}, NULL, arrival_time)",
        outcome=f"""CASE
            WHEN {given_up} THEN {unused_slot_outcome("notice_hours")}
            WHEN kind = 'missed' THEN {unused_slot_outcome("0")}
            ELSE outcome
        END""",
    )


def slot_candidates(
    mutations: DataFrame, appointments: KeyProfile, run_date: date, *steps: Step
) -> DataFrame:
    """Derive the slots of every ``kind`` from cleaned mutations; one mutation can give several.

    ``action_ts`` is when the slot's fate was settled. A vacated slot has the date, duration and code
    from before the move, but the appointment's present time of day. Moves and cancellations give a
    slot only once the appointment's present date has come.
    """
    return appointments.apply(
        mutations, mutation_steps, partial(_slots_of_steps, run_date=run_date), *steps
    )


def depends_on_run_date(one: date, other: date) -> str:
    """Test for the mutations that may give other slots on one run date than on another."""
    first, last = sorted((one, other))
    horizon = timedelta(PLANNING_HORIZON_DAYS)
    return " OR ".join(
        DateRange(first + ahead, last + ahead).covers("slot_date")
        for ahead in (timedelta(0), horizon)
    )


def valid_slots(candidates: DataFrame) -> DataFrame:
    """Drop slots without a time, and those entered on or after their own day."""
    return candidates.filter("slot_ts IS NOT NULL AND entry_date < slot_date")


def collapse_combined(candidates: DataFrame) -> DataFrame:
    """Keep one slot per patient and moment.

    Moments are whole minutes, so from here on no patient has more than 1,440 slots on a day.
    """
    return first_per_key(candidates, SLOT_KEY, _PREFERENCE)


def uncombined_slots(
    mutations: DataFrame, appointments: KeyProfile, run_date: date, *steps: Step
) -> DataFrame:
    """Give the valid slots of each appointment, after any further steps. Several may still share a moment."""
    return valid_slots(slot_candidates(mutations, appointments, run_date, *steps)).drop(
        *_MUTATION_ONLY
    )


def build_slots(
    mutations: DataFrame, appointments: KeyProfile, run_date: date
) -> DataFrame:
    """Turn cleaned mutations into one labelled row per patient and reserved moment."""
    return collapse_combined(uncombined_slots(mutations, appointments, run_date))


def mark_shared(slots: DataFrame, appointments: Groups) -> DataFrame:
    """Add ``is_shared``: whether the appointment's slots name several patients, of which null is one."""
    marked = appointments.fold(
        slots, _least=min_of("struct(patient_id)"), _most=max_of("struct(patient_id)")
    )
    return with_columns(
        marked, is_shared="NOT _least.patient_id <=> _most.patient_id"
    ).drop("_least", "_most")


def combined_appointments(candidates: DataFrame) -> DataFrame:
    """Describe the moments that several appointments of a patient share, and the slot kept for each."""
    kept = f"min(struct({', '.join(_PREFERENCE)}, outcome))"
    moments = aggregate(
        candidates.groupBy(*SLOT_KEY),
        appointment_ids="sort_array(collect_set(appointment_id))",
        candidates="count(*)",
        kept_appointment_id=f"{kept}.appointment_id",
        kept_outcome=f"{kept}.outcome",
        outcomes_differ="NOT min(outcome) <=> max(outcome)",
    )
    return moments.filter("size(appointment_ids) > 1")


def late_changes(mutations: DataFrame, appointments: Groups) -> DataFrame:
    """Find the moves and cancellations that count as a no-show because the patient gave short notice."""
    gives_up_slot = f"{IS_CANCELLATION} OR {IS_MOVE} AND NOT same_day"
    late = mutation_steps(mutations, appointments).filter(
        f"in_person AND ({gives_up_slot}) AND {unused_slot_outcome('notice_hours')} = '{ABSENCE}'"
    )
    return late.withColumnRenamed("prev_planned_ts", "vacated_ts")
