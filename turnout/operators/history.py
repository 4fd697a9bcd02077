"""Features that describe a slot by the other slots of its appointment or patient.

A step that needs all slots of a key also takes the groups to work in. :func:`outcome_flags` comes first.

Some features see a little of what happened after the reminder call, as their docstrings say, which
makes backtests optimistic. :func:`known_at_call` counts only what had happened by the call, and
:func:`past_visits` only what the daily job could already see then.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from turnout.functions.call_calendar import CALL_LEAD, at_call_hour, call_moment
from turnout.functions.clock import Lag, days_between, minute_of_day
from turnout.functions.codes import BY_PROVIDER, HAS_PATIENT_REASON, IS_ABSENCE, SHOW
from turnout.functions.expressions import flag, with_columns
from turnout.operators.groups import Fold, Groups, count_of, max_of, so_far, sum_of
from turnout.settings import HISTORY_DAYS

IS_LIVE = "action_ts > call_ts"
KNOWN_AT_CALL = (
    "known_slots",
    "known_shows",
    "known_absences",
    "known_moves",
    "known_appt_moves",
)
PAST_VISITS = ("past_visits", "past_misses")
# What the steps read, beside the slot's key.
FLAGGED_COLUMNS = ("appointment_id", "slot_date", "action_ts", "outcome", "reason")
COUNTED_COLUMNS = ("action_ts", "is_show", "is_absence", "moved", "moved_by_patient")
RECENCY_COLUMNS = ("slot_date", "moved", "outcome", "final_absence_ts")
VISIT_COLUMNS = (
    "slot_date",
    "moved",
    "slot_time",
    "arrival_time",
    "action_ts",
    "call_ts",
    "appointment_id",
)

_ACTION_ORDER = ("action_ts", "slot_ts", "patient_id")
# This window needs no splitting: a patient has at most one slot per minute.
_PATIENT_DAY = "PARTITION BY patient_id, slot_date"


def with_call_moment(slots: DataFrame) -> DataFrame:
    """Add ``call_ts``, the moment at which the slot's reminder is due."""
    return with_columns(slots, call_ts=call_moment("slot_date"))


def outcome_flags(slots: DataFrame, appointments: Groups) -> DataFrame:
    """Flag each slot as moved, a show or an absence; add ``call_ts`` and the appointment's ``final_absence_ts``.

    A slot was moved if its appointment has a later one. A timely cancellation thus counts as a show.
    """
    action = f"struct({', '.join(_ACTION_ORDER)})"
    moved = f"{action} < _last_action"
    marked = appointments.within("patient_id").fold(
        slots, final_absence_ts=max_of("slot_ts", IS_ABSENCE)
    )
    return with_columns(
        appointments.fold(
            with_call_moment(marked), _ACTION_ORDER, _last_action=max_of(action)
        ),
        moved=flag(moved),
        moved_by_patient=flag(f"{moved} AND {HAS_PATIENT_REASON}"),
        is_show=flag(f"outcome = '{SHOW}' AND NOT {moved}"),
        is_absence=flag(IS_ABSENCE),
    ).drop("_last_action")


def running_changes(
    slots: DataFrame, appointments: Groups, include_current: bool = True
) -> DataFrame:
    """Count the appointment's moves so far: all, the patient's, and those caused by the provider.

    A slot's own move gives away its label; ``include_current=False`` leaves it out.
    """
    moves = {"appt_moves": "moved", "appt_patient_moves": "moved_by_patient"}
    provider_changes = {"appt_provider_changes": flag(f"outcome = '{BY_PROVIDER}'")}
    for order, changes in (
        (_ACTION_ORDER, moves),
        (("slot_ts", "patient_id"), provider_changes),
    ):
        slots = appointments.fold(
            slots, order, **{name: so_far(sum_of(own)) for name, own in changes.items()}
        )
    if include_current:
        return slots
    return with_columns(
        slots,
        **{name: f"{name} - {own}" for name, own in (moves | provider_changes).items()},
    )


def _count_between(
    slots: DataFrame,
    groups: Groups,
    clock: str,
    after: Lag,
    through: Lag,
    counts: Mapping[str, Fold],
) -> DataFrame:
    expired = {f"_expired_{name}": fold for name, fold in counts.items()}
    totals = groups.lagged(slots, clock, {through: counts, after: expired})
    return with_columns(
        totals, **{name: f"{name} - _expired_{name}" for name in counts}
    ).drop(*expired)


def rolling_counts(
    slots: DataFrame,
    patients: Groups,
    history_days: int = HISTORY_DAYS,
    clock: str = "action_ts",
) -> DataFrame:
    """Count the patient's slots, shows, absences and moves in the year up to three working days earlier.

    The year is measured from the slot's ``action_ts``, not from its call. Each count is the
    difference of two running totals, so its cost does not grow with the length of the history.
    """
    counts = {
        "prior_slots": count_of(),
        "prior_shows": sum_of("is_show"),
        "prior_absences": sum_of("is_absence"),
        "prior_moves": sum_of("moved"),
        "prior_patient_moves": sum_of("moved_by_patient"),
    }
    counted = _count_between(
        slots, patients, clock, Lag.fixed(history_days), CALL_LEAD, counts
    )
    return with_columns(
        counted,
        absence_rate="prior_absences / greatest(prior_slots, 1)",
        is_new_patient="prior_shows = 0",
    )


def latest_before_call(slots: DataFrame, patients: Groups) -> DataFrame:
    """Find the patient's last show, last absence and last slot of any kind as of each slot's call.

    An open slot counts as a show, and an appointment counts only with its final absence. The last
    slot of any kind may lie anywhere on the call day. None of the three expires.
    """
    events = {
        "show": f"moved = 0 AND (outcome = '{SHOW}' OR outcome IS NULL)",
        "absence": "slot_ts = final_absence_ts",
    }
    by_call_hour = f"slot_ts <= {at_call_hour('slot_date')}"
    # An event precedes the call if it lies before the call day, or on it but no later than the call hour.
    before_call_day = {
        f"_{name}_earlier": max_of("slot_ts", test) for name, test in events.items()
    }
    through_call_day = {
        "_slot": max_of("struct(slot_ts, outcome)"),
        **{
            f"_{name}_by_call": max_of("slot_ts", f"{test} AND {by_call_hour}")
            for name, test in events.items()
        },
    }
    found = patients.lagged(
        slots,
        "slot_date",
        {CALL_LEAD: through_call_day, CALL_LEAD.plus(1): before_call_day},
    )
    latest = {name: f"greatest(_{name}_by_call, _{name}_earlier)" for name in events}
    return with_columns(
        found,
        previous_slot_ts="_slot.slot_ts",
        previous_outcome="_slot.outcome",
        **{f"last_{name}_ts": moment for name, moment in latest.items()},
        **{
            f"days_since_{name}": days_between(moment, "slot_ts")
            for name, moment in latest.items()
        },
    ).drop("_slot", *through_call_day, *before_call_day)


def punctuality(slots: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Measure how early the patient tends to arrive.

    A visit (``is_visit``) is the first unmoved slot of a patient's day. It gets ``minutes_early`` and
    their exact ``year_median``. Every slot gets ``median_minutes_early``: that median as it stood
    one visit earlier, carried over gaps. That earlier visit may lie after the call.

    One slot speaks for each day, the visit if there is one. Only those meet in a patient's window,
    which therefore cannot outgrow the calendar; every other slot has a window to itself.
    """
    speaker = f"(min(struct(moved, slot_ts)) OVER ({_PATIENT_DAY})).slot_ts"
    days = "PARTITION BY patient_id, _aside ORDER BY slot_date"
    past_year = f"{days} RANGE BETWEEN {history_days - 1} PRECEDING AND CURRENT ROW"
    earlier_days = f"{days} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    steps = {
        "_speaker": speaker,
        "_aside": "IF(slot_ts = _speaker, NULL, slot_ts)",
        "is_visit": "slot_ts = _speaker AND moved = 0",
        "minutes_early": f"IF(is_visit, double({minute_of_day('slot_time')} - {minute_of_day('arrival_time')}), NULL)",
        "year_median": f"percentile(minutes_early, 0.5) OVER ({past_year})",
        "_known": f"IF(is_visit, (last(IF(is_visit, array(year_median), NULL), true) OVER ({earlier_days}))[0], NULL)",
        "_known_earlier": f"last(_known, true) OVER ({earlier_days})",
        "median_minutes_early": f"""coalesce(
            IF(slot_ts >= _speaker, max(_known) OVER ({_PATIENT_DAY}), NULL),
            max(_known_earlier) OVER ({_PATIENT_DAY}))""",
    }
    for name, expression in steps.items():
        slots = with_columns(slots, **{name: expression})
    return slots.drop("_speaker", "_aside", "_known", "_known_earlier")


def appointments_per_day(slots: DataFrame) -> DataFrame:
    """Count the appointments that a patient still had on the day when the reminder was due.

    A slot given up before its call is not live: it gets null and does not count for the others.
    """
    standing = (
        f"size(collect_set(IF({IS_LIVE}, appointment_id, NULL)) OVER ({_PATIENT_DAY}))"
    )
    return with_columns(
        slots,
        is_live=IS_LIVE,
        appts_that_day=f"IF({IS_LIVE}, bigint({standing}), NULL)",
    )


def _count_known(
    slots: DataFrame, groups: Groups, history_days: int, **conditions: str
) -> DataFrame:
    """Count the group's other slots that were settled in the days leading up to the call."""
    counts = {name: count_of(condition) for name, condition in conditions.items()}
    counted = groups.as_of(slots, "action_ts", "call_ts", history_days, **counts)
    counts_itself = (
        f"action_ts > call_ts - INTERVAL {history_days} DAYS AND action_ts <= call_ts"
    )
    own = {
        name: flag(f"{counts_itself} AND {condition}")
        for name, condition in conditions.items()
    }
    return with_columns(
        counted, **{name: f"{name} - {own[name]}" for name in conditions}
    )


def known_at_call(
    slots: DataFrame, patients: Groups, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Count only what had happened to the patient's other slots by the call moment."""
    known = _count_known(
        slots,
        patients,
        history_days,
        known_slots="kind <> 'planned'",
        known_shows="kind = 'attended'",
        known_absences=f"kind <> 'planned' AND {IS_ABSENCE}",
        known_moves="kind = 'rescheduled'",
    )
    return _count_known(
        known,
        patients.within("appointment_id"),
        history_days,
        known_appt_moves="kind = 'rescheduled'",
    )


def past_visits(
    slots: DataFrame, patients: Groups, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Count the patient's attended and missed appointments in the year before the slot, up to the eve of its call.

    Moves and cancellations are left out. They give a slot only once the appointment's date has come, so
    the daily job may not see them yet.
    """
    counts = dict(
        zip(
            PAST_VISITS,
            map(count_of, ("kind = 'attended'", f"kind = 'missed' AND {IS_ABSENCE}")),
        )
    )
    return _count_between(
        slots, patients, "slot_date", Lag.fixed(history_days), CALL_LEAD.plus(1), counts
    )
