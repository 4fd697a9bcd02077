"""Daily worklists, operational reports and effectiveness metrics for the call service."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions.codes import (
    HAS_WRONG_CONTACT_DETAILS,
    IS_CANCELLATION,
    IS_RESCHEDULE,
    IS_REACHED,
    IS_CHANGE_REQUEST,
    WANTS_CANCEL,
    WANTS_RESCHEDULE,
)
from turnout.functions.expressions import (
    aggregate,
    create_literal_df,
    literal,
    with_columns,
)
from turnout.operators.clinics import CLINIC_OR_NONE, assign_clinic
from turnout.operators.groups import count_of, first_per_key, cumulative
from turnout.operators.history import IS_LIVE
from turnout.operators.skew import apply_per_key, profile_keys
from turnout.operators.suppression import known_patients
from turnout.runtime import broadcast_if_small

TRIAL_GROUPS = ("call_centre", "student_team", "control", "unlisted")
_Z_95 = 1.96
_CALL_KEY = ["call_date", "patient_id"]


def get_dated_entries(call_entries: DataFrame, call_patients: DataFrame) -> DataFrame:
    """Return entries that have a call date, with ``patient_id`` where known. The join handles skew from null keys."""
    dated_df = call_entries.filter("call_date IS NOT NULL")
    [key_profile] = profile_keys(dated_df, ["call_patient_id"])
    return key_profile.join(
        dated_df, known_patients(call_patients), "left", spread_by="call_id"
    )


def _summarise_patient_calls(
    call_entries: DataFrame, call_patients: DataFrame
) -> DataFrame:
    """Aggregate entries by call date and patient. Unmatched entries are grouped under a null ``patient_id``."""
    return aggregate(
        get_dated_entries(call_entries, call_patients).groupBy(*_CALL_KEY),
        entries="count(*)",
        reached=f"any({IS_REACHED})",
        tried="any(reached_status IS NOT NULL)",
        forgot="any(remark <=> 'forgot')",
        wrong_contact="any(remark <=> 'wrong_contact')",
    )


def _live_by_call_date(slots: DataFrame) -> DataFrame:
    return with_columns(slots.filter(IS_LIVE), call_date="date(call_ts)")


def caller_worklist(
    call_entries: DataFrame, call_patients: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return one row per call date and patient, with the appointments that were active at call time.

    One call covers at most three days, which bounds the size of the collected array.
    """
    appointments_df = aggregate(
        _live_by_call_date(slots).groupBy(*_CALL_KEY),
        appointments="sort_array(collect_list(struct(slot_ts, appointment_id, clinic)))",
    )
    calls_df = _summarise_patient_calls(call_entries, call_patients).filter(
        "patient_id IS NOT NULL"
    )
    return calls_df.join(appointments_df, _CALL_KEY, "left").selectExpr(
        *_CALL_KEY,
        "entries",
        "reached",
        "coalesce(appointments, array()) AS appointments",
    )


def assign_callers(call_entries: DataFrame, call_patients: DataFrame) -> DataFrame:
    """Assign each day's patients to that day's callers round-robin, with at most one caller per patient."""

    def rank_per_day(df: DataFrame, order_by: str) -> DataFrame:
        window_aggs = {"place": cumulative(count_of()), "size": count_of()}
        return apply_per_key(
            df,
            "call_date",
            lambda subset_df, groups: groups.fold(subset_df, [order_by], **window_aggs),
        )

    patients_df = rank_per_day(
        _summarise_patient_calls(call_entries, call_patients).filter(
            "patient_id IS NOT NULL"
        ),
        "patient_id",
    )
    callers_df = rank_per_day(
        call_entries.filter("caller <> ''")
        .selectExpr("call_date", "caller")
        .distinct(),
        "caller",
    )
    caller_counts_df = broadcast_if_small(
        callers_df.filter("place = 1").selectExpr("call_date", "size AS callers")
    )
    assigned_df = with_columns(
        patients_df.join(caller_counts_df, "call_date", "left"),
        place="(place - 1) % callers + 1",
    )
    return assigned_df.join(
        broadcast_if_small(callers_df), ["call_date", "place"], "left"
    ).select(*_CALL_KEY, "entries", "caller")


def contact_corrections(
    call_entries: DataFrame, call_patients: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find patients with incorrect contact details who have not been reached on a later day.

    ``next_slot_ts`` is their next planned visit, when the front desk can ask for the correct details.
    """
    call_stats_df = aggregate(
        call_entries.join(known_patients(call_patients), "call_patient_id").groupBy(
            "patient_id"
        ),
        failed_calls=f"count_if({HAS_WRONG_CONTACT_DETAILS})",
        last_failed_date=f"max(IF({HAS_WRONG_CONTACT_DETAILS}, call_date, NULL))",
        last_reached_date=f"max(IF({IS_REACHED}, call_date, NULL))",
    )
    unresolved_df = call_stats_df.filter(
        "last_failed_date >= coalesce(last_reached_date, last_failed_date)"
    )
    upcoming_df = candidates.filter(
        f"kind = 'planned' AND outcome IS NULL AND NOT {IS_CANCELLATION}"
    )
    next_visits_df = aggregate(
        upcoming_df.groupBy("patient_id"), next_slot_ts="min(slot_ts)"
    )
    return unresolved_df.join(next_visits_df, "patient_id", "left")


def reach_report(call_entries: DataFrame, call_patients: DataFrame) -> DataFrame:
    """Count patients per call date who were reached, had forgotten, had wrong contact details or had no call attempt."""
    is_known_patient = "patient_id IS NOT NULL"
    daily_df = aggregate(
        _summarise_patient_calls(call_entries, call_patients).groupBy("call_date"),
        entries="sum(entries)",
        unlinked_entries=f"sum(IF({is_known_patient}, 0, entries))",
        patients="count(patient_id)",
        reached_patients=f"count_if({is_known_patient} AND reached)",
        forgot_patients=f"count_if({is_known_patient} AND forgot)",
        wrong_contact_patients=f"count_if({is_known_patient} AND wrong_contact)",
        untried_patients=f"count_if({is_known_patient} AND NOT tried)",
    )
    return with_columns(daily_df, reach_share="try_divide(reached_patients, patients)")


def change_requests(call_entries: DataFrame) -> DataFrame:
    """Filter to dated entries in which a patient asks to reschedule or cancel a known appointment."""
    return call_entries.filter(
        f"{IS_CHANGE_REQUEST} AND call_date IS NOT NULL AND appointment_id IS NOT NULL"
    )


def route_change_requests(
    requests: DataFrame, mutations: DataFrame, clinic_settings: DataFrame
) -> DataFrame:
    """Return the latest request per call date and appointment, with the patient and the responsible clinic."""
    latest_requests_df = first_per_key(
        requests, ["call_date", "appointment_id"], ["call_id DESC"]
    )
    latest_mutations_df = first_per_key(mutations, ["appointment_id"], ["seq DESC"])
    appointment_lookup_df = latest_mutations_df.selectExpr(
        "appointment_id", "patient_id", "agenda", "subagenda"
    )
    routed_df = assign_clinic(
        latest_requests_df.join(appointment_lookup_df, "appointment_id", "left"),
        clinic_settings,
    )
    return with_columns(routed_df, clinic=CLINIC_OR_NONE)


def clinic_digests(routed_requests: DataFrame) -> DataFrame:
    """Aggregate requests into one end-of-day digest row per call date and clinic."""
    return aggregate(
        routed_requests.groupBy("call_date", "clinic"),
        move_requests=f"count_if(remark = '{WANTS_RESCHEDULE}')",
        cancel_requests=f"count_if(remark = '{WANTS_CANCEL}')",
        requests="sort_array(collect_list(struct(appointment_id, patient_id, remark, note)))",
    )


def request_followups(requests: DataFrame, mutations: DataFrame) -> DataFrame:
    """Join each request to its appointment's first reschedule or cancellation on the call date or the next day.

    Changes are first aggregated to one row per appointment and call date to avoid join fan-out.
    """
    changes_df = mutations.filter(f"{IS_RESCHEDULE} OR {IS_CANCELLATION}").selectExpr(
        "*", "explode(array(date(mutation_ts), date(mutation_ts) - 1)) AS call_date"
    )
    followups_df = aggregate(
        changes_df.groupBy("appointment_id", "call_date"),
        followup_seq="min(seq)",
        followup_ts="min_by(mutation_ts, seq)",
        followup_type="min_by(mutation_type, seq)",
    )
    return requests.join(followups_df, ["appointment_id", "call_date"], "left")


def call_effect(
    eligible_slots: DataFrame, call_entries: DataFrame, call_patients: DataFrame
) -> DataFrame:
    """Compare attendance of patients who were reached, not reached or not called during the service period.

    These groups are not randomised; ``mean_prior_rate`` shows their baseline differences.
    """
    date_bounds = call_entries.selectExpr(
        "unix_date(min(call_date))", "unix_date(max(call_date))"
    ).first()
    slots_df = _live_by_call_date(eligible_slots).filter(
        f"label IS NOT NULL AND unix_date(call_date) BETWEEN {literal(date_bounds[0])} AND {literal(date_bounds[1])}"
    )
    contact_status_df = with_columns(
        slots_df.join(
            _summarise_patient_calls(call_entries, call_patients), _CALL_KEY, "left"
        ),
        contact="CASE WHEN reached THEN 'reached' WHEN NOT reached THEN 'not_reached' ELSE 'not_called' END",
    )
    return aggregate(
        contact_status_df.groupBy("clinic", "contact"),
        slots="count(*)",
        absences="count_if(label = 1)",
        timely_changes="count_if(label = 0 AND kind IN ('rescheduled', 'cancelled'))",
        absence_share="avg(label)",
        mean_prior_rate="avg(absence_rate)",
    )


def trial_effect(decisions: DataFrame) -> DataFrame:
    """Compare each called group's patient-day no-show rate with its arm's control group, with a 95% margin of error."""
    group_expr = """CASE
        WHEN by_call_centre = 1 THEN 'call_centre'
        WHEN called = 1 THEN 'student_team'
        WHEN listed = 1 THEN 'control'
        ELSE 'unlisted'
    END"""
    patient_days_df = decisions.filter("labelled > 0").selectExpr(
        "per_clinic_arm", f"{group_expr} AS trial_group", "int(absences > 0) AS missed"
    )
    all_groups_df = create_literal_df(
        decisions.sparkSession,
        [(arm, name, None) for arm in (0, 1) for name in TRIAL_GROUPS],
        "per_clinic_arm int, trial_group string, missed int",
    )
    group_stats_df = aggregate(
        patient_days_df.union(all_groups_df).groupBy("per_clinic_arm", "trial_group"),
        patient_days="count(missed)",
        missed_days="count_if(missed = 1)",
        missed_share="avg(missed)",
        variance="try_divide(avg(missed) * (1 - avg(missed)), count(missed))",
    )

    def get_control_expr(column: str) -> str:
        return f"max(IF(trial_group = 'control', {column}, NULL)) OVER (PARTITION BY per_clinic_arm)"

    is_called = "trial_group IN ('call_centre', 'student_team')"
    return with_columns(
        group_stats_df,
        difference=f"IF({is_called}, missed_share - {get_control_expr('missed_share')}, NULL)",
        margin=f"IF({is_called}, {literal(_Z_95)} * sqrt(variance + {get_control_expr('variance')}), NULL)",
    ).drop("variance")
