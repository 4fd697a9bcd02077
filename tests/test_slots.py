"""Tests for slots and their history features against manually calculated expected values."""

from datetime import timedelta
from functools import partial
from itertools import count

import pytest

from tests.support import day, parse_timestamp, collect_records, write_sources
from turnout.operators import history
from turnout.operators.clinics import assign_clinic
from turnout.operators.context import postcode_dimension
from turnout.operators.population import eligible_slots
from turnout.plans import stages
from turnout.settings import Settings
from turnout.sources.readers import Sources

SETTINGS = Settings(run_date=day("2024-02-14"))
ID_COUNTER = count(1)


def make_appointment_mutations(patient_id, *steps, outcome=None, arrival=None):
    """Build mutation rows for an in-person appointment from (type, mutation_ts, planned_ts, reason) steps."""
    final_type, _, final_planned_ts, _ = steps[-1]
    current_slot = (
        {}
        if final_type == "Geannuleerd"
        else {
            "slot_date": day(final_planned_ts[:10]),
            "slot_time": final_planned_ts[11:],
        }
    )
    common_fields = {
        **current_slot,
        "patient_id": patient_id,
        "appointment_id": next(ID_COUNTER),
        "entry_date": day(steps[0][1][:10]),
        "contact_type": "F",
        "without_patient": 0,
        "outcome": outcome,
        "arrival_time": arrival,
    }
    return [
        {
            **common_fields,
            "seq": next(ID_COUNTER),
            "mutation_type": mutation_type,
            "mutation_ts": parse_timestamp(mutation_ts),
            "planned_date": planned_ts[:10],
            "planned_time": planned_ts[11:],
            "planned_ts": f"{planned_ts}:00",
            "reason": reason,
        }
        for mutation_type, mutation_ts, planned_ts, reason in steps
    ]


def make_creation_step(planned_ts, mutation_ts="2022-01-03 08:00"):
    return "Aangemaakt", mutation_ts, planned_ts, None


def make_sources(spark, folder, *appointments):
    return Sources.in_folder(
        spark, write_sources(folder, appointment_mutations=sum(appointments, []))
    )


def collect_features(sources):
    slots_df = stages.all_slots(sources, SETTINGS)
    postcodes_df = postcode_dimension(sources["postcodes"])
    columns = [
        *slots_df.columns,
        "appt_moves",
        "appt_patient_moves",
        "appt_provider_changes",
    ]
    rows = collect_records(
        stages.with_features(slots_df, sources.profile, postcodes_df, SETTINGS, columns)
    )
    return sorted(rows, key=lambda row: row["slot_ts"])


@pytest.fixture(scope="module")
def one_patient(spark, tmp_path_factory):
    return make_sources(
        spark,
        tmp_path_factory.mktemp("one-patient"),
        make_appointment_mutations(
            "1",
            make_creation_step("2024-01-08 10:00", "2023-12-29 10:00"),
            outcome="J",
            arrival="09:50",
        ),
        make_appointment_mutations(
            "1", make_creation_step("2024-01-15 09:00", "2024-01-01 09:00"), outcome="N"
        ),
        make_appointment_mutations(
            "1",
            make_creation_step("2024-01-18 14:00", "2024-01-02 14:00"),
            ("Verplaatst", "2024-01-18 08:00", "2024-02-01 11:00", "Z"),
            ("Afgerond", "2024-02-01 12:00", "2024-02-01 11:00", None),
            outcome="J",
            arrival="11:20",
        ),
        make_appointment_mutations(
            "1",
            make_creation_step("2024-02-05 10:00", "2024-01-10 10:00"),
            ("Geannuleerd", "2024-02-04 10:00", "2024-02-05 10:00", "Z"),
        ),
        make_appointment_mutations(
            "1", make_creation_step("2024-02-19 12:00", "2024-02-01 12:00")
        ),
    )


def test_history_features_for_single_patient(one_patient):
    expected = {
        "kind": [
            "attended",
            "missed",
            "rescheduled",
            "attended",
            "cancelled",
            "planned",
        ],
        "slot_ts": [
            "01-08 10:00",
            "01-15 09:00",
            "01-18 11:00",
            "02-01 11:00",
            "02-05 10:00",
            "02-19 12:00",
        ],
        "action_ts": [
            "01-08 10:00",
            "01-15 09:00",
            "01-18 08:00",
            "02-01 11:00",
            "02-04 10:00",
            "02-19 12:00",
        ],
        "call_ts": [
            "01-03 17:00",
            "01-10 17:00",
            "01-15 17:00",
            "01-29 17:00",
            "01-31 17:00",
            "02-14 17:00",
        ],
        "outcome": ["J", "N", "N", "J", "J", None],
        "lead_days": [10, 14, 14, 14, 26, 18],
        "moved": [0, 0, 1, 0, 0, 0],
        "prior_slots": [0, 1, 1, 3, 3, 5],
        "prior_shows": [0, 1, 1, 1, 1, 3],
        "prior_absences": [0, 0, 0, 2, 2, 2],
        "prior_patient_moves": [0, 0, 0, 1, 1, 1],
        "appt_patient_moves": [0, 0, 1, 1, 0, 0],
        "last_show_ts": [
            None,
            "01-08 10:00",
            "01-08 10:00",
            "01-08 10:00",
            "01-08 10:00",
            "02-05 10:00",
        ],
        "last_absence_ts": [
            None,
            None,
            "01-15 09:00",
            "01-18 11:00",
            "01-18 11:00",
            "01-18 11:00",
        ],
        "previous_outcome": [None, "J", "N", "N", "N", "J"],
        "median_minutes_early": [None, 10, 10, 10, -5, -5],
        "appts_that_day": [1, 1, 1, 1, 1, 1],
    }

    def format_value(name, value):
        return f"{value:%m-%d %H:%M}" if value and name.endswith("_ts") else value

    rows = collect_features(one_patient)
    assert {
        name: [format_value(name, row[name]) for row in rows] for name in expected
    } == expected


def test_running_changes_can_exclude_current_row(one_patient):
    transform = partial(history.running_changes, include_current=False)
    slots_df = stages.flagged_slots(
        one_patient, SETTINGS, ["appt_patient_moves"], transform
    )
    assert [
        row["appt_patient_moves"]
        for row in collect_records(slots_df.orderBy("slot_ts"))
    ] == [0, 0, 0, 1, 0, 0]


def test_slots_without_a_clinic_are_eligible_only_with_any_clinic_flag(one_patient):
    clinics_df = one_patient["clinic_settings"]
    slots_df = assign_clinic(stages.all_slots(one_patient, SETTINGS), clinics_df)
    assert [
        eligible_slots(slots_df, clinics_df, any_clinic).count()
        for any_clinic in (False, True)
    ] == [0, 6]


CHANGE_CASES = [
    ("Z", "2024-01-09 10:00:00.000001", "N"),
    ("Z", "2024-01-09 10:00", "J"),
    ("Z", "2024-01-10 11:00", "N"),
    ("P", "2024-01-10 08:00", "J"),
    ("H1", "2024-01-10 08:00", "Door Arts"),
    ("z", "2024-01-10 08:00", "Door Arts"),
    ("", "2024-01-10 08:00", "N"),
    (None, "2024-01-10 08:00", "N"),
]


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory):
    """Return a function that lists a column's values for a test case's slots. Each case has its own patient ID."""
    planned_ts = "2024-01-10 10:00"
    rescheduled_ts = "2024-01-24 10:00"
    changed_appointments = [
        make_appointment_mutations(
            f"{kind} {reason} {mutation_ts}",
            make_creation_step(planned_ts),
            (kind, mutation_ts, new_planned_ts, reason),
        )
        for kind, new_planned_ts in (
            ("Verplaatst", rescheduled_ts),
            ("Geannuleerd", planned_ts),
        )
        for reason, mutation_ts, _ in CHANGE_CASES
    ]
    lead_time_appointments = [
        make_appointment_mutations(
            f"lead {days}",
            make_creation_step(
                planned_ts, str(parse_timestamp(planned_ts) - timedelta(days))
            ),
            outcome="J",
        )
        for days in (6.5, 7.5, 89.5)
    ]
    attended_slots = {
        "year": [
            "2023-01-10 10:00",
            "2023-01-10 10:01",
            "2024-01-05 10:00",
            "2024-01-05 10:01",
            planned_ts,
        ],
        "call hour": ["2024-01-05 17:00", "2024-01-05 17:01", planned_ts],
    }
    sources = make_sources(
        spark,
        tmp_path_factory.mktemp("cases"),
        *changed_appointments,
        *lead_time_appointments,
        *(
            make_appointment_mutations(
                case_id, make_creation_step(slot_ts), outcome="J"
            )
            for case_id, timestamps in attended_slots.items()
            for slot_ts in timestamps
        ),
        make_appointment_mutations(
            "same day",
            make_creation_step(planned_ts),
            ("Verplaatst", "2024-01-10 08:00", "2024-01-10 15:00", "Z"),
        ),
        make_appointment_mutations(
            "lone cancellation", ("Geannuleerd", "2024-01-09 20:00", planned_ts, "Z")
        ),
        make_appointment_mutations("horizon", make_creation_step("2024-03-15 10:00")),
        make_appointment_mutations("horizon", make_creation_step("2024-03-16 10:00")),
        make_appointment_mutations(
            "entered late",
            make_creation_step(planned_ts, "2024-01-10 08:00"),
            outcome="J",
        ),
        make_appointment_mutations(
            "combined", make_creation_step(planned_ts), outcome="J"
        ),
        make_appointment_mutations(
            "combined", make_creation_step(planned_ts), outcome="N", arrival="10:20"
        ),
        make_appointment_mutations(
            "day load",
            make_creation_step(planned_ts),
            ("Geannuleerd", "2024-01-02 08:00", planned_ts, "Z"),
        ),
        make_appointment_mutations(
            "day load", make_creation_step("2024-01-10 11:00"), outcome="J"
        ),
        make_appointment_mutations(
            "day load", make_creation_step("2024-01-10 12:00"), outcome="N"
        ),
        make_appointment_mutations("open", make_creation_step(planned_ts), outcome="N"),
        make_appointment_mutations("open", make_creation_step("2024-02-15 10:00")),
        make_appointment_mutations("open", make_creation_step("2024-02-29 10:00")),
    )
    rows = collect_features(sources)
    return lambda case_id, column_name: [
        row[column_name] for row in rows if row["patient_id"] == case_id
    ]


@pytest.mark.parametrize("kind", ["Verplaatst", "Geannuleerd"])
@pytest.mark.parametrize(("reason", "when", "outcome"), CHANGE_CASES)
def test_reason_and_notice_period_determine_outcome(cases, kind, reason, when, outcome):
    assert cases(f"{kind} {reason} {when}", "outcome") == [outcome]


def test_same_day_reschedule_produces_no_slot(cases):
    assert cases("same day", "kind") == []


def test_cancellation_with_unknown_notice_is_attributed_to_provider(cases):
    assert cases("lone cancellation", "outcome") == ["Door Arts"]


def test_planned_slots_are_limited_to_30_day_horizon(cases):
    assert cases("horizon", "slot_date") == [day("2024-03-15")]


def test_same_day_booking_is_excluded(cases):
    assert cases("entered late", "kind") == []


def test_slot_deduplication_prefers_row_with_recorded_arrival(cases):
    assert cases("combined", "outcome") == ["N"]


def test_lead_days_are_rounded_half_to_even(cases):
    assert [cases(f"lead {days}", "lead_days") for days in (6.5, 7.5, 89.5)] == [
        [6],
        [8],
        [90],
    ]


def test_history_window_excludes_start_and_includes_end(cases):
    assert cases("year", "prior_shows")[-1] == 2


def test_call_time_cutoff_applies_to_last_show_but_not_previous_slot(cases):
    assert cases("call hour", "last_show_ts")[-1] == parse_timestamp("2024-01-05 17:00")
    assert cases("call hour", "previous_slot_ts")[-1] == parse_timestamp(
        "2024-01-05 17:01"
    )


def test_slot_cancelled_before_call_is_excluded_from_daily_count(cases):
    assert cases("day load", "appts_that_day") == [None, 2, 2]


def test_previous_outcome_is_null_when_previous_slot_is_pending(cases):
    assert cases("open", "previous_outcome") == [None, "N", None]
