"""Dataset builds minimize slot shuffles and match the result of running each stage separately."""

from datetime import timedelta

import pytest

from tests.support import (
    assert_same_rows,
    configured,
    day,
    parse_timestamp,
    collect_records,
    track_materialized_dataframes,
    write_sources,
)
from tests.test_volume import sum_shuffle_metric
from turnout.operators.context import postcode_dimension
from turnout.operators.population import ELIGIBILITY_COLUMNS, eligible_slots
from turnout.operators.slots import build_slots
from turnout.plans import stages
from turnout.queries import DEFAULT_SETTINGS
from turnout.sources.readers import Sources

NUM_APPOINTMENTS = 300


def make_rescheduled_appointment(appointment_id, initial_patient_id, final_patient_id):
    """Generate the mutations for an appointment that is booked, rescheduled by a week and attended."""
    slot_date = day("2019-09-02") + timedelta(appointment_id)
    booked_ts = parse_timestamp(f"{slot_date} 09:00") - timedelta(30)
    common_fields = {
        **{
            "appointment_id": appointment_id,
            "slot_date": slot_date,
            "slot_time": "10:00",
            "entry_date": booked_ts.date(),
        },
        **{
            "contact_type": "F",
            "without_patient": 0,
            "outcome": "J",
            "reason": "N",
            "agenda": "A",
            "age": 40.0,
        },
    }
    mutations = [
        (None, slot_date - timedelta(7), initial_patient_id),
        ("Verplaatst", slot_date, initial_patient_id),
        (None, slot_date, final_patient_id),
    ]
    return [
        common_fields
        | {
            "seq": 3 * appointment_id + n,
            "mutation_ts": booked_ts + timedelta(n),
            "mutation_type": mutation_type,
            "patient_id": patient_id,
        }
        | {"planned_date": f"{planned_date}", "planned_ts": f"{planned_date} 10:00:00"}
        for n, (mutation_type, planned_date, patient_id) in enumerate(mutations)
    ]


def make_sources(spark, folder, mutations):
    clinics = [{"clinic": "Eyes", "active": True, "agendas": ["A"]}]
    return Sources.in_folder(
        spark,
        write_sources(folder, appointment_mutations=mutations, clinic_settings=clinics),
    )


@pytest.fixture
def log():
    return [
        row
        for n in range(NUM_APPOINTMENTS)
        for row in make_rescheduled_appointment(n, f"{n % 20}", f"{n % 20}")
    ]


def test_slots_are_shuffled_once(spark, tmp_path, monkeypatch, log):
    materialized_dfs = track_materialized_dataframes(spark, monkeypatch)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dataset_df = stages.build_dataset(
            make_sources(spark, tmp_path, log),
            DEFAULT_SETTINGS,
            DEFAULT_SETTINGS.train_range,
        )
        assert (
            sum(
                sum_shuffle_metric(df, "action_ts")
                for df in [*materialized_dfs, dataset_df]
            )
            == 2 * NUM_APPOINTMENTS
        )


def test_mutation_and_slot_shuffle_bytes_per_row_are_bounded(
    spark, tmp_path, monkeypatch, log
):
    materialized_dfs = track_materialized_dataframes(spark, monkeypatch)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dataset_df = stages.build_dataset(
            make_sources(spark, tmp_path, log),
            DEFAULT_SETTINGS,
            DEFAULT_SETTINGS.train_range,
        )
        [slots_df] = (df for df in materialized_dfs if "action_ts" in df.columns)
        assert (
            0 < sum_shuffle_metric(slots_df, "mutation_ts", "dataSize") < 150 * len(log)
        )
        assert (
            0
            < sum_shuffle_metric(dataset_df, "action_ts", "dataSize")
            < 150 * 2 * NUM_APPOINTMENTS
        )


def test_appointments_that_change_patient_keep_their_features(spark, tmp_path, log):
    for appointment_id, patient_ids in enumerate(
        [("1", "2"), ("3", ""), ("", "4")], start=NUM_APPOINTMENTS
    ):
        log += make_rescheduled_appointment(appointment_id, *patient_ids)
    log += [
        row
        for n in range(320, 330)
        for row in make_rescheduled_appointment(n, f"{n % 5}", f"{n % 5}")
    ]
    sources = make_sources(spark, tmp_path, log)
    period = DEFAULT_SETTINGS.train_range
    actual_df = stages.build_dataset(sources, DEFAULT_SETTINGS, period)
    mutations_df, profile = stages.cohort(sources, DEFAULT_SETTINGS, period)
    slots_df = build_slots(
        mutations_df, profile.appointments, DEFAULT_SETTINGS.run_date
    )
    postcodes_df = postcode_dimension(sources["postcodes"])
    features_df = stages.with_features(
        slots_df,
        profile,
        postcodes_df,
        DEFAULT_SETTINGS,
        {*actual_df.columns, *ELIGIBILITY_COLUMNS},
    )
    expected = collect_records(
        eligible_slots(features_df.filter(period.covers("slot_date")), sources.clinics)[
            actual_df.columns
        ]
    )
    assert len(expected) > NUM_APPOINTMENTS
    assert_same_rows(collect_records(actual_df), expected)
