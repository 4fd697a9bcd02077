"""Tests that streaming tables match batch results regardless of micro-batch boundaries, ordering or restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, day, index_rows_by, collect_records
from turnout.functions.codes import IS_CANCELLATION, IS_RESCHEDULE
from turnout.functions.expressions import aggregate
from turnout.operators import agenda, calls, slots, suppression
from turnout.operators.cleaning import clean_mutations, cast_mutation_types
from turnout.operators.clinics import CLINIC_OR_NONE, assign_clinic
from turnout.queries import DEFAULT_SETTINGS
from turnout.sources.readers import Sources
from turnout.sources.schemas import MUTATION_KEY, MUTATIONS
from turnout.streaming.appointments import (
    AppointmentState,
    ClinicActivity,
    LateChangeAlerts,
    SlotJournal,
    SlotTable,
)
from turnout.streaming.calls import (
    ReachedPatients,
    RequestFollowups,
    combine_requests_and_mutations,
)
from turnout.streaming.mutations import IngestedMutations, KnownMutations
from turnout.streaming.runner import read_source_stream


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    return Sources.in_folder(spark, awkward_dir)


@pytest.fixture(scope="module")
def stream(sources, tmp_path_factory):
    """Return a function that streams a table from three files, split round-robin so duplicates span micro-batches."""
    input_dir = tmp_path_factory.mktemp("inbox")
    for table_name in (MUTATIONS, "call_entries"):
        sources[table_name].repartition(3).write.parquet(str(input_dir / table_name))
    return lambda table_name: read_source_stream(
        sources.spark, table_name, str(input_dir / table_name), files_per_batch=1
    )


@pytest.fixture
def follow(spark, tmp_path):
    """Return a function that runs a stream to completion, crashing once between a batch write and its commit."""

    def run_with_restart(table_factory, stream_df):
        failing_table = table_factory(spark, str(tmp_path))
        original_apply = failing_table.apply

        def apply_and_crash(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

        failing_table.apply = apply_and_crash
        with pytest.raises(StreamingQueryException, match="power cut"):
            failing_table.follow(stream_df).awaitTermination()
        restarted_table = table_factory(spark, str(tmp_path))
        restarted_table.follow(stream_df).awaitTermination()
        return restarted_table.read()

    return run_with_restart


def assert_equals_batch(actual_df, batch_df):
    expected_rows = collect_records(batch_df.select(*actual_df.columns))
    assert expected_rows
    assert_same_rows(collect_records(actual_df), expected_rows)


def test_ingestion_deduplicates_mutations_and_keeps_rows_intact(
    sources, stream, follow
):
    ingested_df = follow(IngestedMutations, stream(MUTATIONS))
    assert_equals_batch(
        ingested_df.select(*MUTATION_KEY), sources.log.select(*MUTATION_KEY).distinct()
    )
    assert ingested_df.subtract(
        cast_mutation_types(sources.log).select(*ingested_df.columns)
    ).isEmpty()


def test_appointment_state(sources, stream, follow):
    expected_df = agenda.appointment_state(clean_mutations(sources.log))
    assert_equals_batch(follow(AppointmentState, stream(MUTATIONS)), expected_df)


def test_late_change_alerts(sources, stream, follow):
    expected_df = sources.profile.appointments.apply(
        clean_mutations(sources.log), slots.late_changes
    )
    assert_equals_batch(follow(LateChangeAlerts, stream(MUTATIONS)), expected_df)


def test_clinic_activity(sources, stream, follow):
    mutations_df = assign_clinic(
        clean_mutations(sources.log), sources["clinic_settings"]
    )
    dated_df = mutations_df.selectExpr(
        "date(mutation_ts) AS mutation_date",
        f"{CLINIC_OR_NONE} AS clinic",
        "mutation_type",
    )
    expected_df = aggregate(
        dated_df.groupBy("mutation_date", "clinic"),
        mutations="count(*)",
        moves=f"count_if({IS_RESCHEDULE})",
        cancellations=f"count_if({IS_CANCELLATION})",
    )
    table_factory = partial(ClinicActivity, clinic_settings=sources["clinic_settings"])
    assert_equals_batch(follow(table_factory, stream(MUTATIONS)), expected_df)


def test_reached_patients(sources, stream, follow):
    actual_df = follow(
        partial(ReachedPatients, call_patients=sources["call_patients"]),
        stream("call_entries"),
    )
    assert_equals_batch(
        actual_df,
        suppression.reached_patients(sources["call_entries"], sources["call_patients"]),
    )


def test_request_followups(sources, stream, follow):
    actual_df = follow(
        RequestFollowups,
        combine_requests_and_mutations(stream("call_entries"), stream(MUTATIONS)),
    )
    requests_df = calls.change_requests(sources["call_entries"])
    assert_equals_batch(
        actual_df, calls.request_followups(requests_df, clean_mutations(sources.log))
    )


def test_batch_retry_recovers_from_failure_between_table_writes(
    spark, sources, tmp_path, monkeypatch
):
    table = AppointmentState(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr(KnownMutations, "of_appointments")
        with pytest.raises(AttributeError):
            table.apply(sources.log, 0)
    table.apply(sources.log, 0)
    assert_equals_batch(
        table.read(), agenda.appointment_state(clean_mutations(sources.log))
    )


def test_slot_table_matches_full_rebuild_after_every_batch(spark, sources, tmp_path):
    table, batch_id_by_row = (
        SlotTable(spark, str(tmp_path), DEFAULT_SETTINGS.run_date),
        {},
    )
    bucket_expr = "pmod(xxhash64(seq, postcode), 3)"
    for batch_id, bucket in enumerate([0, 1, 2, 1]):
        table.apply(sources.log.filter(f"{bucket_expr} = {bucket}"), batch_id)
        received_df = clean_mutations(
            sources.log.filter(f"{bucket_expr} <= {batch_id}")
        )
        rebuilt_df = slots.build_slots(
            received_df, sources.profile.appointments, DEFAULT_SETTINGS.run_date
        )
        expected_rows = [
            tuple(row.values())
            for row in collect_records(rebuilt_df.select(*table.read().columns[:-1]))
        ]
        batch_id_by_row = {
            row: batch_id_by_row.get(row, batch_id) for row in expected_rows
        }
        actual_rows = [tuple(row.values()) for row in collect_records(table.read())]
        assert (
            len(actual_rows) == len(expected_rows)
            and {row[:-1]: row[-1] for row in actual_rows} == batch_id_by_row
        )
    assert set(batch_id_by_row.values()) == {0, 1, 2}


def test_advancing_run_date_updates_slots_and_records_changes(spark, sources, tmp_path):
    replayed_state = {}
    for run_date, input_filter in (
        ("2021-05-20", "true"),
        ("2021-06-10", "false"),
        ("2022-06-15", "false"),
    ):
        journal = SlotJournal(spark, str(tmp_path))
        table = journal.run(sources.log.filter(input_filter), day(run_date))
        snapshot_df = table.read().drop("changed_in_batch")
        assert_equals_batch(
            snapshot_df,
            slots.build_slots(
                sources.mutations, sources.profile.appointments, day(run_date)
            ),
        )
        for row in collect_records(
            journal.changes.read_part(table.stored_run_date()).drop("run_date")
        ):
            change_type = row.pop("change")
            previous_row = replayed_state.pop((row["patient_id"], row["slot_ts"]), None)
            assert change_type == (
                "insert"
                if previous_row is None
                else "delete" if previous_row == row else "update"
            )
            replayed_state |= index_rows_by(
                [row] * (change_type != "delete"), *slots.SLOT_KEY
            )
        assert replayed_state == index_rows_by(
            collect_records(snapshot_df), *slots.SLOT_KEY
        )
