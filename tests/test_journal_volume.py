"""Test shuffle volume for a slot journal's initial load, which has no prior state to look up or compare."""

from tests.support import frame, collect_records, track_materialized_dataframes
from tests.test_dataset_volume import make_rescheduled_appointment
from tests.test_volume import sum_shuffle_metric
from turnout.queries import DEFAULT_SETTINGS
from turnout.streaming.appointments import SlotJournal


def test_initial_load_shuffles_slots_once(spark, tmp_path, monkeypatch):
    materialized_dfs = track_materialized_dataframes(spark, monkeypatch)
    journal = SlotJournal(spark, str(tmp_path))
    mutations = [
        row
        for n in range(100)
        for row in make_rescheduled_appointment(n, f"{n}", f"{n}")
    ]
    journal.run(
        frame(spark, mutations, "appointment_mutations"), DEFAULT_SETTINGS.run_date
    )
    assert [row["change"] for row in collect_records(journal.changes.read())] == [
        "insert"
    ] * 200
    assert sum(sum_shuffle_metric(df, "action_ts") for df in materialized_dfs) == 200
