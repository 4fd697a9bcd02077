"""Test that alerts are recomputed only for appointments that can trigger one."""

from tests.support import (
    frame,
    parse_timestamp,
    collect_records,
    track_materialized_dataframes,
)
from tests.test_volume import sum_shuffle_metric
from turnout.streaming.appointments import LateChangeAlerts

# A synthetic booking and its cancellation one hour before the appointment.
BOOKING = {
    **{
        "patient_id": "1",
        "mutation_ts": parse_timestamp("2022-01-03 09:00"),
        "postcode": "2000 BB",
    },
    **{
        "planned_date": "2022-02-01",
        "planned_ts": "2022-02-01 10:00:00",
        "contact_type": "F",
        "without_patient": 0,
    },
}
LATE_CANCELLATION = {
    "appointment_id": 7,
    "seq": 900,
    "mutation_type": "Geannuleerd",
    "mutation_ts": parse_timestamp("2022-02-01 09:00"),
}


def test_only_cancelled_appointments_are_shuffled(spark, tmp_path, monkeypatch):
    materialized_dfs = track_materialized_dataframes(spark, monkeypatch)
    alerts = LateChangeAlerts(spark, str(tmp_path))
    mutations = [BOOKING | {"appointment_id": n, "seq": n} for n in range(500)] + [
        BOOKING | LATE_CANCELLATION
    ]
    alerts.apply(frame(spark, mutations, "appointment_mutations"), 0)
    assert sum(sum_shuffle_metric(df, "mutation_ts") for df in materialized_dfs) == 2
    assert [row["seq"] for row in collect_records(alerts.read())] == [900]

    superseding_duplicate = (
        BOOKING | LATE_CANCELLATION | {"mutation_type": None, "postcode": "1000 AA"}
    )
    alerts.apply(frame(spark, [superseding_duplicate], "appointment_mutations"), 1)
    assert collect_records(alerts.read()) == []
