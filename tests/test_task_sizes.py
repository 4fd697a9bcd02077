"""Tests that sorts scale by adding tasks of bounded size, without changing the results."""

import pytest

from tests.support import (
    assert_same_rows,
    configured,
    collect_records,
    track_materialized_dataframes,
)
from tests.test_dataset_volume import make_sources, make_rescheduled_appointment
from tests.test_volume import sum_shuffle_metric
from turnout.operators.sampling import cap_rows_per_patient
from turnout.plans import stages
from turnout.queries import DEFAULT_SETTINGS

APPOINTMENTS, ROWS_PER_TASK = 400, 100
SMALL_TASK_CONF = {
    "spark.turnout.rowsPerTask": f"{ROWS_PER_TASK}",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_task_rows(df):
    partition_ids = [
        row.task for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    ]
    return max(map(partition_ids.count, set(partition_ids)))


def test_dataset_is_sorted_in_bounded_tasks_without_extra_shuffles(
    spark, tmp_path, monkeypatch
):
    log = [
        row
        for n in range(APPOINTMENTS)
        for row in make_rescheduled_appointment(n, f"{n % 200}", f"{n % 200}")
    ]
    sources = make_sources(spark, tmp_path, log)
    expected = collect_records(
        stages.build_dataset(sources, DEFAULT_SETTINGS, DEFAULT_SETTINGS.train_range)
    )
    materialized = track_materialized_dataframes(spark, monkeypatch)
    with configured(spark, SMALL_TASK_CONF):
        extract = stages.cohort(sources, DEFAULT_SETTINGS, DEFAULT_SETTINGS.train_range)
        slots_with_history = stages.build_slots_with_history(
            extract, DEFAULT_SETTINGS, ()
        )
        [slots] = (df for df in materialized if "action_ts" in df.columns)
        assert get_max_task_rows(slots) <= 2 * ROWS_PER_TASK
        assert get_max_task_rows(slots_with_history) <= 2 * ROWS_PER_TASK
        assert len(log) <= sum_shuffle_metric(slots, "mutation_ts") < 1.1 * len(log)
        actual = collect_records(
            stages.build_dataset(
                sources, DEFAULT_SETTINGS, DEFAULT_SETTINGS.train_range
            )
        )
    assert len(expected) > APPOINTMENTS
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("count", [1_200, 3_600])
def test_training_sample_is_drawn_in_bounded_tasks(spark, count):
    slots = spark.range(count).selectExpr(
        "string(id DIV 3) AS patient_id",
        "TIMESTAMP_NTZ '2021-01-04 09:00' + make_dt_interval(int(id % 3)) AS slot_ts",
    )
    expected = collect_records(cap_rows_per_patient(slots, 10, 42))
    with configured(spark, SMALL_TASK_CONF):
        sample = cap_rows_per_patient(slots, 10, 42)
        assert get_max_task_rows(sample) <= 2 * ROWS_PER_TASK
        assert_same_rows(collect_records(sample), expected)
