"""Test model metrics and sketch-based approximate reports against brute-force references."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests.scores import (
    brute_force_auc,
    brute_force_selection_probability,
    make_scored_slots,
)
from tests.support import (
    assert_same_rows,
    frame,
    group_rows_by,
    index_rows_by,
    collect_records,
    query_duckdb,
)
from turnout.operators import metrics
from turnout.operators.reports import frequent_keys
from turnout.queries import change_log
from turnout.queries.plain_sql import SQL_FOLDER, load_statements


@pytest.fixture(params=["whole groups", "split groups"])
def scored(spark, request):
    if request.param == "split groups":
        request.getfixturevalue("split_heavy_keys")
    return make_scored_slots(spark).filter("label IS NOT NULL")


def collect_by_clinic(df):
    return group_rows_by(collect_records(df), "clinic")


def test_roc_auc_matches_brute_force(scored):
    expected = [
        {"clinic": clinic, "auc": brute_force_auc(rows)}
        for clinic, rows in collect_by_clinic(scored).items()
    ]
    assert_same_rows(collect_records(metrics.roc_area(scored, ["clinic"])), expected)


def test_roc_auc_is_null_for_single_class_groups(spark):
    df = frame(
        spark,
        [("shows", 0, 0.1), ("absences", 1, 0.2)],
        "clinic string, label int, score double",
    )
    assert [
        row["auc"] for row in collect_records(metrics.roc_area(df, ["clinic"]))
    ] == [None, None]


def test_pooled_recall_ranks_patients_and_counts_slots(scored):
    def compute_recall(slots):
        scores_by_date = defaultdict(dict)
        for row in sorted(slots, key=lambda row: row["score"]):
            scores_by_date[row["slot_date"]][row["patient_id"]] = row["score"]
        no_shows = [
            (scores_by_date[row["slot_date"]], row["patient_id"])
            for row in slots
            if row["label"] == 1
        ]
        return mean(
            brute_force_selection_probability(
                daily_scores[patient_id], list(daily_scores.values())
            )
            for daily_scores, patient_id in no_shows
        )

    expected = [
        {"clinic": clinic, "recall": compute_recall(rows)}
        for clinic, rows in collect_by_clinic(scored).items()
    ]
    assert_same_rows(
        collect_records(metrics.pooled_recall(scored, ["clinic"], 0.2)), expected
    )


def test_calibration_matches_brute_force(scored):
    expected = []
    for clinic, rows in collect_by_clinic(scored).items():
        rows.sort(key=lambda row: (row["score"], row["patient_id"], row["slot_ts"]))
        for decile in range(10):
            decile_rows = [
                row for rank, row in enumerate(rows) if 10 * rank // len(rows) == decile
            ]
            no_show_count = sum(row["label"] for row in decile_rows)
            expected.append(
                {
                    "clinic": clinic,
                    "band": decile + 1,
                    "slots": len(decile_rows),
                    "absences": no_show_count,
                    "mean_score": mean(row["score"] for row in decile_rows),
                    "observed_share": no_show_count / len(decile_rows),
                    "brier": mean(
                        (row["score"] - row["label"]) ** 2 for row in decile_rows
                    ),
                }
            )
    assert_same_rows(collect_records(metrics.calibration(scored)), expected)


def test_approx_distinct_patients_is_within_tolerance(spark, medium_dir):
    patients_by_group = defaultdict(list)
    for row in query_duckdb(medium_dir, load_statements(SQL_FOLDER)["slot_input"]):
        if (
            row["contact_type"] == "F"
            and row["without_patient"] == 0
            and row["planned_date"]
        ):
            for clinic in (row["clinic"] or "(none)", "(all)"):
                for period in (
                    str(row["planned_date"])[:7],
                    str(row["planned_date"])[:4],
                    "all",
                ):
                    patients_by_group[clinic, period].append(row["patient_id"])
    report = index_rows_by(
        collect_records(change_log.approx_distinct_patients(spark, medium_dir)),
        "clinic",
        "period",
    )
    assert report.keys() == patients_by_group.keys()
    for key, patient_ids in patients_by_group.items():
        assert report[key]["mutations"] == len(patient_ids)
        assert report[key]["patients"] == pytest.approx(
            len(set(patient_ids)), rel=0.05, abs=2
        )


def assert_heavy_key_report(report_df, rows, columns):
    exact_counts = Counter(
        (name, row[name]) for row in rows for name in columns if row[name]
    )
    estimates = {
        (row["column_name"], row["key_value"]): row
        for row in collect_records(report_df)
    }
    assert {
        key for key, count in exact_counts.items() if count >= len(rows) / 100
    } <= estimates.keys()
    for key, row in estimates.items():
        assert exact_counts[key] >= len(rows) / 200 and row["total_rows"] == len(rows)
        assert row["estimated_rows"] == pytest.approx(
            exact_counts[key], abs=len(rows) / 200
        )


def test_frequent_keys_in_raw_change_log(spark, awkward_dir):
    mutations = query_duckdb(awkward_dir, "SELECT * FROM appointment_mutations")
    columns = ["patient_id", "postcode", "agenda", "subagenda", "code"]
    assert_heavy_key_report(
        change_log.approx_frequent_keys(spark, awkward_dir), mutations, columns
    )


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        [str(number) for number in range(60_000)]
        + ["just enough"] * 1_000
        + ["too rare"] * 499
    )
    values += ["third"] * 33_000 + [None, ""] * 2_750
    random.Random(2).shuffle(values)
    rows = [{"value": value} for value in values]
    assert_heavy_key_report(
        frequent_keys(frame(spark, rows, "value string"), ["value"]), rows, ["value"]
    )
