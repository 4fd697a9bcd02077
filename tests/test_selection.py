"""Tests for call list selection, trial arms and sampling against brute-force results and expected distributions."""

import math
from collections import Counter

import pytest

from tests.scores import brute_force_selection_probability, make_scored_slots
from tests.support import (
    assert_same_rows,
    column,
    day,
    frame,
    group_rows_by,
    collect_records,
)
from turnout.operators import calls, selection
from turnout.operators.sampling import cap_rows_per_patient, with_permuted_columns
from turnout.queries import call_lists, reports
from turnout.settings import CallListSettings

ARMS = ("per_clinic_arm", "listed", "called", "by_call_centre")


def assert_within_sampling_error(successes, probabilities):
    assert abs(successes - sum(probabilities)) <= 1 + 4 * math.sqrt(
        sum(p * (1 - p) for p in probabilities)
    )


def assert_selection_matches_probabilities(groups):
    for rows in groups.values():
        scores = [row["score"] for row in rows]
        assert [row["chance"] for row in rows] == pytest.approx(
            [brute_force_selection_probability(score, scores) for score in scores]
        )
        assert all(row["group_size"] == len(rows) for row in rows)
    all_rows = sum(groups.values(), [])
    assert all(
        row["listed"] == row["chance"] for row in all_rows if row["chance"] in (0, 1)
    )
    assert_within_sampling_error(
        sum(row["listed"] for row in all_rows), [row["chance"] for row in all_rows]
    )


@pytest.fixture(scope="module")
def slots(spark):
    return make_scored_slots(spark)


@pytest.fixture(scope="module")
def days(slots):
    return selection.patient_day_risk(slots)


@pytest.fixture(scope="module")
def decided(days):
    return selection.make_call_decisions(days, CallListSettings())


@pytest.mark.parametrize(
    ("share", "chances"),
    [
        (0.4, [1, 1 / 3, 1 / 3, 1 / 3, 0]),
        (0.2, [1, 0, 0, 0, 0]),
        (0, [0] * 5),
        (1, [1] * 5),
    ],
)
def test_ties_at_cutoff_split_remaining_quota(spark, share, chances):
    rows = [
        (str(index), day("2022-01-03"), score)
        for index, score in enumerate([0.9, 0.7, 0.7, 0.7, 0.1])
    ]
    patients_df = frame(spark, rows, "patient_id string, slot_date date, score double")
    assert (
        column(
            selection.select_top_fraction(
                patients_df, ["slot_date"], CallListSettings(share)
            ),
            "chance",
            "patient_id",
        )
        == chances
    )


def test_top_fraction_per_day(days):
    rows = collect_records(
        selection.select_top_fraction(days, ["slot_date"], CallListSettings())
    )
    assert_selection_matches_probabilities(group_rows_by(rows, "slot_date"))


def test_half_of_each_clinic_day_is_assigned_to_per_clinic_arm(decided):
    rows = collect_records(decided)
    for patients in group_rows_by(rows, "slot_date", "clinic").values():
        assert sum(row["per_clinic_arm"] for row in patients) == round(
            len(patients) / 2
        )
    scoped_rows = [
        row | {"scope": row["clinic"] if row["per_clinic_arm"] else "hospital"}
        for row in rows
    ]
    assert_selection_matches_probabilities(
        group_rows_by(scoped_rows, "slot_date", "scope")
    )
    high_risk_rows = [row for row in rows if row["score"] > 0.5]
    assert_within_sampling_error(
        sum(row["per_clinic_arm"] for row in high_risk_rows),
        [0.5] * len(high_risk_rows),
    )


def test_trial_arms_are_nested(decided):
    rows = collect_records(decided)
    listed_count, called_count, call_centre_count = (
        sum(row[name] for row in rows) for name in ARMS[1:]
    )
    assert all(row["by_call_centre"] <= row["called"] <= row["listed"] for row in rows)
    assert_within_sampling_error(called_count, [0.65] * listed_count)
    assert_within_sampling_error(call_centre_count, [0.5] * called_count)


def test_decisions_are_independent_of_partitioning_and_skew_handling(
    days, decided, split_heavy_keys
):
    assert_same_rows(
        collect_records(
            selection.make_call_decisions(days.repartition(3), CallListSettings())
        ),
        collect_records(decided),
    )


def test_zero_list_share_assigns_no_trial_arms(days):
    assert not any(
        row[name]
        for row in collect_records(
            selection.make_call_decisions(days, CallListSettings(list_share=0))
        )
        for name in ARMS
    )


def test_unscored_patients_use_no_quota_and_decisions_default_to_zero(slots):
    scored_df = slots.selectExpr(
        "* EXCEPT (score)", "IF(clinic = 'A', score, NULL) AS score"
    )
    patient_days = group_rows_by(
        collect_records(selection.call_list(scored_df, CallListSettings())),
        "patient_id",
        "slot_date",
    )
    ranked_rows = [
        rows[0]
        for rows in patient_days.values()
        if any(row["score"] is not None for row in rows)
    ]
    assert sum(map(len, patient_days.values())) == slots.count()
    assert sum(rows[0]["chance"] for rows in patient_days.values()) == pytest.approx(
        len(ranked_rows) / 5
    )
    for rows in patient_days.values():
        decisions = {
            tuple(row[name] for name in selection.DECISION_COLUMNS) for row in rows
        }
        assert len(decisions) == 1
        assert rows[0]["day_score"] == max(
            (row["score"] for row in rows if row["score"] is not None), default=None
        )
        assert rows[0]["day_score"] is not None or decisions == {(0, 0, 0, 0, 0)}


def test_empty_call_list_includes_decision_columns(slots):
    empty_df = selection.call_list(slots.limit(0), CallListSettings())
    assert empty_df.count() == 0 and set(selection.DECISION_COLUMNS) <= set(
        empty_df.columns
    )


def test_backtest_computes_daily_recall(slots):
    for rows in group_rows_by(
        collect_records(selection.backtest_selection(slots, CallListSettings())),
        "slot_date",
    ).values():
        listed_flags = [row["listed"] for row in rows if row["label"] == 1]
        assert {row["day_recall"] for row in rows} == {
            sum(listed_flags) / len(listed_flags) if listed_flags else None
        }


def test_approximate_cutoffs_are_within_bounds(days):
    scores_by_date = {
        date: [row["score"] for row in rows]
        for date, rows in group_rows_by(collect_records(days), "slot_date").items()
    }
    cutoffs = collect_records(selection.approx_cutoffs(days, 0.2))
    assert len(cutoffs) == len(scores_by_date)
    for row in cutoffs:
        scores = scores_by_date[row["slot_date"]]
        above_cutoff = sum(score > row["cutoff"] for score in scores)
        at_cutoff = scores.count(row["cutoff"])
        assert (row["patient_days"], row["above_cutoff"], row["at_cutoff"]) == (
            len(scores),
            above_cutoff,
            at_cutoff,
        )
        assert (
            at_cutoff > 0
            and above_cutoff <= 0.21 * len(scores)
            and above_cutoff + at_cutoff >= 0.19 * len(scores)
        )


def test_trial_effect(decided):
    def get_trial_group(row):
        return calls.TRIAL_GROUPS[
            3 - row["listed"] - row["called"] - row["by_call_centre"]
        ]

    labelled_rows = [
        row | {"group": get_trial_group(row)}
        for row in collect_records(decided)
        if row["labelled"]
    ]
    groups = group_rows_by(labelled_rows, "per_clinic_arm", "group")
    absence_rates = {
        key: sum(row["absences"] > 0 for row in rows) / len(rows)
        for key, rows in groups.items()
    }
    variances = {
        key: rate * (1 - rate) / len(groups[key]) for key, rate in absence_rates.items()
    }
    report = collect_records(calls.trial_effect(decided))
    assert len(report) == 8
    for row in report:
        key, control_key = (row["per_clinic_arm"], row["trial_group"]), (
            row["per_clinic_arm"],
            "control",
        )
        assert (row["patient_days"], row["missed_share"]) == pytest.approx(
            (len(groups[key]), absence_rates[key])
        )
        effect = (
            absence_rates[key] - absence_rates[control_key],
            1.96 * math.sqrt(variances[key] + variances[control_key]),
        )
        was_called = row["trial_group"] in calls.TRIAL_GROUPS[:2]
        assert (row["difference"], row["margin"]) == (
            pytest.approx(effect) if was_called else (None, None)
        )


def test_random_assignments_are_consistent_across_queries(spark, small_dir):
    def collect_patient_days(query, columns):
        rows = collect_records(query(spark, small_dir))
        return {
            (row["patient_id"], row["slot_date"], *(row[name] for name in columns))
            for row in rows
        }

    assignments = collect_patient_days(call_lists.trial_arms, ARMS)
    assert collect_patient_days(call_lists.replay_call_lists, ARMS) == assignments
    assert collect_patient_days(call_lists.strategy_split, ARMS[:2]) == {
        row[:4] for row in assignments
    }
    assert collect_patient_days(call_lists.top_fraction_per_day, []) == {
        row[:2] for row in assignments
    }
    assert sum(
        row["patient_days"]
        for row in collect_records(call_lists.approx_daily_cutoff(spark, small_dir))
    ) == len(assignments)
    assert (
        0
        < sum(
            row["patient_days"]
            for row in collect_records(reports.trial_effect(spark, small_dir))
        )
        <= len(assignments)
    )


def test_sample_keeps_one_to_ten_rows_per_patient(slots):
    row_counts = Counter(row["patient_id"] for row in collect_records(slots))
    samples = group_rows_by(
        collect_records(cap_rows_per_patient(slots, 10, 42)), "patient_id"
    )
    assert samples.keys() == row_counts.keys()
    assert all(
        len(rows) <= 10 and rows[0]["patient_rows"] == row_counts[patient_id]
        for patient_id, rows in samples.items()
    )
    inclusion_probabilities = [
        1 - (1 - 1 / row_count) ** 10
        for row_count in row_counts.values()
        for _ in range(row_count)
    ]
    assert_within_sampling_error(
        sum(map(len, samples.values())), inclusion_probabilities
    )


def test_sample_depends_only_on_rows_and_seed(spark, slots, request):
    sample = collect_records(cap_rows_per_patient(slots, 10, 42))
    assert {
        str(row) for row in collect_records(cap_rows_per_patient(slots, 10, 43))
    } != {str(row) for row in sample}
    request.getfixturevalue("split_heavy_keys")
    assert_same_rows(
        collect_records(cap_rows_per_patient(slots.repartition(3), 10, 42)), sample
    )


@pytest.mark.parametrize(
    "claimed_rows", [3_000, 1_000_000], ids=["one ring", "many rings"]
)
def test_permutation_preserves_values_and_has_no_fixed_points(slots, claimed_rows):
    rows = collect_records(
        with_permuted_columns(slots, ["patient_id", "slot_ts"], claimed_rows, 42)
    )
    original_keys = [(row["patient_id"], row["slot_ts"]) for row in rows]
    permuted_keys = [tuple(row["donor"].values()) for row in rows]
    assert sorted(permuted_keys) == sorted(original_keys)
    assert all(
        original != permuted for original, permuted in zip(original_keys, permuted_keys)
    )
