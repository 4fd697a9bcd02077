"""Test change log cleaning, with and without the fast path that shuffles by appointment."""

import pytest

from tests.support import assert_same_rows, column, frame, collect_records
from turnout.operators import cleaning
from turnout.operators.skew import LogProfile
from turnout.sources.readers import Sources
from turnout.sources.schemas import MUTATIONS


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return Sources.in_folder(spark, awkward_dir).log


def test_deduplication_prefers_populated_then_empty_then_null_postcode(spark):
    duplicates = [
        (1, "9999 ZZ"),
        (1, "1000 AA"),
        (1, ""),
        (1, None),
        (2, None),
        (2, ""),
        (3, None),
    ]
    rows = [
        {"seq": seq, "postcode": postcode, "code": repr(postcode)}
        for seq, postcode in duplicates
    ]
    cleaned_df = cleaning.clean_mutations(frame(spark, rows, MUTATIONS))
    assert column(cleaned_df, "code", "seq") == ["'1000 AA'", "''", "None"]


def test_extra_columns_pass_through(log):
    cleaned_df = cleaning.clean_mutations(
        log.selectExpr("*", "'' AS `room name`", "7 AS floor")
    )
    assert collect_records(cleaned_df.select("room name", "floor").distinct()) == [
        {"room name": None, "floor": 7}
    ]


def test_fast_path_matches_general_path_when_duplicates_share_appointment_id(log):
    consistent_df = log.selectExpr(
        "* EXCEPT (appointment_id)", "seq DIV 10 AS appointment_id"
    )
    assert (
        cleaning.copies_are_ordinary(log),
        cleaning.copies_are_ordinary(consistent_df),
    ) == (False, True)
    assert_same_rows(
        collect_records(cleaning.clean_by_appointment(consistent_df)),
        collect_records(cleaning.clean_mutations(consistent_df)),
    )


def test_excessive_duplicates_disable_fast_path_without_flagging_hot_keys(spark):
    duplicated_df = spark.range(600_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS seq",
        "seq AS appointment_id",
        "string(seq) AS patient_id",
        "'' AS postcode",
    )
    profile = LogProfile.of(duplicated_df)
    assert not cleaning.copies_are_ordinary(duplicated_df)
    assert profile.appointments.heavy == profile.patients.heavy == ()
    assert (
        cleaning.blank_to_null(duplicated_df)
        .filter(f"NOT {profile.postcodes.is_heavy}")
        .isEmpty()
    )
