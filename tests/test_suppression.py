"""Tests for the suppression rules that exclude patients from reminder calls."""

import json
import random

from tests.support import day, frame, parse_timestamp, collect_records
from turnout.operators import suppression
from turnout.plans.jobs import Outputs, report_unreadable_opt_outs
from turnout.sources.readers import read_documents

RUN_DATE = day("2022-06-15")
# Synthetic opt-out documents, most of them deliberately malformed.
BODIES = [
    '{"patientnrs": ["007", "007", " 8", "", null, 9, true, ["10"], {"a": "11"}, "\\u00e9\\n"]}',
    '\n{"other": {"patientnrs": ["12"]},\r\n "patientnrs": ["007"]}\n',
    '{"note": 1, "note": 2, "patientnrs": ["13"]}',
    '{"patientnrs": []}',
    '{"patientnrs": ["14"]} and more',
    '{"patientnrs": ["15"]}, {"patientnrs": ["16"]}',
    '{"patientnrs": ["17"]}]',
    '[{"patientnrs": ["18"]}]',
    '{"patientnrs": ["19",]}',
    '{"patientnrs": [020, "21"]}',
    "{'patientnrs': ['22']}",
    '{"PATIENTNRS": ["23"]}',
    '{"patientnrs": "24"}',
    '{"patientnrs": "[\\"25\\"]"}',
    '{"patientnrs": null}',
    '{"patientnrs": ["26"',
    '{"patientnrs": ["27", {"twice": 1, "twice": 2}]}',
    "",
    None,
]


def parse_patient_ids(body):
    try:
        entries = json.loads(body)["patientnrs"]
    except (TypeError, ValueError, KeyError):
        return None
    return (
        {entry for entry in entries if isinstance(entry, str) and entry}
        if isinstance(entries, list)
        else None
    )


def corrupt_body(rng, body):
    position = rng.randrange(len(body))
    return (
        body[:position]
        + rng.choice(["", "", *'{}[]",:\\ 0e\t'])
        + body[position + rng.randrange(2) :]
    )


def test_opt_out_parsing_matches_strict_json_parser(spark):
    rng = random.Random(5)
    bodies = BODIES + [corrupt_body(rng, rng.choice(BODIES[:3])) for _ in range(600)]
    documents = frame(spark, enumerate(bodies), "opt_out_documents")
    parsed_ids = [parse_patient_ids(body) for body in bodies]
    id_sets = [ids for ids in parsed_ids if ids is not None]

    counts = {
        row["patient_id"]: row["document_count"]
        for row in collect_records(suppression.opted_out_patients(documents))
    }
    unreadable = {
        row["document_id"]
        for row in collect_records(suppression.unreadable_documents(documents))
    }
    assert {bodies[doc_id] for doc_id in unreadable} == {
        body for body, ids in zip(bodies, parsed_ids) if ids is None
    }
    assert counts == {
        patient_id: sum(patient_id in ids for ids in id_sets)
        for patient_id in set().union(*id_sets)
    }


def test_reads_multiline_opt_out_files_and_logs_malformed_ones(spark, tmp_path, caplog):
    (tmp_path / "good.json").write_text('{\n  "patientnrs": [\n    "001"\n  ]\n}\n')
    (tmp_path / "cut-off.json").write_text('{"patientnrs": ["002"')
    documents = read_documents(spark, str(tmp_path))
    report_unreadable_opt_outs(
        documents, Outputs.in_folder(spark, str(tmp_path / "outputs")), RUN_DATE
    )
    assert collect_records(suppression.opted_out_patients(documents)) == [
        {"patient_id": "001", "document_count": 1}
    ]
    assert "cut-off.json" in caplog.text and "good.json" not in caplog.text


def test_writes_all_unreadable_documents_to_outputs(spark, tmp_path):
    outputs = Outputs.in_folder(spark, str(tmp_path))
    report_unreadable_opt_outs(
        spark.range(5_000).selectExpr("id AS document_id", "'{' AS body"),
        outputs,
        RUN_DATE,
    )
    assert outputs.unreadable_opt_outs.read().distinct().count() == 5_000


def test_successful_call_suppresses_patient_for_seven_days(spark):
    calls = [
        ("2022-06-08", 1),
        ("2022-06-07", 1),
        ("2022-06-14", 2),
        ("2022-06-14", None),
        ("2022-09-01", 1),
    ]
    entries = [
        (i, i, None, day(date), status) for i, (date, status) in enumerate(calls)
    ]
    patients = frame(spark, enumerate("abcde"), "call_patients")
    reached = suppression.recently_reached(
        frame(spark, entries, "call_entries"), patients, RUN_DATE
    )
    assert {row["patient_id"] for row in collect_records(reached)} == {"a", "e"}


def test_admission_status_is_evaluated_at_midnight(spark):
    midnight = parse_timestamp("2022-06-15")
    before = parse_timestamp("2022-06-01")
    after = parse_timestamp("2022-06-15 00:00:01")
    admissions = [
        (1, "in", midnight),
        (2, "out", before, midnight),
        (3, "later", after),
        (4, "in", before, after),
    ]
    admitted = suppression.admitted_patients(
        frame(spark, admissions, "admissions"), RUN_DATE
    )
    assert collect_records(admitted) == [{"patient_id": "in", "admitted_since": before}]


def test_suppression_matches_ids_exactly_and_ignores_nulls(spark):
    def make_patients(*patient_ids):
        return frame(
            spark, [(patient_id,) for patient_id in patient_ids], "patient_id string"
        )

    suppression_lists = [
        make_patients("01", None),
        make_patients("2", "03 "),
        make_patients(),
    ]
    eligible = suppression.suppress_patients(
        make_patients("01", "01", "02", "03"), *suppression_lists
    )
    assert sorted(row["patient_id"] for row in collect_records(eligible)) == [
        "02",
        "03",
    ]
