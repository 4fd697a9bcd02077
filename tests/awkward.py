"""A small, fully synthetic hospital dataset that covers edge cases.

It includes skewed patient, appointment and mutation keys, appointments shared by multiple patients, conflicting
duplicates, tied and backdated timestamps, DST transitions and malformed values in every column.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

from tests.support import day, parse_timestamp, write_sources
from turnout.sources.schemas import MUTATION_KEY

PATIENTS = [f"{number:08}" for number in range(1, 41)] + [" 00000001", "1"]
PLACEHOLDER = "99999999"

_POSTCODE_CHOICES = [
    "3011 AB",
    "3011 AB",
    "3062 PA",
    "1012 JS",
    "9711 LM",
    "0000 00",
    "3011 ab",
    "5555 ZZ",
    "",
    None,
]
_REASON_CODES = [
    "CS00000002",
    "CS00000003",
    "N",
    "NF",
    "P",
    "Q",
    "Z",
    "z",
    " Z",
    "H1",
    "",
    None,
    None,
    None,
]
_MUTATION_TYPES = ["Verplaatst"] * 4 + [
    "Geannuleerd",
    "Geautoriseerd",
    "Hersteld",
    "Afgerond",
    "Afgerond",
    "verplaatst",
]
_TIMES = [
    time(0, 0),
    time(2, 30),
    time(9, 0),
    time(9, 0),
    time(12, 0),
    time(17, 0),
    time(17, 1),
    time(23, 59),
]
_EDGE_CASE_DATES = [
    "2021-03-28",
    "2021-10-31",
    "2022-01-01",
    "2022-06-15",
    "2022-06-18",
    "2022-06-20",
    "2022-06-21",
]
_NOTICE_PERIODS = [
    timedelta(hours=hours) for hours in (-1, 2, 24, 24, 72, 156, 180, 300)
] + [timedelta(1, 0, -1)]
_MALFORMED_VALUES = {
    "planned_date": [
        "2021-02-30",
        "2021-2-3",
        "0000-01-01",
        "1582-10-10",
        "2021-03-04\n",
        "2021-03-04 ",
        "n.v.t.",
    ],
    "planned_ts": [
        "2021-03-04 24:00:00",
        "2021-03-04T10:00:00",
        "2021-03-04 10:00:60",
        "2021-03-04 10:00",
    ],
    "planned_time": ["24:00", "9:00", "09:60", "09:00\n"],
    "slot_time": ["24:00", "9:00", "??"],
    "arrival_time": ["25:10", " 08:00"],
    "outcome": ["j", "X"],
    "contact_type": ["T", "f"],
    "without_patient": [1],
    "age": [float("nan"), float("inf"), -1.0],
    "consult_type": ["it's \\ ${odd}", "É"],
}


def _random_planned_time(rng: random.Random, base_date: date | None = None) -> datetime:
    if base_date:
        planned_date = base_date + timedelta(
            rng.choice([-20, -3, 0, 4, 9, 14, 30, 90, 91, -90])
        )
    elif rng.random() < 0.3:
        planned_date = day(rng.choice(_EDGE_CASE_DATES))
    else:
        planned_date = date(
            rng.choice([2019, 2020, 2021, 2021, 2022]), 5, 1
        ) + timedelta(rng.randrange(80))
    return datetime.combine(planned_date, rng.choice(_TIMES))


def _generate_appointment_mutations(
    rng: random.Random, index: int, num_rows: int, seqs: Iterator[int]
) -> list[dict]:
    planned_ts = _random_planned_time(rng)
    mutation_ts = planned_ts - timedelta(
        rng.choice([0, 3, 6.5, 7.5, 10, 21, 21, 40, 40, 89, 89.5])
    )
    common_fields = {
        "patient_id": PLACEHOLDER if index % 3 == 0 else rng.choice(PATIENTS),
        "appointment_id": 2**40 + index,
        "entry_date": mutation_ts.date() - timedelta(900 if num_rows > 20 else 0),
        "outcome": (
            rng.choice(["J", "J", "N", "N", None])
            if planned_ts < parse_timestamp("2022-06-16")
            else None
        ),
        "arrival_time": rng.choice(
            [None, f"{rng.randrange(24):02}:{rng.randrange(60):02}", "08:50"]
        ),
        "agenda": rng.choice(["A1", "A1", "A2", "A3", "A4", "A5", "a1"]),
        "subagenda": rng.choice(["S1", "S2", "S3", "S4", "S4", "S4"]),
        "postcode": rng.choice(_POSTCODE_CHOICES),
        "age": float(rng.randrange(90)),
        "consult_type": rng.choice("EEEEHHHHHHHVVVG"),
    }
    rows = []
    for step in range(num_rows):
        mutation_type = rng.choice(_MUTATION_TYPES) if step else "Aangemaakt"
        if step and rng.random() < 0.85:
            mutation_ts = planned_ts - rng.choice(_NOTICE_PERIODS)
        if mutation_type == "Verplaatst":
            planned_ts = _random_planned_time(
                rng, planned_ts.date() if num_rows < 20 else None
            )
        rows.append(
            {
                **common_fields,
                "seq": next(seqs),
                "mutation_ts": mutation_ts,
                "mutation_type": mutation_type,
                "planned_date": f"{planned_ts:%Y-%m-%d}",
                "planned_time": f"{planned_ts:%H:%M}",
                "planned_ts": f"{planned_ts:%Y-%m-%d %H:%M:%S}",
                "duration": rng.choice([10, 10, 10, 30]),
                "code": rng.choice(["C1", "C1", "C1", "C2", "C3"]),
                "contact_type": "F",
                "without_patient": 0,
                "reason": rng.choice(_REASON_CODES),
            }
        )
    slot_date = (
        min(planned_ts.date(), day("2022-06-01"))
        if num_rows > 20
        else planned_ts.date()
    )
    current_slot = {"slot_date": slot_date, "slot_time": f"{planned_ts:%H:%M}"}
    return [
        _corrupt_row(rng, row if mutation_type == "Geannuleerd" else row | current_slot)
        for row in rows
    ]


def _corrupt_row(rng: random.Random, row: dict, share: float = 0.015) -> dict:
    corrupted = dict(row)
    for name, value in row.items():
        if name not in MUTATION_KEY and name != "postcode" and rng.random() < share:
            corrupted[name] = rng.choice(
                [
                    None,
                    "" if isinstance(value, str) else None,
                    *_MALFORMED_VALUES.get(name, []),
                ]
            )
    if rng.random() < share:
        corrupted["patient_id"] = rng.choice(PATIENTS)
    return corrupted


def _generate_change_log(rng: random.Random) -> list[dict]:
    seqs = count(2**53, 3)
    row_counts = [300] + [rng.choice([1, 1, 2, 2, 3, 6]) for _ in range(700)]
    log = [
        row
        for i, num_rows in enumerate(row_counts)
        for row in _generate_appointment_mutations(rng, i, num_rows, seqs)
    ]
    conflicting_duplicates = [
        _corrupt_row(rng, row, share=0.15)
        | {
            "postcode": rng.choice(
                [code for code in _POSTCODE_CHOICES if code != row["postcode"]]
            ),
            "appointment_id": row["appointment_id"] + (rng.random() < 0.1),
            "mutation_ts": row["mutation_ts"] + timedelta(rng.random() < 0.1),
        }
        for row in rng.sample(log, 150)
    ]
    log += conflicting_duplicates + rng.sample(log, 60) + [log[500]] * 400
    rng.shuffle(log)
    return log


def _generate_call_entries(rng: random.Random, log: list[dict]) -> list[tuple]:
    return [
        (
            call_id,
            rng.choice([None, 0, 0, 999, *range(50)]),
            rng.choice([None, 7] + [row["appointment_id"]] * 8),
            rng.choice(
                [None, day("2022-06-07"), day("2022-06-08")]
                + [
                    row["mutation_ts"].date() - timedelta(days_before)
                    for days_before in (0, 0, 0, 1, 1, 2)
                ]
                * 3
                + [
                    (row.get("slot_date") or day("2021-06-01")) - timedelta(days_before)
                    for days_before in (3, 5)
                ]
                * 4
            ),
            rng.choice([1, 2, 2, 2, 3, 3, None, None]),
            rng.choice(
                [
                    "none",
                    "wants_move",
                    "wants_cancel",
                    "forgot",
                    "wrong_contact",
                    "Wants_move",
                    None,
                ]
            ),
            rng.choice(["caller a", "caller b", "", None]),
            rng.choice([None, "", 'zegt "ja"\nen ☎', "x" * 5000]),
        )
        for call_id, row in enumerate(rng.choices(log, k=500))
    ]


def write_edge_case_sources(folder: Path, seed: int = 1) -> None:
    """Generate all source tables and write them to ``folder``."""
    rng = random.Random(seed)
    log = _generate_change_log(rng)
    timestamps = [
        None,
        *map(
            parse_timestamp,
            [
                "2020-01-01",
                "2022-06-14",
                "2022-06-15",
                "2022-06-15 00:00:01",
                "2022-07-01",
            ],
        ),
    ]
    write_sources(
        folder,
        appointment_mutations=log,
        radiology_reasons=[
            (
                2**40 + rng.randrange(750),
                rng.choice(_REASON_CODES),
                rng.choice(timestamps[:3]),
            )
            for _ in range(900)
        ],
        postcodes=[
            ("3011AB", 4.48, 51.92),
            ("3011AB", 4.48, 51.91),
            ("3011 AB", 4.49, 51.0),
            ("3062PA", 4.5301190909178, 51.955118652773),
            ("1012JS", 4.89, 52.37),
            ("1012JS", 4.0, 520.0),
            ("9711LM", float("nan"), 53.2),
            ("0000", -70.0, -33.0),
            ("", 4.0, 52.0),
            (None, 4.0, 52.0),
            ("Z", 4.0, None),
        ],
        call_entries=_generate_call_entries(rng, log),
        call_patients=list(enumerate([PLACEHOLDER, *PATIENTS, PATIENTS[0], "", None])),
        admissions=[
            (
                admission_id,
                rng.choice([*PATIENTS, "", None]),
                rng.choice(timestamps),
                rng.choice(timestamps),
                "ward",
            )
            for admission_id in range(25)
        ],
        opt_out_documents=list(
            enumerate(
                [
                    json.dumps(
                        {
                            "patientnrs": [
                                PATIENTS[2],
                                PATIENTS[2],
                                PATIENTS[3],
                                None,
                                5,
                                "",
                            ]
                        },
                        indent=2,
                    ),
                    json.dumps({"note": "x", "patientnrs": [PATIENTS[3], "é"]}),
                    json.dumps({"Patientnrs": [PATIENTS[4]]}),
                    '{"patientnrs": ["00000006", "000',
                    None,
                ]
            )
        ),
        clinic_settings=[
            (
                "Radiologie",
                True,
                ["A1", "A1", None],
                None,
                "Alles",
                (False, ["C2", None]),
                None,
            ),
            (
                "Diëtetiek",
                True,
                ["A2", "A3"],
                ["S1"],
                "Radiologie",
                (True, ["C1", "C3"]),
                None,
            ),
            (
                "Keel/neus 't oor",
                True,
                ["A3", "A4"],
                [],
                None,
                (None, ["C1"]),
                (False, None),
            ),
            ("Leeg", True, None, ["S2"], "Alles", None, (True, None)),
            ("Afgehaakt", False, ["A1", "A5"], ["S3"], "Alles", None, None),
        ],
        model_settings=[
            (
                "Alles",
                ["Radiologie", "Diëtetiek", "Diëtetiek", "Afgehaakt", None],
                3,
                2,
                0.3,
                0.8,
            ),
            ("Diëtetiek", None, 2, 2, None, None),
            ("Leeg", None, 2, 2, 0.3, 1.0),
        ],
        school_holidays=[
            ("middle", "may", day("2021-05-01"), day("2021-05-09")),
            ("middle", "may again", day("2021-05-05"), day("2021-05-11")),
            ("middle", "winter", day("2021-12-25"), day("2022-01-09")),
            ("middle", "reversed", day("2020-06-20"), day("2020-06-01")),
            ("middle", "open", day("2020-07-01"), None),
            ("north", "summer", day("2019-07-01"), day("2019-08-10")),
            (None, "nowhere", day("2019-05-01"), day("2019-05-20")),
        ],
    )
