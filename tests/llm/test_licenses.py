"""Tests for license detection, using synthetic notices worded differently from the training examples."""

from statistics import mean

import pytest

from tests.llm.corpora import make_documents_df, generate_words
from tests.support import column, collect_records
from turnout.llm import queries
from turnout.llm.licenses import fit_license_scanner
from turnout.llm.licenses.templates import LicenseFamily

HELD_OUT = {
    "Our code comes with the MIT license, so enjoy.": "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");': "Apache",
    "COVERED BY THE GNU GENERAL PUBLIC LICENSE": "GPL",
    "The library follows the GNU Lesser General Public License, v3.": "LGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo: A. Person, CC BY 2.0": "CC-BY",
    "Photo: A. Person, CC BY-SA 4.0": "CC-BY-SA",
    "Shared as Creative Commons Attribution-NonCommercial-ShareAlike.": "CC-BY-NC-SA",
    "© 2020 Beispiel. Alle Rechte vorbehalten.": "proprietary",
    "Released under the Acme Community License.": "unknown",
    "Er fährt mit dem Zug.": "unknown",
    "He lost his fishing license in a public park.": "unknown",
    "All of the tables were reserved, and rights were discussed.": "unknown",
}
NOTICES = {
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def scanner(odd):
    return fit_license_scanner(odd)


def test_classifies_held_out_notices(spark, scanner):
    assert (
        dict(
            zip(
                HELD_OUT,
                column(
                    scanner.scan(make_documents_df(spark, HELD_OUT)),
                    "license",
                    "doc_id",
                ),
            )
        )
        == HELD_OUT
    )


def test_detects_licenses_in_sample_documents(spark, medium_dir, sample):
    rows = collect_records(queries.document_licenses(spark, medium_dir))
    assert len(rows) == len(sample)
    for row in rows:
        expected_families = {
            family
            for name, family in NOTICES.items()
            if name in sample[row["doc_id"]]["text"]
        }
        assert {notice["family"] for notice in row["notices"]} == expected_families
        assert row["license"] in (expected_families or {"unknown"})
    assert (
        mean(row["probability"] for row in rows if row["license"] == "unknown") > 0.95
    )


def test_locates_multiple_notices_in_one_paragraph(spark, scanner):
    notice = "All rights reserved. Released under\nthe MIT License."
    text = f"😀 {' '.join(generate_words(1, 50_000))}.\n{notice}\nThe end"
    [detected_notices] = column(
        scanner.scan(make_documents_df(spark, [text])), "notices", "doc_id"
    )
    text_by_family = {
        row["family"]: text[row["start"] : row["end"]] for row in detected_notices
    }
    assert text_by_family == {"MIT": notice, "proprietary": notice}


def test_handles_edge_case_documents(odd, scanner):
    rows = collect_records(scanner.scan(odd))
    assert [(row["license"], row["similarity"], row["notices"]) for row in rows] == [
        ("unknown", None, [])
    ] * 10


def test_supports_custom_families_and_empty_corpus(spark, odd):
    scanner = fit_license_scanner(
        odd.limit(0), {"Acme": LicenseFamily(("Acme Community License",))}
    )
    texts = [
        "Released under the Acme Community License.",
        "Released under the MIT License.",
    ]
    assert column(
        scanner.scan(make_documents_df(spark, texts)), "license", "doc_id"
    ) == ["Acme", "unknown"]
    assert collect_records(scanner.scan(odd.limit(0))) == []
