"""Tests for license text detection."""

import textwrap

import numpy as np
import pyarrow.parquet as pq
import pytest

from placeflow.llm import queries
from placeflow.llm.license_templates import LicenseTemplate, build_standard_templates
from placeflow.llm.licenses import CUE_PATTERN, LicenseScanner, _tokenize, scan_licenses
from tests.llm.corpus import (
    create_test_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_words,
)
from tests.support import assert_same_rows

TEMPLATES = build_standard_templates()
MIT_GRANT = TEMPLATES[0].text
LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, CUE_PATTERN, 0.15)


def get_license_ids(findings):
    return [finding["license_id"] for finding in findings]


def test_distinguishes_each_template_from_similar_licenses(scanner):
    prefix = " ".join(generate_words(1, 150))
    suffix = " ".join(generate_words(2, 150))
    for license_id, text in TEMPLATES:
        comment_block = textwrap.indent(textwrap.fill(text.upper(), 50), " * ")
        assert get_license_ids(scanner.findings(text)) == [license_id]
        assert get_license_ids(
            scanner.findings(f"{prefix}\n{comment_block}\n{suffix}")
        ) == [license_id]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Available under the terms of the MIT licence.", ["MIT"]),
        ("Distributed under GPLv2.", ["GPL-2.0"]),
        (
            "Code under the MIT License, text under CC BY-SA 4.0.",
            ["MIT", "CC-BY-SA-4.0"],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("You need a license to fish here, and permission to camp.", []),
        (MIT_GRANT.replace("is hereby granted", "is not hereby granted"), []),
        ("All rights reserved. " * 900, ["LicenseRef-All-Rights-Reserved"] * 900),
    ],
    ids=[
        "spelling",
        "abbreviation",
        "two",
        "other version",
        "mere cues",
        "negated",
        "many",
    ],
)
def test_matches_wording_variants_without_false_positives(scanner, text, expected):
    assert get_license_ids(scanner.findings(text)) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This code is not licensed under the MIT License.", []),
        ("It isn't\n * released under the MIT License", []),
        ("It is no toy, but is released under the MIT License.", ["MIT"]),
        ("Do not edit\nReleased under the MIT License.", ["MIT"]),
        ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0-only"]),
        (
            "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR mit.",
            ["GPL-2.0+", "MIT"],
        ),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("SPDX-License-Identifier:\nFill this in", []),
        ("Licensed under the GNU GPL version 2 or later.", ["GPL-2.0-or-later"]),
        ("License: MIT", ["MIT"]),
        ('{"license": "MIT-0"} License: Apache 2.0 and more', ["MIT-0", "Apache-2.0"]),
        ("Eine License mit Bild", []),
    ],
)
def test_parses_negations_spdx_expressions_and_license_fields(scanner, text, expected):
    assert get_license_ids(scanner.findings(text)) == expected


def test_detects_long_template_extending_far_from_cue():
    # Synthetic license text, used only for this test.
    license_text = " ".join(
        [*generate_words("head", 3000), "license", *generate_words("tail", 3000)]
    )
    text = " ".join(
        [
            *generate_words(1, 9000),
            license_text.replace(" ", " " * 20),
            *generate_words(2, 9000),
        ]
    )
    assert get_license_ids(
        LicenseScanner(
            [LicenseTemplate("long", license_text)], CUE_PATTERN, 0.15
        ).findings(text)
    ) == ["long"]


def test_prefiltered_scan_matches_exhaustive_alignment(scanner, sample_dir):
    class ExhaustiveScanner(LicenseScanner):
        def savings(self, words):
            return np.full(len(self._templates), 10**6)

        def _blocks(self, text):
            yield _tokenize(text)

    def get_spans(findings):
        return [
            (finding["license_id"], finding["start"], finding["end"])
            for finding in findings
        ]

    exhaustive_scanner = ExhaustiveScanner(TEMPLATES, CUE_PATTERN, 0.15)
    for text in pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist():
        assert get_spans(scanner.findings(text)) == get_spans(
            exhaustive_scanner.findings(text)
        )


def test_reports_differences_and_offsets(scanner):
    modified_text = MIT_GRANT.replace("any person", "any robot").replace("merge, ", "")
    (finding,) = scanner.findings(f"Été. {modified_text}")
    assert finding["differences"] == [("person", "robot"), ("merge", "")]
    assert (finding["start"], finding["end"]) == (
        5,
        4 + len(modified_text),
    ) and finding["saved_bytes"] > 100


def test_finds_license_statements_in_sample_data(spark, sample_dir):
    expected = [
        (
            doc["doc_id"],
            [
                license_id
                for statement, license_id in LICENSE_STATEMENTS.items()
                if statement in doc["text"]
            ],
        )
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    result_df = queries.license_scan(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, " ".join(generate_words(0, 200_000)) + " Released under the MIT License."),
        *make_edge_case_documents(),
    ]
    expected = [(doc_id, ["MIT"] * (doc_id == 1)) for doc_id, _ in rows]
    assert_same_rows(
        scan_licenses(create_test_df(spark, rows)).select("doc_id", "licenses"),
        expected,
    )
    assert scan_licenses(create_test_df(spark, [])).isEmpty()


def test_custom_templates_require_cue_and_ties_use_first_template(spark):
    docs_df = create_test_df(spark, [(1, "For teaching purposes only.")])
    custom_templates = [
        LicenseTemplate(name, "for teaching purposes only")
        for name in ("first", "second")
    ]
    assert scan_licenses(
        docs_df, custom_templates, cues="teaching"
    ).first().licenses == ["first"]
    with pytest.raises(ValueError, match="No cue"):
        scan_licenses(docs_df, custom_templates)
