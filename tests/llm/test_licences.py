"""Tests for the licence classifier on held-out examples. All notices are synthetic."""

import pytest

from claimloom.llm import jobs
from claimloom.llm.licences import LicenceModel
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_folder, collect_tuples

HELD_OUT_CASES = {
    "Everything here comes under the Apache Licence 2.0, see NOTICE.": ["Apache"],
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and\n"
    '# associated documentation files (the "Software"), to deal in the Software without restriction': [
        "MIT"
    ],
    "We publish our code under an MIT license.": ["MIT"],
    "Covered by the BSD 3-clause terms (c) Example Ltd": ["BSD"],
    "You can share it under the GNU GENERAL PUBLIC LICENSE v2 or later": ["GPL"],
    "This library uses the GNU Lesser General Public License, version 2.1": ["LGPL"],
    "Server code: GNU Affero General Public License": ["AGPL"],
    "// SPDX-License-Identifier: MPL-2.0": ["MPL"],
    "Photo by A. Nonymous, CC BY 4.0": ["CC-BY"],
    "Text: CC-BY-SA 3.0 unless noted": ["CC-BY-SA"],
    "Shared under Creative Commons Attribution-NonCommercial 4.0 International": [
        "CC-BY-NC"
    ],
    "© 2024 Example Inc. All Rights Reserved": ["proprietary"],
    "Licensed under the Frobnicate Community License, Version 7": ["unknown"],
    "Released under the MIT License.\nThe logo is ours. All rights reserved.": [
        "MIT",
        "proprietary",
    ],
    "The Apache helicopter was shown to the general public at MIT": [],
    "Your driving license must be renewed, and all tables are reserved": [],
    "Ich komme mit, und er kommt auch mit": [],
}


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    return LicenceModel.fit(with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS)))


def test_classifies_held_out_notices_without_false_positives(spark, model):
    families_by_id = dict(
        collect_tuples(
            model.scan(table(spark, enumerate(HELD_OUT_CASES))).select(
                "doc_id", "families"
            )
        )
    )
    assert {
        text: families_by_id[doc_id] for doc_id, text in enumerate(HELD_OUT_CASES)
    } == HELD_OUT_CASES


def test_family_is_unknown_without_matching_template(spark, model):
    ((notice,),) = (
        model.scan(table(spark, [(1, "Affero GNU license, public and general")]))
        .select("notices")
        .first()
    )
    assert (notice.family, notice.probability > 0.5, notice.similarity < 0.7) == (
        "unknown",
        True,
        True,
    )


def test_finds_notice_at_end_of_long_text_and_none_in_edge_cases(spark, model):
    doc_with_notice = (
        6,
        f"{generate_text(70_000, 0)}.\n{generate_text(9, 1)}\n\nAll rights reserved",
    )
    scanned = model.scan(
        with_conflicting_columns(
            table(spark, [*EDGE_CASE_DOCUMENTS, doc_with_notice, doc_with_notice])
        )
    )
    expected = [(doc_id, [], []) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (6, ["proprietary"], [2])
    ] * 2
    assert_rows(scanned.select("doc_id", "families", "notices.paragraph"), expected)


def test_empty_input_returns_no_notices(no_documents):
    assert LicenceModel.fit(no_documents).scan(no_documents).isEmpty()


def test_job_finds_expected_notices_in_sample_data(spark):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    documents = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, [family for family, keyword in keywords.items() if keyword in text])
        for doc_id, text in documents
    ]
    assert_rows(
        jobs.licence_notices(spark, sample_folder("sf0.01")).select(
            "doc_id", "families"
        ),
        expected,
    )
