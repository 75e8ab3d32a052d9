"""Tests for licence detection, using each licence's standard notice text. The copyright holders are fictional."""

from __future__ import annotations

import pytest

from spendlens.llm.licenses import scan_licenses
from tests.builders import rows_of
from tests.llm.corpus import make_documents_df, sort_rows, edge_case_rows, random_text

BSD_PERMISSION_CLAUSE = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice."
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Acme nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
LGPL_NOTICE = """You can redistribute it and/or modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either version 2.1 of the License, or
(at your option) any later version."""

CASES = {
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "no full stop\nReleased under the MIT Licence. More words.": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under GPLv2 or later": ["GPL-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If not.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
    "Copyright (c) 2020 Acme. All rights reserved. All rights reserved.": [
        "LicenseRef-All-Rights-Reserved"
    ],
    "This code is provided under Apache 2.0.": ["Apache-2.0"],
    "Use is governed by MPL 2.0.": ["MPL-2.0"],
    "Released freely under MIT.": ["MIT"],
    "Covered by EPL 2.0. Subject to BSD-3-Clause. You may modify\nit under ISC.": [
        "EPL-2.0",
        "BSD-3-Clause",
        "ISC",
    ],
    "All _rights_ reserved. Placed in the _public_ domain.": [
        "LicenseRef-All-Rights-Reserved",
        "LicenseRef-Public-Domain",
    ],
    "\n".join(
        [
            BSD_PERMISSION_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            "Help is available.",
            'This software is provided "as is".',
        ]
    ): ["BSD-2-Clause"],
    "\n".join(
        [
            BSD_PERMISSION_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE.replace("permission", "consent"),
            BSD_DISCLAIMER,
        ]
    ): ["BSD-3-Clause"],
    MIT: ["MIT"],
    LGPL_NOTICE: ["LGPL-2.1-or-later"],
    "\n".join(
        [
            BSD_PERMISSION_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
            BSD_DISCLAIMER,
        ]
    ): ["BSD-3-Clause"],
    "\n".join(
        [BSD_PERMISSION_CLAUSE, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, BSD_DISCLAIMER]
    ): ["BSD-2-Clause"],
    "\n".join(
        [BSD_PERMISSION_CLAUSE, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, BSD_DISCLAIMER]
    ): [],
    "\n".join(
        [
            BSD_PERMISSION_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            "Military use needs permission.",
            BSD_DISCLAIMER,
        ]
    ): [],
    "This file is not licensed under the MIT License.": [],
    "They studied at MIT and read about the Apache License 2.0 while renewing a driving licence.": [],
}


@pytest.fixture(scope="module")
def findings(spark):
    scan_results = (
        scan_licenses(make_documents_df(spark, list(enumerate(CASES))))
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(CASES, scan_results))


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_from_ordered_sentences(findings, text):
    assert findings[text].licenses == CASES[text]


def test_keyword_prefilter_does_not_change_results(spark, findings):
    unfiltered_df = scan_licenses(
        make_documents_df(spark, list(enumerate(CASES))), keywords=()
    )
    assert unfiltered_df.orderBy("doc_id").collect() == list(findings.values())


def test_license_with_extra_clause_is_reported_as_unmatched(findings):
    modified_bsd_row = next(row for text, row in findings.items() if "Military" in text)
    assert modified_bsd_row.unmatched_ids == [
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
        "unknown",
        "as-is",
    ]


def test_handles_edge_case_rows_and_scans_long_texts_in_full(spark):
    docs_df = make_documents_df(
        spark,
        [
            *edge_case_rows(),
            (1, f"{random_text(1, 50_000)} Released under the MIT License"),
        ],
    )
    expected = [
        (1, ["MIT"], ["grant:MIT"], []),
        *((doc_id, [], [], []) for doc_id, _ in edge_case_rows()),
    ]
    assert rows_of(scan_licenses(docs_df)) == sort_rows(expected)
    assert scan_licenses(docs_df.limit(0)).isEmpty()
