"""Tests for licence detection. The notices are synthetic but use the wording of the real licences."""

from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.licences import RULES, SENTENCE_PATTERNS, scan_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_dir,
    read_test_rows,
    generate_text,
    uses_python_workers,
)
from tests.support.compare import rows_of

BSD_GRANT = """/* Copyright (c) 2020 A. Person
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. The name may not be used to endorse or promote products\n *    derived from this software.\n"
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS". IN NO EVENT SHALL THE AUTHOR BE LIABLE.\n */'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """// This program is free software; you can redistribute it and/or modify
// it under the terms of the GNU General Public License as published by
// the Free Software Foundation; either version 2 of the License, or
// (at your option) any later version."""

CASES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: ["BSD-3-Clause", "All-Rights-Reserved"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: ["BSD-2-Clause", "All-Rights-Reserved"],
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE
    + BSD_DISCLAIMER: ["All-Rights-Reserved"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + " * 3. Redistribution for money is forbidden.\n"
    + BSD_DISCLAIMER: ["All-Rights-Reserved"],
    MIT: ["MIT"],
    GPL: ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Distributed under the GNU Lesser General Public Licence v2.1": ["LGPL-2.1"],
    "Released under the GPL.": ["GPL"],
    "licensed under AGPLv3+": ["AGPL-3.0-or-later"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Enjoy.": [
        "MPL-2.0"
    ],
    "a | b |\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "Published under CC BY-NC-ND.": ["CC-BY-NC-ND"],
    "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    f"{generate_text(1, 100_000)}\nReleased under the MIT License.\nReleased under the MIT License.": [
        "MIT"
    ],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and lost her driving licence. Apache 2 helicopters.": [],
}


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in rule.sentences.split()
    } <= SENTENCE_PATTERNS.keys()


def test_matches_sentences_in_rule_order_without_python_workers(spark):
    rows = []
    assert not uses_python_workers(
        spark,
        lambda: rows.extend(scan_licences(documents(spark, list(CASES))).collect()),
    )
    assert [row.licences for row in rows] == list(CASES.values())
    assert (rows[0].licence, rows[0].licence_kind) == ("BSD-3-Clause", "permissive")
    assert rows[4].sentence_ids == ["mit-grant", "mit-notice", "disclaimer"]
    assert (rows[-1].licence, rows[-1].licence_kind, rows[-1].sentence_ids) == (
        None,
        "unknown",
        ["unknown"],
    )


def test_finds_no_licence_in_edge_cases_and_preserves_other_columns(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    scanned = scan_licences(
        docs.withColumns(
            {name: lit(1) for name in ("licence", "ids", "row", "sentence")}
        )
    )
    actual = rows_of(
        scanned, "licence", "licence_kind", "licences", "sentence_ids", "ids", "row"
    )
    assert actual == [(None, "none", [], [], 1, 1)] * len(EDGE_CASE_TEXTS)


def test_document_licences_query_matches_notices(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = {
        doc["doc_id"]: [
            name for notice, name in notices.items() if notice in doc["text"]
        ]
        for doc in read_test_rows("documents")
    }
    assert (
        dict(
            rows_of(
                queries.document_licences(spark, str(get_test_data_dir())),
                "doc_id",
                "licences",
            )
        )
        == expected
    )
    assert any(expected.values())
