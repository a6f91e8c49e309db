"""Tests for licence detection by ordered sentence matching. Copyright holders are fictional."""

import pytest

from listingflow.llm import queries
from listingflow.llm.licences import SENTENCE_PATTERNS, scan_licences
from tests.llm.support import (
    documents,
    get_query_plan,
    random_text,
    stored,
    with_conflicting_columns,
)

BSD_HEADER = """/* Copyright (c) 2001 Example Ltd
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ADVERTISING_CLAUSE = (
    " * All advertising materials mentioning features or use of this software must.\n"
)
ENDORSEMENT_CLAUSE = """ * Neither the name of Example Ltd nor the names of its contributors may be used to
 * endorse or promote products derived from this software without prior written permission.\n"""
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this.
The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or any later version."""

NOTICES = {
    BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: ["BSD-3-Clause"],
    BSD_HEADER
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ADVERTISING_CLAUSE
    + ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: ["BSD-4-Clause"],
    BSD_HEADER
    + BINARY_CLAUSE
    + SOURCE_CLAUSE
    + WARRANTY_DISCLAIMER: ["All-Rights-Reserved"],
    MIT: ["MIT"],
    "\n".join(reversed(MIT.splitlines())): [],
    GPL: ["GPL-2.0"],
    GPL.replace("GNU", "GNU Lesser"): ["LGPL"],
    "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: Apache-2.0\n// Copyright 2020 Example": ["Apache-2.0"],
    "Copyright 2020 Example. All rights reserved. Licensed under the MIT licence.": [
        "MIT"
    ],
    "LICENSED UNDER A CREATIVE COMMONS ATTRIBUTION-NONCOMMERCIAL-SHAREALIKE 4.0": [
        "CC-BY-NC-SA"
    ],
    "Available under CC BY 4.0. Released under CC0.": ["CC-BY", "CC0-1.0"],
    "This is not licensed under the MIT License.": [],
    "A talk on the history of the Apache License, Version 2.0.": [],
}
LICENCE_STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
SHORTEST_MATCHES = {
    "Denial": "Not released under",
    "AgplGrant": "Released under AGPL",
    "LgplGrant": "Released under LGPL",
    "Gpl2Grant": "Released under GPL 2",
    "Gpl3Grant": "Released under GPL 3",
    "GplGrant": "Released under GPL",
    "GnuNoWarranty": "In the hope that it will be useful, but without any warranty",
    "GnuDetails": "See the GNU General Public License for more details",
    "GnuCopy": "You should have received a copy of the GNU",
    "MplGrant": "Subject to the terms of the MPL 2",
    "ApacheGrant": "Available under Apache 2.0",
    "ApacheCopy": "You may obtain a copy of the License at",
    "ApacheAsIs": "Distributed under the License is distributed on an AS IS basis",
    "MitGrant": "Released under MIT",
    "MitPermission": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "MitNotice": "Copyright notice and this permission notice shall be included in all copies",
    "IscGrant": "Modify it under ISC",
    "IscPermission": "Permission to use, copy, modify, and distribute this software for any",
    "Bsd2Grant": "Available under the simplified BSD",
    "Bsd3Grant": "Published under the BSD 3-Clause",
    "BsdPermission": "Redistribution and use in source and binary forms, with or without",
    "BsdSource": "Redistributions of source code must retain the",
    "BsdBinary": "Redistributions in binary form must reproduce the",
    "BsdAdvertising": "All advertising materials mentioning features or use of this software",
    "BsdNoEndorsement": "Be used to endorse or promote products derived from this software",
    "AsIs": "Software is provided as is",
    "CcByNcNdGrant": "Released under CC BY-NC-ND",
    "CcByNcSaGrant": "Released under CC BY-NC-SA",
    "CcByNcGrant": "Released under CC BY-NC",
    "CcByNdGrant": "Released under CC BY-ND",
    "CcBySaGrant": "Released under CC BY-SA",
    "CcByGrant": "Released under CC BY",
    "Cc0Grant": "Released under CC0",
    "Unencumbered": "Free and unencumbered software released into the public domain",
    "Dedication": "Placed in the public domain",
    "Reserved": "All rights reserved",
    "Copyright": "Copyright 2020",
}


def test_query_detects_licences_without_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    texts = stored(sample_dir, "documents", "doc_id", "text")
    scanned_df = queries.document_licences(spark, sample_dir)
    expected = {
        n: {LICENCE_STATEMENTS[line] for line in LICENCE_STATEMENTS if line in text}
        for n, text in texts.items()
    }
    assert {row.doc_id: set(row.licences) for row in scanned_df.collect()} == expected
    plan = get_query_plan(scanned_df, capsys)
    assert "Python" not in plan and "Exchange" not in plan


def test_classifies_notices_by_sentence_content_and_order(spark):
    rows = scan_licences(documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.licences for row in rows} == NOTICES


@pytest.mark.parametrize("gap", [" ", "\n * "])
def test_each_sentence_pattern_matches_in_isolation(spark, gap):
    texts = [
        f"{SHORTEST_MATCHES[name].replace(' ', gap)}." for name in SENTENCE_PATTERNS
    ]
    rows_by_pattern = dict(
        zip(
            SENTENCE_PATTERNS,
            scan_licences(documents(spark, enumerate(texts))).collect(),
        )
    )
    assert [row.sentence_ids for row in rows_by_pattern.values()] == [
        [name] for name in SENTENCE_PATTERNS
    ]
    licences = [
        rows_by_pattern[name].licence
        for name in ("MitGrant", "ApacheGrant", "Bsd3Grant")
    ]
    assert licences == ["MIT", "Apache-2.0", "BSD-3-Clause"]


def test_ignores_licence_keywords_in_ordinary_text(spark):
    text = "It was published under a pen name. The software is provided on a disc. A gnu's terms."
    row = scan_licences(documents(spark, {1: text})).first()
    assert (row.sentence_ids, row.licence_category) == ([], "none")


def test_preserves_edge_case_rows_and_reports_most_restrictive_licence(spark):
    multi_licence_text = f"Released under the MIT License.\n{random_text(1, 200_000)}\nLicensed under the GPLv3"
    texts = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "Ask for a licence."),
        (3, multi_licence_text),
    ]
    scanned_df = scan_licences(
        with_conflicting_columns(documents(spark, texts), "licence", "ids", "lowered")
    )
    assert scanned_df.select(
        "doc_id", "licence", "licence_category", "sentence_ids"
    ).collect() == [
        (1, None, "none", []),
        (2, None, "none", []),
        (2, None, "none", []),
        (None, None, "unknown", ["Unknown"]),
        (3, "GPL-3.0", "copyleft", ["MitGrant", "Gpl3Grant"]),
    ]
    assert scanned_df.select("ids", "lowered", "`a.b c`").distinct().collect() == [
        ("mine",) * 3
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []
