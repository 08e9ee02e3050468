"""Test licence detection on real-world notice formats. Holders and filler text are synthetic."""

import re

import pytest

from portledger.llm.license_rules import LicenseRule
from portledger.llm.licenses import scan_licenses
from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support.compare import assert_rows, get_physical_plan

BSD_HEADER = """/* Copyright (c) 2019 Example Co. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * - Redistributions of source code must retain the above copyright notice.
 * - Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT_CLAUSE = """ * - Neither the name of Example nor those of contributors may be used to
 *   endorse or promote products derived from this software.
"""
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY EXAMPLE "AS IS" AND ANY EXPRESS WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GPL = """# This program is free software; you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software
# Foundation; either version 2 of the License, or (at your option) any later version."""

NOTICES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Distributed under the terms of the LGPLv2.1", ["LGPL-2.1"], "copyleft"),
    ("Available under the GNU GPL.", ["GPL"], "copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    (
        "Licenced under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"], "copyleft"),
    ("All rights reserved.", ["All-Rights-Reserved"], "reserved"),
    (
        "Licensed under MIT. Art licensed under CC BY-NC.",
        ["CC-BY-NC", "MIT"],
        "noncommercial",
    ),
    ("Licensed under MIT. Released under the MIT licence.", ["MIT"], "permissive"),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("SPDX-License-Identifier: MIT AND GPL-2.0", ["GPL-2.0", "MIT"], "copyleft"),
    (
        "SPDX-License-Identifier: GPL-2.0-or-later OR MIT",
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    (
        "Dual-licensed under either ISC or the MIT License.",
        ["ISC", "MIT"],
        "permissive",
    ),
    (
        "Released under MIT and/or ISC or under the GPL.",
        ["GPL", "ISC", "MIT"],
        "copyleft",
    ),
    ("It is not licensed under MIT or the GPL.", [], "unknown"),
    ("A driving licence is needed.", [], "unknown"),
    ("Sie kam mit dem Zug, right under the bridge.", [], "none"),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        BSD_HEADER + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause", "All-Rights-Reserved"],
        "permissive",
    ),
    (
        BSD_HEADER + NO_ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause", "All-Rights-Reserved"],
        "permissive",
    ),
    (
        BSD_HEADER + " * - No redistribution for money.\n" + WARRANTY_DISCLAIMER,
        ["All-Rights-Reserved"],
        "reserved",
    ),
]


def test_detects_standalone_and_embedded_notices(spark):
    standalone = [(n, text) for n, (text, _, _) in enumerate(NOTICES)]
    embedded = [
        (n, f"{generate_text(3_000, n)}\n{text}\n{generate_text(50, n)}")
        for n, text in standalone
    ]
    actual = scan_licenses(documents(spark, standalone + embedded))
    expected = [
        (n, names, next(iter(names), None), usage)
        for n, (_, names, usage) in enumerate(NOTICES)
    ]
    assert_rows(actual.drop("sentence_ids"), 2 * expected)


def test_rule_requires_sentences_in_order(spark):
    sentences = {"one": "first license sentence", "two": "second license sentence"}
    rules = [
        LicenseRule("Both", "copyleft", ("one", "two")),
        LicenseRule("One", "permissive", ("one",)),
    ]
    first = "First licence sentence. "
    second = "The second license sentence! "
    docs = documents(spark, [(1, f"{first}Filler. {second}"), (2, second + first)])
    actual = scan_licenses(docs, sentences, rules).select(
        "doc_id", "licenses", "sentence_ids"
    )
    assert_rows(actual, [(1, ["Both"], ["one", "two"]), (2, ["One"], ["two", "one"])])
    with pytest.raises(ValueError, match="undefined"):
        scan_licenses(docs, {"one": "x"}, rules)


def test_scan_handles_edge_cases_and_empty_input(spark):
    rows = make_edge_case_rows()
    assert_rows(
        scan_licenses(documents(spark, rows)),
        [(n, [], None, "none", []) for n, _ in rows],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    actual = scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(actual))
    assert actual.filter("usage = 'unknown'").isEmpty()
