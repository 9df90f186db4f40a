from courtbook.llm.licence_catalogue import RULES, SENTENCE_PATTERNS
from courtbook.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, get_executed_plan, collect_tuples

# Abridged public licence texts with fictional copyright lines.
MIT = """/* Copyright (c) 2020 A. Writer, Example Inc.
 *
 * Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software, to deal in the Software without restriction, subject to the following
 * conditions: The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software. {}
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED. */"""
BSD = """# Copyright 1999 Somebody. All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice.
# {}
# THIS SOFTWARE IS PROVIDED BY EXAMPLE INC. AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR
# IMPLIED WARRANTIES ARE DISCLAIMED."""
ENDORSEMENT = (
    "No names may be used to endorse or promote products derived from this software."
)
ADVERTISING = (
    "All advertising materials mentioning features or use of this software must say so."
)
GNU = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
GNU_TEXT = """GNU {} LICENSE
Version {}

Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed."""
APACHE_TEXT = """Apache License
Version 2.0, January 2004

1. Definitions. "License" shall mean the terms and conditions for use, reproduction,
and distribution as defined by Sections 1 through 9 of this document."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES."""
ISC_CONDITION = (
    ", provided the copyright notice and this permission notice appear in all copies"
)
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a
copy of the software, subject to the following:

The copyright notices in the Software and this entire statement must be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
PSF = """1. This LICENSE AGREEMENT is between the Python Software Foundation and the Licensee.

2. PSF hereby grants Licensee a nonexclusive, royalty-free license, provided that its notices, i.e.,
"Copyright (c) Python Software Foundation; All Rights Reserved" are retained."""
MPL_NOTICE = """The contents of this file are subject to the Mozilla Public License Version 1.1. You
may obtain a copy of the License at its site. Software distributed under the License is distributed
on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND. See the License for the specific language
governing rights and limitations. Portions are Copyright (C) Somebody. All Rights Reserved."""

CASES = [
    (MIT.format(""), ["MIT"], "permissive"),
    (
        MIT.format("The Software shall be used for Good, not Evil."),
        ["JSON"],
        "restricted",
    ),
    (MIT.format("The Software may not be sold."), [], "unknown"),
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (BSD.format(ENDORSEMENT), ["BSD-3-Clause"], "permissive"),
    (BSD.format(f"{ADVERTISING} {ENDORSEMENT}"), ["BSD-4-Clause"], "permissive"),
    (
        BSD.format(f"{ENDORSEMENT} {ADVERTISING}"),
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    (GNU.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU.format("Library ", "2"), ["LGPL-2.0-or-later"], "copyleft"),
    (GNU.format("Affero ", "3"), ["AGPL-3.0-or-later"], "copyleft"),
    (
        GNU_TEXT.format("LESSER GENERAL PUBLIC", "2.1, February 1999"),
        ["LGPL-2.1"],
        "copyleft",
    ),
    (
        GNU_TEXT.format("LESSER GENERAL PUBLIC", "3, 29 June 2007"),
        ["LGPL-3.0"],
        "copyleft",
    ),
    (
        GNU_TEXT.format("FREE DOCUMENTATION", "1.3, 3 November 2008"),
        ["GFDL-1.3"],
        "copyleft",
    ),
    (APACHE_TEXT, ["Apache-2.0"], "permissive"),
    ("A history of the Apache License, Version 2.0, January 2004.", [], "unknown"),
    (ISC.format(ISC_CONDITION), ["ISC"], "permissive"),
    (ISC.format(""), ["0BSD"], "permissive"),
    (BOOST, ["BSL-1.0"], "permissive"),
    (PSF, ["PSF-2.0"], "permissive"),
    (MPL_NOTICE, ["MPL-1.1"], "copyleft"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "code\n// SPDX-License-Identifier: GPL-2.0+\ncode",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("Licence: GPLv3", ["GPL-3.0-only"], "copyleft"),
    (
        "a | b\nLicensed under the Apache License, Version 2.0.\nc",
        ["Apache-2.0"],
        "permissive",
    ),
    ("RELEASED UNDER THE MIT LICENCE! Released under MIT.", ["MIT"], "permissive"),
    (
        "Licensed under either of Apache-2.0 or the MIT license.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Licensed under CC BY-NC 4.0. Code: released under MIT.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Published under CC BY.", ["CC-BY"], "permissive"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "This work is dedicated to the public domain.",
        ["LicenseRef-public-domain"],
        "public_domain",
    ),
    (
        "© 2024 Somebody. All Rights Reserved",
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("She wrote an essay about the MIT license.", [], "unknown"),
    ("He studied at MIT under a kind professor.", [], "none"),
    (
        "under and over " * 200_000 + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


def test_classifies_notices_and_full_licence_texts(spark):
    scanned = scan_licences(
        documents(spark, [(n, case[0], "a") for n, case in enumerate(CASES)])
    )
    assert collect_tuples(scanned, "licences", "category") == [
        case[1:] for case in CASES
    ]
    assert collect_tuples(scanned, "sentence_ids")[2] == (
        ["mit_permission", "mit_notice", "unknown", "mit_as_is"],
    )
    assert "Exchange" not in get_executed_plan(scanned)


def test_rules_reference_known_sentences_and_do_not_shadow_later_rules():
    sequences = [f"<{'><'.join(rule.sentences)}>" for rule in RULES]
    assert all(set(rule.sentences) <= SENTENCE_PATTERNS.keys() for rule in RULES)
    assert not any(
        earlier in later
        for i, earlier in enumerate(sequences)
        for later in sequences[i + 1 :]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned = collect_dicts(
        scan_licences(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "category")
        )
    )
    assert [(row["licences"], row["category"]) for row in scanned] == [
        ([], "none")
    ] * len(EDGE_CASE_ROWS)
    assert all(map(keeps_clashing_columns, scanned))
    assert scan_licences(documents(spark, [])).count() == 0
