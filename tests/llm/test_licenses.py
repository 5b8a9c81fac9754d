"""Tests for licence detection based on matching sentences and their order."""

from shelfcast.llm.licenses import scan_licenses
from tests.compare import rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_dirty_documents,
)

# The copyright holder is fictional; the sentences come from the public licence texts.
COPYRIGHT_NOTICE = "Copyright (c) 2019 Example Holder. All rights reserved.\n"
BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n# modification, are OK:\n",
    "1. Redistributions of source code must retain the above copyright notice.\n",
    "2. Redistributions in binary form must reproduce the above copyright\n * notice.\n",
    "3. No name may be used to endorse or promote products derived from this software.\n",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this file. ",
    "The above copyright notice and this permission notice shall be included in all copies. ",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: it includes software by the holder.\n"
)
ISC = [
    "Permission to use, copy, modify, and/or distribute this software for any purpose is granted",
    ", provided that the above copyright notice and this permission notice appear in all copies",
]
ZLIB_LICENSE = (
    "This software is provided 'as-is', without any express or implied warranty. Permission is "
    "granted to anyone to use this software for any purpose. 1. The origin of this software must "
    "not be misrepresented. An acknowledgment in the product documentation would be appreciated. "
    "2. Altered source versions must be plainly marked as such, and must not be misrepresented."
)
GNU = (
    "This library is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or any later version.\n\nThis library is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY. See the GNU Lesser General Public License "
    "for more details. You should have received a copy of the GNU Lesser General Public License."
)
CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "no full stop\nLicensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "A Creative Commons Attribution-ShareAlike licence applies.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0"], "copyleft"),
    (
        "Subject to the Mozilla Public License, v. 2.0. If not, ask.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Under the MIT license or GPLv2", ["GPL-2.0", "MIT"], "copyleft"),
    (COPYRIGHT_NOTICE, ["All-Rights-Reserved"], "proprietary"),
    (COPYRIGHT_NOTICE + "".join(BSD_CLAUSES), ["BSD-3-Clause"], "permissive"),
    (COPYRIGHT_NOTICE + "".join(BSD_CLAUSES[:3]), ["BSD-2-Clause"], "permissive"),
    (
        COPYRIGHT_NOTICE
        + "".join([*BSD_CLAUSES[:3], ADVERTISING_CLAUSE, BSD_CLAUSES[3]]),
        ["BSD-4-Clause"],
        "permissive",
    ),
    (f"{COPYRIGHT_NOTICE}{ISC[0]}{ISC[1]}. {MIT[2]}", ["ISC"], "permissive"),
    (f"{COPYRIGHT_NOTICE}{ISC[0]}. {MIT[2]}", ["0BSD"], "permissive"),
    (ISC[0], ["ISC"], "permissive"),
    (COPYRIGHT_NOTICE + ZLIB_LICENSE, ["Zlib"], "permissive"),
    (
        "Under the EUPL or the Eclipse Public License v1.0",
        ["EPL-1.0", "EUPL"],
        "copyleft",
    ),
    ("Use is governed by the Business Source License 1.1.", ["BUSL-1.1"], "restricted"),
    ("".join(reversed(BSD_CLAUSES)), [], "unknown"),
    (COPYRIGHT_NOTICE + "".join(MIT), ["MIT"], "permissive"),
    (MIT[0] + MIT[2], ["MIT-0"], "permissive"),
    (
        "MIT License. Photos: all rights reserved.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    (GNU, ["LGPL-2.1"], "copyleft"),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("She lost her driving licence. Er kam mit dem Apache 2 an.", [], "unknown"),
    (
        f"{LONG_TEXT}. Dedicated to the public domain.",
        ["Public-Domain"],
        "public-domain",
    ),
    ("All rights reserved.\n" * 3000, ["All-Rights-Reserved"], "proprietary"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_detects_licenses_and_categories(spark):
    scanned_df = scan_licenses(
        make_dirty_documents(documents(spark, [text for text, _, _ in CASES]))
    )
    actual = rows(scanned_df, "doc_id", "licenses", "license_category")
    assert len(actual) == 3 * len(CASES)
    assert actual[len(CASES) :: 2] == [(i, *case[1:]) for i, case in enumerate(CASES)]


def test_lists_sentence_ids_in_order_without_python_udf_or_shuffle(spark, capsys):
    docs = spark.range(1).selectExpr(
        f"concat(id, ' {COPYRIGHT_NOTICE}Ask for permission. Hello.') AS text"
    )
    scanned_df = scan_licenses(docs)
    assert scanned_df.first().sentence_ids == ["Copyright", "RightsReserved", "Unknown"]
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
