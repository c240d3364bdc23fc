"""Licence detection tests. The notices use standard licence wording with fictional copyright holders."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from cardmart.llm.license_rules import SENTENCES
from cardmart.llm.licenses import document_licenses, scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, stored

BSD_2 = """/* Copyright (c) 2001 Example Org
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
ENDORSEMENT = """ * 3. Neither the name of Example Org nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software and associated documentation files, to deal in the Software without restriction.
"""
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies.\n"
GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version."""

RESERVED = "LicenseRef-All-Rights-Reserved"

CASES = {
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "junk without a stop\nReleased under the MIT Licence": (["MIT"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "A Creative Commons Attribution-ShareAlike 3.0 work.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT": (["MIT"], "permissive"),
    "Released under the MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "(MPLv2)": (["MPL-2.0"], "copyleft"),
    "Released under the MIT.": (["MIT"], "permissive"),
    "Shared as CC\nBY 4.0.": (["CC-BY-4.0"], "permissive"),
    "Not released under the MPL 2.0.": ([], "unknown"),
    "As is usual, this simple example is not covered by the book.": ([], "none"),
    "License: AGPLv3+": (["AGPL-3.0-or-later"], "copyleft"),
    "ALL RIGHTS RESERVED.": (["LicenseRef-All-Rights-Reserved"], "reserved"),
    "Under GPLv2. Or under the MIT License. Or under GPLv2.": (
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
    GPL_HEADER: (["GPL-2.0-or-later"], "copyleft"),
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    MIT_GRANT + "This license ends on Fridays.\n" + MIT_NOTICE: ([], "unknown"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "Er kam mit dem Zug. The Apache flew over the public square.": ([], "none"),
    "Copyright 2020 X. All rights reserved. Our server runs Apache 2.": (
        [RESERVED],
        "reserved",
    ),
    "The MIT License is a popular choice, but this file is proprietary.": (
        [RESERVED],
        "reserved",
    ),
    "Licensed under CC BY-NC 2.5 and the MIT license.": (
        ["CC-BY-NC-2.5", "MIT"],
        "restricted",
    ),
    "Dual licensed under GPL-2.0-only and LGPL-2.1-or-later.": (
        ["GPL-2.0-only", "LGPL-2.1-or-later"],
        "copyleft",
    ),
    "It is licensed under the GPL-3.0 and is not covered by any warranty.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    **{
        f"# SPDX-License-Identifier: {name}\nimport os": ([name], "permissive")
        for name in ("ISC", "Unlicense")
    },
    **{
        f"/* SPDX-License-Identifier: {name} */": ([name], "permissive")
        for name in ("BSL-1.0", "MIT-0")
    },
    "SPDX-License-Identifier: EPL-2.0": (["EPL-2.0"], "copyleft"),
    "SPDX-License-Identifier: Apache-2.0 OR MIT": (["Apache-2.0", "MIT"], "permissive"),
    "SPDX-License-Identifier: (GPL-2.0+ WITH Some-exception) OR ISC": (
        ["GPL-2.0-or-later", "ISC"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT AND Made-Up-1.1": (
        ["MIT", "LicenseRef-Unknown"],
        "unknown",
    ),
    "Released under great pressure, the site still runs Apache 2.": ([], "unknown"),
    "This tool is MIT-licensed.": (["MIT"], "permissive"),
    "Photo by A. Person (CC BY-ND 4.0)": (["CC-BY-ND-4.0"], "restricted"),
    "word. " * 50_000 + "Released under the MIT License.": (["MIT"], "permissive"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return dict(
        zip(
            CASES,
            collect_sorted_by_id(scan_licenses(documents(spark, CASES))),
            strict=True,
        )
    )


@pytest.mark.parametrize("text", CASES, ids=map(str, range(len(CASES))))
def test_detects_licenses_and_usage_category(scanned, text):
    assert (scanned[text].licenses, scanned[text].usage) == CASES[text]


def test_sentences_map_to_identifiers_in_order(scanned):
    expected = [
        "copyright",
        "all-rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
        "bsd-endorsement",
    ]
    assert scanned[BSD_2 + ENDORSEMENT].sentence_ids == expected


def test_detects_only_granted_licenses_in_generated_texts(spark):
    spdx_ids = {
        "the MIT Licence": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "GPLv2+": "GPL-2.0-or-later",
        "the GNU Lesser General Public License v2.1": "LGPL-2.1-only",
        "CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "the 3-clause BSD license": "BSD-3-Clause",
    }
    grant_phrases = [
        "this is released under",
        "it is available under the terms of",
        "the text is governed by",
    ]
    non_grant_phrases = [
        "it is not licensed under",
        "this was never distributed under",
        "people often praise",
    ]
    rng, texts, expected = random.Random(0), [], []
    for _ in range(300):
        clauses = [
            (
                rng.choice(grant_phrases + non_grant_phrases),
                rng.sample(list(spdx_ids), rng.randint(1, 3)),
            )
            for _ in range(4)
        ]
        suffixes = rng.choices([" today. ", " for now, but "], k=4)
        texts.append(
            "".join(
                f"{phrase} {' or '.join(names)}{suffix}"
                for (phrase, names), suffix in zip(clauses, suffixes)
            )
        )
        granted_ids = (
            spdx_ids[name]
            for phrase, names in clauses
            if phrase in grant_phrases
            for name in names
        )
        expected.append(list(dict.fromkeys(granted_ids)))
    assert [
        row.licenses
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ] == expected


def expand_pattern(pattern):
    """Return a sample string for each combination of alternatives in a regex."""
    if group := re.search(r"\(([^()]*)\)(\??)", pattern):
        choices = group[1].split("|") + [""] * len(group[2])
        return {
            text
            for part in choices
            for text in expand_pattern(
                pattern[: group.start()] + part + pattern[group.end() :]
            )
        }
    for fragment, literal in {
        "[0-9]{4}": "2001",
        "[al]?": "",
        ".{1,80}": "us",
        " ?": " ",
        r"\.": ".",
    }.items():
        pattern = pattern.replace(fragment, literal)
    return set(re.sub(r"\.\{0,\d+\}", "", pattern).split("|"))


def test_all_sentence_patterns_match_with_and_without_prefilter(spark, monkeypatch):
    samples = [
        (name, text)
        for name, pattern in SENTENCES.items()
        for text in sorted(expand_pattern(pattern))
    ]
    cases = [
        (name, text.upper().replace(" ", sep))
        for name, text in samples
        for sep in (" ", "\n * ", "_", "\xa0")
    ]
    docs = documents(spark, [text for _, text in cases])
    rows = collect_sorted_by_id(scan_licenses(docs))
    assert [
        text
        for (name, text), row in zip(cases, rows, strict=True)
        if name not in row.sentence_ids
    ] == []
    monkeypatch.setattr("cardmart.llm.licenses._may_be_legal", lambda text: lit(True))
    assert collect_sorted_by_id(scan_licenses(docs)) == rows


def test_handles_empty_input_duplicate_rows_and_column_collisions(spark):
    docs = documents(spark, ["CC0"]).selectExpr("*", "1 AS usage", "2 AS _result")
    assert scan_licenses(docs.limit(0)).collect() == []
    assert [
        (row.usage, row["_result"]) for row in scan_licenses(docs.union(docs)).collect()
    ] == [("permissive", 2)] * 2


def test_detects_all_license_notices_in_sample_corpus(spark, data_root):
    sf_dir = data_root / "sf0.01"
    spdx_ids = {
        "MIT License.": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU G": "GPL-3.0-only",
    }
    detected = {
        row.doc_id: row.licenses.split(",")
        for row in document_licenses(spark, str(sf_dir)).collect()
    }
    docs = stored(sf_dir, "documents")
    for notice, spdx_id in spdx_ids.items():
        expected_doc_ids = {doc["doc_id"] for doc in docs if notice in doc["text"]}
        assert expected_doc_ids and expected_doc_ids == {
            doc_id for doc_id, licenses in detected.items() if spdx_id in licenses
        }
