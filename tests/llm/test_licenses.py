"""Tests for license detection.

The handwritten notices use fictional owners and prose, and abridged license wording.
"""

import re
from pathlib import Path

import pytest

from stopflow.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from stopflow.llm.licenses import scan_licenses
from stopflow.llm.queries import document_licenses
from tests.llm import corpora

BSD = [
    " * Copyright (c) 2001 Example Co. All rights reserved.\n *\n"
    " * Redistribution and use in source and binary\n"
    " * forms, with or without modification, are permitted provided that these conditions are met:",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.",
    " * 3. No name may be used to endorse or promote products derived from this\n"
    " * software without permission.",
]
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining\n"
    "a copy of this software.\n\n"
)
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

CASES = {
    "\n".join(BSD): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    "\n".join([BSD[2], BSD[1]]): ([], "unknown"),
    MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_CONDITION + MIT_GRANT: ([], "unknown"),
    "menu | home |\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "# SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1"], "copyleft"),
    "You can redistribute it and/or modify\n"
    "it under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation; either version 2 of the License.": (
        ["GPL-2.0"],
        "copyleft",
    ),
    "Released under GPLv3.": (["GPL-3.0"], "copyleft"),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Text is available under a Creative Commons Attribution-ShareAlike Licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "LICENSED UNDER CC BY 4.0": (["CC-BY"], "permissive"),
    "Licensed under CC BY-NC-SA 4.0."
    + " Released under the MIT License."
    * 2: (
        ["CC-BY-NC-SA", "MIT"],
        "noncommercial",
    ),
    "© 2020 Example. All rights\nreserved.": (["All-Rights-Reserved"], "reserved"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "You may combine it with a work licensed under the AGPL.": ([], "unknown"),
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    "\n Apache License\n Version 2.0, January 2004\n\nTERMS": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Eclipse Public License - v 1.0\n\n1. DEFINITIONS": (["EPL-1.0"], "copyleft"),
    "Apache License Version 2.0 is the one that we compare with.": ([], "unknown"),
    "The poet took artistic license.": ([], "unknown"),
    "She renewed her driving licence at MIT.": ([], "unknown"),
    "Er kam mit dem Apache.": ([], "none"),
    "Plain words. " * 200_000
    + "Released under the MIT License.": (["MIT"], "permissive"),
    "license " * 100_000: ([], "unknown"),
}

# Full license texts installed by Debian and its derivatives, and the expected ID for each file.
SYSTEM_TEXTS = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL",
    "GFDL-1.3": "GFDL",
    "GPL-1": "GPL",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


@pytest.mark.skipif(not SYSTEM_TEXTS.is_dir(), reason="the system has no licence texts")
def test_full_license_text_matches_only_its_own_license(spark):
    rows = [(name, (SYSTEM_TEXTS / name).read_text()) for name in SYSTEM_LICENSES]
    results = scan_licenses(
        corpora.table(spark, rows, "name string, text string")
    ).collect()
    assert {row.name: ",".join(row.licenses) for row in results} == SYSTEM_LICENSES


def test_classifies_notices_and_edge_case_rows(spark):
    rows = corpora.with_edge_case_rows(list(CASES))
    results = scan_licenses(corpora.make_documents_df(spark, rows)).collect()
    assert corpora.to_multiset(row[:2] for row in results) == corpora.to_multiset(rows)
    for row in results:
        assert (row.licenses, row.category) == CASES.get(
            row.text, ([], "none")
        ), row.sentence_ids[:9]
    sentence_ids = {row.text: row.sentence_ids for row in results}
    assert sentence_ids[MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER] == [
        "mit_grant",
        "mit_condition",
        "as_is",
    ]


def test_rules_use_only_known_sentences_and_categories():
    assert {
        name for rule in RULES for name in re.findall(r"\w+", rule.sentences)
    } <= set(SENTENCE_PATTERNS)
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_detects_all_sample_corpus_licenses_without_python_workers(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    markers = {
        "Apache-2.0": "Apache",
        "MIT": "MIT Lic",
        "GPL-3.0": "GNU",
        "CC-BY-NC": "BY-NC",
        "All-Rights-Reserved": "All rights",
    }
    scanned_df = document_licenses(spark, str(data_dir))
    assert not corpora.uses_python_workers(scanned_df)
    for row in scanned_df.join(
        spark.read.parquet(str(data_dir / "documents.parquet")), "doc_id"
    ).collect():
        assert set(row.licenses.split(",")) - {""} == {
            name for name, marker in markers.items() if marker in row.text
        }


def test_handles_conflicting_columns_and_empty_input(spark):
    scanned_df = scan_licenses(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, [(1, "a")]))
    )
    corpora.assert_passes_columns_through(
        scanned_df, {"licenses", "category", "sentence_ids"}
    )
    assert scan_licenses(corpora.make_documents_df(spark, [])).count() == 0
