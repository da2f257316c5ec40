import re
from collections import Counter
from math import hypot, log

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, build_edge_case_documents, generate_prose
from touchline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from touchline.llm.licenses import UNKNOWN_LICENSE, scan_licenses

# The files, copyright holders and custom license are synthetic test data.
GPL_HEADER = """/*
 * Copyright (C) 2021 Example Owner. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""
BSD_TEXT = re.sub(r" (\d\.) ", r"\n\n\1 ", dict(TEMPLATES)["BSD-3-Clause"])
MOZILLA_HEADER = """# The contents of this file are subject to the Mozilla Public License
# Version 1.1 (the "License"); you may not use this file except in
# compliance with the License.
"""
LIBRARY_HEADER = GPL_HEADER.replace("program", "library").replace("GNU", "GNU Library")
LICENSE_CASES = {
    "LICENSE": (
        f"Copyright (c) 2020 Example Owner\n\n{dict(TEMPLATES)['MIT']}",
        "MIT",
        None,
    ),
    "main.py": ("print(1)", "MIT", ""),
    "src/deep/er/util.py": (None, "MIT", ""),
    "src/copied.c": (GPL_HEADER, "GPL-2.0", None),
    "src/early.c": (
        GPL_HEADER.replace("version 2", "version 1"),
        "GPL-1.0-or-later",
        None,
    ),
    "src/linked.c": (LIBRARY_HEADER, "LGPL-2.0", None),
    "src/browser.py": (MOZILLA_HEADER, "MPL-1.1", None),
    "bundle/LICENSE": (
        f"{dict(TEMPLATES)['BSD-3-Clause']}\n\nBundled:\n\n{GPL_HEADER}",
        "BSD-3-Clause",
        None,
    ),
    "src/license.py": ("def check_license(): pass", "MIT", ""),
    "lib/COPYING.txt": (
        f"Copyright 2019 Example Owner. All rights reserved.\n\n{BSD_TEXT}",
        "BSD-3-Clause",
        None,
    ),
    "/lib//a/./b.py": ("", "BSD-3-Clause", "lib"),
    "library/x.py": (
        "A driving licence needs the permission of the examiner.",
        "MIT",
        "",
    ),
    "lib/dual/LICENSE-MIT": ("Released under the MIT Licence.", "MIT", None),
    "lib/dual/LICENSE-APACHE-2.0.md": (
        "// SPDX-License-Identifier: Apache-2.0",
        "Apache-2.0",
        None,
    ),
    "lib/dual/sub/c.rs": ("fn main() {}", "Apache-2.0 AND MIT", "lib/dual"),
    "vendor/licence.md": ("House terms: ask us first.", UNKNOWN_LICENSE, "vendor"),
    "vendor/blob.js": ("var a;", UNKNOWN_LICENSE, "vendor"),
    "docs/long.md": (
        f"{generate_prose(1, 40_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        None,
    ),
    "docs/share.md": (
        f"Licensed under CC BY-SA 4.0\n{generate_prose(2, 50)}",
        "CC-BY-SA-4.0",
        None,
    ),
    "docs/closed.md": (
        "(c) 2020 Example Owner Inc. All rights reserved.",
        ALL_RIGHTS_RESERVED,
        None,
    ),
    None: ("no place in the tree", None, None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (doc_id, path, text)
        for doc_id, (path, (text, _, _)) in enumerate(LICENSE_CASES.items())
    ]
    return scan_licenses(
        spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    )


def test_files_use_own_license_or_inherit_from_nearest_ancestor(scanned):
    actual = {row.path: (row.license, row.inherited_from) for row in scanned.collect()}
    assert actual == {
        path: tuple(expected) for path, (_, *expected) in LICENSE_CASES.items()
    }


def test_matched_licenses_include_primary_and_bundled(scanned):
    matches_by_path = dict(scanned.select("path", "matched_licenses").collect())
    assert {"BSD-3-Clause", "GPL-2.0"} <= set(matches_by_path["bundle/LICENSE"])
    assert matches_by_path["LICENSE"] == ["MIT"] and matches_by_path["main.py"] == []


def test_similarity_matches_tf_idf_cosine(scanned):
    def count_terms(text: str) -> Counter:
        words = re.findall(
            r"[a-z]+|\d+(?:\.\d+)?", re.sub(r"(?<=\d)\.0\b", "", text.lower())
        )
        return Counter([*words, *zip(words, words[1:])])

    license_names = {name for name, _ in TEMPLATES}
    doc_freq = Counter(
        term
        for term, _ in {
            (term, name) for name, text in TEMPLATES for term in count_terms(text)
        }
    )

    def compute_tf_idf(text: str) -> dict:
        weights = {
            term: tf * (1 + log((1 + len(license_names)) / (1 + doc_freq[term])))
            for term, tf in count_terms(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    notice = "Zorblat is licensed to you under the Apache License, Version 2.0"
    notice_vector = compute_tf_idf(notice)
    best_score = max(
        sum(
            weight * notice_vector.get(term, 0)
            for term, weight in compute_tf_idf(text).items()
        )
        for _, text in TEMPLATES
    )
    files_df = scanned.sparkSession.createDataFrame(
        [(1, "a", notice)], "doc_id bigint, path string, text string"
    )
    row = scan_licenses(files_df).first()
    assert (row.license, row.similarity) == (
        "Apache-2.0",
        pytest.approx(best_score, abs=1e-6),
    ) and best_score < 0.9


def test_reports_every_edge_case_row(odd):
    files_df = odd.withColumns(
        {
            "path": F.expr(
                "IF(doc_id = 1, 'a/LICENSE', IF(doc_id IS NULL, '', 'a/b/same'))"
            ),
            "text": F.expr("IF(doc_id = 1, 'MIT License', text)"),
        }
    )
    expected = [
        (doc_id, None if doc_id is None else "MIT")
        for doc_id, _ in build_edge_case_documents()
    ]
    assert sort_rows(scan_licenses(files_df).select("doc_id", "license")) == sort_rows(
        expected
    )


def test_handles_empty_input(no_documents):
    assert scan_licenses(no_documents.withColumn("path", F.lit("a"))).collect() == []
