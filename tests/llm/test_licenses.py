from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, create_df, runs_python, text
from tradehall.llm import licenses
from tradehall.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tradehall.llm.licenses import UNRECOGNIZED, scan_licenses
from tradehall.sources.scratch import scratch_table


def create_files_df(spark, rows):
    df = create_df(
        spark,
        rows,
        doc_id=pa.int64(),
        repository=pa.string(),
        path=pa.string(),
        text=pa.string(),
    )
    return df.selectExpr("*", "1 as license", "2 as directory", "3 as passages")


def make_license_header(license_id: str) -> str:
    """Build a C snippet whose header comment has a dummy copyright line and the license's opening text."""
    wrapped = textwrap.indent(textwrap.fill(TEMPLATES[license_id][-1], 76), " * ")
    return f"/* Copyright (c) 2031 Nobody Inc.\n * All rights reserved.\n *\n{wrapped}\n */\nint main() {{}}\n"


def test_files_use_declared_license_or_inherit_nearest(spark, monkeypatch):
    scratch_dfs = []
    monkeypatch.setattr(
        licenses,
        "scratch_table",
        lambda df: scratch_dfs.append(df) or scratch_table(df),
    )
    gpl_title = "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n"
    cases = {
        (1, "r", "LICENSE", f"MIT License\n\n{TEMPLATES['MIT'][-1]}"): (
            "MIT",
            "license file",
            1,
        ),
        (2, "r", "main.c", "int x;"): ("MIT", "inherited", 1),
        (3, "r", "a/b/c/deep.c", None): ("MIT", "inherited", 1),
        (4, "r", "lib/COPYING.txt", gpl_title): ("GPL-3.0", "license file", 4),
        (5, "r", "/lib/./x//y.c", ""): ("GPL-3.0", "inherited", 4),
        (6, "r", "library/z.c", "A driving licence is needed."): (
            "MIT",
            "inherited",
            1,
        ),
        (7, "r", "lib/own.c", "// SPDX-License-Identifier: Apache-2.0"): (
            "Apache-2.0",
            "header",
            7,
        ),
        (8, "r", "odd/LICENSE", "Ask us first."): (UNRECOGNIZED, "license file", 8),
        (9, "r", "odd/file", "x"): (UNRECOGNIZED, "inherited", 8),
        (10, "other", "main.c", "Licensed under the Made Up Public Terms."): (
            None,
            None,
            None,
        ),
        (11, "other", "license.py", "import sys"): (None, None, None),
        (12, "other", "long", f"{text(1, 30_000)}\nLicensed under CC BY-NC 4.0."): (
            "CC-BY-NC-4.0",
            "header",
            12,
        ),
        (13, "other", "closed", "Copyright 2031 Nobody. All rights reserved."): (
            ALL_RIGHTS_RESERVED,
            "header",
            13,
        ),
        (14, None, None, None): ("ISC", "inherited", 15),
        (15, None, "LICENSE-A", "ISC License"): ("ISC", "license file", 15),
        (16, None, "LICENSE-B", "ISC License"): ("ISC", "license file", 16),
    }
    license_ids = "MIT ISC Apache-2.0 BSD-2-Clause BSD-3-Clause MPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 AGPL-3.0".split()
    cases |= {
        (n, "r", f"{n}.c", make_license_header(name)): (name, "header", n)
        for n, name in enumerate(license_ids, 100)
    }
    rows = [
        *cases,
        (2, "r", "main.c", "int x;"),
        (None, "r", "a/LICENSE", "ISC License"),
    ]

    result = scan_licenses(create_files_df(spark, rows))
    assert {n: row[1:4] for n, row in collect_by_id(result).items()} == {
        row[0]: expected for row, expected in cases.items()
    }
    assert scratch_dfs and not any(map(runs_python, [*scratch_dfs, result]))


def test_similarity_matches_reference_tfidf_cosine(spark):
    def count_terms(content: str) -> Counter:
        words = re.findall(
            r"[a-z]+|\d+(?:\.\d+)?", re.sub(r"(?<=\d)\.0(?!\d)", "", content.lower())
        )
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    doc_freq = Counter(
        term
        for variants in TEMPLATES.values()
        for term in set().union(*map(count_terms, variants))
    )

    def vectorize(content: str) -> dict[str, float]:
        idf = {
            term: 1 + math.log((len(TEMPLATES) + 1) / (1 + doc_freq[term]))
            for term in count_terms(content)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(content).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [
        vectorize(content) for variants in TEMPLATES.values() for content in variants
    ]
    texts = [
        "This code is under the the MIT license",
        "GNU Public License 2.0",
        make_license_header("BSD-3-Clause"),
        "the end",
    ]
    expected = {
        n: max(
            sum(
                weight * vector.get(term, 0)
                for term, weight in vectorize(content).items()
            )
            for vector in template_vectors
        )
        for n, content in enumerate(texts)
    }
    passages = create_df(
        spark, enumerate(texts), passage=pa.int64(), wording=pa.string()
    )
    best_matches = licenses._match_templates(passages, TEMPLATES)
    assert {
        row.passage: row.similarity for row in best_matches.collect()
    } == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_files_df(spark, [])).collect() == []
