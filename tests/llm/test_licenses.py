import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import col

from batchwell.llm.licenses import (
    ALL_RIGHTS_RESERVED,
    load_bundled_templates,
    scan_licenses,
    compute_license_similarities,
)
from batchwell.llm.queries import read_corpus_table
from tests.support import assert_rows, collect_rows

FILES_SCHEMA = "doc_id long, path string, text string"
LICENSE_TEXTS = dict(load_bundled_templates())


def test_detects_license_notices_in_supplied_documents(
    spark, supplied, supplied_tables
):
    license_by_marker = {
        "MIT L": "MIT",
        "Apache L": "Apache-2.0",
        "GNU G": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_marker["rights reserved"] = ALL_RIGHTS_RESERVED
    docs_df = read_corpus_table(spark, supplied_tables, "documents").withColumn(
        "path", col("doc_id")
    )
    expected = [
        (
            doc_id,
            next(
                (name for marker, name in license_by_marker.items() if marker in text),
                None,
            ),
        )
        for doc_id, text in supplied("documents", "doc_id", "text")
    ]
    assert_rows(scan_licenses(docs_df).select("doc_id", "license"), expected)


def test_file_uses_own_license_or_inherits_from_nearest_directory(cluttered):
    header = next(
        text
        for name, text in load_bundled_templates()
        if name == "GPL-2.0" and "free software" in text
    )
    header_comment = textwrap.fill(
        header, 70, initial_indent=" * ", subsequent_indent=" * "
    )
    copyright_line = "Copyright (c) 2020 Some Made-Up Holder. All rights reserved.\n"
    files = [
        (
            "a/LICENSE",
            copyright_line + LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
            "a/LICENSE",
        ),
        ("a/x/y/deep.py", "print()", "BSD-3-Clause", "inherited", "a/LICENSE"),
        (
            "a/x/prose.txt",
            "She lost her driving licence.",
            "BSD-3-Clause",
            "inherited",
            "a/LICENSE",
        ),
        ("a/x/license.py", None, "BSD-3-Clause", "inherited", "a/LICENSE"),
        (
            "a/x/own.c",
            f"/* {copyright_line}{header_comment}\n */\nint x;",
            "GPL-2.0",
            "notice",
            "a/x/own.c",
        ),
        (
            "a/x/tag.c",
            f"// {copyright_line}// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "notice",
            "a/x/tag.c",
        ),
        (
            "a/x/end.txt",
            "word\n" * 300_000 + "Released under the MIT License.",
            "MIT",
            "notice",
            "a/x/end.txt",
        ),
        (
            "a/lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "a/lib/COPYING.txt",
        ),
        ("a/lib//z/file.c", "", "GPL-3.0", "inherited", "a/lib/COPYING.txt"),
        ("a/library/file.c", "", "BSD-3-Clause", "inherited", "a/LICENSE"),
        (
            "a/own/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "a/own/LICENSE",
        ),
        ("a/own/file.c", "", "NOASSERTION", "inherited", "a/own/LICENSE"),
        ("b/LICENSE-MIT", LICENSE_TEXTS["MIT"], "MIT", "license_file", "b/LICENSE-MIT"),
        (
            "b/LICENSE-Z",
            LICENSE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            "license_file",
            "b/LICENSE-Z",
        ),
        *[("b/twice.rs", "", "Apache-2.0", "inherited", "b/LICENSE-Z")] * 2,
        ("c/none.txt", "no warranty\n" * 20_000, None, None, None),
        (None, copyright_line, ALL_RIGHTS_RESERVED, "notice", None),
        (None, None, None, None, None),
    ]
    result_df = scan_licenses(
        cluttered(FILES_SCHEMA, [(None, path, text) for path, text, *_ in files])
    )
    assert_rows(
        result_df.drop("doc_id", "similarity"),
        [(path, *expected) for path, _, *expected in files],
    )


def test_detects_short_inline_notices(cluttered):
    # The notices and copyright holders are synthetic.
    cases = [
        (
            "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
            "MIT",
        ),
        ("/*! Foo v1.2 | (c) Jane Doe | Released under the MIT License */", "MIT"),
        ("/*! Foo v1.2 | MIT License | made by Jane Doe and friends */", "MIT"),
        ("river meadow sheep Released under the MIT License.", "MIT"),
        ("Copyright 2020 Jane Doe, distributed under the ISC License with love", "ISC"),
        (
            "word " * 50_000 + "licensed under CC BY-NC-SA 4.0 " + "word " * 50_000,
            "CC-BY-NC-SA-4.0",
        ),
        (
            "var a = 1 /* SPDX-License-Identifier: BSD-3-Clause */ var b = a",
            "BSD-3-Clause",
        ),
        (
            "Foo is licensed under the GNU Lesser General\nPublic License, version 3 by Jane Doe",
            "LGPL-3.0",
        ),
        ("Photos by Jane Doe, all rights reserved, ask first", ALL_RIGHTS_RESERVED),
        ("Unlike its parent, Foo is not licensed under the MIT License.", None),
        ("She pinned a copy of the MIT license to her kitchen wall.", None),
        (
            "The tavern is licensed under the Harbour Act. Its licence hangs by the door.",
            None,
        ),
    ]
    files_df = cluttered(
        FILES_SCHEMA, [(doc_id, None, text) for doc_id, (text, _) in enumerate(cases)]
    )
    assert dict(
        collect_rows(scan_licenses(files_df).select("doc_id", "license"))
    ) == dict(enumerate(name for _, name in cases))


def test_root_license_is_inherited_and_empty_input_returns_no_rows(frame):
    files_df = frame(FILES_SCHEMA, [(1, "LICENSE", "Do as you like."), (2, "x/y", "")])
    result_df = scan_licenses(files_df, [("Own", "do as you like")]).select(
        "doc_id", "license", "similarity"
    )
    assert_rows(result_df, [(1, "Own", 1.0), (2, "Own", 1.0)])
    assert_rows(scan_licenses(files_df.limit(0)), [])


def test_sparse_cosine_similarity_matches_dense_reference(frame):
    templates = [
        ("A", "free to use free to share"),
        ("B", "not free to sell"),
        ("C", "other words"),
    ]
    texts = ["free to use", "to sell or not to sell", "nothing shared"]

    def count_terms(text):
        words = text.split()
        return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])

    def normalized_tfidf(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        vector = {
            t: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    expected = {
        (key, name): sum(
            weight * normalized_tfidf(template).get(term, 0)
            for term, weight in normalized_tfidf(text).items()
        )
        for key, text in enumerate(texts)
        for name, template in templates
    }
    actual = collect_rows(
        compute_license_similarities(
            frame("key long, wording string", list(enumerate(texts))), templates
        )
    )
    assert {(key, name): value for key, name, value in actual} == pytest.approx(
        {k: v for k, v in expected.items() if v}
    )
