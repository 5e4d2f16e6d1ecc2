"""Test licence detection on a synthetic file tree and TF-IDF similarity against a reference."""

from __future__ import annotations

import hashlib
import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from pledgebook.llm.license_templates import (
    RIGHTS_RESERVED,
    read_templates,
    get_standard_license_texts,
)
from pledgebook.llm.license_windows import match_windows
from pledgebook.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_dataframe, generate_prose

FILES_SCHEMA = "path string, text string"
LICENSE_TEXTS = dict(reversed(get_standard_license_texts()))
COPYRIGHT_NOTICE = "Copyright (c) 2020 Made-Up Company\nAll rights reserved.\n\n"


def make_license_header(text: str, comment_prefix: str) -> str:
    return textwrap.indent(
        COPYRIGHT_NOTICE + textwrap.fill(text, 70), comment_prefix, lambda _: True
    )


def test_files_use_declared_license_or_inherit_nearest(spark, with_clashes):
    code = "\n\nprint(1)\n"
    notice = "This work is licensed under the GNU General Public License"
    declared = [
        ("a/LICENSE", COPYRIGHT_NOTICE + LICENSE_TEXTS["MIT"], "MIT", "license_file"),
        (
            "a/lib/COPYING.txt",
            COPYRIGHT_NOTICE + LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
        ),
        (
            "a/own/Licence.md",
            "Ask us for permission first.",
            UNRECOGNISED,
            "license_file",
        ),
        ("a/two/LICENSE", None, UNRECOGNISED, "license_file"),
        ("a/two/LICENSE-ISC", LICENSE_TEXTS["ISC"], "ISC", "license_file"),
        (
            "a/bsd.py",
            make_license_header(LICENSE_TEXTS["BSD-2-Clause"], "# ") + code,
            "BSD-2-Clause",
            "notice",
        ),
        (
            "a/x.c",
            f"/*\n{make_license_header(LICENSE_TEXTS['Apache-2.0'], ' * ')}*/{code}",
            "Apache-2.0",
            "notice",
        ),
        (
            "a/old.c",
            make_license_header(LICENSE_TEXTS["GPL-2.0"], "// ") + code,
            "GPL-2.0",
            "notice",
        ),
        ("a/tag.rs", f"// SPDX-License-Identifier: MPL-2.0{code}", "MPL-2.0", "notice"),
        (
            "a/end.txt",
            f"{generate_prose(1, 50_000)}\n{notice}, version 3.",
            "GPL-3.0",
            "notice",
        ),
        (
            "a/mid",
            f"no stop\nLicensed under CC BY-NC 4.0. {generate_prose(2)}",
            "CC-BY-NC-4.0",
            "notice",
        ),
        ("a/mine.txt", COPYRIGHT_NOTICE, RIGHTS_RESERVED, "notice"),
        (None, f"{COPYRIGHT_NOTICE}Released under the MIT License.", "MIT", "notice"),
    ]
    inherited = [
        ("a/main.py", code, "MIT", "a/LICENSE"),
        ("a/main.py", code, "MIT", "a/LICENSE"),
        ("a/license.py", "She lost her driving license at MIT.", "MIT", "a/LICENSE"),
        ("a/library/x", "", "MIT", "a/LICENSE"),
        ("/a/./lib//deep/er/x", None, "BSD-3-Clause", "a/lib/COPYING.txt"),
        ("a/own/x", code, UNRECOGNISED, "a/own/Licence.md"),
        ("a/two/x", code, "ISC", "a/two/LICENSE-ISC"),
    ]
    unlicensed = [("ab/x", code), ("x", code), ("", ""), (None, None)]
    rows = [row[:2] for row in declared + inherited + unlicensed]
    result = scan_licenses(with_clashes(make_dataframe(spark, rows, FILES_SCHEMA)))
    assert len(set(result.columns)) == len(result.columns)
    assert_same_rows(
        result.select("path", "license", "origin", "license_path", "folder"),
        [(path, name, origin, path, "extra") for path, _, name, origin in declared]
        + [
            (path, name, "inherited", source, "extra")
            for path, _, name, source in inherited
        ]
        + [(path, None, None, None, "extra") for path, _ in unlicensed],
    )


def test_lists_all_licenses_of_file_or_directory(spark):
    spdx_tags = "// SPDX-License-Identifier: MIT\n\nf()\n\n// SPDX-License-Identifier: GPL-3.0\n"
    files = [
        ("LICENSE-MIT", COPYRIGHT_NOTICE + LICENSE_TEXTS["MIT"], ["MIT"]),
        ("LICENSE-APACHE", LICENSE_TEXTS["Apache-2.0"], ["Apache-2.0"]),
        ("src/main.rs", "f()", ["Apache-2.0", "MIT"]),
        ("src/bundle.js", spdx_tags, ["GPL-3.0", "MIT"]),
        ("src/mine.txt", COPYRIGHT_NOTICE, [RIGHTS_RESERVED]),
        ("vendor/LICENSE", "Ask us first.", [UNRECOGNISED]),
        (
            "vendor/COPYING",
            COPYRIGHT_NOTICE + LICENSE_TEXTS["BSD-3-Clause"],
            ["BSD-3-Clause"],
        ),
        ("vendor/lib.c", None, ["BSD-3-Clause", UNRECOGNISED]),
    ]
    result = scan_licenses(
        make_dataframe(spark, files, f"{FILES_SCHEMA}, licenses array<string>")
    )
    assert_same_rows(result.select("path", "licenses"), [row[::2] for row in files])


def test_conventional_file_names_and_headers_override_parent_license(spark):
    license_filenames = "COPYING3 COPYING.LIB LICENSE.BSD LICENSE.GPLv3.txt LICENSE.markdown ISC_LICENSE"
    other_filenames = "license.py license_check.rs licenses.json license.mitigation"
    header = make_license_header(LICENSE_TEXTS["BSD-2-Clause"], "// ") + "\n\nf()\n"
    files = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT"),
        ("marked.cs", "\N{BYTE ORDER MARK}" + header, "BSD-2-Clause"),
        ("page.php", f"<?php\n{header}", "BSD-2-Clause"),
        (
            "pom.xml",
            f'<?xml version="1.0"?>\n<!-- {LICENSE_TEXTS["BSD-2-Clause"]} -->',
            "BSD-2-Clause",
        ),
    ]
    isc_header = make_license_header(LICENSE_TEXTS["ISC"], "# ")
    for filenames, inherited in ((license_filenames, "ISC"), (other_filenames, "MIT")):
        for name in filenames.split():
            files += [
                (f"{name}.d/{name}", isc_header, "ISC"),
                (f"{name}.d/x", "f()", inherited),
            ]
    result = scan_licenses(
        make_dataframe(spark, [row[:2] for row in files], FILES_SCHEMA)
    )
    assert_same_rows(result.select("path", "license"), [row[::2] for row in files])


def test_headers_and_license_files_match_without_legal_keywords(spark):
    # A fictional licence.
    license_text = "Copy this as you like, and buy its maker a cup of tea if the two of you ever meet."
    templates = make_dataframe(
        spark, [("Teaware", license_text)], "license string, text string"
    )
    files = [
        ("a/LICENSE", license_text),
        ("a/x.py", "f()"),
        ("b/y.py", f"# {license_text}\nf()"),
    ]
    result = scan_licenses(make_dataframe(spark, files, FILES_SCHEMA), templates)
    assert [row.license for row in result.collect()] == ["Teaware"] * 3


def test_each_standard_license_matches_only_itself(spark):
    files = [(f"{name}/LICENSE", text) for name, text in get_standard_license_texts()]
    result = scan_licenses(make_dataframe(spark, files, FILES_SCHEMA))
    assert (
        result.filter("path != license || '/LICENSE' OR similarity != 1").collect()
        == []
    )
    assert result.filter("licenses != array(license)").collect() == []


def test_similarity_is_cosine_of_tf_idf_vectors(spark, tmp_path):
    templates = {
        "red": "you may copy copy freely",
        "blue": "you may not sell",
        "grey": "no rights",
    }
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)
    passages = [
        "you may copy",
        "you may not copy or sell sell",
        "you may copy",
        "unrelated",
    ]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(a, b):
        return round(
            sum(
                weight * vectorize(b).get(term, 0)
                for term, weight in vectorize(a).items()
            ),
            9,
        )

    expected = [
        (
            hashlib.md5(text.encode()).hexdigest(),
            name,
            cosine_similarity(text, templates[name]),
        )
        for text, name in zip(passages, ["red", "blue"])
    ]
    passages_df = make_dataframe(spark, [(text,) for text in passages], "text string")
    matches = match_templates(passages_df, read_templates(spark, str(tmp_path)), 0.1)
    assert_same_rows(matches.drop("overlap"), expected)


def test_detects_notices_within_surrounding_text(spark):
    tag = "// SPDX-License-Identifier:"
    gpl2_only_notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License version 2 as published by the Free Software Foundation."
    )
    cases = [
        (f"{tag} GPL-2.0-only", ["GPL-2.0"]),
        (f"{tag} GPL-3.0-or-later", ["GPL-3.0"]),
        (f"{tag} LGPL-2.1+\n// {generate_prose(1)}", ["LGPL-2.1"]),
        (f"{tag} MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
        (
            f"{tag} (GPL-2.0-only WITH Linux-syscall-note) OR Zlib OR ISC",
            ["GPL-2.0", "ISC"],
        ),
        (f"{tag} CC-BY-NC-SA-4.0 for the pictures", ["CC-BY-NC-SA-4.0"]),
        (make_license_header(gpl2_only_notice, "# "), ["GPL-2.0"]),
        (
            "This project is licensed under the MIT License - see the LICENSE for details.",
            ["MIT"],
        ),
        ("Written at MIT, then licensed under the\nGPLv3 by its makers.", ["GPL-3.0"]),
        ("Er kommt mit\nLicensed under CC BY 4.0. Mit uns.", ["CC-BY-4.0"]),
        ("# The license server at MIT runs under Apache 2 and sets cc[0] = 1.", None),
    ]
    for name in (
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "GPL-2.0",
        "LGPL-3.0",
    ):
        cases.append(
            (
                make_license_header(
                    f"{generate_prose(2, 30)} {LICENSE_TEXTS[name]} {generate_prose(3, 200)}",
                    "# ",
                ),
                [name],
            )
        )
    files = [(str(n), text) for n, (text, _) in enumerate(cases)]
    result = {
        row.path: row
        for row in scan_licenses(make_dataframe(spark, files, FILES_SCHEMA)).collect()
    }
    assert [result[path].licenses for path, _ in files] == [names for _, names in cases]
    assert {row.similarity for row in result.values()} == {1, None}


def test_detects_multi_sentence_license_at_any_position(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]
    files = [
        ("LICENSE", LICENSE_TEXTS["Apache-2.0"], ["Apache-2.0"]),
        ("NOTICES", "\n".join(LICENSE_TEXTS[name] for name in names), names),
    ]
    for name in names:
        text = COPYRIGHT_NOTICE + LICENSE_TEXTS[name]
        line = " ".join(LICENSE_TEXTS[name].split())
        files += [
            (f"{name}/plain.txt", f"{text}\n\n{generate_prose(1, 300)}", [name]),
            (
                f"{name}/README.md",
                f"{generate_prose(2, 2_000)}\n\n{text}\n{generate_prose(3, 500)}",
                [name],
            ),
            (
                f"{name}/X.java",
                f"package x;\n{make_license_header(LICENSE_TEXTS[name], '// ')}\nclass X",
                [name],
            ),
            (
                f"{name}/line.txt",
                f"Copyright 2020 Made-Up Company. {line} {generate_prose(4)}\n",
                [name],
            ),
        ]
    result = scan_licenses(
        make_dataframe(spark, [row[:2] for row in files], FILES_SCHEMA)
    )
    assert_same_rows(
        result.select("license_path", "licenses", "similarity"),
        [(*row[::2], 1.0) for row in files],
    )


def test_sliding_window_matches_agree_with_reference(spark):
    rng = random.Random(0)
    words = "you may copy copy or sell freely".split()
    texts = [rng.choices([*words, "other"], k=rng.randint(1, 40)) for _ in range(200)]

    def vectorize(window):
        vocabulary = {*words, *pairwise(words)}
        return {
            term: (1 + math.log(count)) * (1 + math.log(2 / (1 + (term in vocabulary))))
            for term, count in Counter([*window, *pairwise(window)]).items()
        }

    def cosine_similarity(window):
        a, b = vectorize(window), vectorize(words)
        dot_product = sum(weight * b.get(term, 0) for term, weight in a.items())
        return dot_product / math.hypot(*a.values()) / math.hypot(*b.values())

    similarities = {
        hashlib.md5(" ".join(text).encode()).hexdigest(): [
            cosine_similarity(text[n : n + len(words)])
            for n in range(max(len(text) - len(words), 0) + 1)
        ]
        for text in texts
    }
    passages = make_dataframe(
        spark, [(" ".join(text),) for text in texts], "text string"
    )
    templates = make_dataframe(
        spark, [("red", " ".join(words))], "license string, text string"
    )
    matches = match_windows(passages, templates, 0.6).collect()
    assert {row.passage for row in matches} == {
        key for key in similarities if max(similarities[key]) >= 0.6
    }
    assert matches and all(
        pytest.approx(row.similarity) in similarities[row.passage] for row in matches
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_dataframe(spark, [], FILES_SCHEMA)).isEmpty()
