import math
import re
from collections import Counter

import pytest

from starloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from starloom.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.texts import generate_prose
from tests.support import create_df

MIT = TEMPLATES["MIT"][-1]
GPL = TEMPLATES["GPL-3.0"][-1]


def scan_licenses_by_path(spark, files, **options):
    files_df = create_df(spark, "path string, text string", list(files.items()))
    return {row.path: row for row in scan_licenses(files_df, **options).collect()}


def test_detects_every_template_at_end_of_long_text(spark):
    files = {
        f"{name}/{i}": f"{generate_prose(i, 3000)}\n{template}"
        for name, variants in TEMPLATES.items()
        for i, template in enumerate(variants)
    }
    result = {
        path: (row.license, row.license_origin)
        for path, row in scan_licenses_by_path(spark, files).items()
    }
    assert result == {path: (path.split("/")[0], "own") for path in files}


def test_detects_wrapped_headers_and_ignores_unrelated_mentions(spark):
    header = """# Copyright 2020 Example. All rights reserved.
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os"""
    result = scan_licenses_by_path(
        spark,
        {"a.py": header, "b.txt": "My driving licence expired on a rainy Monday."},
    )
    assert result["a.py"].license == "Apache-2.0"
    assert result["a.py"].licenses == ["Apache-2.0", ALL_RIGHTS_RESERVED]
    assert tuple(result["b.txt"])[2:] == (None, "none", None, None, [])


def test_spdx_tag_needs_no_template_and_overrides_inherited_license(spark):
    tags = {
        "Apache-2.0": ["Apache-2.0"],
        "GPL-3.0-or-later */": ["GPL-3.0"],
        "LGPL-2.1+ AND CC-BY-NC-4.0-->": ["CC-BY-NC-4.0", "LGPL-2.1"],
        "(GPL-2.0-only WITH Linux-syscall-note) OR ISC": ["GPL-2.0", "ISC"],
        "SSPL-1.0": ["SSPL-1.0"],
    }
    files = {
        f"{n}.c": f"/* SPDX-License-Identifier: {tag}\nint a;"
        for n, tag in enumerate(tags)
    }
    result = scan_licenses_by_path(spark, {"LICENSE": MIT, **files})
    assert [result[path].licenses for path in files] == list(tags.values())
    assert {
        (result[path].license_origin, result[path].similarity) for path in files
    } == {("own", 1)}


def test_parses_version_formats_and_rejects_mismatches(spark):
    notices = {
        "Licensed under the GNU General Public Licence v2.0": "GPL-2.0",
        "Licensed under the GNU General Public License v. 3.0": "GPL-3.0",
        "Licensed under the GPLv3.": "GPL-3.0",
        GPL.replace("version 3", "version 1"): None,
        "Licensed under the Apache License, Version 1.1.": None,
        "Licensed under CC BY-SA 3.0.": None,
        "Licensed under the Elastic License 2.0.": None,
        "Licensed under the Acme License, Version 2.0.": None,
        "This file is not licensed.": None,
    }
    result = scan_licenses_by_path(spark, {notice: notice for notice in notices})
    assert {notice: row.license for notice, row in result.items()} == notices


def test_distinguishes_license_from_shorter_license_it_contains(spark):
    full_texts = {
        name: TEMPLATES[name][-1] for name in ("BSD-2-Clause", "BSD-3-Clause")
    }
    files = {
        f"{name}/LICENSE": "Copyright 2020 Acme.\n\n"
        + text.replace("the copyright holder ", "Acme ")
        for name, text in full_texts.items()
    }
    result = scan_licenses_by_path(spark, files)
    assert [result[path].license for path in files] == list(full_texts)


def test_files_inherit_from_nearest_ancestor_with_license_file(spark):
    files = {
        "repo/LICENSE": MIT,
        "repo/src/deep/a.py": "",
        "repo/src/own.py": "Licensed under CC BY-SA 4.0.",
        "repo/src/beside_own.py": None,
        "repo/vendor/COPYING.txt": GPL,
        "./repo//vendor/lib/b.c": "int b;",
        "repo/vendored/c.c": "int c;",
        "repo/closed/LICENSE.md": "Ask us first.",
        "repo/closed/d.c": "int d;",
        "repo/dual/LICENSE-MIT": MIT,
        "repo/dual/LICENSE-GPL": GPL,
        "repo/dual/e.c": "int e;",
        "other/f.c": "int f;",
        None: "no path",
    }
    result = scan_licenses_by_path(spark, files)
    resolved = {path: (row.license, row.license_path) for path, row in result.items()}
    for path in ("repo/src/deep/a.py", "repo/src/beside_own.py", "repo/vendored/c.c"):
        assert resolved[path] == ("MIT", "repo/LICENSE")
    assert resolved["repo/src/own.py"] == ("CC-BY-SA-4.0", "repo/src/own.py")
    assert resolved["./repo//vendor/lib/b.c"] == ("GPL-3.0", "repo/vendor/COPYING.txt")
    assert resolved["repo/closed/d.c"] == (UNKNOWN_LICENSE, "repo/closed/LICENSE.md")
    assert result["repo/dual/e.c"].licenses == ["GPL-3.0", "MIT"]
    assert resolved["other/f.c"] == resolved[None] == (None, None)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["use it use it freely"], "B": ["never use it"]}

    def compute_tf_idf(text):
        doc_frequencies = {"use": 2, "it": 2}
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(3 / (1 + doc_frequencies.get(term, 1))))
            for term, count in Counter(re.findall("[a-z]+", text)).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "do use it freely, freely"
    template_vector = compute_tf_idf(templates["A"][0])
    cosine = sum(
        weight * template_vector.get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    result = scan_licenses_by_path(
        spark, {"LICENSE": text, "a/b.c": ""}, templates=templates
    )["a/b.c"]
    assert (result.license, result.similarity) == ("A", pytest.approx(cosine))
