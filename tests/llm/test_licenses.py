"""Tests for matching license notices to templates and for license inheritance in a synthetic file tree."""

import math
import re
import textwrap
from collections import Counter
from random import Random

import pytest

from radiofleet.llm.license_templates import (
    LICENSE_DISCLAIMERS,
    LICENSE_TITLES,
    LICENSE_NOTICES,
    builtin_templates,
)
from radiofleet.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def files(spark, rows):
    """Create a DataFrame of files from (doc_id, text, repo, path) tuples."""
    return with_conflicting_columns(
        documents(spark, rows).withColumnsRenamed({"lang": "repo", "source": "path"})
    )


def format_as_comment(text):
    words = text.split()
    return "".join(
        f"# {' '.join(words[start : start + 8])}\n" for start in range(0, len(words), 8)
    )


def test_uses_own_notice_and_falls_back_to_nearest_ancestor_license_file(spark):
    mit = f"Copyright (c) 2020 Nobody. All rights reserved.\n\n{LICENSE_NOTICES['MIT']}\n\n{generate_text(0, 40)}"
    bsd = f"# All rights reserved.\n#\n{format_as_comment(LICENSE_NOTICES['BSD-3-Clause'])}print(1)"
    trailing_notice = (
        "# filler\n" * 50_000
        + "\nThis project is released under the GNU General Public Licence, version 2."
    )
    inherited_from_root = ("MIT", "inherited", "LICENSE")
    cases = [
        (mit, "one", "LICENSE", "MIT", "license_file", "LICENSE"),
        ("plain", "one", "a/b/c/deep.py", *inherited_from_root),
        (
            "Licensed under CC BY-NC 4.0.",
            "one",
            "docs/COPYING.md",
            "CC-BY-NC-4.0",
            "license_file",
            "docs/COPYING.md",
        ),
        (
            "plain",
            "one",
            "/docs//./img/x.svg",
            "CC-BY-NC-4.0",
            "inherited",
            "docs/COPYING.md",
        ),
        ("plain", "one", "docs-old/x.md", *inherited_from_root),
        (
            "Ask us for a licence.",
            "one",
            "ask/LICENSE",
            "unknown",
            "license_file",
            "ask/LICENSE",
        ),
        (
            LICENSE_NOTICES["MIT"],
            "one",
            "ask/LICENSE-others",
            "MIT",
            "license_file",
            "ask/LICENSE-others",
        ),
        ("plain", "one", "ask/b/x.py", "unknown", "inherited", "ask/LICENSE"),
        (" \n", "one", "a/LICENSE", *inherited_from_root),
        (bsd, "one", "a/license.py", "BSD-3-Clause", "header", "a/license.py"),
        (
            "// SPDX-License-Identifier: Apache-2.0",
            "one",
            "b.c",
            "Apache-2.0",
            "header",
            "b.c",
        ),
        (trailing_notice, "one", "long.txt", "GPL-2.0", "header", "long.txt"),
        (
            "You need a driving license under the law of the land.",
            "two",
            "a/b.txt",
            None,
            "none",
            None,
        ),
        (
            "Licensed under CC BY 4.0",
            None,
            "LICENCE.txt",
            "CC-BY-4.0",
            "license_file",
            "LICENCE.txt",
        ),
        ("plain", None, "x", "CC-BY-4.0", "inherited", "LICENCE.txt"),
        ("plain", "one", None, None, "none", None),
        *((text, "one", "odd.txt", *inherited_from_root) for text in edge_case_texts()),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)] + [
        (0, *cases[0]),
        (None, *cases[7]),
    ]
    scanned_df = scan_licenses(files(spark, [row[:4] for row in rows]))
    assert_same_rows(
        scanned_df.drop("similarity"), [(row[0], *row[2:]) for row in rows]
    )


def test_wrapped_headers_without_line_prefixes_are_scored_as_one_block(spark):
    # Synthetic files. Code is directly adjacent to the delimited headers, so only the delimiters separate them.
    code = textwrap.fill(" ".join(f"call_{i}()" for i in range(2000)), 72)
    delimiters = [
        ('"""', '"""'),
        ("'''", "'''"),
        ("/*", "*/"),
        ("<!--", "-->"),
        ("", ""),
        ('glob("a/*")\n"""', '"""'),
    ]
    headers = [
        (license_id, [LICENSE_NOTICES[license_id]])
        for license_id in ("MIT", "BSD-3-Clause")
    ]
    headers += [
        (license_id, re.split(r"(?<=[.:]) ", LICENSE_NOTICES[license_id]))
        for license_id in ("BSD-2-Clause", "BSD-3-Clause")
    ]
    cases = [("Licensed under the ISC License", "r", "LICENSE", "ISC", "license_file")]
    for license_id, clauses in headers:
        header = "\n\n".join(textwrap.fill(clause, 72) for clause in clauses)
        for opening, closing in delimiters:
            text = "\n".join([code, opening, header, closing, code])
            cases += [
                (text.replace("\n", line_ending), "r", "file", license_id, "header")
                for line_ending in ("\n", "\r\n")
            ]
    cases.append(
        (
            "/* " * 50_000 + "\nAsk for permission\nbefore you enter.",
            "r",
            "file",
            "ISC",
            "inherited",
        )
    )
    scanned_df = scan_licenses(
        files(spark, [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)])
    )
    expected = [(doc_id, *case[3:]) for doc_id, case in enumerate(cases)]
    assert_same_rows(scanned_df.select("doc_id", "license", "origin"), expected)


def test_every_builtin_template_matches_itself(spark):
    templates = builtin_templates(spark).collect()
    scanned_df = scan_licenses(
        files(
            spark,
            [(doc_id, row.text, "r", "f") for doc_id, row in enumerate(templates)],
        )
    )
    expected = [(doc_id, row.license, 1.0) for doc_id, row in enumerate(templates)]
    assert_same_rows(scanned_df.select("doc_id", "license", "similarity"), expected)


def test_unrecognised_license_is_unknown_rather_than_more_permissive(spark):
    # Synthetic files with wording typical of real ones.
    bsd = f"Copyright Nobody.\nAll rights reserved.\n\n{LICENSE_NOTICES['BSD-3-Clause']}\n\n{LICENSE_DISCLAIMERS['BSD-3-Clause'].upper()}"
    spdx_tags = dict.fromkeys(
        [
            "SSPL-1.0",
            "BUSL-1.1",
            "Zlib",
            "LicenseRef-Proprietary",
            "MIT-0",
            "BSD-4-Clause",
        ],
        "unknown",
    )
    spdx_tags |= {
        "CC-BY-NC-ND-4.0": "CC-BY-NC-ND-4.0",
        "GPL-2.0-or-later": "GPL-2.0",
        "MIT AND Foo": "unknown",
    }
    headers = {
        f"/* SPDX-License-Identifier: {tag} */\nint x;": license_id
        for tag, license_id in spdx_tags.items()
    } | {
        "// Copyright 2009 Nobody. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
        "// license that can be found in the LICENSE file.": "BSD-3-Clause",
        "# Copyright Nobody.\n# All rights reserved.": "All-Rights-Reserved",
        "# Licensed under the Apache License, Version 1.1": "unknown",
        "Licensed under CC BY-NC 3.0": "unknown",
        "# Released under the Frobnicator Community\n# License.": "unknown",
        "/* Proprietary and confidential. */": "unknown",
    }
    titles = {
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": "unknown",
        "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989": "unknown",
        "Server Side Public License\nVERSION 1, OCTOBER 16, 2018": "unknown",
        f"No licence is given to {generate_text(0, 30)}": "unknown",
        **{
            title.replace(" Version", "\n  Version"): license_id
            for license_id, title in LICENSE_TITLES.items()
        },
    }
    appendix = "\n\n----\n\n".join(
        ["", LICENSE_NOTICES["Apache-2.0"], LICENSE_NOTICES["GPL-2.0"], bsd]
    )
    cases = [
        (bsd, "LICENSE", "BSD-3-Clause"),
        *((text, "file.c", license_id) for text, license_id in headers.items()),
    ]
    cases += [
        (title + appendix, "vendor/COPYING", license_id)
        for title, license_id in titles.items()
    ]
    scanned_df = scan_licenses(
        files(
            spark,
            [(doc_id, text, "r", path) for doc_id, (text, path, _) in enumerate(cases)],
        )
    )
    assert_same_rows(
        scanned_df.select("doc_id", "license"),
        [(doc_id, case[2]) for doc_id, case in enumerate(cases)],
    )


def test_known_license_with_added_restriction_is_unknown(spark):
    # Synthetic files with wording typical of real ones.
    mit = f"{LICENSE_NOTICES['MIT']}\n\n{LICENSE_DISCLAIMERS['MIT']}"
    restrictions = [
        "The Software shall be used for Good, not Evil.",
        '"Commons Clause" License Condition v1.0',
        "This software may not be used for commercial purposes.",
        "Commercial use of this code is strictly prohibited.",
        "The weights and the code are provided for research purposes only.",
        "All advertising materials mentioning features or use of this software must display an acknowledgement.",
    ]
    non_restrictions = [
        "There is no commercial support.",
        "This alternative is allowed for commercial use.",
    ]
    cases = [(mit, "LICENSE", "MIT")]
    for sentences, license_id in ((restrictions, "unknown"), (non_restrictions, "MIT")):
        for sentence in sentences:
            headers = [
                f"{mit} {sentence}",
                sentence,
                f"See the LICENSE file. {sentence}",
            ]
            cases += [
                (f"{mit}\n\n{sentence}", "a/LICENSE", license_id),
                *((format_as_comment(text), "f", license_id) for text in headers),
            ]
    cases += [
        (
            "Licensed under CC BY-NC 4.0.\n\nFor non-commercial use only.",
            "f",
            "CC-BY-NC-4.0",
        ),
        (
            f"{LICENSE_TITLES['GPL-2.0']}\n\nThis is allowed only for noncommercial distribution.",
            "a/COPYING",
            "GPL-2.0",
        ),
        (
            f"{LICENSE_TITLES['Apache-2.0']}\n\n{generate_text(0, 300)}\n\n{mit}\n\n{restrictions[0]}",
            "a/LICENSE",
            "Apache-2.0",
        ),
    ]
    scanned_df = scan_licenses(
        files(
            spark,
            [(doc_id, text, "r", path) for doc_id, (text, path, _) in enumerate(cases)],
        )
    )
    assert_same_rows(
        scanned_df.select("doc_id", "license"),
        [(doc_id, case[2]) for doc_id, case in enumerate(cases)],
    )


def test_distinguishes_license_files_from_code_by_filename(spark):
    origin_by_path = dict.fromkeys(
        ["LICENSE.APACHE", "LICENSE_MIT.md", "MIT-LICENSE", "COPYING-GPL-2.0.txt"],
        "license_file",
    )
    origin_by_path |= dict.fromkeys(
        ["license-checker.js", "license_test.py", "check-license", "licenses.txt"],
        "header",
    )
    scanned_df = scan_licenses(
        files(spark, [(1, "MIT License", "r", path) for path in origin_by_path])
    )
    assert_same_rows(scanned_df.select("path", "origin"), origin_by_path.items())


def test_matches_reference_tf_idf_cosine_similarity_and_rejects_ties(spark):
    rng = Random(0)
    words = generate_text(0, 30).split()
    templates = {
        license_id: " ".join(["license", *rng.choices(words[:20], k=12)])
        for license_id in "ABCDE"
    }
    templates["twin of A"] = templates["A"]
    notices = [
        "license "
        + " ".join(
            word if rng.random() > noise else rng.choice(words)
            for word in text.split()[1:]
        )
        for text in templates.values()
        for noise in (0, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.9)
    ]

    def count_terms(text):
        return Counter(
            brute_force.ngrams(text.split(), 1) + brute_force.ngrams(text.split(), 2)
        )

    def vectorize(text):
        doc_freqs = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {
            term: 1 + math.log((1 + len(templates)) / (1 + doc_freqs[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(notice):
        def cosine_similarity(template):
            return round(
                sum(
                    weight * vectorize(template)[term]
                    for term, weight in vectorize(notice).items()
                ),
                6,
            )

        (second_score, _), (best_score, license_id) = sorted(
            (cosine_similarity(text), license_id)
            for license_id, text in templates.items()
        )[-2:]
        return (
            (license_id, best_score)
            if best_score >= max(0.5, second_score + 0.005)
            else (None, None)
        )

    templates_df = spark.createDataFrame(
        list(templates.items()), "license string, text string"
    )
    scanned_df = scan_licenses(
        files(spark, [(*row, "r", "f") for row in enumerate(notices)]),
        templates_df,
        min_similarity=0.5,
    )
    expected = [
        (doc_id, *find_best_match(notice)) for doc_id, notice in enumerate(notices)
    ]
    assert {license_id for _, license_id, _ in expected} == {None, *"BCDE"}
    assert_same_rows(scanned_df.select("doc_id", "license", "similarity"), expected)


def test_handles_empty_input_and_empty_templates(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
    unmatched_df = scan_licenses(
        files(spark, [(1, "MIT License", "r", "LICENSE")]),
        builtin_templates(spark).limit(0),
    )
    assert_same_rows(
        unmatched_df.select("license", "origin"), [("unknown", "license_file")]
    )
