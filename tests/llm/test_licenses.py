"""Tests for licence detection and inheritance. All files and copyright holders are fictional."""

import textwrap

import pytest

from skyledger.llm import licenses
from skyledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from skyledger.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_values

FILE_SCHEMA = "path string, text string"

pytestmark = pytest.mark.usefixtures("without_python_tasks")


def as_header(notice):
    lines = [
        "Copyright 2020 Zorbek Ltd. All rights reserved.",
        "",
        *textwrap.wrap(notice, 72),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\nprint(os.sep)\n"


def detect_licenses(spark, texts):
    files_df = table(
        spark,
        FILE_SCHEMA,
        [(f"{index:03}.py", text) for index, text in enumerate(texts)],
    )
    return [
        name for _, name in collect_values(scan_licenses(files_df), "path", "license")
    ]


def test_identifies_every_template_in_a_wrapped_header(spark):
    names, notices = zip(
        *((name, notice) for name, notices in TEMPLATES.items() for notice in notices)
    )
    assert detect_licenses(spark, map(as_header, notices)) == list(names)


def test_detects_reworded_notices_and_ignores_unrelated_text(spark):
    expected = {
        f"{generate_text(1, 100_000)}.\nReleased under the MIT Licence.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "// SPDX-License-Identifier: MPL-2.0\nint x;": "MPL-2.0",
        f"{generate_text(2, 30)}. Licensed under CC BY-NC 4.0. {generate_text(3, 30)}": "CC-BY-NC-4.0",
        "ALL RIGHTS RESERVED": ALL_RIGHTS_RESERVED,
        "The pilot lost the licence after the storm.": None,
        "We asked for permission to use the hall.": None,
        "": None,
        None: None,
    }
    assert detect_licenses(spark, expected) == list(expected.values())


def test_inherits_from_nearest_license_file(either_spark):
    files = {
        "a/LICENSE": (TEMPLATES["MIT"][0], "MIT", "license file", "a/LICENSE"),
        "a/x.py": ("pass", "MIT", "inherited", "a/LICENSE"),
        "/a//b/c/d.py": ("All rights reserved.", "MIT", "inherited", "a/LICENSE"),
        "a/own.py": (
            as_header(TEMPLATES["Apache-2.0"][0]),
            "Apache-2.0",
            "notice",
            "a/own.py",
        ),
        "a/v/COPYING.txt": (
            TEMPLATES["GPL-2.0"][0],
            "GPL-2.0",
            "license file",
            "a/v/COPYING.txt",
        ),
        "a/v/LICENSE": (
            TEMPLATES["GPL-2.0"][0],
            "GPL-2.0",
            "license file",
            "a/v/LICENSE",
        ),
        "a/v/w/license.py": (None, "GPL-2.0", "inherited", "a/v/COPYING.txt"),
        "a/odd/licence.md": (
            "Ask first.",
            UNRECOGNISED,
            "license file",
            "a/odd/licence.md",
        ),
        "a/odd/y.py": ("pass", UNRECOGNISED, "inherited", "a/odd/licence.md"),
        "ab/z.py": ("pass", None, None, None),
        None: ("pass", None, None, None),
    }
    result = scan_licenses(
        table(
            either_spark,
            FILE_SCHEMA,
            [(path, text) for path, (text, *_) in files.items()],
        )
    )
    actual = collect_values(
        result, "path", "text", "license", "evidence", "license_path"
    )
    assert {row[0]: row[1:] for row in actual} == files


def test_notice_without_license_keyword_overrides_inherited_license(spark):
    files = {
        "a/LICENSE": (TEMPLATES["MIT"][0], "MIT", 1.0, "license file"),
        "a/essay.txt": ("Released under CC BY-NC 4.0.", "CC-BY-NC-4.0", 1.0, "notice"),
        "a/poem.txt": (
            f"{generate_text(4, 30)}. Available under CC BY-SA 4.0",
            "CC-BY-SA-4.0",
            1.0,
            "notice",
        ),
        "a/wrapped.txt": (
            "Released under CC BY\nNC-ND 4.0",
            "CC-BY-NC-ND-4.0",
            1.0,
            "notice",
        ),
        "a/story.txt": (
            "The dove was released under a grey sky.",
            "MIT",
            1.0,
            "inherited",
        ),
    }
    result = scan_licenses(
        table(spark, FILE_SCHEMA, [(path, text) for path, (text, *_) in files.items()])
    )
    actual = collect_values(result, "path", "text", "license", "similarity", "evidence")
    assert {row[0]: row[1:] for row in actual} == files


def test_custom_templates_match_with_any_vocabulary_and_across_lines(spark):
    notice = "Share this tale with friends. Never sell it. Name its teller aloud. Keep every ending as it was told."
    templates = {"Tale": [notice], "Skazka": ["Делитесь этой сказкой свободно"]}
    wrapped = "\n".join(
        [generate_text(5, 30), *textwrap.wrap(notice, 20), generate_text(6, 30)]
    )
    files_df = table(
        spark,
        FILE_SCHEMA,
        [("a", wrapped), ("b", "Жил старик у моря. Делитесь этой\nсказкой свободно.")],
    )
    result = scan_licenses(files_df, templates, min_similarity=0.95)
    assert collect_values(result, "path", "license", "similarity") == [
        ("a", "Tale", 1.0),
        ("b", "Skazka", 1.0),
    ]


@pytest.mark.parametrize("min_similarity", [0.1, 0.55, 1.0])
def test_detects_every_passage_meeting_min_similarity(spark, min_similarity):
    template_words = [
        text.replace(". ", " ").split()
        for texts in TEMPLATES.values()
        for text in texts
    ]
    passages = {
        " ".join(words[i : i + size])
        for words in template_words
        for i in range(len(words))
        for size in (1, 3, 30)
    }
    files_df = table(
        spark,
        FILE_SCHEMA,
        [(str(index), passage) for index, passage in enumerate(sorted(passages))],
    )
    scores_df = licenses._cosine_similarities(
        files_df.toDF("passage_id", "passage"),
        licenses._build_postings(spark, TEMPLATES),
    )
    expected = set(
        collect_values(
            scores_df.filter(scores_df.similarity >= min_similarity), "passage_id"
        )
    )
    matched_df = scan_licenses(files_df, min_similarity=min_similarity).filter(
        "license IS NOT NULL"
    )
    assert expected and set(collect_values(matched_df, "path")) == expected


def test_scores_by_cosine_similarity(spark):
    # With a single template, every IDF is 1. The passage has seven terms, including all five from the template.
    files_df = table(spark, FILE_SCHEMA, [("x", "All rights reserved here")])
    result = scan_licenses(files_df, {ALL_RIGHTS_RESERVED: ["All rights reserved"]})
    assert collect_values(result, "similarity") == [
        pytest.approx((5 / 7) ** 0.5, abs=1e-6)
    ]


def test_handles_root_license_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [("LICENSE", TEMPLATES["ISC"][0]), ("p/q.py", "pass")] * 2
    result = scan_licenses(with_conflicting_columns(table(spark, FILE_SCHEMA, rows)))
    assert_conflicting_columns_preserved(result)
    assert collect_values(result, "license") == ["ISC"] * 4
    assert detect_licenses(spark, []) == []
