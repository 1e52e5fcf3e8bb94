"""Tests for license scanning against a brute-force Python comparison of every block and template."""

import random
import re

import pytest

from firmpanel.llm.license_templates import TEMPLATES
from firmpanel.llm.licenses import find_matching_blocks, scan_licenses
from firmpanel.llm.queries import license_labels
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def brute_force_license_matches(rows, templates, threshold):
    for template_index, (label, template) in enumerate(templates):
        template_words = set(template.split())
        stride = next(size for size in (8, 16, 32) if size >= len(template.split()))
        for doc_id, text in rows:
            words = text.split()
            for start in range(0, len(words), stride):
                containment = len(
                    template_words & set(words[start : start + 2 * stride])
                ) / len(template_words)
                if containment >= threshold:
                    yield doc_id, start, template_index, label, containment


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(30)]

    def random_text(n_words):
        return " ".join(
            rng.choices(vocabulary, [n * n for n in range(1, 31)], k=n_words)
        )

    templates = [(f"t{n % 4}", random_text(n)) for n in (1, 3, 5, 8, 9, 12, 20, 30)]
    rows = [(n, random_text(n)) for n in range(120)]
    expected = list(brute_force_license_matches(rows, templates, threshold))
    assert len(expected) > 50
    result_df = find_matching_blocks(documents(spark, rows), templates, threshold)
    assert_rows_equal(result_df.drop("row_key"), expected)


def test_detects_license_names_and_reworded_notices(spark, tmp_path):
    wrapped_notice = (
        "# Redistribution and use in source and binary form, with or\n"
        "# without modification, are permitted provided that the\n# following conditions are met:"
    )
    rows = [
        (
            1,
            "See the MIT\nLicense, or (CC-BY) the gnu general_public LICENSE; mit license",
        ),
        (2, f"{generate_text(1, 1000)} {wrapped_notice} {generate_text(2, 1000)}"),
        (3, "Licensed under CC BY-NC 4.0."),
        (4, "Submit license fees; mit licenseé, apache licenses."),
        (5, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = license_labels(spark, str(tmp_path))
    assert_rows_equal(
        result_df,
        [
            (1, 14, 4, 2, 12, "cc-by,gpl,mit", "cc-by,gpl,mit", 1.0),
            (2, 2021, 0, None, None, "", "bsd", 18 / 19),
            (3, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
            (4, 7, 0, None, None, "", "", 0.0),
            (5, 0, 0, None, None, "", "", 0.0),
        ],
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def assert_notices(spark, cases):
    result_df = scan_licenses(documents(spark, enumerate(cases))).select(
        "doc_id", "notices.label"
    )
    assert_rows_equal(result_df, enumerate(labels.split() for labels in cases.values()))


def test_name_matching_respects_word_order_and_prefers_longest_match(spark):
    cases = {
        "Licensed under a Creative Commons Attribution-NonCommercial License": "cc-by-nc",
        "Licensed under a Creative Commons Attribution 4.0 License": "cc-by",
        "Creative Commons Attribution-Non Commercial-NoDerivs": "cc-by-nc-nd",
        "Licensed under the GNU Lesser General Public License": "lgpl",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "CC BY-SA, or https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd cc-by-sa",
        "All seats were reserved for the human rights lecture": "",
        "All film rights reserved": "",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    }
    assert_notices(spark, cases)


def test_selects_best_matching_template_at_any_offset(spark):
    cases = {
        f"{generate_text(1, offset)} {text} {generate_text(2, 300)}": label
        for label, text in TEMPLATES
        for offset in (0, 25, 61, 120)
    }
    notices = dict(TEMPLATES)
    cases[f"{notices['mit']} {notices['apache']}"] = "apache mit"
    cases[
        f"{notices['bsd-2-clause']} {generate_text(3, 600)} {notices['bsd-3-clause']}"
    ] = "bsd-2-clause bsd-3-clause"
    cases[notices["bsd-3-clause"].replace("the copyright holder", "Example Ltd")] = (
        "bsd-3-clause"
    )
    cases[notices["lgpl"].replace("General", "Generic")] = "lgpl"
    assert_notices(spark, cases)


def test_returns_one_result_per_edge_case_row(spark):
    rows = [*make_edge_case_rows(), *[(905, "All rights reserved. " * 3000)] * 2]
    results = scan_licenses(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    assert [
        (row.doc_id, row.n_words, row.notices) for row in results if row.notices
    ] == [(905, 9000, [("all-rights-reserved", 1.0, 0)])] * 2


def test_empty_table_and_no_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert_rows_equal(
        scan_licenses(documents(spark, [(1, "mit license")]), [], []), [(1, 2, [], [])]
    )
