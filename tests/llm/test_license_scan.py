"""Test license scanning against a brute-force comparison of every template with every block."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import sort_rows, collect_rows
from tillwatch.llm import jobs
from tillwatch.llm.license_notices import LICENSE_TEMPLATES, LicenseTemplate
from tillwatch.llm.license_scan import BLOCK_STRIDE, scan_licenses, split_words


def brute_force_license_matches(text: str, threshold: float) -> list[tuple]:
    words, matches = split_words(text), []
    for start in range(0, max(len(words) - BLOCK_STRIDE, 1), BLOCK_STRIDE):
        block_words = set(words[start : start + 2 * BLOCK_STRIDE])
        for template_index, template in enumerate(LICENSE_TEMPLATES):
            template_words = set(split_words(template.text))
            containment = Fraction(
                len(template_words & block_words), len(template_words)
            )
            if containment >= Fraction(str(threshold)) and block_words.isdisjoint(
                template.unless
            ):
                matches.append(
                    (start, template.label, template_index, float(containment))
                )
    return sorted(matches)


def test_phrase_labels_match_reference_sql(spark, tmp_path):
    phrases = [
        "CC-BY-NC, cc_by_nc\nUNDER THE\tMIT LICENSE",
        "cc by ncé",
        "apache license version",
    ]
    data_dir = support.write_sample_with_edge_cases(tmp_path, *phrases)
    labeled_df = jobs.license_labels(spark, data_dir)
    support.assert_leading_columns_match_sql(labeled_df, "license_phrases", data_dir)


@pytest.mark.parametrize("threshold", [0.9, 0.6])
def test_containment_join_matches_brute_force(make_docs, threshold):
    rng = random.Random(1)

    def make_text_with_notice(seed: int) -> str:
        notice_words = rng.choice(LICENSE_TEMPLATES).text.split()
        shuffled = rng.sample(
            notice_words, max(len(notice_words) - rng.randint(0, 3), 0)
        )
        return " ".join(
            [
                generate_text(seed, rng.randint(0, 150)),
                *shuffled,
                generate_text(0, rng.randint(0, 60)),
            ]
        )

    rows = [(seed, make_text_with_notice(seed)) for seed in range(200)] + EDGE_CASE_ROWS
    result = scan_licenses(make_docs(rows), threshold=threshold)
    expected = [
        (doc_id, brute_force_license_matches(text or "", threshold))
        for doc_id, text in rows
    ]
    assert collect_rows(result, "doc_id", "matches") == sort_rows(expected)
    assert 40 < sum(bool(matches) for _, matches in expected) < 190


def test_templates_add_labels_and_distinguish_related_licenses(spark, tmp_path):
    labels_by_text = {
        "This work is licensed under the GNU General\nPublic License, version 3.": "gpl-3",
        "Released under the GNU Lesser General Public License, version 3.": "lgpl",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc",
        f"{generate_text(1, 30_000)} SPDX-License-Identifier: MIT": "mit",
        f"{generate_text(1, 300_000)} under the MIT license": "mit",
        "She studied at MIT under a famous professor.": "",
    }
    result = jobs.license_labels(
        spark, support.write_documents(tmp_path, enumerate(labels_by_text))
    )
    expected = [
        (doc_id, label, float(bool(label)))
        for doc_id, label in enumerate(labels_by_text.values())
    ]
    assert collect_rows(result, "doc_id", "labels", "score") == expected


def test_handles_empty_inputs_without_python_udfs_and_rejects_long_templates(
    make_docs, all_plans
):
    plans = all_plans(scan_licenses, make_docs([]))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plans)
    assert collect_rows(scan_licenses(make_docs([(1, "a")]), [], {})) == [
        (1, 1, [], [])
    ]
    with pytest.raises(ValueError, match="1 to 48 words"):
        scan_licenses(make_docs([]), [LicenseTemplate("long", generate_text(1, 49))])
