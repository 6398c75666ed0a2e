"""Tests for secret scanning. All keys and passwords here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import sort_rows, collect_rows
from tillwatch.llm import jobs
from tillwatch.llm.secret_scan import AllowList, find_secrets, iter_window_entropies

FAKE_API_KEY = "q7Rk2ZxP9vLm4TcW8bNd3HyF6sJg"


def find_expected_pattern_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ]
    return sorted(
        ((kind, *m.span()) for kind, matches in matches_by_kind for m in matches),
        key=lambda s: s[1],
    )


def test_incremental_entropy_matches_full_recomputation():
    value = "".join(random.Random(1).choices("abcdef", [9, 5, 3, 1, 1, 1], k=500))
    window_counts = [
        Counter(value[start : start + 20]).values() for start in range(481)
    ]
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts) for counts in window_counts
    ]
    assert list(iter_window_entropies(value, 20)) == pytest.approx(expected)


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "ſecret",
        "token",
        "'",
        " ",
        "=",
        ": ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "ABCDEFG7", "01234567", "deadbeef", "abc", "AKIA" + "7" * 24]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(1000, 1400)]
    rows += [
        *EDGE_CASE_ROWS,
        *support.load_sample_rows(),
        (2000, "é" * 200_000 + "passwd:123456"),
    ]
    expected = []
    for doc_id, text in rows:
        spans = find_expected_pattern_matches(text or "")
        kind_counts = Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    findings_df = jobs.secret_spans(spark, support.write_documents(tmp_path, rows))
    assert collect_rows(findings_df.drop("spans")) == sort_rows(expected)
    assert findings_df.filter("doc_id < 1000 AND contains(spans, 'entropy')").isEmpty()


def test_detects_random_keys_by_entropy(make_docs):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=40))
        for alphabet in alphabets * 50
    ]
    findings_df = find_secrets(
        make_docs((n, f"é use {key}.") for n, key in enumerate(keys))
    )
    spans_per_doc = [secrets for (secrets,) in collect_rows(findings_df, "secrets")]
    assert sum(map(bool, spans_per_doc)) >= 198
    assert all(
        6 <= span.start < span.end <= 46 for spans in spans_per_doc for span in spans
    )


def test_allow_list_suppresses_only_entropy_findings(make_docs):
    expected_kinds = {
        f"see {FAKE_API_KEY}": ["entropy_base64"],
        f"see {FAKE_API_KEY[::-1]}": [],
        f"data:image/png;base64,{FAKE_API_KEY}": [],
        f"{FAKE_API_KEY}EXAMPLE": [],
        "Donaudampfschifffahrtsgesellschaft quickBrownFoxJumpsOverLazyDog": [],
        f"token={FAKE_API_KEY}EXAMPLE": ["assign"],
    }
    allow_list = AllowList(
        digests=frozenset([hashlib.sha256(FAKE_API_KEY[::-1].encode()).hexdigest()])
    )
    findings_df = find_secrets(make_docs(enumerate(expected_kinds)), allowed=allow_list)
    assert collect_rows(findings_df, "doc_id", "secrets.kind") == list(
        enumerate(expected_kinds.values())
    )
    assert find_secrets(make_docs([])).isEmpty()
