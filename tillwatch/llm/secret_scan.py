"""Secret detection in text, using known credential patterns and entropy analysis.

Every long run of token characters is a candidate. Within it, each run of a single character class
is scanned with a sliding window whose Shannon entropy is updated incrementally. An allowlist
suppresses known false positives.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import make_text_udf

# Kind -> (regex, minimum length of the last capture group, or of the whole match if it has none).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}


@dataclass(frozen=True)
class CharacterClass:
    """Flags text in `alphabet` where `window` characters have at least `bits` of entropy.

    A finding must also contain a character from each set in `mixes`, which distinguishes keys from
    long words and numbers.
    """

    kind: str
    alphabet: str
    window: int
    bits: float
    mixes: tuple[str, ...]


# About 95% of random windows in a class reach its threshold, and a key spans many windows.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.15, ("0-9", "A-Fa-f")),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", 20, 3.75, ("0-9", "A-Z", "a-z")),
    CharacterClass("entropy_upper", "0-9A-Z", 20, 3.5, ("0-9", "A-Z")),
    CharacterClass("entropy_lower", "0-9a-z", 20, 3.5, ("0-9", "a-z")),
)


@dataclass(frozen=True)
class AllowList:
    """High-entropy strings that are not secrets. Never suppresses a `SECRET_PATTERNS` match.

    `values` are regexes searched within the finding, and `contexts` are regexes that must match
    immediately before it. `digests` are SHA-256 hashes of reviewed values, so the allowlist itself
    does not leak them.
    """

    values: tuple[str, ...] = (
        r"(?i)example|placeholder|changeme",
        r"(?i)0123456789|abcdefghij",
        r"^sha(1|256|384|512)-",
    )
    contexts: tuple[str, ...] = (
        r"(?i)\b(commit|checksum|md5|sha-?(1|256|512))[:= ]*",
        r";base64,",
    )
    digests: frozenset[str] = frozenset()

    def allows(self, text: str, start: int, end: int) -> bool:
        """Return whether `text[start:end]` is allowlisted."""
        value = text[start:end]
        prefix = text[max(start - 64, 0) : start]
        return (
            any(re.search(pattern, value) for pattern in self.values)
            or any(re.search(rf"{pattern}\Z", prefix) for pattern in self.contexts)
            or hashlib.sha256(value.encode()).hexdigest() in self.digests
        )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Add or replace `secrets`, an array of spans with `kind`, `start`, `end` and `entropy`.

    Offsets are zero-based code points with an exclusive end, and a pattern's span covers its whole
    match. Spans are sorted by start, then by kind in declaration order. An entropy finding reports
    its highest window entropy in bits, and is dropped if another span contains it. The secret
    values themselves are not copied into the spans.

    Null and empty texts produce no spans, and long texts are never truncated. All rows, including
    duplicates, and all other columns are preserved.
    """
    kinds = [*SECRET_PATTERNS, *(character_class.kind for character_class in classes)]
    patterns = [pattern for pattern, _ in SECRET_PATTERNS.values()] + list(
        map(_build_candidate_pattern, classes)
    )
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "entropy": pa.float64(),
    }

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        # Prefilter with a single regex pass to skip texts that contain no candidates.
        has_candidate = pc.match_substring_regex(
            texts, "|".join(f"(?:{pattern})" for pattern in patterns)
        )
        for row_idx in np.flatnonzero(has_candidate):
            text = texts[row_idx].as_py()
            spans = list(_find_pattern_matches(text))
            for character_class in classes:
                spans += _drop_contained_spans(
                    _find_high_entropy_spans(text, character_class, allowed), spans
                )
            findings[row_idx] = sorted(
                spans, key=lambda span: (span[1], kinds.index(span[0]))
            )
        return pa.array(findings, pa.list_(pa.struct(fields)))

    schema = "array<struct<kind: string, start: bigint, end: bigint, entropy: double>>"
    return docs.withColumn("secrets", make_text_udf(scan_batch, schema)("text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of "kind:start:end"."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def iter_window_entropies(value: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, in constant time per window."""
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0

    def update_count(char: str, delta: int) -> float:
        counts[char] += delta
        return terms[counts[char]] - terms[counts[char] - delta]

    for end, next_char in enumerate(value, 1):
        total += update_count(next_char, 1)
        if end >= window:
            yield math.log2(window) - total / window
            total += update_count(value[end - window], -1)


def _build_candidate_pattern(character_class: CharacterClass) -> str:
    return f"[{character_class.alphabet}]{{{character_class.window},}}"


def _find_pattern_matches(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= min_length:
                yield kind, *match.span(), None


def _find_high_entropy_spans(
    text: str, character_class: CharacterClass, allowed: AllowList
) -> Iterator[tuple]:
    """Yield spans formed by merging overlapping windows that reach the entropy threshold."""
    for match in re.finditer(_build_candidate_pattern(character_class), text):
        if allowed.allows(text, *match.span()):
            continue
        spans = []
        for start, entropy in enumerate(
            iter_window_entropies(match[0], character_class.window), match.start()
        ):
            if entropy < character_class.bits:
                continue
            if spans and start <= spans[-1][1]:
                spans[-1] = (
                    spans[-1][0],
                    start + character_class.window,
                    max(entropy, spans[-1][2]),
                )
            else:
                spans.append((start, start + character_class.window, entropy))
        for start, end, entropy in spans:
            if all(
                re.search(f"[{charset}]", text[start:end])
                for charset in character_class.mixes
            ):
                yield character_class.kind, start, end, entropy


def _drop_contained_spans(
    new_spans: Iterator[tuple], existing_spans: list[tuple]
) -> list[tuple]:
    """Return the new spans not contained in an existing one. `new_spans` must be sorted by start."""
    pending = sorted((span[1:3] for span in existing_spans), reverse=True)
    max_end = 0
    uncovered = []
    for span in new_spans:
        while pending and pending[-1][0] <= span[1]:
            max_end = max(max_end, pending.pop()[1])
        if span[2] > max_end:
            uncovered.append(span)
    return uncovered
