"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from trackspark.llm.licenses import EQUIVALENT_SPELLINGS


def find_repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text in order, the byte ranges covered by previously seen substrings of ``length`` bytes."""
    seen, spans = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans.append([run.span() for run in re.finditer(b"x+", duplicate_mask)])
    return spans


def shingle_set(text: str | None, n_words: int) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    )


def links(
    shingle_sets: dict[int, frozenset], threshold: str
) -> list[tuple[int, int, float]]:
    min_similarity, pairs = Fraction(threshold), []
    for (a, set_a), (b, set_b) in combinations(sorted(shingle_sets.items()), 2):
        min_size, max_size = sorted((len(set_a), len(set_b)))
        if (
            min_size
            and min_size * min_similarity.denominator
            >= max_size * min_similarity.numerator
        ):
            overlap = len(set_a & set_b)
            if (
                similarity := Fraction(overlap, min_size + max_size - overlap)
            ) >= min_similarity:
                pairs.append((a, b, float(similarity)))
    return pairs


def jaccard_components(
    shingle_sets: dict[int, frozenset], threshold: str
) -> dict[int, int]:
    labels = {key: key for key in shingle_sets}
    for a, b, _ in links(shingle_sets, threshold):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def license_digest(text: str) -> str:
    """Return the SHA-256 digest of the normalised licence text."""
    canonical = ""
    for line in text.lower().split("\n"):
        while line and not line[0].isalnum() and line[0] not in "©(&":
            line = line[1:]
        if re.match(r"copyright:? *(\(c\)|[©\d\[<{])|©|\(c\) *\d{4}", line):
            line = "".join(line.partition("all rights reserved")[1:])
        else:
            line = re.sub(r"^\(?(\d\d?|[a-z]|[ivx]{2,4})[.)] ", "", line)
        canonical_line = "".join(
            EQUIVALENT_SPELLINGS.get(word, word)
            for word in re.findall(r"[^\W_]+|&", line)
        )
        canonical += "" if canonical_line == "allrightsreserved" else canonical_line
    for start, end in (
        ("neitherthenameof", "northenames"),
        ("isprovidedby", "asis"),
        ("innoeventshall", "beliable"),
    ):
        canonical = re.sub(f"{start}.*?{end}", start + end, canonical)
    return hashlib.sha256(
        re.sub("(51franklin|59temple|675mass).*?usa", "", canonical).encode()
    ).hexdigest()
