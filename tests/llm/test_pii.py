"""Test PII detection. All names, addresses, numbers and keys here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from fieldfold.llm.pii import detect_pii, redact
from fieldfold.llm.queries import personal_data_spans
from fieldfold.llm.weak_supervision import estimate_accuracies, fit_logistic
from tests.compare import assert_same_rows
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_corpus, texts


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit << index % 2, 10))
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_messy_data(spark, scattered, messy_dir):
    def summarize_spans(spans: list[tuple]) -> tuple:
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    expected = [
        (doc_id, *summarize_spans(find_reference_spans(text)))
        for doc_id, text in texts().items()
    ]
    assert_same_rows(personal_data_spans(spark, messy_dir).collect(), expected)


def test_optimized_patterns_match_reference_patterns(spark):
    rng = random.Random(3)
    fragments = [
        *"@@....  -+(_\n😀0",
        "a",
        "a.b",
        "12",
        "256",
        "0255",
        "4111",
        "1111",
        "1.2",
        "+49",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(4000)]
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(fuzz_texts)
        for span in find_reference_spans(text)
    ]
    assert {row[1] for row in expected} == set(REFERENCE_DETECTORS)
    spans_df = detect_pii(make_corpus(spark, fuzz_texts)).where("certain")
    assert collect_sorted_rows(spans_df, "doc_id", "kind", "start", "end") == sorted(
        expected
    )


def test_long_repetitive_input_does_not_overflow_stack(spark):
    long_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "+1" + "(" * 200_000,
    ]
    assert collect_sorted_rows(
        detect_pii(make_corpus(spark, long_texts)), "doc_id", "kind", "end"
    ) == [(3, "email", 200_003)]


def test_classifier_adds_spans_without_false_positives(spark):
    key = "3f9a1c77d0b24e6f8a5c1b2d3e4f5a6b"
    cases = {
        f'token = "{key}"': 'token = "[secret]"',
        "Dear Tarquin Oddname, 😀 ask Maria Lopez": "Dear [name], 😀 ask [name]",
        "call (415) 555-0100 or +1 (415) 555-0100.": "call [telephone] or [phone].",
        "SSN 123-45-6789, IBAN GB82 WEST 1234 5698 7654 32": "SSN [ssn], IBAN [iban]",
        "write to 10.0.0.1@mail.example.com now": "write to [email] now",
    }
    non_pii_texts = [
        f"commit {key}",
        "Creative Commons and Victoria Street",
        "order 4111111111111112",
        "9123-45-67890",
        "",
    ]
    docs = make_corpus(spark, [*cases, *non_pii_texts])
    assert [
        text for _, text in collect_sorted_rows(redact(docs, detect_pii(docs)))
    ] == [*cases.values(), *non_pii_texts]


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, positive_probs = estimate_accuracies(
        vote_patterns, counts, np.zeros(len(counts), bool), np.full(4, 0.7)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)

    weights = fit_logistic(vote_patterns, positive_probs, counts)
    assert (
        np.mean(np.sign(votes @ weights) == true_labels[:, 0])
        > np.mean(np.sign(votes.sum(axis=1)) == true_labels[:, 0]) + 0.05
    )
