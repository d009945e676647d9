from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.pii import (
    estimate_reliabilities,
    fit_pii,
    detect_pii_spans,
    redact_pii,
)
from shelfcast.llm.pii_labelers import find_candidates
from shelfcast.llm.queries import document_pii
from tests.llm.corpus import (
    LONG_WORD,
    EDGE_CASE_TEXTS,
    make_documents,
    get_expensive_plan_nodes,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir

# All names, numbers and credentials in this file are synthetic test data.
REDACTION_CASES = {
    "😀 write to jo.e@mail.example.com today": "😀 write to [EMAIL] today",
    "from 203.0.113.9 with 4111 1111 1111 1111, ok": "from [IP] with [CARD], ok",
    "ring +1 (202) 555-0143 or (202) 555-0199": "ring [PHONE] or [PHONE]",
    "198.51.100.7 4111111111111111": "[IP] [CARD]",
    "mail jo [at] example [dot] org": "mail [EMAIL]",
    'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"': 'token = "[SECRET]"',
    "Dear Maria Quintero, hello": "Dear [NAME], hello",
    "born on 1990-04-12 at 12 Long Acre Road": "born on [BIRTH_DATE] at [ADDRESS]",
    "iban GB82 WEST 1234 5698 7654 32 and ssn 219-09-9999": "iban [IBAN] and ssn [NATIONAL_ID]",
}
NON_PII_TEXTS = [
    "commit 9a8b7c6d5e4f30211203f4e5d6c7b8a99a8b7c6d fixed it",
    "version 300.1.2.3 came on 2021-03-04",
    "order 1234567890123456 of 2019",
    "we met at Thomas Library",
]
FRAGMENTS = [
    *"a@.-_+ (é",
    "b.c",
    "@d.e",
    "1",
    "0025",
    "256",
    "1.2.",
    "4111111111111111",
    "55501",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        reversed_digits = extract_digits(value)[::-1]
        return (
            sum(reversed_digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(
        with_conflicting_columns(
            make_documents(
                spark, [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS] * 2
            )
        )
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_high_confidence_spans_match_reference(fragments):
    text = "".join(fragments)
    spans = [
        (span.kind, span.start, span.end)
        for span in find_candidates(pa.array([text])).get(0, ())
        if span.certain
    ]
    assert sorted(spans) == sorted(reference_pii_spans(text))


def test_recovers_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) >= 0.7] = 0
    estimates = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), rounds=200
    )
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)


def test_redacts_pii_and_preserves_other_text(spark, model):
    texts = [*REDACTION_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(make_documents(spark, texts))
    redacted = redact_pii(docs, model)
    assert redacted.columns == docs.columns and get_expensive_plan_nodes(redacted) == [
        "ArrowEvalPython"
    ]
    assert [row.text for row in redacted.collect()] == [
        REDACTION_CASES.get(text, text) for text in texts
    ]


def test_detects_pii_after_long_character_runs(spark, model):
    texts = [f"{LONG_WORD} a@b.co", f"{'7' * 100_000}x1.2.3.4", f"{'0' * 9000}1.2.3.4"]
    results = (
        make_documents(spark, texts).select(detect_pii_spans(model, "text")).collect()
    )
    assert [[(span.kind, span.end) for span in row[0]] for row in results] == [
        [(kind, len(text))] for kind, text in zip(("email", "ip", "ip"), texts)
    ]


def test_model_fit_on_empty_input_redacts_high_confidence_spans(spark):
    empty_model = fit_pii(make_documents(spark, []))
    assert (
        redact_pii(make_documents(spark, ["a@b.co (202) 555-0199"]), empty_model)
        .first()
        .text
        == "[EMAIL] (202) 555-0199"
    )
    assert redact_pii(make_documents(spark, []), empty_model).isEmpty()


def test_document_pii_hashes_and_counts_high_confidence_spans(spark):
    for row in (
        document_pii(spark, data_dir("sf0.01"))
        .join(load_sample_table(spark, "documents"), "doc_id")
        .collect()
    ):
        spans = reference_pii_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        kinds = [span[0] for span in spans]
        assert all(
            row[f"n_{kind}"] == kinds.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
