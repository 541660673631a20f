"""Test PII detection and redaction. All names, addresses and numbers here are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowslice.llm import pii, pii_rules, queries
from tests.llm.support import generate_words, read_rows, table
from tests.support import assert_same_rows

PII_CASES = {
    "😀 write to ann@mail.example.org today": "😀 write to [EMAIL] today",
    "from 10.0.0.255, not 10.0.0.256": "from [IP], not 10.0.0.256",
    "pay with 4111 1111 1111 1111.": "pay with [CARD].",
    "ring +1 (202) 555-0147 now": "ring [PHONE] now",
    "both +4222222222222 kinds": "both [PHONE] kinds",
    "we met Maria Garcia there": "we met [PERSON] there",
    "ask Dr. Okonkwo about it": "ask Dr. [PERSON] about it",
    "she lives at 12 Elm Street now": "she lives at [STREET] now",
    "he was born on 1984-02-29": "he was born on [BIRTH_DATE]",
    "ssn 123-45-6789": "ssn [NATIONAL_ID]",
    "iban GB82 WEST 1234 5698 7654 32": "iban [ACCOUNT]",
    "call (202) 555-0147": "call [LOCAL_PHONE]",
    "mail ann [at] example [dot] org": "mail [SPELLED_EMAIL]",
}
NON_PII_TEXTS = [
    "under the GNU General Public License, version 3",
    "we flew to New York on 2024-05-01",
    "order 9876543210987654 has 300 200 100 items",
    "Thanks Everyone for coming",
    "",
    None,
]


def is_luhn_valid(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find PII spans using a naive reference implementation of the strict rules."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, _: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"@._+- (é٣a07", "a@b.c", "1.2", "255", "256", "0001", "4222222222222"]
        ),
        min_size=4,
    )
)
def test_strict_spans_match_reference(fragments):
    text = "".join(fragments)
    strict_spans = pii_rules.find_strict_spans(text)
    assert [span[:3] for span in strict_spans] == reference_spans(text)
    for candidate in pii_rules.find_candidates(text, strict_spans):
        assert all(labeler(candidate) in (-1, 0, 1) for labeler in pii_rules.LABELERS)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "a.", "+1", "Ab ", "A", "a (at) "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * (200_000 // len(unit)) + " @ 1 (at)"
    start_time = time.process_time()
    list(pii_rules.find_candidates(text, pii_rules.find_strict_spans(text)))
    assert time.process_time() - start_time < 10


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = labels * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
    votes *= rng.random((20_000, 4)) < 0.7
    patterns = np.unique(votes, axis=0, return_counts=True)
    assert pii.estimate_accuracies(*patterns) == pytest.approx(accuracies, abs=0.03)


def test_redacts_only_pii(spark):
    filler = " ".join(generate_words(1, 200_000))
    redactions = {**PII_CASES, f"{filler} a@b.example": f"{filler} [EMAIL]"}
    schema = "doc_id long, text string, n_chars long"
    non_pii_rows = [(None, text, -1) for text in NON_PII_TEXTS]
    documents = table(
        spark, [(1, text, None) for text in redactions] * 2 + non_pii_rows, schema
    )
    redacted = pii.redact(documents, pii.fit(documents))
    assert redacted.columns == documents.columns
    expected = [(1, text, len(text)) for text in redactions.values()] * 2 + non_pii_rows
    assert_same_rows(redacted.select("doc_id", "text", "n_chars"), expected)


def test_classifier_generalises_beyond_labelers(spark):
    known_names = zip(sorted(pii_rules.GIVEN_NAMES), sorted(pii_rules.FAMILY_NAMES))
    texts = [
        f"the nurse {given.title()} {family.title()} came"
        for given, family in known_names
    ]
    texts += [f"in old {word.title()} Valley we stay" for word in generate_words(1, 60)]
    classifier = pii.fit(table(spark, enumerate(texts)))
    unseen_text = "the nurse Zofia Brandvold came"
    [candidate] = pii_rules.find_candidates(unseen_text, [])
    assert not any(labeler(candidate) for labeler in pii_rules.LABELERS)
    assert [span[:3] for span in classifier.spans(unseen_text)] == [("person", 10, 25)]
    assert not classifier.spans("in old Zofia Valley we stay")


def test_sample_document_strict_spans_match_reference(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    for row in queries.personal_data(spark, medium_data).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, *_ in spans]
        assert list(row[1:5]) == list(map(kinds.count, pii_rules.BASE_KINDS))
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.spans.startswith(formatted_spans)
    assert not texts
