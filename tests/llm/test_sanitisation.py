"""Tests for detecting and redacting PII and disclosing terms. All names, addresses and numbers are synthetic."""

import hashlib
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from roadbook.llm.identifiers import KINDS, find_identifiers
from roadbook.llm.queries import sanitised_documents
from roadbook.llm.sanitisation import (
    DisclosurePolicy,
    count_terms,
    find_disclosures,
    sanitise,
)
from tests.helpers import assert_same_rows, collect_dicts, load_rows
from tests.llm.samples import table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FILLER_DOCS = [(1000 + n, "write to quite a few at home") for n in range(60)]


def reference_pii_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é",
                "1",
                "07",
                "255",
                "256",
                "1.2",
                "b.c",
                "4111111111111111",
                "5550100",
            ]
        )
    )
)
def test_identifiers_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == reference_pii_spans(text)


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 10**6} @ {'1' * 10**6}.1.1.1 {'0' * 10**5}.1.1.1"
    assert [
        (identifier.kind, identifier.value) for identifier in find_identifiers(text)
    ] == [("ip", "0.1.1.1")]


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(sample_dir, "documents")}
    n_terms = 0
    for row in collect_dicts(sanitised_documents(spark, sample_dir)):
        text = texts.pop(row["doc_id"])
        pii_spans = reference_pii_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in pii_spans)
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in pii_spans) for kind in KINDS
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert re.fullmatch(rf"{serialised_spans}(,term:\d+:\d+)*", row["spans"])
        assert (row["sanitised_text"] == text) == (not pii_spans)
        n_terms += row["spans"].count("term")
    assert not texts and n_terms


def test_redacts_name_associated_with_email_in_all_documents(spark, both_joins):
    docs = [(n, "write to Quillon Zyx at QZ@mail.example") for n in range(3)]
    docs += [
        (3, "qz@mail.example, home: quillon ZYX"),
        (4, "Quillon, at home"),
        (5, "Onceonly at 10.0.0.1"),
        *FILLER_DOCS,
    ]
    redacted_texts = {n: "write to qu* [REMOVED] at [EMAIL]" for n in range(3)}
    redacted_texts |= {
        3: "[EMAIL], home: qu* [REMOVED]",
        4: "qu*, at home",
        5: "[REMOVED] at [IP]",
    }
    sanitised_df = sanitise(
        table(spark, "documents", docs), DisclosurePolicy(max_disclosure=0.9)
    )
    assert_same_rows(
        sanitised_df.select("doc_id", "text"),
        [(doc_id, redacted_texts.get(doc_id, text)) for doc_id, text in docs],
    )


def test_checks_context_of_single_occurrence_identifiers_for_disclosure(
    spark, both_joins
):
    # The names, addresses and token are synthetic test data.
    clean_docs = [(3, "Marlow at home"), *FILLER_DOCS]
    docs = [
        (1, "write to Quillon Marlow at qm@mail.example"),
        (2, f"{'9f3c' * 10} at 10.0.0.1"),
        *clean_docs,
    ]
    expected = [
        (1, "write to qu* Marlow at [EMAIL]"),
        (2, "[REMOVED] at [IP]"),
        *clean_docs,
    ]
    assert_same_rows(
        sanitise(table(spark, "documents", docs)).select("doc_id", "text"), expected
    )


def test_disclosure_is_pointwise_mutual_information_within_context_window(spark):
    docs = [
        (1, "far a b near 10.0.0.1"),
        (2, "far a b near 10.0.0.001"),
        (3, "near"),
        (4, "a b"),
        *FILLER_DOCS,
    ]
    policy = DisclosurePolicy(
        max_disclosure=0.85, context_words=3, generalise=str.upper
    )
    disclosures_df = find_disclosures(
        count_terms(table(spark, "documents", docs), policy), policy
    ).drop("entity")
    expected_pmi = math.log2((2 / 64) / (2 / 64 * 3 / 64))
    assert_same_rows(
        disclosures_df,
        [(term, expected_pmi, 5.0) for term in ("near", "NEAR", "b", "B")],
    )


def test_redacts_protected_term_and_its_disclosing_terms(spark):
    docs = [
        (1, "Gloomitis at home, takes Zorbax"),
        (2, "zorbax to gloomitis"),
        (3, "a glossy tale"),
        *FILLER_DOCS,
    ]
    sanitised_df = sanitise(
        table(spark, "documents", docs),
        DisclosurePolicy(protected_terms=frozenset({"gloomitis"})),
    )
    expected = [
        (1, "gl* at home, ta* [REMOVED]"),
        (2, "[REMOVED] to gl*"),
        (3, "a glossy tale"),
    ]
    assert_same_rows(
        sanitised_df.where("doc_id < 9").select("doc_id", "text"), expected
    )


def test_handles_nulls_duplicates_overlapping_spans_and_long_text(spark):
    long_text = "😀 word " * 200_000
    docs = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "x 10.0.0.1@mail.example y"),
        (2, long_text + "+1 (202) 555-0100"),
    ]
    rows = collect_dicts(sanitise(table(spark, "documents", docs)))
    overlapping_spans = [
        ("email", 2, 23),
        ("ip", 2, 10),
        ("term", 0, 1),
        ("term", 24, 25),
    ]
    expected = [
        (1, "", []),
        (2, "", []),
        (2, "", []),
        (None, "[REMOVED] [EMAIL][IP] [REMOVED]", overlapping_spans),
    ]
    long_text_spans = [
        ("phone", 1_400_000, 1_400_017),
        *(("term", start, start + 4) for start in range(2, len(long_text), 7)),
    ]
    actual = [
        (
            row["doc_id"],
            row["text"],
            [tuple(span.values())[:3] for span in row["spans"]],
        )
        for row in rows
    ]
    assert_same_rows(
        actual,
        [
            *expected,
            (2, long_text.replace("word", "[REMOVED]") + "[PHONE]", long_text_spans),
        ],
    )


def test_handles_empty_input(spark):
    assert sanitise(table(spark, "documents", [])).isEmpty()
