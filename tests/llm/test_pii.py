"""All names, addresses and numbers in these tests are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from tallyard.llm import pii
from tallyard.llm.pii import find_pii, fit_span_classifier, redact_pii
from tallyard.llm.queries import personal_data_findings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_or_cross_join,
    to_multiset,
    make_documents,
    documents,
    generate_text,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_digits = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def assert_matches_baseline(actual: list, rows: list[dict]) -> None:
    def summarize_spans(row: dict) -> tuple:
        spans = find_baseline_spans(row["text"])
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in BASELINE_DETECTORS
        )
        return row["doc_id"], *counts, sha256(",".join(spans).encode()).hexdigest()

    assert to_multiset(row[:6] for row in actual) == to_multiset(
        map(summarize_spans, rows)
    )


def test_sample_spans_match_baseline_without_false_positives(
    spark, sample, sample_documents
):
    actual = personal_data_findings(spark, sample).collect()
    assert_matches_baseline(actual, sample_documents)
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    for row in actual:
        # The baseline regex merges adjacent numbers, so it misses a card next to another number.
        candidates = re.finditer(r"\b4[0-9]{15}\b", texts[row.doc_id])
        card_spans = {
            f"card:{m.start()}:{m.end()}" for m in candidates if is_card(m[0])
        }
        assert set(row.spans.split(",")) - {""} == card_spans.union(
            find_baseline_spans(texts[row.doc_id])
        )


def test_spans_match_baseline_on_edge_cases_and_random_text(spark):
    rng = Random(0)
    fragments = [
        *"a@.. -+(1)09_😀\n",
        "x@y.z",
        "255",
        "256",
        "1.2.3",
        "0001",
        "+1 55",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "1 " * 100_000, "ñ 1.2.3.4, " * 3000]
    rows = EDGE_CASE_ROWS + [
        {"doc_id": 100 + n, "text": text} for n, text in enumerate(texts)
    ]
    findings_df = personal_data_findings(
        spark, {"documents": documents(spark, rows, clashing=True)}
    )
    assert_no_python_or_cross_join(findings_df)
    actual = findings_df.collect()
    assert_matches_baseline(actual, rows)
    spans = {row.doc_id: set(row.spans.split(",")) for row in actual}
    assert all(
        spans[100 + n] >= set(find_baseline_spans(text)) for n, text in enumerate(texts)
    )


REDACTION_CASES = {
    f"😀 ann@mail.example, {CARD_NUMBER}; 10.0.0.1\ufeff!": "😀 <EMAIL>, <CARD>; <IP>\ufeff!",
    "+34 600 100 200 or +1 (202) 555-0100": "<PHONE> or <PHONE>",
    "+1 (202) 555-0100 4111111111111111": "+1 <PHONE> <CARD>",
    "10.0.0.12 4111111111111111": "<IP> <CARD>",
    "write to x@10.0.0.1.example now": "write to <EMAIL> now",
    "Dear Maria Garcia, call (202) 555-0143.": "Dear <PERSON>, call <PHONE>.",
    "ann [at] mail [dot] org lives at 12 Elm Street": "<EMAIL> lives at <ADDRESS>",
    "SSN 219-09-9999, IBAN DE89 3704 0044 0532 0130 00.": "SSN <SSN>, IBAN <IBAN>.",
    "card 378282246310005, born 1984-02-29": "card <CARD>, born <BIRTH_DATE>",
}
NON_PII_TEXTS = [
    None,
    "",
    "order 202-555-0143 shipped on 2024-05-01 with 4111 1111 1111 1112",
    "the General Public License, Anna Anna Anna, 999.1.2.3, 000-12-3456",
    generate_text(300, 0),
]


def test_redacts_pii_and_preserves_other_text(spark):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    docs_df = documents(spark, [*expected], clashing=True)
    redacted_df = redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_classifier_downweights_outvoted_labeling_function_and_generalizes(spark):
    patient_texts = [
        f"patient {name} Smith came" for name in ("John", "Mary", "Paul", "Emma")
    ] * 50
    mistyped_cards = [f"invoice 4111111111111{n}12" for n in range(2, 10)] * 10
    rows = make_documents(
        [
            *patient_texts,
            *mistyped_cards,
            "patient Zorb Smith came",
            "beside Zorb Quux then",
        ]
    )
    docs_df = documents(spark, rows)
    classifier = fit_span_classifier(docs_df)
    accuracies = dict(zip(pii.LABELING_FUNCTIONS, classifier.labels.on_true))
    assert accuracies["gazetteer:start"] < 0.8 < accuracies["regex:checksum"]
    unlabeled_rows = (
        find_pii(docs_df, classifier).filter(f"doc_id >= {len(rows) - 2}").collect()
    )
    assert [len(row.spans) for row in sorted(unlabeled_rows)] == [1, 0]


def test_empty_input_returns_no_rows_and_prior_accuracies(spark):
    docs_df = documents(spark, [])
    classifier = fit_span_classifier(docs_df)
    assert classifier.labels.on_true == pytest.approx(pii.PRIOR_LABEL_MODEL.on_true)
    assert find_pii(docs_df, classifier).isEmpty()
