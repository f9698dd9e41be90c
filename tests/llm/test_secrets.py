"""All credentials in these tests are synthetic."""

import re
from hashlib import sha256
from random import Random
from string import ascii_letters

from tallyard.llm.queries import secret_findings
from tallyard.llm.secrets import scan_secrets
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_DETECTORS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_findings(row: dict) -> tuple:
    spans = sorted(
        (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
        for detector_index, (kind, (pattern, group, min_length)) in enumerate(
            BASELINE_DETECTORS.items()
        )
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span for _, _, span in spans)
    return (
        row["doc_id"],
        *map(serialized.count, BASELINE_DETECTORS),
        sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def made_up(seed: int, length: int = 36) -> str:
    return "".join(Random(seed).choices(ascii_letters[6:], k=length))


def test_sample_spans_match_baseline(spark, sample, sample_documents):
    actual = secret_findings(spark, sample).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        map(plain_findings, sample_documents)
    )


def test_spans_match_baseline_on_edge_cases_and_random_text(cluster):
    rng = Random(0)
    fragments = [
        *"=: \"'😀x\n",
        "toKen",
        "api_key",
        "ſecret",
        "AKIA",
        "A1B2C3D4E",
        "0123456789ab",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "é token=ab12cd " * 3000
    ]
    rows = EDGE_CASE_ROWS + [
        {"doc_id": n % 300, "text": text} for n, text in enumerate(texts)
    ]
    rows += rows[-40:-1]
    findings_df = secret_findings(
        cluster, {"documents": documents(cluster, rows, clashing=True)}
    )
    assert to_multiset(row[:6] for row in findings_df.collect()) == to_multiset(
        map(plain_findings, rows)
    )


def test_ownership_distinguishes_live_keys_from_copied_examples(spark):
    example, reused, forked = (f"secret = '{made_up(seed)}'" for seed in range(3))
    rows = [
        *({"text": example, "source": owner} for owner in ("ann", "bo", None)),
        *[{"text": reused, "source": "ann"}] * 30,
        *({"text": forked, "source": owner} for owner in ["ann", "bo"] * 11),
        *[{"doc_id": 99, "text": "password: changeme", "source": "bo"}] * 30,
    ]
    findings_df = scan_secrets(
        documents(spark, rows, clashing=True), keep=["serial", "spans"]
    )
    spans_df = findings_df.selectExpr("serial", "inline(spans)")
    assert to_multiset(
        spans_df.select("serial", "owners", "repositories", "verdict")
    ) == {
        ("mine", 3, 3, "copied"): 3,
        ("mine", 1, 30, "live"): 30,
        ("mine", 2, 22, "copied"): 22,
        ("mine", 1, 1, "placeholder"): 30,
    }


def test_additional_secret_types_are_reported_only_when_likely_live(spark):
    live_secrets = {
        "github": "ghp_" + made_up(1),
        "slack": "xoxb-" + made_up(2),
        "stripe": "sk_live_" + made_up(3),
        "google": "AIza" + made_up(4, 35),
        "jwt": "eyJ" + ".".join(map(made_up, (5, 6, 7))),
        "bearer": "Bearer " + made_up(8),
        "url": f"://ann:{made_up(9)}@",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{made_up(10)}\n-----END PRIVATE KEY-----",
    }
    copied_rows = [{"text": "ghp_" + made_up(11), "source": owner} for owner in "abc"]
    rows = [
        *(f"é {text} é" for text in live_secrets.values()),
        "ghp_" + "x" * 36,
        *copied_rows,
    ]
    actual = sorted(scan_secrets(documents(spark, rows)).collect())
    expected = [[(kind, 2, 2 + len(text))] for kind, text in live_secrets.items()] + [
        []
    ] * 4
    assert [[span[:3] for span in row.spans] for row in actual] == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
