import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyard.llm.label_model import LabelModel, fit_label_model
from tallyard.llm.quality import score_quality, compute_text_stats
from tallyard.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    split_words,
    assert_no_python_or_cross_join,
    to_multiset,
    make_documents,
    documents,
    generate_text,
)
from tests.support import make_df, get_physical_plan


def plain_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols, duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 2 * repeated_words > len(words)
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        repeated_words,
        failed,
    )


def test_sample_stats_match_reference_and_predictions_match_labels(
    spark, sample, sample_documents
):
    rows = {row.doc_id: row for row in document_quality(spark, sample).collect()}
    assert to_multiset(row[:7] for row in rows.values()) == to_multiset(
        map(plain_counts, sample_documents)
    )
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    labeled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [
                row.kept == expected
                for row, expected in labeled_rows
                if not row.base_failed
            ]
        )
        > 0.98
    )


def test_edge_case_stats_match_reference(spark):
    repetition_cases = [
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n \nx\r\nx\n \n<|>",
    ]
    rows = make_documents([*EDGE_CASE_ROWS, *repetition_cases, "to be " * 50_000])
    docs_df = documents(spark, rows, clashing=True)
    scored_df = document_quality(spark, {"documents": docs_df})
    assert to_multiset(row[:7] for row in scored_df.collect()) == to_multiset(
        map(plain_counts, rows)
    )
    assert_no_python_or_cross_join(compute_text_stats(docs_df.select("text")))
    assert "Exchange" not in get_physical_plan(
        compute_text_stats(docs_df.select("text"))
    )


def test_single_failing_rule_does_not_reject_document(spark):
    clean = [generate_text(200, n) for n in range(60)]
    unpunctuated = [generate_text(200, n).replace(".", "") for n in range(60, 80)]
    low_quality = [
        generate_text(200, n).upper().replace(" ", "### ") for n in range(80, 95)
    ]
    docs_df = documents(spark, clean + unpunctuated + low_quality, clashing=True)
    rows = sorted(score_quality(docs_df, keep=["doc_id", "words", "kept"]).collect())
    assert [row.kept for row in rows] == [True] * 80 + [False] * 15
    assert rows[70].votes.count(-1) == 1 and rows[70].words == "mine"


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("one_sided", [False, True])
def test_accuracies_are_recovered_without_labels(spark, one_sided):
    rng = np.random.default_rng(0)
    on_true = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    on_false = on_true if one_sided else np.array([0.7, 0.9, 0.95, 0.6, 0.8])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((40_000, 5)) < np.where(true_labels > 0, on_true, on_false)
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    vote_counts_df = make_df(spark, votes=patterns.tolist(), count=counts)

    prior_model = LabelModel(0.7 if one_sided else 0.5, [0.7] * 5, [0.7] * 5)
    model = fit_label_model(vote_counts_df, prior_model, one_sided)
    actual = [model.prior, *model.on_true, *model.on_false]
    assert actual == pytest.approx([0.7, *on_true, *on_false], abs=0.02)
    spark_posteriors = [
        p
        for (p,) in vote_counts_df.select(
            model.probability(vote_counts_df["votes"])
        ).collect()
    ]
    assert spark_posteriors == pytest.approx(model.posterior(patterns))
