from collections import Counter
from dataclasses import replace

import pytest

from tallyard.llm.mixing import OTHER, Domain, Recipe, allocate_budget, mix_documents
from tallyard.llm.queries import source_mixture
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    documents,
    generate_text,
)

RECIPE = Recipe(
    {
        "web": Domain(1, {"en": 1, "fr": 1}, {"blogs": 3, "news": 1}),
        "books": Domain(1, {OTHER: 1}, {"novels": 1, "banned": 0}),
    },
    tokens=800,
)
LEAVES = [leaf for leaf in RECIPE.leaves if leaf[2] != "banned"]


@pytest.mark.parametrize(
    "supply, parts",
    [
        ([999, 999, 999, 999, 999], [150, 50, 150, 50, 400]),
        ([20, 999, 999, 999, 999], [20, 180, 150, 50, 400]),
        ([20, 60, 999, 999, 999], [20, 60, 240, 80, 400]),
        ([20, 60, 0, 100, 999], [20, 60, 0, 100, 620]),
        ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
    ],
    ids=["plenty", "to a source", "to a language", "to a domain", "too little"],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(supply, parts):
    available_tokens = dict(zip(LEAVES, supply)) | {("books", OTHER, "banned"): 999}
    budgets = allocate_budget(RECIPE, available_tokens)
    assert [budgets.get(leaf, 0) for leaf in LEAVES] == parts


def test_allocations_sum_to_budget_without_exceeding_supply():
    for tokens in range(50):
        budgets = allocate_budget(
            replace(RECIPE, tokens=tokens), dict.fromkeys(LEAVES, 10)
        )
        assert sum(budgets.values()) == tokens and max(budgets.values()) <= 10


def test_recipe_rejects_overlapping_domains_and_negative_weights():
    with pytest.raises(ValueError, match="one domain"):
        Recipe(dict.fromkeys("ab", RECIPE.domains["web"]))
    with pytest.raises(ValueError, match="negative"):
        Recipe({"a": Domain(1, {"en": -1}, {"news": 1})})


def test_each_leaf_samples_exact_prefix_of_seeded_epochs(spark, token_ids):
    sources = ["blogs"] * 60 + ["novels"] * 4 + ["banned", "unnamed"]
    rows = make_documents(
        [{"text": generate_text(5, n), "source": s} for n, s in enumerate(sources)]
    )

    def collect_mixture(rows: list, **overrides) -> set[tuple]:
        mixed_df = mix_documents(
            documents(spark, rows), replace(RECIPE, max_epochs=9, **overrides)
        )
        return set(
            to_multiset(
                mixed_df.select("source", "doc_id", "epoch", "n_tokens", "tokens_taken")
            )
        )

    mixed_rows = collect_mixture(rows)
    tokens_by_source = Counter()
    for source, doc_id, _, n_tokens, tokens_taken in mixed_rows:
        assert n_tokens == len(token_ids(rows[doc_id]["text"])) + 1
        tokens_by_source[source] += tokens_taken
    assert tokens_by_source == {"blogs": 400, "novels": 400}
    repeat_counts = Counter(
        doc_id for source, doc_id, *_ in mixed_rows if source == "novels"
    ).values()
    assert (
        len(repeat_counts) == 4
        and min(repeat_counts) > 1
        and max(repeat_counts) - min(repeat_counts) <= 1
    )

    untruncated_rows = {row for row in mixed_rows if row[3] == row[4]}
    assert len(mixed_rows - untruncated_rows) <= 2
    assert untruncated_rows < collect_mixture(rows[::-1], tokens=900)
    assert mixed_rows != collect_mixture(rows, seed=1)


def test_sample_mixture_matches_domain_weights(spark, sample):
    tokens_by_domain = dict(
        source_mixture(spark, sample).groupBy("domain").sum("tokens_taken").collect()
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.3, "science": 0.2}, abs=1e-4)


def test_mixture_includes_all_edge_case_rows(cluster):
    catch_all_recipe = Recipe(
        {"all": Domain(1, {OTHER: 1}, {OTHER: 1})}, share=2, max_epochs=2
    )
    mixed_df = mix_documents(
        documents(cluster, EDGE_CASE_ROWS, clashing=True), catch_all_recipe
    )
    expected = [
        (row["doc_id"], row["text"], "mine", epoch)
        for row in EDGE_CASE_ROWS
        for epoch in range(2)
    ]
    assert to_multiset(
        mixed_df.select("doc_id", "text", "`a.b`", "epoch")
    ) == to_multiset(expected)


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    docs_df = documents(spark, [{"doc_id": 1, "text": "a b", "source": "news"}] * 9)
    mixed_df = mix_documents(docs_df, replace(RECIPE, tokens=10), keep=["doc_id"])
    assert to_multiset(mixed_df.select("tokens_taken")) == {(3,): 3, (1,): 1}


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, []), RECIPE).isEmpty()
