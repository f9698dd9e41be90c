"""Mix a corpus to target weights, given as a tree of domains, languages and sources."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import pack_columns
from tallyard.llm.tokens import WORD_BPE, Vocabulary, count_tokens
from tallyard.operators.ordering import RunningTotal, running_in_slices
from tallyard.sources.scratch import stage

# Catch-all recipe key for null and for any language or source that the recipe does not list.
OTHER = "(other)"

ADDED_COLUMNS = ("domain", "leaf", "leaf_budget", "epoch", "n_tokens", "tokens_taken")

Node = tuple[str, ...]


@dataclass(frozen=True)
class Domain:
    """Sampling weights for a domain, its languages and the sources within each language."""

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]


@dataclass(frozen=True)
class Recipe:
    """Target mixture weights, each relative to its siblings, and the total token budget.

    The budget is ``tokens`` if set, otherwise ``share`` of the tokens available in the leaves. Each
    document is used in at most ``max_epochs`` epochs. A source may belong to only one domain.
    """

    domains: Mapping[str, Domain]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        sources = [
            source for domain in self.domains.values() for source in domain.sources
        ]
        if len(sources) != len(set(sources)):
            raise ValueError("A source may belong to one domain only")
        weights = [
            self.weights(leaf[:depth])[leaf[depth]]
            for leaf in self.leaves
            for depth in range(3)
        ]
        if (
            not weights
            or min(*weights, self.tokens or 0, self.share, self.max_epochs) < 0
        ):
            raise ValueError("A recipe needs a leaf, and no negative weight or budget")

    @property
    def leaves(self) -> list[Node]:
        return [
            (name, language, source)
            for name, domain in self.domains.items()
            for language in domain.languages
            for source in domain.sources
        ]

    def weights(self, node: Node) -> Mapping[str, float]:
        """Return the child weights of ``node``: the root ``()``, a domain or a language."""
        if not node:
            return {name: domain.weight for name, domain in self.domains.items()}
        domain = self.domains[node[0]]
        return domain.languages if len(node) == 1 else domain.sources


def allocate_budget(
    recipe: Recipe, available_tokens: Mapping[Node, int]
) -> dict[Node, int]:
    """Allocate the token budget top-down and return each leaf's allocation.

    A node receives its full share as long as its subtree has enough tokens. A leaf's shortfall is
    therefore redistributed to its siblings first, and only the remainder to its parent's siblings.
    Allocations sum to the budget, or to the total available if that is smaller.
    """
    limits = Counter()
    for leaf, tokens in available_tokens.items():
        if all(recipe.weights(leaf[:depth])[leaf[depth]] for depth in range(3)):
            limits.update(
                {leaf[:depth]: tokens * recipe.max_epochs for depth in range(4)}
            )
    target_tokens = (
        int(recipe.share * sum(available_tokens.values()))
        if recipe.tokens is None
        else recipe.tokens
    )
    budgets = {(): min(target_tokens, limits[()])}
    for _ in range(3):
        parent_budgets, budgets = budgets, {}
        for node, budget in parent_budgets.items():
            weights = {
                (*node, name): Fraction(str(w))
                for name, w in recipe.weights(node).items()
            }
            budgets |= _allocate_to_siblings(
                budget, {n: w for n, w in weights.items() if limits[n]}, limits
            )
    return budgets


def _allocate_to_siblings(
    budget: int, weights: dict[Node, Fraction], limits: Counter
) -> dict[Node, int]:
    """Split a budget by weight, most constrained sibling first so the rest absorb its shortfall."""
    allocations = {}
    remaining_weight = sum(weights.values())
    for node in sorted(weights, key=lambda node: (limits[node] / weights[node], node)):
        allocations[node] = min(
            limits[node], -(-budget * weights[node] // remaining_weight)
        )
        budget = budget - allocations[node]
        remaining_weight = remaining_weight - weights[node]
    return allocations


def mix_documents(
    docs: DataFrame,
    recipe: Recipe,
    keep: Sequence[str] | None = None,
    tokenizer: str = WORD_BPE,
) -> DataFrame:
    """Sample documents to match the recipe's weights; return a row per sampled document and epoch.

    Each leaf's documents form a stream of consecutive epochs, each with its own seeded order. The
    leaf reads that stream until its token budget is exhausted. The output has the ``keep`` columns
    (all by default), then ``domain``, ``leaf``, ``leaf_budget``, ``epoch`` (zero-based),
    ``n_tokens`` and ``tokens_taken``, which is smaller only for the document at a leaf's cutoff.

    Texts are never shuffled. Cutoffs are computed from token counts alone, sorted in slices so that
    a large source does not cause skew. Data collected to the driver is bounded by the recipe size.

    A null or unlisted ``lang`` or ``source`` maps to ``OTHER``. Documents with no matching leaf or
    a weight of 0 are not sampled. A null or empty text counts as one token. Duplicate rows and rows
    with a null ``doc_id`` are treated as ordinary documents; duplicates are adjacent in the stream.
    Empty input produces no rows. Added columns replace any ``keep`` columns of the same name.
    """
    spark, leaves = docs.sparkSession, recipe.leaves
    rows_df = docs.select(
        pack_columns(
            docs.columns if keep is None else keep, without=ADDED_COLUMNS
        ).alias("kept"),
        _leaf_index(recipe).alias("number"),
        F.xxhash64("doc_id", "text").alias("identity"),
        "text",
    ).filter("number IS NOT NULL")
    rows_df = count_tokens(
        rows_df, Vocabulary(spark, tokenizer), ["kept", "number", "identity"]
    )
    rows_df = stage(rows_df.withColumn("serial", F.monotonically_increasing_id()))

    available_tokens = {
        leaves[i]: tokens
        for i, tokens in rows_df.groupBy("number").sum("n_tokens").collect()
    }
    plan_df = spark.createDataFrame(
        _plan_epochs(
            leaves, available_tokens, allocate_budget(recipe, available_tokens)
        )
    )
    sample_hash = F.xxhash64(F.lit(recipe.seed), "whole_epochs", "identity")
    rows_df = rows_df.join(F.broadcast(plan_df), "number").withColumn(
        "draw", sample_hash
    )

    sort_key = F.struct("draw", "serial")
    cutoff = F.col("end")
    n_epochs = F.col("whole_epochs") + F.when(sort_key <= cutoff, 1).otherwise(0)
    is_cutoff = (F.col("epoch") == F.col("whole_epochs")) & (sort_key == cutoff)
    return (
        rows_df.join(
            F.broadcast(_find_partial_epoch_cutoffs(rows_df)), "number", "left"
        )
        .filter(n_epochs > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), (n_epochs - 1).cast("int")))
        )
        .withColumn(
            "tokens_taken",
            F.when(is_cutoff, F.col("last")).otherwise(F.col("n_tokens")),
        )
        .select("kept.*", *ADDED_COLUMNS)
    )


def _leaf_index(recipe: Recipe) -> Column:
    """Return the index of a document's leaf in ``recipe.leaves``, or null if none matches."""

    def value_or_other(column: str, names: list[str]) -> Column:
        value = F.col(column).cast("string")
        return F.when(value.isin(names), value).otherwise(OTHER)

    def index_of(value: Column, names: Mapping[str, float]) -> Column:
        return F.nullif(F.array_position(F.lit(list(names)), value), F.lit(0)) - 1

    source = value_or_other("source", [source for _, _, source in recipe.leaves])
    indices, offset = [], 0
    for domain in (d for d in recipe.domains.values() if d.languages and d.sources):
        language_idx = index_of(
            value_or_other("lang", list(domain.languages)), domain.languages
        )
        indices.append(
            offset
            + language_idx * len(domain.sources)
            + index_of(source, domain.sources)
        )
        offset += len(domain.languages) * len(domain.sources)
    return F.coalesce(*indices)


def _plan_epochs(
    leaves: list[Node],
    available_tokens: Mapping[Node, int],
    budgets: Mapping[Node, int],
) -> pa.Table:
    """Split each leaf's budget into full epochs and a partial epoch of ``rest`` tokens."""
    leaf_budgets = [budgets.get(leaf, 0) for leaf in leaves]
    full_epochs, remainders = zip(
        *(
            divmod(budget, available_tokens.get(leaf, 1))
            for budget, leaf in zip(leaf_budgets, leaves)
        )
    )
    return pa.table(
        {
            "number": range(len(leaves)),
            "domain": [leaf[0] for leaf in leaves],
            "leaf": ["/".join(leaf) for leaf in leaves],
            "leaf_budget": leaf_budgets,
            "whole_epochs": full_epochs,
            "rest": remainders,
        }
    )


def _find_partial_epoch_cutoffs(rows_df: DataFrame) -> DataFrame:
    """Find each leaf's last partial-epoch document (``end``) and its tokens taken (``last``)."""
    token_counts_df = rows_df.filter("rest > 0").select(
        "number", "draw", "serial", "n_tokens", "rest"
    )
    totals_df = running_in_slices(
        token_counts_df,
        ["number"],
        ["draw", "serial"],
        through=RunningTotal("n_tokens"),
    )
    remaining_budget = F.col("rest") - F.col("through") + F.col("n_tokens")
    cutoffs_df = totals_df.filter(remaining_budget.between(1, F.col("n_tokens")))
    return cutoffs_df.select(
        "number",
        F.struct("draw", "serial").alias("end"),
        remaining_budget.alias("last"),
    )
