"""Weak supervision label model that estimates labelling rule accuracies from agreement alone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YES, ABSTAIN, NO = 1, 0, -1

# Each accuracy is smoothed towards its initial value, which is weighted as this many votes.
PRIOR_PSEUDO_COUNT = 10
MAX_STEPS, TOLERANCE = 500, 1e-9


def vote(yes: Column | None = None, no: Column | None = None) -> Column:
    """Build a rule's vote column. ``no`` overrides ``yes``; a null condition counts as false."""
    yes_vote = F.lit(ABSTAIN) if yes is None else F.when(yes, YES).otherwise(ABSTAIN)
    return yes_vote if no is None else F.when(no, NO).otherwise(yes_vote)


@dataclass(frozen=True)
class LabelModel:
    """Dawid and Skene (1979) model of rules that are independent given the true class.

    ``prior`` is the fraction of positive examples. ``on_true`` and ``on_false`` hold each rule's
    accuracy when it votes on positive and negative examples. Abstentions carry no evidence.
    """

    prior: float
    on_true: Sequence[float]
    on_false: Sequence[float]

    @property
    def weights(self) -> list[list[float]]:
        """Each rule's contribution to the positive-class log-odds for no, abstain and yes."""
        accuracies = zip(self.on_true, self.on_false)
        return [
            [log((1 - tpr) / tnr), 0.0, log(tpr / (1 - tnr))] for tpr, tnr in accuracies
        ]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a vote matrix."""
        evidence = np.array(self.weights)[np.arange(votes.shape[1]), votes + 1].sum(
            axis=1
        )
        return 1 / (1 + np.exp(-evidence) * (1 - self.prior) / self.prior)

    def probability(self, votes: Column) -> Column:
        """Compute :meth:`posterior` for an array column of votes."""
        evidence = sum(
            F.lit(row)[votes[rule] + 1] for rule, row in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-evidence) * ((1 - self.prior) / self.prior))


def fit_label_model(
    df: DataFrame, initial: LabelModel, one_sided: bool = False
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation, starting from ``initial``.

    ``df`` has a ``votes`` array and a ``count`` of examples. All examples contribute, but only the
    distinct vote patterns (at most ``3 ** n_rules``) are collected to the driver.

    If rules are ``one_sided`` (each votes only yes or only no), neither the class prior nor the
    per-class accuracies are identifiable. The prior then stays fixed and each rule gets a single
    accuracy.
    """
    patterns = sorted(df.groupBy("votes").sum("count").collect())
    if not patterns:
        return initial
    votes, counts = (np.array(column) for column in zip(*patterns))
    pseudo_counts = PRIOR_PSEUDO_COUNT * np.array([initial.on_true, initial.on_false])
    model, probs = initial, initial.posterior(votes)
    for _ in range(MAX_STEPS):
        pos, neg = counts * probs, counts * (1 - probs)
        n_correct = pseudo_counts + [pos @ (votes == YES), neg @ (votes == NO)]
        n_votes = PRIOR_PSEUDO_COUNT + np.array([pos, neg]) @ (votes != ABSTAIN)
        if one_sided:
            accuracies = (n_correct.sum(axis=0) / n_votes.sum(axis=0)).tolist()
            model = LabelModel(initial.prior, accuracies, accuracies)
        else:
            prior = (pos.sum() + PRIOR_PSEUDO_COUNT * initial.prior) / (
                counts.sum() + PRIOR_PSEUDO_COUNT
            )
            model = LabelModel(float(prior), *(n_correct / n_votes).tolist())
        prev_probs, probs = probs, model.posterior(votes)
        if np.abs(probs - prev_probs).max() < TOLERANCE:
            break
    return model
