"""Judge the quality of documents by weak supervision, with built-in functions only.

No single rule can reject a document. Each votes or abstains, expectation-maximisation estimates
from the whole corpus how accurate it is, and the votes add up to a probability of good quality.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import WORD_PATTERN, pack_columns
from tallyard.llm.label_model import LabelModel, fit_label_model, vote
from tallyard.sources.scratch import stage

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


class QualityRule(NamedTuple):
    """Votes for a text whose ``part / whole`` is in the ``good`` range, and against one where it is
    outside the ``tolerable`` range. It abstains in between, and where the whole is 0.
    """

    part: str
    whole: str
    good: tuple[float, float]
    tolerable: tuple[float, float]


RULES = {
    "word_length": QualityRule("word_chars", "n_words", (4.3, 7), (3, 10)),
    "symbols": QualityRule("n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    "letters": QualityRule("n_letters", "word_chars", (0.9, 1), (0.8, 1)),
    "plain_words": QualityRule("n_plain_words", "n_words", (0.9, 1), (0.7, 1)),
    "capitals": QualityRule("n_capitals", "n_letters", (0, 0.1), (0, 0.3)),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", (0, 0.1), (0, 0.35)),
    "repeated_words": QualityRule("n_repeat_words", "n_words", (0, 0.15), (0, 0.35)),
    "vocabulary": QualityRule("n_distinct_words", "n_words", (0.3, 1), (0.15, 1)),
    "sentence_ends": QualityRule(
        "n_sentence_ends", "n_words", (0.02, 0.25), (0.005, 0.5)
    ),
    "line_length": QualityRule("n_words", "n_lines", (8, inf), (3, inf)),
}

# A good text seldom breaks a rule, while a bad one breaks only the few that concern its fault.
PRIOR_LABEL_MODEL = LabelModel(0.8, [0.98] * len(RULES), [0.3] * len(RULES))


def compute_text_stats(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts that the rules need. Nothing is shuffled."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words, lines, windows, starts = map(F.col, ("words", "lines", "windows", "starts"))

    def chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def repeated(window: Column, n: Column) -> Column:
        def equals(other: Column) -> Column:
            return (
                other.c.eqNullSafe(window.c)
                & (other.b == window.b)
                & (other.a == window.a)
            )

        return equals(F.get(windows, n - 1)) | equals(F.get(windows, n + 1))

    # Sorting a text's three-word windows brings equal ones side by side.
    count = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [F.slice(words, n, count).alias(name) for n, name in enumerate("abc", 1)]
    places = F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
    covered = F.transform(
        starts, lambda start, n: F.least(F.get(starts, n + 1) - start, F.lit(3))
    )
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": chars("[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.aggregate(covered, F.lit(0), lambda total, n: total + n),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": chars(r"[\p{L}\p{M}]+"),
        "n_capitals": chars(r"\p{Lu}+"),
        "n_plain_words": F.regexp_count(
            text, F.lit(r"[\p{L}\p{M}][.,;:!?)\"'’”»]{0,3}+(?!\S)")
        ),
        "n_sentence_ends": chars("[.!?。]+"),
    }
    return (
        rows.withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", F.sort_array(F.arrays_zip(*shifted, places)))
        .withColumn("starts", F.sort_array(F.filter(windows, repeated)["start"]))
        .withColumns({name: measure.cast("long") for name, measure in measures.items()})
        .drop("text", "words", "lines", "windows", "starts")
    )


def rule_votes() -> Column:
    """The votes of all rules on the columns of :func:`measure_texts`."""
    ratios = ((F.try_divide(rule.part, rule.whole), rule) for rule in RULES.values())
    return F.array(
        *(vote(x.between(*r.good), ~x.between(*r.tolerable)) for x, r in ratios)
    )


def score_quality(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), threshold: float = 0.5
) -> DataFrame:
    """Follow the ``keep`` columns with each whole text's counts, ``votes`` and verdict.

    ``quality`` is the posterior probability that the text is good. ``base_failed`` marks texts of
    under 50 words, or with over half their words in three-word windows that occur twice. A document
    is ``kept`` if it is not one of those and its quality reaches ``threshold``. Texts are read
    once; only their counts are stored.

    A null or empty text has no words and is not kept. Each input row gives one row and counts once
    in the estimate, whatever its nulls or repeats. No documents give no rows. Kept columns named
    like added ones are replaced.
    """
    counts = compute_text_stats(docs.select("text")).columns
    added = [*counts, "votes", "quality", "base_failed", "kept"]
    rows = docs.select(pack_columns(keep, without=added).alias("row"), "text")
    rows = stage(compute_text_stats(rows)).withColumn("votes", rule_votes())
    model = fit_label_model(rows.groupBy("votes").count(), PRIOR_LABEL_MODEL)

    words = F.col("n_words")
    repeats = F.col("n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
    return (
        rows.withColumns(
            {"quality": model.probability(F.col("votes")), "base_failed": failed}
        )
        .withColumn("kept", ~failed & (F.col("quality") >= threshold))
        .select("row.*", *added)
    )
