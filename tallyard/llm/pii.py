"""Find and redact personal data by weak supervision, with built-in functions only.

Broad patterns propose candidate spans. Regex, gazetteer and context labelers vote on each, and
expectation-maximisation estimates from all candidates of the corpus how reliable each labeler is.
The labels that result train the span classifier, which also sees a candidate's shape and the word
before it, and so can decide where no labeler does. *Base* spans, the valid matches of four strict
patterns, are always reported.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm import gazetteers
from tallyard.llm.label_model import LabelModel, fit_label_model, vote
from tallyard.llm.spans import find_matches, let, sort_spans, replace_spans
from tallyard.sources.scratch import stage

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"
_NAME = r"\p{Lu}\p{Ll}++"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

BASE_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
EXTENDED_PATTERNS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
    "card": r"\d(?<!\d\d)\d{3}(?:(?:[ -]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "phone": r"(?:\([0-9]{3}\) ?|[0-9]{3}(?<![0-9]{4})[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "ssn": r"[0-9]{3}(?<![0-9]{4})-[0-9]{2}-[0-9]{4}(?![0-9])",
    "iban": r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9][A-Z0-9]{0,2})?\b",
    "birth_date": r"(?=[0-9])\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b",
    "address": rf"[0-9](?<![\w.,-][0-9])[0-9]{{0,4}}(?: {_NAME}){{2,3}}",
    "person": rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})"
    rf"(?<!\b(?iu:{'|'.join(gazetteers.PII_CONTEXT_WORDS['person'])}))(?: {_NAME}){{1,3}}+",
}
KINDS = list(BASE_PATTERNS | EXTENDED_PATTERNS)

NUM_FEATURES = 1 << 12
RIDGE, SWEEPS = 0.1, 200


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, n: Column) -> Column:
        return F.when(
            n % 2 == 1, F.translate(digit, "123456789", "246813579")
        ).otherwise(digit)

    from_right = F.transform(F.split(F.reverse(digits), ""), worth)
    return (
        F.aggregate(from_right, F.lit(0), lambda total, d: total + d.cast("int")) % 10
        == 0
    )


def _passes_iban_check(value: Column) -> Column:
    def append(rest: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1


def _evaluate_by_kind(span: Column, tests: Mapping[str, Column]) -> Column:
    """The outcome of the test for the span's kind; null if its kind has none."""
    return F.coalesce(
        *(F.when(span.kind == kind, test) for kind, test in tests.items())
    )


def _is_valid(span: Column, card_digits: int = 15) -> Column:
    value, digits = span.value, _digits(span.value)
    is_card = F.when(F.length(digits).between(card_digits, 19), _passes_luhn(digits))
    tests = {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
        "card": is_card.otherwise(False),
        "phone": F.length(digits).between(8, 15),
        "ssn": ~value.rlike("^(000|666|9)|-00-|0000$"),
        "iban": _passes_iban_check(value),
    }
    return _evaluate_by_kind(span, tests)


def _words(span: Column) -> Column:
    return F.split(F.lower(span.value), r"[^\p{L}]+")


def _has_preceding_keyword(span: Column, cues: Sequence[str]) -> Column:
    """Whether one of the last three words before the span, on its line, is a cue."""
    gap = r"[^\p{L}\n]"
    return span.before.rlike(
        rf"(?iu)(?<!\p{{L}})({'|'.join(cues)})({gap}++\p{{L}}++){{0,2}}{gap}++\z"
    )


def _label_checksum(span: Column) -> Column:
    return let(_is_valid(span), lambda valid: vote(valid, ~valid))


def _label_format(span: Column) -> Column:
    """Whether the span is written the way people write its kind."""
    usual = {
        "email": rf"@|{_AT}.*(?i:dot)",
        "phone": r"^\+|^\(|^[0-9]+([.-])[0-9]+\1",
        "iban": r"^\w{4}( \w{4})+( \w+)?$|^\w+$",
        "ip": r"^([0-9]{1,3}\.){3}[0-9]{1,3}$",
        "ssn": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
        "birth_date": r"^(19|20)..-[01].-[0-3].$|^([0-3]?[0-9][./]){2}(19|20)..$",
    }
    return vote(
        _evaluate_by_kind(
            span, {kind: span.value.rlike(form) for kind, form in usual.items()}
        )
    )


def _label_placeholder(span: Column) -> Column:
    """A word said twice, or a single digit throughout, identifies nobody."""
    return vote(
        no=span.value.rlike(r"(?:^| )(\p{L}++) \1(?: |$)|^\W*+([0-9])(?:\2|\W)*+$")
    )


def _label_known_prefix(span: Column) -> Column:
    tests = {
        "person": F.arrays_overlap(_words(span), F.lit(gazetteers.GIVEN_NAMES)),
        "card": span.value.rlike("^(3[47]|4|5[1-5]|6011|65)"),
    }
    return vote(_evaluate_by_kind(span, tests))


def _label_known_suffix(span: Column) -> Column:
    endings = {
        "person": gazetteers.SURNAMES,
        "address": gazetteers.STREET_TYPES,
        "email": gazetteers.TOP_LEVEL_DOMAINS,
    }
    last = F.element_at(_words(span), -1)
    return vote(
        _evaluate_by_kind(
            span, {kind: last.isin(known) for kind, known in endings.items()}
        )
    )


def _label_non_person_name(span: Column) -> Column:
    impersonal = F.arrays_overlap(_words(span), F.lit(gazetteers.NON_PERSON_WORDS))
    return vote(no=(span.kind == "person") & impersonal)


def _label_pii_context(span: Column) -> Column:
    return vote(
        _evaluate_by_kind(
            span,
            {
                k: _has_preceding_keyword(span, c)
                for k, c in gazetteers.PII_CONTEXT_WORDS.items()
            },
        )
    )


def _label_non_pii_context(span: Column) -> Column:
    return vote(no=_has_preceding_keyword(span, gazetteers.NON_PII_CONTEXT_WORDS))


def _label_inside_token(span: Column) -> Column:
    return vote(no=span.before.rlike(r"\w[-/]?\z") | span.after.rlike(r"^[-/]?\w"))


LABELING_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "regex:checksum": _label_checksum,
    "regex:layout": _label_format,
    "regex:filler": _label_placeholder,
    "gazetteer:start": _label_known_prefix,
    "gazetteer:end": _label_known_suffix,
    "gazetteer:thing": _label_non_person_name,
    "context:personal": _label_pii_context,
    "context:impersonal": _label_non_pii_context,
    "context:inside_token": _label_inside_token,
}

PRIOR_LABEL_MODEL = LabelModel(
    0.5, [0.9] * len(LABELING_FUNCTIONS), [0.9] * len(LABELING_FUNCTIONS)
)

# A labeler that votes alone is never contradicted, so agreement can overrate it. Labels are
# therefore drawn with a sceptical prior and bounded reliabilities: no single vote makes a label.
SCEPTICAL_PRIOR = 0.05
RELIABILITY_RANGE = (0.5, 0.94)


def find_candidate_spans(text: Column) -> Column:
    """The candidate spans of a text, each with ``base``, its ``votes`` and its ``features``."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def matches(
        patterns: Mapping[str, str], has_digit: Column, has_at: Column
    ) -> Column:
        needs = {"email": has_at, "person": None}
        found = (
            find_matches(text, k, p, needs.get(k, has_digit))
            for k, p in patterns.items()
        )
        return F.concat(*found)

    def propose(has_digit: Column) -> Column:
        strict = matches(BASE_PATTERNS, has_digit, text.contains("@"))
        strict = F.filter(
            strict, lambda s: (s.kind != "card") | (F.length(_digits(s.value)) > 15)
        )
        wider = matches(
            EXTENDED_PATTERNS, has_digit, text.contains("]") | text.contains(")")
        )
        return F.concat(
            F.transform(
                strict, lambda span: span.withField("base", _is_valid(span, 16))
            ),
            F.transform(wider, lambda span: span.withField("base", F.lit(False))),
        )

    def judge(span: Column) -> Column:
        votes = F.array(*(labeler(span) for labeler in LABELING_FUNCTIONS.values()))
        kept = [span[field].alias(field) for field in ("kind", "start", "end", "base")]
        return let(
            votes,
            lambda v: F.struct(*kept, v.alias("votes"), _feature_indices(span, v)),
        )

    return F.transform(let(text.rlike("[0-9]"), propose), judge)


def _feature_indices(span: Column, votes: Column) -> Column:
    """Slots of the classifier's weights: one per vote, then hashed kind, shape and context."""
    shape = F.regexp_replace(F.regexp_replace(span.value, r"\p{L}+", "a"), "[0-9]", "9")
    previous = F.regexp_extract(
        F.lower(span.before), r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1
    )
    first = 3 * len(LABELING_FUNCTIONS)
    width = (NUM_FEATURES - first) // 3
    hashed = [
        first + n * width + F.pmod(F.hash(span.kind, value), F.lit(width))
        for n, value in enumerate([F.lit(""), shape, previous])
    ]
    voted = F.transform(votes, lambda ballot, labeler: labeler * 3 + ballot + 1)
    return F.concat(voted, F.array(*hashed)).alias("features")


@dataclass(frozen=True)
class SpanClassifier:
    """The reliabilities of the labelers, and the logistic regression that their labels trained."""

    labels: LabelModel
    weights: Sequence[float]

    def probability(self, features: Column) -> Column:
        weights = F.from_json(F.lit(str(list(self.weights))), "array<double>")
        odds = F.aggregate(
            features, F.lit(0.0), lambda total, slot: total + weights[slot]
        )
        return 1 / (1 + F.exp(-odds) * ((1 - self.labels.prior) / self.labels.prior))


def fit_span_classifier(docs: DataFrame, max_examples: int = 50_000) -> SpanClassifier:
    """Estimate the labelers' reliabilities from all candidates, then train the classifier.

    Candidates with equal features are one weighted example. The classifier is fitted on the
    ``max_examples`` most frequent of those.
    """
    found = docs.select(F.inline(find_candidate_spans(F.col("text"))))
    tallies = stage(found.groupBy("votes", "features").count())
    estimated = fit_label_model(tallies, PRIOR_LABEL_MODEL, one_sided=True).on_true
    reliabilities = np.clip(estimated, *RELIABILITY_RANGE).tolist()
    labels = LabelModel(SCEPTICAL_PRIOR, reliabilities, reliabilities)
    start = np.zeros(NUM_FEATURES)
    start[: 3 * len(LABELING_FUNCTIONS)] = np.ravel(labels.weights)
    if not (
        examples := tallies.orderBy(F.desc("count"), "features").take(max_examples)
    ):
        return SpanClassifier(labels, start.tolist())
    votes, features, counts = (np.array(column) for column in zip(*examples))
    chances = labels.posterior(votes)
    odds = np.log(labels.prior / (1 - labels.prior))
    weights = _fit_logistic(
        features, chances > 0.5, counts * np.abs(2 * chances - 1), start, odds
    )
    return SpanClassifier(labels, weights.tolist())


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    trust: np.ndarray,
    start: np.ndarray,
    bias: float,
) -> np.ndarray:
    """Newton steps on one column of features at a time, with a ridge that pulls to ``start``."""
    weights = start.copy()
    odds = bias + weights[features].sum(axis=1)
    for _ in range(SWEEPS):
        for slots in features.T:
            chances = 1 / (1 + np.exp(-odds))
            slope = np.bincount(slots, trust * (chances - labels), len(weights))
            curve = np.bincount(slots, trust * chances * (1 - chances), len(weights))
            step = np.clip((slope + RIDGE * (weights - start)) / (curve + RIDGE), -1, 1)
            weights -= step * (curve > 0)
            odds -= (step * (curve > 0))[slots]
    return weights


def detect_pii_spans(
    text: Column, classifier: SpanClassifier, threshold: float = 0.5
) -> Column:
    """A text's personal data: structs of ``kind``, ``start``, ``end``, ``base`` and ``score``.

    They are ordered by kind, then start. A span that ends where a base span does repeats part of
    that one, and is left out.
    """

    def scored(span: Column) -> Column:
        score = classifier.probability(span.features)
        return span.withField("score", score).dropFields("votes", "features")

    def without_repeats(spans: Column) -> Column:
        def keyed(span: Column) -> Column:
            return F.struct(
                span.end.alias("end"), (~span.base).alias("added"), span.alias("span")
            )

        def firsts(by_end: Column) -> Column:
            return F.filter(
                by_end,
                lambda s, n: ~s.added | ~F.get(by_end, n - 1).end.eqNullSafe(s.end),
            )

        return let(F.sort_array(F.transform(spans, keyed)), firsts)["span"]

    spans = F.transform(find_candidate_spans(text), scored)
    accepted = F.filter(spans, lambda span: span.base | (span.score > threshold))
    return sort_spans(without_repeats(accepted), KINDS, kind_first=True)


def find_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Add ``spans``, the :func:`personal_spans` of each whole text. No document is shuffled.

    Without a ``classifier``, one is fitted on ``docs``. A null or empty text has no spans. Each
    input row gives one row, whatever its nulls or repeats, and no documents give no rows. An input
    column ``spans`` is replaced; all others stay.
    """
    classifier = classifier or fit_span_classifier(docs)
    return docs.withColumn("spans", detect_pii_spans(F.col("text"), classifier))


def redact_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace what :func:`find_personal_data` finds by ``<EMAIL>``, ``<PHONE>`` and the like.

    Every row and every other column stays. A text without personal data, also a null one, is
    unchanged. Overlapping spans are replaced as one.
    """
    text = F.col("text").cast("string")
    spans = detect_pii_spans(text, classifier or fit_span_classifier(docs))
    return docs.withColumn("text", let(spans, lambda found: replace_spans(text, found)))
