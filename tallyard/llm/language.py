"""Identify a text's language in two steps: first its family, then the language within it.

One-vs-rest linear support vector machines (SVMs) classify the family. One-vs-one SVMs then classify
the language within that family, each trained only on the two languages that it separates.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm import tasks

UNDETERMINED = "und"

# Groups of closely related languages, by ISO 639-1 code. Any other label is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS, LONGEST_GRAM = 14, 4
FEATURES = 1 << FEATURE_BITS
TEXTS_AT_ONCE, BYTES_AT_ONCE = 64, 1 << 20

# Limits the model size: there is one classifier per family and per language pair within a family.
MAX_LANGUAGES = 500
# Each sampled text is augmented with excerpts of these word counts, since short texts are harder to
# classify. One text in five is held out to calibrate margins into probabilities.
EXCERPT_WORDS, CALIBRATION_SHARE = (3, 12), 5

Example = tuple[np.ndarray, np.ndarray]

_LETTERS_ONLY = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)


def extract_ngram_features(texts: pa.StringArray) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte n-gram frequencies."""
    features = np.zeros((len(texts), FEATURES), np.float32)
    for counts, text in zip(
        features, pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ):
        normalized = b" ".join([b"", *text.translate(_LETTERS_ONLY).split(), b""])
        for start in range(0, len(normalized), BYTES_AT_ONCE):
            data = np.frombuffer(
                normalized[start : start + BYTES_AT_ONCE + LONGEST_GRAM - 1], np.uint8
            )
            ngrams = [data.astype(np.uint32)]
            for width in range(1, LONGEST_GRAM):
                ngrams.append(ngrams[-1][:-1] << 8 | data[width:])
            ngrams = np.concatenate([group[:BYTES_AT_ONCE] for group in ngrams])
            buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
            counts += np.bincount(buckets, minlength=FEATURES)
        counts /= counts.sum()
    return np.sqrt(features, out=features)


def train_svm(
    examples: Sequence[Example], labels: np.ndarray, cost: float = 1.0
) -> np.ndarray:
    """Train a linear SVM with squared hinge loss and return its weights, followed by the bias.

    Uses the dual coordinate descent of Hsieh et al. (2008), with balanced class weights.
    """
    weights = np.zeros(FEATURES + 1)
    duals = np.zeros(len(labels))
    class_fraction = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    ridge = class_fraction / cost
    rng = np.random.default_rng(0)
    for _ in range(30):
        max_gradient = 0.0
        for i in rng.permutation(len(labels)).tolist():
            indices, values = examples[i]
            gradient = (
                labels[i] * (weights[indices] @ values + weights[-1])
                - 1
                + ridge[i] * duals[i]
            )
            if step := max(-duals[i], -gradient / (2 + ridge[i])):
                duals[i] += step
                weights[indices] += step * labels[i] * values
                weights[-1] += step * labels[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < 0.1:
            break
    return weights


def _train_calibrated_svm(
    examples: Sequence[Example], labels: np.ndarray, holdout_mask: np.ndarray
) -> np.ndarray:
    """Train on examples with a nonzero label and calibrate margins to log-odds (Platt, 1999)."""
    train_mask = (labels != 0) & ~holdout_mask
    if len(set(labels[train_mask])) < 2:
        train_mask = labels != 0
    weights = train_svm(
        [examples[i] for i in np.flatnonzero(train_mask)], labels[train_mask]
    )
    calibration_idx = np.flatnonzero(
        labels * holdout_mask if np.any(labels * holdout_mask) else labels
    )
    margins = [
        weights[examples[i][0]] @ examples[i][1] + weights[-1] for i in calibration_idx
    ]
    slopes = np.geomspace(1, 30, 60)
    target = (len(calibration_idx) + 1) / (len(calibration_idx) + 2)
    log_odds = np.outer(slopes, margins * labels[calibration_idx])
    loss = target * np.logaddexp(0, -log_odds) + (1 - target) * np.logaddexp(
        0, log_odds
    )
    return weights * slopes[loss.sum(axis=1).argmin()]


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical language classifier with one column of ``weights`` per SVM.

    ``families`` maps each family to its languages. The family classifiers come first in
    ``weights``, followed by each family's pairwise classifiers.
    """

    families: Mapping[str, Sequence[str]]
    weights: np.ndarray

    def predict(self, texts: pa.StringArray) -> list[pa.Array]:
        """Return the predicted language, its probability and its family for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        families = np.full(len(texts), None)
        if self.families:
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            log_odds = np.array(
                [row @ self.weights[:-1] for row in extract_ngram_features(texts)],
                float,
            )
            log_odds = np.clip(log_odds + self.weights[-1], -50, 50)
            family_probs = 1 / (1 + np.exp(-log_odds[:, : len(self.families)]))
            family_probs /= family_probs.sum(axis=1, keepdims=True)
            pairwise_log_odds = iter(log_odds.T[len(self.families) :])
            for family_idx, (family, members) in enumerate(self.families.items()):
                language_probs = _couple_pairwise_probabilities(
                    len(members), pairwise_log_odds, len(texts)
                )
                in_family = has_letter & (family_probs.argmax(axis=1) == family_idx)
                languages[in_family] = np.array(members, object)[
                    language_probs.argmax(axis=1)
                ][in_family]
                scores[in_family] = (
                    family_probs[:, family_idx] * language_probs.max(axis=1)
                )[in_family]
                families[in_family] = family
        return [
            pa.array(languages, "string"),
            pa.array(scores),
            pa.array(families, "string"),
        ]


def _couple_pairwise_probabilities(
    n_languages: int, pairwise_log_odds, n_texts: int
) -> np.ndarray:
    """Convert pairwise log-odds to per-language probabilities, following Price et al. (1994)."""
    denominators = np.ones((n_texts, n_languages))
    for (first, second), log_odds in zip(
        combinations(range(n_languages), 2), pairwise_log_odds
    ):
        denominators[:, first] += np.exp(-log_odds)
        denominators[:, second] += np.exp(log_odds)
    return 1 / denominators / (1 / denominators).sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 3000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``sample_size`` documents.

    Sampling is hash-based and balanced across languages, and texts are not truncated. Rows with a
    null ``lang``, a null text or no letters are ignored. If no rows remain, the model is empty and
    predicts ``und`` for every text.
    """
    model = _train(_sample_training_examples(docs, sample_size), families)
    tasks.release_memory()
    return model


def _train(sample: pa.Table, families: Mapping[str, Sequence[str]]) -> LanguageModel:
    feature_columns = (
        sample["places"].combine_chunks(),
        sample["values"].combine_chunks(),
    )
    doc_indices = pc.list_parent_indices(feature_columns[0]).to_numpy()
    labels = sample["lang"].to_numpy()[doc_indices]
    holdout_mask = (sample["draw"].to_numpy() % CALIBRATION_SHARE == 0)[doc_indices]
    examples = [
        (indices.values.to_numpy(), values.values.to_numpy())
        for indices, values in zip(
            feature_columns[0].flatten(), feature_columns[1].flatten()
        )
    ]

    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    observed_families: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        observed_families.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    targets = [
        np.where(np.isin(labels, members), 1, -1)
        for members in observed_families.values()
    ]
    for members in observed_families.values():
        targets += [
            1 * (labels == a) - (labels == b) for a, b in combinations(members, 2)
        ]
    weights = np.zeros((FEATURES + 1, len(targets)), np.float32, order="F")
    for classifier_idx, target in enumerate(targets):
        if np.any(target < 0):
            weights[:, classifier_idx] = _train_calibrated_svm(
                examples, target, holdout_mask
            )
    return LanguageModel(observed_families, weights)


def _sample_training_examples(docs: DataFrame, size: int) -> pa.Table:
    """Sample documents and return each one's ``lang``, ``draw`` and sparse features per example."""
    labelled_df = docs.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    def featurise(texts: pa.StringArray) -> list[pa.Array]:
        matrices = [
            extract_ngram_features(pa.array(_with_excerpts(text)))
            for text in texts.to_pylist()
        ]
        indices = [
            [np.flatnonzero(vector).astype(np.int16) for vector in matrix]
            for matrix in matrices
        ]
        values = [[vector[vector > 0] for vector in matrix] for matrix in matrices]
        return [pa.array(indices), pa.array(values)]

    hash_range = 1 << 40
    thresholds = [
        F.lit(v)
        for lang, n in counts
        for v in (lang, hash_range * size / len(counts) / n)
    ]
    threshold = F.create_map(*thresholds)[F.col("lang")] if counts else F.lit(0)
    sampled_df = labelled_df.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", "text"), F.lit(hash_range))
    )
    sampled_df = sampled_df.filter(F.col("draw") < threshold).withColumn(
        "priority", F.col("draw") / threshold
    )
    added_schema = "places array<array<short>>, values array<array<float>>"
    examples_df = tasks.map_texts(
        sampled_df, featurise, added_schema, ["priority", "lang", "draw"], TEXTS_AT_ONCE
    )
    return examples_df.orderBy("priority", "lang").limit(size).toArrow()


def _with_excerpts(text: str) -> list[str]:
    words = text.split()
    start = zlib.crc32(text.encode()) % len(words)
    return [text, *(" ".join(words[start : start + count]) for count in EXCERPT_WORDS)]


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``family`` to the ``keep`` columns (all by default).

    The prediction depends only on the full ``text`` and needs no shuffle. A null text or one with
    no letters gets ``und``, a score of 0 and a null family. Ties between families or languages are
    broken by language code. Each input row produces one output row, including duplicates and rows
    with nulls. Added columns replace any ``keep`` columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    added_schema = "lang_pred string, score double, family string"
    return tasks.map_texts(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        added_schema,
        keep,
        TEXTS_AT_ONCE,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents scoring at least ``min_score`` and set ``lang`` to the predicted language.

    All other columns are unchanged. Null texts and texts with no letters are dropped. An empty
    model cannot score the remaining documents, so in that case they are returned unchanged.
    """
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    scored_df = identify_languages(docs.select(passthrough, "text"), model)
    filtered_df = scored_df.filter(
        F.col("family").isNotNull() & (F.col("score") >= min_score)
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("lang", F.col("lang_pred"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")
