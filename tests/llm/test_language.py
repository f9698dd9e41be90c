import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import language
from tallyard.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tallyard.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    make_documents,
    documents,
    generate_text,
)

LABELLED_DOCUMENTS = make_documents(
    [
        {"text": generate_text(40, n, lang), "lang": lang}
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, LABELLED_DOCUMENTS + EDGE_CASE_ROWS, clashing=True)
    )


def test_identifies_language_of_held_out_documents(spark, sample, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )


def test_predictions_ignore_sources_and_held_out_labels(spark):
    relabelled = [
        {
            **row,
            "source": "other",
            "lang": "xx" if is_held_out(row["doc_id"]) else row["lang"],
        }
        for row in LABELLED_DOCUMENTS
    ]
    sources = (
        {"documents": documents(spark, rows)}
        for rows in (LABELLED_DOCUMENTS, relabelled[::-1])
    )
    expected, actual = (
        to_multiset(document_languages(spark, source)) for source in sources
    )
    assert expected == actual


def test_fits_one_classifier_per_family_and_per_language_pair_within_family(
    spark, model
):
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    assert model.weights.shape[1] == 2 + 1 + 1

    regrouped_model = fit_language_model(
        documents(spark, LABELLED_DOCUMENTS), 80, {"west": ["en", "es", "fr"]}
    )
    assert regrouped_model.families == {"de": ["de"], "west": ["en", "es", "fr"]}
    assert regrouped_model.weights.shape[1] == 2 + 3
    texts = pa.array([generate_text(20, 999, lang) for lang in SYLLABLES])
    assert regrouped_model.predict(texts)[0].to_pylist() == list(SYLLABLES)


def test_features_cover_full_text_regardless_of_chunk_size(model, monkeypatch):
    texts = pa.array(
        [generate_text(2000, 0, "fr") + " " + generate_text(20_000, 0, "de")]
    )
    assert model.predict(texts)[0].to_pylist() == ["de"]
    expected_features = language.extract_ngram_features(texts)
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 1001)
    assert np.array_equal(language.extract_ngram_features(texts), expected_features)


def test_preserves_edge_case_rows_and_marks_text_without_letters_undetermined(
    spark, model
):
    docs_df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    rows = identify_languages(docs_df, model).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS
    )
    for row in rows:
        has_no_letters = not any(map(str.isalpha, row.text or ""))
        assert (
            has_no_letters
            == (row.lang_pred == "und")
            == (row.score == 0)
            == (row.family is None)
        )


def test_filter_keeps_identified_documents_with_predicted_language(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[8], generate_text(30, 0, "es"), "漢字"],
        clashing=True,
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [(8, "en", "mine"), (5, "es", "mine")]
    assert to_multiset(filtered_df.select("doc_id", "lang", "score")) == to_multiset(
        expected
    )


def test_handles_zero_or_one_training_language(spark):
    docs_df = documents(spark, [{"text": "some words", "lang": None}, None])
    empty_model = fit_language_model(docs_df)
    assert to_multiset(identify_languages(docs_df, empty_model, keep=[])) == {
        ("und", 0.0, None): 2
    }
    assert filter_by_language_score(docs_df, empty_model).count() == 1
    english_model = fit_language_model(documents(spark, ["a word"]))
    assert english_model.predict(pa.array(["mot"]))[0].to_pylist() == ["en"]
    assert document_languages(spark, {"documents": documents(spark, [])}).isEmpty()
