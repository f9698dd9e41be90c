"""All documents and PII in these tests are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyard.sources.scratch import stage
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    documents,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark, token_ids):
    clean_rows = [
        {
            "doc_id": n,
            "text": generate_text(90, n, lang),
            "lang": lang,
            "source": f"src{n % 19}",
        }
        for n, lang in enumerate([*SYLLABLES] * 20, 100)
    ]
    near_duplicate = {
        **clean_rows[0],
        "doc_id": 200,
        "text": clean_rows[0]["text"] + " ende",
    }
    pii_row = {"doc_id": 201, "text": generate_text(90, 7) + " ann@mail.example"}
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *clean_rows, near_duplicate, pii_row], clashing=True
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, ""))
        outputs[name] = docs_df.collect()
        assert name == "packing" or docs_df.dtypes == input_dtypes
    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}

    assert (
        not {0, 1, 2, 3} & set(ids["language_id"]) and ids["language_id"].count(40) == 4
    )
    assert all(row.lang for row in outputs["language_id"])
    assert set(ids["language_id"]) - set(ids["near_dedup"]) == {200}
    assert ids["near_dedup"].count(40) == 2 and len(ids["pii"]) == len(
        ids["near_dedup"]
    )

    texts = {row.doc_id: row.text for row in outputs["pii"]}
    assert texts[201] == generate_text(90, 7) + " <EMAIL>"
    assert all(texts[row["doc_id"]] == row["text"] for row in clean_rows)
    assert all(row.n_chars == len(row.text) for row in outputs["pii"])

    sampled_counts = to_multiset(outputs["mixing"])
    assert set(sampled_counts) <= set(to_multiset(outputs["pii"])) and set(
        sampled_counts.values()
    ) == {1, 2}
    token_count = sum(len(token_ids(row.text)) + 1 for row in outputs["mixing"])
    assert sum(segment.length for segment in outputs["packing"]) == token_count


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
