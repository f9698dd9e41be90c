from tallyard.cli import main
from tallyard.llm.__main__ import JOBS


def test_command_applies_options_and_writes_output(
    spark, sample, sample_documents, target
):
    assert (
        main(
            ["document_fingerprints", sample, "--radius", "0", "--output", target], JOBS
        )
        == 0
    )
    output_rows = spark.read.parquet(target).collect()
    assert len(output_rows) == len(sample_documents)
    assert len({row.fingerprint for row in output_rows}) == len(
        {row.first_near_id for row in output_rows}
    )
