import pytest

from tallyard import Database
from tallyard.cli import build_parser, main
from tallyard.jobs import JOBS
from tests.support import collect_sorted


@pytest.fixture
def shop(source_of) -> str:
    return source_of(
        category=[{}],
        product=[{}],
        client=[{"city": "Lugo"}],
        sales_order=[{"status": "Entregado"}, {"status": "Rechazado"}],
        order_line=[{"order_id": 1, "quantity": 2}, {"order_id": 2}],
        product_import=[{}],
    )


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_passes_options_to_job_and_writes_output(spark, shop, target):
    options = [
        "--statuses",
        '["Entregado"]',
        "--also-by",
        '{"city": "order_id.client_id.city"}',
    ]
    assert main(["sales_summary", shop, "--output", target, *options]) == 0
    assert collect_sorted(spark.read.parquet(target)) == [
        (1, 2024, "x", "Lugo", 1, 2, 2)
    ]


def test_job_writes_target_and_prints_result(spark, shop, target, capsys):
    assert main(["build_client_dimension", shop, "--target", target]) == 0
    assert "Unknown" in capsys.readouterr().out
    assert Database(spark, target)["dim_client"].count() == 2


def test_constraint_violation_prints_error_and_exits_nonzero(spark, shop, capsys):
    assert main(["enforce_import_constraints", shop, "--on-error", "fail"]) == 1
    assert "required:code (1)" in capsys.readouterr().err
