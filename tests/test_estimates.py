"""Check that estimates match the exact results within their stated error bounds."""

from itertools import product

import pytest

from tallyard import SALES, Database
from tallyard.plans import estimates
from tallyard.plans.estimates.sketches import estimate_distinct_clients
from tests.support import connect_duckdb, make_df, collect_sorted


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_cardinality(spark, folder):
    connection = connect_duckdb(folder)
    expected = [
        (spec.name, column, non_null_count, approx_count(distinct_count))
        for spec in sorted(SALES, key=lambda spec: spec.name)
        for column in sorted(spec.columns)
        for non_null_count, distinct_count in connection.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {spec.name}"
        ).fetchall()
    ]
    assert (
        collect_sorted(estimates.approx_column_cardinality(spark, folder)) == expected
    )


def test_active_clients_by_month_and_date_range(spark, folder, target):
    connection = connect_duckdb(folder)
    connection.sql("""
        CREATE TABLE sold AS
        SELECT category_id, date_trunc('month', order_date)::DATE AS month, client_id
        FROM order_line JOIN sales_order USING (order_id) JOIN product USING (product_id)
    """)
    monthly_counts = connection.sql("""
        SELECT *, (
            SELECT count(DISTINCT client_id) FROM sold WHERE category_id = m.category_id
            AND month BETWEEN m.month - INTERVAL 11 MONTH AND m.month)
        FROM (
            SELECT category_id, month, count(*), count(DISTINCT client_id) FROM sold GROUP BY ALL
        ) m
        ORDER BY ALL
    """).fetchall()
    expected = [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in monthly_counts
    ]
    assert (
        collect_sorted(estimates.approx_active_clients(spark, folder, target))
        == expected
    )

    range_counts = connection.sql("""
        SELECT category_id, count(DISTINCT client_id) FROM sold
        WHERE month BETWEEN '2023-03-01' AND '2023-05-01' GROUP BY ALL ORDER BY ALL
    """).fetchall()
    sketches_df = Database(spark, target)["active_client_sketches"]
    actual = collect_sorted(
        estimate_distinct_clients(sketches_df, "2023-03-01", "2023-05-01")
    )
    assert actual == [
        (category, approx_count(client_count))
        for category, client_count in range_counts
    ]


def test_order_value_quantiles(spark, folder):
    by_year = connect_duckdb(folder).sql("""
        SELECT year, list(value) FROM (
            SELECT order_id, year(order_date) AS year, sum(quantity * unit_price::DECIMAL(28, 2))
                AS value
            FROM order_line JOIN sales_order USING (order_id) GROUP BY ALL
        ) GROUP BY year
    """)
    values = dict(by_year.fetchall())
    actual = collect_sorted(estimates.approx_order_value_quantiles(spark, folder))
    assert [row[:2] for row in actual] == list(
        product(sorted(values), (25, 50, 75, 90, 99))
    )
    for year, percentile, order_count, value in actual:
        assert order_count == len(values[year]) and value in values[year]
        assert (
            100 * sum(other < value for other in values[year]) / order_count
            <= percentile + 0.5
        )
        assert (
            100 * sum(other <= value for other in values[year]) / order_count
            >= percentile - 0.5
        )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_ids = [1] * 40_000 + [2] * 600 + [3] * 299 + list(range(10, 259_111))
    order_lines_df = make_df(spark, product_id=product_ids)
    frequent_df = estimates.approx_frequent_products(
        spark, {"order_line": order_lines_df}
    )
    assert len(product_ids) == 300_000
    assert collect_sorted(frequent_df) == [
        (1, pytest.approx(40_000, abs=300), 300_000),
        (2, pytest.approx(600, abs=300), 300_000),
    ]


def test_empty_input_returns_no_frequent_products(spark, empty):
    assert estimates.approx_frequent_products(spark, empty).isEmpty()
