"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime

from tallyard.plans import reports
from tests.support import collect_sorted


def make_orders_with_totals(*dated_totals: tuple[str, int]) -> dict[str, list[dict]]:
    return {
        "sales_order": [{"order_date": order_date} for order_date, _ in dated_totals],
        "order_line": [
            {"order_id": order_id, "unit_price": total}
            for order_id, (_, total) in enumerate(dated_totals, 1)
        ],
    }


def test_payments_are_allocated_fifo_with_surplus_unallocated(spark, source_of):
    source = source_of(
        **make_orders_with_totals(
            ("2024-03-01", 50), ("2024-02-01", 100), ("2024-01-01", 0)
        ),
        payment=[
            {"amount": 30},
            {"amount": -5},
            {"amount": 70},
            {"amount": 80},
            {"client_id": 2},
        ],
    )
    assert collect_sorted(reports.allocate_payments(spark, source)) == [
        (1, 2, 1, 30),
        (3, 2, 1, 70),
        (4, None, 1, 30),
        (4, 1, 1, 50),
        (5, None, 2, 1),
    ]


def test_aging_bucket_bounds_are_inclusive(spark, source_of):
    days = [
        "2024-10-01",
        "2024-10-02",
        "2024-11-01",
        "2024-11-30",
        "2024-12-01",
        "2025-01-01",
    ]
    source = source_of(
        **make_orders_with_totals(*[(day, 10) for day in days]),
        client=[{}],
        payment=[{"amount": 4}, {"amount": 99, "payment_date": "2025-01-01"}],
    )
    aging_rows = collect_sorted(reports.receivables_aging(spark, source))
    assert aging_rows == [(1, 46, 10, 20, 10, 6, date(2024, 10, 1))]


def test_credit_limit_is_inclusive_and_counts_same_day_payments(spark, source_of):
    source = source_of(
        **make_orders_with_totals(
            ("2024-01-01", 100), ("2024-01-02", 60), ("2024-01-02", 1)
        ),
        client=[{"credit_limit": 100}],
        payment=[{"amount": 60, "payment_date": "2024-01-02"}],
    )
    breaches = collect_sorted(reports.credit_limit_breaches(spark, source))
    assert breaches == [(3, 1, date(2024, 1, 2), 1, 101, 100)]


def test_abc_class_uses_cumulative_share_of_preceding_products(spark, source_of):
    lines = [
        {"product_id": n, "unit_price": price}
        for n, price in enumerate([40, 40, 15, 5], 1)
    ]
    abc_df = reports.product_abc_classes(
        spark, source_of(product=[{}] * 5, order_line=lines)
    )
    assert collect_sorted(abc_df.drop("revenue")) == [
        (1, 1, 0.4, "A"),
        (2, 2, 0.8, "A"),
        (3, 3, 0.95, "B"),
        (4, 4, 1.0, "C"),
        (5, None, None, "D"),
    ]


def test_backlog_includes_order_until_day_before_delivery(spark, source_of):
    tables = make_orders_with_totals(("2024-01-01", 7), ("2024-01-04", 9))
    dates = {"expected_date": "2024-01-02", "delivery_date": "2024-01-04"}
    tables["sales_order"][0].update(status="Entregado", **dates)
    backlog = collect_sorted(reports.open_order_backlog(spark, source_of(**tables)))
    assert [row[1:] for row in backlog] == [(1, 0, 7), (1, 0, 7), (1, 1, 7), (0, 0, 0)]


def test_reverting_to_earlier_status_starts_new_period(spark, source_of):
    changes = [("a", 1), ("a", 2), ("b", 3), ("a", 3)]
    feed = [
        {"status": status, "changed_at": datetime(2025, 1, day)}
        for status, day in changes
    ]
    jan_1 = datetime(2025, 1, 1)
    jan_3 = datetime(2025, 1, 3)
    assert collect_sorted(
        reports.order_status_history(spark, source_of(order_feed=feed))
    ) == [
        (1, 1, "a", jan_1, jan_3, 2),
        (1, 2, "b", jan_3, jan_3, 1),
        (1, 3, "a", jan_3, None, 1),
    ]


def test_reports_accept_custom_statuses_and_groupings(spark, source_of):
    source = source_of(
        client=[{"city": "Lugo"}],
        sales_order=[{"status": "Entregado"}, {"status": "Rechazado"}],
        order_line=[{"order_id": 1, "quantity": 2}, {"order_id": 2}],
    )
    rollup_df = reports.sales_rollup(
        spark, source, ["Entregado"], {"rep": "sales_rep_id.email"}
    )
    assert collect_sorted(rollup_df) == [(0, None, 1, 2), (1, None, 1, 2)]
    by_city_df = reports.delivery_performance(
        spark, source, by={"city": "client_id.city"}
    )
    assert collect_sorted(by_city_df.select("city", "orders", "undated")) == [
        ("Lugo", 2, 2)
    ]


def test_cohort_retention_keeps_all_months_across_midnight_dst_change(spark, source_of):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    source = source_of(
        sales_order=[{"order_date": "2023-10-05"}, {"order_date": "2023-12-05"}]
    )
    retention_df = reports.cohort_retention(session, source).select(
        "months_since", "retention"
    )
    assert collect_sorted(retention_df) == [(0, 1.0), (1, 0.0), (2, 1.0)]
