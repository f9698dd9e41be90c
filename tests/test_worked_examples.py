"""Test jobs against hand-computed results on a small sample dataset. Key 9 is always an orphan."""

from datetime import date

import pytest

from tallyard import Database
from tallyard.jobs import JOBS
from tests.support import sort_rows, collect_sorted, write_tables

EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
DECEMBER = date(2023, 12, 1)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


SAMPLE_TABLES = {
    "office": table("code city country", ("A", " Lugo ", "españa"), ("A",)),
    "employee": table(
        "employee_id first_name last_name1 last_name2 email office_id manager_id",
        (1, "Ana", "Pi", None, "a", 1, None),
        (2, " Bo ", "Li", "", "b", 1, 1),
        (5, "Cy", "Ro", "Paz", "b", 9, 9),
    ),
    "category": table("name", ("Bulbos",), ("Setos",)),
    "client": table(
        "name sales_rep_id credit_limit",
        ("Flor", 2, 20),
        ("Rama",),
        ("Hoja", 1, 4),
        ("Rama",),
    ),
    "sales_order": table(
        "order_date status client_id delivery_date",
        (EVE, "Entregado", 1, "2024-01-02"),
        (NEW_YEAR, "Pendiente", 1),
        (NEW_YEAR, "Rechazado", 3),
        (EVE, "Pendiente", 3),
    ),
    "product": table(
        "code name category_id stock list_price cost_price supplier",
        ("B1", "Dalia  roja ", 1, 3, 10, 6, "Sol"),
        ("B2", "", 9, 0, 0),
        ("B3",),
    ),
    "order_line": table(
        "order_id product_id quantity unit_price line_number",
        (1, 1, 2, 10, 1),
        (1, 2, 1, 5, 1),
        (2, 1, 2, 8, 4),
        (3, 1, 1, 12, 1),
        (4, 1, 2, 2, 1),
        (9, 9, -1, 3, 1),
    ),
    "payment": table(
        "client_id method transaction_id payment_date amount",
        (1, "Giro", "t1", EVE, 10),
        (1, "Giro", "t1", EVE, 10),
        (2, "Giro", "t2", NEW_YEAR, -5),
        (9, "Visa", "t3", NEW_YEAR, 7),
    ),
    "product_import": table(
        "product_id code name category_id stock list_price",
        (3, "B3", "x", 1, 1, 1),
        (3, "B3", "x", 1, 1, 1),
        (2, "B2", "", 9, 0, "0.0001"),
        (None, "N1"),
        (None, "N2"),
    ),
}

EXPECTED = {
    "allocate_stock": [(3, 2, 1, 2, 1, 1, False), (5, 4, 1, 2, 2, 0, True)],
    "audit_natural_keys": [
        ("office.code", 2, 1, 1, 2, 2),
        ("employee.email", 3, 2, 1, 2, 2),
        ("product.code", 3, 3, 0, 0, 1),
        ("payment.transaction_id", 4, 3, 1, 2, 2),
        ("order_line.order_id+line_number", 6, 5, 1, 2, 2),
        ("order_line.order_id+product_id", 6, 6, 0, 0, 1),
    ],
    "build_date_dimension": [
        (0, None, None, None, None, None),
        (20231231, EVE, 2023, 4, 12, 7),
        (20240101, NEW_YEAR, 2024, 1, 1, 1),
        (20240102, date(2024, 1, 2), 2024, 1, 1, 2),
    ],
    "build_employee_dimension": [
        (0, "Unknown", *[None] * 6),
        (1, "Ana Pi", None, 1, "Lugo", "Spain", 0, None),
        (2, "Bo Li", None, 1, "Lugo", "Spain", 1, "Ana Pi"),
        (5, "Cy Ro Paz", None, 9, None, None, 0, None),
    ],
    "build_payment_fact": [
        (1, 1, 2, 20231231, "Giro", "t1", 10, 2023),
        (2, 1, 2, 20231231, "Giro", "t1", 10, 2023),
        (3, 2, 0, 20240101, "Giro", "t2", -5, 2024),
        (4, 0, 0, 20240101, "Visa", "t3", 7, 2024),
    ],
    "build_product_dimension": [
        (0, None, "Unknown", *[None] * 6),
        (1, "B1", "Dalia roja", None, "Sol", 1, "Bulbos", 10, 6),
        (2, "B2", None, None, None, 9, None, 0, None),
        (3, "B3", "x", None, None, 1, "Bulbos", 1, None),
    ],
    "build_sales_fact": [
        (1, 1, 1, 1, 2, 20231231, 20240101, 20240102, "Entregado", 2, 20, 12, 2023),
        (2, 1, 2, 1, 2, 20231231, 20240101, 20240102, "Entregado", 1, 5, None, 2023),
        (3, 2, 1, 1, 2, 20240101, 20240101, 0, "Pendiente", 2, 16, 12, 2024),
        (4, 3, 1, 3, 1, 20240101, 20240101, 0, "Rechazado", 1, 12, 6, 2024),
        (5, 4, 1, 3, 1, 20231231, 20240101, 0, "Pendiente", 2, 4, 12, 2023),
        (6, 9, 0, 0, 0, 0, 0, 0, None, -1, -3, None, None),
    ],
    "check_primary_keys": [(None, "missing", 2, 4, 2), (3, "repeated", 2, 1, 1)],
    "client_activity": [
        (1, 2, 2, "both"),
        (2, 0, 1, "payments_only"),
        (3, 2, 0, "orders_only"),
        (4, 0, 0, "neither"),
    ],
    "client_balance": [
        (1, 41, 20, 21, 20, True),
        (2, 0, -5, 5, None, None),
        (3, 4, 0, 4, 4, False),
        (4, 0, 0, 0, None, None),
    ],
    "client_rfm_scores": [(1, NEW_YEAR, 2, 41, 3, 3, 3), (3, EVE, 1, 4, 1, 1, 1)],
    "find_duplicate_rows": [("client", 4, 2, 2), ("payment", 2, 1, 2)],
    "gross_margin": [
        (None, 9, 0, 1, 0, 0, 0, None),
        ("Sol", 1, 4, 0, 52, 42, 10, 10 / 52),
    ],
    "identity_gaps": [("employee", 3, 4, 2)],
    "parents_without_children": [
        ("office", "employee", 2),
        ("employee", "employee", 2),
        ("employee", "employee", 5),
        ("employee", "client", 5),
        ("client", "sales_order", 2),
        ("client", "sales_order", 4),
        ("client", "payment", 3),
        ("client", "payment", 4),
        ("category", "product", 2),
        ("product", "order_line", 3),
    ],
    "payment_trend": [
        ("client", 1, None, DECEMBER, 2, 20, 20, None),
        ("client", 2, None, NEW_YEAR, 1, -5, -5, None),
        ("client", 9, None, NEW_YEAR, 1, 7, 7, None),
        ("method", None, "Giro", DECEMBER, 2, 20, 20, None),
        ("method", None, "Giro", NEW_YEAR, 1, -5, 15, -25),
        ("method", None, "Visa", NEW_YEAR, 1, 7, 7, None),
    ],
    "price_variance": [
        (1, 1, 10, 10, 0, 0, 0.0, "at"),
        (2, 2, 5, 0, 5, 5, None, "above"),
        (3, 1, 8, 10, -2, -4, -0.2, "below"),
        (4, 1, 12, 10, 2, 2, 0.2, "above"),
        (5, 1, 2, 10, -8, -16, -0.8, "below"),
    ],
    "reconcile_product_import": [
        (None, 0, 2, 0),
        (1, 0, 0, 1),
        (2, 0, 1, 1),
        (3, 1, 1, 0),
    ],
    "renumber_order_lines": [
        (1, 1, 1, 1, True),
        (2, 1, 1, 2, True),
        (3, 2, 4, 1, False),
        (4, 3, 1, 1, False),
        (5, 4, 1, 1, False),
        (6, 9, 1, 1, False),
    ],
    "team_revenue": [(1, 16, 2, 57), (2, 41, 1, 41), (5, 0, 1, 0)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected(spark, shop, job):
    assert collect_sorted(JOBS[job](spark, shop)) == sort_rows(EXPECTED[job])


def test_column_profile_distinguishes_null_from_empty_string(spark, shop):
    profile = {
        row[:2]: row[2:] for row in JOBS["profile_columns"](spark, shop).collect()
    }
    assert len(profile) == 66
    assert profile["employee", "last_name2"] == (3, 1, 2, 1, 3)
    assert profile["category", "image"] == (2, 2, 0, 0, None)
    assert profile["payment", "amount"] == (4, 0, 3, None, None)


def test_denormalized_lines_keep_orphan_keys_with_null_parent_columns(spark, shop):
    lines = collect_sorted(JOBS["denormalize_order_lines"](spark, shop))
    order_attributes = (EVE, "Entregado", 1, "Flor", 2, "b", 1, "a", 1, " Lugo ")
    assert lines[0] == (1, 1, 1, 2, 10, *order_attributes, "Dalia  roja ", 1, "Bulbos")
    assert lines[1] == (2, 1, 2, 1, 5, *order_attributes, "", 9, None)
    assert lines[5:] == [(6, 9, 9, -1, 3, *[None] * 13)]


def test_monthly_sales_growth_is_year_over_year(spark, source_of):
    source = source_of(
        category=[{}],
        product=[{}],
        sales_order=table(
            "order_date", ("2022-12-05",), ("2023-03-01",), (EVE,), (NEW_YEAR,)
        ),
        order_line=table("order_id unit_price", (1, 8), (2, 5), (3, 10), (4, 3)),
    )
    months = [
        row[2:] for row in collect_sorted(JOBS["category_sales_growth"](spark, source))
    ]
    assert months[:2] == [(8, 8, None, None), (0, 0, None, None)]
    assert months[12:] == [(10, 15, 8, 0.25), (3, 3, 0, None)]


def test_sales_summary_counts_distinct_orders_for_any_grouping(spark, shop):
    group_by = {"month": "order_id.order_date:month", "price": "product_id.list_price"}
    assert collect_sorted(JOBS["sales_summary"](spark, shop, by=group_by)) == [
        (None, None, 1, -1, -3),
        (DECEMBER, 0, 1, 1, 5),
        (DECEMBER, 10, 2, 4, 24),
        (NEW_YEAR, 10, 2, 3, 28),
    ]
    assert collect_sorted(JOBS["sales_summary"](spark, shop, by={})) == [(5, 7, 54)]


def test_entity_merge_remaps_orders_and_payments_to_canonical_client(
    spark, source_of, target
):
    source = source_of(
        client=table(
            "name phone postal_code credit_limit",
            ("Flor", "(91) 11", None, None),
            ("Rama", "22", "027", 3),
            ("La Flor", "91-11", "027", 5),
            (" la  FLOR", "33", "027", 7),
        ),
        sales_order=table("client_id", (4,), (2,), (9,), (1,)),
        payment=table("client_id amount", (3, 8), (2, 6)),
    )
    clients_df = JOBS["merge_client_entities"](spark, source, target)
    entities_df = clients_df.select("client_id", "name", "credit_limit")
    assert collect_sorted(entities_df) == [(1, "Flor", 5), (2, "Rama", 3)]
    target_db = Database(spark, target)
    assert collect_sorted(target_db["client_entities"]) == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 1),
    ]
    assert [order[-1] for order in collect_sorted(target_db["sales_order"])] == [
        1,
        2,
        9,
        1,
    ]
    assert collect_sorted(target_db["payment"].select("client_id", "amount")) == [
        (1, 8),
        (2, 6),
    ]


def test_archiving_is_incremental_and_idempotent(spark, shop, target):
    def archive_and_get_first_client(cutoff: str) -> tuple:
        return collect_sorted(
            JOBS["archive_closed_orders"](spark, shop, target, cutoff)
        )[0]

    assert archive_and_get_first_client("2024-01-02") == (1, 0, 0, 2, 2, 3, 0, -20, 41)
    assert (
        archive_and_get_first_client("2024-01-03")
        == archive_and_get_first_client("2024-01-03")
        == (1, 1, 2, 2, 1, 1, 0, 5, 16)
    )
    keys = {
        name: [row[0] for row in collect_sorted(df)]
        for name, df in Database(spark, target).items()
    }
    assert (keys["archived_sales_order"], keys["sales_order"]) == ([1, 3], [2, 4])
    assert (keys["archived_order_line"], keys["order_line"]) == ([1, 2, 4], [3, 5, 6])


def test_each_grouping_overwrites_its_own_aggregate_table(spark, shop, target):
    for group_by in (["status"], ["supplier"]):
        JOBS["build_sales_aggregates"](spark, shop, target, {"choice": group_by})
    aggregate_df = Database(spark, target)["sales_by_choice"]
    assert collect_sorted(aggregate_df) == [(None, 2, 0, 2), ("Sol", 4, 7, 52)]
