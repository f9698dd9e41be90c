from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyard import SALES, Database, Field, Model, TableSpec, open_tables
from tallyard.operators.constraints import (
    ConstraintError,
    apply_defaults,
    enforce_constraints,
)
from tallyard.plans import quality, relations
from tallyard.schema import KEY, PRODUCT, SMALLINT, TEXT
from tests.support import (
    make_arrow_table,
    connect_duckdb,
    make_df,
    sort_rows,
    collect_sorted,
)

SHELF = TableSpec("shelf", (Field("shelf_id", KEY, required=True),))
BOOK = TableSpec(
    "book",
    (
        Field("book_id", KEY, required=True),
        Field("title", TEXT, required=True, limit=3),
        Field("copies", SMALLINT, default=1),
        Field("language", TEXT, required=True, default="es"),
        Field("shelf_id", KEY, parent="shelf"),
    ),
)

PRODUCT_ROW = {
    "code": "c",
    "name": "n",
    "category_id": 1,
    "stock": 1,
    "list_price": "1.005",
}


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    books_df = apply_defaults(make_df(spark, copies=[None, 4], book_id=[1, 2]), BOOK)
    assert collect_sorted(books_df) == [
        (1, None, None, "es", None),
        (2, None, 4, "es", None),
    ]


def test_enforces_constraints_on_custom_table_spec(spark):
    books_df = make_df(
        spark,
        book_id=[1, 2, 2, None],
        title=["ok   ", "long", "", None],
        copies=[32767, 32768, 1, 1],
        shelf_id=[None, 9, 1, 1],
    )
    parents = {"shelf": make_df(spark, shelf_id=[1])}
    validated_df = enforce_constraints(books_df, BOOK, Model(SHELF, BOOK), parents)
    assert {row.title: row.violations for row in validated_df.collect()} == {
        "ok   ": [],
        "long": [
            "length:title",
            "range:copies",
            "reference:shelf_id",
            "repeated:book_id",
        ],
        "": ["repeated:book_id"],
        None: ["required:book_id", "required:title"],
    }


@pytest.fixture
def faulty_import(source_of) -> str:
    rows = [
        {**PRODUCT_ROW, "product_id": 1},
        {**PRODUCT_ROW, "product_id": 2, "stock": 40_000},
    ]
    return source_of(category=[{}], product_import=rows)


def test_import_casts_valid_rows_and_quarantines_invalid_rows(
    spark, faulty_import, target
):
    quality.enforce_import_constraints(spark, faulty_import, target)
    database = Database(spark, target)
    accepted_df = database["accepted_products"]
    rejected_df = database["rejected_products"]
    assert accepted_df.schema == PRODUCT.schema
    assert collect_sorted(accepted_df.select("product_id", "list_price")) == [
        (1, Decimal("1.01"))
    ]
    assert collect_sorted(rejected_df.select("stock", "list_price", "violations")) == [
        (40_000, Decimal("1.005"), ["range:stock"])
    ]
    assert collect_sorted(database["violation_counts"]) == [("range:stock", 1)]


def test_fail_mode_writes_nothing(spark, faulty_import, target):
    with pytest.raises(ConstraintError, match=r"range:stock \(1\)"):
        quality.enforce_import_constraints(
            spark, faulty_import, target, on_error="fail"
        )
    assert len(Database(spark, target)) == 0


def test_audit_checks_constraints_not_enforced_by_parquet(spark, source_of):
    rows = [{"name": None}, {"name": "n" * 51}, {"category_id": 2}]
    assert collect_sorted(
        quality.audit_declared_constraints(spark, source_of(category=rows))
    ) == [
        ("category", "length:name", 1, 2),
        ("category", "repeated:category_id", 2, 2),
        ("category", "required:name", 1, 1),
    ]


def test_cascade_restores_referential_integrity_without_losing_rows(
    spark, awkward, target
):
    relations.cascade_orphan_rejects(spark, awkward, target)
    assert relations.check_foreign_keys(spark, target).isEmpty()
    database = Database(spark, target)
    for name in SALES.names:
        combined_df = database[name].union(
            database[f"rejected_{name}"].drop("distance")
        )
        assert collect_sorted(combined_df) == collect_sorted(
            open_tables(spark, awkward)[name]
        )


def reference_subset(folder: str, client_ids: set[int]) -> dict[str, list[tuple]]:
    """Compute the expected subset for the given clients by following foreign keys row by row."""
    rows_by_table = {
        spec.name: {
            row[0]: row for row in connect_duckdb(folder).table(spec.name).fetchall()
        }
        for spec in SALES
    }
    order_ids = {
        key
        for key, row in rows_by_table["sales_order"].items()
        if row[-1] in client_ids
    }
    queue = [("client", key) for key in client_ids] + [
        ("sales_order", key) for key in order_ids
    ]
    queue += [
        ("payment", key)
        for key, row in rows_by_table["payment"].items()
        if row[1] in client_ids
    ]
    queue += [
        ("order_line", key)
        for key, row in rows_by_table["order_line"].items()
        if row[1] in order_ids
    ]
    subset = {name: {} for name in rows_by_table}
    for name, key in queue:
        if key in rows_by_table[name] and key not in subset[name]:
            row = subset[name][key] = rows_by_table[name][key]
            queue += [
                (f.parent, value)
                for f, value in zip(SALES[name].fields, row)
                if f.parent
            ]
    return {
        name: sort_rows(rows_by_key.values()) for name, rows_by_key in subset.items()
    }


@pytest.mark.parametrize("data, fraction", [("sample", 0.1), ("awkward", 0.4)])
def test_subset_contains_exactly_sampled_clients_and_related_rows(
    request, spark, target, data, fraction
):
    folder = request.getfixturevalue(data)
    keys = collect_sorted(
        relations.sample_consistent_subset(spark, folder, target, fraction)
    )
    sampled_ids = {key for name, key in keys if name == "client"}
    client_count = open_tables(spark, folder)["client"].count()
    assert (
        abs(len(sampled_ids) - fraction * client_count) <= 1 + 1.2 * client_count**0.5
    )
    expected = reference_subset(folder, sampled_ids)
    assert {
        name: collect_sorted(df) for name, df in Database(spark, target).items()
    } == expected
    assert keys == sorted(
        (name, row[0]) for name, rows in expected.items() for row in rows
    )


@pytest.mark.parametrize("stored_type", ["int32", "int64"])
def test_stock_overflow_is_reported_instead_of_wrapping(spark, source_of, stored_type):
    source = source_of(category=[{}])
    products = make_arrow_table("product", [{}, {}])
    stock_index = products.column_names.index("stock")
    products = products.set_column(
        stock_index, "stock", pa.array([7, 40_000], stored_type)
    )
    pq.write_table(products, f"{source}/product.parquet")
    audit_df = quality.audit_declared_constraints(spark, source)
    assert collect_sorted(audit_df) == [("product", "range:stock", 1, 2)]
    with pytest.raises(
        PySparkException, match="product.stock does not fit a smallint: 40000"
    ):
        open_tables(spark, source)["product"].collect()
