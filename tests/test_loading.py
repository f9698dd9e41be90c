"""Tests for the loading jobs' output and their behaviour when interrupted or rerun.

All people and companies in these scripts are fictional.
"""

from decimal import Decimal

import pytest

from tallyard import SALES, Database, open_tables, register_database
from tallyard.plans import loading
from tallyard.plans.loading.queue import append_batch
from tallyard.schema import SPANISH_TABLE_NAMES
from tallyard.sources.scratch import checkpoint
from tests.support import make_df, collect_sorted, make_dump_lines

VALID_SCRIPT = [
    "DROP DATABASE IF EXISTS shop;",
    "INSERT INTO office VALUES ('LU-1','Lugo','España',NULL,'02700','1','Rúa d''Ouro, 3','');",
    "INSERT INTO employee VALUES ('Ana','Pi',NULL,'1','ana@shop.example',1,2,NULL);",
    "INSERT INTO employee VALUES ('Bo','Li','','2','bo@shop.example',1,NULL,'Boss');",
    "INSERT INTO category VALUES ('Bulbos',NULL,NULL,NULL);",
    "INSERT INTO client VALUES ('Flor',NULL,NULL,'1','1','a',NULL,'Lugo',NULL,NULL,NULL,1,100);",
    "INSERT INTO sales_order VALUES ('2024-03-01','2024-03-05',null,'Pendiente',NULL,1);",
    "INSERT INTO product VALUES ('B1','Dalia ',1,'8/10',NULL,'',15,2,1.005);",
    "INSERT INTO order_line VALUES (1,1,3,2.50,1);",
    "INSERT INTO order_line VALUES (1,1,3,2.50,1);",
    "INSERT INTO payment VALUES (1,'Giro','op-1','2024-03-02',15);",
]
INVALID_SCRIPT = [
    *VALID_SCRIPT,
    "INSERT INTO sales_order VALUES ('2024-02-30','2024-03-05',NULL,'Pendiente',NULL,1);",
    "INSERT INTO order_line VALUES (2,1,1,1,1);",
    "INSERT INTO order_line VALUES (1,1,9,1,2);",
]
VALID_ORDER_LINES = [(1, 1, 1, 3, Decimal("2.50"), 1), (2, 1, 1, 3, Decimal("2.50"), 1)]


def make_script_df(spark, script: list[str]):
    line_ids = list(range(1, len(script) + 1))
    return make_df(
        spark, line_id=line_ids, file_name=["a.sql"] * len(script), line_text=script
    )


def contents(database: Database) -> dict[str, list[tuple]]:
    return {name: collect_sorted(df) for name, df in database.items()}


def test_strict_load_of_valid_script_overwrites_existing_rows(spark, source_of, target):
    source = source_of(dump_line=make_dump_lines(*VALID_SCRIPT), order_line=[{}] * 5)
    report_df = loading.strict_load_or_abort(spark, source, target)
    assert ("order_line", 0, None, True, 2) in collect_sorted(report_df)
    assert collect_sorted(Database(spark, target)["order_line"]) == VALID_ORDER_LINES


def test_quarantine_writes_rejected_statements_and_counts(spark, target):
    script = [*INVALID_SCRIPT, "INSERT INTO notes VALUES (1);"]
    loading.quarantine_rejected_inserts(
        spark, {"dump_line": make_script_df(spark, script)}, target
    )
    tables = contents(Database(spark, target))
    assert [row[-1] for row in tables["quarantine"]] == [
        script[11],
        script[12],
        script[14],
    ]
    assert tables["quarantine_counts"] == [
        ("notes", "unknown_table", 1),
        ("order_line", "rejected_parent", 1),
        ("sales_order", "type", 1),
    ]


def test_loads_script_file_with_spanish_table_names(spark, tmp_path):
    text = "\r\n".join(VALID_SCRIPT[1:])
    for spanish, english in SPANISH_TABLE_NAMES.items():
        text = text.replace(f"INTO {english} ", f"INTO {spanish} ")
    (tmp_path / "script.sql").write_bytes(text.encode("utf-8-sig"))
    report_df = loading.script_to_sales_report(
        spark, str(tmp_path), aliases=SPANISH_TABLE_NAMES
    )
    assert collect_sorted(report_df) == [(1, 2024, "Bulbos", 1, 6, Decimal(15))]


def test_full_refresh_keeps_only_source_rows(spark, source_of, target):
    source = source_of(payment=[{"amount": 3}])
    Database(spark, target).publish(
        {"payment": make_df(spark, n=[1]), "ninth": make_df(spark, n=[1])}
    )
    first_run, second_run = (
        collect_sorted(loading.full_refresh(spark, source, target)) for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 66
    assert ("payment", "amount", 6, "decimal(15,2)", 1, 0) in first_run
    source_tables = open_tables(spark, source)
    assert contents(Database(spark, target)) == {
        t: collect_sorted(source_tables[t]) for t in SALES.names
    }


def make_queued_insert(insert_id: int, table: str, *values) -> dict:
    received_at = f"2025-01-{insert_id:02}"
    return {
        "insert_id": insert_id,
        "received_at": received_at,
        "target_table": table,
        "vals": values,
    }


def payment(insert_id: int, client_id: str) -> dict:
    return make_queued_insert(
        insert_id, "payment", client_id, "Giro", "op", "2025-01-01", "1.005"
    )


def test_append_deduplicates_inserts_and_never_reuses_rejected_keys(
    spark, source_of, target
):
    existing_tables = {"client": [{}], "payment": [{"payment_id": 10}]}
    batch = [payment(1, "1"), payment(1, "1"), payment(2, "99")]
    for queue in (batch, batch, [*batch, payment(3, "1")]):
        log_df = loading.append_queued_inserts(
            spark, source_of(**existing_tables, insert_queue=queue), target
        )
    outcomes = collect_sorted(log_df.select("row_key", "outcome"))
    assert outcomes == [(11, "accepted"), (12, "reference"), (13, "accepted")]
    database = Database(spark, target)
    amounts = collect_sorted(database["payment"].select("payment_id", "amount"))
    assert amounts == [(10, 1), (11, Decimal("1.01")), (13, Decimal("1.01"))]
    rejected_df = database["rejected_inserts"].select(
        "insert_id", "outcome", "column_name"
    )
    assert collect_sorted(rejected_df) == [(2, "reference", "client_id")]


def test_append_cascades_manager_rejection_to_employees(spark, source_of):
    def make_employee_insert(insert_id: int, office_id: int, manager_id: int) -> dict:
        personal_fields = ["Ana", "Pi", None, "1", "ana@shop.example"]
        return make_queued_insert(
            insert_id,
            "employee",
            *personal_fields,
            str(office_id),
            str(manager_id),
            None,
        )

    queue = [
        make_employee_insert(1, 1, 3),
        make_employee_insert(2, 9, 1),
        make_employee_insert(3, 1, 5),
        make_employee_insert(4, 1, 1),
    ]
    tables = open_tables(
        spark, source_of(office=[{}], employee=[{}], insert_queue=queue)
    )
    database = Database(spark).publish({"employee": tables["employee"]})
    append_batch(
        tables["insert_queue"], database, targets=["employee"], other_tables=tables
    )
    managers = collect_sorted(database["employee"].select("employee_id", "manager_id"))
    assert managers == [(1, None), (4, 5), (5, 1)]


def test_binding_is_idempotent_and_separates_unbound_rows(spark, source_of, target):
    queue = [
        make_queued_insert(1, "sales_order", *"abcdef"),
        make_queued_insert(2, "sales_order", "a"),
    ]
    for _ in range(2):
        loading.bind_positional_values(spark, source_of(insert_queue=queue), target)
    assert contents(Database(spark, target)) == {
        "staged_sales_order": [(1, *"abcdef")],
        "unbound_sales_order": [(2, 1, ["a"])],
    }


def test_table_aliases_apply_to_key_assignment_and_resumed_loads(spark):
    script = [
        line.replace("INTO order_line ", "INTO detalle_pedido ")
        for line in VALID_SCRIPT
    ]
    source = {"dump_line": make_script_df(spark, script)}
    keys_df = loading.assign_identity_keys(spark, source, SPANISH_TABLE_NAMES)
    assert collect_sorted(keys_df)[7:9] == [(9, "order_line", 1), (10, "order_line", 2)]
    resumed_df = loading.resume_database_load(
        spark, source, aliases=SPANISH_TABLE_NAMES
    )
    assert collect_sorted(resumed_df) == VALID_ORDER_LINES


def test_install_registers_database_and_preserves_unrelated_files(spark, target):
    script = [line.replace("INTO payment", "INTO Pago") for line in INVALID_SCRIPT]
    source = {"dump_line": make_script_df(spark, script)}
    register_database(
        Database(spark, target).publish({"pago": make_df(spark, n=[1])}), "shop"
    )
    make_df(spark, n=[7]).write.saveAsTable("shop.foreign_table")
    report_df = loading.install_database(
        spark, source, target, "shop", {"Pago": "payment"}
    )
    assert {row.table_name for row in report_df.collect()} == {
        *SALES.names[:-1],
        "pago",
    }
    assert (
        collect_sorted(spark.sql("SELECT * FROM shop.order_line"))[:2]
        == VALID_ORDER_LINES
    )
    assert spark.table("shop.pago").schema == SALES["payment"].schema
    assert Database(spark, target).unused_folders() == []
    assert collect_sorted(spark.read.parquet(f"{target}/catalog/foreign_table")) == [
        (7,)
    ]


def test_consolidation_offsets_keys_past_orphans_and_is_idempotent(
    spark, source_of, target
):
    source = source_of(
        dump_line=make_dump_lines(*INVALID_SCRIPT), order_line=[{"order_id": 50}]
    )
    first_run = collect_sorted(loading.consolidate_databases(spark, source, target))
    assert (
        collect_sorted(loading.consolidate_databases(spark, source, target))
        == first_run
    )
    database = Database(spark, target)
    lines_df = database["order_line"].select(
        "order_line_id", "order_id", "product_id", "quantity"
    )
    assert collect_sorted(lines_df) == [
        (1, 50, 1, 1),
        (2, 51, 2, 3),
        (3, 51, 2, 3),
        (5, 51, 2, 9),
    ]
    assert ("sales_order", 1, 51) in collect_sorted(
        database["consolidated_keys"].drop("script_id")
    )
    rejected_df = database["consolidation_quarantine"].select("line_id", "reason")
    assert collect_sorted(rejected_df) == [(12, "type"), (13, "rejected_parent")]
