"""Schemas for the eight sales database tables and the raw inputs that feed them."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from tallyard.model import Field, Model, TableSpec

KEY = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(15, 2)

# Recognized values of sales_order.status. The column itself is free text.
DELIVERED = "Entregado"
PENDING = "Pendiente"
REJECTED = "Rechazado"

OFFICE = TableSpec(
    "office",
    (
        Field("office_id", KEY, required=True),
        Field("code", TEXT, required=True, limit=10),
        Field("city", TEXT, required=True, limit=30),
        Field("country", TEXT, required=True, limit=50),
        Field("region", TEXT, limit=50),
        Field("postal_code", TEXT, required=True, limit=10),
        Field("phone", TEXT, required=True, limit=20),
        Field("address1", TEXT, required=True, limit=50),
        Field("address2", TEXT, limit=50),
    ),
)

EMPLOYEE = TableSpec(
    "employee",
    (
        Field("employee_id", KEY, required=True),
        Field("first_name", TEXT, required=True, limit=50),
        Field("last_name1", TEXT, required=True, limit=50),
        Field("last_name2", TEXT, limit=50),
        Field("extension", TEXT, required=True, limit=10),
        Field("email", TEXT, required=True, limit=100),
        Field("office_id", KEY, required=True, parent="office"),
        Field("manager_id", KEY, parent="employee"),
        Field("job_title", TEXT, limit=50),
    ),
)

CATEGORY = TableSpec(
    "category",
    (
        Field("category_id", KEY, required=True),
        Field("name", TEXT, required=True, limit=50),
        Field("description", TEXT),
        Field("description_html", TEXT),
        Field("image", TEXT, limit=256),
    ),
)

CLIENT = TableSpec(
    "client",
    (
        Field("client_id", KEY, required=True),
        Field("name", TEXT, required=True, limit=50),
        Field("contact_first_name", TEXT, limit=30),
        Field("contact_last_name", TEXT, limit=30),
        Field("phone", TEXT, required=True, limit=15),
        Field("fax", TEXT, required=True, limit=15),
        Field("address1", TEXT, required=True, limit=50),
        Field("address2", TEXT, limit=50),
        Field("city", TEXT, required=True, limit=50),
        Field("region", TEXT, limit=50),
        Field("country", TEXT, limit=50),
        Field("postal_code", TEXT, limit=10),
        Field("sales_rep_id", KEY, parent="employee"),
        Field("credit_limit", MONEY),
    ),
)

SALES_ORDER = TableSpec(
    "sales_order",
    (
        Field("order_id", KEY, required=True),
        Field("order_date", DATE, required=True),
        Field("expected_date", DATE, required=True),
        Field("delivery_date", DATE),
        Field("status", TEXT, required=True, limit=15),
        Field("comments", TEXT),
        Field("client_id", KEY, required=True, parent="client"),
    ),
)

PRODUCT = TableSpec(
    "product",
    (
        Field("product_id", KEY, required=True),
        Field("code", TEXT, required=True, limit=15),
        Field("name", TEXT, required=True, limit=70),
        Field("category_id", KEY, required=True, parent="category"),
        Field("size", TEXT, limit=25),
        Field("supplier", TEXT, limit=50),
        Field("description", TEXT),
        Field("stock", SMALLINT, required=True),
        Field("list_price", MONEY, required=True),
        Field("cost_price", MONEY),
    ),
)

ORDER_LINE = TableSpec(
    "order_line",
    (
        Field("order_line_id", KEY, required=True),
        Field("order_id", KEY, required=True, parent="sales_order"),
        Field("product_id", KEY, required=True, parent="product"),
        Field("quantity", INT, required=True),
        Field("unit_price", MONEY, required=True),
        Field("line_number", SMALLINT, required=True),
    ),
)

PAYMENT = TableSpec(
    "payment",
    (
        Field("payment_id", KEY, required=True),
        Field("client_id", KEY, required=True, parent="client"),
        Field("method", TEXT, required=True, limit=40),
        Field("transaction_id", TEXT, required=True, limit=50),
        Field("payment_date", DATE, required=True),
        Field("amount", MONEY, required=True),
    ),
)

SALES = Model(
    OFFICE, EMPLOYEE, CATEGORY, CLIENT, SALES_ORDER, PRODUCT, ORDER_LINE, PAYMENT
)

# Tables that receive new rows from the insert queue.
QUEUED_TABLES = ("client", "sales_order", "order_line", "payment")

# Maps the table names used in Spanish-language scripts to their canonical names.
SPANISH_TABLE_NAMES = {
    "oficina": "office",
    "empleado": "employee",
    "Categoria_producto": "category",
    "cliente": "client",
    "pedido": "sales_order",
    "producto": "product",
    "detalle_pedido": "order_line",
    "pago": "payment",
}

# Schemas for external inputs, which are not guaranteed to satisfy the declared constraints.
RAW_INPUTS = {
    "dump_line": "line_id bigint, file_name string, line_text string",
    "insert_queue": (
        "insert_id bigint, received_at timestamp_ntz, target_table string, vals array<string>"
    ),
    "product_import": (
        "row_id bigint, product_id bigint, code string, name string, category_id bigint, "
        "size string, supplier string, stock bigint, list_price decimal(20,4), "
        "cost_price decimal(20,4)"
    ),
    "order_feed": (
        "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, order_id bigint, "
        "order_date date, expected_date date, delivery_date date, status string, "
        "comments string, client_id bigint"
    ),
}
