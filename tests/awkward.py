"""A small edge-case database, with about a third of the rows in most tables skewed to one key.

All names, contact details and corrupted strings are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from tallyard.schema import QUEUED_TABLES, SALES

MISSING_KEY = 9_999
HUGE_KEY = 5_000_000_001
MAX_MONEY = "9999999999999.99"

TEXTS = [
    "Rosa",
    " Rosa  roja ",
    "ROSA",
    "",
    "  ",
    "NULL",
    "d'Or, (a);",
    "tab\tbed",
    "no break",
    "🌱 brote",
    "uno\r\ndos",
    r"say \"hi\"\r\n\\\"",
    "Ã±u y ñu",
    "Ãƒ±",
    "Ã‚¿",
    "perdÃ",
    "Â¡ya!",
    "Ã\x81rbol",
    "�",
]
COUNTRIES = [
    "España",
    " ESPAÑA ",
    "spain",
    "United   kingdom",
    "Japon",
    "EEUU",
    "Perú ",
    "",
    " ",
]
SIZES = [
    None,
    "",
    " ",
    "35-50",
    " 10 / 25 ",
    "12/4",
    "0,45",
    "1.5-1,25",
    "40 cm",
    "-3",
    "1-2-3",
    "1234567890",
    "1,1234567",
    "7\n",
    "٣",
]
STATUSES = (
    ["Entregado"] * 4
    + ["Pendiente"] * 4
    + ["Rechazado"] * 2
    + ["rechazado", "Pendiente "]
)
PRICES = ["0", "0.01", "1.50", "10", "10", "25", "99.99", "-0.50"]

VALID_VALUES = {
    "string": ["abc", "", "NULL", "d'Or, (a);", "back\\", "ñ🌱", "fits" + " " * 300],
    "int": ["3", "012", "-2147483648", "-0"],
    "smallint": ["1", "32767"],
    "decimal(15,2)": ["10", "1.005", "-0.005", "9999999999999.994"],
    "date": ["2024-02-29", "2023-06-01", "0001-01-01", "1582-10-10", "9999-12-31"],
}
INVALID_VALUES = [
    None,
    None,
    "",
    " 3",
    "+3",
    "1e3",
    "12,50",
    "1.",
    "1.0",
    "3\n",
    "32768",
    "2147483648",
    "9223372036854775808",
    "9999999999999.995",
    "2023-02-30",
    "0000-01-01",
    "2023-1-01",
    "2023",
    "y" * 300,
    " " + "y" * 50,
    str(MISSING_KEY),
    "0",
    "-1",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _generate_stored_tables(rng)
    return {
        **tables,
        "dump_line": _generate_dump_lines(rng),
        "insert_queue": _generate_insert_queue(rng, tables),
        "product_import": _generate_product_import(rng, tables["product"]),
        "order_feed": _generate_order_feed(rng, tables["sales_order"]),
    }


def _sample_skewed_key(rng: Random, keys: list[int]) -> int:
    draw = rng.random()
    return keys[0] if draw < 0.36 else MISSING_KEY if draw < 0.4 else rng.choice(keys)


def _generate_stored_tables(rng: Random) -> dict[str, list[dict]]:
    row_counts = dict(zip(SALES.names, (5, 45, 4, 50, 160, 30, 600, 150)))
    keys = {
        name: sorted(rng.sample(range(1, n + n // 4 + 2), n))
        for name, n in row_counts.items()
    }
    keys["sales_order"][-1] = keys["product"][-1] = HUGE_KEY
    choice = rng.choice

    def random_date() -> date:
        return date(2022, 11, 20) + timedelta(
            30 * rng.randrange(27) + choice([0, 0, 1, 11, 22])
        )

    def add_typo(name: str) -> str:
        index = rng.randrange(len(name))
        return (
            name[:index]
            + choice(["", "ñ", "🌱", "xy", name[index] * 2])
            + name[index + 1 :]
        )

    column_generators = {
        "country": lambda: choice(COUNTRIES),
        "city": lambda: choice(["Lugo", "Lugo", " LUGO ", "Vigo", " "]),
        "email": lambda: choice(
            ["a@B.example ", "a@b@c.example", "nobody", "x@", "b@b.example"]
        ),
        "phone": lambda: choice(["n/a", "(01) 23", *[f"0-{rng.randrange(45)}"] * 8]),
        "postal_code": lambda: choice(["01", " 01", "A 1", "a  1", "02", "03", ""]),
        "size": lambda: choice(SIZES),
        "status": lambda: choice(STATUSES),
        "stock": lambda: choice([0, -3, 5, 40, 32767]),
        "quantity": lambda: choice([1, 1, 2, 3, 10, 0, -2]),
        "line_number": lambda: rng.randrange(1, 6),
        "amount": lambda: choice(["0", "-20", "10", "25", "50", "50", "120.50"]),
        "credit_limit": lambda: choice(["0", "50", "500"]),
    }
    type_generators = {
        "string": lambda: choice(TEXTS),
        "date": random_date,
        "decimal(15,2)": lambda: choice(PRICES),
    }

    def generate_value(spec, field):
        if not field.required and rng.random() < 0.12:
            return None
        if field.parent:
            return _sample_skewed_key(rng, keys[field.parent])
        if (spec.name, field.name) == ("client", "name"):
            name = choice(
                ["Viveros del Sur S.L.", "VIVEROS  del Sur S.L. ", "Flor", "ab", "  "]
            )
            return choice([name, add_typo(name), add_typo(add_typo(name))])
        return (
            column_generators.get(field.name)
            or type_generators[field.type.simpleString()]
        )()

    tables = {}
    for spec in SALES:
        rows = tables[spec.name] = []
        for key in keys[spec.name]:
            new_values = {
                field.name: generate_value(spec, field) for field in spec.value_fields
            }
            rows.append(
                {
                    **(rows[0] if rows and rng.random() < 0.1 else new_values),
                    spec.key: key,
                }
            )

    for order in tables["sales_order"][::2]:
        order["expected_date"] = order["order_date"] + timedelta(choice([-3, 0, 2, 7]))
        delay = timedelta(choice([-2, 0, 1, 9]))
        order["delivery_date"] = choice([None, order["expected_date"] + delay])
    tables["order_line"][-1].update(quantity=2_147_483_647, unit_price=MAX_MONEY)
    _inject_hierarchy_edge_cases(tables["employee"])
    return tables


def _inject_hierarchy_edge_cases(employees: list[dict]) -> None:
    """Add an 18-level chain, a 3-node cycle with descendants, a self-loop and an orphaned chain."""
    ids = [employee["employee_id"] for employee in employees]
    chain = [None, *ids[:17]]
    cycle = [ids[19], ids[20], ids[18]]
    cycle_tail = [ids[18], ids[21]]
    manager_ids = [*chain, *cycle, *cycle_tail, ids[23], MISSING_KEY, ids[24]]
    for employee, manager_id in zip(employees, manager_ids):
        employee["manager_id"] = manager_id


def _generate_insert_values(
    rng: Random, table: str, parent_keys: dict[str, list[int]], error_rate: float
) -> list:
    values = [
        (
            str(
                rng.choice(
                    [
                        parent_keys[field.parent][0],
                        rng.choice(parent_keys[field.parent]),
                    ]
                )
            )
            if field.parent
            else rng.choice(VALID_VALUES[field.type.simpleString()])
        )
        for field in SALES[table].value_fields
    ]
    while rng.random() < error_rate:
        values[rng.randrange(len(values))] = rng.choice(INVALID_VALUES)
    return (
        rng.choice([values[:-1], values + ["1"]])
        if rng.random() < error_rate / 5
        else values
    )


def _generate_dump_lines(rng: Random) -> list[dict]:
    row_counts = dict(zip(SALES.names, (4, 40, 3, 25, 50, 20, 200, 40)))
    keys = {name: list(range(1, count + 1)) for name, count in row_counts.items()}

    def to_sql_literal(value: str | None) -> str:
        if value is None:
            return rng.choice(["NULL", "null", " NuLl "])
        if value.isdigit() and rng.random() < 0.8:
            return rng.choice([value, f" {value} "])
        return "'" + value.replace("'", "''") + "'"

    def build_insert(table: str, is_first: bool) -> str:
        parent_keys = dict.fromkeys(keys, [1]) if is_first else keys
        values = _generate_insert_values(
            rng, table, parent_keys, 0 if is_first else 0.2
        )
        line = f"INSERT INTO {table} VALUES ({','.join(map(to_sql_literal, values))});"
        if not is_first and rng.random() < 0.06:
            malformed = [line[:-1], line[:30], line + " ", line + "\n", line + "\r\r"]
            return rng.choice(
                [*malformed, line.replace("(", "(,", 1), line.replace("'", "", 1)]
            )
        return line + rng.choice(["", "\r"])

    insert_order = [table for table, count in row_counts.items() for _ in range(count)]
    rng.shuffle(insert_order)
    lines = [
        build_insert(table, table not in insert_order[:index])
        for index, table in enumerate(insert_order)
    ]
    for noise_line in (
        "",
        "\r",
        "DROP DATABASE IF EXISTS shop;",
        "-- " + lines[0],
        " " + lines[0],
        lines[0].lower(),
        "INSERT INTO Office VALUES (1);",
        "INSERT INTO payment\r",
        "INSERT INTO notes VALUES ('a' 'b');",
        "INSERT INTO o'dd1,2 VALUES (-1.50,'''');",
    ):
        lines.insert(rng.randrange(len(lines)), noise_line)
    lines += ["INSERT INTO payment", "INSERT INTO payment VALUES ();"]
    rows = [
        {
            "line_id": index * index,
            "file_name": f"part{index // 100}.sql",
            "line_text": line,
        }
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2025, 1, 1) + timedelta(
        weeks=rng.randrange(9), hours=rng.randrange(2)
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, 20) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_insert_queue(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    existing_keys = {
        spec.name: [row[spec.key] for row in tables[spec.name]] for spec in SALES
    }
    keys = {
        name: ids[:20] + [max(ids) + n for n in range(1, 12)]
        for name, ids in existing_keys.items()
    }
    rows = []
    for insert_id in range(1, 260):
        table = rng.choice([*QUEUED_TABLES * 3, "product", "employee"])
        values = _generate_insert_values(rng, table, keys, 0.3)
        rows.append(
            {
                "insert_id": insert_id,
                "received_at": _random_timestamp(rng),
                "target_table": table.upper() if rng.random() < 0.03 else table,
                "vals": rng.choice([None, []]) if rng.random() < 0.04 else values,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_product_import(rng: Random, products: list[dict]) -> list[dict]:
    changes = [
        {},
        {},
        {},
        {"name": "Nuevo"},
        {"supplier": None},
        {"stock": 7},
        {"list_price": "1.0050"},
        {"product_id": None},
        {"code": None, "name": None, "stock": None},
        {"category_id": None},
        {"code": "🌱" * 15 + "  "},
        {"code": " " + "c" * 15},
        {"size": "s" * 25 + "\t"},
        {"stock": 32768},
        {"stock": -32768},
        {"cost_price": "9999999999999.9949"},
        {"list_price": "-9999999999999.9950", "stock": -32769},
        {"category_id": MISSING_KEY},
    ]
    rows = [{**row, **rng.choice(changes)} for row in products[2:]]
    rows += [
        {**products[3], "product_id": 500 + n, **change}
        for n, change in enumerate(changes)
    ]
    return rows + [rows[0]] * 20 + [{**rows[1], "name": "Otro"}]


def _generate_order_feed(rng: Random, orders: list[dict]) -> list[dict]:
    order_ids = [order["order_id"] for order in orders[:50]] + [HUGE_KEY, HUGE_KEY + 1]
    orders_by_id = {order["order_id"]: order for order in orders}
    rows = []
    for change_id in rng.sample(range(1, 1000), 240):
        order_id = _sample_skewed_key(rng, order_ids)
        changed_at = _random_timestamp(rng)
        delay = timedelta(seconds=rng.choice([0, 5, 86_400, 86_401, 2_000_000]))
        values = rng.choice(
            [orders_by_id.get(order_id, orders[0]), *rng.sample(orders, 2)]
        )
        rows.append(
            {
                **values,
                "order_id": order_id,
                "change_id": change_id,
                "changed_at": changed_at,
                "received_at": changed_at + delay,
            }
        )
    return _with_duplicates(rng, rows)
