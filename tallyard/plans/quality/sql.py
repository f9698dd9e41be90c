"""DuckDB reference queries that the tests use to verify the data quality jobs."""

from tallyard.plans.loading.sql import STORED_KEYS_CTE
from tallyard.plans.relations.sql import CHECK_FOREIGN_KEYS
from tallyard.schema import SALES


def normalize_spaces_sql(text: str) -> str:
    return f"nullif(trim(regexp_replace({text}, ' +', ' ', 'g'), ' '), '')"


def english_country_sql(text: str) -> str:
    return f"""CASE
        WHEN lower({normalize_spaces_sql(text)}) IN ('españa', 'spain') THEN 'Spain'
        WHEN lower({normalize_spaces_sql(text)}) IN ('francia', 'france') THEN 'France'
        WHEN lower({normalize_spaces_sql(text)}) IN ('eeuu', 'usa') THEN 'USA'
        WHEN lower({normalize_spaces_sql(text)}) IN ('inglaterra', 'united kingdom') THEN 'United Kingdom'
        WHEN lower({normalize_spaces_sql(text)}) IN ('japón', 'japan') THEN 'Japan'
        WHEN lower({normalize_spaces_sql(text)}) = 'australia' THEN 'Australia'
    END"""


APPLY_COLUMN_DEFAULTS = """
SELECT row_id, product_id, code, name, category_id, size, supplier, NULL::VARCHAR AS description,
    stock, list_price, cost_price
FROM product_import
"""

CHECK_REQUIRED_COLUMNS = """
SELECT row_id, column_name, product_id
FROM product_import, LATERAL (VALUES
    ('product_id', product_id IS NULL), ('code', code IS NULL), ('name', name IS NULL),
    ('category_id', category_id IS NULL), ('stock', stock IS NULL),
    ('list_price', list_price IS NULL)
) checks(column_name, is_null)
WHERE is_null
"""

CHECK_TEXT_LENGTHS = """
SELECT row_id, column_name, product_id, declared_limit,
    length(rtrim(value, ' '))::INTEGER AS actual_length, value
FROM product_import, LATERAL (VALUES
    ('code', 15, code), ('name', 70, name), ('size', 25, size), ('supplier', 50, supplier)
) checks(column_name, declared_limit, value)
WHERE actual_length > declared_limit
"""

CHECK_NUMERIC_RANGES = """
SELECT row_id, column_name, product_id, value::DECIMAL(24, 4) AS value
FROM product_import, LATERAL (VALUES
    ('stock', stock, stock NOT BETWEEN -32768 AND 32767),
    ('list_price', list_price, abs(list_price) >= 9999999999999.995),
    ('cost_price', cost_price, abs(cost_price) >= 9999999999999.995)
) checks(column_name, value, overflows)
WHERE overflows
"""

CHECK_PRIMARY_KEYS = """
SELECT product_id, if(product_id IS NULL, 'missing', 'repeated') AS problem,
    count(*) AS row_count, min(row_id) AS first_row_id,
    count(DISTINCT (code, name, category_id, size, supplier, stock, list_price, cost_price))
        AS versions
FROM product_import GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
"""

ENFORCE_IMPORT_CONSTRAINTS = f"""
WITH broken(row_id, violation) AS (
    SELECT row_id, 'required:' || column_name FROM ({CHECK_REQUIRED_COLUMNS})
    UNION ALL SELECT row_id, 'length:' || column_name FROM ({CHECK_TEXT_LENGTHS})
    UNION ALL SELECT row_id, 'range:' || column_name FROM ({CHECK_NUMERIC_RANGES})
    UNION ALL SELECT row_id, 'repeated:product_id'
        FROM product_import JOIN ({CHECK_PRIMARY_KEYS}) USING (product_id)
    UNION ALL SELECT row_id, 'reference:category_id'
        FROM product_import ANTI JOIN category USING (category_id) WHERE category_id IS NOT NULL
)
SELECT row_id, product_id, count(violation) = 0 AS accepted,
    coalesce(list(violation ORDER BY violation) FILTER (violation IS NOT NULL), []) AS violations
FROM product_import LEFT JOIN broken USING (row_id) GROUP BY ALL
"""

RECONCILE_PRODUCT_IMPORT = """
WITH source AS (SELECT * EXCLUDE (row_id) FROM product_import),
target AS (SELECT * EXCLUDE (description) FROM product),
verdicts(product_id, verdict) AS (
    SELECT product_id, 'matched' FROM (FROM source INTERSECT ALL FROM target)
    UNION ALL SELECT product_id, 'missing' FROM (FROM source EXCEPT ALL FROM target)
    UNION ALL SELECT product_id, 'extra' FROM (FROM target EXCEPT ALL FROM source)
)
SELECT product_id, count(*) FILTER (verdict = 'matched') AS matched,
    count(*) FILTER (verdict = 'missing') AS missing, count(*) FILTER (verdict = 'extra') AS extra
FROM verdicts GROUP BY product_id
"""

NORMALIZE_TEXT = f"""
WITH cleaned AS (
    SELECT product_id, {normalize_spaces_sql("COLUMNS(['code', 'name', 'size', 'supplier', 'description'])")}
    FROM product
)
SELECT c.*, [c.code, c.name, c.size, c.supplier, c.description]
    IS DISTINCT FROM [p.code, p.name, p.size, p.supplier, p.description] AS changed
FROM cleaned c(product_id, code, name, size, supplier, description)
JOIN product p USING (product_id)
"""

# Windows-1252 characters for bytes 0x80 to 0x9F. Undefined bytes map to their own code point.
_CP1252_HIGH_CHARS = "€\x81‚ƒ„…†‡ˆ‰Š‹Œ\x8dŽ\x8f\x90‘’“”•–—˜™š›œ\x9džŸ"

REPAIR_TEXT = rf"""
WITH texts(table_name, row_key, column_name, value) AS (
    SELECT 'client', client_id, column_name, value FROM client UNPIVOT (value FOR column_name IN (
        name, contact_first_name, contact_last_name, phone, fax, address1, address2, city, region,
        country, postal_code))
    UNION ALL
    SELECT 'product', product_id, column_name, value FROM product
    UNPIVOT (value FOR column_name IN (code, name, size, supplier, description))
), mended AS (
    SELECT *, array_to_string([
        CASE WHEN length(x) = 1 THEN x
             WHEN x = '\r\n' THEN chr(10)
             WHEN x[1] <> 'Ã' THEN x[2]
             WHEN contains('{_CP1252_HIGH_CHARS}', x[2]) THEN chr(191 + instr('{_CP1252_HIGH_CHARS}', x[2])::INT)
             ELSE chr(unicode(x[2]) + 64) END
        FOR x IN regexp_extract_all(
            value, '(?s)\\"|\\r\\n|[ÂÃ][\x{{A0}}-\x{{BF}}]|Ã[{_CP1252_HIGH_CHARS}]|.')
    ], '') AS repaired
    FROM texts
)
SELECT table_name, row_key, column_name, repaired,
    regexp_matches(repaired, '[ÃÂ\x{{FFFD}}]') AS damaged
FROM mended WHERE repaired <> value OR damaged
"""

CONFORM_COUNTRIES = f"""
WITH places(table_name, row_key, raw_country) AS (
    SELECT 'office', office_id, country FROM office
    UNION ALL SELECT 'client', client_id, country FROM client
), judged AS (
    SELECT *, {english_country_sql("raw_country")} AS english,
        CASE WHEN english IS NOT NULL THEN 'mapped'
             WHEN {normalize_spaces_sql("raw_country")} IS NULL THEN 'missing' ELSE 'unmapped' END AS outcome
    FROM places
)
SELECT table_name, row_key, raw_country, if(outcome = 'unmapped', raw_country, english) AS country,
    outcome
FROM judged
"""

_NUMBER_PATTERN = "[0-9]{1,9}(?:[.,][0-9]{1,6})?"

PARSE_SIZE_RANGES = f"""
WITH sizes AS (
    SELECT product_id, coalesce(trim(size, ' '), '') AS text,
        CASE WHEN text = '' THEN 'missing'
             WHEN regexp_full_match(text, '{_NUMBER_PATTERN}') THEN 'scalar'
             WHEN regexp_full_match(text, '{_NUMBER_PATTERN} *[-/] *{_NUMBER_PATTERN}') THEN 'range'
             ELSE 'label' END AS kind,
        CASE WHEN kind IN ('scalar', 'range')
            THEN regexp_extract_all(replace(text, ',', '.'), '{_NUMBER_PATTERN}') END AS numbers
    FROM product
)
SELECT product_id, kind, numbers[1]::DECIMAL(15, 6) AS low, numbers[-1]::DECIMAL(15, 6) AS high,
    coalesce(low > high, false) AS inverted
FROM sizes
"""

STANDARDIZE_CONTACTS = f"""
SELECT 'employee' AS table_name, employee_id AS row_key,
    {normalize_spaces_sql("concat_ws(' ', first_name, last_name1, last_name2)")} AS full_name,
    NULL AS phone_digits,
    CASE WHEN len(string_split(email, '@')) = 2
        THEN nullif(lower(trim(split_part(email, '@', 2), ' ')), '') END AS email_domain
FROM employee
UNION ALL
SELECT 'client', client_id, {normalize_spaces_sql("concat_ws(' ', contact_first_name, contact_last_name)")},
    nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''), NULL
FROM client
"""

RENUMBER_ORDER_LINES = """
SELECT order_line_id, order_id, line_number AS old_number,
    row_number() OVER (PARTITION BY order_id ORDER BY line_number, order_line_id)::INTEGER
        AS new_number,
    count(*) OVER (PARTITION BY order_id, line_number) > 1 AS collided
FROM order_line
"""

CHECK_ORDER_RULES = """
SELECT order_id, rule_name, client_id
FROM sales_order, LATERAL (VALUES
    ('expected_before_ordered', expected_date < order_date),
    ('delivered_before_ordered', delivery_date < order_date),
    ('delivered_without_date', status = 'Entregado' AND delivery_date IS NULL),
    ('pending_with_date', status = 'Pendiente' AND delivery_date IS NOT NULL)
) rules(rule_name, broken)
WHERE broken
"""

PROFILE_COLUMNS = "\nUNION ALL\n".join(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
    count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    if({field.is_text}, count(*) FILTER (value = ''), NULL) AS empty_count,
    if({field.is_text}, max(length(value))::INTEGER, NULL) AS max_length
FROM (SELECT {field.name}::VARCHAR AS value FROM {spec.name})"""
    for spec in SALES
    for field in spec.fields
)

_CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}', '{kind}:{field.name}', {spec.key} FROM {spec.name} {clause}"
    for spec in SALES
    for field in spec.fields
    for kind, declared, clause in (
        ("required", field.required, f"WHERE {field.name} IS NULL"),
        (
            "length",
            field.limit,
            f"WHERE length(rtrim({field.name}, ' ')) > {field.limit}",
        ),
        (
            "repeated",
            field.name == spec.key,
            f"QUALIFY count() OVER (PARTITION BY {spec.key}) > 1",
        ),
    )
    if declared
)

AUDIT_DECLARED_CONSTRAINTS = f"""
WITH broken(table_name, violation, row_key) AS (
    SELECT table_name, 'reference:' || column_name, row_key FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL {_CONSTRAINT_VIOLATIONS}
)
SELECT table_name, violation, count(*) AS row_count, min(row_key) AS first_key
FROM broken GROUP BY ALL
"""

AUDIT_NATURAL_KEYS = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{columns.replace(", ", "+")}' AS candidate,
    coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_values,
    count(*) FILTER (n > 1) AS colliding_groups,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_rows,
    coalesce(max(n), 0) AS largest_group
FROM (SELECT count(*) AS n FROM {table} GROUP BY {columns})"""
    for table, columns in (
        ("office", "code"),
        ("employee", "email"),
        ("product", "code"),
        ("payment", "transaction_id"),
        ("order_line", "order_id, line_number"),
        ("order_line", "order_id, product_id"),
    )
)

IDENTITY_GAPS = f"""
WITH {STORED_KEYS_CTE}
SELECT table_name, lag(row_key, 1, 0) OVER (PARTITION BY table_name ORDER BY row_key) + 1
    AS gap_start, row_key - 1 AS gap_end, row_key - gap_start AS missing_keys
FROM stored QUALIFY missing_keys > 0
"""

FIND_DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"""(SELECT '{name}' AS table_name, {SALES[name].key} AS row_key,
    min(row_key) OVER alike AS first_key, count(*) OVER alike AS group_size
FROM {name} WINDOW alike AS (PARTITION BY {", ".join(SALES[name].columns[1:])})
QUALIFY row_key > first_key)"""
    for name in ("client", "product", "sales_order", "order_line", "payment")
)

RESOLVE_CLIENT_ENTITIES = f"""
WITH RECURSIVE marks AS (
    SELECT client_id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits,
        lower({normalize_spaces_sql("name")}) AS firm, lower({normalize_spaces_sql("postal_code")}) AS place
    FROM client
), links(a, b) AS (
    SELECT x.client_id, y.client_id FROM marks x JOIN marks y USING (digits)
    UNION SELECT x.client_id, y.client_id FROM marks x JOIN marks y USING (firm, place)
), reach(client_id, other) AS (
    SELECT client_id, client_id FROM client
    UNION SELECT client_id, b FROM reach JOIN links ON other = a
), members AS (
    SELECT client_id, min(other) AS entity_id, count(*) AS entity_size FROM reach GROUP BY client_id
), placed AS (
    SELECT entity_id, count(order_id) AS entity_orders
    FROM members LEFT JOIN sales_order USING (client_id) GROUP BY entity_id
)
FROM members JOIN placed USING (entity_id)
"""

MERGE_CLIENT_ENTITIES = f"""
SELECT entity_id AS client_id, any_value(COLUMNS(client.* EXCLUDE (client_id)) ORDER BY client_id)
FROM client JOIN ({RESOLVE_CLIENT_ENTITIES}) USING (client_id) GROUP BY entity_id
"""

# DuckDB computes edit distance in bytes, so first remap each pair's characters to single bytes.
SIMILAR_CLIENT_NAMES = f"""
WITH names AS (
    SELECT client_id, lower({normalize_spaces_sql("city")}) AS town,
        regexp_extract_all(lower({normalize_spaces_sql("name")}), '(?s).') AS letters
    FROM client
), pairs AS (
    SELECT a.client_id AS client_id_a, b.client_id AS client_id_b, a.letters AS x, b.letters AS y,
        a.letters || b.letters AS alphabet
    FROM names a JOIN names b ON a.town = b.town AND a.client_id < b.client_id
    WHERE abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT client_id_a, client_id_b, levenshtein(
    array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
    array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')
)::INTEGER AS distance
FROM pairs WHERE distance <= 2
"""
