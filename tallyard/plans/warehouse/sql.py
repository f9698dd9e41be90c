"""DuckDB reference queries that the tests use to verify the warehouse jobs' output."""

from tallyard.plans.quality.sql import (
    ENFORCE_IMPORT_CONSTRAINTS,
    english_country_sql,
    normalize_spaces_sql,
)


def _date_key_sql(date_expr: str) -> str:
    return f"coalesce(strftime({date_expr}, '%Y%m%d')::INTEGER, 0)"


def _conform_country_sql(country_expr: str) -> str:
    return f"coalesce({english_country_sql(country_expr)}, {normalize_spaces_sql(country_expr)})"


BUILD_PRODUCT_DIMENSION = f"""
SELECT product_id AS product_key, {normalize_spaces_sql("code")} AS code, {normalize_spaces_sql("p.name")} AS name,
    {normalize_spaces_sql("size")} AS size, {normalize_spaces_sql("supplier")} AS supplier, category_id,
    {normalize_spaces_sql("c.name")} AS category_name, list_price, cost_price
FROM product p LEFT JOIN category c USING (category_id)
UNION ALL BY NAME SELECT 0 AS product_key, 'Unknown' AS name
"""

BUILD_CLIENT_DIMENSION = f"""
SELECT client_id AS client_key, {normalize_spaces_sql("name")} AS name, {normalize_spaces_sql("city")} AS city,
    {normalize_spaces_sql("region")} AS region, {_conform_country_sql("country")} AS country,
    {normalize_spaces_sql("postal_code")} AS postal_code, sales_rep_id, credit_limit
FROM client
UNION ALL BY NAME SELECT 0 AS client_key, 'Unknown' AS name
"""

BUILD_EMPLOYEE_DIMENSION = f"""
WITH named AS (
    SELECT *, {normalize_spaces_sql("concat_ws(' ', first_name, last_name1, last_name2)")} AS full_name
    FROM employee
)
SELECT e.employee_id AS employee_key, e.full_name, {normalize_spaces_sql("e.job_title")} AS job_title,
    e.office_id, {normalize_spaces_sql("city")} AS office_city, {_conform_country_sql("country")} AS office_country,
    coalesce(m.employee_id, 0) AS manager_key, m.full_name AS manager_name
FROM named e LEFT JOIN office USING (office_id) LEFT JOIN named m ON m.employee_id = e.manager_id
UNION ALL BY NAME SELECT 0 AS employee_key, 'Unknown' AS full_name
"""

BUILD_DATE_DIMENSION = f"""
WITH dates(day) AS (
    SELECT unnest([order_date, expected_date, delivery_date]) FROM sales_order
    UNION ALL SELECT payment_date FROM payment
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dates
)
SELECT {_date_key_sql("day")} AS date_key, day AS calendar_date, year(day)::INTEGER AS year,
    quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month,
    isodow(day)::INTEGER AS iso_weekday
FROM days
UNION ALL BY NAME SELECT 0 AS date_key
"""

BUILD_SALES_FACT = f"""
SELECT order_line_id, l.order_id, coalesce(p.product_id, 0) AS product_key,
    coalesce(c.client_id, 0) AS client_key, coalesce(employee_id, 0) AS employee_key,
    {_date_key_sql("order_date")} AS order_date_key, {_date_key_sql("expected_date")} AS expected_date_key,
    {_date_key_sql("delivery_date")} AS delivery_date_key, status, quantity,
    quantity * unit_price::DECIMAL(38, 2) AS revenue, quantity * cost_price::DECIMAL(38, 2) AS cost,
    year(order_date)::INTEGER AS order_year
FROM order_line l
LEFT JOIN product p ON p.product_id = l.product_id
LEFT JOIN sales_order o ON o.order_id = l.order_id
LEFT JOIN client c ON c.client_id = o.client_id
LEFT JOIN employee ON employee_id = sales_rep_id
"""

BUILD_PAYMENT_FACT = f"""
SELECT payment_id, coalesce(c.client_id, 0) AS client_key, coalesce(employee_id, 0) AS employee_key,
    {_date_key_sql("payment_date")} AS date_key, method, transaction_id, amount,
    year(payment_date)::INTEGER AS payment_year
FROM payment p
LEFT JOIN client c ON c.client_id = p.client_id
LEFT JOIN employee ON employee_id = sales_rep_id
"""

BUILD_STAR_SCHEMA = f"""
SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(revenue), 0) AS amount_sum,
    count(*) FILTER (client_key = 0) AS unknown_clients,
    count(*) FILTER (employee_key = 0) AS unknown_employees, 0::BIGINT AS dangling_keys
FROM ({BUILD_SALES_FACT})
UNION ALL
SELECT 'fact_payment', count(*), coalesce(sum(amount), 0),
    count(*) FILTER (client_key = 0), count(*) FILTER (employee_key = 0), 0
FROM ({BUILD_PAYMENT_FACT})
UNION ALL SELECT 'dim_product', count(*) + 1, NULL, NULL, NULL, NULL FROM product
UNION ALL SELECT 'dim_client', count(*) + 1, NULL, NULL, NULL, NULL FROM client
UNION ALL SELECT 'dim_employee', count(*) + 1, NULL, NULL, NULL, NULL FROM employee
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL, NULL FROM ({BUILD_DATE_DIMENSION})
"""

_VALID_IMPORT_CTE = f"""usable AS (
    SELECT product_id, code, name, category_id, size, supplier,
        try_cast(stock AS SMALLINT) AS stock,
        try_cast(round(list_price, 2) AS DECIMAL(15, 2)) AS list_price,
        try_cast(round(cost_price, 2) AS DECIMAL(15, 2)) AS cost_price
    FROM product_import
    WHERE row_id IN (SELECT row_id FROM ({ENFORCE_IMPORT_CONSTRAINTS}) WHERE accepted)
)"""

MERGE_PRODUCT_IMPORT = f"""
WITH {_VALID_IMPORT_CTE},
same AS (FROM usable INTERSECT SELECT * EXCLUDE (description) FROM product)
SELECT *, 'kept' AS action FROM product ANTI JOIN usable USING (product_id)
UNION ALL BY NAME
SELECT u.*, p.description, CASE WHEN p.product_id IS NULL THEN 'inserted'
    WHEN u.product_id IN (SELECT product_id FROM same) THEN 'unchanged' ELSE 'updated' END AS action
FROM usable u LEFT JOIN product p USING (product_id)
"""

VERSION_PRODUCT_DIMENSION = f"""
WITH {_VALID_IMPORT_CTE},
stored AS (SELECT product_id, name, category_id, supplier, list_price, cost_price FROM product),
fresh AS (
    SELECT product_id, name, category_id, supplier, list_price, cost_price FROM usable
    EXCEPT FROM stored
), versions AS (
    SELECT *, NULL::DATE AS valid_from FROM stored UNION ALL SELECT *, DATE '2025-01-01' FROM fresh
)
SELECT product_id, row_number() OVER in_time::INTEGER AS version, * EXCLUDE (product_id),
    lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
"""

LATEST_ORDERS_CTE = """latest AS (
    FROM (FROM sales_order UNION ALL BY NAME FROM order_feed)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
)"""

REFRESH_SALES_FACT = f"""
WITH {LATEST_ORDERS_CTE}
SELECT order_line_id, order_id, n.client_id, n.order_date, n.delivery_date, n.status,
    quantity * unit_price::DECIMAL(38, 2) AS revenue, year(n.order_date)::INTEGER AS order_year,
    (n.client_id, n.order_date, n.delivery_date, n.status)
        IS DISTINCT FROM (o.client_id, o.order_date, o.delivery_date, o.status) AS changed
FROM order_line LEFT JOIN latest n USING (order_id) LEFT JOIN sales_order o USING (order_id)
"""

BUILD_SALES_AGGREGATES = """
WITH lines AS (
    SELECT l.*, o.client_id, date_trunc('month', order_date)::DATE AS month, sales_rep_id,
        office.country AS office_country, category_id
    FROM order_line l
    LEFT JOIN product USING (product_id)
    LEFT JOIN sales_order o USING (order_id)
    LEFT JOIN client c ON c.client_id = o.client_id
    LEFT JOIN employee e ON employee_id = sales_rep_id
    LEFT JOIN office ON office.office_id = e.office_id
)
SELECT CASE 0 WHEN grouping(client_id) THEN 'client' WHEN grouping(sales_rep_id) THEN 'rep_month'
        WHEN grouping(month) THEN 'month' ELSE 'country_category' END AS grouping_name,
    client_id, month, sales_rep_id, office_country, category_id, count(DISTINCT order_id) AS orders,
    sum(quantity)::BIGINT AS units, sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue
FROM lines
GROUP BY GROUPING SETS (client_id, month, (sales_rep_id, month), (office_country, category_id))
"""

ARCHIVE_CLOSED_ORDERS = """
WITH orders AS (
    SELECT *, status IN ('Entregado', 'Rechazado') AND order_date < '2023-01-01'
        AND coalesce(delivery_date < '2023-01-01', true) AS archived
    FROM sales_order
), entries(client_id, kind, archived, owed) AS (
    SELECT client_id, 'line', archived,
        if(status = 'Rechazado', 0, quantity * unit_price::DECIMAL(28, 2))
    FROM orders JOIN order_line USING (order_id)
    UNION ALL SELECT client_id, 'order', archived, 0 FROM orders
    UNION ALL SELECT client_id, 'payment', payment_date < '2023-01-01', -amount FROM payment
)
SELECT client_id,
    count(*) FILTER (archived AND kind = 'order') AS archived_orders,
    count(*) FILTER (archived AND kind = 'line') AS archived_lines,
    count(*) FILTER (archived AND kind = 'payment') AS archived_payments,
    count(*) FILTER (NOT archived AND kind = 'order') AS live_orders,
    count(*) FILTER (NOT archived AND kind = 'line') AS live_lines,
    count(*) FILTER (NOT archived AND kind = 'payment') AS live_payments,
    sum(if(archived, owed, 0)) AS carried_balance, sum(if(archived, 0, owed)) AS live_balance
FROM entries GROUP BY client_id
"""
