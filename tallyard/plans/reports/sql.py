"""DuckDB SQL reference queries that the tests use to validate the report jobs."""

SALES_AND_TOTALS_CTES = """sales AS (
    SELECT *, quantity * unit_price::DECIMAL(28, 2) AS value FROM order_line
), totals AS (
    SELECT order_id, client_id, order_date, expected_date, delivery_date, status,
        coalesce(sum(value), 0) AS total
    FROM sales_order LEFT JOIN sales USING (order_id) GROUP BY ALL
), billed AS (
    FROM totals WHERE status <> 'Rechazado'
)"""

SALES_SUMMARY = f"""
WITH {SALES_AND_TOTALS_CTES}
SELECT category_id, year(order_date)::INTEGER AS order_year, category.name AS category_name,
    count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(value) AS revenue
FROM sales JOIN sales_order USING (order_id) JOIN product USING (product_id)
JOIN category USING (category_id)
GROUP BY ALL
"""

SALES_ROLLUP = f"""
WITH {SALES_AND_TOTALS_CTES}
SELECT (3 - grouping(f.country) - grouping(f.office_id) - grouping(e.employee_id))::INTEGER
    AS level, f.country, f.office_id, e.employee_id AS sales_rep_id,
    count(*) AS lines, sum(value) AS revenue
FROM sales LEFT JOIN sales_order USING (order_id) LEFT JOIN client c USING (client_id)
LEFT JOIN employee e ON e.employee_id = c.sales_rep_id
LEFT JOIN office f ON f.office_id = e.office_id
GROUP BY ROLLUP (f.country, f.office_id, e.employee_id) HAVING count(*) > 0
"""

CATEGORY_SALES_GROWTH = f"""
WITH {SALES_AND_TOTALS_CTES},
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE AS month
    FROM sales_order
), sold AS (
    SELECT category_id, date_trunc('month', order_date)::DATE AS month, value
    FROM sales JOIN sales_order USING (order_id) JOIN product USING (product_id)
), monthly AS (
    SELECT category_id, month, coalesce(sum(value), 0) AS revenue
    FROM (FROM category, months) LEFT JOIN sold USING (category_id, month) GROUP BY ALL
)
SELECT m.category_id, m.month, m.revenue,
    sum(m.revenue) OVER (PARTITION BY m.category_id, year(m.month) ORDER BY m.month)
        AS year_to_date,
    p.revenue AS prior_year_revenue, (m.revenue - p.revenue) / nullif(p.revenue, 0) AS growth
FROM monthly m
LEFT JOIN monthly p ON p.category_id = m.category_id AND p.month + INTERVAL 1 YEAR = m.month
"""

GROSS_MARGIN = f"""
WITH {SALES_AND_TOTALS_CTES}
SELECT supplier, category_id, count(cost_price) AS costed_lines,
    count(*) - count(cost_price) AS uncosted_lines,
    coalesce(sum(value) FILTER (cost_price IS NOT NULL), 0) AS revenue,
    coalesce(sum(quantity * cost_price::DECIMAL(28, 2)), 0) AS cost,
    revenue - cost AS margin, margin / nullif(revenue, 0) AS margin_rate
FROM sales JOIN product USING (product_id) GROUP BY supplier, category_id
"""

PRICE_VARIANCE = """
SELECT order_line_id, product_id, unit_price, list_price,
    (unit_price - list_price)::DECIMAL(38, 2) AS unit_variance,
    unit_variance * quantity AS line_variance,
    unit_variance / nullif(list_price, 0) AS variance_rate,
    CASE sign(unit_variance) WHEN -1 THEN 'below' WHEN 0 THEN 'at' ELSE 'above' END AS direction
FROM order_line JOIN product USING (product_id)
"""

TOP_PRODUCTS = f"""
WITH {SALES_AND_TOTALS_CTES},
sold AS (
    SELECT product_id, category_id, name, sum(quantity)::BIGINT AS units, sum(value) AS revenue
    FROM sales JOIN product USING (product_id) GROUP BY ALL
)
SELECT scope, measure, product_id, row_number() OVER (
    PARTITION BY scope, measure, if(scope = 'category', category_id, 0)
    ORDER BY if(measure = 'units', units, revenue) DESC, product_id
)::INTEGER AS rank, category_id, name, units, revenue
FROM sold, (VALUES ('overall'), ('category')) s(scope), (VALUES ('units'), ('revenue')) m(measure)
QUALIFY rank <= 10
"""

PRODUCT_ABC_CLASSES = f"""
WITH {SALES_AND_TOTALS_CTES},
earned AS (
    SELECT product_id, coalesce(sum(value), 0) AS revenue
    FROM product LEFT JOIN sales USING (product_id) GROUP BY product_id
), ranked AS (
    SELECT product_id, row_number() OVER falling AS rank, sum(revenue) OVER falling AS so_far,
        sum(revenue) OVER () AS whole
    FROM earned WHERE revenue > 0 WINDOW falling AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, rank, so_far / whole AS cumulative_share,
    CASE WHEN rank IS NULL THEN 'D' WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
         WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM earned LEFT JOIN ranked USING (product_id)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_line)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence,
    count(*) * (SELECT count(DISTINCT order_id) FROM order_line) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""

CLIENT_ACTIVITY = """
WITH counts AS (
    SELECT client_id,
        (SELECT count(*) FROM sales_order o WHERE o.client_id = c.client_id) AS orders,
        (SELECT count(*) FROM payment p WHERE p.client_id = c.client_id) AS payments
    FROM client c
)
SELECT *, CASE WHEN orders > 0 AND payments > 0 THEN 'both' WHEN orders > 0 THEN 'orders_only'
    WHEN payments > 0 THEN 'payments_only' ELSE 'neither' END AS activity
FROM counts
"""

CLIENT_RFM_SCORES = f"""
WITH {SALES_AND_TOTALS_CTES},
buyers AS (
    SELECT client_id, max(order_date) AS last_order_date, count(*) AS orders, sum(total) AS revenue
    FROM billed JOIN client USING (client_id) GROUP BY client_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers
"""

COHORT_RETENTION = """
WITH active AS (
    SELECT DISTINCT client_id, date_trunc('month', order_date)::DATE AS month,
        min(month) OVER (PARTITION BY client_id) AS cohort_month
    FROM sales_order WHERE status <> 'Rechazado'
), grid AS (
    SELECT cohort_month, count(DISTINCT client_id) AS cohort_size, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(month) FROM active)))) AS months_since
    FROM active GROUP BY cohort_month
)
SELECT g.cohort_month, g.months_since::INTEGER AS months_since, cohort_size,
    count(client_id) AS active_clients, count(client_id) / cohort_size AS retention
FROM grid g LEFT JOIN active a
    ON a.cohort_month = g.cohort_month AND date_diff('month', a.cohort_month, month) = months_since
GROUP BY g.cohort_month, g.months_since, cohort_size
"""

CLIENT_BALANCE = f"""
WITH {SALES_AND_TOTALS_CTES},
accounts AS (
    SELECT client_id, credit_limit,
        (SELECT coalesce(sum(total), 0) FROM billed b WHERE b.client_id = c.client_id) AS billed,
        (SELECT coalesce(sum(amount), 0) FROM payment p WHERE p.client_id = c.client_id) AS paid
    FROM client c
)
SELECT client_id, billed, paid, billed - paid AS balance, credit_limit,
    balance > credit_limit AS over_limit
FROM accounts
"""

PAYMENT_TREND = """
WITH entries(series, client_id, method, day, amount) AS (
    SELECT 'client', client_id, NULL, payment_date, amount FROM payment
    UNION ALL SELECT 'method', NULL, method, payment_date, amount FROM payment
), monthly AS (
    SELECT series, client_id, method, date_trunc('month', day)::DATE AS month,
        count(*) AS payments, sum(amount) AS total
    FROM entries GROUP BY ALL
)
SELECT *, sum(total) OVER by_month AS running_total, total - lag(total) OVER by_month AS change
FROM monthly WINDOW by_month AS (PARTITION BY series, client_id, method ORDER BY month)
"""

ALLOCATE_PAYMENTS = f"""
WITH {SALES_AND_TOTALS_CTES},
debts AS (
    SELECT *, sum(total) OVER (PARTITION BY client_id ORDER BY order_date, order_id) AS owed
    FROM billed WHERE total > 0
), credits AS (
    SELECT *, sum(amount) OVER (PARTITION BY client_id ORDER BY payment_date, payment_id) AS paid
    FROM payment WHERE amount > 0
), matched AS (
    SELECT payment_id, order_id, client_id,
        least(owed, paid) - greatest(owed - total, paid - amount) AS allocated
    FROM credits JOIN debts USING (client_id) WHERE owed > paid - amount AND paid > owed - total
)
FROM matched
UNION ALL
SELECT payment_id, NULL, credits.client_id, amount - coalesce(sum(allocated), 0) AS surplus
FROM credits LEFT JOIN matched USING (payment_id)
GROUP BY payment_id, credits.client_id, amount HAVING surplus > 0
"""

RECEIVABLES_AGING = f"""
WITH {SALES_AND_TOTALS_CTES},
credits AS (
    SELECT client_id, greatest(coalesce(sum(amount) FILTER (payment_date <= '2024-12-31'), 0), 0)
        AS credit
    FROM client LEFT JOIN payment USING (client_id) GROUP BY client_id
), debts AS (
    SELECT client_id, order_date, DATE '2024-12-31' - order_date AS age, least(
        total, sum(total) OVER (PARTITION BY client_id ORDER BY order_date, order_id) - credit
    ) AS unpaid
    FROM billed JOIN credits USING (client_id) WHERE total > 0 AND order_date <= '2024-12-31'
)
SELECT client_id, sum(unpaid) AS outstanding,
    sum(if(age <= 30, unpaid, 0)) AS days_0_30,
    sum(if(age BETWEEN 31 AND 60, unpaid, 0)) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, unpaid, 0)) AS days_61_90,
    sum(if(age > 90, unpaid, 0)) AS days_over_90,
    min(order_date) AS oldest_unpaid_date
FROM debts WHERE unpaid > 0 GROUP BY client_id
"""

CREDIT_LIMIT_BREACHES = f"""
WITH {SALES_AND_TOTALS_CTES},
exposures AS (
    SELECT order_id, client_id, order_date, total AS order_total,
        sum(total) OVER (PARTITION BY client_id ORDER BY order_date, order_id) - (
            SELECT coalesce(sum(amount), 0) FROM payment p
            WHERE p.client_id = b.client_id AND payment_date <= order_date
        ) AS exposure
    FROM billed b
)
SELECT exposures.*, credit_limit FROM exposures JOIN client USING (client_id)
WHERE exposure > credit_limit
"""

DELIVERY_PERFORMANCE = """
SELECT office_id, year(order_date)::INTEGER AS order_year, count(*) AS orders,
    count(*) FILTER (delivery_date < expected_date) AS early,
    count(*) FILTER (delivery_date = expected_date) AS on_time,
    count(*) FILTER (delivery_date > expected_date) AS late,
    count(*) FILTER (delivery_date IS NULL) AS undated,
    avg(delivery_date - order_date) AS mean_lead_days,
    avg(delivery_date - expected_date) AS mean_delay_days
FROM sales_order LEFT JOIN client USING (client_id) LEFT JOIN employee ON employee_id = sales_rep_id
GROUP BY ALL
"""

OPEN_ORDER_BACKLOG = f"""
WITH {SALES_AND_TOTALS_CTES},
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM sales_order
), candidates AS (
    FROM totals WHERE status = 'Pendiente' OR (status = 'Entregado' AND delivery_date IS NOT NULL)
)
SELECT day, count(order_id) AS open_orders, count(*) FILTER (expected_date < day) AS overdue_orders,
    coalesce(sum(total), 0) AS open_value
FROM days LEFT JOIN candidates ON order_date <= day AND coalesce(delivery_date, 'infinity') > day
GROUP BY day
"""

ORDER_STATUS_HISTORY = """
WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS place,
        row_number() OVER (PARTITION BY order_id, status ORDER BY changed_at, change_id) AS nth
    FROM (SELECT DISTINCT * FROM order_feed)
), periods AS (
    SELECT order_id, status, min(place) AS start, min(changed_at) AS valid_from, count(*) AS changes
    FROM changes GROUP BY order_id, status, place - nth
)
SELECT order_id, row_number() OVER in_time::INTEGER AS period_no, status, valid_from,
    lead(valid_from) OVER in_time AS valid_to, changes
FROM periods WINDOW in_time AS (PARTITION BY order_id ORDER BY start)
"""

INVENTORY_POSITION = """
WITH pending AS (FROM order_line JOIN sales_order USING (order_id) WHERE status = 'Pendiente')
SELECT product_id, stock, stock * cost_price::DECIMAL(38, 2) AS value_at_cost,
    stock * list_price::DECIMAL(38, 2) AS value_at_list,
    coalesce(sum(quantity), 0)::BIGINT AS pending_units,
    greatest(pending_units - stock, 0) AS shortfall
FROM product LEFT JOIN pending USING (product_id) GROUP BY product_id, stock, cost_price, list_price
"""

ALLOCATE_STOCK = """
WITH queue AS (
    SELECT order_line_id, order_id, product_id, quantity, greatest(coalesce(stock, 0), 0) AS supply,
        sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date, order_id, order_line_id)
            AS asked
    FROM order_line JOIN sales_order USING (order_id) LEFT JOIN product USING (product_id)
    WHERE status = 'Pendiente' AND quantity > 0
), served AS (
    SELECT * EXCLUDE (supply, asked),
        (least(asked, supply) - least(asked - quantity, supply))::INTEGER AS allocated,
        quantity - allocated AS backordered
    FROM queue
)
SELECT *, max(backordered) OVER (PARTITION BY order_id) = 0 AS order_complete FROM served
"""
