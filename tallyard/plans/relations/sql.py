"""DuckDB reference queries that the tests use to verify the foreign key and hierarchy jobs."""

from tallyard.plans.loading.sql import STORED_KEYS_CTE

_FOREIGN_KEYS_CTE = """links(table_name, column_name, row_key, parent, parent_key) AS (
    SELECT 'employee', 'office_id', employee_id, 'office', office_id FROM employee
    UNION ALL SELECT 'employee', 'manager_id', employee_id, 'employee', manager_id FROM employee
    UNION ALL SELECT 'client', 'sales_rep_id', client_id, 'employee', sales_rep_id FROM client
    UNION ALL SELECT 'sales_order', 'client_id', order_id, 'client', client_id FROM sales_order
    UNION ALL SELECT 'product', 'category_id', product_id, 'category', category_id FROM product
    UNION ALL SELECT 'order_line', 'order_id', order_line_id, 'sales_order', order_id
        FROM order_line
    UNION ALL SELECT 'order_line', 'product_id', order_line_id, 'product', product_id
        FROM order_line
    UNION ALL SELECT 'payment', 'client_id', payment_id, 'client', client_id FROM payment
)"""

_ANCESTOR_PATHS_CTE = """walks(descendant_id, ancestor_id, next_id, path) AS (
    SELECT employee_id, employee_id, manager_id, [employee_id] FROM employee
    UNION ALL
    SELECT descendant_id, employee_id, manager_id, [employee_id] || path
    FROM walks JOIN employee ON employee_id = next_id WHERE NOT list_contains(path, next_id)
)"""

CHECK_FOREIGN_KEYS = f"""
WITH {STORED_KEYS_CTE}, {_FOREIGN_KEYS_CTE}
SELECT table_name, column_name, row_key, parent_key AS missing_key
FROM links ANTI JOIN stored s ON s.table_name = parent AND s.row_key = parent_key
WHERE parent_key IS NOT NULL
"""

CASCADE_ORPHAN_REJECTS = f"""
WITH RECURSIVE {_FOREIGN_KEYS_CTE},
rejected(table_name, row_key, path) AS (
    SELECT table_name, row_key, [table_name || row_key] FROM ({CHECK_FOREIGN_KEYS})
    UNION ALL
    SELECT l.table_name, l.row_key, path || [l.table_name || l.row_key]
    FROM rejected r JOIN links l ON parent = r.table_name AND parent_key = r.row_key
    WHERE NOT list_contains(path, l.table_name || l.row_key)
)
SELECT table_name, row_key, min(len(path) - 1)::INTEGER AS distance FROM rejected GROUP BY ALL
"""

PARENTS_WITHOUT_CHILDREN = f"""
WITH {STORED_KEYS_CTE}, {_FOREIGN_KEYS_CTE},
pairs(parent_table, child_table) AS (VALUES
    ('office', 'employee'), ('employee', 'employee'), ('employee', 'client'),
    ('client', 'sales_order'), ('client', 'payment'), ('category', 'product'),
    ('sales_order', 'order_line'), ('product', 'order_line')
)
SELECT parent_table, child_table, row_key AS parent_key
FROM pairs JOIN stored ON table_name = parent_table
EXCEPT SELECT parent, table_name, parent_key FROM links
"""

DENORMALIZE_ORDER_LINES = """
SELECT l.order_line_id, l.order_id, l.product_id, l.quantity, l.unit_price,
    o.order_date, o.status, o.client_id, c.name AS client_name, c.sales_rep_id,
    e.email AS rep_email, e.manager_id, m.email AS manager_email, e.office_id,
    f.city AS office_city, p.name AS product_name, p.category_id, k.name AS category_name
FROM order_line l
LEFT JOIN sales_order o ON o.order_id = l.order_id
LEFT JOIN client c ON c.client_id = o.client_id
LEFT JOIN employee e ON e.employee_id = c.sales_rep_id
LEFT JOIN employee m ON m.employee_id = e.manager_id
LEFT JOIN office f ON f.office_id = e.office_id
LEFT JOIN product p ON p.product_id = l.product_id
LEFT JOIN category k ON k.category_id = p.category_id
"""

HIERARCHY_CLOSURE = f"""
WITH RECURSIVE {_ANCESTOR_PATHS_CTE}
SELECT ancestor_id, descendant_id, (len(path) - 1)::INTEGER AS distance,
    ancestor_id IN (SELECT descendant_id FROM walks WHERE next_id = descendant_id) AS in_cycle
FROM walks
"""

REPORTING_PATHS = f"""
WITH RECURSIVE {_ANCESTOR_PATHS_CTE},
ends AS (
    SELECT descendant_id AS employee_id, if(next_id IS NULL, 'rooted', 'broken') AS state, path
    FROM walks ANTI JOIN employee ON employee.employee_id = next_id
)
SELECT employee_id, coalesce(state, 'cyclic') AS chain_state, path[1] AS top_id,
    (len(path) - 1)::INTEGER AS depth, path,
    (SELECT count(*) FROM employee r
     WHERE r.manager_id = e.employee_id AND r.employee_id <> e.employee_id) AS direct_reports
FROM employee e LEFT JOIN ends USING (employee_id)
"""

TEAM_REVENUE = f"""
WITH RECURSIVE {_ANCESTOR_PATHS_CTE},
own AS (
    SELECT employee_id, coalesce(sum(quantity * unit_price::DECIMAL(28, 2)), 0) AS revenue
    FROM employee
    LEFT JOIN client ON sales_rep_id = employee_id
    LEFT JOIN sales_order USING (client_id)
    LEFT JOIN order_line USING (order_id)
    GROUP BY employee_id
)
SELECT boss.employee_id, boss.revenue AS own_revenue, count(*) AS team_size,
    sum(member.revenue) AS team_revenue
FROM walks
JOIN own boss ON boss.employee_id = ancestor_id
JOIN own member ON member.employee_id = descendant_id
GROUP BY ALL
"""
