"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from tallyard.plans.loading.sql import (
    VALIDATION_CTES,
    QUEUED_INSERTS_CTE,
    STORED_KEYS_CTE,
)
from tallyard.plans.reports.sql import CLIENT_BALANCE
from tallyard.plans.warehouse.sql import LATEST_ORDERS_CTE

_OUTCOME_CTES = f"""{QUEUED_INSERTS_CTE}, {VALIDATION_CTES}, {STORED_KEYS_CTE},
orphans AS (
    SELECT id FROM links ANTI JOIN stored ON table_name = parent AND row_key = parent_key
), outcomes AS (
    SELECT *, CASE
        WHEN table_name NOT IN ('client', 'sales_order', 'order_line', 'payment')
            THEN 'unknown_table'
        ELSE coalesce(
            (SELECT arg_min(reason, rank) FROM own_faults WHERE own_faults.id = inserts.id),
            if(id IN (FROM orphans), 'reference', 'accepted'))
    END AS outcome
    FROM inserts
)"""

STREAM_INSERT_INTAKE = f"""
WITH {_OUTCOME_CTES}
SELECT received_at::DATE AS received_day, table_name AS target_table, outcome, count(*) AS inserts
FROM outcomes GROUP BY ALL
"""

STREAM_CLIENT_BALANCE = f"""
WITH {_OUTCOME_CTES},
arrived AS (
    SELECT max(integer_value) AS client_id, max(money_value) AS amount
    FROM outcomes JOIN cells USING (id, table_name)
    WHERE table_name = 'payment' AND outcome = 'accepted' GROUP BY id
)
SELECT client_id, b.balance AS opening_balance, count(amount) AS new_payments,
    coalesce(sum(amount), 0) AS new_amount, b.balance - new_amount AS balance,
    b.balance - new_amount > credit_limit AS over_limit
FROM ({CLIENT_BALANCE}) b LEFT JOIN arrived USING (client_id)
GROUP BY client_id, b.balance, credit_limit
"""

STREAM_ORDER_UPSERT = f"""
WITH {LATEST_ORDERS_CTE}
SELECT order_id, order_date, expected_date, delivery_date, status, comments, client_id,
    change_id AS last_change_id
FROM latest
"""

STREAM_DAILY_STATUS_COUNTS = """
SELECT changed_at::DATE AS change_day, status,
    count(DISTINCT change_id) FILTER (received_at <= changed_at + INTERVAL 1 DAY) AS timely_changes,
    count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 DAY) AS late_changes
FROM order_feed GROUP BY ALL
"""

STREAM_ORDER_TURNAROUND = """
WITH opened AS (
    SELECT order_id, min(changed_at) AS opened_at, opened_at + INTERVAL 14 DAY AS deadline
    FROM order_feed WHERE status = 'Pendiente' GROUP BY order_id
)
SELECT o.order_id, opened_at, changed_at AS closed_at, status AS closing_status,
    CASE WHEN changed_at <= deadline THEN 'in_time' WHEN changed_at > deadline THEN 'closed_late'
         WHEN (SELECT max(changed_at) FROM order_feed) > deadline THEN 'overdue'
         ELSE 'waiting' END AS state
FROM opened o LEFT JOIN order_feed f
    ON f.order_id = o.order_id AND status IN ('Entregado', 'Rechazado') AND changed_at >= opened_at
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY changed_at, change_id) = 1
"""
