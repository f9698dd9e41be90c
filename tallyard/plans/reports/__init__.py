"""Reports on sales, products, clients, receivables and fulfilment."""

from tallyard.plans.reports.clients import (
    client_activity,
    client_rfm_scores,
    cohort_retention,
)
from tallyard.plans.reports.fulfilment import (
    allocate_stock,
    delivery_performance,
    inventory_position,
    open_order_backlog,
    order_status_history,
)
from tallyard.plans.reports.products import (
    gross_margin,
    price_variance,
    product_abc_classes,
    products_bought_together,
    top_products,
)
from tallyard.plans.reports.receivables import (
    allocate_payments,
    client_balance,
    credit_limit_breaches,
    payment_trend,
    receivables_aging,
)
from tallyard.plans.reports.sales import (
    category_sales_growth,
    sales_rollup,
    sales_summary,
)

__all__ = [
    "allocate_payments",
    "allocate_stock",
    "category_sales_growth",
    "client_activity",
    "client_balance",
    "client_rfm_scores",
    "cohort_retention",
    "credit_limit_breaches",
    "delivery_performance",
    "gross_margin",
    "inventory_position",
    "open_order_backlog",
    "order_status_history",
    "payment_trend",
    "price_variance",
    "product_abc_classes",
    "products_bought_together",
    "receivables_aging",
    "sales_rollup",
    "sales_summary",
    "top_products",
]
