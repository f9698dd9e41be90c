"""Build and maintain a star schema, aggregates and an archive from the source tables."""

from tallyard.plans.warehouse.aggregates import build_sales_aggregates
from tallyard.plans.warehouse.archive import archive_closed_orders
from tallyard.plans.warehouse.catalogue import (
    merge_product_import,
    version_product_dimension,
)
from tallyard.plans.warehouse.dimensions import (
    build_client_dimension,
    build_date_dimension,
    build_employee_dimension,
    build_product_dimension,
)
from tallyard.plans.warehouse.facts import build_payment_fact, build_sales_fact
from tallyard.plans.warehouse.incremental import refresh_sales_fact
from tallyard.plans.warehouse.star import build_star_schema

__all__ = [
    "archive_closed_orders",
    "build_client_dimension",
    "build_date_dimension",
    "build_employee_dimension",
    "build_payment_fact",
    "build_product_dimension",
    "build_sales_aggregates",
    "build_sales_fact",
    "build_star_schema",
    "merge_product_import",
    "refresh_sales_fact",
    "version_product_dimension",
]
