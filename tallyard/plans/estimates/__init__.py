"""Approximate aggregations using small mergeable sketches, for when exact ones are too costly."""

from tallyard.plans.estimates.sketches import (
    approx_active_clients,
    approx_column_cardinality,
    approx_frequent_products,
    approx_order_value_quantiles,
)

__all__ = [
    "approx_active_clients",
    "approx_column_cardinality",
    "approx_frequent_products",
    "approx_order_value_quantiles",
]
