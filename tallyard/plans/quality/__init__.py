"""Data quality jobs for import validation, profiling, cleaning and duplicate detection."""

from tallyard.plans.quality.cleaning import (
    conform_countries,
    normalize_text,
    parse_size_ranges,
    renumber_order_lines,
    repair_text,
    standardize_contacts,
)
from tallyard.plans.quality.duplicates import (
    find_duplicate_rows,
    merge_client_entities,
    resolve_client_entities,
    similar_client_names,
)
from tallyard.plans.quality.imports import (
    apply_column_defaults,
    check_numeric_ranges,
    check_primary_keys,
    check_required_columns,
    check_text_lengths,
    enforce_import_constraints,
    reconcile_product_import,
)
from tallyard.plans.quality.profiles import (
    audit_declared_constraints,
    audit_natural_keys,
    check_order_rules,
    identity_gaps,
    profile_columns,
)

__all__ = [
    "apply_column_defaults",
    "audit_declared_constraints",
    "audit_natural_keys",
    "check_numeric_ranges",
    "check_order_rules",
    "check_primary_keys",
    "check_required_columns",
    "check_text_lengths",
    "conform_countries",
    "enforce_import_constraints",
    "find_duplicate_rows",
    "identity_gaps",
    "merge_client_entities",
    "normalize_text",
    "parse_size_ranges",
    "profile_columns",
    "reconcile_product_import",
    "renumber_order_lines",
    "repair_text",
    "resolve_client_entities",
    "similar_client_names",
    "standardize_contacts",
]
