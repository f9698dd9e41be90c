"""Jobs that traverse foreign key relationships and the reporting hierarchy."""

from tallyard.plans.relations.hierarchy import (
    hierarchy_closure,
    reporting_paths,
    team_revenue,
)
from tallyard.plans.relations.keys import (
    cascade_orphan_rejects,
    check_foreign_keys,
    denormalize_order_lines,
    parents_without_children,
    sample_consistent_subset,
)

__all__ = [
    "cascade_orphan_rejects",
    "check_foreign_keys",
    "denormalize_order_lines",
    "hierarchy_closure",
    "parents_without_children",
    "reporting_paths",
    "sample_consistent_subset",
    "team_revenue",
]
