"""Build and extend the database from insert scripts, queued inserts and typed tables."""

from tallyard.plans.loading.consolidate import consolidate_databases
from tallyard.plans.loading.install import install_database
from tallyard.plans.loading.queue import (
    append_queued_inserts,
    bind_positional_values,
    coerce_declared_types,
)
from tallyard.plans.loading.refresh import full_refresh, list_unused_folders
from tallyard.plans.loading.script import (
    assign_identity_keys,
    parse_insert_script,
    quarantine_rejected_inserts,
    rebuild_database,
    resume_database_load,
    script_to_sales_report,
    strict_load_or_abort,
)

__all__ = [
    "append_queued_inserts",
    "assign_identity_keys",
    "bind_positional_values",
    "coerce_declared_types",
    "consolidate_databases",
    "full_refresh",
    "install_database",
    "list_unused_folders",
    "parse_insert_script",
    "quarantine_rejected_inserts",
    "rebuild_database",
    "resume_database_load",
    "script_to_sales_report",
    "strict_load_or_abort",
]
