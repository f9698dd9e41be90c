"""Registry of all jobs by name, for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyard import streaming
from tallyard.plans import (
    estimates,
    learning,
    loading,
    quality,
    relations,
    reports,
    warehouse,
)

JOB_MODULES = (
    loading,
    quality,
    relations,
    warehouse,
    reports,
    estimates,
    learning,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
