"""Load, validate, clean and analyse relational sales data with Spark."""

from tallyard.model import Field, Model, TableSpec
from tallyard.schema import SALES
from tallyard.session import build_session
from tallyard.sources.catalog import register_database
from tallyard.sources.database import Database
from tallyard.sources.tables import create_views, open_tables

__all__ = [
    "SALES",
    "Database",
    "Field",
    "Model",
    "TableSpec",
    "build_session",
    "create_views",
    "open_tables",
    "register_database",
]
