"""Jobs on the reporting hierarchy, which may have multiple roots, missing managers and cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero, total
from tallyard.operators.frames import union_all
from tallyard.operators.graph import (
    CYCLIC,
    build_ancestor_chains,
    transitive_closure,
    find_cycles,
    roll_up_hierarchy,
)
from tallyard.operators.skew import broadcast_if_small
from tallyard.plans.orders import load_sales_tables, aggregate_sales_by_client
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables


def hierarchy_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Build a closure table that pairs each employee with themselves and all their ancestors.

    ``in_cycle`` flags ancestors who are part of a reporting cycle.
    """
    return transitive_closure(
        open_tables(spark, source)["employee"], "employee_id", "manager_id"
    ).select(
        F.col("ancestor").alias("ancestor_id"),
        F.col("descendant").alias("descendant_id"),
        "distance",
        "in_cycle",
    )


def reporting_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's depth, top-down reporting path and number of direct reports.

    A chain is ``rooted``, ``broken`` (a manager is missing) or ``cyclic`` (``top_id`` is null).
    """
    employees = open_tables(spark, source)["employee"].select(
        "employee_id", "manager_id"
    )
    report_counts = (
        employees.filter("manager_id != employee_id").groupBy("manager_id").count()
    )
    cyclic_nodes = find_cycles(employees, "employee_id", "manager_id").select("node")
    acyclic_employees = employees.join(
        broadcast_if_small(cyclic_nodes.toDF("employee_id")), "employee_id", "anti"
    )
    chains = build_ancestor_chains(
        checkpoint(acyclic_employees), "employee_id", "manager_id"
    )
    path = F.reverse("chain")
    return (
        union_all([chains, cyclic_nodes.withColumn("ending", F.lit(CYCLIC))])
        .join(report_counts.toDF("node", "reports"), "node", "left")
        .select(
            F.col("node").alias("employee_id"),
            F.col("ending").alias("chain_state"),
            F.get(path, 0).alias("top_id"),
            (F.array_size(path) - 1).alias("depth"),
            path.alias("path"),
            coalesce_zero("reports").alias("direct_reports"),
        )
    )


def team_revenue(
    spark: SparkSession, source: Source, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Return each employee's own revenue and the team total for them and all their descendants.

    Each member is counted once, even in a cycle. Includes all orders unless ``statuses`` is given.
    """
    tables = load_sales_tables(spark, source, statuses)
    client_sales = aggregate_sales_by_client(tables).join(tables["client"], "client_id")
    revenue_by_rep = client_sales.groupBy("sales_rep_id").agg(total("revenue"))
    teams = roll_up_hierarchy(
        tables["employee"], "employee_id", "manager_id", revenue_by_rep
    )
    return teams.toDF("employee_id", "own_revenue", "team_size", "team_revenue")
