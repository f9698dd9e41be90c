"""Duplicate detection and entity resolution jobs. None of them modifies the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.contacts import phone_digits
from tallyard.functions.measures import coalesce_zero
from tallyard.functions.text import match_key
from tallyard.operators.comparison import find_duplicates
from tallyard.operators.frames import union_all
from tallyard.operators.graph import group_linked_rows
from tallyard.operators.similarity import find_similar_texts
from tallyard.operators.skew import expand_to_members, skew_aware_join
from tallyard.schema import CLIENT, SALES
from tallyard.session import run_in_parallel
from tallyard.sources.database import Database
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables

HAND_ENTERED_TABLES = ("client", "product", "sales_order", "order_line", "payment")


def find_duplicate_rows(
    spark: SparkSession,
    source: Source,
    table_names: Sequence[str] = HAND_ENTERED_TABLES,
) -> DataFrame:
    """Map each duplicate row to its first occurrence, comparing all non-key columns."""
    tables = open_tables(spark, source)

    def find_table_duplicates(name: str) -> DataFrame:
        key, *value_columns = SALES[name].columns
        duplicates = find_duplicates(tables[name], key, value_columns)
        return duplicates.select(F.lit(name).alias("table_name"), "*")

    return union_all(run_in_parallel(spark, find_table_duplicates, table_names))


def resolve_client_entities(spark: SparkSession, source: Source) -> DataFrame:
    """Group matching client rows into entities, and count each entity's rows and orders.

    Clients match on phone digits, or on both name and postal code, ignoring case and extra spaces.
    An entity is a connected component of these matches, identified by its lowest client id.
    """
    tables = open_tables(spark, source)
    client_entities = _map_clients_to_entities(tables["client"])
    entity_stats = (
        client_entities.join(
            tables["sales_order"].groupBy("client_id").count(), "client_id", "left"
        )
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("entity_size"),
            coalesce_zero(F.sum("count")).alias("entity_orders"),
        )
    )
    return skew_aware_join(client_entities, entity_stats, "entity_id")


def _map_clients_to_entities(clients: DataFrame) -> DataFrame:
    name = match_key("name")
    postal_code = match_key("postal_code")
    name_postal_key = F.when(
        name.isNotNull() & postal_code.isNotNull(), F.array(name, postal_code)
    )
    match_keys = clients.select("client_id", phone_digits("phone"), name_postal_key)
    return checkpoint(group_linked_rows(match_keys).toDF("client_id", "entity_id"))


def merge_client_entities(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge each entity's clients into its lowest-id row, and reassign their orders and payments.

    Entities are defined as in :func:`resolve_client_entities`. Each column takes the first non-null
    value in client id order. Writes ``client``, ``sales_order``, ``payment`` and
    ``client_entities``, which maps original ids to entity ids. Returns the merged clients.
    """
    tables = open_tables(spark, source)
    client_entities = _map_clients_to_entities(tables["client"])
    first_non_null_values = [
        F.min_by(column, F.when(F.isnotnull(column), F.col("client_id"))).alias(column)
        for column in CLIENT.columns[1:]
    ]
    merged_clients = (
        tables["client"]
        .join(client_entities, "client_id")
        .groupBy("entity_id")
        .agg(*first_non_null_values)
    )
    outputs = {
        "client": merged_clients.toDF(*CLIENT.columns),
        "client_entities": client_entities,
    }
    remapped_ids = checkpoint(client_entities.filter("client_id != entity_id"))
    for name in ("sales_order", "payment"):
        child_df = skew_aware_join(tables[name], remapped_ids, "client_id")
        child_df = child_df.withColumn(
            "client_id", F.coalesce("entity_id", "client_id")
        )
        outputs[name] = child_df.drop("entity_id")
    return Database(spark, target).publish(outputs)["client"]


def similar_client_names(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Find all client pairs in the same city with names within an edit distance of ``max_edits``.

    Case and extra spaces are ignored. Names are deduplicated within each city before the search, so
    a name shared by many clients is searched only once.
    """
    clients = open_tables(spark, source)["client"]
    clients = clients.select("client_id", match_key("city"), match_key("name"))
    clients = checkpoint(clients.toDF("client_id", "block", "text").dropna())
    distinct_names = checkpoint(
        clients.groupBy("block", "text").agg(F.min("client_id").alias("id"))
    )
    client_name_ids = checkpoint(
        skew_aware_join(clients, distinct_names, ["block", "text"]).select(
            "client_id", "id"
        )
    )
    shared_name_ids = client_name_ids.filter("client_id != id").select("id").distinct()
    pairs = checkpoint(
        find_similar_texts(distinct_names, max_edits).union(
            shared_name_ids.select("id", "id", F.lit(0))
        )
    )
    for side in ("a", "b"):
        pairs = expand_to_members(
            pairs, client_name_ids.toDF(side, f"id_{side}"), f"id_{side}"
        )
    return pairs.filter("distance > 0 OR a < b").select(
        F.least("a", "b").alias("client_id_a"),
        F.greatest("a", "b").alias("client_id_b"),
        "distance",
    )
