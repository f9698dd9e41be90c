"""Recommend products that a client has not bought yet.

A product's score is its buyer count times the client's affinity (``taste``) for its category: the
client's share of purchases in that category relative to the global share. All clients therefore
rank products within a category identically, and a client's top products are near the top of the
overall best-seller list or that of a category they buy from. Scoring only these candidates gives
exactly the same result as scoring every product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.operators.frames import union_all
from tallyard.operators.ordering import RunningTotal, with_window_measures
from tallyard.operators.skew import (
    skew_aware_join,
    materialize_for_stats,
    reduce_groups,
    estimate_task_count,
)
from tallyard.plans.orders import get_billable_orders, get_enriched_order_lines
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import checkpoint, stage
from tallyard.sources.tables import Source, Tables, open_tables

# Pseudo-count of purchases for smoothing a client's affinities towards the global category mix.
PRIOR_PRODUCTS = 5.0

# Page size for splitting candidate lists across tasks when a client has very many purchases.
PAGE = 1024


def recommend_products(
    spark: SparkSession, source: Source, learn_before: str = "2024-07-01", k: int = 10
) -> DataFrame:
    """Return the top ``k`` new products for each client with a purchase before ``learn_before``.

    Only products bought by other clients before that date are candidates. Ties are broken by the
    lowest product id.
    """
    purchases = checkpoint(_get_purchases(open_tables(spark, source), learn_before))
    buyer_counts = purchases.groupBy("product_id", "category_id").agg(
        F.count("*").alias("buyers")
    )
    buyer_counts = checkpoint(buyer_counts)
    affinities = checkpoint(_compute_category_affinities(purchases, buyer_counts))
    candidates = _lookup_ranked_products(
        _get_candidate_ranks(affinities, k), _rank_best_sellers(buyer_counts)
    ).select(
        "client_id", "product_id", (F.col("buyers") * F.col("taste")).alias("score")
    )
    products = union_all([candidates, purchases.drop("category_id")])
    # Each purchase yields its own row and one candidate in each of two lists; each list adds ``k``.
    growth = 3 + 2 * k / (affinities.agg(F.avg("owned")).first()[0] or 1)
    return reduce_groups(
        products,
        ["client_id"],
        lambda df: _select_top_recommendations(df, k),
        like=purchases,
        growth=growth,
    )


def _select_top_recommendations(products: DataFrame, k: int) -> DataFrame:
    """Return each client's top ``k`` products, excluding purchases (marked by a null score)."""
    # A single aggregation deduplicates candidates from both lists and flags purchased products.
    candidates = (
        products.groupBy("client_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter("NOT is_owned")
    )
    # Spark applies the rank limit before the shuffle, avoiding a shuffle of all candidates.
    window = Window.partitionBy("client_id").orderBy(F.desc("score"), "product_id")
    ranked = candidates.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= k).select(
        "client_id", "rank", "product_id", "score"
    )


def _get_purchases(tables: Tables, before: str) -> DataFrame:
    """Return distinct ``client_id, product_id, category_id`` purchases before the given date."""
    orders = get_billable_orders(tables).filter(
        F.col("order_date") < F.lit(before).cast("date")
    )
    clients = tables["client"].select("client_id")
    orders = orders.select("order_id", "client_id")
    orders = skew_aware_join(orders, clients, "client_id", "left_semi", bounded=True)
    lines = get_enriched_order_lines(tables, orders).filter("quantity > 0")
    purchases = lines.select("client_id", "product_id", "category_id")
    # Stage large inputs so that hot key detection does not recompute the joins.
    purchases = stage(purchases) if estimate_task_count(purchases) else purchases
    return reduce_groups(
        purchases, ["client_id", "product_id"], lambda df: df.distinct()
    )


def _rank_best_sellers(buyer_counts: DataFrame) -> DataFrame:
    """Rank products by buyer count, per category (list ``[category_id]``) and overall (``[]``)."""
    entries = buyer_counts.selectExpr(
        "*", "-buyers AS falling", "explode(array(array(category_id), array())) AS list"
    )
    ranked = with_window_measures(
        entries, ["list"], ["falling", "product_id"], place=RunningTotal(F.lit(1))
    )
    return checkpoint(ranked.select("list", "place", "product_id", "buyers"))


def _compute_category_affinities(
    purchases: DataFrame, buyer_counts: DataFrame
) -> DataFrame:
    """Compute affinity (``taste``) and purchased product count (``owned``) per client and list.

    The overall list uses the affinity of a category in which the client has no purchases.
    """
    total = buyer_counts.agg(F.sum("buyers")).scalar()
    shares = buyer_counts.groupBy("category_id").agg(
        (F.sum("buyers") / total).alias("usual_share")
    )
    keys = ["client_id", "category_id"]
    count = F.count("*").alias("owned")
    by_category = reduce_groups(purchases, keys, lambda df: df.groupBy(keys).agg(count))
    by_category = checkpoint(
        skew_aware_join(by_category, materialize_for_stats(shares), "category_id")
    )
    by_client = by_category.groupBy("client_id").agg(F.sum("owned").alias("all_owned"))

    smoothed_total = F.col("all_owned") + PRIOR_PRODUCTS
    scaled_count = F.col("owned") / F.col("usual_share") + PRIOR_PRODUCTS
    overall = by_client.select(
        "client_id", F.array(), "all_owned", PRIOR_PRODUCTS / smoothed_total
    )
    return (
        skew_aware_join(by_category, by_client, "client_id", bounded=True)
        .select(
            "client_id", F.array("category_id"), "owned", scaled_count / smoothed_total
        )
        .union(overall)
        .toDF("client_id", "list", "owned", "taste")
    )


def _get_candidate_ranks(affinities: DataFrame, k: int) -> DataFrame:
    """Generate enough top ranks per client and list to cover ``k`` unpurchased products."""
    max_rank = f"owned + {k}"
    num_partitions = estimate_task_count(
        affinities, growth=k
    ) or get_shuffle_partitions(affinities.sparkSession)
    return (
        affinities.withColumn(
            "page", F.expr(f"explode(sequence(1L, {max_rank}, {PAGE}))")
        )
        .repartition(num_partitions, "client_id", "page")
        .withColumn(
            "place",
            F.expr(f"explode(sequence(page, least(page + {PAGE - 1}, {max_rank})))"),
        )
        .select("client_id", "list", "page", "place", "taste")
    )


def _lookup_ranked_products(ranks: DataFrame, best_sellers: DataFrame) -> DataFrame:
    """Join ranks to products. Nearly all are on first pages, which can usually be broadcast."""
    join_keys = ["list", "place"]
    is_first_page = F.col("place") <= PAGE
    first_page = skew_aware_join(
        ranks.filter("page = 1"),
        materialize_for_stats(best_sellers.filter(is_first_page)),
        join_keys,
        "inner",
        bounded=True,
    )
    later_pages = skew_aware_join(
        ranks.filter("page > 1"),
        best_sellers.filter(~is_first_page),
        join_keys,
        "inner",
        bounded=True,
    )
    return first_page.unionByName(later_pages)
