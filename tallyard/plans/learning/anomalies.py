"""Detect anomalous orders by their deviation from product and client baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.measures import amount, line_revenue, coalesce_zero, safe_divide
from tallyard.operators.ordering import assign_identity
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

LINE_SIGNALS = ["price", "quantity"]
ORDER_SIGNALS = ["value", "promised_days", "delivery_days"]
SIGNALS = [*LINE_SIGNALS, *ORDER_SIGNALS, "credit"]

# Pseudo-count for shrinking product and client statistics towards the global statistics.
PRIOR_ROWS = 10

# Signals are log-scaled, so this floor keeps changes under about 10% below one standard deviation.
MIN_STDDEV = 0.1


def detect_unusual_orders(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Rank all orders by descending anomaly score to find likely data entry errors or abuse.

    The ``_deviation`` columns are absolute z-scores. Price and quantity are scored per product,
    taking the maximum over the order's lines. Order value and promised and actual delivery time
    are scored per client. The exception is ``credit``, which is the log2 ratio of order total to
    credit limit for orders over the limit. ``score`` is the L2 norm of the deviations,
    ``main_signal`` names the largest, and ``unusual`` flags scores above ``threshold``.
    """
    deviation_cols = [f"{signal}_deviation" for signal in SIGNALS]
    score = F.round(F.sqrt(sum(F.col(name) ** 2 for name in deviation_cols)), 6)
    max_position = F.array_position(
        F.array(*deviation_cols), F.greatest(*deviation_cols)
    ).cast("int")
    orders = _order_deviations(open_tables(spark, source)).fillna(0.0, deviation_cols)
    scored = orders.select(
        "order_id",
        "client_id",
        "order_date",
        amount(coalesce_zero("order_total")).alias("order_total"),
        score.alias("score"),
        F.element_at(F.lit(SIGNALS), max_position).alias("main_signal"),
        *deviation_cols,
    )
    scored = scored.withColumns(
        {"unusual": F.col("score") > threshold, "falling": -F.col("score")}
    )
    ranked = assign_identity(scored, ["falling", "order_id"], name="rank").rows
    return ranked.select("rank", *scored.drop("falling").columns)


def _order_deviations(tables: Tables) -> DataFrame:
    """Compute deviations per order, using ``asinh`` as a log scale that accepts values <= 0."""
    prices = tables["product"].select("product_id", "list_price")
    lines = skew_aware_join(tables["order_line"], prices, "product_id").select(
        "order_line_id",
        "order_id",
        "product_id",
        line_revenue().alias("revenue"),
        (F.asinh("unit_price") - F.asinh("list_price")).alias("price"),
        F.asinh("quantity").alias("quantity"),
    )
    max_deviations = [
        F.max(f"{signal}_deviation").alias(f"{signal}_deviation")
        for signal in LINE_SIGNALS
    ]
    per_order = with_z_scores(lines, "product_id", LINE_SIGNALS).groupBy("order_id")
    per_order = per_order.agg(F.sum("revenue").alias("order_total"), *max_deviations)

    credit_limits = tables["client"].select("client_id", "credit_limit")
    orders = skew_aware_join(
        tables["sales_order"].drop("comments"), credit_limits, "client_id"
    )
    # Add 1 to both sides of the ratio so a zero limit is the strictest rather than unlimited.
    credit_limit = F.when(F.col("credit_limit") < 0, 0).otherwise(F.col("credit_limit"))
    credit_ratio = safe_divide(F.col("order_total") + 1, credit_limit + 1)
    orders = orders.join(per_order, "order_id", "left").withColumns(
        {
            "value": F.asinh("order_total"),
            "promised_days": F.asinh(F.datediff("expected_date", "order_date")),
            "delivery_days": F.asinh(F.datediff("delivery_date", "order_date")),
            "credit_deviation": F.when(credit_ratio > 1, F.log2(credit_ratio)),
        }
    )
    return with_z_scores(checkpoint(orders), "client_id", ORDER_SIGNALS)


def with_z_scores(df: DataFrame, group_col: str, signals: Sequence[str]) -> DataFrame:
    """Add ``<signal>_deviation``, each row's absolute leave-one-out z-score within its group.

    Excluding the row stops an outlier from masking itself by inflating the variance. The mean and
    variance of small groups are shrunk towards the global values.
    """
    moments = {
        f"{signal}_{power}": F.when(F.isnotnull(signal), F.col(signal) ** power)
        for signal in signals
        for power in range(3)
    }
    group_sums = checkpoint(
        df.groupBy(group_col).agg(*[F.sum(m).alias(n) for n, m in moments.items()])
    )
    global_sums = group_sums.agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in moments]
    ).first()

    def estimate_moment(signal: str, power: int) -> Column:
        name = f"{signal}_{power}"
        prior = PRIOR_ROWS * global_sums[name] / (global_sums[f"{signal}_0"] or 1)
        return (F.col(name) - moments[name] + prior) / (
            F.col(f"{signal}_0") - 1 + PRIOR_ROWS
        )

    def compute_z_score(signal: str) -> Column:
        mean = estimate_moment(signal, 1)
        variance = F.greatest(
            estimate_moment(signal, 2) - mean * mean, F.lit(MIN_STDDEV**2)
        )
        return F.abs(F.col(signal) - mean) / F.sqrt(variance)

    z_scores = {f"{signal}_deviation": compute_z_score(signal) for signal in signals}
    return (
        skew_aware_join(df, group_sums, group_col).withColumns(z_scores).drop(*moments)
    )
