"""Predict client churn, defined as placing no order in the coming year."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.plans.orders import get_billable_orders
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

# Aggregates over the ``age`` in days of a client's prior orders. Values are log-scaled and rounded
# to one decimal so that similar clients can be grouped into one weighted training row.
FEATURES = {
    "idle": "min(age)",
    "tenure": "max(age)",
    "last_year": "count_if(age <= 365)",
    "last_two_years": "count_if(age <= 730)",
}


def predict_client_churn(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Predict the probability of churn in ``year`` for each client with an earlier order.

    Trains a logistic regression on the previous year's snapshots and outcomes, so no data from
    ``year`` onwards leaks into the model. ``churned`` is the actual outcome. Rejected orders are
    excluded.
    """
    snapshots = checkpoint(
        _build_client_snapshots(open_tables(spark, source), [year - 1, year])
    )
    probability = _fit_churn_model(snapshots.filter(F.col("year") < year)).alias(
        "churn_probability"
    )
    return snapshots.filter(F.col("year") == year).select(
        "client_id", "churned", probability
    )


def _build_client_snapshots(tables: Tables, years: list[int]) -> DataFrame:
    """Build start-of-year features and the ``churned`` label for each existing client and year."""
    age = F.datediff(F.make_date("year", F.lit(1), F.lit(1)), "order_date")
    orders = get_billable_orders(tables).withColumn("year", F.explode(F.lit(years)))
    return (
        orders.withColumn("age", F.when(age > 0, age))
        .groupBy("client_id", "year")
        .agg(
            F.every(F.year("order_date") != F.col("year")).alias("churned"),
            *(
                F.round(F.log1p(F.expr(sql)), 1).alias(name)
                for name, sql in FEATURES.items()
            ),
        )
        .filter("idle IS NOT NULL")
        .join(tables["client"], "client_id", "left_semi")
    )


def _fit_churn_model(train_df: DataFrame) -> Column:
    """Return the fitted probability expression, or a smoothed base rate if a class is missing."""
    weighted_df = train_df.groupBy(
        *FEATURES, F.col("churned").cast("double").alias("label")
    ).count()
    weighted_df = checkpoint(weighted_df)
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    num_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (num_examples + 2))
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(
        weightCol="count", regParam=5 / num_examples, tol=1e-4
    ).fit(examples)
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms) - model.intercept))
