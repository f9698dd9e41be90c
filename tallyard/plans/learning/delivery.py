"""Predict late deliveries using only features available when the order is placed."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.contacts import clean_country
from tallyard.operators.skew import skew_aware_join
from tallyard.plans.orders import filter_orders_by_status
from tallyard.schema import DELIVERED
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, Tables, open_tables

FEATURES = ["country", "month", "promised_weeks", "promised_in_the_past"]
NUM_HASHED_FEATURES = 1 << 12

# Cap promised lead times: longer ones are equally low-risk, and year typos would distort the fit.
MAX_PROMISED_DAYS = 60


def predict_late_delivery(
    spark: SparkSession, source: Source, learn_before: str = "2024-01-01"
) -> DataFrame:
    """Train on deliveries ordered before ``learn_before`` and predict lateness for the rest.

    The model is a logistic regression on promised lead time, order month and client country.
    """
    deliveries = _build_labeled_deliveries(open_tables(spark, source))
    is_train = F.col("order_date") < F.lit(learn_before).cast("date")
    scored = score_lateness(deliveries.filter(is_train), deliveries.filter(~is_train))
    return scored.select("order_id", "late", "late_probability")


def _build_labeled_deliveries(tables: Tables) -> DataFrame:
    delivered = filter_orders_by_status(tables, [DELIVERED]).filter(
        "delivery_date IS NOT NULL"
    )
    is_late = F.col("delivery_date") > F.col("expected_date")
    return with_features(delivered, tables["client"]).withColumn("late", is_late)


def with_features(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the model's feature columns to orders, regardless of delivery status."""
    countries = clients.select(
        "client_id", F.lower(clean_country("country")).alias("country")
    )
    lead_days = F.datediff("expected_date", "order_date")
    return skew_aware_join(orders, countries, "client_id").withColumns(
        {
            "month": F.month("order_date").cast("string"),
            "promised_weeks": F.least(
                F.greatest(lead_days, F.lit(0)), F.lit(MAX_PROMISED_DAYS)
            )
            / 7,
            "promised_in_the_past": (lead_days < 0).cast("double"),
        }
    )


def score_lateness(train_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit a model to the ``late`` label of ``train_df`` and add ``late_probability`` to ``orders``.

    Examples with the same features and label are pre-aggregated, so the optimiser iterates over
    a few weighted rows rather than the full training set.
    """
    weighted_df = train_df.groupBy(
        *FEATURES, F.col("late").cast("double").alias("label")
    ).count()
    weighted_df = checkpoint(weighted_df)
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    num_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        return orders.withColumn(
            "late_probability",
            F.lit((label_counts.get(1.0, 0) + 1) / (num_examples + 2)),
        )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1 / num_examples, standardization=False, tol=1e-4
    )
    scored = Pipeline(stages=[hasher, regression]).fit(weighted_df).transform(orders)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*orders.columns, probability.alias("late_probability"))
