"""Suggest each product's category with weighted naive Bayes on its text, supplier and price.

The model consists only of counts, so subtracting a product's own label gives the exact
leave-one-out model. This keeps an incorrect label from leaking into its own prediction, without
cross-validation folds or retraining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import safe_divide
from tallyard.functions.text import match_key, words
from tallyard.operators.constraints import add_membership_flag
from tallyard.operators.skew import skew_aware_join
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables

# Bias feature shared by all products. It supplies the class priors, so each gets a suggestion.
COMMON_FEATURE = "any:"

# Shrinkage halves the weight of a feature that occurs in this many products.
SHRINKAGE_PRODUCTS = 2

# Features below the minimum weight are dropped. The cap is below 1 because labels can be wrong.
LEAST_WEIGHT, MOST_WEIGHT = 0.02, 0.9


def suggest_product_category(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a category for every product using a model trained on all other labelled products.

    A product is ``labelled`` if its category exists. A high-confidence suggestion that differs
    from the stored category indicates a mislabelled product.
    """
    tables = open_tables(spark, source)
    products = tables["product"].select(
        "product_id", "category_id", _features().alias("features")
    )
    categories = tables["category"].select("category_id")
    products = checkpoint(
        add_membership_flag(products, "category_id", categories, "labelled")
    )

    label = F.when(F.col("labelled"), F.col("category_id")).alias("label")
    occurrences = products.select(
        "product_id", F.explode("features").alias("feature"), label
    )
    counts = checkpoint(occurrences.groupBy("feature", "label").count())
    feature_labels = occurrences.select(
        "product_id", F.struct("feature", "label").alias("case")
    )
    scores = (
        skew_aware_join(
            feature_labels,
            checkpoint(_compute_feature_evidence(counts)),
            "case",
            "inner",
        )
        .groupBy("product_id", "candidate")
        .agg(F.round(F.sum("evidence"), 9).alias("score"))
    )
    return products.drop("features").join(
        _select_top_category(scores), "product_id", "left"
    )


def _features() -> Column:
    """Build a product's feature array. The product code is excluded because it leaks the label."""
    price_bucket = F.floor(F.log2(F.greatest("list_price", F.lit(0)) + 1))
    attributes = F.array(
        F.lit(COMMON_FEATURE),
        F.concat(F.lit("supplier:"), match_key("supplier")),
        F.concat(F.lit("price:"), price_bucket),
    )
    text = F.concat_ws(" ", "name", "description")
    return F.array_union(F.array_compact(attributes), words(text))


def _compute_feature_evidence(counts: DataFrame) -> DataFrame:
    """Compute leave-one-out evidence for each feature, held-out label and ``candidate`` category.

    Most description words are uninformative, and their noise would outweigh the few predictive
    ones. Each feature is therefore weighted by how much more often two products with that feature
    share a category than two random products do. Arrays and windows hold one entry per category.
    """
    class_sizes = (
        counts.filter(F.col("feature") == COMMON_FEATURE)
        .dropna()
        .select("label", "count")
    )
    num_examples, sum_squares = class_sizes.selectExpr(
        "sum(count)", "sum(pow(count, 2))"
    ).first()
    class_stats = F.struct(F.col("label").alias("candidate"), "count", "size")
    held_out_count = F.col("candidate").eqNullSafe(F.col("own.candidate")).cast("int")
    train_size = F.lit(num_examples) - F.isnotnull("own.candidate").cast("double")
    train_sum_squares = F.lit(sum_squares) - F.coalesce(
        2 * F.col("own.size") - 1, F.lit(0)
    )
    train_counts = (
        skew_aware_join(counts, class_sizes.toDF("label", "size"), "label")
        .groupBy("feature")
        .agg(F.collect_list(class_stats).alias("tallies"))
        .withColumn("own", F.explode("tallies"))
        .select("feature", "own", F.inline("tallies"))
        .withColumn("n", F.col("count") - held_out_count)
        .withColumn("prior", safe_divide(F.col("size") - held_out_count, train_size))
        .filter("candidate IS NOT NULL AND n > 0")
    )

    window = Window.partitionBy("feature", "own")
    n = F.col("n").cast("double")
    prior = F.col("prior")
    support = F.sum(n).over(window)
    baseline = safe_divide(train_sum_squares, train_size * train_size)
    agreement = safe_divide(F.sum(n * (n - 1)).over(window), support * (support - 1))
    excess = agreement - 2 * F.sum(n * prior).over(window) / support + baseline
    shrunk_weight = (
        safe_divide(excess, 1 - baseline) * support / (support + SHRINKAGE_PRODUCTS)
    )

    weight = F.least("weight", F.lit(MOST_WEIGHT))
    is_common = F.col("feature") == COMMON_FEATURE
    evidence = weight * F.log1p(n * weight / (1 - weight) / prior)
    return (
        train_counts.withColumn("weight", shrunk_weight)
        .filter(is_common | (F.col("weight") > LEAST_WEIGHT))
        .select(
            F.struct("feature", F.col("own.candidate").alias("label")).alias("case"),
            "candidate",
            F.when(is_common, F.log(prior)).otherwise(evidence).alias("evidence"),
        )
    )


def _select_top_category(scores: DataFrame) -> DataFrame:
    """Return each product's highest-scoring category and its softmax probability."""
    sort_key = F.struct(-F.col("score"), "candidate")
    predictions = scores.groupBy("product_id").agg(
        F.min_by("candidate", sort_key).alias("suggested_category_id"),
        F.max("score").alias("best"),
        F.collect_list("score").alias("scores"),
    )
    sum_exp = F.expr("aggregate(scores, 0d, (odds, score) -> odds + exp(score - best))")
    return predictions.select(
        "product_id", "suggested_category_id", (1 / sum_exp).alias("confidence")
    )
