"""Segment clients by recency, frequency and monetary value (RFM) with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.plans.orders import aggregate_client_purchases
from tallyard.session import run_in_parallel
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables

MEASURES = ["idle_days", "orders", "revenue"]
SCALED_COLUMNS = [f"scaled_{measure}" for measure in MEASURES]

# Grid cell width in standard deviations. Clients in a cell become one weighted training point.
GRID_CELL_SIZE = 0.05

# k-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4


def segment_clients(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster clients with purchases into ``segments`` groups, numbered by ascending typical spend.

    The three measures are heavy-tailed, so they are log-transformed and standardised first.
    ``idle_days`` is relative to the latest order across all clients. Rejected orders are excluded.
    """
    clients = checkpoint(aggregate_client_purchases(open_tables(spark, source)))
    last_day = clients.agg(F.max(F.unix_date("last_order_date"))).first()[0] or 0
    scaled_df = _log_standardize(
        clients.withColumn("idle_days", last_day - F.unix_date("last_order_date"))
    )

    features = array_to_vector(F.array(*SCALED_COLUMNS))
    grid_cells = checkpoint(
        scaled_df.groupBy(
            [F.floor(F.col(name) / GRID_CELL_SIZE) for name in SCALED_COLUMNS]
        )
        .agg(
            F.count("*").alias("clients"),
            *[F.avg(name).alias(name) for name in SCALED_COLUMNS],
        )
        .select("clients", features.alias("features"))
    )
    if grid_cells.count() < 2:
        return scaled_df.select("client_id", *MEASURES, F.lit(1).alias("segment"))

    model = _fit_best_kmeans(grid_cells, segments, seed)
    centroid_spend = [
        centroid[MEASURES.index("revenue")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    predictions = model.transform(scaled_df.withColumn("features", features))
    return predictions.select("client_id", *MEASURES, segment.alias("segment"))


def _log_standardize(clients: DataFrame) -> DataFrame:
    """Add the log of each measure, scaled to zero mean and unit variance (0 if constant)."""
    log_cols = [F.log1p(F.greatest(measure, F.lit(0))) for measure in MEASURES]
    stats = clients.select(
        [F.array(F.avg(x), F.stddev_pop(x)) for x in log_cols]
    ).first()
    return clients.withColumns(
        {
            name: (log_col - mean) / stddev if stddev else F.lit(0.0)
            for name, log_col, (mean, stddev) in zip(SCALED_COLUMNS, log_cols, stats)
        }
    )


def _fit_best_kmeans(
    grid_cells: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    The grid stays small regardless of client count, so iterations and restarts are cheap.
    """

    def fit(run_seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="clients", seed=run_seed, maxIter=100, tol=0.01
        ).fit(grid_cells)

    models = run_in_parallel(
        grid_cells.sparkSession, fit, range(seed, seed + NUM_RESTARTS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
