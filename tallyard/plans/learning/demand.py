"""Forecast a year of monthly demand per category.

Yearly totals are extrapolated with a linear trend and allocated to months by seasonal share.
The full history is used, weighted towards recent years, and months without sales count as 0.
Categories with few order lines have noisy trend and seasonality estimates, so their forecasts are
shrunk towards their share of the pooled forecast for all categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero, safe_divide
from tallyard.plans.orders import get_billable_orders, get_enriched_order_lines
from tallyard.sources.scratch import checkpoint
from tallyard.sources.tables import Source, open_tables

MONTHS = list(range(1, 13))

# Exponential decay factor: the weight of a year relative to the following year.
DECAY = 0.8

# Number of historical order lines at which the category and pooled forecasts have equal weight.
SHRINKAGE_LINES = 10_000

SEASONALITY_ITERATIONS = 50


class DemandModel(NamedTuple):
    """Demand parameters fitted across all categories over the historical ``years``.

    The dot product of the yearly totals and ``trend`` is the annual forecast. A month's units,
    weighted by ``recency``, summed over the years and divided by its ``exposure``, are proportional
    to its seasonal index. ``pooled`` is each month's forecast per recency-weighted unit sold.
    """

    years: list[int]
    trend: list[float]
    recency: list[float]
    exposure: list[float]
    pooled: list[float]


def forecast_category_demand(
    spark: SparkSession, source: Source, year: int = 2024
) -> DataFrame:
    """Return forecast and actual units per category for each month of ``year``.

    The forecast uses the full history before ``year`` and no later data. Rejected orders are
    excluded.
    """
    tables = open_tables(spark, source)
    orders = get_billable_orders(tables).filter(F.col("order_date") <= f"{year}-12-31")
    demand = checkpoint(
        get_enriched_order_lines(tables, orders.select("order_id", "order_date"))
        .groupBy(
            "category_id",
            F.year("order_date").alias("y"),
            F.month("order_date").alias("m"),
        )
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
    )
    units = F.greatest("units", F.lit(0))
    is_train = F.col("y") < year
    history = (
        demand.filter(is_train)
        .groupBy("y", "m")
        .agg(F.sum(units), F.sum("lines"))
        .collect()
    )
    model = _fit_demand_model(history or [(year - 1, 1, 0, 1)], year)

    def lookup_by_year(values: list[float]) -> Column:
        return F.try_element_at(
            F.map_from_arrays(F.lit(model.years), F.lit(values)), "y"
        )

    by_month = demand.groupBy("category_id", "m").agg(
        F.sum(F.when(~is_train, F.col("units"))).alias("actual"),
        F.sum(units * lookup_by_year(model.recency)).alias("past_units"),
        F.sum(F.when(is_train, F.col("lines"))).alias("past_lines"),
        F.sum(units * lookup_by_year(model.trend)).alias("trend"),
    )
    grid = tables["category"].select("category_id", F.explode(F.lit(MONTHS)).alias("m"))
    return _with_forecast(
        grid.join(by_month, ["category_id", "m"], "left"), model
    ).select(
        "category_id",
        F.make_date(F.lit(year), "m", F.lit(1)).alias("month"),
        coalesce_zero("actual").alias("actual_units"),
        "forecast_units",
    )


def _fit_demand_model(history: Sequence[Row], year: int) -> DemandModel:
    """Fit yearly levels, seasonality and a trend to rows of ``year, month, units, lines``.

    Only months before the first sale are treated as missing rather than 0. The trend also weights
    each year by its line count, so a few misdated orders are not mistaken for a year of low sales.
    """
    years = sorted({row[0] for row in history})
    units, lines = np.zeros((2, len(years), len(MONTHS)))
    for y, m, *totals in history:
        units[years.index(y), m - 1], lines[years.index(y), m - 1] = totals
    is_observed = lines.cumsum().reshape(lines.shape) > 0
    recency = DECAY ** (years[-1] - np.array(years, float))

    seasonality = np.full(len(MONTHS), 1 / len(MONTHS))
    for _ in range(SEASONALITY_ITERATIONS):
        levels = _divide_or_zero(units.sum(axis=1), is_observed @ seasonality)
        exposure = (recency * levels) @ is_observed
        rates = _divide_or_zero(recency @ units, exposure)
        if rates.any():
            rates[exposure == 0] = rates[exposure > 0].mean()
            seasonality = rates / rates.sum()

    weights = recency * lines.sum(axis=1)
    weights /= weights.sum()
    year_offsets = np.array(years) - weights @ years
    # Floor the variance, since a slope cannot be estimated from a single year of data.
    slope = (year - weights @ years) / max(weights @ year_offsets**2, 0.2)
    trend = _divide_or_zero(
        weights * (1 + slope * year_offsets), is_observed @ seasonality
    )
    pooled = (
        seasonality
        * max(trend @ units.sum(axis=1), 0)
        / (recency @ units.sum(axis=1) or 1)
    )
    return DemandModel(
        years, *(values.tolist() for values in (trend, recency, exposure, pooled))
    )


def _divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _with_forecast(grid: DataFrame, model: DemandModel) -> DataFrame:
    window = Window.partitionBy("category_id")
    rate = safe_divide(
        coalesce_zero("past_units"), F.element_at(F.lit(model.exposure), F.col("m"))
    )
    grid = grid.withColumn("rate", F.coalesce(rate, F.avg(rate).over(window)))
    sum_cols = ("past_units", "past_lines", "trend", "rate")
    units, lines, trend, total_rate = (
        F.sum(column).over(window) for column in sum_cols
    )
    unpooled = F.greatest(trend, F.lit(0.0)) * safe_divide("rate", total_rate)
    pooled = units * F.element_at(F.lit(model.pooled), F.col("m"))
    weight = lines / (lines + SHRINKAGE_LINES)
    return grid.withColumn(
        "forecast_units", coalesce_zero(weight * unpooled + (1 - weight) * pooled)
    )
