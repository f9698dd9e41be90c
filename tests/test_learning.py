"""Check that the models beat simple baselines on held-out data without target leakage."""

import itertools
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard import open_tables
from tallyard.plans import learning
from tallyard.plans.learning import recommendations
from tests.support import connect_duckdb, collect_sorted, get_shuffle_partition_counts


def load_with_overrides(spark, data_dir: str, table: str, **column_exprs: str) -> dict:
    tables = dict(open_tables(spark, data_dir))
    overrides = {name: F.expr(sql) for name, sql in column_exprs.items()}
    return {**tables, table: tables[table].withColumns(overrides)}


@pytest.mark.parametrize("job", learning.__all__)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert getattr(learning, job)(spark, empty).isEmpty()


@pytest.mark.parametrize("job", learning.__all__)
def test_edge_case_input_returns_finite_values(cluster, awkward, job):
    result_df = getattr(learning, job)(cluster, awkward)
    numeric_columns = [
        name for name, dtype in result_df.dtypes if dtype in ("double", "int")
    ]
    rows = collect_sorted(result_df.select(numeric_columns))
    assert rows and all(isfinite(value) for row in rows for value in row)


def test_late_delivery_model_meets_auc_and_calibration_targets(spark, sample):
    predictions = (
        learning.predict_late_delivery(spark, sample).toPandas().sort_values("order_id")
    )
    late = predictions.late.to_numpy()
    ranks = predictions.late_probability.rank().to_numpy()
    auc = (ranks[late].mean() - (late.sum() + 1) / 2) / (~late).sum()
    assert len(predictions) > 1000 and auc >= 0.75
    assert predictions.late_probability.mean() == pytest.approx(late.mean(), abs=0.05)

    delay_holdout_expr = (
        "if(year(order_date) >= 2024, delivery_date + 99, delivery_date)"
    )
    tables = load_with_overrides(
        spark, sample, "sales_order", delivery_date=delay_holdout_expr
    )
    rerun_probabilities = [
        row[2] for row in collect_sorted(learning.predict_late_delivery(spark, tables))
    ]
    assert rerun_probabilities == pytest.approx(
        list(predictions.late_probability), abs=1e-9
    )


def test_late_delivery_model_handles_single_class_training_data(spark, source_of):
    date_pairs = [("2023-01-01", "2023-01-02"), ("2024-01-01", "2024-01-09")]
    orders = [
        {"status": "Entregado", "order_date": o, "delivery_date": d}
        for o, d in date_pairs
    ]
    predictions_df = learning.predict_late_delivery(
        spark, source_of(sales_order=orders)
    )
    assert collect_sorted(predictions_df) == [(2, True, pytest.approx(1 / 3))]


def test_forecast_beats_prior_year_mean_without_leakage(spark, sample):
    prior_year_means = connect_duckdb(sample).sql("""
        SELECT category_id, sum(quantity) / 12
        FROM order_line JOIN sales_order USING (order_id) JOIN product USING (product_id)
        WHERE status <> 'Rechazado' AND year(order_date) = 2023 GROUP BY ALL
    """)
    baseline = dict(prior_year_means.fetchall())
    rows = collect_sorted(learning.forecast_category_demand(spark, sample))
    assert len(rows) == 12 * 12
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - baseline.get(category, 0)) for category, _, actual, _ in rows
    )
    assert error <= 0.8 * baseline_error
    assert {
        forecast for category, _, _, forecast in rows if category not in baseline
    } == {0}

    reject_holdout_expr = "if(year(order_date) < 2024, status, 'Rechazado')"
    tables = load_with_overrides(
        spark, sample, "sales_order", status=reject_holdout_expr
    )
    rerun_rows = collect_sorted(learning.forecast_category_demand(spark, tables))
    assert [row[3] for row in rerun_rows] == pytest.approx([row[3] for row in rows])


def test_forecast_extrapolates_exact_trend_and_seasonality(spark, source_of):
    months = [(year, month) for year in range(2021, 2025) for month in range(1, 13)]
    lines = [
        {"order_id": n, "quantity": (y - 2019) * m}
        for n, (y, m) in enumerate(months, 1)
    ]
    source = source_of(
        category=[{}],
        product=[{}],
        sales_order=[{"order_date": date(year, month, 9)} for year, month in months],
        order_line=lines,
    )
    rows = collect_sorted(learning.forecast_category_demand(spark, source))
    assert [row[2:] for row in rows] == [
        (5 * m, pytest.approx(5 * m)) for m in range(1, 13)
    ]


def load_purchase_splits(data_dir: str) -> tuple[dict, dict, dict]:
    """Return train and holdout products per client, split at 2024-07-01, and product categories."""
    purchases = connect_duckdb(data_dir).sql("""
        SELECT DISTINCT client_id, product_id, category_id, order_date < '2024-07-01'
        FROM order_line JOIN sales_order USING (order_id) JOIN client USING (client_id)
        JOIN product USING (product_id) WHERE quantity > 0 AND status <> 'Rechazado'
    """)
    train = defaultdict(set)
    holdout = defaultdict(set)
    categories = {}
    for client, product, category, is_train in purchases.fetchall():
        (train if is_train else holdout)[client].add(product)
        categories[product] = category
    return train, holdout, categories


def test_recommendations_beat_popularity_baseline(spark, sample):
    train, holdout, _ = load_purchase_splits(sample)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[client].intersection(
                [p for p in best_sellers if p not in purchased][:10]
            )
        )
        for client, purchased in train.items()
    )
    recommended = collect_sorted(learning.recommend_products(spark, sample))
    assert (
        sum(product in holdout[client] for client, _, product, _ in recommended)
        >= 1.1 * baseline_hits
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_recommendations_match_brute_force_scoring(request, cluster, monkeypatch, data):
    monkeypatch.setattr(recommendations, "PAGE", 7)
    data_dir = request.getfixturevalue(data)
    prior = recommendations.PRIOR_PRODUCTS
    train, _, categories = load_purchase_splits(data_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    shares = {
        c: count / category_counts.total() for c, count in category_counts.items()
    }
    expected = []
    for client, purchased in sorted(train.items()):
        client_category_counts = Counter(categories[product] for product in purchased)
        affinity = {
            c: (client_category_counts[c] / share + prior) / (len(purchased) + prior)
            for c, share in shares.items()
        }
        scores = sorted(
            (-buyer_counts[p] * affinity[categories[p]], p)
            for p in buyer_counts
            if p not in purchased
        )
        expected += [
            (client, rank, p, -score) for rank, (score, p) in enumerate(scores[:10], 1)
        ]
    assert collect_sorted(learning.recommend_products(cluster, data_dir)) == expected


def test_recommendations_are_unchanged_with_more_partitions(
    cluster, awkward, monkeypatch, small_tasks
):
    monkeypatch.setattr(recommendations, "PAGE", 7)
    expected = collect_sorted(learning.recommend_products(cluster, awkward))
    small_tasks(open_tables(cluster, awkward)["order_line"])
    recommendations_df = learning.recommend_products(cluster, awkward)
    assert max(get_shuffle_partition_counts(recommendations_df, "client_id")) > 4
    assert collect_sorted(recommendations_df) == expected


def test_segments_are_compact_and_ordered_by_revenue(spark, sample):
    clients = learning.segment_clients(spark, sample).toPandas()
    features = np.log1p(
        clients[["idle_days", "orders", "revenue"]].astype(float).clip(lower=0)
    )
    features, labels = (
        (features - features.mean()) / features.std()
    ).to_numpy(), clients.segment - 1
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.33 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_clients_share_a_segment(spark, source_of):
    source = source_of(
        client=[{}, {}], sales_order=[{"client_id": 1}, {"client_id": 2}]
    )
    assert collect_sorted(learning.segment_clients(spark, source)) == [
        (1, 0, 1, 0, 1),
        (2, 0, 1, 0, 1),
    ]


def test_category_suggestions_are_accurate_without_label_leakage(spark, sample):
    rows = collect_sorted(learning.suggest_product_category(spark, sample))
    matches = [
        stored == suggested for _, stored, labelled, suggested, _ in rows if labelled
    ]
    assert len(matches) > 900 and np.mean(matches) >= 0.8
    assert all(0 < row[-1] <= 1 for row in rows)

    product, _, _, suggested, confidence = rows[0]
    mislabel_expr = f"if(product_id = {product}, 12, category_id)"
    tables = load_with_overrides(
        spark, sample, "product", category_id=mislabel_expr, code="''"
    )
    rerun_rows = collect_sorted(learning.suggest_product_category(spark, tables))
    assert rerun_rows[0] == (product, 12, True, suggested, pytest.approx(confidence))


def test_category_suggestions_are_case_insensitive(spark, sample):
    tables = load_with_overrides(
        spark, sample, "product", name="lower(name)", description="upper(description)"
    )
    original_rows = collect_sorted(learning.suggest_product_category(spark, sample))
    recased_rows = collect_sorted(learning.suggest_product_category(spark, tables))
    assert recased_rows == [
        (*row[:-1], pytest.approx(row[-1])) for row in original_rows
    ]


def test_single_labelled_product_gets_no_suggestion(spark, source_of):
    source = source_of(category=[{}], product=[{}, {"category_id": 9, "name": ""}])
    suggestions = collect_sorted(learning.suggest_product_category(spark, source))
    assert suggestions == [(1, 1, True, None, None), (2, 9, False, 1, 1.0)]


def test_rejection_reasons_are_grouped_across_wording_variants(spark, source_of):
    # These comments are synthetic. Each reason has a distinct order value.
    comments = {
        10: [
            "Límite de crédito superado",
            "crédito superado en 30 días",
            "Supera el límite: crédito",
        ],
        200: ["Llegó la caja rota", "Caja rota y mojada", "3 macetas en una caja rota"],
        3000: [
            "Retraso de 12 días en la entrega",
            "Entrega con retraso",
            "retraso en la entrega!",
        ],
        0: [None, "", "123"],
    }
    rows = [(value, text) for value, texts in comments.items() for text in texts * 40]
    rows.append((7, "Se mudó"))
    source = source_of(
        sales_order=[{"status": "Rechazado", "comments": text} for _, text in rows]
        + [{}],
        order_line=[
            {"order_id": n, "unit_price": value} for n, (value, _) in enumerate(rows, 1)
        ],
    )
    reasons = (
        learning.group_rejection_reasons(spark, source)
        .orderBy("lost_revenue")
        .collect()
    )
    assert [(r.orders, r.lost_revenue) for r in reasons] == [
        (120, 0),
        (1, 7),
        (120, 1200),
        (120, 24_000),
        (120, 360_000),
    ]
    for reason, keyword in zip(
        reasons, ["(no comment)", "(other)", "crédito", "rota", "retraso"]
    ):
        assert keyword in reason.reason


def test_injected_anomalies_are_flagged_with_correct_signal(spark, source_of):
    rng, orders, lines = Random(8), [], []
    for order_id in range(1, 401):
        order_date = date(2024, 1, 1) + timedelta(order_id // 2)
        product = rng.randrange(1, 5)
        expected_date = order_date + timedelta(rng.randrange(3, 9))
        orders.append(
            {
                "order_date": order_date,
                "expected_date": expected_date,
                "client_id": 1 + order_id % 8,
            }
        )
        price = rng.choice([9, 10, 10])
        quantity = product * rng.randrange(2, 6)
        lines.append(
            {
                "order_id": order_id,
                "product_id": product,
                "unit_price": price,
                "quantity": quantity,
            }
        )
    lines[9]["unit_price"], lines[19]["quantity"] = 100, 5000
    orders[29]["expected_date"] -= timedelta(365)
    source = source_of(
        product=[{"list_price": 10}] * 4, sales_order=orders, order_line=lines
    )
    ranked = learning.detect_unusual_orders(spark, source).orderBy("rank").collect()
    assert [order.rank for order in ranked] == list(range(1, 401))
    flagged = {order.order_id: order.main_signal for order in ranked if order.unusual}
    assert flagged == {10: "price", 20: "quantity", 30: "promised_days"}


def make_monthly_sales_source(source_of, units: dict[tuple[int, int], int]) -> str:
    return source_of(
        category=[{}],
        product=[{}],
        sales_order=[{"order_date": date(year, month, 9)} for year, month in units],
        order_line=[
            {"order_id": n, "quantity": quantity}
            for n, quantity in enumerate(units.values(), 1)
        ],
    )


def list_months(years) -> list[tuple[int, int]]:
    return [(year, month) for year in years for month in range(1, 13)]


@pytest.mark.parametrize(
    "units, expected",
    [
        (dict.fromkeys(list_months([2018, 2019, 2020]), 100), [100] * 12),
        (
            {
                (y, m): (y - 2020) * m
                for y, m in list_months([2021, 2022, 2023])
                if m != 8
            },
            [4 * m * (m != 8) for m in range(1, 13)],
        ),
        (
            {(y, m): 10 * m for y, m in list_months([2022, 2023])[8:]},
            range(10, 130, 10),
        ),
        ({(2023, 11): 30, (2023, 12): 50}, [40] * 10 + [30, 50]),
    ],
    ids=["only old years", "closed in August", "began in September", "two months old"],
)
def test_forecast_uses_full_history_including_zero_sales_months(
    spark, source_of, units, expected
):
    rows = collect_sorted(
        learning.forecast_category_demand(
            spark, make_monthly_sales_source(source_of, units)
        )
    )
    assert [row[3] for row in rows] == pytest.approx(list(expected), abs=0.01)


def test_forecast_captures_growth_despite_a_zero_sales_month(spark, source_of):
    units = {
        (y, m): 10 ** (y - 2021)
        for y, m in list_months([2022, 2023])
        if (y, m) != (2023, 8)
    }
    rows = collect_sorted(
        learning.forecast_category_demand(
            spark, make_monthly_sales_source(source_of, units)
        )
    )
    assert rows[0][3] > 100


def test_major_rejection_reason_is_found_among_many_higher_frequency_terms(
    spark, source_of
):
    # These comments are synthetic.
    terms = ["".join(letters) for letters in itertools.product("bcdfghjklmn", repeat=3)]
    rare_reasons = [f"{a}x {b}x" for a, b in zip(terms[:70], terms[70:])]
    comments = [" ".join(terms[:1100])] * 60 + ["Caja rota"] * 40 + rare_reasons * 3
    source = source_of(
        sales_order=[{"status": "Rechazado", "comments": c} for c in comments]
    )
    reasons_df = learning.group_rejection_reasons(spark, source, min_share=0)
    order_counts = dict(reasons_df.select("reason", "orders").collect())
    assert order_counts["caja rota"] == 40 and sorted(order_counts.values()) == [
        3
    ] * 70 + [40, 60]


def test_large_order_with_zero_credit_limit_is_flagged(spark, source_of):
    source = source_of(
        client=[{"credit_limit": limit} for limit in (0, 1, 9000, None)],
        sales_order=[{"client_id": n} for n in range(1, 5)],
        order_line=[{"order_id": n, "unit_price": 9000} for n in range(1, 5)],
    )
    ranked_df = learning.detect_unusual_orders(spark, source).select(
        "rank", "order_id", "unusual"
    )
    assert collect_sorted(ranked_df) == [
        (1, 1, True),
        (2, 2, True),
        (3, 3, False),
        (4, 4, False),
    ]


def test_churn_model_meets_auc_and_calibration_targets_without_leakage(spark, sample):
    predictions = (
        learning.predict_client_churn(spark, sample).toPandas().sort_values("client_id")
    )
    churned = predictions.churned.to_numpy()
    ranks = predictions.churn_probability.rank().to_numpy()
    auc = (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()
    assert len(predictions) >= 500 and auc >= 0.74
    assert predictions.churn_probability.mean() == pytest.approx(
        churned.mean(), abs=0.15
    )

    reject_holdout_expr = "if(year(order_date) < 2024, status, 'Rechazado')"
    tables = load_with_overrides(
        spark, sample, "sales_order", status=reject_holdout_expr
    )
    rerun_df = learning.predict_client_churn(spark, tables)
    assert [row[2] for row in collect_sorted(rerun_df)] == pytest.approx(
        list(predictions.churn_probability)
    )
