"""Models trained on sales data: forecasting, recommendation, segmentation and anomaly detection."""

from tallyard.plans.learning.anomalies import detect_unusual_orders
from tallyard.plans.learning.categories import suggest_product_category
from tallyard.plans.learning.churn import predict_client_churn
from tallyard.plans.learning.delivery import predict_late_delivery
from tallyard.plans.learning.demand import forecast_category_demand
from tallyard.plans.learning.recommendations import recommend_products
from tallyard.plans.learning.rejections import group_rejection_reasons
from tallyard.plans.learning.segments import segment_clients

__all__ = [
    "detect_unusual_orders",
    "forecast_category_demand",
    "group_rejection_reasons",
    "predict_client_churn",
    "predict_late_delivery",
    "recommend_products",
    "segment_clients",
    "suggest_product_category",
]
