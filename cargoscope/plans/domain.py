"""Shared vocabulary of the order-line study: column roles, groupings and targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.functions.columns import loss_flag, parse_order_time

PROFIT = "benefit_per_order"
LATE = "late_delivery_risk"
KEY = "order_item_id"
ORDER_TEXT = "order_date_text"
SEED = 42
TEST_SHARE = 0.2
ALPHA = 0.05

# The key measures profiled throughout the study.
KEY_MEASURES = ["sales", "benefit_per_order", "order_item_discount", "order_item_discount_rate",
                "days_shipment_scheduled", "order_item_quantity"]

# Measures and targets of the correlation study.
CORR_COLUMNS = ["sales", "benefit_per_order", "order_item_discount", "order_item_discount_rate",
                "days_shipment_scheduled", "order_item_quantity", "order_item_product_price",
                "order_item_total", "latitude", "longitude", "late", "loss"]

# Main grouping columns of the rate tables.
RATE_DIMENSIONS = ["shipping_mode", "market", "order_region", "customer_segment", "payment_type"]

# Main categorical columns of the bar charts.
BAR_COLUMNS = ["shipping_mode", "market", "customer_segment", "payment_type", "department_name", "order_region"]


def loss() -> Column:
    return loss_flag(F.col(PROFIT))


def late() -> Column:
    return F.col(LATE)


def order_ts() -> Column:
    return parse_order_time(F.col(ORDER_TEXT))


def checked_order_ts() -> Column:
    """The order time of a line; a text that is no such time fails the job."""
    text = F.coalesce(F.col(ORDER_TEXT), F.lit("null"))
    return F.coalesce(order_ts(), F.raise_error(F.concat(F.lit("not an order time: "), text)))


def distinct_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per line key, with these columns; of copies that differ, the smallest in column order."""
    return df.groupBy(KEY).agg(F.min(F.struct(*columns)).alias("line")).select(KEY, "line.*")
