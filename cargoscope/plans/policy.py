"""Column policy of the order-line export: what is dropped, kept, protected or forbidden.

The lists below name columns of the raw export.  They are the study's decisions,
written out as plain data so that the cleaning job, the validator and the model
guards all read the same policy.
"""

from __future__ import annotations

# Columns dropped by the cleaning job, with the reason for each.
DROP_POLICY = {
    "order_zipcode": "empty",
    "product_description": "empty",
    "product_image": "empty",
    "product_status": "empty",
    "customer_email": "personal",
    "customer_fname": "personal",
    "customer_lname": "personal",
    "customer_password": "personal",
    "customer_street": "personal",
    "category_id": "key",
    "customer_id": "key",
    "department_id": "key",
    "order_customer_id": "key",
    "order_id": "key",
    "order_item_cardprod_id": "key",
    "order_item_id": "key",
    "product_card_id": "key",
    "product_category_id": "key",
    "days_shipping_real": "leaks_late",
    "delivery_status": "leaks_late",
    "shipping_date_text": "leaks_late",
    "order_item_profit_ratio": "leaks_profit",
    "order_profit_per_order": "leaks_profit",
}

# Columns never dropped as a twin of another column.
PROTECTED = ["benefit_per_order", "late_delivery_risk", "sales", "order_item_quantity",
             "days_shipment_scheduled", "order_item_total", "order_item_product_price"]

# Suspected twin columns of the raw export, as (left, right).
TWIN_PAIRS = [
    ("sales_per_customer", "order_item_total"),
    ("order_item_product_price", "product_price"),
    ("order_profit_per_order", "benefit_per_order"),
    ("order_customer_id", "customer_id"),
    ("order_item_cardprod_id", "product_card_id"),
    ("product_category_id", "category_id"),
]

# High-cardinality labels kept as their ten commonest levels plus 'Other'.
GROUPED_COLUMNS = ["category_name", "order_state", "order_country"]

# Columns encoded as one indicator per level (grouped columns use their grouped form).
ONE_HOT_COLUMNS = ["shipping_mode", "market", "customer_segment", "payment_type", "department_name",
                   "order_region"]

# Label columns inspected for leading or trailing white space.
LABEL_COLUMNS = ["payment_type", "delivery_status", "category_name", "customer_city", "customer_country",
                 "customer_segment", "customer_state", "department_name", "market", "order_city",
                 "order_country", "order_region", "order_state", "order_status", "product_name",
                 "shipping_mode"]

# Measures that must stay unscaled after cleaning.
UNSCALED_MEASURES = ["sales", "benefit_per_order", "order_item_discount", "order_item_discount_rate",
                     "order_item_product_price", "order_item_total", "order_item_quantity",
                     "days_shipment_scheduled", "latitude", "longitude"]

# Never a feature of any model: the row key, personal, empty, post-order, leaking or target
# columns, and scheduled days (a twin of shipping mode).  Columns ending in _id are keys.
NEVER_FEATURES = ["row_key", "customer_email", "customer_fname", "customer_lname", "customer_password",
                  "customer_street", "order_zipcode", "product_description", "product_image", "product_status", "order_status",
                  "days_shipping_real", "delivery_status", "shipping_date_text", "order_item_profit_ratio",
                  "order_profit_per_order", "benefit_per_order", "late_delivery_risk", "days_shipment_scheduled"]

# Not features of the loss and profit models: the columns profit is computed from.
PROFIT_SOURCES = ["sales", "order_item_total", "sales_per_customer", "order_item_discount"]

MODELS = ["late", "loss", "profit"]


def feature_allowed(model: str, column: str) -> bool:
    """Whether a column of the export may be a feature of the model."""
    if column.endswith("_id") or column in NEVER_FEATURES:
        return False
    if model in ("loss", "profit") and column in PROFIT_SOURCES:
        return False
    return True


class LeakageError(ValueError):
    """A model fit requested a column that its leakage policy forbids."""


def guard_features(model: str, columns: list[str]) -> None:
    """Refuse a fit whose requested columns include a forbidden one."""
    bad = [c for c in columns if not feature_allowed(model, c)]
    if bad:
        raise LeakageError(f"model {model!r} may not use {bad}")
