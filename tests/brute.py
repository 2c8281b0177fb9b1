"""Independent pandas/NumPy versions of the order-time design and fits, used as test oracles."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

NUMERIC = ["order_item_product_price", "order_item_quantity", "order_item_discount_rate", "order_month",
           "order_weekday"]
GROUPS = ["shipping_mode", "market", "customer_segment", "payment_type", "category_group"]


def load(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_dir, "order_lines.parquet"))
    ts = pd.to_datetime(df["order_date_text"], format="%m/%d/%Y %H:%M")
    df["order_month"] = ts.dt.month
    df["order_weekday"] = ts.dt.weekday
    df["order_ts"] = ts
    counts = df["category_name"].value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    keep = {k for k, _ in top}
    df["category_group"] = np.where(df["category_name"].isin(keep), df["category_name"], "Other")
    df["loss"] = (df["benefit_per_order"] < 0).astype(int)
    return df


def design(df: pd.DataFrame, numeric=NUMERIC, groups=GROUPS, zscore: bool = False, const: bool = True):
    cols, names = [], []
    if const:
        cols.append(np.ones(len(df)))
        names.append("const")
    for c in numeric:
        x = df[c].astype(float).to_numpy()
        if zscore:
            x = (x - x.mean()) / x.std()
        cols.append(x)
        names.append(c)
    for g in groups:
        counts = df[g].value_counts()
        ref = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        for lvl in sorted(counts.index):
            if lvl != ref:
                cols.append((df[g] == lvl).astype(float).to_numpy())
                names.append(f"{g}={lvl}")
    return np.column_stack(cols), names


def newton_logistic(x: np.ndarray, y: np.ndarray, l2: float = 0.0, penalise_first: bool = False,
                    iters: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Minimise l2/2 |b[1:]|^2 + sum logloss with an intercept in column 0; returns (b, Hessian)."""
    b = np.zeros(x.shape[1])
    pen = np.full(x.shape[1], l2)
    if not penalise_first:
        pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ b)))
        g = x.T @ (p - y) + pen * b
        h = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pen)
        step = np.linalg.solve(h, g)
        b -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, h
