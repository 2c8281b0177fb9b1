"""Moment statistics as aggregate expressions.

Spark's ``skewness`` and ``kurtosis`` are the population ratios g1 and excess g2.
Profiles and tests use the sample-adjusted forms

    G1 = g1 * sqrt(n (n - 1)) / (n - 2)
    G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3))

which are null where undefined (too few values or zero variance).
"""

from __future__ import annotations

from pyspark.sql import Column
import pyspark.sql.functions as F


def adjusted_skewness(x: Column) -> Column:
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return F.when((n > 2) & (F.stddev_pop(x) > 0),
                  g1 * F.sqrt(n * (n - 1)) / (n - 2))


def adjusted_kurtosis(x: Column) -> Column:
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    return F.when((n > 3) & (F.stddev_pop(x) > 0),
                  ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def population_skewness(x: Column) -> Column:
    return F.when(F.stddev_pop(x) > 0, F.skewness(x))


def population_excess_kurtosis(x: Column) -> Column:
    return F.when(F.stddev_pop(x) > 0, F.kurtosis(x))
