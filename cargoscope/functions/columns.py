"""Reusable Column expressions for the order-line domain.

Everything here is a JVM-side expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

# Order and ship times are written month/day/year hour:minute without zero padding,
# for example "1/5/2016 9:03".
ORDER_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"

# English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(text: str | Column) -> Column:
    """Parse month/day/year hour:minute text into a TIMESTAMP_NTZ; null when it does not parse."""
    t = col_(text)

    # One pattern decides whether the text is sound; cutting it up needs no further patterns.
    day, time = F.substring_index(t, " ", 1), F.substring_index(t, " ", -1)
    ok = t.rlike(ORDER_TIME_PATTERN)
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.substring_index(day, "/", -1).cast("int"), F.substring_index(day, "/", 1).cast("int"),
            F.substring_index(F.substring_index(day, "/", 2), "/", -1).cast("int"),
            F.substring_index(time, ":", 1).cast("int"), F.substring_index(time, ":", -1).cast("int"), F.lit(0),
        ),
    )


def month_label(ts: str | Column) -> Column:
    """'yyyy-MM' text of a timestamp."""
    return F.date_format(col_(ts), "yyyy-MM")


def weekday_monday0(ts: str | Column) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(col_(ts))


def weekday_name(ts: str | Column) -> Column:
    """English name of the weekday, Monday first."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(col_(ts)) + 1)


def loss_flag(profit: str | Column = "benefit_per_order") -> Column:
    """1 when profit is negative, 0 when zero or positive, null when profit is null."""
    p = col_(profit)
    return F.when(p.isNull(), F.lit(None).cast("bigint")).otherwise((p < 0).cast("bigint"))


def signed_log(x: str | Column) -> Column:
    """sign(x) * ln(1 + |x|): a log that keeps the sign and is defined at 0."""
    c = col_(x)
    return F.signum(c) * F.log1p(F.abs(c))


def inverse_signed_log(z: str | Column) -> Column:
    """sign(z) * (exp(|z|) - 1), the exact inverse of :func:`signed_log`."""
    c = col_(z)
    return F.signum(c) * F.expm1(F.abs(c))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (ANSI-safe)."""
    return F.try_divide(num, den)


def zero_div(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 (metrics convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


ROW_PRINT = ["_print1", "_print2"]


def with_row_print(df: DataFrame) -> DataFrame:
    """Add a 128-bit fingerprint of the whole row, the same for equal rows; nulls count by their place."""
    cols = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    nulls = F.concat(F.lit(""), *[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return df.select("*", *[F.xxhash64(F.lit(name), nulls, *cols).alias(name) for name in ROW_PRINT])
