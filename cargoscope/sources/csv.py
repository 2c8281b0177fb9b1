"""CSV export for the dashboard and read-back checks.

The writer keeps labels verbatim: Spark's CSV writer trims leading and trailing
white space by default, which would silently change padded labels, so both trim
options are switched off.  Quotes are doubled (RFC 4180) and lines end in LF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.types import StringType, StructField, StructType
import pyspark.sql.functions as F

from cargoscope.functions.columns import ROW_PRINT, with_row_print

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
# An empty string is written as "" (quoted) and a null as nothing, so the two stay apart.
# On read, an unquoted empty field is already null; the null token is set to a control
# character that never occurs in the export so that a quoted empty field stays "".
# Labels may hold line breaks, so a file is read by one task; files of bounded length spread the read.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "maxRecordsPerFile": "250000"}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\u0000"}

# Tokens by which the source system marks a missing value; case and spaces count.
NULL_TOKENS = ["NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN",
               "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]


def sink_csv(df: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV folder (one part file per task)."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`sink_csv` with a declared schema; fail on malformed rows."""
    return (spark.read.options(**READ_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def import_export(spark: SparkSession, path: str, schema: StructType, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a headed CSV export as the source system delivers it, with the declared schema.

    Empty fields and the tokens in ``NULL_TOKENS`` are null in every column.  A missing file, a
    header with other names or a field that does not fit its column's type is an error.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = (spark.read.options(**{**READ_OPTIONS, "encoding": encoding}).option("multiLine", "true")
           .option("mode", "FAILFAST").option("enforceSchema", "false").schema(text).csv(path))

    def typed(field: StructField) -> Column:
        name = "`" + field.name.replace("`", "``") + "`"
        value = F.when(~F.col(name).isin("", *NULL_TOKENS), F.col(name))
        if field.dataType == StringType():
            return value.alias(field.name)
        misfit = F.raise_error(F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), value))
        parsed = value.try_cast(field.dataType)
        return F.when(value.isNotNull(), F.coalesce(parsed, misfit)).alias(field.name)

    return raw.select(*[typed(f) for f in schema.fields])


def multiset_mismatch(a: DataFrame, b: DataFrame, rel: float = 1e-7, abs_tol: float = 1e-9) -> int:
    """Rows of either side without an equal partner on the other, as multisets.

    Integers and strings compare exactly, null only equals null.  Rows without an exact
    partner are numbered in the order of their doubles within the rows that agree on everything
    else; rows of the same number are partners when all doubles are within the tolerance.  So
    each row has one partner at most, and a changed table never passes.
    """
    # Only fingerprints are shuffled; whole rows follow where the two sides differ.
    sides = [with_row_print(side) for side in (a, b)]
    odd = (sides[0].select(*ROW_PRINT, F.lit(1).alias("_n")).unionAll(sides[1].select(*ROW_PRINT, F.lit(-1).alias("_n")))
           .groupBy(*ROW_PRINT).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0).select(*ROW_PRINT).cache())
    if odd.isEmpty():
        return 0
    a, b = [side.join(odd, ROW_PRINT, "left_semi").drop(*ROW_PRINT) for side in sides]
    only_a, only_b = a.exceptAll(b), b.exceptAll(a)
    na, nb = only_a.count(), only_b.count()
    if na == 0 or nb == 0:
        return na + nb
    dbl = [f.name for f in a.schema.fields if f.dataType.typeName() in ("double", "float")]
    exact = [c for c in a.columns if c not in dbl]
    place = Window.partitionBy(*[F.col(f"`{c}`") for c in exact] or [F.lit(0)]).orderBy(*[F.col(f"`{c}`") for c in dbl] or [F.lit(0)])
    left = only_a.withColumn("_place", F.row_number().over(place))
    right = only_b.withColumn("_place", F.row_number().over(place))
    right = right.select(*[F.col(f"`{c}`").alias(f"_r_{c}") for c in right.columns])
    cond = [F.col(f"`{c}`").eqNullSafe(F.col(f"`_r_{c}`")) for c in [*exact, "_place"]]
    for c in dbl:
        x, y = F.col(f"`{c}`"), F.col(f"`_r_{c}`")
        close = (F.abs(x - y) <= F.greatest(F.lit(abs_tol), F.lit(rel) * F.greatest(F.abs(x), F.abs(y))))
        cond.append((x.isNull() & y.isNull()) | close)
    return na + nb - 2 * left.join(right, on=cond, how="inner").count()
