"""Hand corrections of any cell of a table, given as rows of key, column, new value and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def correctable(df: DataFrame) -> dict[str, str]:
    """Columns that a text can be read into, with their types."""
    nested = (T.ArrayType, T.MapType, T.StructType, T.VariantType)
    return {field.name: field.dataType.simpleString() for field in df.schema.fields if not isinstance(field.dataType, nested)}


def judged_corrections(df: DataFrame, key: str, corrections: DataFrame) -> DataFrame:
    """Add to ``corrections`` the ``reason`` why each does not count, null for those that do.

    A correction needs a column that ``df`` has and a ``value`` that reads as its type. Of the
    usable ones for one cell the latest counts, among equally late ones that with the greatest text.
    """
    types = correctable(df)
    reads = F.lit(False)
    for kind in sorted(set(types.values())):
        names = [name for name, other in types.items() if other == kind]
        reads = F.when(F.col("column").isin(names), F.col("value").try_cast(kind).isNotNull()).otherwise(reads)
    problem = (
        F.when(F.col(key).isNull(), "no key").when(~F.coalesce(F.col("column").isin(list(types)), F.lit(False)), "unknown column")
        .when(F.col("value").isNull(), "no value").when(~reads, "unreadable value")
    )
    cell = Window.partitionBy(key, "column", F.isnull("reason")).orderBy(F.desc_nulls_last("corrected_at"), F.desc("value"))
    ranked = corrections.select(key, "column", "value", "corrected_at").distinct().withColumn("reason", problem).withColumn("_n", F.row_number().over(cell))
    return ranked.withColumn("reason", F.coalesce("reason", F.when(F.col("_n") > 1, "overruled"))).drop("_n")


def corrected_cells(df: DataFrame, key: str, judged: DataFrame) -> DataFrame:
    """``df`` with the corrections that count, and ``corrected``: the columns set in each row, by name.

    Corrections come to one row per key before they are joined, so the table keeps its rows.
    """
    entries = F.collect_list(F.struct("column", "value"))
    fixes = judged.filter("reason is null").groupBy(F.col(key).alias("_key")).agg(F.map_from_entries(entries).alias("_fixes"))
    joined = df.join(fixes, F.col(key) == F.col("_key"), "left")

    def cell(name: str, kind: str) -> Column:
        fix = F.element_at("_fixes", F.lit(name))
        return F.when(fix.isNotNull(), fix.try_cast(kind)).otherwise(F.col(name)).alias(name)

    types = correctable(df)
    columns = [cell(name, types[name]) if name in types else F.col(name) for name in df.columns]
    names = F.coalesce(F.array_sort(F.map_keys("_fixes")), F.array().cast("array<string>"))
    return joined.select(*columns, names.alias("corrected"))
