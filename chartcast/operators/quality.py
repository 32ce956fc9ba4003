"""Data-quality reports: table profiles and missing-value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position (1-based), Spark type name and the table's row count."""
    columns = spark.createDataFrame(
        [
            (name, field.name, pos, field.dataType.simpleString())
            for name, df in tables.items()
            for pos, field in enumerate(df.schema.fields, start=1)
        ],
        "table_name string, column_name string, position int, data_type string",
    )
    counts = None
    for name, df in tables.items():
        one = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        counts = one if counts is None else counts.unionByName(one)
    # One row per table.
    return columns.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "position", "data_type", "n_rows"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows that are null (or NaN for floating columns) and all rows, in one pass."""
    aggs = []
    for field in df.schema.fields:
        missing = F.col(field.name).isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(field.name))
        aggs.append(F.count_if(missing).alias(field.name))
    wide = df.agg(F.count(F.lit(1)).alias("_n_rows"), *aggs)
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in df.schema.fields)
    return wide.selectExpr(f"stack({len(df.schema.fields)}, {pairs}) AS (column_name, n_null)", "_n_rows AS n_rows")


def null_counts_sql(table: str, schema: T.StructType) -> str:
    """Reference SQL (DuckDB) counting missing values per column of ``table``."""
    parts = []
    for f in schema.fields:
        cond = f'"{f.name}" IS NULL'
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond += f' OR isnan("{f.name}")'
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {cond}) AS n_null, count(*) AS n_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)
