"""Readers and writers for the landed tables.

Every table lives at ``{root}/{name}.parquet``; CSV exports of the same tables can be
read with :func:`read_csv_table`, which keeps multi-line quoted text intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartcast.session import ship_package
from chartcast.sources.schemas import SCHEMAS

# Keeps surrounding spaces, and tells missing cells from empty ones.
CSV_FORMAT = {
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N", "escape": '"', "lineSep": "\n",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one root folder: ``Tables(spark, root).tweets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def escaped(text: Column) -> Column:
    """Write backslashes, carriage returns and NUL characters, which CSV readers alter, as backslash pairs."""
    for plain, pair in (("\\", "\\\\"), ("\r", "\\r"), ("\0", "\\0")):
        text = F.replace(text, F.lit(plain), F.lit(pair))
    return text


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    def plain(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\r"), F.lit("\r")), F.lit("\\0"), F.lit("\0"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def text_columns(schema: T.StructType) -> list[str]:
    return [field.name for field in schema.fields if isinstance(field.dataType, T.StringType)]


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files of :func:`write_csv_table`, with every value as it was.

    A leading unnamed index column, as added by dataframe libraries when a sheet was edited
    with them, is dropped when the header has one more column than the schema.
    """
    reader = spark.read.options(header=True, multiLine=True, **CSV_FORMAT)
    columns = list(schema.fields)
    if len(reader.csv(path).columns) == len(columns) + 1:
        columns.insert(0, T.StructField("_index", T.StringType()))
    rows = reader.schema(T.StructType(columns)).csv(path)
    return rows.withColumns({name: unescaped(F.col(name)) for name in text_columns(schema)}).select(schema.fieldNames())


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV; array and struct columns are stored as JSON text."""
    nested = [field.name for field in df.schema.fields if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType))]
    flat = df.withColumns({name: F.to_json(name) for name in nested}) if nested else df
    rows = flat.withColumns({name: escaped(F.col(name)) for name in text_columns(flat.schema)})
    rows.write.mode("overwrite").options(header=True, **CSV_FORMAT).csv(path)
