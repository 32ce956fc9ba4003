"""Reading the text tables and keeping small intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.session import ship_package, work_path

# White space between words: the ASCII space and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\v\f\r"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result survives lost executors, is computed once however often it is used, and
    has a known size, so that Spark itself decides whether a join may broadcast it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body(value)``.

    Spark may copy a column's expression into each place that refers to it, also into the
    body of a higher-order function, where it would run again for every array element.
    """
    return F.transform(F.array(value), body)[0]
