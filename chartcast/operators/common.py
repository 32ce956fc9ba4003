"""Small DataFrame idioms shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order``.

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit`` before the
    shuffle, so a hot key is reduced map-side to one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per ``keys`` in ``order`` and number them from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def dense_index(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Number rows 0..n-1 in a total ``order`` without pulling all rows into one task.

    The rows are range-partitioned and sorted; each partition's rows get consecutive
    ids from ``monotonically_increasing_id``, and a per-partition offset (one small row
    per partition) turns them into dense positions. The sorted data is checkpointed so
    that both passes see the same partitioning.
    """
    from chartcast.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    with_part = sorted_df.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    # One row per partition: small by construction.
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx")).cast("bigint"))
        .drop("_mid", "_part", "_idx", "_offset")
    )


def lower_trim(c: Column) -> Column:
    """Lower-case (full Unicode) and strip surrounding white space: the loose match key."""
    return F.regexp_replace(F.lower(c), r"(?U)^\s+|(?<!\s)\s+$", "")
