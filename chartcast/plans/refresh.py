"""Keep the training songs as a stored table, and bring it up to date when a chart week arrives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.functions.dates import STUDY_END, STUDY_START
from chartcast.operators.charts import SONG_KEY, filter_chart_weeks, song_features_base, with_week
from chartcast.operators.common import first_per_group
from chartcast.plans.text import posts_of, remaining_posts_of, tweet_shares_of
from chartcast.session import exists, materialise, stored, work_path
from chartcast.sources.tables import Tables


def training_songs(spark: SparkSession, root: str, chart: DataFrame) -> DataFrame:
    """Chart facts, audio features and post sentiment of the songs in ``chart``.

    Every value depends only on the chart rows, audio rows and posts of the same ``song_id``,
    so the rows of some songs can be computed without the others.
    """
    t = Tables(spark, root)
    base = stored(song_features_base(chart, t.audio_features))
    remaining = remaining_posts_of(base, posts_of(spark, root), t.language_samples)
    return base.join(tweet_shares_of(base, remaining, t.sentiment_lexicon), "song_id")


def stored_songs(spark: SparkSession, store_path: str) -> DataFrame:
    """The latest row of every song. Each refresh adds the rows that it changes and rewrites none."""
    rows = spark.read.parquet(store_path)
    return first_per_group(rows, SONG_KEY, [F.desc("refresh")]).drop("refresh")


def changed_songs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that differ from ``before`` in any column, with ``change``: added or changed."""
    values = [column for column in after.columns if column not in SONG_KEY]
    old = before.select(*SONG_KEY, F.struct(*values).alias("_old"))
    compared = after.join(old, SONG_KEY, "left").filter(~F.col("_old").eqNullSafe(F.struct(*values)))
    return compared.select(*SONG_KEY, F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"), *values)


def add_week(spark: SparkSession, root: str, week: dt.date, store_path: str) -> DataFrame:
    """Recompute the songs that entries of ``week`` name, and store and return those that change.

    Reads the chart rows and posts of these songs only. The order in which weeks arrive does
    not matter, and a week that arrives again changes nothing.
    """
    chart = Tables(spark, root).chart_entries
    touched = with_week(chart).filter(F.col("week") == F.lit(week)).select("song_id").distinct()
    before = stored_songs(spark, store_path).join(touched, "song_id", "left_semi")
    after = training_songs(spark, root, chart.join(touched, "song_id", "left_semi"))
    changes = materialise(changed_songs(before, after))
    latest = spark.read.parquet(store_path).agg(F.max("refresh")).first()[0] or 0
    changes.drop("change").withColumn("refresh", F.lit(latest + 1)).write.mode("append").parquet(store_path)
    return changes


def refresh_training_songs(
    spark: SparkSession, root: str, week: dt.date | None = None, store_path: str | None = None
) -> DataFrame:
    """The songs that a chart week adds to the stored training songs, or changes there.

    The latest week of the study range arrives by default. Where there is no stored table yet,
    it is first built from all other weeks.
    """
    chart = Tables(spark, root).chart_entries
    week = week or filter_chart_weeks(chart, STUDY_START, STUDY_END).agg(F.max("week")).first()[0]
    store_path = store_path or work_path(spark, "training_songs")
    if not exists(spark, store_path):
        others = with_week(chart).filter(~F.col("week").eqNullSafe(F.lit(week))).select(chart.columns)
        training_songs(spark, root, others).withColumn("refresh", F.lit(0)).write.parquet(store_path)
    return add_week(spark, root, week, store_path)
