"""Ingest jobs: typed, deduplicated tables written so that a rerun never duplicates rows.

Each job has a pure part (a DataFrame transformation that tests can check directly)
and a writer. Writers replace only the partitions present in their input (dynamic
partition overwrite), so replaying the same input leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartcast.operators import catalog as catalog_ops
from chartcast.operators import lyrics as lyric_ops
from chartcast.operators.charts import week_sql, with_week
from chartcast.operators.common import first_per_group
from chartcast.session import exists, materialise, work_path
from chartcast.sources.schemas import TWEETS

CLEAN_CHART_COLUMNS = [
    "chart",
    "week",
    "week_position",
    "song",
    "performer",
    "song_id",
    "instance",
    "last_pos",
    "peak_pos",
    "weeks_on_chart",
]

ENTRY_KEY = ["chart", "week", "week_position"]

CLEAN_CHART_SCHEMA = T.StructType(
    [
        T.StructField("chart", T.StringType()),
        T.StructField("week_position", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("performer", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("instance", T.IntegerType()),
        T.StructField("last_pos", T.IntegerType()),
        T.StructField("peak_pos", T.IntegerType()),
        T.StructField("weeks_on_chart", T.IntegerType()),
        T.StructField("week", T.DateType()),
    ]
)

TWEET_TABLE_SCHEMA = T.StructType(list(TWEETS.fields) + [T.StructField("created_date", T.DateType())])


# --- chart entries ----------------------------------------------------------------------------


def split_chart_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): typed distinct rows with a readable week and a position >= 1,
    and the other rows with their original columns and a reason."""
    weeks = with_week(raw)
    readable = F.col("week").isNotNull()
    positioned = F.coalesce(F.col("week_position") >= 1, F.lit(False))
    clean = (
        weeks.filter(readable & positioned)
        .select(
            "chart",
            "week",
            "week_position",
            "song",
            "performer",
            "song_id",
            "instance",
            F.col("previous_week_position").alias("last_pos"),
            F.col("peak_position").alias("peak_pos"),
            "weeks_on_chart",
        )
        .distinct()
    )
    quarantine = weeks.filter(~(readable & positioned)).select(
        *raw.columns,
        F.when(~readable, F.lit("unreadable week")).otherwise(F.lit("bad position")).alias("reason"),
    )
    return clean, quarantine


def replace_partitions(rows: DataFrame, column: str, table_path: str) -> None:
    """Write ``rows`` in place of the table's partitions that they belong to.

    Rebalancing gathers a partition's rows in few files, and splits those of a very large one.
    """
    writer = rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(table_path)


def write_chart_entries(clean: DataFrame, quarantine: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Merge a batch into the chart table, partitioned by week, and into the quarantined rows.

    A batch may hold only some rows of a week: the others stay. Entries that it holds anew are
    replaced, and quarantined rows that are already there are not added again.
    """
    if exists(clean.sparkSession, table_path):
        stored = read_chart_table(clean.sparkSession, table_path).join(clean.select("week").distinct(), "week", "left_semi")
        clean = materialise(stored.join(clean, ENTRY_KEY, "left_anti").unionByName(clean))
    replace_partitions(clean, "week", table_path)
    if exists(clean.sparkSession, quarantine_path):
        quarantine = quarantine.exceptAll(quarantine.sparkSession.read.schema(quarantine.schema).parquet(quarantine_path))
    quarantine.write.mode("append").parquet(quarantine_path)


def read_chart_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_CHART_SCHEMA).parquet(table_path).select(*CLEAN_CHART_COLUMNS)


def ingest_chart_entries(spark: SparkSession, raw: DataFrame, table_path: str | None = None) -> DataFrame:
    """Run the chart ingest into ``table_path`` (a fresh work folder when omitted); return the table."""
    table_path = table_path or work_path(spark, "chart_entries")
    clean, quarantine = split_chart_entries(raw)
    write_chart_entries(clean, quarantine, table_path, table_path.rstrip("/") + "_quarantine")
    return read_chart_table(spark, table_path)


# --- tweets ---------------------------------------------------------------------------------------


def latest_collection(tweets: DataFrame) -> DataFrame:
    """One row per tweet_id: the latest collection (then most favorites, retweets, greatest text)."""
    return first_per_group(
        tweets,
        ["tweet_id"],
        [
            F.desc_nulls_last("collected_at"),
            F.desc_nulls_last("favorites"),
            F.desc_nulls_last("retweets"),
            F.desc_nulls_last("text"),
            F.desc_nulls_last("username"),
            F.desc_nulls_last("permalink"),
        ],
    )


def touched_dates(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Creation dates that a batch's posts have, or have in the table so far: a later collection may correct them.

    Of the stored posts, only ids are read.
    """
    dates = batch.select(F.to_date("created_at").alias("created_date"))
    if exists(spark, table_path):
        stored = spark.read.schema(TWEET_TABLE_SCHEMA).parquet(table_path).select("tweet_id", "created_date")
        dates = dates.unionByName(stored.join(batch.select("tweet_id").distinct(), "tweet_id", "left_semi").select("created_date"))
    return dates.distinct()


def upsert_tweets(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge a batch of collected posts into the tweet table keyed by tweet_id.

    The table is partitioned by creation date. Only the dates that the batch touches are
    merged (latest collection wins) and rewritten, so the job is an upsert and replaying a
    batch changes nothing. A date that loses its last post keeps one row without an id, which
    readers skip. The merged rows are checkpointed before the partitions they were read from
    are replaced.
    """
    merged = latest_collection(batch.select(*TWEETS.fieldNames()))
    if exists(spark, table_path):
        touched = materialise(touched_dates(spark, batch, table_path))
        affected = read_dated_posts(spark, table_path).join(touched, "created_date", "left_semi")
        merged = latest_collection(affected.select(*merged.columns).unionByName(merged)).withColumn("created_date", F.to_date("created_at"))
        merged = materialise(touched.join(merged, "created_date", "left"))
    else:
        merged = merged.withColumn("created_date", F.to_date("created_at"))
    replace_partitions(merged, "created_date", table_path)


def read_dated_posts(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored posts with their ``created_date``, by which the table is partitioned."""
    return spark.read.schema(TWEET_TABLE_SCHEMA).parquet(table_path).filter("tweet_id is not null")


def read_tweet_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_dated_posts(spark, table_path).select(*TWEETS.fieldNames())


def ingest_tweets(spark: SparkSession, batch: DataFrame, table_path: str | None = None) -> DataFrame:
    table_path = table_path or work_path(spark, "tweets")
    upsert_tweets(spark, batch, table_path)
    return read_tweet_table(spark, table_path)


# --- lyrics, corrections and catalogue ---------------------------------------------------------------


def ingest_lyrics(spark: SparkSession, lyrics: DataFrame, table_path: str | None = None) -> DataFrame:
    """Choose one usable page per title and performer and write the chosen pages."""
    table_path = table_path or work_path(spark, "lyrics_pages")
    lyric_ops.choose_lyrics_pages(lyrics).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def merge_song_lyrics(spark: SparkSession, song_lyrics: DataFrame, table_path: str) -> DataFrame:
    """Write the corrected song lyrics table keyed by song_id; a replay rewrites the same rows."""
    song_lyrics.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def ingest_catalog_table(
    spark: SparkSession, catalog: DataFrame, track_audio: DataFrame, table_path: str | None = None
) -> DataFrame:
    """Flatten catalogue and audio payloads into one track table and write it."""
    table_path = table_path or work_path(spark, "tracks")
    catalog_ops.ingest_catalog_payloads(catalog, track_audio).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

INGEST_CHART_ENTRIES_SQL = f"""
SELECT DISTINCT chart, week, week_position, song, performer, song_id, instance,
       previous_week_position AS last_pos, peak_position AS peak_pos, weeks_on_chart
FROM (SELECT *, {week_sql('week_id')} AS week FROM chart_entries)
WHERE week IS NOT NULL AND week_position >= 1
"""

INGEST_TWEETS_SQL = """
SELECT tweet_id, created_at, collected_at, username, text, retweets, favorites, mentions, hashtags, geo, permalink
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC NULLS LAST,
      favorites DESC NULLS LAST, retweets DESC NULLS LAST, text DESC NULLS LAST, username DESC NULLS LAST,
      permalink DESC NULLS LAST) AS rn FROM tweets)
WHERE rn = 1
"""
