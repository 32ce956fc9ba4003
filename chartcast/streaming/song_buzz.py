"""Keep each song's daily post counts, reach and sentiment up to date while posts are collected.

The source is a folder of files of collected posts. Each micro-batch is merged into a table
with one row per post; then the days that it touches are counted anew from that table. So a
late post counts on its own day, and neither a post collected twice nor a replayed batch
counts twice. What a batch costs depends on the posts of the days that it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.operators import sentiment, tweets
from chartcast.plans.charts import song_features_base
from chartcast.plans.text import scorable_posts_of
from chartcast.session import materialise, work_path
from chartcast.sources.ingest import read_dated_posts, replace_partitions, touched_dates, upsert_tweets
from chartcast.sources.schemas import TWEETS
from chartcast.sources.tables import Tables

BUZZ_SCHEMA = (
    "song_id string, n_posts long, retweets long, favorites long, n_positive long, n_neutral long, n_negative long, day date"
)


def daily_buzz(songs: DataFrame, posts: DataFrame, subjects: DataFrame, lexicon: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per song and day on which posts name it: how many, their reach, and how many of each sentiment.

    Posts that are not English, or say nothing beside the song's name, have no sentiment.
    """
    pairs = materialise(tweets.tweets_for_songs(songs, posts).select("song_id", "tweet_id", "created_at"))
    scored = sentiment.score_units(scorable_posts_of(pairs, posts, subjects, samples), lexicon, ["song_id", "tweet_id"], "rest")
    felt = scored.select("song_id", "tweet_id", sentiment.sentiment_bucket(F.col("compound")).alias("bucket"))
    reach = posts.select("tweet_id", "retweets", "favorites")
    return (
        pairs.join(reach, "tweet_id").join(felt, ["song_id", "tweet_id"], "left")
        .groupBy("song_id", F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("n_posts"), F.sum("retweets").alias("retweets"), F.sum("favorites").alias("favorites"),
            *[F.count_if(F.col("bucket") == name).alias(f"n_{name}") for name in ("positive", "neutral", "negative")],
        )
    )


def songs_around(songs: DataFrame, days: DataFrame) -> DataFrame:
    """Songs whose search window holds one of the ``days``."""
    weeks = F.sequence(F.date_add("day", 1), F.date_add("day", tweets.LOOKBACK_DAYS))
    return songs.join(days.select(F.explode(weeks).alias("week")).distinct(), "week", "left_semi")


def count_batch(songs: DataFrame, lexicon: DataFrame, samples: DataFrame, state_path: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: merge the collected posts and count the days that they touch anew.

    These days are noted before the posts are merged. After a stop in between, the batch comes
    again, and a day that a corrected post has left is still counted.
    """
    subjects = tweets.song_subjects(songs)
    table, noted, buzz = f"{state_path}/posts", f"{state_path}/touched", f"{state_path}/buzz"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = materialise(batch)
        touched_dates(spark, batch, table).write.mode("append").parquet(f"{noted}/batch={batch_id}")
        upsert_tweets(spark, batch, table)
        days = spark.read.schema("created_date date").parquet(f"{noted}/batch={batch_id}").distinct()
        posts = read_dated_posts(spark, table).join(days, "created_date", "left_semi")
        days = days.withColumnRenamed("created_date", "day")
        counted = daily_buzz(songs_around(songs, days), posts, subjects, lexicon, samples)
        # A day without any pair keeps one row without a song, in place of its earlier counts.
        replace_partitions(days.join(counted, "day", "left"), "day", buzz)

    return run


def read_buzz(spark: SparkSession, state_path: str) -> DataFrame:
    rows = spark.read.schema(BUZZ_SCHEMA).parquet(f"{state_path}/buzz").filter("song_id is not null")
    return rows.select("song_id", "day", "n_posts", "retweets", "favorites", "n_positive", "n_neutral", "n_negative")


def run_buzz_stream(spark: SparkSession, source: str, root: str, state_path: str, files_per_batch: int = 1000) -> DataFrame:
    """Count the posts of all files that have arrived at ``source`` since the last run; return the counts of all days.

    ``source`` is a folder, or a pattern that names files.
    Songs and word lists are read from the tables under ``root``. Posts, counts and the
    checkpoint lie under ``state_path``, which a restart must name again.
    """
    t = Tables(spark, root)
    songs = materialise(song_features_base(spark, root))
    count = count_batch(songs, t.sentiment_lexicon, t.language_samples, state_path)
    stream = spark.readStream.schema(TWEETS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{state_path}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return read_buzz(spark, state_path)


def stream_song_buzz(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of all posts under ``root``, read as a stream into a fresh state folder."""
    return run_buzz_stream(spark, f"{root}/tweets*.parquet", root, work_path(spark, "buzz"))
