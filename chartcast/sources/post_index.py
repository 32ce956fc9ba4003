"""A stored index of posts by day and word, kept up to date as posts are collected.

The index lets the search for a chart week's songs read the fourteen days before that week,
instead of listing the words of all posts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.operators.tweets import LOOKBACK_DAYS, post_words, tweets_for_songs
from chartcast.sources.ingest import read_dated_posts, replace_partitions, upsert_tweets

INDEX_SCHEMA = "word string, tweet_id long, day date"


def ingest_indexed_tweets(spark: SparkSession, batch: DataFrame, table_path: str, index_path: str) -> None:
    """Merge a batch of collected posts into the post table, then index the days that it touches anew.

    A run that stops in between is mended by repeating it: both steps replace whole days. A post whose
    date was corrected stays listed under the old day as well, which the search's own check rules out.
    """
    upsert_tweets(spark, batch, table_path)
    days = batch.select(F.to_date("created_at").alias("created_date")).distinct()
    touched = read_dated_posts(spark, table_path).join(days, "created_date", "left_semi")
    replace_partitions(post_words(touched).select("word", "tweet_id", "day"), "day", index_path)


def search_index(spark: SparkSession, songs: DataFrame, table_path: str, index_path: str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The pairs of ``tweets_for_songs``, from the stored posts and their index; both are read for the songs' windows only."""
    span = songs.agg(F.date_sub(F.min("week"), days).alias("first"), F.max("week").alias("last")).first()
    posts = read_dated_posts(spark, table_path).filter(F.col("created_date").between(F.lit(span["first"]), F.lit(span["last"])))
    return tweets_for_songs(songs, posts, days, spark.read.schema(INDEX_SCHEMA).parquet(index_path))
