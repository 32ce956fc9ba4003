"""Daily buzz from a stream of collected posts. All songs and posts are made up for the tests."""

import datetime as dt

from chartcast.operators.tweets import song_subjects
from chartcast.session import work_path
from chartcast.sources.ingest import read_tweet_table, upsert_tweets
from chartcast.sources.schemas import TWEETS
from chartcast.streaming.song_buzz import count_batch, daily_buzz, read_buzz, run_buzz_stream

WEEK = dt.date(2015, 5, 16)


def at(day, hour=12):
    return dt.datetime(2015, 5, day, hour)


def collected(spark, *rows):
    """Rows ``(tweet_id, created_at, collected on, text, retweets)``."""
    return spark.createDataFrame([(k, made, at(day), "u", text, n, 10 * n, None, None, None, "") for k, made, day, text, n in rows], TWEETS)


def test_a_corrected_date_moves_a_post(spark):
    table = work_path(spark, "posts")
    upsert_tweets(spark, collected(spark, (1, at(3), 20, "a", 1), (2, at(4), 20, "b", 1)), table)
    for _ in range(2):  # the second time is a replay
        upsert_tweets(spark, collected(spark, (1, at(5), 21, "a", 2), (2, at(6), 19, "older", 9)), table)
        assert sorted((r.tweet_id, r.created_at, r.text) for r in read_tweet_table(spark, table).collect()) == [(1, at(5), "a"), (2, at(4), "b")]


def test_days_are_counted_anew_as_posts_arrive_late_twice_and_corrected(spark):
    songs = spark.createDataFrame([("s", "Moon", "Ann", WEEK), ("t", "Sun", "Bo", WEEK)], "song_id string, song string, performer string, week date")
    lexicon = spark.createDataFrame([("great", "word", 3000), ("awful", "word", -3000)], "token string, kind string, valence_milli int")
    samples = spark.createDataFrame([("en", "the great awful song is it"), ("de", "das lied ist")], "lang string, text string")
    state = work_path(spark, "buzz")
    run = count_batch(songs, lexicon, samples, state)
    first = collected(
        spark, (1, at(3), 20, "the great moon ann", 1), (2, at(3), 20, "the awful song moon by ann", 2), (3, at(3), 20, "das lied moon ann", 4),
        (4, at(9), 20, "it is great: sun bo", 1), (5, at(16), 20, "the great sun bo", 1),
    )
    run(first, 0)
    rows = lambda: sorted((r.song_id, r.day.day, *r[2:]) for r in read_buzz(spark, state).collect())
    assert rows() == [("s", 3, 3, 7, 70, 1, 0, 1), ("t", 9, 1, 1, 10, 1, 0, 0)]
    # A later and an earlier collection, a late post, and one whose corrected date empties its old day.
    second = collected(spark, (1, at(3), 21, "the song moon ann", 5), (2, at(3), 19, "old", 0), (4, at(10), 21, "it is great: sun bo", 3), (6, at(2), 21, "moon ann", 1))
    for _ in range(2):  # the second time is a replay
        run(second, 1)
        assert rows() == [("s", 2, 1, 1, 10, 0, 0, 0), ("s", 3, 3, 11, 110, 0, 1, 1), ("t", 10, 1, 3, 30, 1, 0, 0)]
    posts = read_tweet_table(spark, f"{state}/posts")
    whole = daily_buzz(songs, posts, song_subjects(songs), lexicon, samples)
    assert sorted((r.song_id, r.day.day, r.n_posts, r.retweets, r.favorites, r.n_positive, r.n_neutral, r.n_negative) for r in whole.collect()) == rows()


def test_a_restart_reads_only_new_files(spark, odd_dir, tmp_path):
    posts = spark.read.schema(TWEETS).parquet(f"{odd_dir}/tweets.parquet").filter("created_at between '2015-03-01' and '2015-03-20'")
    source, state = f"{tmp_path}/landing", work_path(spark, "buzz")
    posts.filter("tweet_id % 3 > 0").coalesce(1).write.parquet(source)
    partly = run_buzz_stream(spark, source, odd_dir, state).collect()
    posts.filter("tweet_id % 3 < 2").coalesce(1).write.mode("append").parquet(source)
    resumed = run_buzz_stream(spark, source, odd_dir, state).collect()
    at_once = run_buzz_stream(spark, f"{source}/*.parquet", odd_dir, work_path(spark, "buzz")).collect()
    assert len(partly) < len(resumed) and sorted(resumed) == sorted(at_once)
