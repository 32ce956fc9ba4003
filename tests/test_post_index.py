"""The stored index of posts, on posts made up for the tests."""

import datetime as dt
import os

from chartcast.session import work_path
from chartcast.sources import post_index
from chartcast.sources.schemas import TWEETS

WEEK = dt.date(2019, 5, 18)
SONGS = [("1", "Blue Sky", "Ann & Bo", WEEK), ("2", "Go", "É", WEEK)]


def post(spark, *rows):
    """Rows ``(tweet_id, created_at, text)``, with the collection hour as the fourth value."""
    full = [(k, at, dt.datetime(2019, 6, 1, hour), "someone", text, 0, 0, None, None, None, "") for k, at, text, hour in rows]
    return spark.createDataFrame(full, TWEETS)


def expected(posts, songs=SONGS):
    """Compare every song with every post."""
    midnight = dt.datetime.combine(WEEK, dt.time())
    return sorted(
        (song_id, k) for song_id, song, performer, _ in songs for k, (at, text) in posts.items()
        if midnight - dt.timedelta(14) <= at < midnight and all(t in text.lower() for t in f"{song} {performer}".lower().split())
    )


def test_a_weeks_search_reads_its_own_days_and_equals_brute_force(spark, tmp_path):
    table, index = work_path(spark, "posts"), f"{tmp_path}/index"
    midnight = dt.datetime.combine(WEEK, dt.time())
    first = [
        (1, midnight - dt.timedelta(14), "BLUESKY & ann bo", 1), (2, midnight, "blue sky ann & bo", 1), (3, midnight - dt.timedelta(seconds=1), "ergo é", 1),
        (4, midnight - dt.timedelta(3), "blue sky by ann", 1), (5, midnight - dt.timedelta(14, 1), "blue sky ann & bo", 1), (6, midnight - dt.timedelta(5), "go É go", 1),
    ]
    second = [(4, midnight - dt.timedelta(3), "blue sky by ann & bo", 2), (6, midnight - dt.timedelta(5), "edited away", 2), (7, midnight - dt.timedelta(3), "gÉo go", 1)]
    songs = spark.createDataFrame(SONGS, "song_id string, song string, performer string, week date")
    state = {}
    for batch in (first, second, second):  # the last one is a replay
        post_index.ingest_indexed_tweets(spark, post(spark, *batch), table, index)
        state |= {k: (at, text) for k, at, text, _ in batch}
        # Files that can't be read, outside the songs' window: made up to show that those days stay closed.
        for day in ("2019-05-03", "2019-05-18", "2020-01-01"):
            os.makedirs(f"{index}/day={day}", exist_ok=True)
            with open(f"{index}/day={day}/part-broken.parquet", "w") as file:
                file.write("not a table")
        found = post_index.search_index(spark, songs, table, index)
        assert sorted((r.song_id, r.tweet_id) for r in found.collect()) == expected(state)
