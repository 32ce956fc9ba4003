"""Sheets, screening, late batches, title containment and forecast labels on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from chartcast.operators.catalog import match_tracks_to_chart
from chartcast.operators.lyrics import screen_titles
from chartcast.operators.tweets import search_load
from chartcast.plans import lyrics, text
from chartcast.sources import ingest
from chartcast.sources.tables import read_csv_table, write_csv_table

WEEK = dt.date(2020, 1, 4)


def test_a_sheet_keeps_every_value(spark, tmp_path):
    texts = [
        None, "", " ", "\\N", "\\", "\\\\", "\\r", "\r", "\\\r\\0", "a\r\nb\rc\nd\n\n", "\n", "\r\n", '"', '""', 'say "hi", ok', ",", "\t x \t",
        "1.0", "2020-01-01", "null", "NaN", "#c", "a\0b", "﻿x", "日本 🎵", "'", "\\\"", "x\\", " ",
    ]
    rows = [(k, text, 0.1 + k / 3 if k else None, k % 2 == 0) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, text string, x double, flag boolean").repartition(3)
    for name in ("first", "second"):
        write_csv_table(df, f"{tmp_path}/{name}")
        df = read_csv_table(spark, f"{tmp_path}/{name}", df.schema)
        assert sorted(map(tuple, df.collect())) == rows


def test_the_song_sheet_holds_all_audio_rows_of_songs_with_lyrics(spark, odd_dir):
    sheet = lyrics.save_song_sheet(spark, odd_dir)
    audio = spark.read.parquet(f"{odd_dir}/audio_features.parquet")
    texts = lyrics.attach_lyrics(spark, odd_dir).filter("lyrics is not null").drop("page_id")
    expected = audio.join(texts, ["song_id", "song", "performer"]).select(sheet.columns)
    assert sheet.count() == expected.count() > 0
    assert sheet.exceptAll(expected).count() == 0


def test_screening_takes_exact_titles_only(spark):
    songs = spark.createDataFrame([("Moon", "a"), ("Moon", "b"), ("moon", "a"), ("Moon ", "a"), ("Blue Moon", "a")], "song string, performer string")
    listed = spark.createDataFrame([("Moon",), ("Moon",), (None,), ("Absent",)], "song string")
    rows = screen_titles(songs, listed).collect()
    assert len(rows) == 5 and {(r.song, r.performer) for r in rows if r.excluded} == {("Moon", "a"), ("Moon", "b")}
    assert not any(r.excluded for r in screen_titles(songs, listed.limit(0)).collect())


def test_loading_charts_in_parts_equals_loading_them_at_once(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/chart_entries.parquet")
    raw = raw.unionByName(raw.filter("week_position <= 2").withColumn("week_id", F.lit("N/A")))
    whole = ingest.ingest_chart_entries(spark, raw, f"{tmp_path}/whole")
    for part in (raw.filter("week_position % 2 = 0"), raw.filter("week_position % 2 = 1"), raw.filter("week_position % 2 = 1")):
        parts = ingest.ingest_chart_entries(spark, part, f"{tmp_path}/parts")
    assert whole.count() == parts.count() and whole.exceptAll(parts).count() == 0
    kept = [spark.read.parquet(f"{tmp_path}/{name}_quarantine") for name in ("whole", "parts")]
    assert kept[0].count() == kept[1].count() > 0 and kept[0].exceptAll(kept[1]).count() == 0


def test_a_chart_title_may_lie_inside_the_track_title(spark):
    tracks = spark.createDataFrame([("t1", "the blue moon", "Ann"), ("t2", "Up", "Bob"), ("t3", "Blue Moon", None)], "track_id string, song string, first_artist string")
    chart = spark.createDataFrame(
        [("Blue Moon", "Ann & Bob", 3), ("Moon", "Ann", 7), ("Up", "Bob", 2), ("", "Ann", 99), ("Moon", "Cy", 50)], "song string, performer string, rank int"
    ).withColumns({"peak": F.col("rank"), "last_pos": F.col("rank"), "weeks": F.lit(1)})
    found = {r.track_id: (r.song, r.performer, r["rank"]) for r in match_tracks_to_chart(tracks, chart, contained=True).collect()}
    assert found == {"t1": ("the blue moon", "Ann", 7), "t2": ("Up", "Bob", 2), "t3": ("Blue Moon", None, None)}
    assert {r.track_id for r in match_tracks_to_chart(tracks, chart).collect() if r["rank"]} == {"t2"}


def test_search_load_counts_songs_and_posts_once_per_fragment(spark):
    songs = spark.createDataFrame([("Aaaa", "Xy", WEEK), ("aaa", "Q", WEEK)], "song string, performer string, week date")
    posts = spark.createDataFrame([(dt.datetime(2020, 1, 3, 5), "AAAAA xyz"), (dt.datetime(2020, 1, 3), "aaa"), (dt.datetime(2020, 1, 4), "aaa")], "created_at timestamp_ntz, text string")
    rows = {(str(r.day), r.gram): (r.n_songs, r.n_posts, r.n_pairs) for r in search_load(songs, posts).collect()}
    assert rows == {("2020-01-03", "aaa"): (2, 2, 4), ("2020-01-03", "xy"): (1, 1, 1)}


def test_every_found_post_is_counted_in_the_search_load(spark, odd_dir):
    load = text.tweet_search_skew_report(spark, odd_dir).groupBy("day").agg(F.max("n_pairs").alias("n"))
    found = text.tweets_for_songs(spark, odd_dir).groupBy(F.to_date("created_at").alias("day")).count()
    assert found.join(load, "day", "left").filter("n is null or n < count").count() == 0
