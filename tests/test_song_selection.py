"""Worked cases for joining, choosing and scoring songs. All rows are made up for the tests."""

import datetime as dt

from chartcast.operators import catalog, charts, lyrics, model, quality, sentiment, tweets
from chartcast.plans import text
from chartcast.sources.schemas import AUDIO_COLUMNS, AUDIO_FEATURES, CHART_ENTRIES
from pyspark.sql import functions as F

WEEK = dt.date(2015, 5, 16)


def audio_rows(spark, *ids):
    """Tracks with 1 for every audio feature but the key, which is missing."""
    values = [F.lit(None).cast("int").alias(c) if c == "key" else F.lit(1).cast(AUDIO_FEATURES[c].dataType).alias(c) for c in AUDIO_COLUMNS]
    return spark.createDataFrame([(i,) for i in ids], "track_id string").select("track_id", *values)


def test_candidates_are_new_songs_and_those_rising_at_their_peak(spark):
    matched = spark.createDataFrame(
        [
            ("new", "A", "P", None, None, None, None), ("rising", "B", "Q", 5, 5, 9, 3), ("entered", "C", "R", 7, 0, 0, 1),
            ("holding", "D", "S", 4, 4, 4, 8), ("falling", "E", "T", 6, 2, 3, 9), ("below", "F", "U", 6, 2, 9, 9),
        ],
        "track_id string, song string, performer string, rank int, peak int, last_pos int, weeks int",
    )
    tracks = spark.createDataFrame([("new", True, 10, 3), ("rising", False, 20, 4)], "track_id string, explicit boolean, duration_ms long, popularity int")
    found = catalog.weekly_candidates(matched, tracks, audio_rows(spark, "new"), WEEK).collect()
    assert {(r.track_id, r.song_id, r.peak, r.weeks_on_chart, r.debut, r.explicit, r.key, r.tempo) for r in found} == {
        ("new", "AP", None, None, None, True, -1, 1.0), ("rising", "BQ", 5, 3, 9, False, -1, None), ("entered", "CR", 7, 1, 7, None, -1, None),
    }
    assert {r.week for r in found} == {WEEK}


def test_hits_take_all_tracks_of_a_song_and_the_most_popular_lead(spark):
    candidates = spark.createDataFrame(
        [("t1", "s", "S", "P", 50, 2), ("t2", "s", "S", "P", 90, 6), ("t3", "u", "U", "Q", 99, 3), ("t4", "v", "V", "R", 50, 0), ("t5", "w", "W", "T", None, 1)],
        "track_id string, song_id string, song string, performer string, popularity int, prediction int",
    )
    hits = model.select_hits(candidates)
    assert {(r.track_id, r.prediction) for r in hits.collect()} == {("t1", 2), ("t2", 6), ("t4", 0), ("t5", 1)}
    seen = spark.createDataFrame([("t4", 0), ("t1", 1), ("t2", 2), ("t5", 3)], "track_id string, seen_order int")
    assert [(r.position, r.track_id) for r in model.top_hits(hits, seen, k=3).orderBy("position").collect()] == [(1, "t2"), (2, "t4"), (3, "t1")]
    assert [r.track_id for r in model.top_hits(hits, seen).orderBy("position").collect()][-1] == "t5"


def test_features_need_every_input_and_a_tier(spark):
    complete = {name: float(k) for k, name in enumerate(model.FEATURE_COLUMNS)}
    rows = spark.range(1).select(F.lit("s").alias("song_id"), F.lit(3).alias("label"), *[F.lit(v).alias(c) for c, v in complete.items()])
    broken = rows.withColumn("tempo", F.lit(None).cast("double")).unionByName(rows.withColumn("label", F.lit(-1)))
    (found,) = model.assemble_features(rows.unionByName(broken)).collect()
    assert (found.song_id, found.features, found.label) == ("s", [float(k) for k in range(33)], 3)


def test_missing_inputs_become_training_medians(spark):
    kept = [c for c in model.IMPUTED_COLUMNS if c != "debut"]
    base = spark.createDataFrame([(1, 0), (2, 1), (30, 2), (1000, 9)], "debut int, label int").select("*", *[F.lit(1).alias(c) for c in kept])
    lacking = base.limit(1).select(F.lit("t").alias("track_id"), F.lit(None).cast("boolean").alias("explicit"), F.lit(None).cast("int").alias("debut"), *kept)
    row = model.impute_candidates(model.fit_imputer(base), lacking).first()
    assert (row.track_id, row.debut, row.explicit) == ("t", 2.0, False)  # the row without a valid tier is no training row


def test_metrics_of_scores_that_order_hits_perfectly_and_badly(spark):
    schema = "label int, prediction int, hit_score double"
    good = model.tier_metrics(spark.createDataFrame([(0, 0, 0.9), (2, 1, 0.8), (3, 3, 0.2), (6, 6, 0.1)], schema))
    assert good == {"accuracy": 0.75, "area_under_roc": 1.0, "area_under_pr": 1.0}
    assert model.tier_metrics(spark.createDataFrame([(0, 0, 0.1), (3, 3, 0.9)], schema))["area_under_roc"] == 0.0


def test_songs_join_lyrics_audio_and_sentiment(spark):
    chart = spark.createDataFrame([("s", " Moon", "ANN"), ("s", " Moon", "ANN"), ("t", "Sun", "Bo")], "song_id string, song string, performer string")
    pages = spark.createDataFrame([("moon", "ann", 7, "la la")], "song_key string, performer_key string, page_id long, lyrics string")
    assert sorted(tuple(r) for r in lyrics.attach_lyrics(chart, pages).collect()) == [("s", " Moon", "ANN", 7, "la la"), ("t", "Sun", "Bo", None, None)]

    base = spark.createDataFrame([("s", "Moon", 1), ("t", "Sun", None), ("u", "Star", 1), ("v", "Sky", 1)], "song_id string, song string, duration_ms int")
    texts = spark.createDataFrame([("s", ""), ("t", "la"), ("u", None)], "song_id string, lyrics string")
    assert [r.song_id for r in lyrics.drop_incomplete_songs(base, texts).collect()] == ["s"]

    shares = lambda kind, rows: spark.createDataFrame(rows, f"song_id string, {kind}_pos double, {kind}_neu double, {kind}_neg double")
    of_lyrics = shares("lyric", [("s", 100.0, 0.0, 0.0), ("t", 0.0, 0.0, 0.0), ("u", 0.0, 100.0, 0.0)])
    of_posts = shares("tweet", [("s", 0.0, 0.0, 100.0), ("t", 100.0, 0.0, 0.0), ("u", 0.0, 0.0, 0.0)])
    assert [r.song_id for r in text.scored_songs_of(base, of_lyrics, of_posts).collect()] == ["s"]

    tracks = spark.createDataFrame([("a", "A", "P", 1, True, 5), ("b", "B", "Q", 1, True, 5)], "track_id string, name string, first_artist string, duration_ms long, explicit boolean, popularity int")
    ids = spark.createDataFrame([("a",), ("b",), ("gone",)], "track_id string")
    assert sorted((r.track_id, r.key, r.energy) for r in catalog.attach_audio(ids, tracks, audio_rows(spark, "a")).collect()) == [("a", -1, 1.0), ("b", -1, None)]


def test_every_audio_row_of_a_credit_joins_its_chart_rows(spark):
    entries = spark.createDataFrame([("u", "c", "5/16/2015", 1, "A", "P", "AP", 1, None, 1, 1), ("u", "c", "5/16/2015", 2, "A", "Q", "AP", 1, None, 1, 1)], CHART_ENTRIES)
    audio = spark.createDataFrame([("AP", "A", "P", "t1", 1, 1), ("AP", "A", "P", "t2", 1, 1), (None, "A", "Q", "t3", 1, 1)], "song_id string, song string, performer string, track_id string, duration_ms long, popularity int")
    assert sorted((r.week_position, r.track_id) for r in charts.join_chart_audio(entries, audio).collect()) == [(1, "t1"), (1, "t2")]


def test_slices_count_songs_by_week_then_id(spark):
    base = spark.createDataFrame([("b", "B", WEEK, 1), ("a", "A", WEEK, 2), ("z", "Z", dt.date(2015, 5, 9), 3)], "song_id string, song string, week date, label int")
    assert sorted(tuple(r) for r in charts.slice_songs(base, 1, 3).collect()) == [(1, "a", "A", 2), (2, "b", "B", 1)]


def test_the_newest_posts_stay_and_windows_end_before_the_week(spark):
    at = dt.datetime(2015, 5, 1)
    pairs = spark.createDataFrame([("s", 1, at), ("s", 2, at), ("s", 3, at - dt.timedelta(1)), ("t", 1, at)], "song_id string, tweet_id long, created_at timestamp_ntz")
    assert sorted((r.song_id, r["rank"], r.tweet_id) for r in tweets.cap_tweets(pairs, 2).collect()) == [("s", 1, 2), ("s", 2, 1), ("t", 1, 1)]
    window = tweets.lookback_windows(spark.createDataFrame([("s", "S", WEEK)], "song_id string, song string, week date")).first()
    assert (window.since, window.until, window.since_text, window.until_text) == (dt.date(2015, 5, 2), WEEK, "2015-05-02", "2015-05-16")


def test_small_rules(spark):
    buckets = spark.createDataFrame([(0.5,), (0.4999,), (-0.4999,), (-0.5,)], "c double").select(sentiment.sentiment_bucket(F.col("c")))
    assert [r[0] for r in buckets.collect()] == ["positive", "neutral", "neutral", "negative"]
    pages = spark.createDataFrame([(1, " - " * 10), (2, " - " * 11), (3, None)], "page_id long, lyrics string")
    assert {r.page_id: (r.n_dashes, r.suspect) for r in lyrics.flag_suspect_lyrics(pages).collect()} == {1: (10, False), 2: (11, True), 3: (0, False)}
    keys = spark.createDataFrame([(0,), (11,), (12,), (-1,), (None,)], "key int").select(catalog.key_filled(F.col("key")))
    assert [r[0] for r in keys.collect()] == [0, 11, -1, -1, -1]
    credits = spark.createDataFrame([("Moon", "Ann & Bo"), ("Sun", "The Cats!")], "song string, performer string")
    assert {(r.catalog_query, r.post_query) for r in catalog.search_queries(credits).collect()} == {("Moon Ann Bo", "Moon Ann & Bo"), ("Sun The Cats!", "Sun The Cats!")}
    songs = spark.createDataFrame([("1", "Moon", ["Ann", "Bo"]), ("2", "Sun", None)], "track_id string, song string, artists array<string>")
    assert {r.track_id: r.song_id for r in catalog.song_ids(songs).collect()} == {"1": "MoonAnn, Bo", "2": None}


def test_profiles_and_missing_values(spark):
    table = spark.createDataFrame([(1, float("nan")), (None, 2.0), (3, None)], "a int, b double")
    assert sorted(map(tuple, quality.profile_tables(spark, {"t": table}).collect())) == [("t", "a", 1, "int", 3), ("t", "b", 2, "double", 3)]
    assert sorted(map(tuple, quality.null_counts(table).collect())) == [("a", 1, 3), ("b", 2, 3)]
