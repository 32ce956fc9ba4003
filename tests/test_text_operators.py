"""Worked cases for the text operators. All texts are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from chartcast.functions.dates import parse_week
from chartcast.operators import charts, corpus, language, sentiment, tweets
from chartcast.plans.text import collected_once
from chartcast.sources.tables import read_csv_table, write_csv_table

LEXICON = [("good", "word", 2000), ("bad", "word", -1500), ("very", "booster", 293), ("not", "negator", None)]
SAMPLES = [("en", "the cat and the dog"), ("de", "der hund und die katze"), ("es", "el perro y el gato")]


def compound(total):
    return round(total / (total * total + 15) ** 0.5, 4)


def test_sentiment_follows_negators_boosters_and_but(spark):
    cases = {
        "good": 2.0, "very good": 2.293, "very bad": -1.793, "not good": 2 * -0.74, "not not good": 2 * 0.74**2,
        "not a very good day": 2.293 * -0.74, "good but bad": 1.0 - 2.25, "plain words": 0.0, "": 0.0, None: 0.0,
    }
    units = spark.createDataFrame(list(enumerate(cases)), "id int, text string")
    lexicon = spark.createDataFrame(LEXICON, "token string, kind string, valence_milli int")
    scores = {r.id: r.compound for r in sentiment.score_units(units, lexicon, ["id"], "text").collect()}
    assert scores == {k: compound(total) for k, total in enumerate(cases.values())}


def test_english_gate_needs_a_strict_majority(spark):
    texts = spark.createDataFrame([(1, "The cat"), (2, "the hund"), (3, "xyz"), (4, ""), (5, None)], "id int, text string")
    samples = spark.createDataFrame(SAMPLES, "lang string, text string")
    rows = {r.id: (r.n_en, r.english) for r in language.english_gate(texts, samples, ["id"]).collect()}
    assert rows == {1: (2, True), 2: (1, False), 3: (0, False), 4: (0, False), 5: (0, False)}


def test_language_is_null_only_without_letters(spark):
    profiles = language.fit_char_profiles(spark.createDataFrame(SAMPLES, "lang string, text string"))
    texts = spark.createDataFrame([(1, "the dog"), (2, "die katze"), (3, "Привет мир"), (4, "12 !"), (5, None)], "id int, text string")
    found = {r.id: r.lang for r in language.detect_language(texts, profiles, ["id"]).collect()}
    assert (found[1], found[2], found[4], found[5]) == ("en", "de", None, None) and found[3] is not None


def test_held_out_samples_are_recognised(spark, sf_dir):
    samples = spark.read.parquet(f"{sf_dir}/language_samples.parquet")
    profiles = language.fit_char_profiles(samples.filter("sample_id % 2 = 0"))
    odd = samples.filter("sample_id % 2 = 1")
    guessed = language.detect_language(odd, profiles, ["sample_id"]).withColumnRenamed("lang", "guess").join(odd, "sample_id")
    assert guessed.agg(F.avg((F.col("guess") == F.col("lang")).cast("double"))).first()[0] >= 0.95


def test_tokens_are_letter_runs_without_stop_words(spark):
    docs = spark.createDataFrame([("a", "İSTANBUL night, NIGHT of Stars"), ("b", None)], "doc_id string, lyrics string")
    stops = spark.createDataFrame([("Stars ", "en"), ("stars", "en")], "token string, lang string")
    rows = corpus.tokenize_documents(docs, stops).orderBy("pos").collect()
    assert [(r.pos, r.token) for r in rows] == [(0, "i̇stanbul"), (1, "night"), (2, "night")]


def test_songs_sharing_an_id_are_each_searched_for(spark):
    songs = spark.sql("select * from values ('x', 'Blue Moon', 'Ann', date'2020-01-20'), ('x', 'Red Sun', 'Bob', date'2020-01-20') as t(song_id, song, performer, week)")
    posts = spark.sql("""select * from values (1L, timestamp_ntz'2020-01-10 10:00:00', 'ann sings blue MOON'),
        (2L, timestamp_ntz'2020-01-06 00:00:00', 'Red sun by Bob'), (3L, timestamp_ntz'2020-01-20 00:00:00', 'red sun bob'),
        (4L, timestamp_ntz'2020-01-12 10:00:00', 'red moon ann') as t(tweet_id, created_at, text)""")
    assert sorted(r.tweet_id for r in tweets.tweets_for_songs(songs, posts).collect()) == [1, 2]


def test_posts_are_listed_only_under_keys_searched_for_near_their_day(spark):
    listed = spark.sql("select * from values (1L, date'2020-01-10', 'marimo', 5L), (2L, date'2015-01-10', 'marimo', 1L) as t(tweet_id, day, word, period)")
    held = spark.createDataFrame([("marimo", "mari"), ("marimo", "rimo"), ("other", "oth")], "word string, token string")
    windows = spark.createDataFrame([("mari", 5), ("mari", 6), ("mari", 5), ("rimo", 1)], "token string, period long")
    found = tweets.posts_by_key(listed, held, windows)
    assert sorted((r.tweet_id, r.token) for r in found.collect()) == [(1, "mari"), (2, "rimo")]


def test_posts_are_chosen_among_their_collections_also_without_an_id(spark):
    posts = [(1, 5, "old"), (1, 6, "new"), (2, 5, "once"), (None, 5, "a"), (None, 5, "b"), (3, None, "x"), (3, None, "x")]
    rows = ", ".join(f"({i or 'null'}, {at or 'null'}, '{text}')" for i, at, text in posts)
    collected = spark.sql(f"select *, 0 as favorites, 0 as retweets, 'u' as username, 'p' as permalink from values {rows} as t(tweet_id, collected_at, text)")
    found = collected_once(collected)
    assert sorted(r.text for r in found.collect()) == ["b", "new", "once", "x"] and found.columns == collected.columns


def test_tokens_are_found_anywhere_in_words(spark):
    words = ["ab", "bluesky", "#Bluesky".lower(), "É".lower(), "aaaa", "https://x.example/sky", "a" * 100_000 + "sky"]
    tokens = ["a", "b", "ab", "aaa", "aaaaa", "sky", "esky", "bluesky", "blueskyy", "é", "example/"]
    found = tweets.tokens_in_words(spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(t,) for t in tokens], "token string"))
    assert sorted((r.word, r.token) for r in found.collect()) == sorted((w, t) for w in words for t in tokens if t in w)


def test_a_very_long_text_is_identified(spark):
    profiles = language.fit_char_profiles(spark.createDataFrame(SAMPLES, "lang string, text string"))
    texts = spark.createDataFrame([(1, "the dog " * 100_000), (2, "die katze"), (2, None)], "id int, text string")
    assert sorted((r.id, r.lang) for r in language.detect_language(texts, profiles, ["id"]).collect()) == [(1, "en"), (2, "de")]


def test_week_text_with_a_line_end_or_year_zero_is_junk(spark):
    weeks = spark.createDataFrame([("1/3/2015\n",), ("1/1/0000",), ("1/3/15",)], "w string")
    assert [str(r[0]) for r in weeks.select(parse_week(F.col("w"))).collect()] == ["None", "None", "2015-01-03"]


def test_excluding_titles_ignores_missing_ones(spark):
    chart = spark.createDataFrame([("1", "A"), ("2", "B"), ("3", None)], "song_id string, song string")
    assert sorted(r.song_id for r in charts.exclude_titles(chart, ["A", None]).collect()) == ["2", "3"]


def test_csv_keeps_spaces_and_tells_empty_from_missing(spark, tmp_path):
    rows = [(1, "  two  "), (2, ""), (3, None), (4, 'a "b"\nc')]
    df = spark.createDataFrame(rows, "id int, text string")
    write_csv_table(df, f"{tmp_path}/t")
    assert sorted(map(tuple, read_csv_table(spark, f"{tmp_path}/t", df.schema).collect())) == rows


def test_posts_of_busy_weeks_are_compared_in_parts_with_every_song(spark, monkeypatch):
    monkeypatch.setattr(tweets, "POSTS_AT_ONCE", 2)
    week, day = dt.date(2019, 5, 18), dt.datetime(2019, 5, 10)
    names = [("1", "Blue Sky", "Ann"), ("2", "Go", "É"), ("3", "Sky", "X Ann"), ("4", "Sky", "Ann"), ("5", "Ghost", "Nobody")]
    # Posts made up for the test: tokens within words, in capitals, after odd spaces and in the weeks around the window.
    texts = ["BLUESKY ann", "sky ann", "ergo É", "xann sky", "go e", "", "sky", "ann  sky\tblue", "ghost of nobod"]
    posts = [(100 * k + days, day + dt.timedelta(days), text) for k, text in enumerate(texts) for days in (-7, -6, 0, 7, 8)]
    found = tweets.tweets_for_songs(
        spark.createDataFrame([(*name, week) for name in names], "song_id string, song string, performer string, week date"),
        spark.createDataFrame(posts, "tweet_id long, created_at timestamp_ntz, text string"),
    )
    expected = {
        (song_id, k) for song_id, song, performer in names for k, at, text in posts
        if dt.date(2019, 5, 4) <= at.date() < week and all(token in text.lower() for token in f"{song} {performer}".lower().split())
    }
    assert sorted((r.song_id, r.tweet_id) for r in found.collect()) == sorted(expected)
