"""Declared schemas of the landed tables.

Reading with a declared schema keeps jobs independent of file-level inference and
lets Parquet prune every column a query does not touch.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUDIO_COLUMNS = [
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
]

_INT_AUDIO = {"key", "mode", "time_signature"}

AUDIO_FIELDS = [
    T.StructField(c, T.IntegerType() if c in _INT_AUDIO else T.DoubleType(), True) for c in AUDIO_COLUMNS
]

CHART_ENTRIES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("chart", T.StringType()),
        T.StructField("week_id", T.StringType()),
        T.StructField("week_position", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("performer", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("instance", T.IntegerType()),
        T.StructField("previous_week_position", T.IntegerType()),
        T.StructField("peak_position", T.IntegerType()),
        T.StructField("weeks_on_chart", T.IntegerType()),
    ]
)

AUDIO_FEATURES = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("performer", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("preview_url", T.StringType()),
        T.StructField("album", T.StringType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("popularity", T.IntegerType()),
        *AUDIO_FIELDS,
    ]
)

LYRICS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("performer", T.StringType()),
        T.StructField("lyrics", T.StringType()),
        T.StructField("is_song", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

LYRIC_CORRECTIONS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("lyrics", T.StringType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
    ]
)

TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("collected_at", T.TimestampNTZType()),
        T.StructField("username", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("retweets", T.IntegerType()),
        T.StructField("favorites", T.IntegerType()),
        T.StructField("mentions", T.StringType()),
        T.StructField("hashtags", T.StringType()),
        T.StructField("geo", T.StringType()),
        T.StructField("permalink", T.StringType()),
    ]
)

CATALOG_TRACKS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("explicit", T.BooleanType()),
        T.StructField("popularity", T.IntegerType()),
    ]
)

TRACK_AUDIO = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("features", T.ArrayType(T.StructType(AUDIO_FIELDS))),
    ]
)

PLAYLISTS = T.StructType(
    [
        T.StructField("playlist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType(
                    [T.StructField("track", T.StructType([T.StructField("id", T.StringType())]))]
                )
            ),
        ),
    ]
)

PLAYLIST_HISTORY = T.StructType(
    [
        T.StructField("chart", T.StringType()),
        T.StructField("list_no", T.IntegerType()),
        PLAYLISTS["playlist_id"],
        PLAYLISTS["fetched_at"],
        PLAYLISTS["items"],
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("valence_milli", T.IntegerType()),
    ]
)

STOPWORDS = T.StructType([T.StructField("token", T.StringType()), T.StructField("lang", T.StringType())])

WORD_RULES = T.StructType(
    [
        T.StructField("rule_kind", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("min_stem", T.IntegerType()),
    ]
)

LANGUAGE_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "chart_entries": CHART_ENTRIES,
    "audio_features": AUDIO_FEATURES,
    "lyrics": LYRICS,
    "lyric_corrections": LYRIC_CORRECTIONS,
    "tweets": TWEETS,
    "catalog_tracks": CATALOG_TRACKS,
    "track_audio": TRACK_AUDIO,
    "playlists": PLAYLISTS,
    "playlist_history": PLAYLIST_HISTORY,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stopwords": STOPWORDS,
    "word_rules": WORD_RULES,
    "language_samples": LANGUAGE_SAMPLES,
}

# The landed tables a profile report covers, in report order.
PROFILED_TABLES = [
    "chart_entries",
    "audio_features",
    "lyrics",
    "tweets",
    "catalog_tracks",
    "track_audio",
    "playlists",
    "lyric_corrections",
]
