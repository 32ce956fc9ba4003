"""Language, sentiment and post reports: each takes ``(spark, root)``.

The functions ending in ``_of`` take DataFrames and are shared by the training and
scoring jobs; the others read the landed tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcast.operators import language, sentiment, tweets
from chartcast.functions.text import strip_section_headers
from chartcast.operators.lyrics import numbered_lines
from chartcast.plans.charts import song_features_base
from chartcast.plans.lyrics import lyric_lines, song_lyrics
from chartcast.session import stored, work_path
from chartcast.sources.ingest import latest_collection
from chartcast.sources.tables import Tables

SHARE_COLUMNS = ["lyric_pos", "lyric_neu", "lyric_neg", "tweet_pos", "tweet_neu", "tweet_neg"]


# --- language ----------------------------------------------------------------------------------


def _gate_texts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pages = t.lyrics.filter(F.col("lyrics").isNotNull()).select(
        F.lit("lyrics").alias("source"), F.col("page_id").alias("id"), F.col("lyrics").alias("text")
    )
    posts = tweets.clean_tweets(latest_collection(t.tweets)).select(
        F.lit("tweet").alias("source"), F.col("tweet_id").alias("id"), F.col("clean").alias("text")
    )
    return pages.unionByName(posts)


def english_gate(spark: SparkSession, root: str) -> DataFrame:
    texts = _gate_texts(spark, root)
    return language.english_gate(texts, Tables(spark, root).language_samples, ["source", "id"])


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Fit character profiles on the samples, save them, and label every page and post."""
    profiles_path = work_path(spark, "language_profiles")
    language.fit_char_profiles(Tables(spark, root).language_samples).write.mode("overwrite").parquet(profiles_path)
    profiles = spark.read.parquet(profiles_path)
    return language.detect_language(_gate_texts(spark, root), profiles, ["source", "id"])


# --- lyric sentiment -----------------------------------------------------------------------------


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    lines = lyric_lines(spark, root)
    return sentiment.score_units(lines, Tables(spark, root).sentiment_lexicon, ["page_id", "line_no"], "line")


def sentiment_bucket(spark: SparkSession, root: str) -> DataFrame:
    scored = score_sentiment(spark, root)
    return scored.select("page_id", "line_no", "compound", sentiment.sentiment_bucket(F.col("compound")).alias("bucket"))


def lyric_shares_of(song_texts: DataFrame, lexicon: DataFrame, samples: DataFrame) -> DataFrame:
    """Lyric sentiment shares per song_id for ``(song_id, lyrics)`` rows with text."""
    texts = song_texts.filter(F.col("lyrics").isNotNull()).select(
        "song_id", strip_section_headers(F.col("lyrics")).alias("clean")
    )
    gate = language.english_gate(texts, samples, ["song_id"], "clean")
    lines = numbered_lines(texts, "song_id", "clean")
    scored = sentiment.score_units(lines, lexicon, ["song_id", "line_no"], "line")
    shares = sentiment.bucket_shares(scored, "song_id", "lyric")
    joined = texts.select("song_id").join(gate, "song_id").join(shares, "song_id", "left")
    use = F.col("english") & F.coalesce(F.col("n_units") > 0, F.lit(False))
    return joined.select(
        "song_id",
        *[F.when(use, F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in ("lyric_pos", "lyric_neu", "lyric_neg")],
    )


def lyric_sentiment_shares(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lyric_shares_of(song_lyrics(spark, root), t.sentiment_lexicon, t.language_samples)


# --- posts ---------------------------------------------------------------------------------------


def posts_of(spark: SparkSession, root: str) -> DataFrame:
    """One row per post: the latest collection of each tweet_id."""
    return collected_once(Tables(spark, root).tweets)


def collected_once(collected: DataFrame) -> DataFrame:
    """The ``latest_collection`` of every post, where only posts that were collected again are moved to be compared."""
    again = stored(collected.groupBy("tweet_id").count().filter("count > 1").select(F.col("tweet_id").alias("again")))
    repeated = F.col("tweet_id").eqNullSafe(F.col("again"))
    return collected.join(again, repeated, "left_anti").unionByName(latest_collection(collected.join(again, repeated, "left_semi")))


def tweets_for_songs(spark: SparkSession, root: str) -> DataFrame:
    return tweets.tweets_for_songs(song_features_base(spark, root), posts_of(spark, root))


def tweet_search_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """The load of the post search for each day and text fragment."""
    return tweets.search_load(song_features_base(spark, root), posts_of(spark, root))


def cap_tweets(spark: SparkSession, root: str) -> DataFrame:
    return tweets.cap_tweets(tweets_for_songs(spark, root))


def clean_tweets(spark: SparkSession, root: str) -> DataFrame:
    return tweets.clean_tweets(posts_of(spark, root))


def remove_subject(spark: SparkSession, root: str) -> DataFrame:
    subjects = tweets.song_subjects(song_features_base(spark, root))
    rest = tweets.subject_removed(cap_tweets(spark, root), clean_tweets(spark, root), subjects)
    return rest.select("song_id", "tweet_id", "rest")


def lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    return tweets.lookback_windows(song_features_base(spark, root))


def scorable_posts_of(pairs: DataFrame, posts: DataFrame, subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """Songs' posts prepared for scoring: cleaned, English, with the song's title and performer removed."""
    cleaned = stored(tweets.clean_tweets(posts.join(pairs.select("tweet_id").distinct(), "tweet_id", "left_semi")))
    gate = language.english_gate(cleaned, samples, ["tweet_id"], "clean").filter("english").select("tweet_id")
    return tweets.subject_removed(pairs.join(gate, "tweet_id", "left_semi"), cleaned, subjects)


def remaining_posts_of(songs: DataFrame, posts: DataFrame, samples: DataFrame, cap: int | None = 100) -> DataFrame:
    """Posts left for scoring: matched, capped (unless ``cap`` is None) and prepared."""
    found = tweets.tweets_for_songs(songs, posts)
    capped = stored(found if cap is None else tweets.cap_tweets(found, cap))
    # The pairs hold the texts already, so that the other posts are not moved again.
    return scorable_posts_of(capped, capped.select("tweet_id", "text").dropDuplicates(["tweet_id"]), tweets.song_subjects(songs), samples)


def tweet_shares_of(songs: DataFrame, remaining: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tweet sentiment shares and post counts for every song_id of ``songs`` (zeros when none)."""
    scored = sentiment.score_units(remaining, lexicon, ["song_id", "tweet_id"], "rest")
    shares = sentiment.bucket_shares(scored, "song_id", "tweet")
    ids = songs.select("song_id").distinct()
    return ids.join(shares, "song_id", "left").select(
        "song_id",
        F.coalesce(F.col("n_units"), F.lit(0)).cast("bigint").alias("n_tweets"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("tweet_pos", "tweet_neu", "tweet_neg")],
    )


def tweet_sentiment_shares(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    songs = stored(song_features_base(spark, root))
    remaining = remaining_posts_of(songs, posts_of(spark, root), t.language_samples)
    return tweet_shares_of(songs, remaining, t.sentiment_lexicon)


def collect_song_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Each song's remaining post texts, newest first; an empty list when none remain.

    The lists are bounded by the 100-post cap per song.
    """
    t = Tables(spark, root)
    songs = stored(song_features_base(spark, root))
    remaining = remaining_posts_of(songs, posts_of(spark, root), t.language_samples)
    lists = remaining.groupBy("song_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "tweet_id", "rest")), asc=False).alias("l")
    )
    return (
        songs.select("song_id")
        .distinct()
        .join(lists, "song_id", "left")
        .select("song_id", F.coalesce(F.transform("l", lambda x: x["rest"]), F.array().cast("array<string>")).alias("tweets"))
    )


def count_unscored(spark: SparkSession, root: str) -> DataFrame:
    shares = tweet_sentiment_shares(spark, root)
    total = F.col("tweet_pos") + F.col("tweet_neu") + F.col("tweet_neg")
    return shares.agg(F.count_if(total == 0).alias("n_unscored"), F.count(F.lit(1)).alias("n_songs"))


def scored_songs_of(base: DataFrame, lyric_shares: DataFrame, tweet_shares: DataFrame) -> DataFrame:
    """Training songs with both lyric and tweet shares totalling more than zero."""
    joined = base.select("song_id", "song").join(lyric_shares, "song_id").join(
        tweet_shares.select("song_id", "tweet_pos", "tweet_neu", "tweet_neg"), "song_id"
    )
    lyric_total = F.col("lyric_pos") + F.col("lyric_neu") + F.col("lyric_neg")
    tweet_total = F.col("tweet_pos") + F.col("tweet_neu") + F.col("tweet_neg")
    return joined.filter((lyric_total > 0) & (tweet_total > 0)).select("song_id", "song", *SHARE_COLUMNS)


def drop_unscored(spark: SparkSession, root: str) -> DataFrame:
    return scored_songs_of(
        song_features_base(spark, root), lyric_sentiment_shares(spark, root), tweet_sentiment_shares(spark, root)
    )


def topic_corpus_of(kept: DataFrame, base: DataFrame, lyrics_by_song: DataFrame) -> DataFrame:
    return (
        kept.select("song_id", "song")
        .join(base.select("song_id", "song", "week", "performer"), ["song_id", "song"])
        .join(lyrics_by_song.select("song_id", "lyrics"), "song_id", "left")
        .select(F.col("song_id").alias("doc_id"), "week", "song", "performer", "lyrics")
    )


def topic_corpus(spark: SparkSession, root: str) -> DataFrame:
    return topic_corpus_of(drop_unscored(spark, root), song_features_base(spark, root), song_lyrics(spark, root))
