"""Weekly scoring: candidates of any number of chart weeks, their text features, the saved
models' predictions, and one announcement for each chart and week in the outbox.

All weeks are scored in one job whose joins and windows are keyed by chart and week, so a
backfill of the whole history costs one pass over the posts and lyrics, and a week's result
does not depend on which others are scored with it. Nothing is fitted here: the models come
from a bundle that training saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcast.functions.text import strip_featuring
from chartcast.operators import catalog as catalog_ops
from chartcast.operators import charts as chart_ops
from chartcast.operators import corpus as corpus_ops
from chartcast.operators import lyrics as lyric_ops
from chartcast.operators import model as model_ops
from chartcast.operators import topics as topic_ops
from chartcast.operators.common import first_per_group
from chartcast.plans.catalog import AS_OF_TIME
from chartcast.plans.text import lyric_shares_of, posts_of, remaining_posts_of, tweet_shares_of
from chartcast.plans.training import Bundle, counted_terms
from chartcast.session import exists, stored
from chartcast.sources.tables import Tables

RUN = ["chart", "week"]
OUTBOX_SCHEMA = "chart string, week date, message string, edition long"
HISTORY_COLUMNS = ["chart", "week", "track_id", "song", "performer", "peak", "debut", "popularity", "prediction", "position"]


def weekly_runs(chart_weeks: DataFrame) -> DataFrame:
    """``(chart, week, as_of)`` for every chart week, each as of midnight at its start."""
    return chart_weeks.select(*RUN).distinct().withColumn("as_of", F.col("week").cast("timestamp_ntz"))


def candidate_records(spark: SparkSession, root: str, runs: DataFrame, chart_weeks: DataFrame, followed: DataFrame) -> DataFrame:
    """The scoring record of each run's playlist tracks, with ``seen``, their order in the playlists."""
    t = Tables(spark, root)
    tracks = catalog_ops.flatten_catalog_tracks(t.catalog_tracks)
    seen = catalog_ops.tracks_by_run(runs, followed)
    entries = chart_ops.chart_entries_by_week(chart_weeks.join(runs.select(*RUN), RUN, "left_semi"))
    matched = catalog_ops.match_tracks_to_chart(seen.join(tracks, "track_id"), entries, RUN)
    records = catalog_ops.weekly_candidates(matched, tracks, catalog_ops.flatten_track_audio(t.track_audio), keys=RUN)
    return records.join(seen, [*RUN, "track_id"])


def chart_track_records(spark: SparkSession, root: str, chart_weeks: DataFrame) -> DataFrame:
    """The scoring record of each track that a chart's entries of a week resolve to, with ``seen``, its first rank."""
    t = Tables(spark, root)
    tracks = catalog_ops.flatten_catalog_tracks(t.catalog_tracks)
    entries = chart_ops.chart_entries_by_week(chart_weeks).withColumn("credit", F.to_json(F.struct("song", "performer")))
    # An entry resolves alike in every week, so each title and credit is looked up once.
    credits = entries.select("credit", "song", "performer").distinct()
    resolved = catalog_ops.resolve_chart_tracks(credits, tracks, "credit").filter("track_id is not null")
    seen = stored(
        entries.join(resolved.select("credit", "track_id"), "credit").groupBy(*RUN, "track_id").agg(F.min("rank").alias("seen"))
    )
    titled = tracks.withColumn("song", strip_featuring(F.col("name"), "feat_with"))
    matched = catalog_ops.match_tracks_to_chart(seen.join(titled, "track_id"), entries, RUN, contained=True)
    records = catalog_ops.weekly_candidates(matched, tracks, catalog_ops.flatten_track_audio(t.track_audio), keys=RUN)
    return records.join(seen, [*RUN, "track_id"])


def with_text_features(spark: SparkSession, root: str, candidates: DataFrame, bundle: Bundle) -> DataFrame:
    """Add sentiment shares and topics. Candidates without lyrics, or without scored lines or posts, are dropped.

    A song's texts are found by its title and performer, its posts also by the week; these
    serve as keys, because different songs may share a ``song_id``.
    """
    t = Tables(spark, root)
    keyed = candidates.withColumn("lyric_key", F.to_json(F.struct("song", "performer"))).withColumn(
        "post_key", F.to_json(F.struct("song", "performer", "week"))
    )
    songs = keyed.select(F.col("lyric_key").alias("song_id"), "song", "performer").distinct()
    texts = lyric_ops.attach_lyrics(songs, lyric_ops.choose_lyrics_pages(t.lyrics)).filter(F.col("lyrics").isNotNull())
    texts = stored(texts.select("song_id", "lyrics"))
    lyric_shares = stored(
        lyric_shares_of(texts, t.sentiment_lexicon, t.language_samples).filter("lyric_pos + lyric_neu + lyric_neg > 0")
    ).withColumnRenamed("song_id", "lyric_key")

    with_lyrics = keyed.join(lyric_shares, "lyric_key")
    subjects = stored(with_lyrics.select(F.col("post_key").alias("song_id"), "song", "performer", "week").distinct())
    remaining = stored(remaining_posts_of(subjects, posts_of(spark, root), t.language_samples).select("song_id", "tweet_id", "rest"))
    tweet_shares = tweet_shares_of(subjects, remaining, t.sentiment_lexicon).filter("tweet_pos + tweet_neu + tweet_neg > 0")

    # Topics from the saved model, on terms built with the saved frequent terms and dictionary.
    docs = texts.withColumnRenamed("song_id", "doc_id")
    tokens = corpus_ops.tokenize_documents(docs, t.stopwords)
    terms = corpus_ops.with_terms(tokens, corpus_ops.normalize_vocabulary(tokens, t.word_rules))
    processed = corpus_ops.preprocess(docs, corpus_ops.remove_frequent_terms(terms, bundle.frequent))
    topics = topic_ops.topic_features(texts, topic_ops.infer_topics(bundle.topics, counted_terms(processed, bundle.pruned)))
    return with_lyrics.join(tweet_shares.drop("n_tweets").withColumnRenamed("song_id", "post_key"), "post_key").join(
        topics.withColumnRenamed("song_id", "lyric_key"), "lyric_key"
    )


def score_weeks(
    spark: SparkSession,
    root: str,
    bundle: Bundle,
    runs: DataFrame,
    chart_weeks: DataFrame,
    followed: DataFrame,
) -> DataFrame:
    """Score the playlist candidates of each run.

    ``runs`` holds ``chart, week, as_of``; ``followed`` the snapshots of each chart's playlists
    (``chart, list_no, playlist_id, fetched_at, items``), of which each run reads the latest
    ones fetched by ``as_of``.
    """
    return score_candidates(spark, root, bundle, candidate_records(spark, root, runs, chart_weeks, followed))


def score_candidates(
    spark: SparkSession, root: str, bundle: Bundle, candidates: DataFrame, hit_tiers=model_ops.HIT_TIERS, k: int = 5
) -> DataFrame:
    """Predicted tier of each candidate, and ``position`` 1 to ``k`` for the hits to announce in each chart and week."""
    candidates = stored(candidates)
    featured = with_text_features(spark, root, candidates, bundle)
    texts = [c for c in model_ops.FEATURE_COLUMNS if c.startswith(("lyric_", "tweet_", "topic_"))]
    facts = F.struct("song", "performer", "peak", "debut", "popularity", "seen").alias("facts")
    inputs = model_ops.impute_candidates(bundle.imputer, featured.withColumn("facts", facts), [*RUN, "track_id", "facts", *texts])
    predicted = model_ops.with_prediction(bundle.forest, inputs).select(*RUN, "track_id", "facts.*", "prediction")
    hit = F.col("prediction").isin(list(hit_tiers))
    place = F.row_number().over(Window.partitionBy(*RUN, hit).orderBy(F.desc_nulls_last("popularity"), "seen"))
    placed = predicted.withColumn("place", place).withColumn("position", F.when(hit & (F.col("place") <= k), F.col("place")))
    return stored(placed.select(*HISTORY_COLUMNS))


def announcements(runs: DataFrame, scored: DataFrame, header: str = model_ops.DEFAULT_HEADER) -> DataFrame:
    """One message for each run; the header alone when no hit was predicted."""
    hits = scored.filter("position is not null").select(*RUN, "position", "song", "performer")
    return runs.join(hits, RUN, "left").groupBy(*RUN).agg(model_ops.announcement(header).alias("message"))


def write_outbox(messages: DataFrame, outbox_path: str) -> None:
    """Announce ``messages``; each takes the place of an earlier one of its chart and week.

    A write adds rows under the next edition number and touches no stored file, so a stop halfway
    leaves the outbox as it was, and a long history takes no more files than a single week.
    """
    spark = messages.sparkSession
    latest = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path).agg(F.max("edition")).first()[0] if exists(spark, outbox_path) else None
    messages.select(*RUN, "message").withColumn("edition", F.lit((latest or 0) + 1).cast("long")).write.mode("append").parquet(outbox_path)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The announcement in force for each chart and week."""
    rows = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)
    return first_per_group(rows, RUN, [F.desc("edition"), F.asc("message")]).select(*RUN, "message")


def predict_weekly_hits(
    spark: SparkSession, root: str, bundle_path: str, outbox_path: str, as_of: dt.datetime = AS_OF_TIME, chart: str | None = None
) -> DataFrame:
    """Announce the hits of one chart's latest week on or before ``as_of``; returns that week's row of the outbox.

    Without ``chart``, the first one by name is taken.
    """
    chart_weeks = chart_ops.readable_weeks(Tables(spark, root).chart_entries)
    chart = chart or chart_weeks.agg(F.min("chart")).first()[0]
    runs = (
        chart_weeks.filter((F.col("chart") == chart) & (F.col("week") <= F.lit(as_of.date()))).groupBy("chart")
        .agg(F.max("week").alias("week")).withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
    )
    followed = catalog_ops.followed_by_chart(Tables(spark, root).playlists, chart)
    scored = score_weeks(spark, root, Bundle.load(spark, bundle_path), runs, chart_weeks, followed)
    write_outbox(announcements(runs, scored), outbox_path)
    return read_outbox(spark, outbox_path).join(runs, RUN, "left_semi").select("week", "message")


def weekly_hits_by_week(spark: SparkSession, root: str, bundle_path: str, outbox_path: str) -> DataFrame:
    """Score every week of every chart from the playlists followed at the time, and announce each week's hits."""
    t = Tables(spark, root)
    chart_weeks = chart_ops.readable_weeks(t.chart_entries)
    runs = weekly_runs(chart_weeks)
    scored = score_weeks(spark, root, Bundle.load(spark, bundle_path), runs, chart_weeks, t.playlist_history)
    write_outbox(announcements(runs, scored), outbox_path)
    return scored


def predict_chart_hits(spark: SparkSession, root: str, bundle_path: str) -> DataFrame:
    """Score the songs on the charts themselves, for every week, and place each week's most popular predicted hits."""
    chart_weeks = chart_ops.readable_weeks(Tables(spark, root).chart_entries)
    return score_candidates(spark, root, Bundle.load(spark, bundle_path), chart_track_records(spark, root, chart_weeks))


def announcement_outcomes(scored: DataFrame, chart_weeks: DataFrame, tracks: DataFrame, top: int = 5) -> DataFrame:
    """For each scored week that has a next one: how many candidates and announced hits reached its ``top`` places."""
    following = chart_weeks.withColumn("week", F.date_sub("week", 7))
    leaders = following.filter(F.col("week_position") <= top).select(*RUN, "song", F.col("performer").alias("credit")).distinct()
    named = scored.join(tracks.filter(F.length("first_artist") > 0).select("track_id", "first_artist"), "track_id")
    reached = (
        named.join(leaders, [*RUN, "song"]).filter(F.contains("credit", "first_artist"))
        .select(*RUN, "track_id").distinct().withColumn("reached", F.lit(True))
    )
    rows = scored.join(following.select(*RUN).distinct(), RUN, "left_semi").join(reached, [*RUN, "track_id"], "left")
    correct = F.count_if(F.col("reached") & F.col("position").isNotNull())
    return rows.groupBy(*RUN).agg(
        F.count("*").alias("n_candidates"), F.count("reached").alias("n_reached"),
        F.count("position").alias("n_announced"), correct.alias("n_correct"), (correct > 0).alias("came_true"),
    )
