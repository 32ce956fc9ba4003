"""Chart reports over a folder of landed tables: each takes ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chartcast.operators import charts as ops
from chartcast.sources.tables import Tables

# Titles removed from the training songs by default (none): callers pass their own list.
DEFAULT_EXCLUDED_TITLES: list[str] = []
# Scoring week used when a report needs one: the chart state on or before this date.
DEFAULT_AS_OF = dt.date(2019, 2, 8)


def parse_week_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_week_ids(Tables(spark, root).chart_entries)


def filter_chart_weeks(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_chart_weeks(Tables(spark, root).chart_entries)


def latest_per_song(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_per_song(ops.readable_weeks(Tables(spark, root).chart_entries))


def debut_positions(spark: SparkSession, root: str) -> DataFrame:
    return ops.debut_positions(ops.readable_weeks(Tables(spark, root).chart_entries))


def songs_with_debut(spark: SparkSession, root: str) -> DataFrame:
    return ops.songs_with_debut(Tables(spark, root).chart_entries)


def peak_tiers(spark: SparkSession, root: str) -> DataFrame:
    return ops.peak_tiers(Tables(spark, root).chart_entries)


def join_chart_audio(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.join_chart_audio(t.chart_entries, t.audio_features)


def song_features_base(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.song_features_base(t.chart_entries, t.audio_features)


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.tier_distribution(song_features_base(spark, root))


def tier_debut_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.tier_debut_summary(song_features_base(spark, root))


def renumber_songs(spark: SparkSession, root: str) -> DataFrame:
    return ops.renumber_songs(song_features_base(spark, root))


def slice_songs(spark: SparkSession, root: str) -> DataFrame:
    return ops.slice_songs(song_features_base(spark, root))


def exclude_titles(spark: SparkSession, root: str) -> DataFrame:
    return ops.exclude_titles(Tables(spark, root).chart_entries, DEFAULT_EXCLUDED_TITLES)


def chart_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.chart_snapshot(ops.readable_weeks(Tables(spark, root).chart_entries), None, DEFAULT_AS_OF)


def rising_at_peak(spark: SparkSession, root: str) -> DataFrame:
    return ops.rising_at_peak(chart_snapshot(spark, root))


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    from chartcast.operators.quality import profile_tables as profile
    from chartcast.sources.schemas import PROFILED_TABLES

    t = Tables(spark, root)
    return profile(spark, {name: t.get(name) for name in PROFILED_TABLES})


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    from chartcast.operators.quality import null_counts as count_nulls

    return count_nulls(Tables(spark, root).audio_features)
