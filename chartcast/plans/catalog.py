"""Catalogue and playlist reports over a folder of landed tables: each takes ``(spark, root)``.

Weekly reports score the state on ``DEFAULT_AS_OF``: the latest playlist snapshots
fetched by that moment, and the chart week on or before that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chartcast.operators import artists
from chartcast.operators import catalog as ops
from chartcast.operators import charts as chart_ops
from chartcast.plans.charts import DEFAULT_AS_OF
from chartcast.sources.tables import Tables

AS_OF_TIME = dt.datetime(DEFAULT_AS_OF.year, DEFAULT_AS_OF.month, DEFAULT_AS_OF.day)


def flatten_catalog_tracks(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_catalog_tracks(Tables(spark, root).catalog_tracks)


def flatten_track_audio(spark: SparkSession, root: str) -> DataFrame:
    return ops.flatten_track_audio(Tables(spark, root).track_audio)


def ingest_catalog_payloads(spark: SparkSession, root: str) -> DataFrame:
    from chartcast.sources import ingest

    t = Tables(spark, root)
    return ingest.ingest_catalog_table(spark, t.catalog_tracks, t.track_audio)


def playlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    return ops.playlist_tracks(Tables(spark, root).playlists)


def union_playlist_tracks(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF_TIME) -> DataFrame:
    playlists = Tables(spark, root).playlists
    return ops.union_playlist_tracks(playlists, ops.playlist_order(spark, playlists, None), as_of)


def attach_audio(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.attach_audio(
        union_playlist_tracks(spark, root),
        ops.flatten_catalog_tracks(t.catalog_tracks),
        ops.flatten_track_audio(t.track_audio),
    )


def snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, chart: str | None = None) -> DataFrame:
    return chart_ops.chart_snapshot(chart_ops.readable_weeks(Tables(spark, root).chart_entries), chart, as_of)


def match_tracks_to_chart(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF_TIME) -> DataFrame:
    t = Tables(spark, root)
    tracks = ops.flatten_catalog_tracks(t.catalog_tracks)
    candidates = union_playlist_tracks(spark, root, as_of).select("track_id").join(tracks, "track_id")
    return ops.match_tracks_to_chart(candidates, snapshot(spark, root, as_of.date()))


def weekly_candidates(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF_TIME) -> DataFrame:
    t = Tables(spark, root)
    return ops.weekly_candidates(
        match_tracks_to_chart(spark, root, as_of),
        ops.flatten_catalog_tracks(t.catalog_tracks),
        ops.flatten_track_audio(t.track_audio),
        as_of.date(),
    )


def resolve_chart_tracks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.resolve_chart_tracks(snapshot(spark, root), ops.flatten_catalog_tracks(t.catalog_tracks))


def song_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.song_ids(ops.flatten_catalog_tracks(Tables(spark, root).catalog_tracks))


def strip_featuring(spark: SparkSession, root: str) -> DataFrame:
    return ops.strip_featuring_names(Tables(spark, root).catalog_tracks)


def strip_accents(spark: SparkSession, root: str) -> DataFrame:
    return ops.strip_accents_names(Tables(spark, root).catalog_tracks)


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.normalize_titles(t.chart_entries, t.catalog_tracks)


def split_artists(spark: SparkSession, root: str) -> DataFrame:
    return ops.split_artist_credits(Tables(spark, root).chart_entries)


def suggest_artist_spellings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artists.suggest_artist_spellings(t.chart_entries, t.audio_features, t.lyrics, t.catalog_tracks)


def search_queries(spark: SparkSession, root: str) -> DataFrame:
    return ops.search_queries(Tables(spark, root).chart_entries)


def impute_musical_key(spark: SparkSession, root: str) -> DataFrame:
    return ops.impute_musical_key(Tables(spark, root).audio_features)
