"""Queries compared with their reference SQL (run by DuckDB) on the shared tables,
plus invariants for the jobs whose output depends on a fit."""

import pytest
from pyspark.sql import functions as F

from chartcast.operators import catalog as catalog_ops
from chartcast.operators import charts as chart_ops
from chartcast.operators import lyrics as lyric_ops
from chartcast.operators import tweets as tweet_ops
from chartcast.plans import catalog, charts, lyrics, text
from chartcast.sources import ingest
from chartcast.testing import assert_matches_sql, duckdb_frame

AS_OF = charts.DEFAULT_AS_OF.isoformat()
AS_OF_TS = catalog.AS_OF_TIME.isoformat(sep=" ")

CASES = [
    (charts.parse_week_ids, chart_ops.PARSE_WEEK_IDS_SQL),
    (charts.latest_per_song, chart_ops.LATEST_PER_SONG_SQL),
    (charts.debut_positions, chart_ops.DEBUT_POSITIONS_SQL),
    (charts.songs_with_debut, chart_ops.SONGS_WITH_DEBUT_SQL),
    (charts.song_features_base, chart_ops.SONG_FEATURES_BASE_SQL),
    (charts.tier_debut_summary, chart_ops.TIER_DEBUT_SUMMARY_SQL),
    (charts.tier_distribution, chart_ops.TIER_DISTRIBUTION_SQL),
    (charts.renumber_songs, chart_ops.RENUMBER_SONGS_SQL),
    (charts.join_chart_audio, chart_ops.JOIN_CHART_AUDIO_SQL),
    (charts.slice_songs, chart_ops.SLICE_SONGS_SQL),
    (charts.chart_snapshot, chart_ops.chart_snapshot_sql(AS_OF)),
    (charts.rising_at_peak, chart_ops.rising_at_peak_sql(AS_OF)),
    (catalog.flatten_catalog_tracks, catalog_ops.FLATTEN_CATALOG_TRACKS_SQL),
    (catalog.flatten_track_audio, catalog_ops.FLATTEN_TRACK_AUDIO_SQL),
    (catalog.union_playlist_tracks, catalog_ops.union_playlist_tracks_sql(AS_OF_TS)),
    (catalog.match_tracks_to_chart, catalog_ops.match_tracks_to_chart_sql(AS_OF_TS, chart_ops.chart_snapshot_sql(AS_OF))),
    (catalog.resolve_chart_tracks, catalog_ops.resolve_chart_tracks_sql(chart_ops.chart_snapshot_sql(AS_OF))),
    (catalog.playlist_tracks, catalog_ops.PLAYLIST_TRACKS_SQL),
    (catalog.attach_audio, catalog_ops.attach_audio_sql(AS_OF_TS)),
    (catalog.weekly_candidates, catalog_ops.weekly_candidates_sql(AS_OF_TS, AS_OF, chart_ops.chart_snapshot_sql(AS_OF))),
    (catalog.song_ids, catalog_ops.SONG_IDS_SQL),
    (catalog.search_queries, catalog_ops.SEARCH_QUERIES_SQL),
    (catalog.impute_musical_key, catalog_ops.IMPUTE_MUSICAL_KEY_SQL),
    (catalog.normalize_titles, catalog_ops.NORMALIZE_TITLES_SQL),
    (lyrics.apply_lyric_corrections, lyric_ops.APPLY_LYRIC_CORRECTIONS_SQL),
    (lyrics.attach_lyrics, lyric_ops.ATTACH_LYRICS_SQL),
    (lyrics.drop_incomplete_songs, lyric_ops.DROP_INCOMPLETE_SONGS_SQL),
    (lyrics.lyric_lines, lyric_ops.LYRIC_LINES_SQL),
    (text.lookback_windows, tweet_ops.LOOKBACK_WINDOWS_SQL),
    (text.cap_tweets, tweet_ops.CAP_TWEETS_SQL),
    (lyrics.ingest_chart_entries, ingest.INGEST_CHART_ENTRIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    root = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, root), sql, root)


def test_tweet_search_equals_brute_force(spark, odd_dir):
    """The blocked keyword join finds exactly the pairs a full comparison finds."""
    got = {(r[0], r[1]) for r in text.tweets_for_songs(spark, odd_dir).select("song_id", "tweet_id").collect()}
    sql = f"""
    WITH {chart_ops.SONG_FEATURES_BASE_CTE},
    one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song, performer, week) rn FROM base) WHERE rn = 1),
    s AS (SELECT song_id, week, list_filter(regexp_split_to_array(lower(song || ' ' || performer), '\\s+'), lambda t: t <> '') AS toks FROM one),
    p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) rn FROM tweets) WHERE rn = 1)
    SELECT DISTINCT s.song_id, p.tweet_id FROM s JOIN p ON p.created_at >= s.week - INTERVAL 14 DAY AND p.created_at < s.week
    WHERE list_bool_and(list_transform(s.toks, lambda t: contains(lower(p.text), t)))
    """
    expected = {(r.song_id, r.tweet_id) for r in duckdb_frame(sql, odd_dir).itertuples()}
    assert got == expected


def test_tweet_upsert_is_idempotent(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/tweets.parquet")
    table = str(tmp_path / "tweets")
    first = raw.filter(F.col("tweet_id") % 2 == 0)
    ingest.upsert_tweets(spark, first, table)
    ingest.upsert_tweets(spark, raw, table)
    ingest.upsert_tweets(spark, raw, table)
    merged = ingest.read_tweet_table(spark, table)
    once = ingest.latest_collection(raw)
    assert merged.count() == once.count() == raw.select("tweet_id").distinct().count()
    assert merged.exceptAll(once.select(*merged.columns)).count() == 0


def test_split_ignores_partitioning(spark):
    from chartcast.operators.model import split_train_test

    ids = spark.range(5000).select(F.concat(F.lit("song"), F.col("id").cast("string")).alias("song_id"))
    a = split_train_test(ids.repartition(7)).collect()
    b = split_train_test(ids.repartition(3).orderBy(F.desc("song_id"))).collect()
    assert sorted(a) == sorted(b)
    share = sum(1 for r in a if r.split == "train") / len(a)
    assert 0.77 < share < 0.83
