"""Catalogue payloads, playlists and matching catalogue tracks to chart entries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartcast.functions import reference_sql as R
from chartcast.functions.text import (
    catalog_query,
    normalize_title,
    post_query,
    song_key,
    split_artists,
    strip_accents,
    strip_featuring,
    substrings_of_length,
)
from chartcast.operators.common import dense_index, first_per_group
from chartcast.sources.schemas import AUDIO_COLUMNS


# Characters of an entry's title that find the tracks whose title may contain it.
TITLE_START = 3


def key_filled(key):
    """Musical key, or -1 when it is missing or not a pitch class 0-11."""
    return F.when(key.between(0, 11), key).otherwise(F.lit(-1))


def flatten_catalog_tracks(catalog: DataFrame) -> DataFrame:
    """One typed row per track id; a repeated id keeps its most popular payload."""
    best = first_per_group(
        catalog,
        ["id"],
        [F.desc_nulls_last("popularity"), F.desc_nulls_last("name"), F.asc_nulls_last("duration_ms")],
    )
    artists = F.transform(F.col("artists"), lambda a: a["name"])
    return best.select(
        F.col("id").alias("track_id"),
        "name",
        strip_featuring(F.col("name")).alias("song"),
        artists.alias("artists"),
        F.get(artists, 0).alias("first_artist"),
        "duration_ms",
        "explicit",
        "popularity",
    )


def flatten_track_audio(track_audio: DataFrame) -> DataFrame:
    """The twelve audio features of each track from the first element of its payload."""
    first = F.get(F.col("features"), 0)
    rows = track_audio.select("track_id", first.alias("f"))
    best = first_per_group(
        rows,
        ["track_id"],
        [F.col("f").isNull().asc(), F.desc_nulls_last("f.danceability"), F.desc_nulls_last("f.tempo")],
    )
    cols = [F.col(f"f.{c}").alias(c) for c in AUDIO_COLUMNS]
    out = best.select("track_id", *cols)
    return out.select(
        "track_id",
        "danceability",
        "energy",
        "key",
        F.coalesce(F.col("key"), F.lit(-1)).alias("key_filled"),
        *[c for c in AUDIO_COLUMNS if c not in ("danceability", "energy", "key")],
    )


def ingest_catalog_payloads(catalog: DataFrame, track_audio: DataFrame) -> DataFrame:
    """Catalogue facts and audio features flattened into one typed track table."""
    tracks = flatten_catalog_tracks(catalog)
    audio = flatten_track_audio(track_audio)
    joined = tracks.join(audio, "track_id", "left")
    return joined.select(
        "track_id",
        "name",
        "song",
        "artists",
        "duration_ms",
        "explicit",
        "popularity",
        *[F.coalesce(F.col("key"), F.lit(-1)).alias("key") if c == "key" else F.col(c) for c in AUDIO_COLUMNS],
    )


def playlist_tracks(playlists: DataFrame) -> DataFrame:
    """One row per listed item of each snapshot with its 0-based position and track id."""
    snaps = playlists.select("playlist_id", "fetched_at", "items").distinct()
    items = snaps.select("playlist_id", "fetched_at", F.posexplode("items").alias("pos", "item"))
    return items.filter(F.col("item.track.id").isNotNull()).select(
        "playlist_id", "fetched_at", F.col("pos").cast("int").alias("pos"), F.col("item.track.id").alias("track_id")
    )


def playlist_order(spark: SparkSession, playlists: DataFrame, playlist_ids: list[str] | None) -> DataFrame:
    """``(playlist_id, list_no)``: the given ids in order, or every playlist by id."""
    if playlist_ids is not None:
        return spark.createDataFrame(
            [(pid, i) for i, pid in enumerate(playlist_ids)], "playlist_id string, list_no int"
        )
    ids = dense_index(playlists.select("playlist_id").distinct(), [F.asc("playlist_id")], "list_no")
    return ids.select("playlist_id", F.col("list_no").cast("int").alias("list_no"))


def union_playlist_tracks(playlists: DataFrame, order: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct candidate track ids of the listed playlists' latest snapshots, first-seen order.

    ``seen_order`` ranks the candidates over all playlists, from 0.
    """
    current = first_per_group(
        playlists.filter(F.col("fetched_at") <= F.lit(as_of)).join(order, "playlist_id"),
        ["playlist_id"],
        [F.desc("fetched_at")],
    ).select("playlist_id", "fetched_at", "items", "list_no")
    items = current.select("list_no", F.posexplode("items").alias("pos", "item")).filter(
        F.col("item.track.id").isNotNull()
    )
    first_seen = items.groupBy(F.col("item.track.id").alias("track_id")).agg(
        F.min(F.struct("list_no", F.col("pos").cast("int").alias("pos"))).alias("s")
    )
    ranked = dense_index(first_seen.select("track_id", "s.list_no", "s.pos"), [F.asc("list_no"), F.asc("pos")], "seen_order")
    return ranked.select("track_id", "list_no", "pos", F.col("seen_order").cast("int").alias("seen_order"))


def followed_by_chart(playlists: DataFrame, chart: str) -> DataFrame:
    """Snapshots of playlists that are all followed for one chart, in order of their ids."""
    return playlists.select(F.lit(chart).alias("chart"), F.lit(0).alias("list_no"), "playlist_id", "fetched_at", "items")


def tracks_by_run(runs: DataFrame, followed: DataFrame) -> DataFrame:
    """``(chart, week, track_id, seen)``: tracks of each run's playlists, each at its latest snapshot by ``as_of``.

    ``seen`` is the first place that holds the track, in order of list number, playlist and
    position. Runs and snapshots are merged in time order, so that no run meets all snapshots.
    """
    playlist = ["chart", "playlist_id"]
    landed = followed.select(*playlist, F.col("fetched_at").alias("at"), F.lit(None).cast("date").alias("week"), "fetched_at")
    asked = runs.join(followed.select(*playlist).distinct(), "chart").select(
        *playlist, F.col("as_of").alias("at"), "week", F.lit(None).cast("timestamp_ntz").alias("fetched_at")
    )
    latest = F.max("fetched_at").over(Window.partitionBy(*playlist).orderBy("at"))
    current = landed.unionByName(asked).withColumn("fetched_at", latest).filter("week is not null and fetched_at is not null").drop("at")
    snapshots = followed.dropDuplicates([*playlist, "fetched_at"])
    items = current.join(snapshots, [*playlist, "fetched_at"]).select(
        "chart", "week", "list_no", "playlist_id", F.posexplode("items").alias("pos", "item")
    )
    return items.filter(F.col("item.track.id").isNotNull()).groupBy("chart", "week", F.col("item.track.id").alias("track_id")).agg(
        F.min(F.struct("list_no", "playlist_id", "pos")).alias("seen")
    )


def attach_audio(track_ids: DataFrame, tracks: DataFrame, audio: DataFrame) -> DataFrame:
    """Catalogue facts (inner) and optional audio features (left) of each candidate track."""
    joined = track_ids.select("track_id").join(tracks, "track_id").join(audio, "track_id", "left")
    return joined.select(
        "track_id",
        "name",
        "first_artist",
        "duration_ms",
        "explicit",
        "popularity",
        *[F.coalesce(F.col("key"), F.lit(-1)).alias("key") if c == "key" else F.col(c) for c in AUDIO_COLUMNS],
    )


def match_tracks_to_chart(candidates: DataFrame, snapshot: DataFrame, keys: Sequence[str] = (), contained: bool = False) -> DataFrame:
    """Attach to each candidate track the chart entry of its title whose credit contains
    the track's first artist; the entry with the largest rank wins. Unmatched tracks stay.

    Titles must be equal, or with ``contained`` the entry's title must lie inside the track's
    normalised one. Both sides may hold several charts and weeks; ``keys`` names the columns
    that tell them apart.
    """
    entries = snapshot.select(
        *[F.col(key).alias(f"e_{key}") for key in keys],
        F.col("song").alias("e_song"),
        F.col("performer").alias("e_performer"),
        "rank",
        "peak",
        "last_pos",
        "weeks",
    )
    tracks = candidates.select(*keys, "track_id", "song", "first_artist")
    same_title = F.col("song") == F.col("e_song")
    if contained:
        # Tracks meet only entries whose title starts with one of their own short substrings.
        tracks = tracks.withColumn("title", normalize_title(F.col("song")))
        pieces = F.flatten(F.array(*[substrings_of_length(F.col("title"), size) for size in range(1, TITLE_START + 1)]))
        tracks = tracks.withColumn("piece", F.explode_outer(F.array_distinct(pieces)))
        starts = F.col("piece") == F.substring("e_song", 1, TITLE_START)
        same_title = starts & (F.length("e_song") > 0) & F.contains(F.col("title"), F.col("e_song"))
    cond = same_title & (F.length("first_artist") > 0) & F.contains(F.col("e_performer"), F.col("first_artist"))
    for key in keys:
        cond = cond & (F.col(key) == F.col(f"e_{key}"))
    best = first_per_group(tracks.join(entries, cond, "left"), [*keys, "track_id"], [F.desc_nulls_last("rank")])
    return best.select(
        *keys,
        "track_id",
        "song",
        F.coalesce(F.col("e_performer"), F.col("first_artist")).alias("performer"),
        "rank",
        "peak",
        "last_pos",
        "weeks",
    )


def weekly_candidates(
    matched: DataFrame, tracks: DataFrame, audio: DataFrame, as_of: dt.date | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """The scoring record of each candidate: unmatched tracks, and matched ones rising at peak.

    Records are stamped with ``as_of``, or carry the ``keys`` of :func:`match_tracks_to_chart`.
    """
    peak = F.nullif(F.col("peak"), F.lit(0))
    last = F.nullif(F.col("last_pos"), F.lit(0))
    matched_flag = F.col("rank").isNotNull()
    rising = (peak.isNull() | (peak == F.col("rank"))) & (last.isNull() | (last > F.col("rank")))
    kept = matched.filter(~matched_flag | rising).select(
        *keys,
        "track_id",
        "song",
        "performer",
        F.when(matched_flag, F.col("rank")).alias("peak"),
        F.when(matched_flag, F.col("weeks")).alias("weeks_on_chart"),
        F.when(matched_flag, F.coalesce(last, F.col("rank"))).alias("debut"),
    )
    facts = tracks.select("track_id", "explicit", "duration_ms", "popularity")
    joined = kept.join(facts, "track_id", "left").join(audio, "track_id", "left")
    return joined.select(
        *(keys or [F.lit(as_of).alias("week")]),
        "track_id",
        song_key(F.col("song"), F.col("performer")).alias("song_id"),
        "song",
        "performer",
        "peak",
        "weeks_on_chart",
        "explicit",
        "duration_ms",
        "popularity",
        *[F.coalesce(F.col("key"), F.lit(-1)).alias("key") if c == "key" else F.col(c) for c in AUDIO_COLUMNS],
        "debut",
    )


def resolve_chart_tracks(snapshot: DataFrame, tracks: DataFrame, key: str = "rank") -> DataFrame:
    """Resolve each chart entry to its best acceptable catalogue track (or null).

    Acceptable: the entry title is inside the normalised track name or the reverse, and
    an artist of the split credit equals an accent-stripped track artist, or the
    normalised accent-stripped first artist equals the normalised credit. Both artist
    tests are equalities, so candidate pairs come from two equi-joins on artist keys
    instead of comparing every entry with every track. ``key`` names the column that
    identifies an entry.
    """
    entries = snapshot.select(key, "song", "performer").filter(F.length("song") > 0)
    entry_artists = entries.select(
        key, F.explode(F.array_distinct(split_artists(F.col("performer")))).alias("akey")
    )
    entry_credit = entries.select(key, normalize_title(F.col("performer")).alias("ckey")).filter(
        F.length("ckey") > 0
    )
    cand = tracks.select(
        "track_id", "popularity", normalize_title(F.col("name")).alias("norm_name"), "artists", "first_artist"
    ).filter(F.length("norm_name") > 0)
    track_artists = cand.select(
        "track_id", F.explode(F.array_distinct(F.transform("artists", strip_accents))).alias("akey")
    ).filter(F.length("akey") > 0)
    track_credit = cand.select(
        "track_id", normalize_title(strip_accents(F.col("first_artist"))).alias("ckey")
    ).filter(F.length("ckey") > 0)
    pairs = (
        entry_artists.join(track_artists, "akey")
        .select(key, "track_id")
        .unionByName(entry_credit.join(track_credit, "ckey").select(key, "track_id"))
        .distinct()
    )
    scored = (
        pairs.join(entries, key)
        .join(cand.select("track_id", "popularity", "norm_name"), "track_id")
        .filter(F.contains(F.col("norm_name"), F.col("song")) | F.contains(F.col("song"), F.col("norm_name")))
    )
    best = first_per_group(scored, [key], [F.desc_nulls_last("popularity"), F.asc("track_id")]).select(
        key, "track_id"
    )
    return snapshot.select(key, "song", "performer").join(best, key, "left")


def song_ids(tracks: DataFrame) -> DataFrame:
    """Song key of each catalogue track: its title followed by its artists joined by ', '."""
    return tracks.select(
        "track_id",
        F.when(F.col("artists").isNotNull(), F.concat(F.col("song"), F.array_join("artists", ", "))).alias(
            "song_id"
        ),
    )


def strip_featuring_names(catalog: DataFrame) -> DataFrame:
    names = catalog.select("name").distinct()
    return names.select(
        "name",
        strip_featuring(F.col("name"), "feat").alias("title_feat"),
        strip_featuring(F.col("name"), "feat_with").alias("title_feat_with"),
    )


def strip_accents_names(catalog: DataFrame) -> DataFrame:
    names = catalog.select(F.explode("artists").alias("a")).select(F.col("a.name").alias("name"))
    names = names.filter(F.col("name").isNotNull()).distinct()
    return names.select("name", strip_accents(F.col("name")).alias("plain"))


def normalize_titles(chart: DataFrame, catalog: DataFrame) -> DataFrame:
    titles = chart.select(F.col("song").alias("title")).unionByName(catalog.select(F.col("name").alias("title")))
    titles = titles.filter(F.col("title").isNotNull()).distinct()
    return titles.select("title", normalize_title(F.col("title")).alias("norm"))


def split_artist_credits(chart: DataFrame) -> DataFrame:
    credits = chart.select("performer").filter(F.col("performer").isNotNull()).distinct()
    return credits.select("performer", split_artists(F.col("performer")).alias("artists"))


def search_queries(chart: DataFrame) -> DataFrame:
    pairs = chart.select("song", "performer").distinct()
    return pairs.select(
        "song",
        "performer",
        catalog_query(F.col("song"), F.col("performer")).alias("catalog_query"),
        post_query(F.col("song"), F.col("performer")).alias("post_query"),
    )


def impute_musical_key(audio: DataFrame) -> DataFrame:
    return audio.filter(F.col("track_id").isNotNull()).select(
        "song_id", "track_id", key_filled(F.col("key")).alias("key_filled")
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_AUDIO = ", ".join(AUDIO_COLUMNS)

FLAT_TRACKS_CTE = f"""ft AS (
  SELECT id AS track_id, name, {R.strip_featuring('name')} AS song,
         CASE WHEN artists IS NULL THEN NULL ELSE list_transform(artists, lambda a: a.name) END AS artists,
         CASE WHEN len(artists) > 0 THEN artists[1].name END AS first_artist,
         duration_ms, explicit, popularity
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY popularity DESC NULLS LAST, name DESC NULLS LAST,
        duration_ms ASC NULLS LAST) AS rn FROM catalog_tracks) WHERE rn = 1)"""

FLAT_AUDIO_CTE = f"""fa AS (
  SELECT track_id, f.danceability, f.energy, f.key, coalesce(f.key, -1) AS key_filled, f.loudness, f.mode,
         f.speechiness, f.acousticness, f.instrumentalness, f.liveness, f.valence, f.tempo, f.time_signature
  FROM (SELECT track_id, f, row_number() OVER (PARTITION BY track_id ORDER BY (f IS NULL) ASC,
          f.danceability DESC NULLS LAST, f.tempo DESC NULLS LAST) AS rn
        FROM (SELECT track_id, CASE WHEN len(features) > 0 THEN features[1] END AS f FROM track_audio))
  WHERE rn = 1)"""

FLATTEN_CATALOG_TRACKS_SQL = f"WITH {FLAT_TRACKS_CTE} SELECT * FROM ft"

FLATTEN_TRACK_AUDIO_SQL = f"WITH {FLAT_AUDIO_CTE} SELECT * FROM fa"

INGEST_CATALOG_PAYLOADS_SQL = f"""
WITH {FLAT_TRACKS_CTE}, {FLAT_AUDIO_CTE}
SELECT ft.track_id, name, song, artists, duration_ms, explicit, popularity, danceability, energy,
       coalesce(key, -1) AS key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence,
       tempo, time_signature
FROM ft LEFT JOIN fa ON ft.track_id = fa.track_id
"""

PLAYLIST_TRACKS_SQL = """
SELECT playlist_id, fetched_at, CAST(pos - 1 AS INTEGER) AS pos, item.track.id AS track_id
FROM (SELECT playlist_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS pos
      FROM (SELECT DISTINCT playlist_id, fetched_at, items FROM playlists))
WHERE item.track.id IS NOT NULL
"""


def union_playlist_tracks_cte(as_of: str) -> str:
    """Candidates of every playlist (ordered by id) as of ``as_of`` (a timestamp literal)."""
    return f"""po AS (SELECT playlist_id, CAST(row_number() OVER (ORDER BY playlist_id) - 1 AS INTEGER) AS list_no
        FROM (SELECT DISTINCT playlist_id FROM playlists)),
cur AS (SELECT * FROM (SELECT p.*, po.list_no, row_number() OVER (PARTITION BY p.playlist_id
        ORDER BY fetched_at DESC) AS rn FROM playlists p JOIN po USING (playlist_id)
        WHERE fetched_at <= TIMESTAMP '{as_of}') WHERE rn = 1),
it AS (SELECT list_no, item.track.id AS track_id, pos - 1 AS pos FROM (SELECT list_no, unnest(items) AS item,
        generate_subscripts(items, 1) AS pos FROM cur) WHERE item.track.id IS NOT NULL),
fs AS (SELECT track_id, min((list_no, pos)) AS s FROM it GROUP BY track_id),
upt AS (SELECT track_id, CAST(s[1] AS INTEGER) AS list_no, CAST(s[2] AS INTEGER) AS pos,
        CAST(row_number() OVER (ORDER BY s[1], s[2]) - 1 AS INTEGER) AS seen_order FROM fs)"""


def union_playlist_tracks_sql(as_of: str) -> str:
    return f"WITH {union_playlist_tracks_cte(as_of)} SELECT * FROM upt"


def attach_audio_sql(as_of: str) -> str:
    cols = ", ".join("coalesce(fa.key, -1) AS key" if c == "key" else f"fa.{c}" for c in AUDIO_COLUMNS)
    return f"""
WITH {union_playlist_tracks_cte(as_of)}, {FLAT_TRACKS_CTE}, {FLAT_AUDIO_CTE}
SELECT ft.track_id, ft.name, ft.first_artist, ft.duration_ms, ft.explicit, ft.popularity, {cols}
FROM upt JOIN ft ON upt.track_id = ft.track_id LEFT JOIN fa ON ft.track_id = fa.track_id
"""


def match_tracks_cte(as_of_ts: str, snapshot_sql: str) -> str:
    return f"""{union_playlist_tracks_cte(as_of_ts)}, {FLAT_TRACKS_CTE}, {FLAT_AUDIO_CTE},
snap AS ({snapshot_sql}),
cand AS (SELECT ft.track_id, ft.song, ft.first_artist FROM upt JOIN ft ON upt.track_id = ft.track_id),
mj AS (SELECT c.track_id, c.song, c.first_artist, s.performer AS e_performer, s.rank, s.peak, s.last_pos, s.weeks
       FROM cand c LEFT JOIN snap s ON c.song = s.song AND length(c.first_artist) > 0
            AND contains(s.performer, c.first_artist)),
mt AS (SELECT track_id, song, coalesce(e_performer, first_artist) AS performer, rank, peak, last_pos, weeks
       FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY rank DESC NULLS LAST) AS rn FROM mj)
       WHERE rn = 1)"""


def match_tracks_to_chart_sql(as_of_ts: str, snapshot_sql: str) -> str:
    return f"WITH {match_tracks_cte(as_of_ts, snapshot_sql)} SELECT * FROM mt"


def weekly_candidates_cte(as_of_ts: str, as_of_date: str, snapshot_sql: str) -> str:
    audio = ", ".join("coalesce(fa.key, -1) AS key" if c == "key" else f"fa.{c}" for c in AUDIO_COLUMNS)
    return f"""{match_tracks_cte(as_of_ts, snapshot_sql)},
kept AS (SELECT track_id, song, performer,
           CASE WHEN rank IS NOT NULL THEN rank END AS peak,
           CASE WHEN rank IS NOT NULL THEN weeks END AS weeks_on_chart,
           CASE WHEN rank IS NOT NULL THEN coalesce(nullif(last_pos, 0), rank) END AS debut
         FROM mt
         WHERE rank IS NULL OR ((nullif(peak, 0) IS NULL OR nullif(peak, 0) = rank)
               AND (nullif(last_pos, 0) IS NULL OR nullif(last_pos, 0) > rank))),
wc AS (SELECT DATE '{as_of_date}' AS week, k.track_id, k.song || k.performer AS song_id, k.song, k.performer,
         k.peak, k.weeks_on_chart, ft.explicit, ft.duration_ms, ft.popularity, {audio}, k.debut
       FROM kept k LEFT JOIN ft ON k.track_id = ft.track_id LEFT JOIN fa ON k.track_id = fa.track_id)"""


def weekly_candidates_sql(as_of_ts: str, as_of_date: str, snapshot_sql: str) -> str:
    return f"WITH {weekly_candidates_cte(as_of_ts, as_of_date, snapshot_sql)} SELECT * FROM wc"


SONG_IDS_SQL = f"""
WITH {FLAT_TRACKS_CTE}
SELECT track_id, CASE WHEN artists IS NOT NULL THEN song || array_to_string(artists, ', ') END AS song_id FROM ft
"""

STRIP_FEATURING_SQL = f"""
SELECT name, {R.strip_featuring('name', 'feat')} AS title_feat, {R.strip_featuring('name', 'feat_with')} AS title_feat_with
FROM (SELECT DISTINCT name FROM catalog_tracks)
"""

STRIP_ACCENTS_SQL = f"""
SELECT name, {R.strip_accents('name')} AS plain
FROM (SELECT DISTINCT a.name AS name FROM (SELECT unnest(artists) AS a FROM catalog_tracks) WHERE a.name IS NOT NULL)
"""

NORMALIZE_TITLES_SQL = f"""
SELECT title, {R.normalize_title('title')} AS norm
FROM (SELECT song AS title FROM chart_entries UNION SELECT name FROM catalog_tracks) WHERE title IS NOT NULL
"""

SPLIT_ARTISTS_SQL = f"""
SELECT performer, {R.split_artists('performer')} AS artists
FROM (SELECT DISTINCT performer FROM chart_entries WHERE performer IS NOT NULL)
"""

SEARCH_QUERIES_SQL = f"""
SELECT song, performer,
  CASE WHEN len({R.split_artists('performer')}) >= 2
       THEN concat_ws(' ', song, array_to_string({R.split_artists('performer')}, ' '))
       ELSE concat_ws(' ', song, performer) END AS catalog_query,
  concat_ws(' ', song, performer) AS post_query
FROM (SELECT DISTINCT song, performer FROM chart_entries)
"""

IMPUTE_MUSICAL_KEY_SQL = """
SELECT song_id, track_id, CASE WHEN key BETWEEN 0 AND 11 THEN key ELSE -1 END AS key_filled
FROM audio_features WHERE track_id IS NOT NULL
"""


def resolve_chart_tracks_sql(snapshot_sql: str) -> str:
    return f"""
WITH {FLAT_TRACKS_CTE}, snap AS ({snapshot_sql}),
ent AS (SELECT rank, song, performer, {R.split_artists('performer')} AS sa, {R.normalize_title('performer')} AS ckey
        FROM snap),
tr AS (SELECT track_id, popularity, {R.normalize_title('name')} AS norm_name,
          list_transform(artists, lambda a: {R.strip_accents('a')}) AS pa,
          {R.normalize_title(R.strip_accents('first_artist'))} AS fkey
       FROM ft),
ok AS (SELECT e.rank, t.track_id, t.popularity FROM ent e, tr t
       WHERE length(e.song) > 0 AND length(t.norm_name) > 0
         AND (contains(t.norm_name, e.song) OR contains(e.song, t.norm_name))
         AND (len(list_filter(e.sa, lambda x: list_contains(list_filter(t.pa, lambda y: y <> ''), x))) > 0
              OR (length(e.ckey) > 0 AND e.ckey = t.fkey))),
best AS (SELECT rank, track_id FROM (SELECT *, row_number() OVER (PARTITION BY rank
         ORDER BY popularity DESC NULLS LAST, track_id) AS rn FROM ok) WHERE rn = 1)
SELECT s.rank, s.song, s.performer, b.track_id FROM snap s LEFT JOIN best b ON s.rank = b.rank
"""
