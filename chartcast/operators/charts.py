"""Chart history: readable weeks, one row per song, debut positions and peak tiers.

Song identity is ``(song_id, song)``; ``song_id`` alone can collide because it is the
title and credit concatenated without a separator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcast.functions.dates import STUDY_END, STUDY_START, in_range, parse_week
from chartcast.functions.tiers import peak_tier, peak_tier_name
from chartcast.operators.common import dense_index, first_per_group
from chartcast.sources.schemas import AUDIO_COLUMNS

SONG_KEY = ["song_id", "song"]
CREDIT_KEY = ["song_id", "song", "performer"]


def with_week(chart: DataFrame) -> DataFrame:
    """Add ``week``, the chart week text read as a date (null when unreadable)."""
    return chart.withColumn("week", parse_week(F.col("week_id")))


def readable_weeks(chart: DataFrame) -> DataFrame:
    return dated(chart, F.col("week").isNotNull())


def parse_week_ids(chart: DataFrame) -> DataFrame:
    """One row per distinct week text with its date, null for junk."""
    return chart.select("week_id").distinct().select("week_id", parse_week(F.col("week_id")).alias("week"))


def dated(chart: DataFrame, wanted: Column) -> DataFrame:
    """Chart rows with their ``week``, where it is ``wanted``. Each distinct week text is read once."""
    # A filter on the grouping column itself would read the text of every row.
    weeks = chart.groupBy("week_id").agg(parse_week(F.max("week_id")).alias("week")).filter(wanted)
    # There are only a few texts for each week.
    return chart.join(F.broadcast(weeks), "week_id").select(*chart.columns, "week")


def filter_chart_weeks(chart: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Chart rows whose week lies in [start, end]; repeats kept, unreadable weeks dropped."""
    return dated(chart, in_range(F.col("week"), start, end))


def latest_per_song(chart_weeks: DataFrame) -> DataFrame:
    """Each song's row with the most weeks on chart (then latest week, best position, chart).

    ``chart_weeks`` must already carry a non-null ``week``.
    """
    best = first_per_group(
        chart_weeks,
        SONG_KEY,
        [F.desc("weeks_on_chart"), F.desc("week"), F.asc("week_position"), F.asc("chart")],
    )
    return best.select("song_id", "song", "performer", "chart", "week", "weeks_on_chart", "peak_position")


def debut_positions(chart_weeks: DataFrame) -> DataFrame:
    """Each song's position in its first chart week (rows with weeks_on_chart = 1)."""
    firsts = chart_weeks.filter(F.col("weeks_on_chart") == 1)
    debut = first_per_group(firsts, SONG_KEY, [F.asc("week"), F.asc("week_position"), F.asc("chart")])
    return debut.select("song_id", "song", F.col("week").alias("debut_week"), F.col("week_position").alias("debut"))


def songs_with_debut(chart: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> DataFrame:
    """Latest in-range row per song with its debut; songs that debuted before the range drop out."""
    ranged = filter_chart_weeks(chart, start, end)
    latest = latest_per_song(ranged)
    debut = debut_positions(ranged).select(*SONG_KEY, "debut")
    return latest.join(debut, SONG_KEY).select(
        "song_id", "song", "performer", "week", "weeks_on_chart", "peak_position", "debut"
    )


def peak_tiers(chart: DataFrame) -> DataFrame:
    """Tier code and name of each song's peak position (from its latest row)."""
    latest = latest_per_song(readable_weeks(chart))
    return latest.select(
        "song_id",
        "song",
        "peak_position",
        peak_tier(F.col("peak_position")).alias("tier"),
        peak_tier_name(F.col("peak_position")).alias("tier_name"),
    )


def join_chart_audio(chart: DataFrame, audio: DataFrame) -> DataFrame:
    """Inner join on song id, title and performer; every matching pair gives a row."""
    return chart.join(audio.select(*CREDIT_KEY, "track_id", "duration_ms", "popularity"), CREDIT_KEY).select(
        "chart",
        "week_id",
        "week_position",
        "song_id",
        "song",
        "performer",
        "weeks_on_chart",
        "peak_position",
        "track_id",
        "duration_ms",
        "popularity",
    )


def song_features_base(
    chart: DataFrame, audio: DataFrame, start: dt.date = STUDY_START, end: dt.date = STUDY_END
) -> DataFrame:
    """One row per song with final chart stats, debut, audio features and peak tier.

    Chart rows are joined to audio rows on (song_id, song, performer) and restricted to
    the study range. Because the chart-side ordering does not depend on the track, each
    credit is first reduced to its best chart row and its debut (map-side partial
    reduction), so the join fans out one row per credit and track instead of one per
    chart week and track.
    """
    ranged = filter_chart_weeks(chart, start, end)
    best_per_credit = first_per_group(
        ranged, CREDIT_KEY, [F.desc("weeks_on_chart"), F.desc("week"), F.asc("week_position"), F.asc("chart")]
    ).select(*CREDIT_KEY, "week", "weeks_on_chart", "peak_position", "week_position", "chart")
    audio_cols = audio.select(*CREDIT_KEY, "track_id", "explicit", "duration_ms", "popularity", *AUDIO_COLUMNS)
    joined = best_per_credit.join(audio_cols, CREDIT_KEY)
    best = first_per_group(
        joined,
        SONG_KEY,
        [
            F.desc("weeks_on_chart"),
            F.desc("week"),
            F.asc_nulls_last("track_id"),
            F.asc("week_position"),
            F.asc("chart"),
            F.asc("performer"),
            F.asc_nulls_last("duration_ms"),
            F.asc_nulls_last("popularity"),
        ],
    )
    credit_debut = (
        ranged.filter(F.col("weeks_on_chart") == 1)
        .groupBy(*CREDIT_KEY)
        .agg(F.min(F.struct("week", "week_position")).alias("d"))
        .join(audio.select(*CREDIT_KEY), CREDIT_KEY, "left_semi")
    )
    debut = credit_debut.groupBy(*SONG_KEY).agg(F.min("d").alias("d")).select(
        *SONG_KEY, F.col("d.week_position").alias("debut")
    )
    return best.join(debut, SONG_KEY).select(
        "song_id",
        "song",
        "performer",
        "week",
        F.col("peak_position").alias("peak_pos"),
        "weeks_on_chart",
        "debut",
        "explicit",
        "duration_ms",
        "popularity",
        *AUDIO_COLUMNS,
        peak_tier(F.col("peak_position")).alias("label"),
    )


def tier_distribution(base: DataFrame) -> DataFrame:
    """Songs per tier, largest first; ``rank`` numbers that order from 1.

    The ranking window sees one row per tier value, at most eight rows.
    """
    counts = base.groupBy(F.col("label").alias("tier")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("tier")))).select(
        "tier", "n", F.col("rank").cast("int").alias("rank")
    )


def tier_debut_summary(base: DataFrame) -> DataFrame:
    """Songs per tier and their average debut position."""
    return base.groupBy(F.col("label").alias("tier")).agg(
        F.count(F.lit(1)).alias("n_songs"), F.avg(F.col("debut").cast("double")).alias("avg_debut")
    )


def renumber_songs(base: DataFrame) -> DataFrame:
    """Dense 0-based row numbers in (week, song_id, song) order."""
    numbered = dense_index(base.select("song_id", "song", "week"), [F.asc("week"), F.asc("song_id"), F.asc("song")])
    return numbered.select("song_id", "song", "row_no")


def slice_songs(base: DataFrame, start: int = 0, stop: int = 2306) -> DataFrame:
    """Rows ``start <= row_no < stop`` of the renumbered songs, as the training slice was taken."""
    numbered = renumber_songs(base)
    return (
        numbered.filter((F.col("row_no") >= start) & (F.col("row_no") < stop))
        .join(base.select(*SONG_KEY, "label"), SONG_KEY)
        .select("row_no", "song_id", "song", "label")
    )


def exclude_titles(chart: DataFrame, titles: list[str]) -> DataFrame:
    """Distinct songs whose title is not one of ``titles``; songs without a title stay."""
    songs = chart.select("song_id", "song").distinct()
    titles = [title for title in titles if title is not None]
    if not titles:
        return songs
    return songs.filter(F.col("song").isNull() | ~F.col("song").isin(titles))


def chart_snapshot(chart_weeks: DataFrame, chart_name: str | None, as_of: dt.date) -> DataFrame:
    """Entries of one chart's latest week on or before ``as_of``.

    ``chart_name=None`` takes the first chart by name. The snapshot week is found with
    an aggregate and joined back on ``week`` (a one-row side).
    """
    rows = chart_weeks.filter(F.col("week") <= F.lit(as_of))
    if chart_name is None:
        first_chart = chart_weeks.agg(F.min("chart").alias("chart"))
        rows = rows.join(F.broadcast(first_chart), "chart")
    else:
        rows = rows.filter(F.col("chart") == chart_name)
    latest = rows.groupBy("chart").agg(F.max("week").alias("week"))
    return chart_entries_by_week(rows.join(F.broadcast(latest), ["chart", "week"])).drop("chart")


def chart_entries_by_week(chart_weeks: DataFrame) -> DataFrame:
    """Distinct chart entries with rank, peak, last position and weeks, keyed by chart and week."""
    return chart_weeks.select(
        "chart",
        "week",
        F.col("week_position").alias("rank"),
        "song",
        "performer",
        "song_id",
        F.col("peak_position").alias("peak"),
        F.col("previous_week_position").alias("last_pos"),
        F.col("weeks_on_chart").alias("weeks"),
    ).dropDuplicates()


def rising_at_peak(snapshot: DataFrame) -> DataFrame:
    """Entries at their peak that are new or climbing, with peak and debut for scoring.

    A null or zero peak or last position counts as absent. An entry holding at its rank
    (last position equal to rank) is dropped.
    """
    peak = F.nullif(F.col("peak"), F.lit(0))
    last = F.nullif(F.col("last_pos"), F.lit(0))
    keep = (peak.isNull() | (peak == F.col("rank"))) & (last.isNull() | (last > F.col("rank")))
    return snapshot.filter(keep).select(
        "song_id",
        "song",
        "performer",
        "rank",
        F.col("rank").alias("peak"),
        F.coalesce(last, F.col("rank")).alias("debut"),
        "weeks",
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------------


def week_sql(col: str) -> str:
    """DuckDB expression reading chart week text, mirroring :func:`parse_week`."""
    y = f"try_cast(split_part({col}, '/', 3) AS INTEGER)"
    year = (
        f"CASE WHEN length(split_part({col}, '/', 3)) = 4 THEN {y} "
        f"WHEN {y} < 69 THEN 2000 + {y} ELSE 1900 + {y} END"
    )
    m = f"try_cast(split_part({col}, '/', 1) AS INTEGER)"
    d = f"try_cast(split_part({col}, '/', 2) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({col}, '([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})') "
        f"THEN try_cast(printf('%04d-%02d-%02d', {year}, {m}, {d}) AS DATE) END"
    )


CHART_WEEKS_CTE = f"cw AS (SELECT *, {week_sql('week_id')} AS week FROM chart_entries WHERE {week_sql('week_id')} IS NOT NULL)"
RANGED_CTE = "rg AS (SELECT * FROM cw WHERE week BETWEEN DATE '2015-01-01' AND DATE '2019-12-28')"

PARSE_WEEK_IDS_SQL = f"SELECT week_id, {week_sql('week_id')} AS week FROM (SELECT DISTINCT week_id FROM chart_entries)"

FILTER_CHART_WEEKS_SQL = f"""
WITH {CHART_WEEKS_CTE}
SELECT url, chart, week_id, week_position, song, performer, song_id, instance, previous_week_position,
       peak_position, weeks_on_chart, week
FROM cw WHERE week BETWEEN DATE '2015-01-01' AND DATE '2019-12-28'
"""

LATEST_PER_SONG_SQL = f"""
WITH {CHART_WEEKS_CTE}
SELECT song_id, song, performer, chart, week, weeks_on_chart, peak_position FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id, song
         ORDER BY weeks_on_chart DESC, week DESC, week_position ASC, chart ASC) AS rn FROM cw)
WHERE rn = 1
"""

DEBUT_POSITIONS_SQL = f"""
WITH {CHART_WEEKS_CTE}
SELECT song_id, song, week AS debut_week, week_position AS debut FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id, song ORDER BY week, week_position, chart) AS rn
  FROM cw WHERE weeks_on_chart = 1)
WHERE rn = 1
"""

SONGS_WITH_DEBUT_SQL = f"""
WITH {CHART_WEEKS_CTE}, {RANGED_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id, song
           ORDER BY weeks_on_chart DESC, week DESC, week_position ASC, chart ASC) AS rn FROM rg) WHERE rn = 1),
debut AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id, song
           ORDER BY week, week_position, chart) AS rn FROM rg WHERE weeks_on_chart = 1) WHERE rn = 1)
SELECT l.song_id, l.song, l.performer, l.week, l.weeks_on_chart, l.peak_position, d.week_position AS debut
FROM latest l JOIN debut d ON l.song_id = d.song_id AND l.song = d.song
"""


def _tier_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} < 1 THEN -1 WHEN {col} <= 1 THEN 0 WHEN {col} <= 5 THEN 1 "
        f"WHEN {col} <= 15 THEN 2 WHEN {col} <= 30 THEN 3 WHEN {col} <= 50 THEN 4 WHEN {col} <= 75 THEN 5 "
        f"WHEN {col} <= 100 THEN 6 ELSE -1 END"
    )


PEAK_TIERS_SQL = f"""
WITH {CHART_WEEKS_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id, song
           ORDER BY weeks_on_chart DESC, week DESC, week_position ASC, chart ASC) AS rn FROM cw) WHERE rn = 1)
SELECT song_id, song, peak_position, {_tier_sql('peak_position')} AS tier,
       CASE {_tier_sql('peak_position')} WHEN 0 THEN 'Top 1' WHEN 1 THEN 'Top 5' WHEN 2 THEN 'Top 15'
         WHEN 3 THEN 'Top 30' WHEN 4 THEN 'Top 50' WHEN 5 THEN 'Top 75' WHEN 6 THEN 'Top 100' END AS tier_name
FROM latest
"""

JOIN_CHART_AUDIO_SQL = """
SELECT c.chart, c.week_id, c.week_position, c.song_id, c.song, c.performer, c.weeks_on_chart, c.peak_position,
       a.track_id, a.duration_ms, a.popularity
FROM chart_entries c JOIN audio_features a
  ON c.song_id = a.song_id AND c.song = a.song AND c.performer = a.performer
"""

_AUDIO_SQL_COLS = ", ".join(f"b.{c}" for c in AUDIO_COLUMNS)

SONG_FEATURES_BASE_CTE = f"""{CHART_WEEKS_CTE}, {RANGED_CTE},
j AS (SELECT r.*, a.track_id, a.explicit, a.duration_ms, a.popularity,
        {", ".join(f"a.{c}" for c in AUDIO_COLUMNS)}
      FROM rg r JOIN audio_features a ON r.song_id = a.song_id AND r.song = a.song AND r.performer = a.performer),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY song_id, song ORDER BY weeks_on_chart DESC,
        week DESC, track_id ASC NULLS LAST, week_position ASC, chart ASC, performer ASC,
        duration_ms ASC NULLS LAST, popularity ASC NULLS LAST) AS rn FROM j) WHERE rn = 1),
deb AS (SELECT * FROM (SELECT song_id, song, week_position, row_number() OVER (PARTITION BY song_id, song
        ORDER BY week, week_position) AS rn FROM j WHERE weeks_on_chart = 1) WHERE rn = 1),
base AS (SELECT b.song_id, b.song, b.performer, b.week, b.peak_position AS peak_pos, b.weeks_on_chart,
        d.week_position AS debut, b.explicit, b.duration_ms, b.popularity, {_AUDIO_SQL_COLS},
        {_tier_sql('b.peak_position')} AS label
      FROM best b JOIN deb d ON b.song_id = d.song_id AND b.song = d.song)"""

SONG_FEATURES_BASE_SQL = f"WITH {SONG_FEATURES_BASE_CTE} SELECT * FROM base"

TIER_DISTRIBUTION_SQL = f"""
WITH {SONG_FEATURES_BASE_CTE}
SELECT tier, n, CAST(row_number() OVER (ORDER BY n DESC, tier ASC) AS INTEGER) AS rank
FROM (SELECT label AS tier, count(*) AS n FROM base GROUP BY label)
"""

TIER_DEBUT_SUMMARY_SQL = f"""
WITH {SONG_FEATURES_BASE_CTE}
SELECT label AS tier, count(*) AS n_songs, avg(debut::DOUBLE) AS avg_debut FROM base GROUP BY label
"""

RENUMBER_SONGS_SQL = f"""
WITH {SONG_FEATURES_BASE_CTE}
SELECT song_id, song, row_number() OVER (ORDER BY week, song_id, song) - 1 AS row_no FROM base
"""

SLICE_SONGS_SQL = f"""
WITH {SONG_FEATURES_BASE_CTE}
SELECT row_no, song_id, song, label FROM (
  SELECT song_id, song, label, row_number() OVER (ORDER BY week, song_id, song) - 1 AS row_no FROM base)
WHERE row_no >= 0 AND row_no < 2306
"""


def chart_snapshot_sql(as_of: str) -> str:
    """Reference SQL of the snapshot of the first chart by name at ``as_of`` (yyyy-MM-dd)."""
    return f"""
WITH {CHART_WEEKS_CTE},
pick AS (SELECT min(chart) AS chart FROM cw),
rows AS (SELECT cw.* FROM cw JOIN pick USING (chart) WHERE week <= DATE '{as_of}'),
wk AS (SELECT max(week) AS week FROM rows)
SELECT DISTINCT week, week_position AS rank, song, performer, song_id, peak_position AS peak,
       previous_week_position AS last_pos, weeks_on_chart AS weeks
FROM rows JOIN wk USING (week)
"""


def rising_at_peak_sql(as_of: str) -> str:
    return f"""
WITH snap AS ({chart_snapshot_sql(as_of)})
SELECT song_id, song, performer, rank, rank AS peak, coalesce(nullif(last_pos, 0), rank) AS debut, weeks
FROM snap
WHERE (nullif(peak, 0) IS NULL OR nullif(peak, 0) = rank)
  AND (nullif(last_pos, 0) IS NULL OR nullif(last_pos, 0) > rank)
"""


def exclude_titles_sql(titles: list[str]) -> str:
    if not titles:
        return "SELECT DISTINCT song_id, song FROM chart_entries"
    listed = ", ".join("'" + t.replace("'", "''") + "'" for t in titles)
    return f"SELECT DISTINCT song_id, song FROM chart_entries WHERE song IS NULL OR song NOT IN ({listed})"
