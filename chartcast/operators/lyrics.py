"""Lyrics pages: choosing one page per song, hand corrections, markers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcast.functions import reference_sql as R
from chartcast.functions.text import count_occurrences, lyric_lines, strip_section_headers
from chartcast.operators.charts import CREDIT_KEY, SONG_FEATURES_BASE_CTE
from chartcast.operators.common import first_per_group, lower_trim


def choose_lyrics_pages(lyrics: DataFrame) -> DataFrame:
    """At most one usable page per (lower-cased, trimmed) title and performer.

    Usable pages are songs with text; the latest fetch wins, then the largest page id.
    """
    usable = lyrics.filter(F.col("is_song") & F.col("lyrics").isNotNull()).withColumns(
        {"song_key": lower_trim(F.col("song")), "performer_key": lower_trim(F.col("performer"))}
    )
    best = first_per_group(usable, ["song_key", "performer_key"], [F.desc("fetched_at"), F.desc("page_id")])
    return best.select("song_key", "performer_key", "page_id", "song", "performer", "lyrics", "fetched_at")


def chart_songs(chart: DataFrame) -> DataFrame:
    """One (song, performer) per song_id: the smallest pair when an id is shared."""
    pairs = chart.select("song_id", "song", "performer").distinct()
    return first_per_group(pairs, ["song_id"], [F.asc("song"), F.asc("performer")])


def attach_lyrics(chart: DataFrame, pages: DataFrame) -> DataFrame:
    """Each distinct chart song with the chosen page for its title and performer, if any."""
    songs = chart.select("song_id", "song", "performer").distinct()
    keyed = songs.withColumns({"song_key": lower_trim(F.col("song")), "performer_key": lower_trim(F.col("performer"))})
    return keyed.join(
        pages.select("song_key", "performer_key", "page_id", "lyrics"), ["song_key", "performer_key"], "left"
    ).select("song_id", "song", "performer", "page_id", "lyrics")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Per song_id the latest correction that carries text (ties: greatest text)."""
    usable = corrections.filter(F.col("lyrics").isNotNull())
    best = first_per_group(usable, ["song_id"], [F.desc("corrected_at"), F.desc("lyrics")])
    return best.select("song_id", F.col("lyrics").alias("fix"))


def apply_lyric_corrections(chart: DataFrame, pages: DataFrame, corrections: DataFrame) -> DataFrame:
    """Song lyrics keyed by song_id: the latest correction, else the fetched page, else null."""
    songs = chart_songs(chart).withColumns(
        {"song_key": lower_trim(F.col("song")), "performer_key": lower_trim(F.col("performer"))}
    )
    fetched = songs.join(pages.select("song_key", "performer_key", "lyrics"), ["song_key", "performer_key"], "left")
    merged = fetched.join(latest_corrections(corrections), "song_id", "left")
    return merged.select(
        "song_id",
        F.coalesce(F.col("fix"), F.col("lyrics")).alias("lyrics"),
        F.col("fix").isNotNull().alias("corrected"),
    )


def with_suspicion(lyrics: DataFrame, limit: int = 10) -> DataFrame:
    """Add ``suspect``: whether a page's text holds more than ``limit`` ' - ' separators (likely a track list)."""
    n = count_occurrences(F.col("lyrics"), " - ")
    return lyrics.withColumn("n_dashes", n).withColumn("suspect", F.col("n_dashes") > limit)


def flag_suspect_lyrics(lyrics: DataFrame) -> DataFrame:
    return with_suspicion(lyrics).select("page_id", "n_dashes", "suspect")


def screen_titles(songs: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``excluded`` to ``songs``: whether their title is exactly one in the column ``song`` of ``titles``."""
    listed = titles.filter("song is not null").select(F.col("song").alias("listed")).distinct()
    marked = songs.join(listed, F.col("song") == F.col("listed"), "left")
    return marked.withColumn("excluded", F.col("listed").isNotNull()).drop("listed")


def song_sheet(audio: DataFrame, songs: DataFrame) -> DataFrame:
    """Audio rows of the songs that have lyrics, with those lyrics."""
    texts = songs.filter("lyrics is not null").select(*CREDIT_KEY, "lyrics")
    return audio.join(texts, CREDIT_KEY).select(*audio.columns, "lyrics")


def strip_markers(lyrics: DataFrame) -> DataFrame:
    """Each page's text without bracketed section markers."""
    return lyrics.filter(F.col("lyrics").isNotNull()).select(
        "page_id", strip_section_headers(F.col("lyrics")).alias("clean")
    )


def numbered_lines(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per non-empty line: ``id_col``, 0-based ``line_no`` and ``line``."""
    return texts.select(id_col, F.posexplode(lyric_lines(F.col(text_col))).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int")
    )


def drop_incomplete_songs(base: DataFrame, song_lyrics: DataFrame) -> DataFrame:
    """Training songs that have both lyrics (an empty text counts) and a duration."""
    joined = base.select("song_id", "song", "duration_ms").join(song_lyrics.select("song_id", "lyrics"), "song_id")
    return joined.filter(F.col("duration_ms").isNotNull() & F.col("lyrics").isNotNull())


# --- reference SQL (DuckDB) ----------------------------------------------------------------

PAGES_CTE = f"""pages AS (
  SELECT song_key, performer_key, page_id, song, performer, lyrics, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY song_key, performer_key ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM (SELECT *, {R.lower_trim('song')} AS song_key, {R.lower_trim('performer')} AS performer_key
          FROM lyrics WHERE is_song AND lyrics IS NOT NULL))
  WHERE rn = 1)"""

INGEST_LYRICS_SQL = f"WITH {PAGES_CTE} SELECT * FROM pages"

ATTACH_LYRICS_SQL = f"""
WITH {PAGES_CTE},
songs AS (SELECT DISTINCT song_id, song, performer FROM chart_entries)
SELECT s.song_id, s.song, s.performer, p.page_id, p.lyrics
FROM songs s LEFT JOIN pages p ON {R.lower_trim('s.song')} = p.song_key AND {R.lower_trim('s.performer')} = p.performer_key
"""

SONG_LYRICS_CTE = f"""{PAGES_CTE},
cs AS (SELECT song_id, song, performer FROM (SELECT *, row_number() OVER (PARTITION BY song_id
       ORDER BY song, performer) AS rn FROM (SELECT DISTINCT song_id, song, performer FROM chart_entries))
       WHERE rn = 1),
fix AS (SELECT song_id, lyrics AS fix FROM (SELECT *, row_number() OVER (PARTITION BY song_id
        ORDER BY corrected_at DESC, lyrics DESC) AS rn FROM lyric_corrections WHERE lyrics IS NOT NULL) WHERE rn = 1),
sl AS (SELECT cs.song_id, coalesce(fix.fix, p.lyrics) AS lyrics, fix.fix IS NOT NULL AS corrected
       FROM cs LEFT JOIN pages p ON {R.lower_trim('cs.song')} = p.song_key AND {R.lower_trim('cs.performer')} = p.performer_key
       LEFT JOIN fix ON cs.song_id = fix.song_id)"""

APPLY_LYRIC_CORRECTIONS_SQL = f"WITH {SONG_LYRICS_CTE} SELECT * FROM sl"

FLAG_SUSPECT_LYRICS_SQL = """
SELECT page_id, CAST(coalesce((length(lyrics) - length(replace(lyrics, ' - ', ''))) // 3, 0) AS INTEGER) AS n_dashes,
       coalesce((length(lyrics) - length(replace(lyrics, ' - ', ''))) // 3, 0) > 10 AS suspect
FROM lyrics
"""

STRIP_SECTION_HEADERS_SQL = r"""
SELECT page_id, regexp_replace(lyrics, '\[[^\[\]\n]*\]', '', 'g') AS clean FROM lyrics WHERE lyrics IS NOT NULL
"""

_LINE_SPLIT = "\\r\\n|[\\n\\r\\x{0B}\\x{0C}\\x{1C}\\x{1D}\\x{1E}\\x{85}\\x{2028}\\x{2029}]"

LYRIC_LINES_SQL = f"""
WITH c AS ({STRIP_SECTION_HEADERS_SQL}),
l AS (SELECT page_id, list_filter(regexp_split_to_array(clean, '{_LINE_SPLIT}'), lambda x: length(x) > 0) AS ls FROM c)
SELECT page_id, CAST(i - 1 AS INTEGER) AS line_no, ls[i] AS line
FROM (SELECT page_id, ls, generate_subscripts(ls, 1) AS i FROM l)
"""

DROP_INCOMPLETE_SONGS_SQL = f"""
WITH {SONG_FEATURES_BASE_CTE}, {SONG_LYRICS_CTE}
SELECT b.song_id, b.song, b.duration_ms, sl.lyrics FROM base b JOIN sl ON b.song_id = sl.song_id
WHERE b.duration_ms IS NOT NULL AND sl.lyrics IS NOT NULL
"""
