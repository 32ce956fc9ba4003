"""Ingest and lyrics reports over a folder of landed tables: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartcast.operators import lyrics as ops
from chartcast.operators.corrections import corrected_cells, judged_corrections
from chartcast.plans.charts import song_features_base
from chartcast.session import materialise, work_path
from chartcast.sources import ingest
from chartcast.sources.tables import Tables, read_csv_table, write_csv_table


def ingest_chart_entries(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_chart_entries(spark, Tables(spark, root).chart_entries)


def ingest_tweets(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_tweets(spark, Tables(spark, root).tweets)


def ingest_lyrics(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_lyrics(spark, Tables(spark, root).lyrics).select(
        "song_key", "performer_key", "page_id", "song", "performer", "lyrics", "fetched_at"
    )


def chosen_pages(spark: SparkSession, root: str) -> DataFrame:
    return ops.choose_lyrics_pages(Tables(spark, root).lyrics)


def song_lyrics(spark: SparkSession, root: str) -> DataFrame:
    """Lyrics per chart song_id after hand corrections (not written)."""
    t = Tables(spark, root)
    return ops.apply_lyric_corrections(t.chart_entries, chosen_pages(spark, root), t.lyric_corrections)


def apply_lyric_corrections(spark: SparkSession, root: str) -> DataFrame:
    merged = ingest.merge_song_lyrics(spark, song_lyrics(spark, root), work_path(spark, "song_lyrics"))
    return merged.select("song_id", "lyrics", "corrected")


def attach_lyrics(spark: SparkSession, root: str) -> DataFrame:
    return ops.attach_lyrics(Tables(spark, root).chart_entries, chosen_pages(spark, root))


def flag_suspect_lyrics(spark: SparkSession, root: str) -> DataFrame:
    return ops.flag_suspect_lyrics(Tables(spark, root).lyrics)


def screen_suspect_titles(
    spark: SparkSession, root: str, titles: list[str | None] | None = None, kept_path: str | None = None
) -> DataFrame:
    """Mark the chart songs with a listed title for exclusion, and write the others as a table.

    Without ``titles``, those of pages that look like track lists are listed.
    """
    if titles is None:
        listed = ops.with_suspicion(Tables(spark, root).lyrics).filter("suspect")
    else:
        listed = spark.createDataFrame([(title,) for title in titles], "song string")
    screened = materialise(ops.screen_titles(attach_lyrics(spark, root), listed))
    screened.filter("not excluded").drop("excluded").write.mode("overwrite").parquet(kept_path or work_path(spark, "kept_songs"))
    return screened


def save_song_sheet(spark: SparkSession, root: str, sheet_path: str | None = None) -> DataFrame:
    """Save audio data and lyrics of the chart songs as CSV for cleaning by hand, and load the sheet again."""
    sheet_path = sheet_path or work_path(spark, "song_sheet")
    sheet = ops.song_sheet(Tables(spark, root).audio_features, attach_lyrics(spark, root))
    write_csv_table(sheet, sheet_path)
    return read_csv_table(spark, sheet_path, sheet.schema)


def correct_song_sheet(
    spark: SparkSession, root: str, corrections: DataFrame, folder: str | None = None
) -> DataFrame:
    """Correct any cells of the song sheet, given as rows ``song_id, column, value, corrected_at``.

    Writes the tables ``sheet`` and ``rejected`` (corrections that don't count, with a reason)
    below ``folder`` and returns the corrected sheet.
    """
    folder = folder or work_path(spark, "corrected_sheet")
    sheet = save_song_sheet(spark, root)
    judged = materialise(judged_corrections(sheet, "song_id", corrections))
    judged.filter("reason is not null").write.mode("overwrite").parquet(f"{folder}/rejected")
    corrected_cells(sheet, "song_id", judged).write.mode("overwrite").parquet(f"{folder}/sheet")
    return spark.read.parquet(f"{folder}/sheet")


def strip_section_headers(spark: SparkSession, root: str) -> DataFrame:
    return ops.strip_markers(Tables(spark, root).lyrics)


def lyric_lines(spark: SparkSession, root: str) -> DataFrame:
    return ops.numbered_lines(strip_section_headers(spark, root), "page_id", "clean")


def drop_incomplete_songs(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_incomplete_songs(song_features_base(spark, root), song_lyrics(spark, root))
