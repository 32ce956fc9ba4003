"""Landing the raw JSON of catalogue services: readable payloads become typed tables, broken ones are set aside.

A payload is a text beside the keys that it was fetched for. Only complete and valid JSON
whose values have the declared types is read; any other payload goes to the quarantine as a
whole, with its text and a reason, and leaves no trace in the typed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartcast.operators import catalog as catalog_ops
from chartcast.session import materialise
from chartcast.sources.schemas import CATALOG_TRACKS, PLAYLISTS, TRACK_AUDIO

# What each service returns. A playlist's ids and names are not part of its payload.
TRACK_PAYLOAD = CATALOG_TRACKS
AUDIO_PAYLOAD = TRACK_AUDIO["features"].dataType
PLAYLIST_PAYLOAD = T.StructType([PLAYLISTS["items"]])

STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_payload(text: Column, schema: T.DataType) -> Column:
    """Struct of the payload's ``value`` and the ``reason`` why it can't be read (null if it can).

    The parser stops at the end of the first value and would miss what follows it. So the text
    is read as the only element of a list, with a mark behind it that has to be reached.
    """
    wrapped = T.StructType([
        T.StructField("list", T.ArrayType(schema)), T.StructField("end", T.BooleanType()), T.StructField("broken", T.StringType()),
    ])

    marked = F.concat(F.lit('{"list":['), text, F.lit('],"end":true}'))
    found = F.from_json(marked, wrapped, STRICT)
    is_json = F.from_json(marked, "end boolean", STRICT)["end"]
    whole = F.coalesce(found["broken"].isNull() & found["end"] & (F.size(found["list"]) == 1), F.lit(False))
    reason = F.when(text.isNull(), "no payload").when(whole, None).when(is_json, "unexpected content").otherwise("invalid JSON")
    return F.struct(F.when(whole, found["list"][0]).alias("value"), reason.alias("reason"))


def read_payloads(raw: DataFrame, schema: T.DataType, text: str = "payload") -> tuple[DataFrame, DataFrame]:
    """(readable, broken): rows with the parsed ``value`` in place of the text, and the other rows with a ``reason``.

    Every payload is parsed once; both results come from the stored outcome.
    """
    keys = [column for column in raw.columns if column != text]
    parsed = materialise(raw.withColumn("_parsed", parsed_payload(F.col(text), schema)))
    readable = parsed.filter("_parsed.reason is null").select(*keys, F.col("_parsed.value").alias("value"))
    broken = parsed.filter("_parsed.reason is not null").select(*keys, text, F.col("_parsed.reason").alias("reason"))
    return readable, broken


def land_payloads(tracks: DataFrame, audio: DataFrame, playlists: DataFrame, folder: str) -> None:
    """Write the tables ``catalog_tracks``, ``track_audio``, ``playlists`` and ``quarantine`` below ``folder``.

    ``tracks`` and ``audio`` have the columns ``track_id`` and ``payload``, ``playlists`` has
    ``playlist_id``, ``fetched_at`` and ``payload``. The typed tables have the columns that the
    catalogue operators read. Landing the same payloads again replaces them by themselves.
    """
    values = {
        "catalog_tracks": (tracks, TRACK_PAYLOAD, [F.col("track_id").alias("id"), *[f"value.{name}" for name in TRACK_PAYLOAD.fieldNames() if name != "id"]]),
        "track_audio": (audio, AUDIO_PAYLOAD, ["track_id", F.col("value").alias("features")]),
        "playlists": (playlists, PLAYLIST_PAYLOAD, ["playlist_id", "fetched_at", "value.items"]),
    }
    for name, (raw, schema, columns) in values.items():
        readable, broken = read_payloads(raw, schema)
        readable.select(*columns).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        keys = F.to_json(F.struct(*[column for column in raw.columns if column != "payload"]))
        aside = broken.select(keys.alias("keys"), "payload", "reason")
        aside.write.mode("overwrite").parquet(f"{folder}/quarantine.parquet/source={name}")


def listed_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the landed playlists with its track's facts and audio features, null if the catalogue lacks it."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    facts = catalog_ops.ingest_catalog_payloads(read("catalog_tracks"), read("track_audio"))
    listed = catalog_ops.playlist_tracks(read("playlists"))
    return listed.join(facts, "track_id", "left").select(*listed.columns, *facts.drop("track_id").columns)


def land_json_payloads(tracks: DataFrame, audio: DataFrame, playlists: DataFrame, folder: str) -> DataFrame:
    """Land all payloads, then list the playlists' tracks from the typed tables."""
    land_payloads(tracks, audio, playlists, folder)
    return listed_tracks(tracks.sparkSession, folder)


# --- reference SQL (DuckDB), over the typed tables that the payloads stand for -----------------

LISTED_TRACKS_SQL = f"""
SELECT p.playlist_id, p.fetched_at, p.pos, p.track_id, c.* EXCLUDE (track_id)
FROM ({catalog_ops.PLAYLIST_TRACKS_SQL}) p LEFT JOIN ({catalog_ops.INGEST_CATALOG_PAYLOADS_SQL}) c ON c.track_id = p.track_id
"""
