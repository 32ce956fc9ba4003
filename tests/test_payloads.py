"""Landing of raw JSON payloads. All payloads are made up for the tests."""

import json

from pyspark.sql import functions as F

from chartcast.session import work_path
from chartcast.sources import payloads
from chartcast.sources.schemas import AUDIO_COLUMNS
from chartcast.sources.tables import Tables
from chartcast.testing import assert_matches_sql

TRACK = {
    "id": "t1", "name": 'A "quoted" \\ name\r\n \x00 é👍 (feat. B)', "artists": [{"name": "A"}, None, {"name": None}],
    "duration_ms": 9007199254740993, "explicit": True, "popularity": 7, "other": {"deep": [1]},
}


def outcome(spark, texts, schema=payloads.TRACK_PAYLOAD):
    rows = spark.createDataFrame([(str(k), text) for k, text in enumerate(texts)], "track_id string, payload string")
    readable, broken = payloads.read_payloads(rows, schema)
    return {int(r.track_id): r.value for r in readable.collect()}, {int(r.track_id): r.reason for r in broken.collect()}


def test_only_complete_and_valid_json_is_read(spark):
    whole = json.dumps(TRACK)
    torn = [whole[:n] for n in range(len(whole))]
    values, reasons = outcome(spark, [whole, f" {whole}\n", json.dumps(TRACK, ensure_ascii=False), *torn])
    assert set(values) == {0, 1, 2} and set(reasons) == set(range(3, 3 + len(torn)))
    for value in values.values():
        assert (value.name, value.duration_ms, value.explicit, value.popularity) == (TRACK["name"], 9007199254740993, True, 7)
        assert [a and a.name for a in value.artists] == ["A", None, None]


def test_reasons_of_broken_payloads(spark):
    texts = [None, "", "{}{}", "{} trailing", "{'id': 'x'}", "{},{}", '{"popularity": "many"}', "[1]", "{}", '{"id": null}', "null"]
    values, reasons = outcome(spark, texts)
    assert reasons == {
        0: "no payload", 1: "unexpected content", 2: "invalid JSON", 3: "invalid JSON", 4: "invalid JSON", 5: "unexpected content",
        6: "unexpected content", 7: "unexpected content",
    }
    assert set(values) == {8, 9, 10} and values[10] is None


def test_fractional_numbers_survive_exactly(spark):
    numbers = [0.1, 1 / 3, 1e-300, 5e-324, 1.7976931348623157e308, -7.123456789012345, 0.30000000000000004]
    values, _ = outcome(spark, [json.dumps([dict.fromkeys(["energy", "tempo"], x)]) for x in numbers] + ["[null]", "[]"], payloads.AUDIO_PAYLOAD)
    assert [values[k][0].energy for k in range(len(numbers))] == numbers
    assert values[len(numbers)] == [None] and values[len(numbers) + 1] == []


def test_landed_payloads_equal_the_typed_tables(spark, odd_dir):
    t = Tables(spark, odd_dir)
    tracks = t.catalog_tracks.select(F.col("id").alias("track_id"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("payload"))
    audio = t.track_audio.select("track_id", F.coalesce(F.to_json("features"), F.lit("null")).alias("payload"))
    lists = t.playlists.select("playlist_id", "fetched_at", F.to_json(F.struct("items")).alias("payload"))
    torn = tracks.withColumn("payload", F.substring("payload", 1, 20))
    folder = work_path(spark, "payload-test")
    for _ in range(2):  # landing twice changes nothing
        assert_matches_sql(payloads.land_json_payloads(tracks.unionByName(torn), audio, lists, folder), payloads.LISTED_TRACKS_SQL, odd_dir)
    aside = spark.read.parquet(f"{folder}/quarantine.parquet")
    assert aside.count() == torn.count() and aside.filter("reason = 'invalid JSON' and source = 'catalog_tracks'").count() == torn.count()
    assert set(AUDIO_COLUMNS) <= set(payloads.listed_tracks(spark, folder).columns)
