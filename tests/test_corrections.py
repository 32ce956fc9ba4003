"""Corrections of single cells, on rows made up for the tests."""

import datetime as dt

from chartcast.operators.corrections import corrected_cells, judged_corrections

SHEET = [("a", "old text", 5, True, 0.5, ["x"]), ("a", "other text", None, None, None, None), ("b", None, 6, False, 1.5, []), (None, "no key", 7, True, 2.5, None)]
SCHEMA = "song_id string, lyrics string, duration_ms long, explicit boolean, energy double, tags array<string>"
DAYS = [dt.datetime(2020, 1, day) for day in range(1, 5)]


def test_text_numbers_and_flags_are_corrected_in_one_run(spark):
    sheet = spark.createDataFrame(SHEET, SCHEMA)
    rows = [
        ("a", "lyrics", "new", DAYS[1]), ("a", "lyrics", "newer", DAYS[2]), ("a", "lyrics", "newest", DAYS[2]), ("a", "duration_ms", "70", DAYS[0]),
        ("a", "duration_ms", "long", DAYS[3]), ("a", "explicit", "false", DAYS[0]), ("a", "explicit", "maybe", DAYS[1]), ("b", "energy", "0.1", None),
        ("b", "mood", "glad", DAYS[0]), ("b", "tags", "y", DAYS[0]), ("b", "lyrics", None, DAYS[0]), ("b", "lyrics", "", DAYS[0]),
        (None, "lyrics", "x", DAYS[0]), ("c", "lyrics", "x", DAYS[0]), ("a", None, "x", DAYS[0]), ("a", "lyrics", "newest", DAYS[2]),
    ]
    judged = judged_corrections(sheet, "song_id", spark.createDataFrame(rows, "song_id string, column string, value string, corrected_at timestamp"))
    rejected = sorted((r.song_id or "", r.column or "", r.value or "", r.reason) for r in judged.filter("reason is not null").collect())
    assert rejected == [
        ("", "lyrics", "x", "no key"), ("a", "", "x", "unknown column"), ("a", "duration_ms", "long", "unreadable value"),
        ("a", "explicit", "maybe", "unreadable value"), ("a", "lyrics", "new", "overruled"), ("a", "lyrics", "newer", "overruled"),
        ("b", "lyrics", "", "no value"), ("b", "mood", "glad", "unknown column"), ("b", "tags", "y", "unknown column"),
    ]
    fixed = corrected_cells(sheet, "song_id", judged)
    assert sorted(map(str, map(tuple, fixed.collect()))) == sorted(map(str, [
        ("a", "newest", 70, False, 0.5, ["x"], ["duration_ms", "explicit", "lyrics"]),
        ("a", "newest", 70, False, None, None, ["duration_ms", "explicit", "lyrics"]),
        ("b", "", 6, False, 0.1, [], ["energy", "lyrics"]), (None, "no key", 7, True, 2.5, None, []),
    ]))
    again = corrected_cells(fixed.drop("corrected"), "song_id", judged)
    assert sorted(map(str, again.collect())) == sorted(map(str, fixed.collect()))


def test_empty_tables(spark):
    sheet = spark.createDataFrame(SHEET, SCHEMA)
    none = spark.createDataFrame([], "song_id string, column string, value string, corrected_at timestamp")
    assert corrected_cells(sheet, "song_id", judged_corrections(sheet, "song_id", none)).filter("size(corrected) = 0").count() == 4
    assert corrected_cells(sheet.limit(0), "song_id", judged_corrections(sheet, "song_id", none)).count() == 0
