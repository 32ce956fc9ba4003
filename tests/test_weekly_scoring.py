"""Weekly scoring on small rows: which playlist snapshot a week reads, announcements and outcomes."""

import datetime as dt

from chartcast.operators.catalog import tracks_by_run
from chartcast.plans.scoring import announcement_outcomes, announcements, read_outbox, write_outbox
from chartcast.sources.schemas import PLAYLIST_HISTORY

HITS = "chart string, week date, track_id string, song string, performer string, position int"
WEEK, NEXT_WEEK = dt.date(2015, 1, 3), dt.date(2015, 1, 10)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2015, 1, day, hour)


def tracks(*ids):
    return [((i,),) for i in ids]


def test_each_week_reads_the_latest_snapshot_fetched_by_its_first_midnight(spark):
    followed = spark.createDataFrame(
        [
            ("c", 1, "a", at(2), tracks("old")), ("c", 1, "a", at(3), tracks("x", "y", None, "x")), ("c", 1, "a", at(3), tracks("x", "y", None, "x")),
            ("c", 1, "a", at(3, 1), tracks("late")), ("c", 0, "b", at(1), tracks("y", "z")), ("other", 0, "b", at(3), tracks("q")),
        ],
        PLAYLIST_HISTORY,
    )
    runs = spark.createDataFrame([("c", WEEK, at(3)), ("c", NEXT_WEEK, at(10)), ("c", dt.date(2014, 12, 27), dt.datetime(2014, 12, 27))], "chart string, week date, as_of timestamp_ntz")
    seen = tracks_by_run(runs, followed).orderBy("week", "seen").collect()
    assert [(r["week"], r["track_id"]) for r in seen] == [
        (WEEK, "y"), (WEEK, "z"), (WEEK, "x"), (NEXT_WEEK, "y"), (NEXT_WEEK, "z"), (NEXT_WEEK, "late"),
    ]


def test_a_rerun_replaces_only_its_own_announcement(spark, tmp_path):
    runs = spark.createDataFrame([("c", WEEK), ("c", NEXT_WEEK)], "chart string, week date")
    hits = spark.createDataFrame([("c", WEEK, "t2", "B", "Q", 2), ("c", WEEK, "t1", "A", "P", 1), ("c", WEEK, "t3", "C", "R", None)], HITS)
    write_outbox(announcements(runs, hits, "Hits:"), str(tmp_path))
    write_outbox(announcements(runs.filter("week = '2015-01-10'"), hits, "Again:"), str(tmp_path))
    assert {r["week"]: r["message"] for r in read_outbox(spark, str(tmp_path)).collect()} == {
        WEEK: "Hits:\n\nA by P\nB by Q\n", NEXT_WEEK: "Again:\n\n",
    }


def test_a_long_history_takes_few_files(spark, tmp_path):
    weeks = spark.range(300).selectExpr("concat('c', id % 3) AS chart", "date_add(DATE'2015-01-03', int(7 * id)) AS week", "string(id) AS message")
    write_outbox(weeks, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) <= 8 and read_outbox(spark, str(tmp_path)).count() == 300


def test_outcomes_need_the_next_week_and_match_song_and_artist(spark):
    scored = spark.createDataFrame(
        [("c", WEEK, "t1", "A", "P", 1), ("c", WEEK, "t2", "A", "X", 2), ("c", WEEK, "t3", "B", "Q", None), ("c", NEXT_WEEK, "t1", "A", "P", 1)], HITS
    )
    chart = spark.createDataFrame(
        [("c", NEXT_WEEK, 5, "A", "P & Z"), ("c", NEXT_WEEK, 5, "A", "P & Z"), ("c", NEXT_WEEK, 6, "B", "Q")],
        "chart string, week date, week_position int, song string, performer string",
    )
    artists = spark.createDataFrame([("t1", "P"), ("t2", "X"), ("t3", "Q")], "track_id string, first_artist string")
    assert [tuple(r) for r in announcement_outcomes(scored, chart, artists).collect()] == [("c", WEEK, 3, 1, 2, 1, True)]
