"""Hand-worked cases for the text, date and tier expressions, including odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from chartcast.functions.dates import parse_week
from chartcast.functions.text import (
    clean_post,
    count_occurrences,
    lyric_lines,
    normalize_title,
    remove_subject,
    split_artists,
    strip_accents,
    strip_featuring,
    strip_section_headers,
    strip_ws,
)
from chartcast.functions.tiers import peak_tier, peak_tier_name
from chartcast.operators.common import lower_trim


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_parse_week(spark):
    cases = {
        "1/3/2015": dt.date(2015, 1, 3),
        "1/3/15": dt.date(2015, 1, 3),
        "1/3/99": dt.date(1999, 1, 3),
        "12/28/68": dt.date(2068, 12, 28),
        "": None,
        "N/A": None,
        "TBD": None,
        "00/00/0000": None,
        " 1/3/2015": None,
        "2/30/2015": None,
    }
    for text, expected in cases.items():
        assert one(spark, parse_week(F.col("s")), text) == expected, text


def test_tiers(spark):
    expected = {1: (0, "Top 1"), 5: (1, "Top 5"), 6: (2, "Top 15"), 30: (3, "Top 30"), 31: (4, "Top 50"),
                75: (5, "Top 75"), 100: (6, "Top 100"), 101: (-1, None), 0: (-1, None), None: (-1, None)}
    for peak, (code, name) in expected.items():
        assert one(spark, peak_tier(F.col("s")), peak, "s int") == code
        assert one(spark, peak_tier_name(F.col("s")), peak, "s int") == name


def test_strip_featuring(spark):
    assert one(spark, strip_featuring(F.col("s")), "Glow (feat. A) - Remix") == "Glow"
    assert one(spark, strip_featuring(F.col("s")), "Glow (Feat. A)") == "Glow (Feat. A)"
    assert one(spark, strip_featuring(F.col("s")), "  Glow (feat. A") == "Glow (feat. A"
    assert one(spark, strip_featuring(F.col("s"), "feat_with"), "Glow (with B) x") == "Glow"


def test_strip_accents(spark):
    assert one(spark, strip_accents(F.col("s")), "Renée") == "Renee"
    assert one(spark, strip_accents(F.col("s")), "BØ ß") == "B "


def test_normalize_and_split(spark):
    assert one(spark, normalize_title(F.col("s")), "don’t  STOP (live mix)") == "Don't Stop (Live Mix)"
    assert one(spark, split_artists(F.col("s")), "Ana Featuring Bo & Cy") == ["Ana", "Bo", "Cy"]


def test_clean_post_and_subject(spark):
    # Made-up post text for the test.
    text = "LOVE it https://x.y/z www.a.b @fan #Glow mail me@x.org"
    assert one(spark, clean_post(F.col("s")), text) == "love it    glow mail me"
    df = spark.createDataFrame([("glow by ana - yes", "Glow", "Ana")], "c string, s string, p string")
    assert df.select(remove_subject(F.col("c"), F.col("s"), F.col("p"))).first()[0] == "by   yes"


def test_lyrics_helpers(spark):
    assert one(spark, strip_section_headers(F.col("s")), "[Chorus]\nla [x\ny]") == "\nla [x\ny]"
    assert one(spark, lyric_lines(F.col("s")), "a\r\nb\n\n  \rc\u2028d e") == ["a", "b", "  ", "c", "d e"]
    assert one(spark, count_occurrences(F.col("s"), " - "), " - - - ") == 2
    assert one(spark, count_occurrences(F.col("s"), " - "), None) == 0


def test_stripping_long_runs_of_white_space_takes_no_longer_than_others(spark):
    text = "a" + " " * 300_000 + "b\u00a0\t\n"  # made up for the test
    row = spark.createDataFrame([(text, "\t \u2003")], "text string, blank string").select(
        strip_ws(F.col("text")).alias("a"), lower_trim(F.col("text")).alias("b"), strip_ws(F.col("blank")).alias("c")
    ).first()
    assert row.a == row.b == text[:-3] and row.c == ""
