"""Date expressions for chart weeks and search windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chart week text is month/day/year without padding, with a four- or two-digit year.
WEEK_ID_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2})\z"
# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

STUDY_START = dt.date(2015, 1, 1)
STUDY_END = dt.date(2019, 12, 28)


def parse_week(week_id: Column) -> Column:
    """Read chart week text such as ``1/3/2015`` or ``1/3/15`` as a date.

    Junk (empty text, other layouts, surrounding spaces) and impossible dates such as
    ``00/00/0000`` give null instead of failing the job.
    """
    month, day, year = (F.split_part(week_id, F.lit("/"), F.lit(part)) for part in (1, 2, 3))
    century = F.when(year.try_cast("int") < TWO_DIGIT_YEAR_PIVOT, "20").otherwise("19")
    full_year = F.when(F.length(year) == 4, year).otherwise(F.concat(century, year))
    return F.when(week_id.rlike(WEEK_ID_PATTERN) & (year != "0000"), F.concat_ws("-", full_year, month, day).try_cast("date"))


def in_range(week: Column, start: dt.date = STUDY_START, end: dt.date = STUDY_END) -> Column:
    """True when ``week`` lies in [start, end], both ends included."""
    return week.between(F.lit(start), F.lit(end))
