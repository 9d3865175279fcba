"""Administrations and terms, by date or by year.

Eras by date are half-open ranges cut on inauguration days; eras by year use calendar years.
The level order (first level = model baseline) is the order of ``ERAS``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Administration labels in chronological order; the first is the default model baseline.
ERAS = ("Clinton", "G. W. Bush", "Obama", "Trump", "Biden", "Harris")

# Date cut points: an era runs up to (not including) the next era's first day.
ERA_STARTS = (
    ("G. W. Bush", dt.date(2001, 1, 20)),
    ("Obama", dt.date(2009, 1, 20)),
    ("Trump", dt.date(2017, 1, 17)),
    ("Biden", dt.date(2021, 1, 17)),
    ("Harris", dt.date(2025, 1, 17)),
)

# Calendar-year ranges of administrations and of terms (inclusive).
ERA_YEARS = (
    ("Clinton", 1993, 2000),
    ("G. W. Bush", 2001, 2008),
    ("Obama", 2009, 2016),
    ("Trump", 2017, 2020),
    ("Biden", 2021, 2024),
)
TERM_YEARS = (
    ("Clinton 1", 1993, 1994),
    ("Clinton 2", 1995, 2000),
    ("G. W. Bush 1", 2001, 2004),
    ("G. W. Bush 2", 2005, 2008),
    ("Obama 1", 2009, 2012),
    ("Obama 2", 2013, 2016),
    ("Trump", 2017, 2020),
    ("Biden", 2021, 2024),
)

# Column-name slugs for era labels, used by wide tables and dummy columns.
ERA_SLUGS = {
    "Clinton": "clinton",
    "G. W. Bush": "gw_bush",
    "Obama": "obama",
    "Trump": "trump",
    "Biden": "biden",
    "Harris": "harris",
}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def era_by_date(date_col, first: str = ERAS[0], starts=ERA_STARTS) -> Column:
    """Era of a date: the last era whose start is on or before it; null for a null date."""
    d = _c(date_col)
    out = None
    previous = first
    for label, start in starts:
        cond = d < F.lit(start)
        out = F.when(cond, F.lit(previous)) if out is None else out.when(cond, F.lit(previous))
        previous = label
    return out.when(d.isNotNull(), F.lit(previous))


def _by_year(year_col, ranges) -> Column:
    y = _c(year_col)
    out = None
    for label, lo, hi in ranges:
        cond = y.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _level(year_col, ranges) -> Column:
    y = _c(year_col)
    out = None
    for i, (_, lo, hi) in enumerate(ranges, start=1):
        cond = y.between(lo, hi)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def era_by_year(year_col) -> Column:
    return _by_year(year_col, ERA_YEARS)


def era_level(year_col) -> Column:
    return _level(year_col, ERA_YEARS)


def term_by_year(year_col) -> Column:
    return _by_year(year_col, TERM_YEARS)


def term_level(year_col) -> Column:
    return _level(year_col, TERM_YEARS)
