"""Run dates, week labels and report timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Week labels of the sales export: two-digit day, English month abbreviation
# with a capital first letter, two-digit year ('07-Jan-09').
WEEK_LABEL_FORMAT = "dd-MMM-yy"
_LENIENT_WEEK_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"

# Report update times: day first, 'dd/mm/yyyy hh:mm'; day, month and hour may
# come without a leading zero.
_REPORT_TS_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
REPORT_TS_FORMAT = "d/M/yyyy H:m"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def shift_date(d: Column, days: int) -> Column:
    """``d`` plus ``days`` days (yesterday is -1, tomorrow is +1)."""
    return F.date_add(d, days)


def format_week_label(d: Column) -> Column:
    """Format a date the way the export labels weeks ('07-Jan-09')."""
    return F.date_format(d, WEEK_LABEL_FORMAT)


def week_label(d: str | dt.date) -> str:
    """Python-side twin of :func:`format_week_label` for run parameters."""
    return as_date(d).strftime("%d-%b-%y")


def parse_week_label(label: Column) -> Column:
    """Read a week label leniently: day with or without a zero, month in any case,
    year 2000 + yy. Anything else, or an impossible date, gives null."""
    return F.when(label.rlike(_LENIENT_WEEK_PATTERN), F.try_to_date(label, "d-MMM-yy"))


def week_label_kind(label: Column) -> Column:
    """Why a label differs from its week's canonical label.

    null for a canonical label, else 'null' (no label), 'unpadded' (day without
    its zero), 'case' (month in another case) or 'other'.
    """
    d = parse_week_label(label)
    canonical = format_week_label(d)
    return (
        F.when(label.isNull(), F.lit("null"))
        .when(label == canonical, F.lit(None))
        .when(label == F.date_format(d, "d-MMM-yy"), F.lit("unpadded"))
        .when(F.lower(label) == F.lower(canonical), F.lit("case"))
        .otherwise(F.lit("other"))
    )


def exact_week(label: Column) -> Column:
    """The Wednesday whose canonical label ('14-Jan-09') equals ``label`` exactly, else null.

    This is the strict rule of the streamed fact load: only such rows are
    routed to a week's partition; every other row is quarantined.
    """
    d = F.try_to_date(label, WEEK_LABEL_FORMAT)
    ok = (F.date_format(d, WEEK_LABEL_FORMAT) == label) & (F.dayofweek(d) == 4)
    return F.when(ok, d)


def quarantine_reason(label: Column) -> Column:
    """Why :func:`exact_week` rejects ``label``; null when it accepts it.

    'no_label' (null), 'unpadded' (readable, day without its zero), 'case'
    (readable, month in another case), 'not_wednesday' (canonical form of a day
    that is not a Wednesday), 'unreadable' (another form or an impossible date)
    or 'other' (readable but off in more than one way).
    """
    d = parse_week_label(label)
    canonical = format_week_label(d)
    return (
        F.when(label.isNull(), F.lit("no_label"))
        .when(exact_week(label).isNotNull(), F.lit(None))
        .when(d.isNull(), F.lit("unreadable"))
        .when(label == canonical, F.lit("not_wednesday"))
        .when(label == F.date_format(d, "d-MMM-yy"), F.lit("unpadded"))
        .when(F.lower(label) == F.lower(canonical), F.lit("case"))
        .otherwise(F.lit("other"))
    )


def parse_report_timestamp(text: Column) -> Column:
    """Day-first report time ('24/05/2021 11:37', '4/5/2021 9:05') as a timestamp.

    Text of another form, or naming an impossible moment ('31/02/2021 11:37'),
    gives null. Each row is read on its own.
    """
    return F.when(text.rlike(_REPORT_TS_PATTERN), F.try_to_timestamp(text, F.lit(REPORT_TS_FORMAT)))


def report_date_text(text: Column) -> Column:
    """ISO date text ('2021-05-24') of a day-first report time, or null."""
    return F.date_format(F.to_date(parse_report_timestamp(text)), "yyyy-MM-dd")
