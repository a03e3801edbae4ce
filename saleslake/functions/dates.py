"""Date parsing and calendar names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A business date: yyyy-MM-dd, optionally followed by a space or 'T' and a time part.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"

# Weekday names in alphabetical order; used to take string maxima as small integers.
WEEKDAYS_ALPHABETICAL = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday",
                         "Wednesday"]


def parse_business_date(text) -> Column:
    """Text to DATE when it starts with a valid yyyy-MM-dd (then nothing, or ' '/'T' and more).

    The pattern fixes the shape, so a plain cast of the first ten characters (NULL for an
    impossible day such as 2023-02-29) parses it without a formatter.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.substring(text, 1, 10).try_cast("date"))


# English weekday names by Spark's dayofweek (1 = Sunday) and month names by month number.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(names: list[str], position: Column) -> Column:
    """The name at a 1-based position; NULL for a NULL position (checked explicitly)."""
    return F.when(position.isNotNull(), F.try_element_at(F.array(*[F.lit(n) for n in names]), position))


def day_name(d) -> Column:
    """English weekday name of a date (a table lookup; no per-row formatting)."""
    return _lookup(WEEKDAYS, F.dayofweek(_col(d)))


def month_name(d) -> Column:
    return _lookup(MONTHS, F.month(_col(d)))


def is_weekend(d) -> Column:
    """Saturday or Sunday; false for a NULL date."""
    return F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False))


def weekday_alpha_rank(name) -> Column:
    """Position of a weekday name in alphabetical order (0 = Friday); NULL for anything else."""
    name = F.col(name) if isinstance(name, str) else name
    pos = F.array_position(F.array(*[F.lit(n) for n in WEEKDAYS_ALPHABETICAL]), name)
    return F.when(pos > 0, (pos - 1).cast("int"))


def weekday_from_rank(rank) -> Column:
    """Inverse of :func:`weekday_alpha_rank`; NULL for a NULL rank."""
    return _lookup(WEEKDAYS_ALPHABETICAL, _col(rank) + 1)
