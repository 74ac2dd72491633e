"""Date and time-of-day expressions (Portuguese weekday names, minutes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday names, Sunday first (Spark's dayofweek is 1 on Sunday).
WEEKDAYS = [
    "DOMINGO",
    "SEGUNDA-FEIRA",
    "TERÇA-FEIRA",
    "QUARTA-FEIRA",
    "QUINTA-FEIRA",
    "SEXTA-FEIRA",
    "SÁBADO",
]


def weekday_name(date: Column, lower: bool = False) -> Column:
    names = [w.lower() for w in WEEKDAYS] if lower else WEEKDAYS
    return F.when(date.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(date)))


def iso_date(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def br_date(date: Column) -> Column:
    return F.date_format(date, "dd/MM/yyyy")


def minutes_of_day(time_text: Column) -> Column:
    """60*h + m from the leading integers before and after the first ':'.

    A missing or non-numeric part counts 0 ('08x' gives 480); NULL or empty
    text gives 0, and so do numbers too large for a time.
    """
    hour_part = F.split_part(time_text, F.lit(":"), F.lit(1))
    minute_part = F.split_part(time_text, F.lit(":"), F.lit(2))

    def lead(part: Column) -> Column:
        # Leading integer as a lenient parser reads it: optional blanks and sign.
        return F.coalesce(F.regexp_extract(part, r"^\s*([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))

    return F.coalesce(F.try_add(F.try_multiply(lead(hour_part), F.lit(60)), lead(minute_part)), F.lit(0))


def hhmm(minutes: Column) -> Column:
    """Minutes since midnight as zero-padded HH:MM."""
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), minutes % 60)
