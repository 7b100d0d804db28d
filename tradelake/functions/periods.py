"""Period expressions. A period is a DATE holding the first day of its month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.domain import MONTHS

_MONTH_ALT = "|".join(MONTHS)
# `_<yyyy>_<mes>` followed by '.' or '_' anywhere in a file name.
PERIOD_IN_NAME = rf"_([0-9]{{4}})_({_MONTH_ALT})(?=[._])"


def months_array() -> Column:
    return F.array(*[F.lit(m) for m in MONTHS])


def month_number(mes: Column) -> Column:
    """Position of a month abbreviation in jan..dez (1 to 12), null if unknown."""
    return F.nullif(F.array_position(months_array(), mes), F.lit(0)).cast("int")


def month_abbrev(num: Column) -> Column:
    """Month abbreviation of a month number 1..12."""
    return F.get(months_array(), num.cast("int") - 1)


def period_parts(file_name: Column) -> tuple[Column, Column]:
    """(year text, month abbreviation) named in a file name; nulls if absent."""
    year = F.nullif(F.regexp_extract(file_name, PERIOD_IN_NAME, 1), F.lit(""))
    mes = F.nullif(F.regexp_extract(file_name, PERIOD_IN_NAME, 2), F.lit(""))
    return year, mes


def period_from_name(file_name: Column) -> Column:
    """First day of the month named by `_<yyyy>_<mes>` in a file name."""
    year, mes = period_parts(file_name)
    return F.make_date(year.cast("int"), month_number(mes), F.lit(1))


def file_name_of(path: Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def target_period(d: Column, cutoff_day: int = 15) -> Column:
    """Reporting month of a run date under the publication-lag rule.

    Up to the cutoff day the month two months back is targeted (its data is not
    yet published in full); after it, the previous month.
    """
    back = F.when(F.dayofmonth(d) <= cutoff_day, F.lit(-2)).otherwise(F.lit(-1))
    return F.add_months(F.trunc(d, "MM"), back)


def utc_date(time: Column) -> Column:
    """The date of a point in time in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def month_index(period: Column) -> Column:
    """year * 12 + month - 1: consecutive integers for consecutive months."""
    return F.year(period) * 12 + F.month(period) - 1
