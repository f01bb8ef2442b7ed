"""Date parsing of stock-sheet text and month helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import trim_ws

# English month abbreviations in calendar order (January first).
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Day zero of spreadsheet day serials.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MAX = 100_000


def _try_date(text: Column, fmt: str) -> Column:
    return F.try_to_date(text, fmt)


def parse_stock_date(col, default_year: int = 2024) -> Column:
    """Mixed stock-sheet date text to a date; anything unreadable is null.

    Accepted: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (time dropped),
    ``dd/MM/yyyy``, ``d-MMM`` / ``dd-MMM`` in any case (``default_year``), and
    a whole number n from 1 to 100000 meaning 1899-12-30 plus n days.
    Impossible calendar dates (31/02/2024) are null.
    """
    t = trim_ws(F.col(col) if isinstance(col, str) else col)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    day_mon = F.regexp_extract(t, r"^([0-9]{1,2})-([A-Za-z]{3})$", 1)
    mon = F.array_position(months, F.lower(F.regexp_extract(t, r"^([0-9]{1,2})-([A-Za-z]{3})$", 2)))
    serial = F.regexp_extract(t, r"^0*([0-9]{1,9})$", 1).try_cast("long")
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _try_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
              _try_date(t, "yyyy-MM-dd HH:mm:ss"))
        .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _try_date(t, "dd/MM/yyyy"))
        .when(
            t.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}$") & (mon > 0),
            _try_date(F.format_string("%04d-%02d-%02d", F.lit(default_year), mon.cast("int"),
                                      day_mon.cast("int")), "yyyy-MM-dd"),
        )
        .when(serial.between(1, SERIAL_MAX), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial.cast("int")))
    )


def month_of(col) -> Column:
    """``yyyy-MM`` of a date or a wall-clock timestamp (independent of the session time zone); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (from its ISO text, so no time zone is applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def round_half_up(col: Column, digits: int) -> Column:
    """Round half up (on the shortest decimal form of the double), as double."""
    return F.round(col.cast("double"), digits)


def whole_days_between(start, end) -> Column:
    """Whole days elapsed between two wall-clock timestamps (floor), ignoring any time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end

    def second_of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)

    seconds = F.datediff(F.to_date(e), F.to_date(s)) * 86400 + (second_of_day(e) - second_of_day(s))
    return F.floor(seconds / 86400).cast("int")


# Exact decimal type for sums of measures: sums are then independent of row order and
# partitioning, and rounding applies to the exact value.
EXACT = "decimal(38,9)"


def exact(col) -> Column:
    """A measure as an exact decimal (doubles round to 9 decimals first)."""
    return (F.col(col) if isinstance(col, str) else col).cast(EXACT)


def exact_sum(col) -> Column:
    return F.sum(exact(col))


def exact_avg(col) -> Column:
    return F.avg(exact(col))
