"""Calendar helpers: week bounds, fiscal weeks and strftime-style formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = {"mon": "Mon", "tue": "Tue", "wed": "Wed", "thu": "Thu", "fri": "Fri", "sat": "Sat", "sun": "Sun"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def week_start(col: Column | str, day: str = "sun") -> Column:
    """The given weekday on or before the date."""
    return F.next_day(F.date_sub(_c(col), 7), DAY_NAMES[day[:3].lower()])


def week_end(col: Column | str, day: str = "sat") -> Column:
    """The given weekday on or after the date."""
    return F.next_day(F.date_sub(_c(col), 1), DAY_NAMES[day[:3].lower()])


def first_weekday_of_month(year: Column, month: Column | int, day: str = "sun") -> Column:
    """First given weekday of a month."""
    m = F.lit(month) if isinstance(month, int) else month
    return F.next_day(F.date_sub(F.make_date(year, m, F.lit(1)), 1), DAY_NAMES[day[:3].lower()])


def fiscal_year_start(year: Column) -> Column:
    """A retail fiscal year starts on the first Sunday of February."""
    return first_weekday_of_month(year, 2, "sun")


def fiscal_week_end(year: Column, week: Column) -> Column:
    """Last day of a fiscal week, counted from 1."""
    return F.date_add(fiscal_year_start(year), (week * 7 - 1).cast("int"))


def fiscal_columns(col: Column | str) -> tuple[Column, Column, Column]:
    """(fiscal_year, fiscal_week, fiscal_week_end) of a date."""
    d = _c(col)
    y = F.year(d)
    fy = F.when(d < fiscal_year_start(y), y - 1).otherwise(y)
    week = F.floor(F.datediff(d, fiscal_year_start(fy)) / 7).cast("int") + 1
    return fy.cast("int"), week, fiscal_week_end(fy, week)


# strftime codes to Spark datetime pattern letters. Numeric fields use the
# single-letter forms, which accept padded and unpadded values alike.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy", "%y": "yy", "%m": "M", "%d": "d", "%b": "MMM", "%B": "MMMM",
    "%H": "H", "%I": "h", "%M": "m", "%S": "s", "%p": "a", "%f": "SSSSSS",
}


def spark_pattern(fmt: str, padded: bool = False) -> str:
    """Translate a strftime format into a Spark datetime pattern; ``padded`` fills numbers with zeros, for output."""
    out, i = [], 0
    while i < len(fmt):
        code = fmt[i:i + 2]
        if code in STRFTIME_TO_SPARK:
            letters = STRFTIME_TO_SPARK[code]
            out.append(letters * 2 if padded and letters in "MdHhms" else letters)
            i += 2
            continue
        ch = fmt[i]
        out.append(f"'{ch}'" if ch.isalpha() else ("''" if ch == "'" else ch))
        i += 1
    return "".join(out)


def parse_date(col: Column | str, fmt: str) -> Column:
    """Parse text with a strftime format; unparsable text gives null. Two-digit years from 69 on mean 19xx."""
    parsed = F.to_date(F.try_to_timestamp(_c(col), F.lit(spark_pattern(fmt))))
    return F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed) if "%y" in fmt else parsed


def format_date(col: Column | str, fmt: str = "%Y-%m-%d") -> Column:
    """Text of a date in a strftime format."""
    return F.date_format(_c(col), spark_pattern(fmt, padded=True))


def parse_week_cell(col: Column | str) -> Column:
    """Date of a report's week cell: M/D/YYYY as typed text, or YYYY-MM-DD as read from a workbook's date cell."""
    return F.coalesce(parse_date(col, "%m/%d/%Y"), parse_date(col, "%Y-%m-%d"))
