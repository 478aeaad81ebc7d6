"""Calendar expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, dayofweek, expr, weekofyear, year

# The seasons of a monsoon climate and their months, in display order.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5, 6),
    "Monsoon": (7, 8, 9),
    "Post-Monsoon": (10, 11),
}
SEASONS = list(SEASON_MONTHS)


def season(date: str = "date") -> Column:
    """Return the season of a date. December belongs to the winter of the same calendar year."""
    season_by_month = {
        month: name for name, months in SEASON_MONTHS.items() for month in months
    }
    return expr(
        f"get(array{tuple(season_by_month[month] for month in range(1, 13))}, month({date}) - 1)"
    )


def season_rank(season_col: str) -> Column:
    """Return a season's 1-based position in display order, or null for an unknown season."""
    cases = " ".join(
        f"WHEN '{label}' THEN {rank}" for rank, label in enumerate(SEASONS, start=1)
    )
    return expr(f"CASE {season_col} {cases} END")


def iso_year(date: str = "date") -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return expr(f"extract(YEAROFWEEK FROM {date})")


def week_start(date: str = "date") -> Column:
    """Return the Monday of the date's week."""
    return expr(f"date_sub({date}, weekday({date}))")


def day_number(date: str = "date") -> Column:
    """Return the day of the year from 1 to 365, treating 29 February as 28 February."""
    is_leap = f"dayofyear(make_date(year({date}), 12, 31)) = 366"
    return expr(f"dayofyear({date}) - int(dayofyear({date}) > 59 AND {is_leap})")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_epoch_hour(timestamp: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return expr(f"floor(unix_seconds({timestamp}) / 3600)")


# day_of_week runs from 1 (Sunday) to 7 (Saturday); week_of_year is the ISO 8601 week number.
CALENDAR_PARTS = {
    "day": dayofmonth,
    "month": F.month,
    "year": year,
    "day_of_week": dayofweek,
    "week_of_year": weekofyear,
    "iso_year": iso_year,
    "season": season,
}


def calendar_parts(*names: str) -> dict[str, Column]:
    """Return the requested parts of the ``date`` column as a mapping for ``withColumns``."""
    return {name: CALENDAR_PARTS[name]("date") for name in names}
