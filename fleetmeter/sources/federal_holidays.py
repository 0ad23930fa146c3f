"""Rule-based US federal holiday calendar, for fleets that do not provide their own."""

from calendar import MONDAY, SATURDAY, SUNDAY, THURSDAY
from datetime import MAXYEAR, MINYEAR, date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.sources.schemas import HOLIDAYS_SCHEMA, START
from fleetmeter.sources.tables import create_literal_df

_GENERATED_CALENDAR_METADATA = {"comment": "US federal holidays, made by rule"}


def _observed_date(holiday_date: date) -> date:
    """Return the observed date of a holiday, moving weekend dates to the nearest weekday."""
    return holiday_date + timedelta(
        {SATURDAY: -1, SUNDAY: 1}.get(holiday_date.weekday(), 0)
    )


def _nth_weekday(year: int, month: int, weekday: int, n: int) -> date:
    """Return the nth occurrence of `weekday` in a month. n=0 gives its last occurrence in the previous month."""
    month_start = date(year, month, 1)
    return month_start + timedelta(
        days=(weekday - month_start.weekday()) % 7, weeks=n - 1
    )


def _holidays_for_year(year: int) -> dict[date, str]:
    holidays = {
        _observed_date(date(year, 1, 1)): "New Year's Day",
        _nth_weekday(year, 1, MONDAY, 3): "Birthday of Martin Luther King, Jr.",
        _nth_weekday(year, 2, MONDAY, 3): "Washington's Birthday",
        _nth_weekday(year, 6, MONDAY, 0): "Memorial Day",
        _observed_date(date(year, 7, 4)): "Independence Day",
        _nth_weekday(year, 9, MONDAY, 1): "Labor Day",
        _nth_weekday(year, 10, MONDAY, 2): "Columbus Day",
        _observed_date(date(year, 11, 11)): "Veterans Day",
        _nth_weekday(year, 11, THURSDAY, 4): "Thanksgiving Day",
        _observed_date(date(year, 12, 25)): "Christmas Day",
    }
    if year >= 2021:
        holidays[_observed_date(date(year, 6, 19))] = (
            "Juneteenth National Independence Day"
        )
    if year % 4 == 1:
        inauguration = date(year, 1, 20)
        holidays.setdefault(
            max(inauguration, _observed_date(inauguration)), "Inauguration Day"
        )
    return holidays


def build_federal_holidays(
    spark: SparkSession, trips: DataFrame | None = None
) -> DataFrame:
    """Build a holidays table of observed federal holidays covering the years in the raw `trips`.

    If `trips` is omitted, e.g. for streaming, the table covers every year that `date` supports. Current rules are
    applied to all years, except that Juneteenth starts in 2021.
    """
    years = set(range(MINYEAR, MAXYEAR + 1))
    if trips is not None:
        trip_years = trips.select(F.year(START)).dropna().distinct().collect()
        # Include the following year, since its New Year's Day may be observed on December 31.
        years &= {year + offset for year, in trip_years for offset in (0, 1)}
    holidays = create_literal_df(
        spark,
        sorted(
            holiday for year in years for holiday in _holidays_for_year(year).items()
        ),
        HOLIDAYS_SCHEMA.toDDL(),
    )
    return holidays.withMetadata("holiday_date", _GENERATED_CALENDAR_METADATA)


def is_federal_calendar(holidays: DataFrame) -> bool:
    """Return whether a stored calendar came from `build_federal_holidays` and so should be rebuilt for other years."""
    return holidays.schema["holiday_date"].metadata == _GENERATED_CALENDAR_METADATA
