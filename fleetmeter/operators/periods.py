"""Analysis periods and calendars derived from the data, never from wall-clock time."""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.clock import HOURS_PER_DAY, date_literal, date_of, month_of

ROLLING_MONTHS = 3


@dataclass(frozen=True)
class Period:
    """An inclusive date range. For an empty table, both bounds are None and the period matches no rows."""

    start: date | None
    end: date | None

    @classmethod
    def ending(cls, end: date | None, months: int) -> "Period":
        """Return the period of `months` calendar months up to `end`, clamping the start to its month's last day."""
        if end is None:
            return cls(None, None)
        year, month_index = divmod(end.year * 12 + end.month - 1 - months, 12)
        last_day = calendar.monthrange(year, month_index + 1)[1]
        return cls(date(year, month_index + 1, min(end.day, last_day)), end)

    def covers(self, column: str) -> Column:
        """Return whether a date or timestamp column is within the period. Literal bounds allow partition pruning."""
        return date_of(column).between(date_literal(self.start), date_literal(self.end))

    def columns(self) -> list[Column]:
        """Return the bounds as period_start_date and period_end_date columns."""
        return [
            date_literal(self.start).alias("period_start_date"),
            date_literal(self.end).alias("period_end_date"),
        ]


def get_latest_date(df: DataFrame, column: str) -> date | None:
    """Return the latest date in a date or timestamp column."""
    return df.agg(F.max(date_of(column))).first()[0]


def get_latest_period(
    df: DataFrame, column: str, months: int = ROLLING_MONTHS
) -> Period:
    """Return the rolling period of `months` months that ends on the latest date in `column`."""
    return Period.ending(get_latest_date(df, column), months)


def expand_month_end_periods(
    df: DataFrame, column: str, months: int = ROLLING_MONTHS
) -> DataFrame:
    """Join each row to every rolling period containing it, with one period ending on each month's last date with data.

    Adds period_no, period_start_date and period_end_date. Periods are exploded to one row per date, which
    turns the range join into an equi-join on a table whose size is bounded by the date range, not the row count.
    """
    month_ends = df.groupBy(month_of(column)).agg(
        F.max(date_of(column)).alias("month_end")
    )
    period_dates = (
        month_ends.agg(F.sort_array(F.collect_list("month_end")).alias("month_ends"))
        .select(F.posexplode("month_ends").alias("period_no", "period_end_date"))
        .withColumn("period_start_date", F.add_months("period_end_date", -months))
        .withColumn(
            "period_date", F.explode(F.sequence("period_start_date", "period_end_date"))
        )
    )
    return df.join(
        F.broadcast(period_dates), date_of(column) == F.col("period_date")
    ).drop("period_date")


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one row per calendar date from the earliest to the latest in a date column."""
    date_bounds = df.agg(F.min(column).alias("earliest"), F.max(column).alias("latest"))
    return date_bounds.select(F.explode(F.sequence("earliest", "latest")).alias(column))


def explode_hours() -> Column:
    """Return an expression that generates one row for each hour from 0 to 23."""
    return F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
