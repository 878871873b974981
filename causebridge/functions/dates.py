"""Date expressions that are independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from causebridge.schema import ARRIVAL, CARE_DATE

_SECONDS_PER_DAY = 86_400


def care_year() -> Column:
    """Extract the calendar year of the care date, as ``year``."""
    return F.year(CARE_DATE).alias("year")


def care_month() -> Column:
    """Truncate the care date to the first day of its month, as ``month_start``."""
    return F.trunc(CARE_DATE, "month").alias("month_start")


def care_week() -> Column:
    """Truncate the care date to the Monday on or before it, as ``week_start``."""
    return F.trunc(CARE_DATE, "week").alias("week_start")


def arrival_date() -> Column:
    """Convert the arrival timestamp to a UTC date, as ``arrival_date``."""
    epoch_days = F.floor(F.unix_seconds(ARRIVAL) / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(epoch_days).alias("arrival_date")


def get_week_start(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


@dataclass(frozen=True)
class StudyPeriod:
    """Inclusive range of calendar years in which a care date is plausible."""

    first_year: int
    last_year: int

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    def covers_record(self) -> Column:
        """Check that the care date is in the period; a range predicate allows Parquet pushdown."""
        return F.col(CARE_DATE).between(self.first_day, self.last_day)


STUDY_PERIOD = StudyPeriod(2019, 2025)
