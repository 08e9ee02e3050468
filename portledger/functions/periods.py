"""Years, month keys and the reporting period."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_year(year: Column) -> Column:
    """Add 2000 to a year below 100. There is no century pivot: 99 becomes 2099."""
    return F.when(year < 100, year + 2000).otherwise(year)


def period_key(year: Column, month: Column) -> Column:
    """Format as `YYYY-MM`, or return null if either part is null.

    The month is zero-padded but not validated or truncated.
    """
    separator = F.when(month.between(0, 9), "-0").otherwise("-")
    return F.concat(year.cast("string"), separator, month.cast("string"))


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, or null unless the month is 1 to 12."""
    return F.when(month.between(1, 12), year.cast("bigint") * 12 + month - 1)


def month_key(month_index: Column) -> Column:
    """Convert a `month_number` to its `YYYY-MM` key."""
    return period_key(F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1)


@dataclass(frozen=True)
class Period:
    """A range of calendar months with inclusive (year, month) bounds."""

    start: tuple[int, int]
    end: tuple[int, int]

    def __post_init__(self) -> None:
        if not (
            1 <= self.start[1] <= 12
            and 1 <= self.end[1] <= 12
            and self.start <= self.end
        ):
            raise ValueError(
                f"not a run of calendar months: {self.start} to {self.end}"
            )

    @classmethod
    def parse(cls, label: str) -> "Period":
        """Read a label such as `2022-01 / 2026-04`."""
        (start_year, start_month), (end_year, end_month) = (
            map(int, bound.split("-")) for bound in label.split("/")
        )
        return cls((start_year, start_month), (end_year, end_month))

    @property
    def label(self) -> str:
        """The period's display label in the report."""
        return " / ".join(
            f"{year}-{month:02d}" for year, month in (self.start, self.end)
        )

    @property
    def months(self) -> range:
        """The `month_number` of each month in the period."""
        first, last = (year * 12 + month - 1 for year, month in (self.start, self.end))
        return range(first, last + 1)

    @property
    def years(self) -> range:
        """The years that overlap the period."""
        return range(self.start[0], self.end[0] + 1)

    @property
    def complete_years(self) -> range:
        """The years that the period covers from January to December."""
        return range(
            self.start[0] + (self.start[1] > 1), self.end[0] + (self.end[1] == 12)
        )

    def month_of(self, year: Column, month: Column) -> Column:
        """Return the `month_number`, or null if it is outside the period."""
        month_index = month_number(year, month)
        return F.when(month_index.between(self.months[0], self.months[-1]), month_index)


# Default reporting period, used unless a job overrides it.
REPORTING_PERIOD = Period(start=(2022, 1), end=(2026, 4))
