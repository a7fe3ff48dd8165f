"""Training, holdout and planning periods for a forecasting run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

MONTHS_PER_YEAR = 12


def add_months(month: date, n_months: int) -> date:
    """Return the first day of the month ``n_months`` after ``month``."""
    year, month_index = divmod(
        month.year * MONTHS_PER_YEAR + month.month - 1 + n_months, MONTHS_PER_YEAR
    )
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class Timeline:
    """Period boundaries for a forecasting run whose history ends in ``last_month``.

    The final ``horizon`` months of history are held out for model evaluation, and a plan covers the
    ``horizon`` months after ``last_month``. Each month is represented by its first day.
    """

    last_month: date = date(2021, 12, 1)
    horizon: int = 3

    def __post_init__(self) -> None:
        if self.last_month.day != 1:
            raise ValueError(
                f"last_month must be the first day of a month, not {self.last_month}"
            )
        if self.horizon < 1:
            raise ValueError(f"horizon must be at least 1, not {self.horizon}")

    @classmethod
    def trained_through(cls, train_end: date, horizon: int) -> Timeline:
        """Create a timeline whose last training month is ``train_end``."""
        return cls(add_months(train_end, horizon), horizon)

    @property
    def train_end(self) -> date:
        """The last training month before the holdout period."""
        return add_months(self.last_month, -self.horizon)

    @property
    def held_out_months(self) -> list[date]:
        return [add_months(self.train_end, step) for step in range(1, self.horizon + 1)]


DEFAULT_TIMELINE = Timeline()
