"""Parse run dates and date ranges given on the command line."""

import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta


def parse_run_date(text: str) -> date:
    """Parse a YYYYMMDD date, raising ValueError for any other input."""
    if re.fullmatch(r"[0-9]{8}", text):
        with suppress(ValueError):
            return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    raise ValueError(f"{text!r} is not a date written YYYYMMDD.")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end on {self.last}."
            )

    @classmethod
    def parse(cls, first: str, last: str | None = None) -> "Period":
        return cls(
            parse_run_date(first), parse_run_date(first if last is None else last)
        )

    def run_dates(self) -> list[str]:
        days = (
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        )
        return [day.isoformat().replace("-", "") for day in days]
