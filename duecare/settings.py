"""Configuration for a single reminder run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from duecare.codes import EXCLUDING_CODES

DEFAULT_LOOKBACK_WEEKS = 1
DEFAULT_LEAD_DAYS = 1
DEFAULT_TIME_ZONE = "Asia/Jakarta"
DEFAULT_COUNTRY_CODE = "62"


@dataclass(frozen=True)
class RunSettings:
    """Settings that control cohort selection and reminder delivery.

    Operators derive all dates from ``run_at``, never the system clock, so runs are reproducible.

    Attributes:
        run_at: The run timestamp. Must be timezone-aware.
        template_id: The gateway's message template. The once-a-day rule is per template.
        channel_id: The gateway's sending channel.
        lookback_weeks: Only visits after today minus this many weeks are considered.
        lead_days: How many days before the visit the reminder is sent.
        testing: Write report rows marked as tests, without sending or updating the ledger.
        test_number: In test mode, send attempts count as delivered only if this is set.
        strict: Fail on an unparseable date or gestational age instead of skipping it.
        time_zone: The programme's time zone, which determines the local run date.
        country_code: Prefix added to phone numbers that don't already start with it.
        source_domain: Servers directly under this domain are reported by their subdomain.
        excluding_codes: Condition codes that exclude a patient from reminders.
    """

    run_at: datetime
    template_id: str
    channel_id: str
    lookback_weeks: int = DEFAULT_LOOKBACK_WEEKS
    lead_days: int = DEFAULT_LEAD_DAYS
    testing: bool = True
    test_number: str | None = None
    strict: bool = False
    time_zone: str = DEFAULT_TIME_ZONE
    country_code: str = DEFAULT_COUNTRY_CODE
    source_domain: str = "example.org"
    excluding_codes: tuple[str, ...] = EXCLUDING_CODES

    def __post_init__(self) -> None:
        if self.run_at.utcoffset() is None:
            raise ValueError("run_at must carry a time zone")
        for name in ("lookback_weeks", "lead_days"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int):
                raise TypeError(f"{name} must be an integer, not {value!r}")

    @property
    def wall_clock(self) -> datetime:
        """The local run time as a naive datetime."""
        return self.run_at.astimezone(ZoneInfo(self.time_zone)).replace(tzinfo=None)

    @property
    def utc_offset(self) -> timedelta:
        """The UTC offset of the local time zone at ``run_at``."""
        return self.run_at.astimezone(ZoneInfo(self.time_zone)).utcoffset()

    @property
    def today(self) -> date:
        """The local date of the run."""
        return self.wall_clock.date()

    @property
    def visited_after(self) -> date:
        """The exclusive lower bound of the lookback window."""
        return self.today - timedelta(weeks=self.lookback_weeks)
