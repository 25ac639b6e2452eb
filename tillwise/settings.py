"""Report configuration for a retail chain: KPI targets, default dates and email settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Jobs never read the system clock, which keeps runs reproducible. These defaults apply when the
# caller provides no date; a scheduler passes its own.
DEFAULT_RUN_DATE = date(2024, 11, 30)
DEFAULT_REPORT_DATE = date(2024, 11, 29)
# Default store for single-store jobs.
DEFAULT_STORE = "S000001"

PERIODS = ("daily", "ytd")
KPIS = ("revenue", "distinct_products", "avg_ticket")

# Sentinel `store_id` for the board of directors in the mailing list.
BOARD = "BOARD"

# Sentinel `store_id` for chain-wide result rows.
ALL_STORES = "ALL"


def get_report_date(run_date: date) -> date:
    """Return the day before ``run_date``, so a run on 1 January closes the previous year."""
    return run_date - timedelta(days=1)


@dataclass(frozen=True)
class PeriodTargets:
    """Minimum value each KPI must reach to be on target for a period."""

    revenue: float
    distinct_products: int
    avg_ticket: float

    def __post_init__(self) -> None:
        if min(self.revenue, self.distinct_products, self.avg_ticket) <= 0:
            raise ValueError(f"targets must be positive: {self}")


@dataclass(frozen=True)
class Targets:
    """KPI targets shared by all stores. YTD targets are full-year figures and are not prorated."""

    daily: PeriodTargets = PeriodTargets(
        revenue=1_000, distinct_products=4, avg_ticket=500
    )
    ytd: PeriodTargets = PeriodTargets(
        revenue=1_650_000, distinct_products=120, avg_ticket=500
    )

    def of(self, period: str, kpi: str) -> float:
        return float(getattr(getattr(self, period), kpi))


@dataclass(frozen=True)
class MailSettings:
    """Email address and signature settings.

    A mailing list may contain placeholders like ``email+TAG@<placeholder_domain>``. These are
    redirected to ``test_address``; all other addresses are used unchanged.
    """

    sender: str = "reports@chain.example"
    test_address: str = "qa@inbox.example"
    sign_off: str = "Store Reporting Team"
    placeholder_domain: str = "address.example"

    def __post_init__(self) -> None:
        for field_name in ("sender", "test_address"):
            address = getattr(self, field_name)
            local_part, _, domain = (address or "").partition("@")
            if not (local_part.strip() and domain.strip()):
                raise ValueError(
                    f"{field_name} must look like name@domain, not {address!r}"
                )


DEFAULT_TARGETS = Targets()
DEFAULT_MAIL = MailSettings()
