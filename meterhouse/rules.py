"""Business rules for billing: rates, data corrections and the billing calendar."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Maps misspelt sectors, exactly as the master-data system exports them, to the approved spelling.
SECTOR_TYPOS = {
    "mnfktur": "Manufaktur",
    "LOGISTIK ": "Logistik",
    "elektronika": "Elektronik",
}

# Placeholder for tenants exported without a name.
UNKNOWN_TENANT = "Tenant Tidak Diketahui"


@dataclass(frozen=True)
class BillingRules:
    """Flat rates in rupiah, the cap on billable kWh per bill, and sector typo corrections."""

    per_kwh: int = 1500
    per_cubic_metre: int = 5000
    street_light_percent: int = 10
    kwh_cap: int = 50_000
    sector_typos: Mapping[str, str] = field(default_factory=SECTOR_TYPOS.copy)


@dataclass(frozen=True)
class BillingCalendar:
    """The range of months in which leases are billable, each represented by its first day."""

    first_month: date = date(2023, 6, 1)
    last_month: date = date(2026, 5, 1)


DEFAULT_RULES = BillingRules()
DEFAULT_CALENDAR = BillingCalendar()
