"""Business constants and the report period.

Every value here is a default that callers may override through function
arguments; the operators never read module state directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# The nineteen point-of-sale report categories, in the order the reports list them.
REPORT_CATEGORIES: tuple[str, ...] = (
    "ARM Headers",
    "ARM Plans Recharged",
    "ARM Plan Extra Rdmd",
    "ARM Plans Redeemed",
    "ARM Plans Sold",
    "ARM Plans Terminated",
    "Cash",
    "Credit Card",
    "Free Washes Redeemed",
    "House Accounts",
    "Paidouts",
    "Prepaid Redeemed",
    "Prepaid Sold",
    "Wash Extras",
    "Wash LPM Discounts",
    "Wash Misc.",
    "Wash Packages",
    "Express Basics",
    "Express Pkgs",
)

# The six categories that feed the KPIs, by role.
KPI_CATEGORIES: dict[str, str] = {
    "basics": "Express Basics",
    "pkgs": "Express Pkgs",
    "rdmd": "ARM Plan Extra Rdmd",
    "sold": "ARM Plans Sold",
    "recharged": "ARM Plans Recharged",
    "terminated": "ARM Plans Terminated",
}

# Membership pass status codes and the ledger column each one counts into.
PASS_STATUSES: tuple[tuple[int, str], ...] = (
    (0, "redeemed"),
    (1, "joined"),
    (2, "transfer_in"),
    (3, "renewed"),
    (6, "resumed"),
    (7, "discontinuing"),
    (21, "plan_expired"),
    (27, "discontinued"),
    (29, "terminated"),
    (30, "transfer_out"),
    (40, "suspended"),
    (110, "card_expired"),
    (120, "card_declined"),
    (130, "recharge_problem"),
    (150, "card_approved"),
    (200, "credit_card_changed"),
    (201, "join_date_changed"),
)

# Status codes whose amounts are also summed into <name>_amt.
AMOUNT_STATUSES: tuple[int, ...] = (0, 1, 2, 3, 29, 30)

# Package tier words, lowest priority index first.
TIER_WORDS: tuple[str, ...] = ("bronze", "silver", "gold", "platinum")

# Share thresholds (percent) at or below which a package is merged or dropped, per channel.
SHARE_THRESHOLDS: dict[str, float] = {"retail": 0.0, "membership": 5.0}

# Daily weather thresholds: precipitation above 15 tenths of a mm, snowfall above 1 mm,
# snow depth above 15 mm, maximum temperature above 340 tenths of a degree C, minimum below 0.
PRCP_THRESHOLD = 15.0
SNOW_THRESHOLD = 1.0
SNWD_THRESHOLD = 15.0
TMAX_THRESHOLD = 340.0
TMIN_THRESHOLD = 0.0

# Hourly profile cut-offs: the profile keeps means of at least 10, the extremes need a mean above 5.
HOUR_PROFILE_MIN_MEAN = 10.0
HOUR_EXTREME_MIN_MEAN = 5.0

# Economic series whose zero values mean "not published" at state level.
STATE_ZERO_UNPUBLISHED: tuple[str, ...] = ("unemployment", "traffic_miles")

# Document series whose zero values mean "unpublished" or "no history".
DOCUMENT_ZERO_IS_NULL: tuple[str, ...] = (
    "one_month_prev_count",
    "two_month_prev_count",
    "three_month_prev_count",
    "last_year_prev_count",
    "state_traffic_miles",
    "state_unemployment",
)


def month_start(year: int, month: int) -> date:
    return date(year, month, 1)


@dataclass(frozen=True)
class ReportPeriod:
    """The months and hubs a report run looks at.

    history_start: first month of the KPI history (year-over-year bases).
    window_start / window_end: the charted window, both inclusive.
    quarter: the report quarter as (year, quarter).
    indicator_start / indicator_end: report months for the economic as-of tables.
    hubs: the hubs to read, all if empty. A site's peers are in its hub, so its rows stay the same.
    """

    history_start: date = date(2021, 1, 1)
    window_start: date = date(2022, 4, 1)
    window_end: date = date(2023, 6, 1)
    quarter: tuple[int, int] = (2023, 2)
    indicator_start: date = date(2021, 1, 1)
    indicator_end: date = date(2023, 12, 1)
    train_end: date = date(2022, 12, 1)
    predict_start: date = date(2023, 1, 1)
    predict_end: date = date(2023, 6, 1)
    hubs: tuple[int, ...] = ()

    @property
    def quarter_start(self) -> date:
        y, q = self.quarter
        return date(y, 3 * (q - 1) + 1, 1)

    @property
    def quarter_end(self) -> date:
        y, q = self.quarter
        return date(y, 3 * q, 1)


DEFAULT_PERIOD = ReportPeriod()
