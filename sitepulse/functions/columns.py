"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.config import TIER_WORDS


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return col_or_name(year) * 12 + col_or_name(month) - 1


def date_month_index(d: Column | str) -> Column:
    d = col_or_name(d)
    return F.year(d) * 12 + F.month(d) - 1


def quarter_index(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    return col_or_name(year) * 4 + col_or_name(quarter) - 1


def first_of_month(year: Column | str = "year", month: Column | str = "month") -> Column:
    return F.make_date(col_or_name(year), col_or_name(month), F.lit(1))


def quarter_of(month: Column | str = "month") -> Column:
    return (F.floor((col_or_name(month) - 1) / 3) + 1).cast("int")


def days_in_month(year: Column | str = "year", month: Column | str = "month") -> Column:
    return F.dayofmonth(F.last_day(first_of_month(year, month)))


def pct_change(value: Column, base: Column) -> Column:
    """100 * (value / base - 1); NULL for a NULL operand or a zero base."""
    return (F.try_divide(value.cast("double"), base.cast("double")) - F.lit(1.0)) * F.lit(100.0)


def share_pct(part: Column, total: Column) -> Column:
    """100 * part / total; NULL for a zero total."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), total.cast("double"))


def normalize_name(name: str) -> str:
    """Column-name form of a category: non-alphanumerics to '_', then lower case."""
    return re.sub(r"[^A-Za-z0-9]", "_", name).lower()


def weekday_name(ts: Column | str) -> Column:
    return F.date_format(col_or_name(ts), "EEEE")


def weekday_ordinal(ts: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col_or_name(ts)) + 1).cast("int")


def hour_label(hour: Column | str) -> Column:
    """12-hour label: 0 -> 12AM, 11 -> 11AM, 12 -> 12PM, 13 -> 1PM."""
    h = col_or_name(hour)
    return F.concat(((h + 11) % 12 + 1).cast("string"), F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")))


def tier_priority(name: Column | str, words: Sequence[str] = TIER_WORDS) -> Column:
    """Lowest index of a tier word contained in the lower-cased name, else len(words)."""
    lowered = F.lower(col_or_name(name))
    return F.coalesce(
        *[F.when(lowered.contains(w.lower()), F.lit(i)) for i, w in enumerate(words)],
        F.lit(len(words)),
    ).cast("int")


def has_tier_word(name: Column | str, words: Sequence[str] = TIER_WORDS) -> Column:
    return tier_priority(name, words) < len(words)


def month_key(d: Column | str) -> Column:
    """'M_YYYY' key of a month, month not padded."""
    return F.date_format(col_or_name(d), "M_yyyy")


def parse_month_key(key: Column | str) -> Column:
    """First day of the month named by an 'M_YYYY' key; NULL when the key has another form."""
    k = col_or_name(key)
    ok = k.rlike(r"^([1-9]|1[0-2])_[0-9]{4}$")
    parts = F.split(k, "_")
    return F.when(
        ok, F.make_date(parts.getItem(1).cast("int"), parts.getItem(0).cast("int"), F.lit(1))
    )


def seasonal_term(month: Column | str, k: int, fn: str) -> Column:
    angle = F.lit(2.0 * math.pi * k / 12.0) * col_or_name(month).cast("double")
    return F.sin(angle) if fn == "sin" else F.cos(angle)


def comparison_word(diff: Column) -> Column:
    return F.when(diff > 0, F.lit("greater")).otherwise(F.lit("less"))


def hub_display_name(hub_name: Column | str) -> Column:
    return F.translate(col_or_name(hub_name), "_", " ")


def report_key(hub_id: Column, year: Column, month: Column, hub_name: Column, hub_site: Column) -> Column:
    """'<hub_id>/<year>_<month>/reports/<Hub_Name>_Site_<n>_monthly_report_<year>_<month>'."""
    return F.format_string(
        "%d/%d_%d/reports/%s_Site_%d_monthly_report_%d_%d",
        hub_id,
        year,
        month,
        F.translate(hub_name, " ", "_"),
        hub_site,
        year,
        month,
    )


def chart_month_label(d: Column | str, with_year: Column | None = None) -> Column:
    """Axis label of a month: 'Mar', or 'Jan 2023' where `with_year` holds (by default in January)."""
    c = col_or_name(d)
    flag = (F.month(c) == 1) if with_year is None else with_year
    return F.when(flag, F.date_format(c, "MMM yyyy")).otherwise(F.date_format(c, "MMM"))


def title_month(d: Column | str) -> Column:
    """Title form of a month: 'October 2023'."""
    return F.date_format(col_or_name(d), "MMMM yyyy")
