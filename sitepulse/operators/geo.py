"""Site identity operators: directory captions, geography and report object keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.columns import hub_display_name, report_key, title_month


def site_directory(sites: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each site's address with its hub's display name and a 'City, ST ZIP' caption."""
    hb = hubs.select("hub_id", "hub_name")
    zip_part = F.when(F.col("zip").isNotNull(), F.concat(F.lit(" "), F.col("zip"))).otherwise(F.lit(""))
    return sites.join(hb, "hub_id", "left").select(
        "site_id", "hub_id", "hub_site",
        hub_display_name("hub_name").alias("hub_name"),
        "address", "city", "state", "zip",
        F.concat(F.col("city"), F.lit(", "), F.col("state"), zip_part).alias("city_line"),
    )


def site_captions(directory: DataFrame, month: date) -> DataFrame:
    """The two lines that identify a site on its report: its city, and hub, address and month in capitals, without what is unknown."""
    line = F.upper(F.concat_ws(" \u2022 ", "hub_name", "address", title_month(F.lit(month))))
    return directory.select("site_id", "hub_id", "hub_site", "city_line", line.alias("caption"))


def site_geography(sites: DataFrame, geography: DataFrame) -> DataFrame:
    """Each site's state name, census division and region (NULL without a match)."""
    geo = geography.select("state", "state_name", "division", "region")
    return sites.join(geo, "state", "left").select(
        "site_id", "hub_id", "hub_site", "state", "state_name", "division", "region"
    )


def report_keys(site_months: DataFrame, hubs: DataFrame) -> DataFrame:
    """Object key of every monthly report: year before month, month not padded."""
    hb = hubs.select("hub_id", "hub_name")
    return site_months.join(hb, "hub_id").select(
        "hub_id", "hub_site", "year", "month",
        report_key(F.col("hub_id"), F.col("year"), F.col("month"), F.col("hub_name"), F.col("hub_site")).alias("key"),
    )
