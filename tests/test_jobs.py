"""The job catalogue and the command line."""

from __future__ import annotations

import os

from sitepulse import __main__ as cli
from sitepulse.jobs import JOBS, RECOMMENDED_CONF, apply_recommended_conf


def test_catalogue_names_are_unique_callables():
    assert len(JOBS) == len(set(JOBS)) and all(callable(f) for f in JOBS.values())


def test_recommended_conf_keeps_existing_settings(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    apply_recommended_conf(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert set(RECOMMENDED_CONF) >= {"spark.sql.adaptive.skewJoin.enabled"}


def test_command_line_writes_the_result(spark, sf0001, scratch):
    cli.main(["site_directory", sf0001, scratch, "--format", "json"])
    out = os.path.join(scratch, "site_directory")
    assert spark.read.json(out).count() == spark.read.parquet(f"{sf0001}/sites.parquet").count()
