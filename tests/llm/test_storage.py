"""Tables that a job writes for its own later steps leave no shuffle files behind."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

from sitepulse.llm.storage import saved
from tests.conftest import scratch, spark


def test_shuffle_files_go_once_the_table_stands(spark, scratch):
    folder = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir()))
    files = lambda: set(folder.glob("blockmgr-*/*/shuffle_*.data"))
    rows = spark.range(100_000).repartition(3, "id")
    before = files()
    rows.write.parquet(f"{scratch}/plain")
    plain = files()
    assert plain - before
    assert saved(rows).count() == 100_000
    own = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert spark.conf.get(own, "false") == "false"
    for _ in range(50):  # they are removed in the background; the count leaves small ones
        if not (left := {x for x in files() - plain if x.stat().st_size > 5000}):
            break
        time.sleep(0.1)
    assert not left
