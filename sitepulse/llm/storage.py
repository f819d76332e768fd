"""Tables that a job writes for its own later steps.

They lie in the session's shared checkpoint folder, so a lost executor costs
only the tasks it was running: nothing depends on an executor's own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sitepulse.functions.settings import setting


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one in local mode where none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sitepulse-llm-"))
    return context.getCheckpointDir().rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Write `df` as a new table in the shared folder and read it back, which cuts its lineage.

    Nothing needs the shuffle files of the write once the table stands, so they go at once.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
