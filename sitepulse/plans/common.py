"""Shared plumbing for the jobs: the output folder and partitioned writes.

Jobs that store tables write to the folder the caller passes as `out`, else to the
one that the session setting `spark.sitepulse.output.dir` names, where later runs find
models and stream progress again. With neither, they write under the shared checkpoint
folder, where tables last for one session and fitted models for later ones too. Writes replace only the partitions they
cover (dynamic partition overwrite), so a rerun never appends duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SETTING = "spark.sitepulse.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            f"No shared output folder: set {OUTPUT_SETTING} or spark.checkpoint.dir on the session, or pass out="
        )
    return base.rstrip("/")


def work_dir(spark: SparkSession, root: str, out: str | None = None, lasting: bool = False) -> str:
    """Output folder for the tables a job derives from the inputs under `root`.

    With `lasting`, later sessions get the same folder, also if only spark.checkpoint.dir is set. It suits
    results whose names tell what they were made from, like fitted models.
    """
    if out:
        return out.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9]+", "_", root.strip("/")).strip("_") or "root"
    shared = (lasting and spark.conf.get("spark.checkpoint.dir", None)) or shared_dir(spark)
    base = spark.conf.get(OUTPUT_SETTING, None) or f"{shared.rstrip('/')}/sitepulse"
    return f"{base.rstrip('/')}/{tag}"


def write_tasks(spark: SparkSession) -> int:
    """Number of tasks for a clustered write: the session's shuffle parallelism.

    The count is explicit so adaptive execution does not coalesce a small
    output into one task that then writes every partition alone.
    """
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    if value is not None and str(value).isdigit():
        return int(value)
    return spark.sparkContext.defaultParallelism


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...],
    fmt: str = "parquet",
    sort_by: list[str] | tuple[str, ...] = (),
    cluster: bool | Sequence[str] = False,
) -> None:
    """Write df partitioned by the given columns, replacing only the partitions it holds.

    `cluster` first shuffles rows by the partition columns so each output
    partition is written by one task (one file instead of one per task). Use it
    only for aggregated outputs (site-month rows); fact tables are written
    as they are, so a hub holding a third of the rows never lands in one task.
    Where partitions hold a row or two each, name the leading partition columns
    to shuffle by instead: a task then writes whole folders, which are made once and
    moved into place as one, not one by one.

    `sort_by` orders rows inside each written file (chronological output for
    reports) without a global sort; the partition columns lead the sort so the
    writer's own ordering requirement is already met.
    """
    if cluster:
        df = df.repartition(write_tasks(df.sparkSession), *(partition_by if cluster is True else cluster))
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def store(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...],
    fmt: str = "parquet",
    sort_by: list[str] | tuple[str, ...] = (),
    cluster: bool | Sequence[str] = False,
) -> DataFrame:
    """Write df like `write_partitioned` and read back the partitions that it holds, and no others.

    Partitions that earlier runs left in the folder stay there but are not returned.
    df is checkpointed first, so that it is computed once.
    """
    df = df.checkpoint(eager=True)
    write_partitioned(df, path, partition_by, fmt, sort_by, cluster)
    stored = df.sparkSession.read.format(fmt).schema(df.schema).load(path)
    written = df.select(*partition_by).distinct()
    return stored.join(written, list(partition_by), "left_semi").select(*df.columns)


def write_balanced(
    df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...], rows_per_file: int = 5_000_000
) -> DataFrame:
    """Write a large table partitioned by the given columns with bounded file sizes; return the partitions written.

    Each partition value is split into ceil(rows / rows_per_file) salt buckets
    (a partition holding a third of all rows gets proportionally many), rows are
    hashed to a bucket, and the data is shuffled by (partition, bucket). So no
    task writes more than about rows_per_file rows of one partition, and no task
    writes a file for every partition. The per-partition counts are a small
    aggregate; Spark broadcasts them if they are small, and the write uses
    at least one task per bucket.
    """
    keys = list(partition_by)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).checkpoint(eager=True)
    buckets = (
        counts.select(*keys, F.greatest(F.lit(1), F.ceil(F.col("_rows") / rows_per_file)).cast("bigint").alias("_buckets"))
    )
    total = buckets.agg(F.sum("_buckets")).first()[0] or 1
    salted = df.join(buckets, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_buckets"))
    )
    tasks = max(write_tasks(df.sparkSession), int(total))
    out = salted.repartition(tasks, *keys, "_salt").drop("_buckets", "_salt")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
    return counts.select(*keys)
