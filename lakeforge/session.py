"""Session settings shared by every job.

Jobs run inside a session the caller owns, so they only adjust settings that
change results (the time zone) and read, never invent, the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on for correct and scalable plans. The time zone makes
# calendar parts of epoch timestamps independent of the machine; AQE re-plans
# joins from runtime sizes, coalesces small shuffle partitions and splits
# skewed ones (one user or one port may hold a large share of all rows).
# Period writes ask for dynamic partition overwrite per write, so the
# session's own overwrite mode is left alone.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Python tasks hold a batch several times over; long texts fill the default of 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs and return the session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Where neither is set, a local session gets one under its warehouse
    folder; on a cluster that is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_work"
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Reliable checkpoints survive executor loss, unlike cached or locally
    checkpointed blocks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_together(builds: dict[str, Callable[[], str]], workers: int = 5) -> dict[str, str]:
    """Run independent table builds as concurrent Spark jobs; return their results.

    Spark schedules the jobs side by side on the same executors, so small
    dimension writes overlap the large fact instead of waiting for it. The
    first failure is raised after all builds have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(builds)))) as pool:
        futures = {name: pool.submit(build) for name, build in builds.items()}
        return {name: future.result() for name, future in futures.items()}
