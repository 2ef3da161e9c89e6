"""Session construction and shared-storage locations.

Jobs that write intermediate or final data need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; the
helpers here read it from the session and only fall back to a fresh local
folder when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(app_name: str = "privlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Time-dependent columns are computed from epoch microseconds and do not
    depend on the session zone, but UTC keeps displayed timestamps aligned
    with the UTC calendar used by the jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and Spark runs locally, a new local folder is made and
    registered as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="privlake-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/privlake-work/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder, without what they were made from."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(tasks: dict, max_workers: int = 3) -> dict:
    """Run independent driver-side chains (each submitting its own Spark jobs)
    on a small thread pool; the scheduler interleaves their tasks."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    session = SparkSession.getActiveSession()
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(inheritable_thread_target(session)(fn)) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def table_path(root: str, name: str) -> str:
    """Location of a Parquet table ``name`` under a dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(root: str, name: str) -> str:
    """Where a stream finds the files of a Parquet table.  Written as a pattern,
    it stands for a single file as well as for a folder of files."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet table of a dataset root."""
    return spark.read.parquet(table_path(root, name))

