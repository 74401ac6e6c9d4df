"""Session helpers: a tuned local or cluster session, UTC time, and shared work folders.

Jobs that write intermediate tables or checkpoint iterative plans need a folder that every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; these helpers read
it from the session and only fall back to a fresh local folder when the session runs in
local mode and no folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "tidepool", master: str | None = None,
                  shuffle_partitions: int = 64, **conf: str) -> SparkSession:
    """Create or return a session with the settings the jobs assume.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run time; the
    session time zone is UTC because every instant in the data is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": UTC,
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the tables' instants and literals are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution within the block.

    Spark turns it off in the session of a running stream.  The jobs that handle one batch as a table are ordinary
    ones: they need it to merge small shuffle partitions and to split large ones.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only for local sessions.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    a missing setting there is an error rather than a silent machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/work-{name}-{uuid.uuid4().hex[:12]}"
