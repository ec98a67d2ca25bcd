"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every feed timestamp is UTC, and calendar dates are UTC dates; time-zone
    aware expressions pick up the session zone when a plan is analysed, so
    jobs call this before building their DataFrames.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    # JSON documents may repeat a key; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Feature plans carry dozens of aliased window columns and not-null
    # filters; inferring constraints over them costs the optimizer far more
    # than the filters it could add (minutes of planning for a wide panel).
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    # HotSpot only interprets methods above 8000 bytes.  Stages of wide feature
    # and parsing plans exceed that when fused, and then run several times slower
    # than operator by operator.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir``),
    which must name storage that every executor can reach.  Only a local-mode
    session without one gets a fresh temporary folder, since there the driver
    and the executors share one machine.
    """
    sc = spark.sparkContext
    ck = sc.getCheckpointDir()
    if not ck:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so intermediate tables and stream checkpoints survive executor loss"
            )
        ck = sc.getCheckpointDir()
    return ck.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared folder for one job's own files."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
