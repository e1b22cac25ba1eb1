"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings every job expects: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions, splits skewed join partitions and
# switches a join to broadcast once the real size of a side is known.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`DEFAULTS` to a running session and return it."""
    for key, value in DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build(app_name: str = "cinerank", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS` and any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def shuffles_go_when_used(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that runs within, as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage. Meant for
    jobs of many steps that store what they need later.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stateful jobs keep their tables and stream checkpoints below it, so it
    must be reachable from every executor. It is read from the session and
    never invented here.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return found.rstrip("/")
