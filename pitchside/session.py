"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# SQL settings every operator assumes:
# - timestamps are UTC instants and match dates are UTC calendar dates;
# - a JSON value of the wrong shape nulls only that field, not the whole document.
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# How much text a task should read or sort.
TASK_BYTES = 64 * 1024 * 1024

# Temporary folders of local sessions that have no folder configured, by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the library needs to an existing session."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def tasks_for_texts(spark: SparkSession, size: int) -> Iterator[None]:
    """Spread what runs within it over so many tasks that each has about ``TASK_BYTES`` of
    ``size`` bytes of text.

    Documents take many times less room in files and shuffles than in memory, so by those sizes
    Spark would give a task ever more text as the tables grow.
    """
    tasks = str(max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES)))
    settings = {"spark.sql.files.minPartitionNum": tasks, "spark.sql.shuffle.partitions": tasks,
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts, job state and written tables live below it.  On a local
    master with no folder configured, a fresh temporary folder is set so
    that tests and single-machine runs work; on a cluster the setting must
    be present.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_FOLDERS.get(sc.applicationId)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        folder = _LOCAL_FOLDERS[sc.applicationId] = tempfile.mkdtemp(prefix="pitchside-")
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, below the shared folder.

    The same job over the same inputs always gets the same folder, so a
    restarted run finds the state and outputs of the interrupted one.
    """
    tag = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/pitchside/{job}/{tag}"
