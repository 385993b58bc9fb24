"""A table kept as numbered versions, each in its own folder.

A new version is written to a fresh folder and becomes current once Spark
has committed it (its ``_SUCCESS`` marker exists), so a table is never
overwritten while a plan reads it and an interrupted write is ignored.
Folder listing goes through the Hadoop file system API, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Halves hexadecimal keys, which snappy leaves as they are.
COMPRESSION = "zstd"

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class VersionedTable:
    """Parquet table stored as ``root/v=<n>`` folders; the highest committed one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_VERSION.match, list_names(self.spark, self.root)) if m)

    def committed(self) -> list[int]:
        return [n for n in self._numbers() if exists(self.spark, f"{self.path(n)}/_SUCCESS")]

    def path(self, n: int) -> str:
        return f"{self.root}/v={n:010d}"

    def current_version(self, before: int | None = None) -> int | None:
        done = [n for n in self.committed() if before is None or n < before]
        return done[-1] if done else None

    def current(self, before: int | None = None) -> DataFrame | None:
        n = self.current_version(before)
        return None if n is None else self.spark.read.parquet(self.path(n))

    def write(self, df: DataFrame, n: int | None = None) -> DataFrame:
        """Write ``df`` as version ``n`` (default: one above every existing folder) and
        return it read back.  Writing a given number again replaces that version, so a
        replayed step is idempotent."""
        if n is None:
            numbers = self._numbers()
            n = numbers[-1] + 1 if numbers else 0
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(self.path(n))
        return self.spark.read.parquet(self.path(n))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files below ``paths`` (names, sizes, modification times),
    used to tell whether inputs changed since a previous build."""
    import hashlib

    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            s = it.next()
            parts.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()
