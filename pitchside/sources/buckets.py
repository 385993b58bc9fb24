"""A keyed table in buckets, of which a load rewrites only those that it touches.

Rows are dealt into buckets by the hash of their key.  Each bucket's rows lie in one folder,
and a small manifest, kept as a versioned table, names the current folder of every bucket.
A load writes new folders for the buckets of its rows and then a new manifest, so readers
see the table before or after a load, never in between, and an interrupted load changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.sources.store import COMPRESSION, VersionedTable, list_names

BUCKET_BYTES = 128 * 1024 * 1024
LEAST_BUCKETS = 8


def text_bytes(documents: DataFrame, text: str = "raw_data") -> int:
    """The size of the texts themselves, as their files can be many times smaller."""
    return documents.agg(F.sum(F.octet_length(text))).first()[0] or 0


def buckets_for(documents: DataFrame, text: str = "raw_data") -> int:
    """How many buckets a table of these documents should have."""
    return max(LEAST_BUCKETS, 2 * text_bytes(documents, text) // BUCKET_BYTES)


class BucketedTable:
    """Rows by key below ``root``; ``schema`` is that of the rows.

    The first load decides the number of buckets: ``buckets``, or what it returns.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], schema: str | StructType,
                 buckets: int | Callable[[], int] = LEAST_BUCKETS):
        self.spark, self.root, self.schema, self.buckets = spark, root.rstrip("/"), schema, buckets
        self.key = [key] if isinstance(key, str) else key
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def folders(self, before: int | None = None) -> dict[int, str] | None:
        """The current folder of each bucket that has rows; None before the first load."""
        manifest = self.manifest.current(before)
        if manifest is None:
            return None
        entries = manifest.collect()  # one row per bucket
        self.buckets = next(e["buckets"] for e in entries if e["bucket"] is None)
        return {e["bucket"]: e["folder"] for e in entries if e["bucket"] is not None}

    def _read(self, folders) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame | None:
        """All rows; None before the first load."""
        folders = self.folders()
        return None if folders is None else self._read(folders.values())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def load(self, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
             first: DataFrame | None = None, n: int | None = None) -> DataFrame:
        """Merge incoming rows into the buckets of their keys and return the whole table.

        ``merge(existing, incoming)`` gives the new rows of the touched buckets.  The first
        load merges into ``first``.  A load with a given number ``n`` replaces what an
        earlier attempt at it wrote.
        """
        folders = self.folders(before=n)
        if folders is None:
            folders = {}
            if callable(self.buckets):
                self.buckets = self.buckets()
            rows = merge(first if first is not None else self._read([]), incoming)
        else:
            touched = {r[0] for r in incoming.select(self._bucket()).distinct().collect()}
            if not touched and n is None:
                return self._read(folders.values())
            rows = merge(self._read(folders[b] for b in touched if b in folders), incoming)
            folders = {b: folder for b, folder in folders.items() if b not in touched}
        if n is None:
            latest = self.manifest.current_version()
            n = 0 if latest is None else latest + 1
        load = f"rows/load={n:010d}"
        # By number, not by hash: a task sorts what it writes, so it should have one bucket.
        (rows.withColumn("bucket", self._bucket()).repartitionById(self.buckets, "bucket")
         .write.mode("overwrite").option("compression", COMPRESSION).partitionBy("bucket").parquet(f"{self.root}/{load}"))
        for name in list_names(self.spark, f"{self.root}/{load}"):
            if name.startswith("bucket="):
                folders[int(name.removeprefix("bucket="))] = f"{load}/{name}"
        entries = [(None, None, self.buckets), *((b, f, self.buckets) for b, f in sorted(folders.items()))]
        self.manifest.write(self.spark.createDataFrame(
            entries, "bucket int, folder string, buckets int").coalesce(1), n)
        return self._read(folders.values())
