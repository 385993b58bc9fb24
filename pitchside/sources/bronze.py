"""The bronze area: one stored JSON object per source key.

``write_objects`` stores each row's document at ``root/<key>`` from inside
the Spark tasks (through ``pyarrow.fs``, which speaks to local disks, HDFS
and object stores), so documents never pass through the driver.
``read_objects`` reads every file below a root whole, one row per file, and
recovers league, season and resource from its path.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run inside Python tasks; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# '{league}/{season}/{league}_{resource}_{season}.json'
KEY_PATTERN = r"^([^/]+)/([0-9]+)/\1_(.+)_\2\.json$"


def _object_writer(root: str, key_col: str, text_col: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            sizes = []
            # Documents are long, so only one at a time leaves the batch.
            for key, text in zip(batch.column(key_col), batch.column(text_col)):
                key, data = key.as_py(), text.as_py().encode("utf-8")
                target = f"{base}/{key}"
                folder, name = target.rsplit("/", 1)
                filesystem.create_dir(folder, recursive=True)
                # Two attempts at one task may run at once; each writes a file of its own.
                staging = f"{folder}/.{name}.{attempt}"
                with filesystem.open_output_stream(staging) as out:
                    out.write(data)
                filesystem.move(staging, target)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column(key_col), pa.array(sizes, pa.int64())], ["key", "bytes"])
    return write


def write_objects(df: DataFrame, root: str, key_col: str = "key", text_col: str = "document") -> DataFrame:
    """A DataFrame that, when run, stores each row's text at ``root/<key>`` (replacing an
    older object) and returns (key, bytes) for every stored object."""
    return df.select(key_col, text_col).mapInArrow(
        _object_writer(root, key_col, text_col), "key string, bytes bigint")


def _qualified(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toUri().getPath().rstrip("/")


def read_objects(spark: SparkSession, root: str, ingestion_time: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read every file below ``root`` whole.

    Returns (parsed, unparsed): parsed rows are (source_file, league, season,
    resource, ingestion_timestamp, raw_data) for files whose relative path has
    the key form; unparsed rows are (source_file) for the others.  One read
    time is used for every file.
    """
    base = _qualified(spark, root) + "/"
    files = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
             .text(root).select(F.col("value").alias("raw_data"),
                                F.col("_metadata.file_path").alias("file_path")))
    path = F.expr("parse_url(file_path, 'PATH')")
    rel = F.when(path.startswith(base), F.expr(f"substr(parse_url(file_path, 'PATH'), {len(base) + 1})"))
    loaded = F.to_timestamp(F.lit(ingestion_time)) if ingestion_time else F.current_timestamp()
    rows = files.select(rel.alias("source_file"), "raw_data")
    ok = F.regexp_like(F.col("source_file"), F.lit(KEY_PATTERN))
    parsed = rows.where(ok).select(
        "source_file",
        F.regexp_extract("source_file", KEY_PATTERN, 1).alias("league"),
        F.regexp_extract("source_file", KEY_PATTERN, 2).cast("int").alias("season"),
        F.regexp_extract("source_file", KEY_PATTERN, 3).alias("resource"),
        loaded.alias("ingestion_timestamp"), "raw_data")
    unparsed = rows.where(~F.coalesce(ok, F.lit(False))).select("source_file")
    return parsed, unparsed
