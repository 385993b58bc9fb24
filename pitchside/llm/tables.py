"""Reading the text tables, and materialising intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitchside.session import configure, shared_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, under the library's session settings."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it in the shared checkpoint folder.

    The copy is read by any executor, so losing one costs only the tasks it ran.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As ``materialise``, but as a Parquet table: Spark then knows its size, and
    broadcasts it in joins only if it is small."""
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
