"""Global ranking without gathering all rows in one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add 1, 2, 3... in the given total order over the whole DataFrame.

    Rows are range-partitioned on the order and numbered inside each
    partition; each partition's offset is the row count of the partitions
    before it, a table with one row per partition.  The order must be total
    (end with a unique column) for the numbering to be deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part").orderBy(*order))).checkpoint()
    sizes = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
