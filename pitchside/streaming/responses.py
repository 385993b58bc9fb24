"""Streaming jobs that read the response log as a stream.

Each job keeps its progress in a checkpoint folder, so a restarted job
neither skips nor repeats input files, and writes its result table's changed
buckets under the micro-batch's number, so a replayed batch
rewrites the same files instead of adding to them.  Runs use the
``availableNow`` trigger: process everything present, then stop; the same
code runs continuously with a processing-time trigger.

State is kept in the RocksDB state store so it can exceed executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.json import as_int, is_one_json_value, without_bom
from pitchside.operators import ingest as I
from pitchside.session import configure
from pitchside.sources.buckets import BucketedTable
from pitchside.sources.tables import FETCH_LOG_SCHEMA

STREAM_BUCKETS = 64

LIVE_MATCHES_SCHEMA = (
    "matches array<struct<id string, status string,"
    " score struct<fullTime struct<home string, away string>>>>")


def response_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The response log at ``path`` (a Parquet file or folder) as a stream."""
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # The file source lists folders or glob patterns; this pattern matches just the file.
        path = path[:-1] + "[t]"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_staging_upsert(spark: SparkSession, source: str, state_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Keep, per source file, the newest accepted document of the response stream.

    Each micro-batch quarantines its rejected responses with a reason and
    merges its winners into the table, writing only the buckets of their keys; an older response arriving
    late never replaces a newer one, and repeated rows change nothing.
    Returns (source_file, resource, fetched_at, raw_data).
    """
    table = BucketedTable(spark, f"{state_dir}/table", "source_file",
                          "source_file string, resource string, fetched_at timestamp, raw_data string", STREAM_BUCKETS)

    def newest(current: DataFrame, winners: DataFrame) -> DataFrame:
        both = winners.unionByName(current.withColumnRenamed("raw_data", "document"))
        return I.newest_per_key(both).select("source_file", "resource", "fetched_at",
                                             F.col("document").alias("raw_data"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        I.rejected_responses(batch).write.mode("overwrite").parquet(
            f"{state_dir}/quarantine/batch_id={batch_id}")
        winners = I.accepted_responses(batch).select("source_file", "resource", "fetched_at", "document")
        table.load(winners, newest, n=batch_id)

    _run(response_stream(spark, source, files_per_trigger).writeStream.foreachBatch(upsert),
         f"{state_dir}/checkpoint")
    out = table.current()
    return out if out is not None else spark.createDataFrame([], table.schema)


def _kept_result(spark: SparkSession, aggregated: DataFrame, state_dir: str, key: list[str], schema: str) -> DataFrame:
    """Run a streaming aggregate and keep its rows by key; a micro-batch rewrites only the
    buckets of the rows that it changes."""
    table = BucketedTable(spark, f"{state_dir}/result", key, schema, STREAM_BUCKETS)

    def replace(current: DataFrame, changed: DataFrame) -> DataFrame:
        same = [current[k].eqNullSafe(changed[k]) for k in key]
        return current.join(changed, same, "left_anti").unionByName(changed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read more than once, but aggregated once
        try:
            table.load(batch, replace, n=batch_id)
        finally:
            batch.unpersist()

    _run(aggregated.writeStream.outputMode("update").foreachBatch(publish),
         f"{state_dir}/checkpoint")
    out = table.current()
    return out if out is not None else spark.createDataFrame([], schema)


def stream_response_outcomes(spark: SparkSession, source: str, state_dir: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Hourly accepted, retried and failed response counts per league over the stream.

    A repeated request id counts once however late it arrives, so de-duplication
    keeps every seen id in state; the hourly counts are a streaming aggregate
    whose state is one row per league and hour.
    """
    s = (response_stream(spark, source, files_per_trigger)
         .select("request_id", "league", "status_code", "fetched_at")
         .dropDuplicates(["request_id"]))
    d = I.decision(F.col("status_code"))
    agg = (s.groupBy("league", F.window("fetched_at", "1 hour").alias("w"))
           .agg(F.count("*").alias("responses"), F.count_if(d == "accept").alias("accepted"),
                F.count_if(d == "retry").alias("retried"), F.count_if(d == "fail").alias("failed"))
           .select("league", F.col("w.start").alias("window_start"), "responses", "accepted",
                   "retried", "failed"))
    return _kept_result(spark, agg, state_dir, ["league", "window_start"],
                            "league string, window_start timestamp, responses bigint,"
                            " accepted bigint, retried bigint, failed bigint")


def stream_live_match_state(spark: SparkSession, source: str, state_dir: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Latest known status and score of every match seen in accepted matches responses.

    The newest response wins (fetched_at, then request id), and within one
    response the later listing; an older response arriving late never
    overwrites.  State is one row per match.
    """
    s = response_stream(spark, source, files_per_trigger)
    doc = without_bom(F.col("body"))
    ok = s.where((F.col("status_code") == 200) & (F.col("resource") == "matches")
                 & is_one_json_value(doc))
    parsed = ok.select("league", "fetched_at", "request_id",
                       F.posexplode_outer(F.from_json(doc, LIVE_MATCHES_SCHEMA)["matches"]).alias("pos", "m"))
    rows = parsed.where(F.col("pos").isNotNull()).select(
        as_int(F.col("m.id")).alias("match_id"), "league", F.col("m.status").alias("status"),
        as_int(F.col("m.score.fullTime.home")).alias("home_score"),
        as_int(F.col("m.score.fullTime.away")).alias("away_score"),
        "fetched_at", "request_id", "pos").where(F.col("match_id").isNotNull())
    latest = (rows.groupBy("match_id")
              .agg(F.max_by(F.struct("league", "status", "home_score", "away_score", "fetched_at"),
                            F.struct("fetched_at", "request_id", "pos")).alias("v"))
              .select("match_id", "v.league", "v.status", "v.home_score", "v.away_score",
                      F.col("v.fetched_at").alias("last_fetched_at")))
    return _kept_result(spark, latest, state_dir, ["match_id"],
                            "match_id int, league string, status string, home_score int,"
                            " away_score int, last_fetched_at timestamp")
