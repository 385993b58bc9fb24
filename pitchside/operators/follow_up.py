"""Follow-up of API requests: what to retry, which past seasons to load, what each run did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.json import is_one_json_value, without_bom
from pitchside.operators.ingest import (REQUEST_LIMIT, decision, distinct_responses, response_detail,
                                        source_key)
from pitchside.sources.tables import RESOURCES


def _stored_files(staging: dict[str, DataFrame]) -> DataFrame:
    """The (resource, source_file) pairs that the staging tables hold."""
    stored = None
    for resource, df in staging.items():
        part = df.select(F.lit(resource).alias("resource"), "source_file")
        stored = part if stored is None else stored.unionByName(part)
    return stored.distinct()


def retry_queue(fetch_log: DataFrame) -> DataFrame:
    """Requests whose latest response was a rate limit, server error, timeout or
    connection error, with the number and period of the failures in a row.

    Responses are ordered by ``fetched_at`` and ``request_id``, not by arrival.  A
    later success or final failure takes a request off the list.
    """
    request = ["league", "season", "resource"]
    rows = distinct_responses(
        fetch_log.where(F.col("resource").isin(list(RESOURCES))).select(
            *request, "request_id", "status_code", response_detail().alias("detail"), "fetched_at",
            (decision(F.col("status_code")) == "retry").alias("_retry"),
            F.struct("fetched_at", "request_id").alias("_at")))
    settled = rows.where(~F.col("_retry")).groupBy(*request).agg(F.max("_at").alias("_settled"))
    open_ = rows.where("_retry").join(settled, request, "left").where(
        F.col("_settled").isNull() | (F.col("_at") > F.col("_settled")))
    last = F.max_by(F.struct("status_code", "detail"), F.col("_at"))
    return open_.groupBy(*request).agg(
        last.alias("_last"), F.count("*").alias("attempts"), F.min("fetched_at").alias("failing_since"),
        F.max("fetched_at").alias("last_attempt_at")).select(
        *request, "_last.status_code", "_last.detail", "attempts", "failing_since", "last_attempt_at")


def backfill_manifest(league_config: DataFrame, staging: dict[str, DataFrame]) -> DataFrame:
    """The requests that would load every configured season of the enabled leagues,
    without those whose file is in staging already."""
    years = F.explode(F.col("seasons").cast("array<int>"))
    seasons = (league_config.where("enabled").select("league", years.alias("season"))
               .where("season is not null").distinct())
    wanted = seasons.select("league", "season", F.explode(F.array(*map(F.lit, RESOURCES))).alias("resource"))
    return (wanted.withColumn("source_file", source_key(F.col("league"), F.col("season"), F.col("resource")))
            .join(_stored_files(staging), ["resource", "source_file"], "left_anti")
            .select("league", "season", "resource",
                    F.format_string("competitions/%s/%s", "league", "resource").alias("topic"),
                    F.lit(REQUEST_LIMIT).alias("request_limit"), "source_file"))


def extraction_audit(fetch_log: DataFrame, staging: dict[str, DataFrame]) -> DataFrame:
    """Per UTC day and source file: responses received, accepted, to be retried and
    rejected, and whether the stored document was inserted, replaced or left."""
    status = decision(F.col("status_code"))
    good = ((status == "accept") & F.col("resource").isin(list(RESOURCES))
            & is_one_json_value(without_bom(F.col("body"))))
    rows = distinct_responses(fetch_log.select(
        "request_id", "fetched_at", F.to_date("fetched_at").alias("run_date"), "resource",
        source_key(F.col("league"), F.col("season"), F.col("resource")).alias("source_file"),
        F.coalesce(good, F.lit(False)).alias("_good"), (status == "retry").alias("_retry")))
    runs = rows.groupBy("run_date", "source_file", "resource").agg(
        F.count("*").alias("responses"), F.count_if("_good").alias("accepted"),
        F.count_if("_retry").alias("retried"), F.count_if(~F.col("_good") & ~F.col("_retry")).alias("rejected"),
        F.max(F.when(F.col("_good"), F.col("fetched_at"))).alias("loaded_fetched_at"))
    stored = _stored_files(staging).withColumn("_stored", F.lit(True))
    first = F.min(F.when(F.col("accepted") > 0, F.col("run_date"))).over(
        Window.partitionBy("source_file", "resource"))
    outcome = (F.when(F.col("accepted") == 0, "left")
               .when(F.col("_stored").isNull() & (F.col("run_date") == first), "inserted")
               .otherwise("replaced"))
    return runs.join(stored, ["resource", "source_file"], "left").select(
        "run_date", "source_file", "responses", "accepted", "retried", "rejected", "loaded_fetched_at",
        outcome.alias("outcome"))
