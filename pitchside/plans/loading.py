"""Loading jobs: land responses in bronze, read bronze back, upsert staging, keep history.

State lives below ``job_dir``: the bronze objects and their keyed table, the
quarantine of rejected responses, the staging tables in buckets,
and the append-only version history.  Each step either writes a new version
or replaces a whole folder with the same content, so running a job again,
or again after an interruption, ends in the same state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators import ingest as I
from pitchside.session import configure, job_dir, tasks_for_texts
from pitchside.sources.bronze import read_objects, write_objects
from pitchside.sources.buckets import BucketedTable, buckets_for, text_bytes
from pitchside.sources.store import VersionedTable, exists, fingerprint
from pitchside.sources.tables import RESOURCES, read_fetch_log, read_staging, staging_path


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _load_time() -> F.Column:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(now))


# ---------------------------------------------------------------- bronze

def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Store the newest accepted document of every key as one object below the bronze
    folder, replacing older copies, and return the landed (bucket, key, resource,
    league, season, document) rows."""
    configure(spark)
    d = job_dir(spark, "bronze", root)
    log = read_fetch_log(spark, root)
    with tasks_for_texts(spark, text_bytes(log, "body")):
        table = VersionedTable(spark, f"{d}/table").write(I.land_bronze(log))
    write_objects(table, _local_path(f"{d}/objects")).write.mode("overwrite").parquet(f"{d}/manifest")
    return table


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed bronze objects back, one row per file; files whose path is not a
    source key are written to ``unparsed_files`` instead."""
    land_bronze(spark, root)
    d = job_dir(spark, "bronze", root)
    parsed, unparsed = read_objects(spark, f"{d}/objects")
    unparsed.write.mode("overwrite").parquet(f"{d}/unparsed_files")
    return parsed


def route_resources(spark: SparkSession, root: str) -> DataFrame:
    """Route every landed object to its staging table; objects of an unknown resource
    are kept, with their resource name, in the ``rejected`` folder."""
    configure(spark)
    d = job_dir(spark, "bronze", root)
    bronze = land_bronze(spark, root)
    routed = I.route_resources(bronze)
    (bronze.join(routed.where("rejected").select("key"), "key")
     .write.mode("overwrite").parquet(f"{d}/rejected"))
    return routed


# ---------------------------------------------------------------- staging

_STAGING = "source_file string, ingestion_timestamp timestamp, raw_data string"


def _staging_store(spark: SparkSession, root: str, resource: str) -> BucketedTable:
    """The staging table that grew out of the given one as it is now; a replaced table
    starts a new one."""
    given = fingerprint(spark, [staging_path(root, resource)])
    return BucketedTable(spark, f"{job_dir(spark, 'staging', root, given)}/{resource}", "source_file", _STAGING,
                         lambda: buckets_for(read_staging(spark, root, resource)))


def current_staging(spark: SparkSession, root: str, resource: str) -> DataFrame:
    """The job's own latest staging table of a resource, or the given one if none."""
    found = _staging_store(spark, root, resource).current()
    return found if found is not None else read_staging(spark, root, resource)


def upsert_resource(spark: SparkSession, root: str, resource: str, incoming: DataFrame,
                    load_time: F.Column) -> DataFrame:
    """Upsert incoming (source_file, raw_data) rows of one resource into its staging table.

    Only buckets that receive a new or changed document are written again.
    """
    store = _staging_store(spark, root, resource)
    known = current_staging(spark, root, resource).select("source_file", F.sha2("raw_data", 256).alias("_digest"))
    news = (incoming.select("source_file", "raw_data", F.sha2("raw_data", 256).alias("_digest"))
            .join(known, ["source_file", "_digest"], "left_anti").drop("_digest"))
    return store.load(news, lambda existing, rows: I.upsert_staging(existing, rows, load_time),
                      first=read_staging(spark, root, resource))


def upsert_staging(spark: SparkSession, root: str) -> DataFrame:
    """Insert or replace accepted matches documents into the matches staging table and
    return the new table version."""
    configure(spark)
    log = read_fetch_log(spark, root)
    texts = text_bytes(log, "body") + text_bytes(current_staging(spark, root, "matches"))
    with tasks_for_texts(spark, texts):
        return upsert_resource(spark, root, "matches", I.incoming_staging_rows(log, "matches"), _load_time())


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """The whole ingest: triage the response log, quarantine rejected responses with a
    reason, land accepted documents in bronze, and upsert the four staging tables.

    Returns (resource, source_file, ingestion_timestamp, raw_data) for every
    staging row after the load.
    """
    configure(spark)
    d = job_dir(spark, "ingest", root)
    log = read_fetch_log(spark, root)
    with tasks_for_texts(spark, text_bytes(log, "body")):
        I.rejected_responses(log).write.mode("overwrite").parquet(f"{d}/quarantine")
    # The bronze table holds the newest accepted document of every key, and a key names
    # its resource, so each staging table's incoming rows are its resource's bronze rows.
    bronze = land_bronze(spark, root)
    load_time = _load_time()
    landed = text_bytes(bronze, "document")
    out = None
    for r in RESOURCES:
        incoming = bronze.where(F.col("resource") == r).select(
            F.col("key").alias("source_file"), F.col("document").alias("raw_data"))
        with tasks_for_texts(spark, landed + text_bytes(current_staging(spark, root, r))):
            table = upsert_resource(spark, root, r, incoming, load_time)
        part = table.select(
            F.lit(r).alias("resource"), "source_file", "ingestion_timestamp", "raw_data")
        out = part if out is None else out.unionByName(part)
    return out


def staging_after_ingest(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Run the ingest and return the four updated staging tables."""
    ingest_responses(spark, root)
    return {r: current_staging(spark, root, r) for r in RESOURCES}


# ---------------------------------------------------------------- history

def staging_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each staging document with its validity interval.

    New versions are appended to an append-only folder; older files are never
    rewritten.  The interval end and the current flag are derived when read.
    """
    configure(spark)
    d = job_dir(spark, "history", root)
    store = f"{d}/versions"
    staging = {r: read_staging(spark, root, r) for r in RESOURCES}
    candidates = I.staging_versions(read_fetch_log(spark, root), staging)
    if exists(spark, f"{store}/_SUCCESS"):
        known = (spark.read.parquet(store)
                 .select("source_file", "valid_from", F.md5("raw_data").alias("_digest")).distinct())
        candidates = (candidates.withColumn("_digest", F.md5("raw_data"))
                      .join(known, ["source_file", "valid_from", "_digest"], "left_anti").drop("_digest"))
    candidates.write.mode("append").parquet(store)
    # Of documents with one file and time, the greatest text is the version.
    versions = (spark.read.parquet(store).groupBy("source_file", "valid_from")
                .agg(F.max(F.struct("raw_data", "resource")).alias("_v"))
                .select("source_file", "valid_from", "_v.resource", "_v.raw_data"))
    # The interval ends come from a window over the two key columns only, so a source
    # file with very many versions sorts small rows; the documents are joined back on
    # the (source_file, valid_from) key, which is unique.
    w = Window.partitionBy("source_file").orderBy("valid_from")
    ends = versions.select("source_file", "valid_from",
                           F.lead("valid_from").over(w).alias("valid_to"))
    return versions.join(ends, ["source_file", "valid_from"]).select(
        "source_file", "resource", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "raw_data")
