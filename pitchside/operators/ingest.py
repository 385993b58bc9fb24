"""Ingest: from recorded API responses to the four staging tables.

The response log is classified (accept, retry, fail), accepted bodies are
checked for JSON validity and array shapes, the newest accepted document
per source key is selected, landed in the bronze area and upserted into
staging.  Exact repeated log rows count once.  Every selection of "the
newest per key" is an aggregate ordered by (fetched_at, body), so
it combines map-side and a hot league polled every hour does not gather its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.json import is_one_json_value, member_not_array, nested_not_arrays, without_bom
from pitchside.sources.tables import RESOURCES

# Values of one daily run's requests.
REQUEST_LIMIT = 500
BRONZE_BUCKET = "bronze"
DETAIL_CHARS = 500

# Array paths the entity tables unnest, per resource: (root array, nested array of its elements).
ARRAY_PATHS = {
    "matches": ("matches", "referees"),
    "teams": ("teams", "squad"),
    "scorers": ("scorers", None),
    "standings": ("standings", "table"),
}


def source_key(league: Column, season: Column, resource: Column) -> Column:
    """'{league}/{season}/{league}_{resource}_{season}.json'."""
    return F.format_string("%s/%s/%s_%s_%s.json", league, season, league, resource, season)


def distinct_responses(rows: DataFrame) -> DataFrame:
    """One row per request id; a redelivered record repeats the whole row.

    Callers first reduce the log to the small columns they report (a decision, a
    validity flag, the start of the body), so the de-duplicating shuffle moves
    those instead of whole response bodies; copies are identical, so any
    survivor gives the same values.
    """
    return rows.dropDuplicates(["request_id"])


def decision(status: Column) -> Column:
    """accept for 200; retry for 429, 5xx or no response; fail otherwise."""
    return (F.when(status.isNull(), F.lit("retry"))
            .when(status == 200, F.lit("accept"))
            .when((status == 429) | status.between(500, 599), F.lit("retry"))
            .otherwise(F.lit("fail")))


# ---------------------------------------------------------------- requests and responses

def request_manifest(league_config: DataFrame, run_date: str) -> DataFrame:
    """The requests of one daily run: each enabled league times the four resources,
    for the calendar year of ``run_date``.  The configured seasons are not used."""
    season = F.year(F.to_date(F.lit(run_date))).cast("int")
    rows = league_config.where(F.col("enabled")).select(
        "league", F.explode(F.array(*[F.lit(r) for r in RESOURCES])).alias("resource"),
        season.alias("season"))
    return rows.select(
        "league", "resource", "season",
        F.format_string("competitions/%s/%s", F.col("league"), F.col("resource")).alias("topic"),
        F.lit(REQUEST_LIMIT).alias("request_limit"),
        source_key(F.col("league"), F.col("season"), F.col("resource")).alias("source_file"))


def response_detail() -> Column:
    """What an operator needs to know of a response that wasn't accepted: the reset
    header for 429, the error for no response, else the body's start."""
    s = F.col("status_code")
    return (F.when(s == 200, F.lit(None).cast("string"))
            .when(s == 429, F.coalesce(F.col("reset_seconds"), F.lit("unknown")))
            .when(s.isNull(), F.col("error"))
            .otherwise(F.substring(F.col("body"), 1, DETAIL_CHARS)))


def triage_responses(fetch_log: DataFrame) -> DataFrame:
    """Label each distinct response accept, retry or fail with an operator's detail."""
    return distinct_responses(fetch_log.select(
        "request_id", "league", "season", "resource", "status_code",
        decision(F.col("status_code")).alias("decision"), response_detail().alias("detail")))


def shape_problem(resource: Column, text: Column) -> Column:
    """True when an array the transforms unnest holds something else (JSON null, a
    scalar or an object) in a document of a known resource."""
    out = F.lit(False)
    for name, (root, nested) in ARRAY_PATHS.items():
        bad = member_not_array(text, root)
        if nested is not None:
            bad = bad | (nested_not_arrays(text, root, nested) > 0)
        out = F.when(resource == name, bad).otherwise(out)
    return out


def validate_payloads(fetch_log: DataFrame) -> DataFrame:
    """Check each distinct 200 response: is the body one JSON value, and are the arrays
    the transforms unnest really arrays?"""
    ok = fetch_log.where(F.col("status_code") == 200)
    body = without_bom(F.col("body"))
    checked = ok.select("request_id", "resource", body.alias("doc"))
    reason = (F.when(~is_one_json_value(F.col("doc")), F.lit("invalid_json"))
              .when(shape_problem(F.col("resource"), F.col("doc")), F.lit("wrong_shape")))
    return distinct_responses(checked.select("request_id", "resource", reason.isNull().alias("valid"),
                                             reason.alias("reason")))


def accepted_responses(fetch_log: DataFrame, resources: tuple[str, ...] | None = RESOURCES) -> DataFrame:
    """200 responses whose body is one JSON value, with the body stripped of a leading
    byte-order mark as ``document`` and their ``source_file`` key.  With ``resources``
    given, only those exact resource names are kept.  Repeated log rows are not
    removed here: they are identical, so the newest-per-key selection collapses them."""
    rows = fetch_log.where(F.col("status_code") == 200)
    if resources is not None:
        rows = rows.where(F.col("resource").isin(list(resources)))
    rows = rows.withColumn("document", without_bom(F.col("body")))
    return rows.where(is_one_json_value(F.col("document"))).withColumn(
        "source_file", source_key(F.col("league"), F.col("season"), F.col("resource"))).drop("body")


def rejected_responses(fetch_log: DataFrame) -> DataFrame:
    """Responses that are not loaded, with the reason: the triage decision for non-200
    statuses, ``invalid_json`` or ``unknown_resource`` for 200s."""
    doc = without_bom(F.col("body"))
    reason = (F.when(F.coalesce(F.col("status_code"), F.lit(-1)) != 200,
                     F.concat(F.lit("status_"), decision(F.col("status_code"))))
              .when(~is_one_json_value(doc), F.lit("invalid_json"))
              .when(~F.col("resource").isin(list(RESOURCES)), F.lit("unknown_resource")))
    return distinct_responses(fetch_log.withColumn("reason", reason).where(F.col("reason").isNotNull()))


def newest_per_key(accepted: DataFrame, key: str = "source_file") -> DataFrame:
    """The accepted response with the latest fetched_at per key, ties to the greatest
    document text.  Documents are long, so the compared value is also the one that is kept."""
    order = ("fetched_at", "document")
    rest = [c for c in accepted.columns if c not in (key, *order)]
    return (accepted.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("w"))
            .select(key, *[F.col(f"w.{c}").alias(c) for c in accepted.columns if c != key]))


# ---------------------------------------------------------------- bronze

def land_bronze(fetch_log: DataFrame) -> DataFrame:
    """The bronze objects: per key, the newest accepted JSON document of any resource."""
    winners = newest_per_key(accepted_responses(fetch_log, resources=None).withColumnRenamed(
        "source_file", "key"), key="key")
    return winners.select(F.lit(BRONZE_BUCKET).alias("bucket"), "key", "resource", "league",
                          "season", "document")


def route_resources(bronze: DataFrame) -> DataFrame:
    """Route each landed object to the staging table of its resource; an unknown
    resource name (compared exactly) is rejected."""
    known = F.col("resource").isin(list(RESOURCES))
    return bronze.select(
        "key", "resource",
        F.when(known, F.concat(F.col("resource"), F.lit("_raw"))).alias("target_table"),
        (~F.coalesce(known, F.lit(False))).alias("rejected"))


# ---------------------------------------------------------------- staging

def incoming_staging_rows(fetch_log: DataFrame, resource: str) -> DataFrame:
    """The newest accepted document per source file of one resource, as
    (source_file, fetched_at, raw_data)."""
    winners = newest_per_key(accepted_responses(fetch_log, resources=(resource,)))
    return winners.select("source_file", "fetched_at", F.col("document").alias("raw_data"))


def upsert_staging(existing: DataFrame, incoming: DataFrame, load_time: Column) -> DataFrame:
    """Insert or replace ``incoming`` rows (source_file, raw_data) into ``existing``
    staging rows by source file.

    The incoming row wins whatever either timestamp says and no existing row
    is deleted.  A replaced or new row gets ``load_time``; a row whose
    document is unchanged keeps its row, so applying the same input twice
    gives the same table.
    """
    inc = incoming.select("source_file", F.col("raw_data").alias("_new"))
    merged = existing.join(inc, "source_file", "full")
    changed = F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("raw_data"))
    return merged.select(
        "source_file",
        F.when(changed, load_time).otherwise(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        F.when(changed, F.col("_new")).otherwise(F.col("raw_data")).alias("raw_data"))


def stale_overwrites(fetch_log: DataFrame, staging: dict[str, DataFrame]) -> DataFrame:
    """Staging rows that the incoming winner would replace although it was fetched
    before the stored copy was loaded."""
    winners = newest_per_key(accepted_responses(fetch_log)).select(
        "source_file", "resource", F.col("fetched_at").alias("incoming_fetched_at"))
    stored = None
    for r, df in staging.items():
        part = df.select("source_file", F.col("ingestion_timestamp").alias("existing_ingested"))
        stored = part if stored is None else stored.unionByName(part)
    return (winners.join(stored, "source_file")
            .where(F.col("incoming_fetched_at") < F.col("existing_ingested"))
            .select("source_file", "resource", "existing_ingested", "incoming_fetched_at"))


def staging_versions(fetch_log: DataFrame, staging: dict[str, DataFrame]) -> DataFrame:
    """Every version of each staging document: the stored rows and every accepted
    response, one per (source_file, valid_from), the greatest text on a tie."""
    stored = None
    for r, df in staging.items():
        part = df.select("source_file", F.lit(r).alias("resource"),
                         F.col("ingestion_timestamp").alias("valid_from"), "raw_data")
        stored = part if stored is None else stored.unionByName(part)
    responses = accepted_responses(fetch_log).select(
        "source_file", "resource", F.col("fetched_at").alias("valid_from"),
        F.col("document").alias("raw_data"))
    versions = stored.unionByName(responses)
    return (versions.groupBy("source_file", "valid_from")
            .agg(F.max_by(F.struct("resource", "raw_data"), F.col("raw_data")).alias("v"))
            .select("source_file", "v.resource", "valid_from", "v.raw_data"))


# ---------------------------------------------------------------- log and configuration audits

def fetch_outcome_summary(fetch_log: DataFrame) -> DataFrame:
    """Per league and resource: responses, accepted, retried, failed, invalid JSON
    among accepted, and the last fetch of a good document."""
    d = decision(F.col("status_code"))
    valid = is_one_json_value(without_bom(F.col("body")))
    rows = distinct_responses(fetch_log.select(
        "request_id", "league", "resource", "fetched_at", d.alias("d"), valid.alias("valid")))
    d, valid = F.col("d"), F.col("valid")
    good = (d == "accept") & valid
    return rows.groupBy("league", "resource").agg(
        F.count("*").alias("responses"), F.count_if(d == "accept").alias("accepted"),
        F.count_if(d == "retry").alias("retried"), F.count_if(d == "fail").alias("failed"),
        F.count_if((d == "accept") & ~valid).alias("invalid_json"),
        F.max(F.when(good, F.col("fetched_at"))).alias("last_good_fetch"))


def config_audit(league_config: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Configured leagues whose season list is unusable or odd, leagues requested but
    not configured, and disabled leagues still requested."""
    requests = fetch_log.groupBy("league").agg(F.count("*").alias("n_rows"))
    cfg = league_config.join(requests, "league", "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
    no_seasons = cfg.where(F.col("seasons").isNull() | (F.size("seasons") == 0)).select(
        "league", F.lit("no_seasons").alias("issue"), "n_rows")
    years = F.filter("seasons", lambda x: x.isNotNull())
    repeated = cfg.where(F.size(F.array_distinct(years)) < F.size(years)).select(
        "league", F.lit("repeated_season").alias("issue"), "n_rows")
    disabled = cfg.where(~F.col("enabled") & (F.col("n_rows") > 0)).select(
        "league", F.lit("disabled_requested").alias("issue"), "n_rows")
    unknown = requests.join(league_config.select("league"), "league", "left_anti").select(
        "league", F.lit("not_configured").alias("issue"), F.col("n_rows").cast("bigint"))
    return no_seasons.unionByName(repeated).unionByName(disabled).unionByName(unknown)


# The same questions in SQL over the raw tables, for checking the operators.

TRIAGE_RESPONSES_SQL = """
SELECT DISTINCT request_id, league, season, resource, status_code,
  CASE WHEN status_code IS NULL THEN 'retry'
       WHEN status_code = 200 THEN 'accept'
       WHEN status_code = 429 OR status_code BETWEEN 500 AND 599 THEN 'retry'
       ELSE 'fail' END AS decision,
  CASE WHEN status_code = 200 THEN NULL
       WHEN status_code = 429 THEN coalesce(reset_seconds, 'unknown')
       WHEN status_code IS NULL THEN error
       ELSE substring(body, 1, 500) END AS detail
FROM fetch_log
"""

CONFIG_AUDIT_SQL = """
WITH requests AS (SELECT league, count(*) AS n_rows FROM fetch_log GROUP BY league),
cfg AS (
  SELECT c.league, c.seasons, c.enabled, coalesce(r.n_rows, 0)::BIGINT AS n_rows,
         list_filter(c.seasons, lambda x: x IS NOT NULL) AS years
  FROM league_config c LEFT JOIN requests r USING (league))
SELECT league, 'no_seasons' AS issue, n_rows FROM cfg WHERE seasons IS NULL OR len(seasons) = 0
UNION ALL
SELECT league, 'repeated_season', n_rows FROM cfg WHERE len(list_distinct(years)) < len(years)
UNION ALL
SELECT league, 'disabled_requested', n_rows FROM cfg WHERE NOT enabled AND n_rows > 0
UNION ALL
SELECT league, 'not_configured', n_rows::BIGINT FROM requests
WHERE league NOT IN (SELECT league FROM league_config)
"""

FETCH_OUTCOME_SUMMARY_SQL = """
WITH rows AS (
  SELECT DISTINCT request_id, league, resource, status_code, fetched_at,
         CASE WHEN status_code IS NULL THEN 'retry' WHEN status_code = 200 THEN 'accept'
              WHEN status_code = 429 OR status_code BETWEEN 500 AND 599 THEN 'retry' ELSE 'fail' END AS d,
         coalesce(json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END), false)
           AS valid
  FROM fetch_log)
SELECT league, resource, count(*)::BIGINT AS responses, count(*) FILTER (WHERE d = 'accept')::BIGINT AS accepted,
       count(*) FILTER (WHERE d = 'retry')::BIGINT AS retried, count(*) FILTER (WHERE d = 'fail')::BIGINT AS failed,
       count(*) FILTER (WHERE d = 'accept' AND NOT valid)::BIGINT AS invalid_json,
       max(fetched_at) FILTER (WHERE d = 'accept' AND valid) AS last_good_fetch
FROM rows GROUP BY league, resource
"""

# Distinct responses with a 200 status whose body (one leading byte-order mark dropped)
# is one JSON value, with the body as ``document`` and the source key.
_ACCEPTED_SQL = """
WITH accepted AS (
  SELECT DISTINCT request_id, league, season, resource, fetched_at,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS document,
         league || '/' || season || '/' || league || '_' || resource || '_' || season || '.json' AS key
  FROM fetch_log
  WHERE status_code = 200
    AND coalesce(json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END), false)),
newest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, document DESC) = 1)
"""

LAND_BRONZE_SQL = _ACCEPTED_SQL + """
SELECT 'bronze' AS bucket, key, resource, league, season, document FROM newest
"""

ROUTE_RESOURCES_SQL = _ACCEPTED_SQL + """
SELECT key, resource,
       CASE WHEN resource IN ('matches', 'teams', 'scorers', 'standings') THEN resource || '_raw' END AS target_table,
       resource NOT IN ('matches', 'teams', 'scorers', 'standings') AS rejected
FROM newest
"""

STALE_OVERWRITES_SQL = _ACCEPTED_SQL + """,
stored AS (
  SELECT source_file, ingestion_timestamp FROM matches_raw
  UNION ALL SELECT source_file, ingestion_timestamp FROM teams_raw
  UNION ALL SELECT source_file, ingestion_timestamp FROM scorers_raw
  UNION ALL SELECT source_file, ingestion_timestamp FROM standings_raw)
SELECT n.key AS source_file, n.resource, s.ingestion_timestamp AS existing_ingested,
       n.fetched_at AS incoming_fetched_at
FROM newest n JOIN stored s ON s.source_file = n.key
WHERE n.resource IN ('matches', 'teams', 'scorers', 'standings') AND n.fetched_at < s.ingestion_timestamp
"""

VALIDATE_PAYLOADS_SQL = """
WITH ok AS (
  SELECT DISTINCT request_id, resource,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS doc
  FROM fetch_log WHERE status_code = 200),
judged AS (
  SELECT request_id, resource,
    CASE
      WHEN NOT coalesce(json_valid(doc), false) THEN 'invalid_json'
      WHEN resource IN ('matches', 'teams', 'scorers', 'standings') AND (
        (json_type(doc, '$.' || resource) IS NOT NULL AND json_type(doc, '$.' || resource) <> 'ARRAY')
        OR (resource = 'matches' AND coalesce(list_bool_or(list_transform(json_extract(doc, '$.matches[*]'),
              lambda m: json_type(m, '$.referees') IS NOT NULL AND json_type(m, '$.referees') <> 'ARRAY')), false))
        OR (resource = 'teams' AND coalesce(list_bool_or(list_transform(json_extract(doc, '$.teams[*]'),
              lambda t: json_type(t, '$.squad') IS NOT NULL AND json_type(t, '$.squad') <> 'ARRAY')), false))
        OR (resource = 'standings' AND coalesce(list_bool_or(list_transform(json_extract(doc, '$.standings[*]'),
              lambda b: json_type(b, '$.table') IS NOT NULL AND json_type(b, '$.table') <> 'ARRAY')), false)))
        THEN 'wrong_shape'
    END AS reason
  FROM ok)
SELECT request_id, resource, reason IS NULL AS valid, reason FROM judged
"""

STAGING_HISTORY_SQL = _ACCEPTED_SQL + """,
versions AS (
  SELECT source_file, 'matches' AS resource, ingestion_timestamp AS valid_from, raw_data FROM matches_raw
  UNION ALL SELECT source_file, 'teams', ingestion_timestamp, raw_data FROM teams_raw
  UNION ALL SELECT source_file, 'scorers', ingestion_timestamp, raw_data FROM scorers_raw
  UNION ALL SELECT source_file, 'standings', ingestion_timestamp, raw_data FROM standings_raw
  UNION ALL SELECT key, resource, fetched_at, document FROM accepted
  WHERE resource IN ('matches', 'teams', 'scorers', 'standings')),
one AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY source_file, valid_from ORDER BY raw_data DESC) = 1)
SELECT source_file, resource, valid_from,
       lead(valid_from) OVER (PARTITION BY source_file ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY source_file ORDER BY valid_from) IS NULL AS is_current, raw_data
FROM one
"""
