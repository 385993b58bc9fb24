"""Monitoring reports over the staging tables: coverage, freshness, volume and shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.json import member_array, member_not_array, nested_not_arrays
from pitchside.operators.ingest import ARRAY_PATHS


def _league(source_file: Column) -> Column:
    return F.split_part(source_file, F.lit("/"), F.lit(1))


def _season(source_file: Column) -> Column:
    return F.split_part(source_file, F.lit("/"), F.lit(2)).try_cast("int")


def tagged_staging(staging: dict[str, DataFrame], *cols: str) -> DataFrame:
    """The staging tables stacked with a ``resource`` column."""
    out = None
    for r, df in staging.items():
        part = df.select(F.lit(r).alias("resource"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def season_coverage(staging: dict[str, DataFrame]) -> DataFrame:
    """Which of the four resources are loaded per league and season."""
    rows = tagged_staging(staging, "source_file").select(
        _league(F.col("source_file")).alias("league"), _season(F.col("source_file")).alias("season"),
        "resource")
    flags = {r: F.max((F.col("resource") == r).cast("int")) == 1 for r in staging}
    out = rows.groupBy("league", "season").agg(*[flags[r].alias(f"has_{r}") for r in staging])
    complete = F.lit(True)
    for r in staging:
        complete = complete & F.col(f"has_{r}")
    return out.select("league", "season", *[f"has_{r}" for r in staging], complete.alias("complete"))


def staging_freshness(staging: dict[str, DataFrame], as_of: str, max_age_hours: float) -> DataFrame:
    """Latest load per staging table and league; stale when older than the allowed age."""
    rows = tagged_staging(staging, "source_file", "ingestion_timestamp").withColumn(
        "league", _league(F.col("source_file")))
    out = rows.groupBy("resource", "league").agg(
        F.count("*").alias("files"), F.max("ingestion_timestamp").alias("last_ingested"))
    age_seconds = (F.unix_micros(F.to_timestamp(F.lit(as_of)))
                   - F.unix_micros(F.col("last_ingested"))) / 1e6
    return out.withColumn("stale", age_seconds > F.lit(float(max_age_hours) * 3600.0))


def _count_array(text: Column, name: str) -> Column:
    return F.coalesce(F.size(member_array(text, name)), F.lit(0))


def _sum_nested(text: Column, root: str, nested: str) -> Column:
    """Elements of the nested arrays over all elements of the root array."""
    return F.coalesce(F.aggregate(member_array(text, root), F.lit(0).cast("bigint"),
                                  lambda total, e: total + _count_array(e, nested)), F.lit(0).cast("bigint"))


def payload_volume(staging: dict[str, DataFrame]) -> DataFrame:
    """Size and element counts of every staging document."""
    rows = tagged_staging(staging, "source_file", "raw_data")
    text = F.col("raw_data")
    r = F.col("resource")
    elements = (F.when(r == "matches", _count_array(text, "matches"))
                .when(r == "teams", _count_array(text, "teams"))
                .when(r == "scorers", _count_array(text, "scorers"))
                .when(r == "standings", _sum_nested(text, "standings", "table")))
    return rows.select(
        "source_file", "resource", _league(F.col("source_file")).alias("league"),
        _season(F.col("source_file")).alias("season"), elements.cast("bigint").alias("elements"),
        F.when(r == "teams", _sum_nested(text, "teams", "squad")).alias("squad_members"),
        F.length("raw_data").cast("bigint").alias("chars"))


def staging_shape_report(staging: dict[str, DataFrame]) -> DataFrame:
    """Per staging document and array path, the number of places where the value is
    present but not an array."""
    parts = []
    for resource, df in staging.items():
        root, nested = ARRAY_PATHS[resource]
        text = F.col("raw_data")
        counts = [F.struct(F.lit(root).alias("path"),
                           member_not_array(text, root).cast("bigint").alias("bad_count"))]
        if nested is not None:
            counts.append(F.struct(F.lit(f"{root}[].{nested}").alias("path"),
                                   nested_not_arrays(text, root, nested).cast("bigint").alias("bad_count")))
        parts.append(df.select("source_file", F.inline(F.array(*counts))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("bad_count") > 0)


# The same questions in SQL over the raw tables, for checking the operators.

SEASON_COVERAGE_SQL = """
WITH files AS (
  SELECT 'matches' AS resource, source_file FROM matches_raw
  UNION ALL SELECT 'teams', source_file FROM teams_raw
  UNION ALL SELECT 'scorers', source_file FROM scorers_raw
  UNION ALL SELECT 'standings', source_file FROM standings_raw)
SELECT split_part(source_file, '/', 1) AS league,
       TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS season,
       bool_or(resource = 'matches') AS has_matches, bool_or(resource = 'teams') AS has_teams,
       bool_or(resource = 'scorers') AS has_scorers, bool_or(resource = 'standings') AS has_standings,
       count(DISTINCT resource) = 4 AS complete
FROM files GROUP BY 1, 2
"""

PAYLOAD_VOLUME_SQL = """
WITH docs AS (
  SELECT 'matches' AS resource, source_file, raw_data FROM matches_raw
  UNION ALL SELECT 'teams', source_file, raw_data FROM teams_raw
  UNION ALL SELECT 'scorers', source_file, raw_data FROM scorers_raw
  UNION ALL SELECT 'standings', source_file, raw_data FROM standings_raw)
SELECT source_file, resource, split_part(source_file, '/', 1) AS league,
  TRY_CAST(split_part(source_file, '/', 2) AS INTEGER) AS season,
  (CASE resource
     WHEN 'standings' THEN coalesce(list_sum(list_transform(
         json_extract(raw_data, '$.standings[*]'),
         lambda s: CASE WHEN json_type(s, '$.table') = 'ARRAY' THEN json_array_length(s, '$.table') ELSE 0 END)), 0)
     ELSE CASE WHEN json_type(raw_data, '$.' || resource) = 'ARRAY'
               THEN json_array_length(raw_data, '$.' || resource) ELSE 0 END
   END)::BIGINT AS elements,
  CASE WHEN resource = 'teams' THEN coalesce(list_sum(list_transform(
      json_extract(raw_data, '$.teams[*]'),
      lambda t: CASE WHEN json_type(t, '$.squad') = 'ARRAY' THEN json_array_length(t, '$.squad') ELSE 0 END)), 0)::BIGINT
  END AS squad_members,
  length(raw_data)::BIGINT AS chars
FROM docs
"""
