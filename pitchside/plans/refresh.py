"""Daily and incremental refresh of the warehouse after an ingest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import entities as E
from pitchside.operators import marts as M
from pitchside.plans.loading import staging_after_ingest
from pitchside.plans.release import build_checked
from pitchside.plans.warehouse import WarehouseTables, materialize
from pitchside.session import configure, job_dir, tasks_for_texts
from pitchside.sources.buckets import text_bytes
from pitchside.sources.store import VersionedTable


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the response log into staging, then build, check and write the warehouse.

    Both halves end in the same state when repeated, so a run stopped at any
    point and started again gives the same staging rows, tables and output.
    """
    configure(spark)
    staging = staging_after_ingest(spark, root)
    return build_checked(spark, staging, job_dir(spark, "daily_refresh", root))


def _lookup_states(dims: dict[str, DataFrame]) -> DataFrame:
    """(lookup, state): what each id of the dimensions gives a fact row, as one number."""
    used = {"competition": ("competitions", ("competition_key",)), "season": ("seasons", ("season_key",)),
            "team": ("teams", ("team_key", "team_name"))}
    parts = [dims[table].groupBy(F.concat(F.lit(f"{kind}:"), f"{kind}_id").alias("lookup")).agg(
        F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("state")) for kind, (table, columns) in used.items()]
    return reduce(DataFrame.unionByName, parts).where("lookup is not null")


def _lookups() -> F.Column:
    """The ids that a match row looks up."""
    ids = {"competition_id": "competition", "season_id": "season", "home_team_id": "team", "away_team_id": "team",
           "winner_team_id": "team"}
    return F.array_compact(F.array(*[F.concat(F.lit(f"{kind}:"), c) for c, kind in ids.items()]))


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the team-match fact after an ingest, recomputing only what can have changed.

    That are the rows of matches documents whose content changed since the last run, and
    rows that look up a competition, season or team whose key or name changed.  Each stored
    fact row knows its document, its place there and the ids it looks up.  Rows of documents
    that staging no longer holds go.  The result equals a full rebuild.

    The facts are written before the files and lookups they were made from, so a run that
    stops in between is simply done again.
    """
    configure(spark)
    d = job_dir(spark, "incremental_refresh", root)
    staging = staging_after_ingest(spark, root)
    tables = WarehouseTables(spark, staging)
    dims = {k: materialize(tables[f"dim_{k}"], d, "lookup_tables", k)
            for k in ("competitions", "seasons", "teams")}
    with tasks_for_texts(spark, text_bytes(staging["matches"])):
        return _refresh_facts(spark, staging["matches"], dims, d)


def _refresh_facts(spark: SparkSession, matches: DataFrame, dims: dict[str, DataFrame], d: str) -> DataFrame:
    """The refreshed fact, stored below ``d`` with the files and lookups it was made from."""
    files = matches.select("source_file", F.md5("raw_data").alias("content_hash"))
    stores = {name: VersionedTable(spark, f"{d}/{name}") for name in ("facts", "files", "lookups")}
    facts, known_files, known_lookups = (store.current() for store in stores.values())

    states = _lookup_states(dims)
    same = (files if known_lookups is None else files.join(known_files, ["source_file", "content_hash"], "left_semi")
            ).select("source_file")
    kept = None
    if known_lookups is None:
        rows = E.match_rows(matches)
    else:
        old = known_lookups.withColumnRenamed("state", "_old")
        changed = states.join(old, "lookup", "full").where(~F.equal_null("state", "_old")).select("lookup")
        unchanged = facts.join(same, "source_file", "left_semi")
        affected = materialize(unchanged.select("source_file", "pos", F.explode("lookups").alias("lookup"))
                               .join(changed, "lookup", "left_semi").select("source_file", "pos").distinct(),
                               d, "run", "affected")
        kept = unchanged.join(affected, ["source_file", "pos"], "left_anti")
        again = matches.join(affected.select("source_file").distinct(), "source_file", "left_semi")
        rows = (E.match_rows(matches.join(same, "source_file", "left_anti"))
                .unionByName(E.match_rows(again).join(affected, ["source_file", "pos"], "left_semi")))
    carry = ("source_file", "pos", "lookups")
    fresh = M.fct_team_matches(
        M.fct_matches(rows.withColumn("lookups", _lookups()), dims["competitions"], dims["seasons"], dims["teams"],
                      carry=carry), dims["teams"], carry=carry)
    written = stores["facts"].write(fresh if kept is None else kept.unionByName(fresh))
    stores["files"].write(files)
    stores["lookups"].write(states)
    return written.drop(*carry)
