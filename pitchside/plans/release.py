"""Building a warehouse that passes every check, and releasing it as a whole.

A build repairs each table before the next one uses it, so no table is withheld.  A release
is a complete build in a folder of its own.  Which one readers see is decided by a one-row
table that is written last: until then, and if a run stops, they see the release before.
Older releases stay readable.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.keys import row_digest
from pitchside.operators import marts as M
from pitchside.operators.quality import REPORT_COLUMNS, quality_report
from pitchside.operators.repair import (BROKEN, NEWEST, entity_rows_with_origin, judge_alone, keep_newest,
                                        repeated_keys, split_by_repeats)
from pitchside.plans import warehouse as W
from pitchside.plans.loading import staging_after_ingest
from pitchside.session import configure, job_dir
from pitchside.sources.store import VersionedTable
from pitchside.sources.tables import read_all_staging

# The bridge's other columns come from whichever of several equal memberships stayed.
COMPARED = {"bridge_player_team_season": ("player_team_season_key", "player_key", "team_key", "season_key",
                                          "competition_key")}


def build_repaired(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the 19 warehouse tables so that every declared check passes.

    Removed rows are kept in ``root/reports/quarantine`` as JSON, with their table and the
    check they broke, and the evaluated checks in ``root/reports/quality_report``.
    Returns (table_name, row_count, quarantined).  A check that still fails stops the build.
    """
    staging = W.parse_staging(staging, root)
    built: dict[str, DataFrame] = {}
    stay: dict[str, DataFrame] = {}
    removed: dict[str, DataFrame] = {}

    def judge(name: str, rows: DataFrame) -> None:
        # Few rows share a key, so only those are moved to be compared.
        judged = W.materialize(judge_alone(name, rows), root, "judged", name)
        stay[name], removed[name] = (judged.where(F.col(BROKEN).isNull()), judged.where(F.col(BROKEN).isNotNull()))
        repeated = repeated_keys(name, judged)
        if repeated is None:
            return
        repeated = W.materialize(repeated, root, "repeated_keys", name)
        if not repeated.isEmpty():
            single, several = split_by_repeats(name, judged, repeated)
            several = W.materialize(keep_newest(name, several), root, "repeated_rows", name)
            stay[name] = single.unionByName(several.where(F.col(BROKEN).isNull()))
            removed[name] = removed[name].unionByName(several.where(F.col(BROKEN).isNotNull()))

    def build(name: str) -> DataFrame:
        rows = entity_rows_with_origin(name, staging)
        if name == "fct_standings":
            rows = M.fct_standings(stay["int_standings"], built["dim_teams"], built["dim_seasons"], built["dim_competitions"],
                                   carry=(NEWEST,))
        elif rows is None:
            rows = W.define(name, spark, staging, built.__getitem__)
        judge(name, rows)
        return W.materialize(stay[name].drop(BROKEN, NEWEST), root, W.layer_of(name), name)

    for step in W.build_steps(W.BUILD_ORDER):
        built |= W.together(build, step)

    def stacked(select) -> DataFrame:
        return reduce(DataFrame.unionByName, [select(name, removed[name]) for name in W.BUILD_ORDER])

    W.materialize(stacked(lambda name, rows: rows.select(
        F.lit(name).alias("table_name"), BROKEN, F.to_json(F.struct(*[
            c for c in rows.columns if c not in (BROKEN, NEWEST)])).alias("row"))), root, "reports", "quarantine")
    report = W.materialize(quality_report(built).select(*REPORT_COLUMNS), root, "reports", "quality_report")
    failed = [tuple(r) for r in report.where("not passed").select("table_name", "check_columns").collect()]
    if failed:
        raise RuntimeError(f"checks fail on the repaired tables: {failed}")
    return W.materialize(stacked(lambda name, rows: built[name].agg(F.count("*").alias("row_count")).crossJoin(
        rows.agg(F.count("*").alias("quarantined"))).select(
        F.lit(name).alias("table_name"), "row_count", "quarantined")).coalesce(1), root, "reports", "repairs")


def repair_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse from staging as it is; bad rows go to quarantine."""
    configure(spark)
    return build_repaired(spark, read_all_staging(spark, root), job_dir(spark, "repaired_warehouse", root))


class Releases:
    """Complete warehouse builds, of which one at a time is the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.pointer = VersionedTable(spark, f"{root}/current")

    def build(self, staging: dict[str, DataFrame]) -> str:
        """Build and check a release without showing it to readers; returns its name."""
        name = uuid.uuid4().hex
        build_repaired(self.spark, staging, f"{self.root}/releases/{name}")
        return name

    def publish(self, name: str) -> None:
        """Show all tables of a release at once."""
        self.pointer.write(self.spark.createDataFrame([(name,)], "release string").coalesce(1))

    def current(self) -> str | None:
        """The name of the release that readers see."""
        pointer = self.pointer.current()
        return pointer.first()["release"] if pointer is not None else None

    def table(self, name: str, release: str | None = None) -> DataFrame:
        """A table of the current release, or of a given one."""
        release = release or self.current()
        return self.spark.read.parquet(f"{self.root}/releases/{release}/{W.layer_of(name)}/{name}")


def build_checked(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> DataFrame:
    """Build and check the warehouse as a new release below ``root``, and show it.

    Tables below a failed check are withheld, so the release lacks them; readers never find
    an earlier build's table next to newer ones.
    """
    releases, name = Releases(spark, root), uuid.uuid4().hex
    outcome = W.build_warehouse(spark, staging, f"{root}/releases/{name}")
    releases.publish(name)
    return outcome


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many rows a table had and has, and how many were added and removed.

    Rows are compared whole, by a digest of all their values, each as often as it occurs.
    """
    columns = COMPARED.get(name, tuple(before.columns))
    both = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    rows = both.groupBy(*row_digest(*columns)).agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.agg(total(F.col("b")).alias("rows_before"), total(F.col("a")).alias("rows_after"),
                    total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("rows_added"),
                    total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("rows_removed")).select(
        F.lit(name).alias("table_name"), "*")


def publish_release(spark: SparkSession, root: str) -> DataFrame:
    """Release the warehouse before and after loading the response log, and report what changed.

    Both releases are built and checked before readers see them.
    """
    configure(spark)
    releases = Releases(spark, job_dir(spark, "releases", root))
    old = releases.build(read_all_staging(spark, root))
    releases.publish(old)
    new = releases.build(staging_after_ingest(spark, root))
    changes = reduce(DataFrame.unionByName, [
        table_changes(name, releases.table(name, old), releases.table(name, new)) for name in W.BUILD_ORDER])
    report = W.materialize(changes.coalesce(1), f"{releases.root}/releases/{new}", "reports", "changes")
    releases.publish(new)
    return report
