"""Building the 19 warehouse tables from staging, checking them, and withholding
tables downstream of a failed check.

Tables are defined lazily by ``WarehouseTables``; ``build_warehouse`` writes
each table to its layer (``intermediate`` or ``marts``) and continues from
the written copy, so each JSON document is parsed once per entity table and
later steps never recompute the lineage above a written table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators import entities as E
from pitchside.operators import marts as M
from pitchside.operators.quality import CHECKED_TABLES, REPORT_COLUMNS, table_report
from pitchside.sources.store import COMPRESSION

INTERMEDIATE = ("int_competitions", "int_seasons", "int_teams", "int_players",
                "int_player_team_season", "int_matches", "int_referees", "int_scorers",
                "int_standings")
MARTS = ("dim_competitions", "dim_seasons", "dim_teams", "dim_players", "dim_date",
         "bridge_player_team_season", "fct_matches", "fct_team_matches", "fct_scorers",
         "fct_standings")
BUILD_ORDER = INTERMEDIATE + MARTS

UPSTREAM: dict[str, tuple[str, ...]] = {name: () for name in INTERMEDIATE}
UPSTREAM.update({
    "dim_competitions": ("int_competitions",),
    "dim_seasons": ("int_seasons",),
    "dim_teams": ("int_teams",),
    "dim_players": ("int_players",),
    "dim_date": (),
    "bridge_player_team_season": ("int_player_team_season", "dim_players", "dim_teams",
                                  "dim_seasons", "dim_competitions"),
    "fct_matches": ("int_matches", "dim_date", "dim_competitions", "dim_seasons", "dim_teams"),
    "fct_team_matches": ("fct_matches", "dim_teams", "dim_date"),
    "fct_scorers": ("int_scorers", "dim_players", "dim_teams", "dim_seasons", "dim_competitions"),
    "fct_standings": ("int_standings", "dim_competitions", "dim_seasons", "dim_teams"),
})


def layer_of(name: str) -> str:
    return "intermediate" if name in INTERMEDIATE else "marts"


def define(name: str, spark: SparkSession, staging: dict[str, DataFrame],
           t: Callable[[str], DataFrame]) -> DataFrame:
    """The DataFrame of one warehouse table, given staging and a getter for upstream tables."""
    m, te, sc, st = (staging["matches"], staging["teams"], staging["scorers"],
                     staging["standings"])
    builders = {
        "int_competitions": lambda: E.int_competitions(sc),
        "int_seasons": lambda: E.int_seasons(sc),
        "int_teams": lambda: E.int_teams(te),
        "int_players": lambda: E.int_players(te, sc),
        "int_player_team_season": lambda: E.int_player_team_season(te, sc),
        "int_matches": lambda: E.int_matches(m),
        "int_referees": lambda: E.int_referees(m),
        "int_scorers": lambda: E.int_scorers(sc),
        "int_standings": lambda: E.int_standings(st),
        "dim_competitions": lambda: M.dim_competitions(t("int_competitions")),
        "dim_seasons": lambda: M.dim_seasons(t("int_seasons")),
        "dim_teams": lambda: M.dim_teams(t("int_teams")),
        "dim_players": lambda: M.dim_players(t("int_players")),
        "dim_date": lambda: M.dim_date(spark),
        "bridge_player_team_season": lambda: M.bridge_player_team_season(
            t("int_player_team_season"), t("dim_players"), t("dim_teams"), t("dim_seasons"),
            t("dim_competitions")),
        "fct_matches": lambda: M.fct_matches(
            t("int_matches"), t("dim_competitions"), t("dim_seasons"), t("dim_teams")),
        "fct_team_matches": lambda: M.fct_team_matches(t("fct_matches"), t("dim_teams")),
        "fct_scorers": lambda: M.fct_scorers(
            t("int_scorers"), t("dim_players"), t("dim_teams"), t("dim_seasons"),
            t("dim_competitions")),
        "fct_standings": lambda: M.fct_standings(
            t("int_standings"), t("dim_teams"), t("dim_seasons"), t("dim_competitions")),
    }
    return builders[name]()


class WarehouseTables:
    """Lazily defined warehouse tables over staging DataFrames (nothing is written)."""

    def __init__(self, spark: SparkSession, staging: dict[str, DataFrame]):
        self.spark = spark
        self.staging = staging
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = define(name, self.spark, self.staging, self.__getitem__)
        return self._tables[name]

    def subset(self, names) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def materialize(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Replace table ``name`` of ``layer`` below ``root`` in full and return it read back.

    The layer name is used verbatim as a folder.  The write overwrites the
    whole table, so a second write leaves only its own rows.
    """
    path = f"{root}/{layer}/{name}"
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_documents(df: DataFrame) -> DataFrame:
    """Spread staging rows over all task slots when the input has fewer splits.

    One staging row is a whole API document (hundreds of KB), so a file of a few
    Parquet row groups can hold far more parsing work than a few tasks should.
    An input that already has at least as many splits as the session's default
    parallelism is left as is, so large inputs are never reshuffled.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def parse_staging(staging: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Parse every staging document once and write the parsed rows to the ``parsed``
    layer; the entity tables are then built from these instead of re-parsing text."""
    return {r: materialize(E.parse_documents(spread_documents(df), r), root, "parsed", r)
            for r, df in staging.items()}


def upstream_closure(names) -> list[str]:
    """The given tables and every table they are built from, in build order."""
    wanted = set()
    todo = list(names)
    while todo:
        n = todo.pop()
        if n not in wanted:
            wanted.add(n)
            todo.extend(UPSTREAM[n])
    return [n for n in BUILD_ORDER if n in wanted]


def build_steps(names: Iterable[str]) -> list[list[str]]:
    """Tables grouped so that each group only needs the groups before it."""
    depth: dict[str, int] = {}
    for name in BUILD_ORDER:
        depth[name] = 1 + max((depth[u] for u in UPSTREAM[name]), default=-1)
    names = list(names)
    return [[n for n in names if depth[n] == d] for d in sorted({depth[n] for n in names})]


def together(build: Callable[[str], Any], names: list[str]) -> dict[str, Any]:
    """Build tables that don't need each other at the same time, so that small ones share
    the cluster."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(build, names)))


def build_all(spark: SparkSession, staging: dict[str, DataFrame], root: str,
              names=BUILD_ORDER) -> dict[str, DataFrame]:
    """Write the named tables and everything upstream of them (no withholding), each
    computed once from the parsed documents, and return them read back."""
    order = upstream_closure(names)
    needed = {r for r in staging}
    staging = parse_staging({r: staging[r] for r in needed}, root)
    built: dict[str, DataFrame] = {}
    for step in build_steps(order):
        built |= together(lambda name: materialize(define(name, spark, staging, built.__getitem__), root,
                                                   layer_of(name), name), step)
    return {n: built[n] for n in order}


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("check_type", T.StringType()),
    T.StructField("check_columns", T.StringType()), T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType())])

STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("failed_checks", T.IntegerType())])


def build_warehouse(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> DataFrame:
    """Build, write and check the warehouse in dependency order.

    A table whose upstream table failed a check or was skipped is itself
    skipped and not written.  A built table passes when all its checks pass.
    The check report of the built tables is written to ``root/reports``.
    Staging documents are parsed once into the ``parsed`` layer first.
    Returns (table_name, status, row_count, failed_checks), one row per table.
    """
    staging = parse_staging(staging, root)
    built: dict[str, DataFrame] = {}
    outcomes: dict[str, tuple] = {}
    reports = []

    def write_and_check(name: str) -> tuple[DataFrame, int, list]:
        df = materialize(define(name, spark, staging, built.__getitem__), root, layer_of(name), name)
        # The summary is bounded by the number of declared rules, so it is cheap to bring back.
        return df, df.count(), table_report(name, df).collect() if name in CHECKED_TABLES else []

    for step in build_steps(BUILD_ORDER):
        ready = [n for n in step if all(outcomes[u][0] == "pass" for u in UPSTREAM[n])]
        outcomes |= {n: ("skipped", None, None) for n in step if n not in ready}
        for name, (df, n, checks) in (together(write_and_check, ready) if ready else {}).items():
            built[name] = df
            reports.extend(tuple(r) for r in checks)
            failed = sum(not r["passed"] for r in checks)
            outcomes[name] = ("fail" if failed else "pass", n, failed)
    spark.createDataFrame(reports, REPORT_SCHEMA).write.mode("overwrite").parquet(
        f"{root}/reports/quality_report")
    return spark.createDataFrame([(name, *outcomes[name]) for name in BUILD_ORDER], STATUS_SCHEMA)


def quality_report_job(spark: SparkSession, staging: dict[str, DataFrame], root: str) -> DataFrame:
    """Build all tables, evaluate every declared rule, write and return the report."""
    built = build_all(spark, staging, root)
    from pitchside.operators.quality import quality_report
    report = quality_report(built).select(*REPORT_COLUMNS)
    return materialize(report, root, "reports", "quality_report")
