"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``matches_raw``, ``teams_raw``, ``scorers_raw``, ``standings_raw``, ``fetch_log``,
``league_config`` as Parquet) and returns the job's result as a DataFrame.

Jobs that write (the warehouse, bronze, staging versions, reports) keep their
files in a folder below the session's ``spark.checkpoint.dir`` that is stable
for a given input folder, so a restarted job continues from its own state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import analytics as A
from pitchside.operators import api_changes as C
from pitchside.operators import entities as E
from pitchside.operators import follow_up as U
from pitchside.operators import ingest as I
from pitchside.operators import quality as Q
from pitchside.operators import season_tables as T
from pitchside.operators import staging_reports as R
from pitchside.operators import team_history as H
from pitchside.plans import warehouse as W
from pitchside.plans.release import build_checked
from pitchside.session import configure, job_dir
from pitchside.sources.store import exists, fingerprint, touch
from pitchside.sources.tables import (RESOURCES, read_all_staging, read_fetch_log, read_league_config,
                                      read_staging, staging_path)


def _staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    configure(spark)
    return {r: W.spread_documents(df) for r, df in read_all_staging(spark, root).items()}


def _tables(spark: SparkSession, root: str) -> W.WarehouseTables:
    return W.WarehouseTables(spark, _staging(spark, root))


def _latest(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return E.latest_matches(W.spread_documents(read_staging(spark, root, "matches")))


# ---------------------------------------------------------------- warehouse tables

def warehouse_table(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _tables(spark, root)[name]
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` warehouse table built from the staging tables."
    return job


int_competitions = warehouse_table("int_competitions")
int_seasons = warehouse_table("int_seasons")
int_teams = warehouse_table("int_teams")
int_players = warehouse_table("int_players")
int_player_team_season = warehouse_table("int_player_team_season")
int_matches = warehouse_table("int_matches")
int_referees = warehouse_table("int_referees")
int_scorers = warehouse_table("int_scorers")
int_standings = warehouse_table("int_standings")
dim_competitions = warehouse_table("dim_competitions")
dim_seasons = warehouse_table("dim_seasons")
dim_teams = warehouse_table("dim_teams")
dim_players = warehouse_table("dim_players")
dim_date = warehouse_table("dim_date")
bridge_player_team_season = warehouse_table("bridge_player_team_season")
fct_matches = warehouse_table("fct_matches")
fct_team_matches = warehouse_table("fct_team_matches")
fct_scorers = warehouse_table("fct_scorers")
fct_standings = warehouse_table("fct_standings")


# ---------------------------------------------------------------- checks

def _built(spark: SparkSession, root: str, job: str, names) -> dict[str, DataFrame]:
    """The warehouse tables written once below a shared folder, so rules over several
    tables never re-derive shared dimensions.  A build is reused while the staging
    files it was made from are unchanged (same names, sizes and modification times);
    every state of those files has a folder of its own."""
    staging = _staging(spark, root)
    stamp = fingerprint(spark, [staging_path(root, r) for r in RESOURCES])
    folder = job_dir(spark, "warehouse_tables", root, stamp)
    marker = f"{folder}/_built"
    if exists(spark, marker):
        tables = {n: spark.read.parquet(f"{folder}/{W.layer_of(n)}/{n}") for n in W.BUILD_ORDER}
    else:
        tables = W.build_all(spark, staging, folder)
        touch(spark, marker)
    return {n: tables[n] for n in W.upstream_closure(names)}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every declared not-null column."""
    return Q.check_not_null(_built(spark, root, "check_not_null", list(Q.NOT_NULL)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of every declared unique column."""
    return Q.check_unique(_built(spark, root, "check_unique", list(Q.UNIQUE)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Match results outside the accepted list."""
    return Q.check_accepted_values(_built(spark, root, "check_accepted_values", list(Q.ACCEPTED_VALUES)))


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key tuples of the bridge and the standings fact."""
    return Q.check_unique_combination(
        _built(spark, root, "check_unique_combination", list(Q.UNIQUE_COMBINATION)))


def check_fact_grain(spark: SparkSession, root: str) -> DataFrame:
    """Grain keys that repeat in a fact table."""
    return Q.check_fact_grain(_built(spark, root, "check_fact_grain", list(Q.FACT_GRAIN)))


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """FALSE counts of every declared row predicate."""
    return Q.check_expression(_built(spark, root, "check_expression", list(Q.EXPRESSIONS)))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Ids used by entity rows that the referenced entity table lacks."""
    t = _tables(spark, root)
    return Q.check_relationships(t.subset(["int_teams", "int_competitions", "int_seasons",
                                           "int_players", "int_matches", "int_scorers",
                                           "int_standings", "int_player_team_season"]))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Build every table, evaluate all declared rules, write and return the report."""
    from pitchside.operators.quality import quality_report as report
    built = _built(spark, root, "quality_report", W.BUILD_ORDER)
    return W.materialize(report(built).select(*Q.REPORT_COLUMNS),
                         job_dir(spark, "warehouse_tables", root), "reports", "quality_report")


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and write the warehouse, withholding tables below a failed check."""
    return build_checked(spark, _staging(spark, root), job_dir(spark, "warehouse", root))


def materialize_layer(spark: SparkSession, root: str) -> DataFrame:
    """Write ``int_matches`` to the ``intermediate`` layer in full and read it back."""
    df = _tables(spark, root)["int_matches"]
    return W.materialize(df, job_dir(spark, "layers", root), "intermediate", "int_matches")


# ---------------------------------------------------------------- standings and matches

def competition_leaders(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top k teams per competition and season from the supplied TOTAL standings."""
    return A.competition_leaders(_tables(spark, root)["int_standings"], k)


def standings_table(spark: SparkSession, root: str, type_: str = "TOTAL") -> DataFrame:
    """The supplied league table with team details."""
    t = _tables(spark, root)
    return A.standings_table(t["int_standings"], t["int_teams"], type_)


def team_season_trend(spark: SparkSession, root: str) -> DataFrame:
    """Final position and points per season with the change since the previous season."""
    t = _tables(spark, root)
    return A.team_season_trend(t["int_standings"], t["int_seasons"])


def standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Supplied TOTAL standings against figures recomputed from played matches."""
    return A.standings_reconciliation(_tables(spark, root)["int_standings"], _latest(spark, root))


def standings_from_matches(spark: SparkSession, root: str) -> DataFrame:
    """TOTAL, HOME and AWAY tables recomputed from played matches."""
    return A.standings_from_matches(_latest(spark, root))


def standings_progression(spark: SparkSession, root: str) -> DataFrame:
    """Each team's cumulative points and position after every matchday."""
    return T.standings_progression(_latest(spark, root))


def home_away_split(spark: SparkSession, root: str) -> DataFrame:
    """Home against away results per competition and season."""
    return A.home_away_split(_latest(spark, root))


def competitive_balance(spark: SparkSession, root: str) -> DataFrame:
    """How even each competition-season is: points-per-game spread, title margin,
    home-win and draw shares."""
    return A.competitive_balance(_latest(spark, root))


def goals_by_matchday(spark: SparkSession, root: str) -> DataFrame:
    """Goals in played matches per competition, season and matchday."""
    return A.goals_by_matchday(_latest(spark, root))


def goals_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Goals scored and conceded per competition, season and team."""
    return A.goals_by_team(_latest(spark, root))


def team_results(spark: SparkSession, root: str) -> DataFrame:
    """Result counts and goals per team, competition and season."""
    return A.team_results(_latest(spark, root))


def team_match_history(spark: SparkSession, root: str) -> DataFrame:
    """Every team's dated match list."""
    return A.team_match_history(_latest(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Record between each pair of teams."""
    return A.head_to_head(_latest(spark, root))


def biggest_wins(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k largest winning margins per competition and season."""
    return A.biggest_wins(_latest(spark, root), k)


def unbeaten_runs(spark: SparkSession, root: str) -> DataFrame:
    """Longest unbeaten run per team, competition and season."""
    return A.unbeaten_runs(_latest(spark, root))


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Last five results per team, competition and season."""
    return A.recent_form(_latest(spark, root))


def winner_score_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches whose reported winner disagrees with the score."""
    return A.winner_score_mismatch(_tables(spark, root)["int_matches"])


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per competition and season."""
    return A.overview_kpis(_latest(spark, root), _tables(spark, root)["int_player_team_season"])


def team_matches_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every match's teams with the details that held at kick-off; the dated team history
    is written as a table."""
    from pitchside.plans.loading import staging_history
    documents = staging_history(spark, root).where("resource = 'teams'").select(
        "source_file", "valid_from", "raw_data")
    periods = W.materialize(H.team_periods(documents), job_dir(spark, "team_history", root), "marts", "team_history")
    return H.team_matches_as_of(_latest(spark, root), periods)


def title_race(spark: SparkSession, root: str) -> DataFrame:
    """Each team's chance to finish first in the league seasons still being played."""
    from pitchside.operators.title_race import title_race as run
    return run(_latest(spark, root))


def referee_workload(spark: SparkSession, root: str) -> DataFrame:
    """Matches, competitions and active period per referee."""
    t = _tables(spark, root)
    return A.referee_workload(t["int_referees"], t["int_matches"])


def duplicate_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Match ids listed in more than one place, with their files."""
    configure(spark)
    rows = E.match_rows(read_staging(spark, root, "matches")).select("match_id", "source_file")
    return A.duplicate_match_report(rows)


# ---------------------------------------------------------------- players and teams

def top_contributors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k players per competition and season by goals plus assists."""
    return A.top_contributors(_tables(spark, root)["int_scorers"], k)


def season_scorer_table(spark: SparkSession, root: str) -> DataFrame:
    """Every scorer's output per competition and season, with name, position and rank."""
    staging = _staging(spark, root)
    return T.season_scorer_table(staging["teams"], staging["scorers"])


def player_season_trend(spark: SparkSession, root: str) -> DataFrame:
    """Goals and assists per player and season year with the change since the last."""
    configure(spark)
    entries = E.scorer_entries(read_staging(spark, root, "scorers")).select(
        E.as_int(F.col("s.player.id")).alias("player_id"), "season_year",
        E.as_long(F.col("s.goals")).alias("goals"), E.as_long(F.col("s.assists")).alias("assists"))
    return A.player_season_trend(entries)


def multi_team_players(spark: SparkSession, root: str) -> DataFrame:
    """Players linked to more than one team."""
    return A.multi_team_players(_tables(spark, root)["int_player_team_season"])


def player_competition_history(spark: SparkSession, root: str) -> DataFrame:
    """Appearances and output per player, competition, season and team."""
    return A.player_competition_history(_tables(spark, root)["int_scorers"])


def squad_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every member of a team-season with output, including non-scorers."""
    t = _tables(spark, root)
    return A.squad_performance(t["int_player_team_season"], t["int_scorers"])


def team_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Teams whose attributes differ between documents."""
    return A.team_attribute_conflicts(_tables(spark, root)["int_teams"])


def player_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Players whose scorer-feed name differs from their squad name."""
    st = _staging(spark, root)
    squad = E.squad_members(st["teams"]).select(
        E.as_int(F.col("s.id")).alias("player_id"), F.col("s.name").alias("squad_name")).distinct()
    scorers = E.scorer_entries(st["scorers"]).select(
        E.as_int(F.col("s.player.id")).alias("player_id"),
        E.scorer_name(F.col("s.player.firstName"), F.col("s.player.lastName")).alias("scorer_name"),
    ).distinct()
    return A.player_name_conflicts(squad, scorers)


# ---------------------------------------------------------------- staging monitoring

def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which resources are loaded per league and season."""
    return R.season_coverage(_staging(spark, root))


def staging_shape_report(spark: SparkSession, root: str) -> DataFrame:
    """Staging documents with a non-array where an array belongs."""
    return R.staging_shape_report(_staging(spark, root))


def payload_volume(spark: SparkSession, root: str) -> DataFrame:
    """Size and element counts of every staging document."""
    return R.payload_volume(_staging(spark, root))


def staging_freshness(spark: SparkSession, root: str, as_of: str | None = None,
                      max_age_hours: float = 24.0) -> DataFrame:
    """Latest load per staging table and league, flagged when older than allowed."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return R.staging_freshness(_staging(spark, root), as_of, max_age_hours)


# ---------------------------------------------------------------- responses and ingest

def request_manifest(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """The API requests of one daily run (default: today's run)."""
    configure(spark)
    run_date = run_date or _dt.date.today().isoformat()
    return I.request_manifest(read_league_config(spark, root), run_date)


def triage_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded response labelled accept, retry or fail."""
    configure(spark)
    return I.triage_responses(read_fetch_log(spark, root))


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """JSON validity and array shapes of every 200 response; the bodies that fail are
    kept, with their reason, in the job's ``quarantine`` folder."""
    configure(spark)
    log = read_fetch_log(spark, root)
    checked = W.materialize(I.validate_payloads(log), job_dir(spark, "validate_payloads", root),
                            "results", "validated")
    rejected = (log.join(checked.where(~F.col("valid")).select("request_id", "reason"), "request_id")
                .dropDuplicates(["request_id"]))
    rejected.write.mode("overwrite").parquet(f"{job_dir(spark, 'validate_payloads', root)}/quarantine")
    return checked


def fetch_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Response outcomes per league and resource."""
    configure(spark)
    return I.fetch_outcome_summary(read_fetch_log(spark, root))


def match_change_log(spark: SparkSession, root: str) -> DataFrame:
    """What changed about each match from one API response to the next."""
    configure(spark)
    return C.match_change_log(read_fetch_log(spark, root))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON path and value type that the API sent, how often and when."""
    configure(spark)
    return C.schema_drift(read_fetch_log(spark, root))


def config_audit(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the league configuration against the requests made."""
    configure(spark)
    return I.config_audit(read_league_config(spark, root), read_fetch_log(spark, root))


def stale_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows an older incoming response would replace."""
    st = _staging(spark, root)
    return I.stale_overwrites(read_fetch_log(spark, root), st)


def retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose latest response has to be tried again."""
    configure(spark)
    return U.retry_queue(read_fetch_log(spark, root))


def backfill_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The requests that load the configured seasons missing from staging."""
    configure(spark)
    return U.backfill_manifest(read_league_config(spark, root), read_all_staging(spark, root))


def extraction_audit(spark: SparkSession, root: str) -> DataFrame:
    """What every day's run received and did per source file, written as a table that
    a second audit of the same log replaces by the same rows."""
    configure(spark)
    audit = U.extraction_audit(read_fetch_log(spark, root), read_all_staging(spark, root))
    return W.materialize(audit, job_dir(spark, "extraction_audit", root), "reports", "extraction_audit")


# ---------------------------------------------------------------- streams over the response log

def _stream_job(name, fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        source = f"{root}/fetch_log.parquet"
        return fn(spark, source, job_dir(spark, name, source))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


def _streams():
    from pitchside.streaming import responses as S
    return S


def stream_staging_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Newest accepted document per source file over the response stream."""
    return _stream_job("stream_staging_upsert", _streams().stream_staging_upsert)(spark, root)


def stream_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly response outcomes per league over the response stream."""
    return _stream_job("stream_response_outcomes", _streams().stream_response_outcomes)(spark, root)


def stream_live_match_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest status and score of every match over the response stream."""
    return _stream_job("stream_live_match_state", _streams().stream_live_match_state)(spark, root)


# ---------------------------------------------------------------- ratings, sketches, models

def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Sequential Elo rating of every team over all played matches."""
    from pitchside.operators.ratings import elo_ratings as run
    job_dir(spark, "elo", root)
    return run(_latest(spark, root))


def team_power_rank(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by the stationary score of the results graph."""
    from pitchside.operators.ratings import team_power_rank as run
    job_dir(spark, "power", root)
    return run(_latest(spark, root))


def outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Outcome probabilities of later matches learned from earlier results."""
    from pitchside.operators.ratings import outcome_model as run
    return run(_latest(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per competition."""
    return A.approx_distinct_players(_tables(spark, root)["int_player_team_season"])


def goals_per_match_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate goals-per-match quantiles per competition."""
    return A.goals_per_match_quantiles(_latest(spark, root))


# ---------------------------------------------------------------- refresh and report

def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the response log, then rebuild and check the warehouse."""
    from pitchside.plans.refresh import daily_refresh as run
    return run(spark, root)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the team-match fact touching only changed source files."""
    from pitchside.plans.refresh import incremental_refresh as run
    return run(spark, root)


def dashboard_report(spark: SparkSession, root: str) -> DataFrame:
    """The report pages: leagues, standings, teams, matches, scorers and squads."""
    from pitchside.plans.dashboard import dashboard_report as run
    return run(_latest(spark, root), _tables(spark, root), _staging(spark, root))
