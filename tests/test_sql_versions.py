"""The operators against their SQL versions, run by DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from pitchside.operators import analytics as A
from pitchside.operators import entities as E
from pitchside.operators import ingest as I
from pitchside.operators import staging_reports as SR
from pitchside.plans import jobs, loading

TABLES = ["matches_raw", "teams_raw", "scorers_raw", "standings_raw", "fetch_log", "league_config"]

CASES = [
    ("int_competitions", jobs.int_competitions, E.INT_COMPETITIONS_SQL),
    ("int_seasons", jobs.int_seasons, E.INT_SEASONS_SQL),
    ("int_teams", jobs.int_teams, E.INT_TEAMS_SQL),
    ("int_scorers", jobs.int_scorers, E.INT_SCORERS_SQL),
    ("int_referees", jobs.int_referees, E.INT_REFEREES_SQL),
    ("int_standings", jobs.int_standings, E.INT_STANDINGS_SQL),
    ("home_away_split", jobs.home_away_split, A.HOME_AWAY_SPLIT_SQL),
    ("goals_by_team", jobs.goals_by_team, A.GOALS_BY_TEAM_SQL),
    ("head_to_head", jobs.head_to_head, A.HEAD_TO_HEAD_SQL),
    ("goals_by_matchday", jobs.goals_by_matchday, A.GOALS_BY_MATCHDAY_SQL),
    ("biggest_wins", jobs.biggest_wins, A.BIGGEST_WINS_SQL),
    ("standings_from_matches", jobs.standings_from_matches, A.STANDINGS_FROM_MATCHES_SQL),
    ("recent_form", jobs.recent_form, A.RECENT_FORM_SQL),
    ("unbeaten_runs", jobs.unbeaten_runs, A.UNBEATEN_RUNS_SQL),
    ("competitive_balance", jobs.competitive_balance, A.COMPETITIVE_BALANCE_SQL),
    ("winner_score_mismatch", jobs.winner_score_mismatch, A.WINNER_SCORE_MISMATCH_SQL),
    ("duplicate_match_report", jobs.duplicate_match_report, A.DUPLICATE_MATCH_REPORT_SQL),
    ("team_results", jobs.team_results, A.TEAM_RESULTS_SQL),
    ("team_match_history", jobs.team_match_history, A.TEAM_MATCH_HISTORY_SQL),
    ("referee_workload", jobs.referee_workload, A.REFEREE_WORKLOAD_SQL),
    ("competition_leaders", jobs.competition_leaders, A.COMPETITION_LEADERS_SQL),
    ("team_season_trend", jobs.team_season_trend, A.TEAM_SEASON_TREND_SQL),
    ("standings_reconciliation", jobs.standings_reconciliation, A.STANDINGS_RECONCILIATION_SQL),
    ("top_contributors", jobs.top_contributors, A.TOP_CONTRIBUTORS_SQL),
    ("player_competition_history", jobs.player_competition_history, A.PLAYER_COMPETITION_HISTORY_SQL),
    ("player_season_trend", jobs.player_season_trend, A.PLAYER_SEASON_TREND_SQL),
    ("standings_table", jobs.standings_table, A.STANDINGS_TABLE_SQL),
    ("team_attribute_conflicts", jobs.team_attribute_conflicts, A.TEAM_ATTRIBUTE_CONFLICTS_SQL),
    ("player_name_conflicts", jobs.player_name_conflicts, A.PLAYER_NAME_CONFLICTS_SQL),
    ("triage_responses", jobs.triage_responses, I.TRIAGE_RESPONSES_SQL),
    ("fetch_outcome_summary", jobs.fetch_outcome_summary, I.FETCH_OUTCOME_SUMMARY_SQL),
    ("validate_payloads", jobs.validate_payloads, I.VALIDATE_PAYLOADS_SQL),
    ("land_bronze", loading.land_bronze, I.LAND_BRONZE_SQL),
    ("route_resources", loading.route_resources, I.ROUTE_RESOURCES_SQL),
    ("stale_overwrites", jobs.stale_overwrites, I.STALE_OVERWRITES_SQL),
    ("staging_history", loading.staging_history, I.STAGING_HISTORY_SQL),
    ("config_audit", jobs.config_audit, I.CONFIG_AUDIT_SQL),
    ("season_coverage", jobs.season_coverage, SR.SEASON_COVERAGE_SQL),
    ("payload_volume", jobs.payload_volume, SR.PAYLOAD_VOLUME_SQL),
]


def normal(v):
    if isinstance(v, dt.datetime):
        # Spark returns local wall-clock time, DuckDB an aware instant: compare instants.
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return sorted((tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_operator_equals_sql(spark, data_root, table_set, name, job, sql):
    root = f"{data_root}/{table_set}"
    got = sorted((tuple(normal(v) for v in r) for r in job(spark, root).collect()), key=repr)
    assert got == duck(root, sql)
