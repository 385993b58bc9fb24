"""Entity tables against a plain-Python walk over the same documents."""

from collections import Counter

import pytest

from pitchside.operators import entities as E
from pitchside.sources.tables import read_all_staging
from tests import brute_force as bf


def rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    return root, read_all_staging(spark, root)


def test_int_matches(case):
    root, st = case
    got = Counter(rows(E.int_matches(st["matches"]).drop("match_date", "match_datetime")))
    keys = ["competition_id", "season_id", "match_id", "match_status", "match_matchday", "match_stage",
            "match_group", "home_team_id", "away_team_id", "match_result", "winner_team_id",
            "duration", "home_team_score", "away_team_score"]
    want = Counter(tuple(r[k] for k in keys) for r in bf.int_matches(root))
    assert got == want


def test_latest_matches_one_row_per_id(case):
    root, st = case
    got = {r["match_id"]: (r["home_team_score"], r["away_team_score"], r["match_status"])
           for r in E.latest_matches(st["matches"]).collect()}
    want = {r["match_id"]: (r["home_team_score"], r["away_team_score"], r["match_status"])
            for r in bf.latest_matches(root)}
    assert got == want


def test_int_teams(case):
    root, st = case
    got = E.int_teams(st["teams"])
    assert set(rows(got)) == bf.int_teams(root)
    assert got.count() == len(bf.int_teams(root))


def test_int_players(case):
    root, st = case
    got = rows(E.int_players(st["teams"], st["scorers"]))
    assert len(got) == len(set(got))
    assert set(got) == bf.int_players(root)


def test_int_player_team_season(case):
    root, st = case
    got = Counter(rows(E.int_player_team_season(st["teams"], st["scorers"])))
    assert got == Counter(bf.int_player_team_season(root))


def test_int_scorers_standings_referees(case):
    root, st = case
    assert Counter(rows(E.int_scorers(st["scorers"]))) == Counter(bf.int_scorers(root))
    assert Counter(rows(E.int_standings(st["standings"]))) == Counter(bf.int_standings(root))
    assert Counter(rows(E.int_referees(st["matches"]))) == Counter(bf.int_referees(root))


def test_one_json_parse_per_scan(case):
    _, st = case
    plan = E.int_matches(st["matches"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
