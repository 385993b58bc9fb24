"""The invented golden competition, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from pitchside.functions.keys import surrogate_key
from pitchside.operators import analytics as A
from pitchside.operators import entities as E
from pitchside.operators import quality as Q
from pitchside.plans.warehouse import BUILD_ORDER, WarehouseTables
from tests import golden


def tables(spark, docs=None, extra=None):
    return WarehouseTables(spark, golden.staging(spark, docs, extra))


def test_row_counts(spark):
    t = tables(spark)
    counts = {n: t[n].count() for n in BUILD_ORDER if n != "dim_date"}
    assert counts["int_competitions"] == 1 and counts["int_seasons"] == 1
    assert counts["int_teams"] == 2 and counts["int_players"] == 5
    assert counts["int_player_team_season"] == 5 and counts["int_matches"] == 3
    assert counts["int_referees"] == 3 and counts["int_scorers"] == 3
    assert counts["int_standings"] == 2 and counts["fct_team_matches"] == 6
    assert t["dim_date"].count() == 4017


def test_player_names_and_membership(spark):
    t = tables(spark)
    names = {r.player_id: r.player_name for r in t["int_players"].collect()}
    assert names == {100: "Kit Moss", 101: "Jo Reed", 200: "Sam Fern", 102: "Lee Ash", 201: " Vale"}
    m = {r.player_id: r for r in t["int_player_team_season"].collect()}
    assert m[100].relationship_source == "both" and m[100].player_position == "Offence"
    assert m[100].player_shirt_number == 9
    assert m[101].relationship_source == "squad" and m[200].relationship_source == "squad"
    assert m[102].relationship_source == "scorers" and m[102].player_position is None
    assert m[201].relationship_source == "scorers" and m[201].player_position == "Midfield"


def test_scorer_ratio_results_and_dates(spark):
    t = tables(spark)
    ratio = {r.player_key: r.goals_and_assits_ratio for r in t["fct_scorers"].collect()}
    keys = {r.player_id: r.player_key for r in t["dim_players"].collect()}
    assert ratio[keys[100]] == 1.0 and ratio[keys[201]] == 0.5 and ratio[keys[102]] is None
    res = {(r.match_id, r.home_away): r.result for r in t["fct_team_matches"].collect()}
    assert res == {(1001, "Home"): "Win", (1001, "Away"): "Loss", (1002, "Home"): "Draw",
                   (1002, "Away"): "Draw", (1003, "Home"): "Not Played", (1003, "Away"): "Not Played"}
    assert sorted(r.date_key for r in t["fct_matches"].collect()) == [20240816, 20241230, 20250301]


def test_keys(spark):
    t = tables(spark)
    team = {r.team_id: r.team_key for r in t["dim_teams"].collect()}
    assert team[10] == "d3d9446802a44259755d38e6d163e820"
    assert t["dim_seasons"].first().season_key == "64e120fa4a90a99356254459c305925f"
    tm = {(r.match_id, r.team_key): r.team_match_key for r in t["fct_team_matches"].collect()}
    assert tm[(1001, team[10])] == "3ee2d617e380ac25952d7724f5f1e667"
    bridge = t["bridge_player_team_season"].join(
        t["dim_players"].where("player_id = 100").select("player_key"), "player_key")
    assert bridge.first().player_team_season_key == "99a0b2fdcb6f2be4af2cf227982ca394"
    one = spark.range(1).select(surrogate_key(F.lit(57)).alias("k")).first().k
    assert one == "72b32a1f754ba1c09b3695e0cb6cde7f"


def test_home_away_split(spark):
    st = golden.staging(spark)
    got = {r.home_away: r for r in A.home_away_split(E.latest_matches(st["matches"])).collect()}
    h, a = got["Home"], got["Away"]
    assert (h.played, h.wins, h.draws, h.losses, h.goals_for) == (2, 1, 1, 0, 2)
    assert (a.played, a.wins, a.draws, a.losses, a.goals_for) == (2, 0, 1, 1, 1)


def test_all_checks_pass_on_clean_input(spark):
    t = tables(spark)
    report = Q.quality_report(t.subset(BUILD_ORDER)).collect()
    assert len(report) == 88
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_team_variant_fails_unique(spark):
    other = golden.documents()["teams"]
    other["teams"][0]["venue"] = "New Alder Park"
    t = tables(spark, extra={"teams": [("XL/2025/XL_teams_2025.json", other)]})
    assert t["int_teams"].count() == 3
    bad = Q.check_unique(t.subset(["int_teams"])).collect()
    assert [(r.value, r.n_records) for r in bad] == [("10", 2)]


def test_identical_teams_file_changes_nothing(spark):
    same = golden.documents()["teams"]
    t = tables(spark, extra={"teams": [("XL/2025/XL_teams_2025.json", same)]})
    assert t["int_teams"].count() == 2 and t["int_players"].count() == 5
    assert t["int_player_team_season"].count() == 5


def test_null_scorer_id_survives(spark):
    docs = golden.documents()
    docs["scorers"]["scorers"][2]["player"]["id"] = None
    t = tables(spark, docs)
    rows = t["int_players"].where("player_id is null").collect()
    assert [r.player_name for r in rows] == ["Lee Ash"]
    m = t["int_player_team_season"].where("player_id is null").collect()
    assert len(m) == 1 and m[0].relationship_source is None


def test_missing_names_give_one_space(spark):
    docs = golden.documents()
    docs["scorers"]["scorers"][1]["player"]["lastName"] = None
    t = tables(spark, docs)
    assert t["int_players"].where("player_id = 201").first().player_name == " "
    nn = {(r.table_name, r.column_name): r.failures
          for r in Q.check_not_null(t.subset(["int_players"])).collect()}
    assert nn[("int_players", "player_name")] == 0


def test_repeated_squad_player_two_positions(spark):
    docs = golden.documents()
    docs["teams"]["teams"][0]["squad"].append({"id": 101, "name": "Jo Reed", "position": "Defence"})
    t = tables(spark, docs)
    assert t["int_player_team_season"].where("player_id = 101").count() == 2
    assert Q.check_unique_combination(t.subset(["bridge_player_team_season"])).count() == 1


def test_unknown_teams_share_team_match_key(spark):
    docs = golden.documents()
    docs["matches"]["matches"][0]["homeTeam"]["id"] = 98
    docs["matches"]["matches"][0]["awayTeam"]["id"] = 99
    t = tables(spark, docs)
    rows = t["fct_team_matches"].where("match_id = 1001").collect()
    assert all(r.team_key is None for r in rows)
    assert rows[0].team_match_key == rows[1].team_match_key


def test_status_rules(spark):
    for status, want in [(None, {"Win", "Loss"}), ("IN_PLAY", {"Not Played"})]:
        docs = golden.documents()
        docs["matches"]["matches"][0]["status"] = status
        t = tables(spark, docs)
        assert {r.result for r in t["fct_team_matches"].where("match_id = 1001").collect()} == want
    docs = golden.documents()
    docs["matches"]["matches"][0]["score"]["fullTime"]["home"] = None
    t = tables(spark, docs)
    assert {r.result for r in t["fct_team_matches"].where("match_id = 1001").collect()} == {"Unknown"}
    exprs = {r.expression: r.failures for r in Q.check_expression(t.subset(["fct_matches"])).collect()}
    assert exprs["home_team_score >= 0 and away_team_score >= 0"] == 0


def test_winner_follows_reported_winner(spark):
    docs = golden.documents()
    docs["matches"]["matches"][1]["score"]["winner"] = "HOME_TEAM"
    t = tables(spark, docs)
    team = {r.team_id: r.team_key for r in t["dim_teams"].collect()}
    fm = t["fct_matches"].where("match_id = 1002").first()
    assert fm.winner_team_key == team[20]
    assert {r.result for r in t["fct_team_matches"].where("match_id = 1002").collect()} == {"Draw"}


def test_negative_goals_fail_expression(spark):
    docs = golden.documents()
    docs["scorers"]["scorers"][1]["goals"] = -1
    t = tables(spark, docs)
    exprs = {r.expression: r.failures for r in Q.check_expression(t.subset(["fct_scorers"])).collect()}
    assert exprs["played_matches >= 0 and goals >= 0 and assists >= 0 and penalties >= 0"] == 1


def test_repeated_block_and_duplicate_file(spark):
    docs = golden.documents()
    block = dict(docs["standings"]["standings"][0], stage="PLAYOFFS")
    docs["standings"]["standings"].append(block)
    t = tables(spark, docs, extra={"matches": [("XL/2024/XL_matches_copy.json", golden.documents()["matches"])]})
    assert t["int_standings"].count() == 4
    assert Q.check_unique_combination(t.subset(["fct_standings"])).count() == 2
    assert t["int_matches"].count() == 6
    assert Q.check_unique(t.subset(["int_matches"])).count() == 3


def test_referees_missing_or_null(spark):
    for value in ("missing", None):
        docs = golden.documents()
        if value == "missing":
            del docs["matches"]["matches"][1]["referees"]
        else:
            docs["matches"]["matches"][1]["referees"] = None
        assert tables(spark, docs)["int_referees"].count() == 1


def test_out_of_calendar_date(spark):
    docs = golden.documents()
    docs["matches"]["matches"][0]["utcDate"] = "2019-05-01T12:00:00Z"
    t = tables(spark, docs)
    assert t["fct_matches"].where("match_id = 1001").first().date_key is None
    assert all(r.match_date is None for r in t["fct_team_matches"].where("match_id = 1001").collect())


def test_text_ids_and_utc_date(spark):
    docs = golden.documents()
    docs["matches"]["matches"][0]["id"] = "1001"
    t = tables(spark, docs)
    row = t["int_matches"].where("match_id = 1001").first()
    assert row.match_date == dt.date(2024, 8, 16)


def test_no_scorers_file(spark):
    docs = golden.documents()
    docs["scorers"] = None
    t = tables(spark, docs)
    assert t["int_competitions"].count() == 0 and t["int_seasons"].count() == 0
    nn = {(r.table_name, r.column_name): r.failures
          for r in Q.check_not_null(t.subset(["fct_matches"])).collect()}
    assert nn[("fct_matches", "season_key")] == 3
