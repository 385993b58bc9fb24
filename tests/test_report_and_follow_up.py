"""The report's pages and season tables, and the follow-up of requests."""

import datetime as dt
from collections import defaultdict

import pytest

from pitchside.operators import follow_up
from pitchside.plans import jobs
from pitchside.sources.tables import RESOURCES
from tests import brute_force as bf
from tests.test_ingest import T0, log_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_season_scorer_table(spark, root):
    sums, feed, squad, names = (defaultdict(lambda: [0] * 4), defaultdict(set), defaultdict(set), defaultdict(set))
    for comp, season, _, s in bf._scorers(root):
        player = bf.obj(s.get("player"))
        key = (comp, season, bf.as_int(player.get("id")))
        if None in key:
            continue
        for i, m in enumerate(("playedMatches", "goals", "assists", "penalties")):
            sums[key][i] += bf.as_int(s.get(m)) or 0
        feed[key].add(bf.text(player.get("position")))
    for _, d in bf.docs(root, "teams"):
        season = [bf.as_int(bf.obj(d.get(k)).get("id")) for k in ("competition", "season")]
        for team in bf.arr(d.get("teams")):
            for member in bf.arr(bf.obj(team).get("squad")):
                squad[(*season, bf.as_int(bf.obj(member).get("id")))].add(bf.text(bf.obj(member).get("position")))
    for row in bf.int_players(root):
        names[row[0]].add(row[1])
    found = {(r.competition_id, r.season_id, r.player_id): r for r in jobs.season_scorer_table(spark, root).collect()}
    assert found.keys() == sums.keys()
    for key, want in sums.items():
        row = found[key]
        assert [row.played_matches, row.goals, row.assists, row.penalties] == want
        places = sorted(squad[key] - {None}) or sorted(feed[key] - {None})
        assert row.player_position == (", ".join(places) or None)
        assert row.player_name == min(names[key[2]] - {None}, default=None)
        assert row["rank"] == 1 + sum((-o[1], -o[2], k[2]) < (-want[1], -want[2], key[2])
                                      for k, o in sums.items() if k[:2] == key[:2])


def test_standings_progression_counts_up_to_each_matchday(spark, root):
    latest = jobs._latest(spark, root).collect()
    played = [m for m in latest if m.match_status == "FINISHED" and m.match_matchday is not None and None not in (
        m.home_team_score, m.away_team_score, m.home_team_id, m.away_team_id)]
    seasons = defaultdict(list)
    for m in played:
        seasons[(m.competition_id, m.season_id)].append(m)
    want = {}
    for season, matches in seasons.items():
        teams = {t for m in matches for t in (m.home_team_id, m.away_team_id)}
        for day in {m.match_matchday for m in matches}:
            figures = {t: [0, 0, 0, 0] for t in teams}  # points, difference, goals, games
            for m in matches:
                if m.match_matchday <= day:
                    for t, own, other in ((m.home_team_id, m.home_team_score, m.away_team_score),
                                          (m.away_team_id, m.away_team_score, m.home_team_score)):
                        gain = (3 if own > other else int(own == other), own - other, own, 1)
                        figures[t] = [a + b for a, b in zip(figures[t], gain)]
            order = sorted(teams, key=lambda t: ([-x for x in figures[t][:3]], t))
            want |= {(*season, day, t): (order.index(t) + 1, *figures[t]) for t in teams}
    got = {(r.competition_id, r.season_id, r.matchday, r.team_id):
           (r.position, r.points, r.goal_difference, r.goals_for, r.played_games)
           for r in jobs.standings_progression(spark, root).collect()}
    assert got == want


def test_report_totals_equal_the_questions(spark, root):
    report = jobs.dashboard_report(spark, root).toPandas()
    assert report.page.nunique() == 10

    def total(page, measure):
        return report[(report.page == page) & (report.measure == measure)].value.sum()

    kpis = jobs.overview_kpis(spark, root).toPandas()
    teams = jobs.team_results(spark, root).toPandas()
    assert total("league_overview", "played_matches") == kpis.played_matches.sum()
    assert total("league_overview", "goals") == kpis.goals.sum()
    assert total("team_view", "wins") == teams.wins.sum()


def test_retry_queue(spark):
    rows = log_rows(spark, [  # made-up responses, an hour apart
        dict(status_code=503, body="down"), dict(status_code=200, body="no JSON"),
        dict(status_code=429, reset_seconds="9"), dict(status_code=None, error="timeout"),
        dict(league="B", status_code=500), dict(league="B", status_code=404),
        dict(league="C", status_code=500, body="x"), dict(resource="Matches", status_code=500)])
    found = {r.league: r for r in follow_up.retry_queue(rows.union(rows)).collect()}
    assert found.keys() == {"XL", "C"}
    row = found["XL"]
    assert (row.status_code, row.detail, row.attempts) == (None, "timeout", 2)
    assert row.last_attempt_at - row.failing_since == dt.timedelta(hours=1)
    assert (found["C"].detail, found["C"].attempts) == ("x", 1)


def stored(spark, *matches):
    return {r: spark.createDataFrame([(f,) for f in matches if r == "matches"], "source_file string")
            for r in RESOURCES}


def test_backfill_lists_what_staging_lacks(spark):
    config = spark.createDataFrame(
        [("A", True, [2024, 2024, None, 2025]), ("B", False, [2024]), ("C", True, None)],
        "league string, enabled boolean, seasons array<int>")
    found = follow_up.backfill_manifest(config, stored(spark, "A/2024/A_matches_2024.json")).collect()
    assert len(found) == 7
    assert {(r.season, r.resource) for r in found} == {
        (s, r) for s in (2024, 2025) for r in RESOURCES} - {(2024, "matches")}


def test_extraction_audit_outcomes(spark):
    day = dt.timedelta(days=1)
    rows = log_rows(spark, [  # made-up responses
        dict(status_code=500, fetched_at=T0), dict(fetched_at=T0 + day), dict(body="{", fetched_at=T0 + day),
        dict(fetched_at=T0 + 2 * day), dict(league="B", season=2024, fetched_at=T0),
        dict(resource="other", fetched_at=T0)])
    found = {(r.source_file[:2], (r.run_date - T0.date()).days, r.accepted, r.retried, r.rejected): r.outcome
             for r in follow_up.extraction_audit(rows, stored(spark, "B/2024/B_matches_2024.json")).collect()}
    assert found == {("XL", 0, 0, 1, 0): "left", ("XL", 1, 1, 0, 1): "inserted", ("XL", 2, 1, 0, 0): "replaced",
                     ("B/", 0, 1, 0, 0): "replaced", ("XL", 0, 0, 0, 1): "left"}
