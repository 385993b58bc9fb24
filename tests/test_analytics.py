"""Analytics against brute-force Python over the same de-duplicated matches."""

from collections import Counter, defaultdict

import pytest

from pitchside.operators import analytics as A
from pitchside.operators import entities as E
from pitchside.sources.tables import read_all_staging
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    st = read_all_staging(spark, root)
    return root, st, E.latest_matches(st["matches"]), bf.latest_matches(root)


def sides(matches):
    for m in matches:
        yield m, "Home", m["home_team_id"], m["away_team_id"], m["home_team_score"], m["away_team_score"]
        yield m, "Away", m["away_team_id"], m["home_team_id"], m["away_team_score"], m["home_team_score"]


def label(m, ts, os):
    if m["match_status"] is not None and m["match_status"] != "FINISHED":
        return "Not Played"
    if ts is None or os is None:
        return "Unknown"
    return "Win" if ts > os else "Loss" if ts < os else "Draw"


def test_home_away_split(case):
    _, _, latest, py = case
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for m, side, _, _, ts, os in sides([m for m in py if bf.played(m)]):
        w = want[(m["competition_id"], m["season_id"], side)]
        w[0] += 1
        w[1] += ts > os
        w[2] += ts == os
        w[3] += ts < os
        w[4] += ts
        w[5] += os
    got = {(r.competition_id, r.season_id, r.home_away):
           [r.played, r.wins, r.draws, r.losses, r.goals_for, r.goals_against]
           for r in A.home_away_split(latest).collect()}
    assert got == dict(want)


def test_team_results_and_history(case):
    _, _, latest, py = case
    want = defaultdict(Counter)
    hist = Counter()
    for m, side, team, opp, ts, os in sides(py):
        if team is None:
            continue
        res = label(m, ts, os)
        want[(team, m["competition_id"], m["season_id"])][res] += 1
        if res in ("Win", "Loss", "Draw"):
            want[(team, m["competition_id"], m["season_id"])]["gf"] += ts
            want[(team, m["competition_id"], m["season_id"])]["ga"] += os
        hist[(team, m["match_id"], side, opp, ts, os, res)] += 1
    got = {(r.team_id, r.competition_id, r.season_id):
           (r.wins, r.draws, r.losses, r.not_played, r.unknown, r.goals_for or 0, r.goals_against or 0)
           for r in A.team_results(latest).collect()}
    assert got == {k: (c["Win"], c["Draw"], c["Loss"], c["Not Played"], c["Unknown"], c["gf"], c["ga"])
                   for k, c in want.items()}
    got_hist = Counter((r.team_id, r.match_id, r.home_away, r.opponent_team_id, r.team_score,
                        r.opponent_score, r.result) for r in A.team_match_history(latest).collect())
    assert got_hist == hist


def test_head_to_head(case):
    _, _, latest, py = case
    want = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for m in py:
        h, a = m["home_team_id"], m["away_team_id"]
        if not bf.played(m) or h is None or a is None or h == a:
            continue
        ga, gb = (m["home_team_score"], m["away_team_score"]) if h < a else (m["away_team_score"], m["home_team_score"])
        w = want[(min(h, a), max(h, a))]
        w[0] += 1
        w[1] += ga > gb
        w[2] += ga < gb
        w[3] += ga == gb
        w[4] += ga
        w[5] += gb
    got = {(r.team_a, r.team_b): [r.played, r.team_a_wins, r.team_b_wins, r.draws, r.team_a_goals,
                                  r.team_b_goals] for r in A.head_to_head(latest).collect()}
    assert got == dict(want)


def test_standings_from_matches(case):
    _, _, latest, py = case
    table = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0])
    for m, side, team, opp, ts, os in sides([m for m in py if bf.played(m)]):
        if m["home_team_id"] is None or m["away_team_id"] is None:
            continue
        for typ in ("TOTAL", side.upper()):
            t = table[(typ, m["competition_id"], m["season_id"], team)]
            t[0] += 1
            t[1] += ts > os
            t[2] += ts == os
            t[3] += ts < os
            t[4] += 3 if ts > os else 1 if ts == os else 0
            t[5] += ts
            t[6] += os
    groups = defaultdict(list)
    for k, v in table.items():
        groups[k[:3]].append((k[3], v))
    want = {}
    for g, teams in groups.items():
        teams.sort(key=lambda x: (-x[1][4], -(x[1][5] - x[1][6]), -x[1][5], x[0]))
        for pos, (team, v) in enumerate(teams, 1):
            want[(*g, team)] = (pos, *v)
    got = {(r.type, r.competition_id, r.season_id, r.team_id):
           (r.position, r.played_games, r.won, r.draw, r.lost, r.points, r.goals_for, r.goals_against)
           for r in A.standings_from_matches(latest).collect()}
    assert got == want


def _team_sequences(py):
    seq = defaultdict(list)
    for m, side, team, opp, ts, os in sides([m for m in py if bf.played(m) and m["utc"]]):
        if team is not None:
            seq[(team, m["competition_id"], m["season_id"])].append((m["utc"], m["match_id"], ts, os))
    return seq


def test_unbeaten_runs_and_recent_form(case):
    _, _, latest, py = case
    want_runs, want_form = {}, {}
    for k, games in _team_sequences(py).items():
        games.sort()
        best = cur = 0
        for _, _, ts, os in games:
            cur = 0 if ts < os else cur + 1
            best = max(best, cur)
        want_runs[k] = (len(games), best)
        last = sorted(games, reverse=True)[:5]
        want_form[k] = (len(games), ",".join("W" if ts > os else "L" if ts < os else "D"
                                            for _, _, ts, os in last))
    got_runs = {(r.team_id, r.competition_id, r.season_id): (r.played, r.longest_unbeaten)
                for r in A.unbeaten_runs(latest).collect()}
    got_form = {(r.team_id, r.competition_id, r.season_id): (r.played, r.form)
                for r in A.recent_form(latest).collect()}
    assert got_runs == want_runs
    assert got_form == want_form


def test_biggest_wins(case):
    _, _, latest, py = case
    groups = defaultdict(list)
    for m in py:
        if bf.played(m) and m["home_team_score"] != m["away_team_score"]:
            hs, as_ = m["home_team_score"], m["away_team_score"]
            groups[(m["competition_id"], m["season_id"])].append((-abs(hs - as_), -(hs + as_), m["match_id"]))
    want = {}
    for g, rows in groups.items():
        for rank, row in enumerate(sorted(rows)[:5], 1):
            want[(*g, rank)] = (row[2], -row[0])
    got = {(r.competition_id, r.season_id, r.rank): (r.match_id, r.margin)
           for r in A.biggest_wins(latest).collect()}
    assert got == want


def test_competition_leaders_and_top_contributors(case):
    root, st, _, _ = case
    standings = E.int_standings(st["standings"])
    best = {}
    for r in bf.int_standings(root):
        if r[4] != "TOTAL" or None in r[:3]:
            continue
        key = r[:3]
        order = (r[6] if r[6] is not None else -10**9, r[11] if r[11] is not None else -10**9,
                 r[12] if r[12] is not None else -10**9, r[14] if r[14] is not None else -10**9)
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    groups = defaultdict(list)
    for (team, comp, season), (_, r) in best.items():
        groups[(comp, season)].append(r)
    big = 10**9
    want = {}
    for g, rows in groups.items():
        rows.sort(key=lambda r: (-(r[11] if r[11] is not None else -big), -(r[14] if r[14] is not None else -big),
                                 -(r[12] if r[12] is not None else -big), r[0]))
        for rank, r in enumerate(rows[:3], 1):
            want[(*g, rank)] = r[0]
    got = {(r.competition_id, r.season_id, r.rank): r.team_id
           for r in A.competition_leaders(standings).collect()}
    assert got == want

    sums = defaultdict(lambda: [0, 0, 0])
    for pid, tid, season, comp, played, goals, assists, _ in bf.int_scorers(root):
        if pid is None or comp is None or season is None:
            continue
        s = sums[(comp, season, pid)]
        s[0] += goals or 0
        s[1] += assists or 0
        s[2] += played or 0
    groups = defaultdict(list)
    for (comp, season, pid), (g, a, p) in sums.items():
        groups[(comp, season)].append((-(g + a), -g, pid))
    want = {}
    for g, rows in groups.items():
        for rank, row in enumerate(sorted(rows)[:10], 1):
            want[(*g, rank)] = (row[2], -row[0])
    got = {(r.competition_id, r.season_id, r.rank): (r.player_id, r.contributions)
           for r in A.top_contributors(E.int_scorers(st["scorers"])).collect()}
    assert got == want


def test_membership_questions(case):
    root, st, latest, py = case
    membership = E.int_player_team_season(st["teams"], st["scorers"])
    rows = bf.int_player_team_season(root)
    teams = defaultdict(set)
    for r in rows:
        if r[0] is not None and r[1] is not None:
            teams[r[0]].add(r[1])
    want = {p: sorted(t) for p, t in teams.items() if len(t) > 1}
    got = {r.player_id: list(r.team_ids) for r in A.multi_team_players(membership).collect()}
    assert got == want

    out = defaultdict(lambda: [0, 0, 0])
    for pid, tid, season, comp, played, goals, assists, _ in bf.int_scorers(root):
        if None not in (pid, tid, season, comp):
            o = out[(pid, tid, season, comp)]
            o[0] += played or 0
            o[1] += goals or 0
            o[2] += assists or 0
    want = Counter()
    for r in rows:
        if None not in r[:4]:
            want[(r[1], r[2], r[3], r[0], r[5], r[7], *out.get(r[:4], [0, 0, 0]))] += 1
    got = Counter((r.team_id, r.season_id, r.competition_id, r.player_id, r.player_position,
                   r.relationship_source, r.played_matches, r.goals, r.assists)
                  for r in A.squad_performance(membership, E.int_scorers(st["scorers"])).collect())
    assert got == want


def test_team_attribute_conflicts(case):
    root, st, _, _ = case
    cols = ["team_id", "area_id", "area_name", "area_code", "area_flag", "team_name", "team_short_name",
            "team_tla", "team_crest", "team_address", "team_website", "team_founded",
            "team_club_colors", "team_venue"]
    by_id = defaultdict(list)
    for r in bf.int_teams(root):
        if r[0] is not None:
            by_id[r[0]].append(r)
    want = {}
    for tid, variants in by_id.items():
        if len(variants) > 1:
            diff = sorted(c for i, c in enumerate(cols) if i and len({v[i] for v in variants}) > 1)
            want[tid] = (len(variants), diff)
    got = {r.team_id: (r.variants, list(r.differing_columns))
           for r in A.team_attribute_conflicts(E.int_teams(st["teams"])).collect()}
    assert got == want
