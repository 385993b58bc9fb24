"""More questions against brute-force Python over the same tables."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pitchside.plans import jobs
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def total_rows(root):
    best = {}
    for r in bf.int_standings(root):
        if r[4] != "TOTAL" or None in r[:3]:
            continue
        low = -10**9
        order = tuple(x if x is not None else low for x in (r[6], r[11], r[12]))
        if r[:3] not in best or order > best[r[:3]][0]:
            best[r[:3]] = (order, r)
    return {k: v[1] for k, v in best.items()}


def test_team_season_trend(spark, root):
    years = defaultdict(list)
    for _, d in bf.docs(root, "scorers"):
        sid = bf.as_int(bf.obj(d.get("season")).get("id"))
        y = bf.as_int(bf.text(bf.obj(d.get("filters")).get("season")))
        if sid is not None and y is not None:
            years[sid].append(y)
    rows = []
    for (team, comp, season), r in total_rows(root).items():
        if season in years:
            rows.append((team, comp, season, min(years[season]), r[5], r[11]))
    want = {}
    by_team = defaultdict(list)
    for row in rows:
        by_team[row[:2]].append(row)
    for seq in by_team.values():
        seq.sort(key=lambda x: (x[3], x[2]))
        prev = None
        for row in seq:
            change = (None, None, None) if prev is None else (
                prev[3], None if row[5] is None or prev[5] is None else row[5] - prev[5],
                None if row[4] is None or prev[4] is None else row[4] - prev[4])
            want[row[:3]] = (row[3], row[4], row[5], *change)
            prev = row
    got = {(r.team_id, r.competition_id, r.season_id):
           (r.season_year, r.team_position, r.points, r.prev_season_year, r.points_change, r.position_change)
           for r in jobs.team_season_trend(spark, root).collect()}
    assert got == want


def test_player_season_trend_and_history(spark, root):
    per_year = defaultdict(lambda: [0, 0])
    history = defaultdict(lambda: [None, None, None, None])
    for comp, season, year, s in bf._scorers(root):
        p = bf.obj(s.get("player"))
        pid = bf.as_int(p.get("id"))
        if pid is None:
            continue
        goals, assists = bf.as_int(s.get("goals")), bf.as_int(s.get("assists"))
        y = bf.as_int(year)
        if y is not None:
            per_year[(pid, y)][0] += goals or 0
            per_year[(pid, y)][1] += assists or 0
        h = history[(pid, comp, season, bf.as_int(bf.obj(s.get("team")).get("id")))]
        for i, v in enumerate((bf.as_int(s.get("playedMatches")), goals, assists, bf.as_int(s.get("penalties")))):
            if v is not None:
                h[i] = (h[i] or 0) + v
    want = {}
    by_player = defaultdict(list)
    for (pid, y), (g, a) in per_year.items():
        by_player[pid].append((y, g, a))
    for pid, seq in by_player.items():
        seq.sort()
        for i, (y, g, a) in enumerate(seq):
            prev = seq[i - 1] if i else None
            want[(pid, y)] = (g, a) + ((None, None, None) if prev is None else (prev[0], g - prev[1], a - prev[2]))
    got = {(r.player_id, r.season_year): (r.goals, r.assists, r.prev_season_year, r.goals_change, r.assists_change)
           for r in jobs.player_season_trend(spark, root).collect()}
    assert got == want

    def ratio(h):
        if not h[0]:
            return None
        return round(((h[1] or 0) + (h[2] or 0)) / h[0], 9)
    got = {(r.player_id, r.competition_id, r.season_id, r.team_id):
           (r.played_matches, r.goals, r.assists, r.penalties, None if r.ratio is None else round(r.ratio, 9))
           for r in jobs.player_competition_history(spark, root).collect()}
    assert got == {k: (*h, ratio(h)) for k, h in history.items()}


def test_overview_kpis(spark, root):
    latest = [m for m in bf.latest_matches(root) if m["competition_id"] is not None and m["season_id"] is not None]
    kpi = defaultdict(lambda: [0, 0, set(), set()])
    for m in latest:
        k = kpi[(m["competition_id"], m["season_id"])]
        if bf.played(m):
            k[0] += 1
            k[1] += m["home_team_score"] + m["away_team_score"]
        k[2].update(t for t in (m["home_team_id"], m["away_team_id"]) if t is not None)
    for r in bf.int_player_team_season(root):
        if r[0] is not None and r[2] is not None and r[3] is not None:
            kpi[(r[3], r[2])][3].add(r[0])
    want = {k: (v[0], v[1], None if not v[0] else round(v[1] / v[0], 9), len(v[2]), len(v[3]))
            for k, v in kpi.items()}
    got = {(r.competition_id, r.season_id): (r.played_matches, r.goals,
                                             None if r.goals_per_match is None else round(r.goals_per_match, 9),
                                             r.teams, r.players)
           for r in jobs.overview_kpis(spark, root).collect()}
    assert got == want


def test_standings_reconciliation(spark, root):
    supplied = {k: (r[6], r[11], r[14]) for k, r in total_rows(root).items()}
    computed = defaultdict(lambda: [0, 0, 0])
    for m in bf.latest_matches(root):
        if not bf.played(m):
            continue
        for team, ts, os in ((m["home_team_id"], m["home_team_score"], m["away_team_score"]),
                             (m["away_team_id"], m["away_team_score"], m["home_team_score"])):
            if team is None:
                continue
            c = computed[(team, m["competition_id"], m["season_id"])]
            c[0] += 1
            c[1] += 3 if ts > os else 1 if ts == os else 0
            c[2] += ts - os
    want = {}
    for k in set(supplied) | set(computed):
        s = supplied.get(k, (None, None, None))
        c = tuple(computed[k]) if k in computed else (None, None, None)
        consistent = k in supplied and k in computed and s == c
        want[k] = (s[0], c[0], s[1], c[1], s[2], c[2], consistent)
    got = {(r.team_id, r.competition_id, r.season_id):
           (r.supplied_played, r.computed_played, r.supplied_points, r.computed_points,
            r.supplied_goal_difference, r.computed_goal_difference, r.consistent)
           for r in jobs.standings_reconciliation(spark, root).collect()}
    assert got == want


def test_player_names_and_standings_table(spark, root):
    squad = {(bf.as_int(s.get("id")), bf.text(s.get("name"))) for _, _, _, s in bf._squads(root)}
    scorer = {(bf.as_int(bf.obj(s.get("player")).get("id")), bf.scorer_name(bf.obj(s.get("player"))))
              for _, _, _, s in bf._scorers(root)}
    want = {(p, a, b) for p, a in squad for q, b in scorer if p is not None and p == q and a != b}
    got = {tuple(r) for r in jobs.player_name_conflicts(spark, root).collect()}
    assert got == want
    teams = defaultdict(list)
    for t in bf.int_teams(root):
        teams[t[0]].append(t)
    want = []
    for r in bf.int_standings(root):
        if r[4] != "TOTAL":
            continue
        for t in teams.get(r[0], [None]) if r[0] is not None else [None]:
            want.append((r[1], r[2], r[3], r[4], r[0], t and t[5], t and t[7], t and t[8], r[5], r[6],
                         r[8], r[9], r[10], r[12], r[13], r[14], r[11], r[7]))
    got = [tuple(r) for r in jobs.standings_table(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_fetch_outcomes_validation_and_stale(spark, root):
    log = list({r["request_id"]: r for r in pq.read_table(f"{root}/fetch_log.parquet").to_pylist()}.values())

    def doc(body):
        body = body or ""
        body = body[1:] if body.startswith("﻿") else body
        try:
            return True, json.loads(body), body
        except ValueError:
            return False, None, body
    summary = defaultdict(lambda: [0, 0, 0, 0, 0, None])
    winners = {}
    for r in log:
        c = r["status_code"]
        d = "retry" if c is None else "accept" if c == 200 else "retry" if c == 429 or 500 <= c <= 599 else "fail"
        ok, _, body = doc(r["body"])
        s = summary[(r["league"], r["resource"])]
        s[0] += 1
        s[1 + ["accept", "retry", "fail"].index(d)] += 1
        if d == "accept" and not ok:
            s[4] += 1
        if d == "accept" and ok:
            s[5] = r["fetched_at"] if s[5] is None else max(s[5], r["fetched_at"])
            if r["resource"] in ("matches", "teams", "scorers", "standings"):
                key = f"{r['league']}/{r['season']}/{r['league']}_{r['resource']}_{r['season']}.json"
                if key not in winners or (r["fetched_at"], body) > winners[key][0]:
                    winners[key] = ((r["fetched_at"], body), r["resource"])
    got = {(r.league, r.resource): (r.responses, r.accepted, r.retried, r.failed, r.invalid_json, r.last_good_fetch)
           for r in jobs.fetch_outcome_summary(spark, root).collect()}
    assert {k: v[:5] for k, v in got.items()} == {k: tuple(v[:5]) for k, v in summary.items()}
    assert {k for k, v in got.items() if v[5] is not None} == {k for k, v in summary.items() if v[5] is not None}
    stored = {}
    for resource in ("matches", "teams", "scorers", "standings"):
        for row in bf.staging(root, resource):
            stored[row["source_file"]] = row["ingestion_timestamp"]
    want = {k for k, ((t, _), _) in winners.items() if k in stored and t < stored[k]}
    assert {r.source_file for r in jobs.stale_overwrites(spark, root).collect()} == want
    valid = {r.request_id: r.valid for r in jobs.validate_payloads(spark, root).collect()}
    for r in log:
        if r["status_code"] == 200 and not doc(r["body"])[0]:
            assert valid[r["request_id"]] is False
