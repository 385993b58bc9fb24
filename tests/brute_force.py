"""A plain-Python model of the flattening rules, used as a brute-force check.

It reads the staging rows with pyarrow and walks the JSON with the json
module, one document at a time, and is only meant for small table sets.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq


def as_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str):
        try:
            n = int(v.strip())
        except ValueError:
            return None
        return n if -2**31 <= n < 2**31 else None
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v)


def obj(v):
    return v if isinstance(v, dict) else {}


def arr(v):
    return v if isinstance(v, list) else []


def staging(root, resource):
    return pq.read_table(f"{root}/{resource}_raw.parquet").to_pylist()


def docs(root, resource):
    for row in staging(root, resource):
        yield row, json.loads(row["raw_data"])


def int_matches(root, with_source=False):
    out = []
    for row, d in docs(root, "matches"):
        for pos, m in enumerate(arr(d.get("matches"))):
            m = obj(m)
            score = obj(m.get("score"))
            ft = obj(score.get("fullTime"))
            home, away = as_int(obj(m.get("homeTeam")).get("id")), as_int(obj(m.get("awayTeam")).get("id"))
            winner = text(score.get("winner"))
            r = dict(
                competition_id=as_int(obj(m.get("competition")).get("id")),
                season_id=as_int(obj(m.get("season")).get("id")),
                match_id=as_int(m.get("id")), utc=text(m.get("utcDate")),
                match_status=text(m.get("status")), match_matchday=as_int(m.get("matchday")),
                match_stage=text(m.get("stage")), match_group=text(m.get("group")),
                home_team_id=home, away_team_id=away, match_result=winner,
                winner_team_id=home if winner == "HOME_TEAM" else (away if winner == "AWAY_TEAM" else None),
                duration=text(score.get("duration")),
                home_team_score=as_int(ft.get("home")), away_team_score=as_int(ft.get("away")))
            if with_source:
                r.update(source_file=row["source_file"], ts=row["ingestion_timestamp"], pos=pos)
            out.append(r)
    return out


def latest_matches(root):
    best = {}
    for r in int_matches(root, with_source=True):
        if r["match_id"] is None:
            continue
        k = (r["ts"], r["source_file"], r["pos"])
        if r["match_id"] not in best or k > best[r["match_id"]][0]:
            best[r["match_id"]] = (k, r)
    return [v[1] for v in best.values()]


def played(r):
    return (r["match_status"] == "FINISHED" and r["home_team_score"] is not None
            and r["away_team_score"] is not None)


def int_teams(root):
    rows = set()
    for _, d in docs(root, "teams"):
        for t in arr(d.get("teams")):
            t = obj(t)
            area = obj(t.get("area"))
            rows.add((as_int(t.get("id")), as_int(area.get("id")), text(area.get("name")),
                      text(area.get("code")), text(area.get("flag")), text(t.get("name")),
                      text(t.get("shortName")), text(t.get("tla")), text(t.get("crest")),
                      text(t.get("address")), text(t.get("website")), text(t.get("founded")),
                      text(t.get("clubColors")), text(t.get("venue"))))
    return rows


def _squads(root):
    for _, d in docs(root, "teams"):
        comp, season = as_int(obj(d.get("competition")).get("id")), as_int(obj(d.get("season")).get("id"))
        for t in arr(d.get("teams")):
            t = obj(t)
            for s in arr(t.get("squad")):
                yield comp, season, as_int(t.get("id")), obj(s)


def _scorers(root):
    for _, d in docs(root, "scorers"):
        comp, season = as_int(obj(d.get("competition")).get("id")), as_int(obj(d.get("season")).get("id"))
        for s in arr(d.get("scorers")):
            yield comp, season, text(obj(d.get("filters")).get("season")), obj(s)


def scorer_name(p):
    return (text(p.get("firstName")) or "") + " " + (text(p.get("lastName")) or "")


def int_players(root):
    squad = {(as_int(s.get("id")), text(s.get("name")), text(s.get("dateOfBirth")),
              text(s.get("nationality"))) for _, _, _, s in _squads(root)}
    ids = {r[0] for r in squad if r[0] is not None}
    out = set(squad)
    for _, _, _, s in _scorers(root):
        p = obj(s.get("player"))
        pid = as_int(p.get("id"))
        if pid is None or pid not in ids:
            out.add((pid, scorer_name(p), text(p.get("dateOfBirth")), text(p.get("nationality"))))
    return out


def int_player_team_season(root):
    squad = {(as_int(s.get("id")), team, season, comp, text(s.get("position")))
             for comp, season, team, s in _squads(root)}
    scor = set()
    for comp, season, _, s in _scorers(root):
        p = obj(s.get("player"))
        scor.add((as_int(p.get("id")), as_int(obj(s.get("team")).get("id")), season, comp,
                  text(p.get("section")), text(p.get("position")), as_int(p.get("shirtNumber"))))
    keys = {r[:4] for r in squad} | {r[:4] for r in scor}
    by_sq, by_sc = defaultdict(list), defaultdict(list)
    for r in squad:
        if None not in r[:4]:
            by_sq[r[:4]].append(r)
    for r in scor:
        if None not in r[:4]:
            by_sc[r[:4]].append(r)
    out = []
    for k in keys:
        sq, sc = by_sq.get(k, [None]), by_sc.get(k, [None])
        for a in sq:
            for b in sc:
                source = ("both" if a and b else "squad" if a else "scorers" if b else None)
                out.append((*k, b[4] if b else None, (a[4] if a else None) or (b[5] if b else None),
                            b[6] if b else None, source))
    return out


def int_scorers(root):
    out = []
    for comp, season, _, s in _scorers(root):
        p = obj(s.get("player"))
        out.append((as_int(p.get("id")), as_int(obj(s.get("team")).get("id")), season, comp,
                    as_int(s.get("playedMatches")), as_int(s.get("goals")), as_int(s.get("assists")),
                    as_int(s.get("penalties"))))
    return out


def int_standings(root):
    out = []
    for _, d in docs(root, "standings"):
        comp, season = as_int(obj(d.get("competition")).get("id")), as_int(obj(d.get("season")).get("id"))
        for b in arr(d.get("standings")):
            b = obj(b)
            for t in arr(b.get("table")):
                t = obj(t)
                out.append((as_int(obj(t.get("team")).get("id")), comp, season, text(b.get("stage")),
                            text(b.get("type")), as_int(t.get("position")), as_int(t.get("playedGames")),
                            text(t.get("form")), as_int(t.get("won")), as_int(t.get("draw")),
                            as_int(t.get("lost")), as_int(t.get("points")), as_int(t.get("goalsFor")),
                            as_int(t.get("goalsAgainst")), as_int(t.get("goalDifference"))))
    return out


def int_referees(root):
    out = []
    for _, d in docs(root, "matches"):
        for m in arr(d.get("matches")):
            m = obj(m)
            for r in arr(m.get("referees")):
                r = obj(r)
                out.append((as_int(m.get("id")), as_int(r.get("id")), text(r.get("name")),
                            text(r.get("nationality"))))
    return out
