"""Streaming jobs against batch brute force, and the rating, sketch and model queries."""

import json
import math
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchside.operators import analytics as A
from pitchside.operators import entities as E
from pitchside.operators import ratings as R
from pitchside.sources.tables import read_staging
from pitchside.streaming import responses as S
from tests import brute_force as bf


def log(small_dir):
    rows = pq.read_table(f"{small_dir}/fetch_log.parquet").to_pylist()
    return list({r["request_id"]: r for r in rows}.values())


def one_json(body):
    body = body or ""
    body = body[1:] if body.startswith("﻿") else body
    try:
        return json.loads(body)
    except ValueError:
        return None


def test_stream_staging_upsert_and_restart(spark, small_dir):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{small_dir}/fetch_log.parquet"
    got = {r.source_file: json.loads(r.raw_data) for r in S.stream_staging_upsert(spark, source, state).collect()}
    best = {}
    for r in log(small_dir):
        doc = one_json(r["body"])
        if r["status_code"] != 200 or doc is None or r["resource"] not in ("matches", "teams", "scorers", "standings"):
            continue
        key = f"{r['league']}/{r['season']}/{r['league']}_{r['resource']}_{r['season']}.json"
        body = r["body"][1:] if r["body"].startswith("﻿") else r["body"]
        if key not in best or (r["fetched_at"], body) > best[key][0]:
            best[key] = ((r["fetched_at"], body), doc)
    assert got == {k: v[1] for k, v in best.items()}
    again = {r.source_file: json.loads(r.raw_data) for r in S.stream_staging_upsert(spark, source, state).collect()}
    assert again == got


def test_stream_response_outcomes(spark, small_dir):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{small_dir}/fetch_log.parquet"
    got = {(r.league, r.window_start.replace(tzinfo=None)): (r.responses, r.accepted, r.retried, r.failed)
           for r in S.stream_response_outcomes(spark, source, state).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in log(small_dir):
        hour = r["fetched_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        c = r["status_code"]
        w = want[(r["league"], hour)]
        w[0] += 1
        if c == 200:
            w[1] += 1
        elif c is None or c == 429 or 500 <= c <= 599:
            w[2] += 1
        else:
            w[3] += 1
    assert got == {k: tuple(v) for k, v in want.items()}
    assert S.stream_response_outcomes(spark, source, state).count() == len(want)


def test_stream_live_match_state(spark, small_dir):
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r.match_id: (r.status, r.home_score, r.away_score)
           for r in S.stream_live_match_state(spark, f"{small_dir}/fetch_log.parquet", state).collect()}
    best = {}
    for r in log(small_dir):
        doc = one_json(r["body"])
        if r["status_code"] != 200 or r["resource"] != "matches" or not isinstance(doc, dict):
            continue
        for pos, m in enumerate(bf.arr(doc.get("matches"))):
            m = bf.obj(m)
            mid = bf.as_int(m.get("id"))
            if mid is None:
                continue
            ft = bf.obj(bf.obj(m.get("score")).get("fullTime"))
            key = (r["fetched_at"], r["request_id"], pos)
            if mid not in best or key > best[mid][0]:
                best[mid] = (key, (bf.text(m.get("status")), bf.as_int(ft.get("home")), bf.as_int(ft.get("away"))))
    assert got == {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("stream", [S.stream_response_outcomes, S.stream_live_match_state])
def test_streams_over_several_files_equal_one_batch(spark, data_root, stream):
    small = f"{data_root}/sf0.001/fetch_log.parquet"
    folder, state, whole = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    responses = spark.read.parquet(small)
    third = F.pmod(F.hash("request_id"), F.lit(3)) == 0
    for files, arrived in ((2, ~third), (1, third)):  # one file to a batch; the last arrives after the first run
        responses.where(arrived).repartition(files).write.mode("append").parquet(folder)
        found = stream(spark, folder, state, files_per_trigger=1)
    wanted = stream(spark, small, whole)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect())) and found.count()


@pytest.fixture(scope="module")
def latest(spark, small_dir):
    return E.latest_matches(read_staging(spark, small_dir, "matches"))


def rated(small_dir):
    out = [m for m in bf.latest_matches(small_dir)
           if bf.played(m) and m["home_team_id"] is not None and m["away_team_id"] is not None
           and m["home_team_id"] != m["away_team_id"]]
    return out


def test_elo_matches_sequential_replay(latest, small_dir):
    got = {r.team_id: (r.rating, r.matches) for r in R.elo_ratings(latest).collect()}
    rating, count = {}, defaultdict(int)
    for m in sorted((m for m in rated(small_dir) if m["utc"]), key=lambda m: (m["utc"], m["match_id"])):
        h, a = m["home_team_id"], m["away_team_id"]
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        s = 1.0 if m["home_team_score"] > m["away_team_score"] else 0.5 if m["home_team_score"] == m["away_team_score"] else 0.0
        rating[h], rating[a] = rh + 20 * (s - e), ra + 20 * (e - s)
        count[h] += 1
        count[a] += 1
    assert set(got) == set(rating)
    for t, (r, n) in got.items():
        assert abs(r - rating[t]) < 1e-9 and n == count[t]


def test_power_rank_matches_dense_solution(latest, small_dir):
    got = {r.team_id: (r.power, r.rank) for r in R.team_power_rank(latest).collect()}
    teams = sorted({m["home_team_id"] for m in rated(small_dir)} | {m["away_team_id"] for m in rated(small_dir)})
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for m in rated(small_dir):
        h, a = idx[m["home_team_id"]], idx[m["away_team_id"]]
        if m["home_team_score"] > m["away_team_score"]:
            w[a, h] += 1
        elif m["home_team_score"] < m["away_team_score"]:
            w[h, a] += 1
        else:
            w[h, a] += 0.5
            w[a, h] += 0.5
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.where(out > 0, p / np.where(out > 0, out, 1), 0) @ w
        p = 0.15 / n + 0.85 * (flow + p[out == 0].sum() / n)
    order = sorted(teams, key=lambda t: (-p[idx[t]], t))
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    for rank, t in enumerate(order, 1):
        assert abs(got[t][0] - p[idx[t]]) < 1e-9
        assert got[t][1] == rank


def test_sketches_within_bounds(spark, small_dir, latest):
    st = {r: read_staging(spark, small_dir, r) for r in ("teams", "scorers")}
    membership = E.int_player_team_season(st["teams"], st["scorers"])
    exact = defaultdict(set)
    for r in bf.int_player_team_season(small_dir):
        if r[0] is not None and r[3] is not None:
            exact[r[3]].add(r[0])
    got = {r.competition_id: r.approx_players for r in A.approx_distinct_players(membership).collect()}
    assert set(got) == set(exact)
    for c, players in exact.items():
        assert abs(got[c] - len(players)) <= 0.05 * len(players)
    goals = defaultdict(list)
    for m in bf.latest_matches(small_dir):
        if bf.played(m):
            goals[m["competition_id"]].append(m["home_team_score"] + m["away_team_score"])
    for r in A.goals_per_match_quantiles(latest).collect():
        values = sorted(goals[r.competition_id])
        assert r.played == len(values)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * len(values))
            slack = max(1, int(0.01 * len(values)))
            ranks = [i + 1 for i, g in enumerate(values) if g == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_outcome_model_beats_base_rates(latest, small_dir):
    preds = {r.match_id: (r.p_home, r.p_draw, r.p_away) for r in R.outcome_model(latest).collect()}
    cutoff = "2025-07-01T00:00:00Z"
    train = [m for m in bf.latest_matches(small_dir) if bf.played(m) and m["utc"] and m["utc"] < cutoff
             and m["home_team_id"] is not None and m["away_team_id"] is not None]
    test = [m for m in bf.latest_matches(small_dir) if m["utc"] and m["utc"] >= cutoff
            and m["home_team_id"] is not None and m["away_team_id"] is not None]
    assert set(preds) == {m["match_id"] for m in test}

    def outcome(m):
        return 0 if m["home_team_score"] > m["away_team_score"] else 1 if m["home_team_score"] == m["away_team_score"] else 2
    base = np.bincount([outcome(m) for m in train], minlength=3) / len(train)
    scored = [m for m in test if bf.played(m)]
    model_loss = -np.mean([math.log(preds[m["match_id"]][outcome(m)]) for m in scored])
    base_loss = -np.mean([math.log(base[outcome(m)]) for m in scored])
    for p in preds.values():
        assert all(0 <= x <= 1 for x in p) and abs(sum(p) - 1) < 1e-9
    assert model_loss < base_loss
