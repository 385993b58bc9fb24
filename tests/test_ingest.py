"""Response triage, validation, selection of the newest document, and upserts."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq

from pitchside.operators import ingest as I
from pitchside.plans import loading
from pitchside.sources.bronze import read_objects, write_objects
from pitchside.sources.tables import FETCH_LOG_SCHEMA

T0 = dt.datetime(2026, 3, 1, 6, 0, tzinfo=dt.timezone.utc)


def log_rows(spark, rows):
    """Response-log rows; all bodies and codes are made up for the tests."""
    full = []
    for i, r in enumerate(rows):
        base = dict(request_id=i, league="XL", season=2026, resource="matches", status_code=200,
                    error=None, reset_seconds=None, body='{"matches": []}',
                    fetched_at=T0 + dt.timedelta(hours=i))
        base.update(r)
        full.append(tuple(base[f.name] for f in FETCH_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, FETCH_LOG_SCHEMA)


def test_triage_statuses(spark):
    codes = [200, 204, 400, 401, 403, 404, 429, 500, 599, 600, None, 301, 418]
    df = log_rows(spark, [dict(status_code=c, error="timeout" if c is None else None,
                               reset_seconds="30" if c == 429 else None, body="x" * 600)
                          for c in codes])
    got = {r.status_code: (r.decision, r.detail) for r in I.triage_responses(df).collect()}
    assert got[200] == ("accept", None)
    for c in (204, 400, 401, 403, 404, 600, 301, 418):
        assert got[c] == ("fail", "x" * 500)
    assert got[429] == ("retry", "30") and got[500][0] == got[599][0] == "retry"
    assert got[None] == ("retry", "timeout")


def test_repeated_rows_count_once(spark):
    df = log_rows(spark, [dict(request_id=1), dict(request_id=1), dict(request_id=2)])
    assert I.triage_responses(df).count() == 2


def test_validate_payloads(spark):
    bodies = ['{"matches": []}', '{bad', '', '﻿{"matches": []}', '{"matches": null}',
              '{"matches": [{"id": 1, "referees": null}]}', '{"matches": [{"id": 1}]}',
              '{"a": 1} trailing', '{"matches": {"id": 1}}']
    df = log_rows(spark, [dict(body=b) for b in bodies])
    got = [(r.valid, r.reason) for r in I.validate_payloads(df).orderBy("request_id").collect()]
    assert got == [(True, None), (False, "invalid_json"), (False, "invalid_json"), (True, None),
                   (False, "wrong_shape"), (False, "wrong_shape"), (True, None),
                   (False, "invalid_json"), (False, "wrong_shape")]


def test_newest_accepted_document_wins(spark):
    df = log_rows(spark, [
        dict(request_id=1, body='{"v": 1}', fetched_at=T0),
        dict(request_id=2, body='{"v": 3}', fetched_at=T0 + dt.timedelta(hours=2)),
        dict(request_id=3, body='{"v": 2}', fetched_at=T0 + dt.timedelta(hours=1)),
        dict(request_id=4, body='{bad', fetched_at=T0 + dt.timedelta(hours=5)),
        dict(request_id=5, body='{"v": 9}', status_code=429, fetched_at=T0 + dt.timedelta(hours=6)),
        dict(request_id=6, body='{"v": 8}', resource="Matches", fetched_at=T0 + dt.timedelta(hours=7)),
    ])
    rows = I.incoming_staging_rows(df, "matches").collect()
    assert [(r.source_file, json.loads(r.raw_data)) for r in rows] == [
        ("XL/2026/XL_matches_2026.json", {"v": 3})]
    bronze = {r.key: r.resource for r in I.land_bronze(df).collect()}
    assert bronze == {"XL/2026/XL_matches_2026.json": "matches", "XL/2026/XL_Matches_2026.json": "Matches"}
    routed = {r.resource: (r.target_table, r.rejected) for r in I.route_resources(I.land_bronze(df)).collect()}
    assert routed == {"matches": ("matches_raw", False), "Matches": (None, True)}


def test_upsert_is_idempotent(spark):
    existing = spark.createDataFrame(
        [("A/2026/A_matches_2026.json", T0, '{"old": 1}'), ("B/2026/B_matches_2026.json", T0, '{"b": 1}')],
        "source_file string, ingestion_timestamp timestamp, raw_data string")
    incoming = spark.createDataFrame([("A/2026/A_matches_2026.json", '{"new": 1}'),
                                      ("C/2026/C_matches_2026.json", '{"c": 1}')],
                                     "source_file string, raw_data string")
    load = I.F.to_timestamp(I.F.lit("2026-06-01 00:00:00"))
    once = I.upsert_staging(existing, incoming, load)
    twice = I.upsert_staging(once, incoming, I.F.to_timestamp(I.F.lit("2026-07-01 00:00:00")))
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    assert [r[2] for r in a if r[0].startswith("A")] == ['{"new": 1}']
    assert len(a) == 3


def test_request_manifest_and_config_audit(spark):
    cfg = spark.createDataFrame(
        [("XL", [2024, 2024], True, T0), ("YL", None, False, T0), ("ZL", [], True, T0)],
        "league string, seasons array<int>, enabled boolean, added_at timestamp")
    rows = I.request_manifest(cfg, "2026-03-01").collect()
    assert {(r.league, r.resource, r.season) for r in rows} == {
        (lg, res, 2026) for lg in ("XL", "ZL") for res in ("matches", "teams", "scorers", "standings")}
    assert {r.source_file for r in rows if r.league == "XL" and r.resource == "teams"} == {"XL/2026/XL_teams_2026.json"}
    log = log_rows(spark, [dict(league="YL"), dict(league="QQ"), dict(league="XL")])
    got = {(r.league, r.issue, r.n_rows) for r in I.config_audit(cfg, log).collect()}
    assert got == {("XL", "repeated_season", 1), ("YL", "no_seasons", 1), ("ZL", "no_seasons", 0),
                   ("YL", "disabled_requested", 1), ("QQ", "not_configured", 1)}


def test_bronze_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([("XL/2026/XL_matches_2026.json", '{"m": 1}'),
                                  ("XL/2026/XL_head2head_2026.json", '{"h": 2}')], "key string, document string")
    assert write_objects(docs, root).count() == 2
    os.makedirs(f"{root}/stray", exist_ok=True)
    with open(f"{root}/stray/notes.json", "w") as f:
        f.write("{}")
    parsed, unparsed = read_objects(spark, root)
    got = {(r.source_file, r.league, r.season, r.resource, r.raw_data) for r in parsed.collect()}
    assert got == {("XL/2026/XL_matches_2026.json", "XL", 2026, "matches", '{"m": 1}'),
                   ("XL/2026/XL_head2head_2026.json", "XL", 2026, "head2head", '{"h": 2}')}
    assert [r.source_file for r in unparsed.collect()] == ["stray/notes.json"]


def test_ingest_job_matches_brute_force_and_reruns(spark, small_dir):
    first = {r.source_file: (r.resource, r.raw_data, r.ingestion_timestamp)
             for r in loading.ingest_responses(spark, small_dir).collect()}
    log = pq.read_table(f"{small_dir}/fetch_log.parquet").to_pylist()
    best = {}
    for r in {row["request_id"]: row for row in log}.values():
        body = r["body"] or ""
        body = body[1:] if body.startswith("﻿") else body
        try:
            json.loads(body)
        except ValueError:
            continue
        if r["status_code"] != 200 or r["resource"] not in ("matches", "teams", "scorers", "standings"):
            continue
        key = f"{r['league']}/{r['season']}/{r['league']}_{r['resource']}_{r['season']}.json"
        if key not in best or (r["fetched_at"], body) > best[key][0]:
            best[key] = ((r["fetched_at"], body), body)
    for key, (_, body) in best.items():
        assert json.loads(first[key][1]) == json.loads(body)
    staged = sum(pq.read_metadata(f"{small_dir}/{r}_raw.parquet").num_rows
                 for r in ("matches", "teams", "scorers", "standings"))
    assert len(first) >= staged
    second = {r.source_file: (r.resource, r.raw_data, r.ingestion_timestamp)
              for r in loading.ingest_responses(spark, small_dir).collect()}
    assert second == first
