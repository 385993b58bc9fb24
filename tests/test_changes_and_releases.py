"""Change logs, repaired builds, releases, incremental loads and the questions on them."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.operators import api_changes, player_matching, repair, team_history, title_race
from pitchside.operators.ingest import validate_payloads
from pitchside.plans import jobs, refresh, release, warehouse
from pitchside.sources.buckets import BucketedTable
from pitchside.sources.tables import FETCH_LOG_SCHEMA, RESOURCES, read_fetch_log


def copy_tables(spark, source, target, **changes):
    """The tables of a folder in another one, with some of them changed."""
    for name in (*(f"{r}_raw" for r in RESOURCES), "fetch_log", "league_config"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        changes.get(name, lambda rows: rows)(df).coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return str(target)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def response(number, body, resource="matches", at="2026-01-01", league="AAA", status=200):
    import datetime
    return (number, league, 2026, resource, status, None, None, body, datetime.datetime.fromisoformat(at))


def accepted_bodies(log):
    seen = {}
    for r in log.where("status_code = 200 and body is not null").collect():
        try:
            seen[r.request_id] = (r, json.loads(r.body.removeprefix("﻿")))
        except ValueError:
            pass
    return list(seen.values())


# ---------------------------------------------------------------- changes between responses

@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_match_changes_equal_plain_version(spark, data_root, tables):
    log = read_fetch_log(spark, os.path.join(data_root, tables))
    versions = defaultdict(list)
    for r, doc in accepted_bodies(log):
        found = {}
        if r.resource == "matches" and isinstance(doc, dict) and isinstance(doc.get("matches"), list):
            for m in doc["matches"]:
                if m.get("id") is not None:
                    found[int(m["id"])] = m
        for match, m in found.items():
            versions[match, r.league, r.season].append((r.fetched_at, r.request_id, m))

    def fields(m):
        number = lambda x: None if x is None else str(int(x))
        score, full = m.get("score") or {}, (m.get("score") or {}).get("fullTime") or {}
        return {"match_datetime": m.get("utcDate"), "match_status": m.get("status"), "match_matchday": number(m.get("matchday")),
                "home_team_id": number((m.get("homeTeam") or {}).get("id")), "away_team_id": number((m.get("awayTeam") or {}).get("id")),
                "home_team_score": number(full.get("home")), "away_team_score": number(full.get("away")),
                "match_result": score.get("winner")}

    wanted = Counter()
    for (match, league, season), seen in versions.items():
        seen.sort(key=lambda v: v[:2])
        for (_, _, old), (at, request, new) in zip(seen, seen[1:]):
            old, new = fields(old), fields(new)
            wanted.update((match, f, request, league, season, at, old[f], new[f]) for f in new if old[f] != new[f])
    assert rows_of(api_changes.match_change_log(log)) == wanted and wanted


def test_match_changes_of_late_and_repeated_responses(spark):
    def body(status, score=None):
        return json.dumps({"matches": [{"id": "7", "status": "OLD"}, {"id": 7, "status": status, "score": {"fullTime": {"home": score}}}]})
    rows = [response(3, body("FINISHED", 2), at="2026-01-03"), response(1, body("TIMED")), response(1, body("TIMED")),
            response(2, "﻿" + body("IN_PLAY", 1), at="2026-01-02"), response(4, "{bad", at="2026-01-04"),
            response(5, body("TIMED"), at="2026-01-02", league="BBB"), response(6, '{"matches": null}')]
    found = api_changes.match_change_log(spark.createDataFrame(rows, FETCH_LOG_SCHEMA))
    assert rows_of(found.select("field", "request_id", "old_value", "new_value")) == Counter([
        ("match_status", 2, "TIMED", "IN_PLAY"), ("home_team_score", 2, None, "1"),
        ("match_status", 3, "IN_PLAY", "FINISHED"), ("home_team_score", 3, "1", "2")])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_schema_drift_equals_plain_version(spark, data_root, tables):
    log = read_fetch_log(spark, os.path.join(data_root, tables))
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}

    def walk(value, path="$"):
        yield path, names[type(value)]
        for key, inner in value.items() if isinstance(value, dict) else ():
            yield from walk(inner, f"{path}.{key}")
        for inner in value if isinstance(value, list) else ():
            yield from walk(inner, f"{path}[]")

    seen = defaultdict(list)
    bodies = accepted_bodies(log)
    for r, doc in bodies:
        for found in set(walk(doc)):
            seen[r.resource, *found].append(r.fetched_at)
    found = api_changes.schema_drift(log)
    assert rows_of(found) == Counter((*k, len(at), min(at), max(at)) for k, at in seen.items())
    assert found.where("path = '$'").agg(F.sum("responses")).first()[0] == len(bodies)


def test_few_bodies_at_a_time_are_reduced_to_shapes(spark):
    found = api_changes.schema_drift(spark.createDataFrame([response(1, '{"a": [1, "x"]}')], FETCH_LOG_SCHEMA))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Arrow" not in plan and plan.count("BatchEvalPython") == 1
    assert {(r.path, r.value_type) for r in found.collect()} == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "number"), ("$.a[]", "string")}


def test_valid_json_is_accepted_at_any_size(spark):
    long = F.concat(F.lit("[1"), F.repeat(F.lit(",1"), 25_000_000), F.lit("]"))
    log = spark.createDataFrame([response(1, "")], FETCH_LOG_SCHEMA).withColumn("body", long)
    assert validate_payloads(log).select("valid").first()[0]
    assert not validate_payloads(log.withColumn("body", F.concat(long, F.lit("]")))).select("valid").first()[0]


# ---------------------------------------------------------------- repair and release

def test_repaired_warehouse(spark, odd_dir):
    found = {r.table_name: r for r in release.repair_warehouse(spark, odd_dir).collect()}
    root = release.job_dir(spark, "repaired_warehouse", odd_dir)
    assert list(found) and set(found) == set(warehouse.BUILD_ORDER)
    report = spark.read.parquet(f"{root}/reports/quality_report")
    assert report.count() == 88 and report.where("not passed").count() == 0
    removed = spark.read.parquet(f"{root}/reports/quarantine")
    assert rows_of(removed.groupBy("table_name").count()) == Counter(
        (n, r.quarantined) for n, r in found.items() if r.quarantined)
    assert found["fct_team_matches"].row_count == 2 * found["fct_matches"].row_count
    # Of a repeated match id, the row of the newest file stays.
    kept = spark.read.parquet(f"{root}/intermediate/int_matches")
    rows = repair.entity_rows_with_origin("int_matches", jobs._staging(spark, odd_dir)).where(
        "match_id is not null and competition_id is not null and season_id is not null"
        " and coalesce(match_result in ('HOME_TEAM', 'AWAY_TEAM', 'DRAW'), true)")
    newest = {}
    for r in rows.collect():
        if r.match_id not in newest or tuple(r._newest) > tuple(newest[r.match_id]._newest):
            newest[r.match_id] = r
    assert rows_of(kept) == Counter(tuple(r)[:-1] for r in newest.values())


def test_release_is_published_as_a_whole(spark, data_root, tmp_path):
    folder = copy_tables(spark, f"{data_root}/sf0.001", tmp_path, fetch_log=lambda log: log.limit(0))
    changes = release.publish_release(spark, folder)
    assert changes.count() == 19 and changes.where("rows_added + rows_removed > 0").count() == 0
    releases = release.Releases(spark, release.job_dir(spark, "releases", folder))
    shown = releases.current()
    hidden = releases.build(jobs.read_all_staging(spark, f"{data_root}/sf0.001"))
    assert releases.current() == shown != hidden
    releases.publish(hidden)
    assert releases.current() == hidden
    assert releases.table("dim_teams", shown).count() == releases.table("dim_teams").count()


def test_table_changes_count_repeated_rows(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "d")], "id int, name string")
    assert tuple(release.table_changes("t", old, new).first()) == ("t", 4, 4, 2, 2)


def test_compared_rows_are_moved_as_digests(spark):
    old = spark.createDataFrame([(1, "a", None), (2, None, "a")], "id int, name string, code string")
    new = spark.createDataFrame([(1, None, "a"), (2, None, "a")], "id int, name string, code string")
    changes = release.table_changes("t", old, new)
    moved = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines()
             if "hashpartitioning" in line]
    assert moved and not any("name" in line for line in moved)
    assert tuple(changes.first()) == ("t", 2, 2, 1, 1)


def test_only_rows_that_share_a_key_are_compared(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (2, "c", 2), (3, None, 1)],
                                 f"player_id int, player_name string, {repair.NEWEST} int")
    judged = repair.judge_alone("int_players", rows)
    single, several = repair.split_by_repeats("int_players", judged, repair.repeated_keys("int_players", judged))
    assert [r.player_id for r in single.collect()] == [1]
    assert {(r.player_name, r.broken_check) for r in repair.keep_newest("int_players", several).collect()} == {
        ("b", "unique:player_id"), ("c", None)}


def test_fact_grain(spark, odd_dir):
    found = jobs.check_fact_grain(spark, odd_dir)
    facts = jobs._built(spark, odd_dir, "", ["fct_team_matches"])["fct_team_matches"]
    times = Counter((r.match_key, r.home_away) for r in facts.select("match_key", "home_away").collect())
    assert rows_of(found.where("table_name = 'fct_team_matches'").select("c1", "c2", "n_records")) == Counter(
        (*k, n) for k, n in times.items() if n > 1)


# ---------------------------------------------------------------- loads that touch little

def test_a_load_rewrites_only_touched_buckets(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id", "id string, v int", 16)
    put = lambda rows: spark.createDataFrame(rows, "id string, v int")
    merge = lambda old, new: old.join(new, "id", "left_anti").unionByName(new)
    table.load(put([(str(i), 0) for i in range(200)]), merge)
    before = table.folders()
    table.load(put([("7", 1), ("new", 1)]), merge)
    after = table.folders()
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 2
    assert rows_of(table.current()) == Counter([*((str(i), int(i == 7)) for i in range(200)), ("new", 1)])
    assert table.load(put([]), merge).count() == 201 and table.folders() == after


def test_incremental_refresh_equals_rebuild_after_changes(spark, data_root, tmp_path):
    source, folder = f"{data_root}/sf0.001", tmp_path / "kept"
    rename = lambda df: df.withColumn("raw_data", F.regexp_replace("raw_data", r'("name": ?"[^"]*) FC"', '$1 United"'))
    files = sorted(r[0] for r in spark.read.parquet(f"{source}/matches_raw.parquet").select("source_file").collect())
    finish = lambda df: df.withColumn("raw_data", F.when(
        F.col("source_file") == files[1], F.regexp_replace("raw_data", "SCHEDULED|TIMED", "POSTPONED")).otherwise(F.col("raw_data")))
    for step, changes in enumerate([{}, {"matches_raw": lambda df: df.where(F.col("source_file") != files[0])},
                                    {"matches_raw": finish}, {"teams_raw": rename}]):
        copy_tables(spark, source, folder, **changes)
        fresh = copy_tables(spark, source, tmp_path / f"fresh{step}", **changes)
        found = rows_of(refresh.incremental_refresh(spark, str(folder)))
        tables = warehouse.WarehouseTables(spark, refresh.staging_after_ingest(spark, fresh))
        assert found == rows_of(tables["fct_team_matches"]), step


# ---------------------------------------------------------------- questions

def test_team_details_at_kick_off_equal_plain_version(spark):
    def document(name, venue):
        return json.dumps({"teams": [{"id": 1, "name": name, "venue": venue}, {"id": None, "name": "x"}]})
    versions = [("a", "2026-01-01", document("Old", "A")), ("a", "2026-02-01", document("Old", "A")),
                ("b", "2026-03-01", document("New", "A")), ("a", "2026-03-01", document("Lost", "A")), ("a", "2026-05-01", document("New", None))]
    periods = team_history.team_periods(spark.createDataFrame(versions, "source_file string, valid_from string, raw_data string")
                                        .withColumn("valid_from", F.to_timestamp("valid_from")))
    assert periods.count() == 3
    kicks = [(1, "2025-01-01"), (2, None), (3, "2026-02-15"), (4, "2026-03-01"), (5, "2026-04-30"), (6, "2027-01-01")]
    matches = spark.createDataFrame([(m, at, 1, 2 if m < 6 else None) for m, at in kicks],
                                    "match_id int, match_datetime string, home_team_id int, away_team_id int").withColumn(
        "match_datetime", F.to_timestamp("match_datetime"))
    found = {(r.match_id, r.home_away): (r.team_name, r.team_venue) for r in
             team_history.team_matches_as_of(matches, periods).collect()}
    home = {1: ("Old", "A"), 2: ("Old", "A"), 3: ("Old", "A"), 4: ("New", "A"), 5: ("New", "A"), 6: ("New", None)}
    assert found == {**{(m, "Home"): d for m, d in home.items()}, **{(m, "Away"): (None, None) for m in range(1, 6)}}


def test_players_of_another_feed(spark):
    # Made-up players; the last two can't be told apart by an initial.
    players = spark.createDataFrame([(1, "Jane Ann Doe", "1990-01-01"), (2, "Åse Groß", "1990-01-01"), (3, "John Smith", "1991-01-01"),
                                     (4, "Jack Smith", "1991-01-01"), (5, "No Date", None)], "player_id int, player_name string, birth_date string")
    feed = [("DOE, JANE ANN", "1990-01-01", 1), ("J. Ann Doe", "1990-01-01", 1), ("ÅSE GROSS", "1990-01-01", 2), ("Jane Ann De", "1990-01-01", 1),
            ("J. Smith", "1991-01-01", None), ("John Smth", "1991-01-01", 3), ("Jane Ann Doe", "1999-01-01", None), ("No Date", None, None), (None, "1990-01-01", None)]
    found = player_matching.match_players(spark.createDataFrame(
        [(i, n, b) for i, (n, b, _) in enumerate(feed)], "feed_id long, feed_name string, birth_date string"), players)
    assert {r.feed_id: r.matched_player_id for r in found.collect()} == {i: p for i, (*_, p) in enumerate(feed)}


def test_title_race_equals_exact_chances(spark):
    schema = ("match_id int, competition_id int, season_id int, match_stage string, match_status string, home_team_id int,"
              " away_team_id int, home_team_score int, away_team_score int")
    played = [(1, 1, 1, "REGULAR_SEASON", "FINISHED", 1, 2, 2, 0), (2, 1, 1, "REGULAR_SEASON", "FINISHED", 2, 3, 1, 1)]
    left = [(3, 1, 1, "REGULAR_SEASON", "TIMED", 3, 1, None, None), (4, 1, 1, "REGULAR_SEASON", "SCHEDULED", 2, 3, None, None)]
    over = [(5, 1, 2, "REGULAR_SEASON", "FINISHED", 1, 2, 2, 0), (6, 1, 3, "REGULAR_SEASON", "TIMED", 1, 2, None, None)]
    found = {r.team_id: r for r in title_race.title_race(spark.createDataFrame(played + left + over, schema)).collect()}
    # Half of the matches end at home, half are drawn: team 1 has 3 points, 2 and 3 have 1 each.
    chances = Counter()
    for a in ("home", "draw"):
        for b in ("home", "draw"):
            points = {1: 3 + (a == "draw"), 2: 1 + (3 if b == "home" else 1), 3: 1 + (3 if a == "home" else 1) + (b == "draw")}
            first = [t for t, p in points.items() if p == max(points.values())]
            chances.update({t: 0.25 / len(first) for t in first})
    assert {t: (r.points, r.remaining) for t, r in found.items()} == {1: (3, 1), 2: (1, 1), 3: (1, 2)}
    assert sum(r.p_first for r in found.values()) == pytest.approx(1)
    for team, r in found.items():
        assert r.p_first == pytest.approx(chances[team], abs=0.02)
