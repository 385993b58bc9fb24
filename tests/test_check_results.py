"""Failing checks by staging document, and what a load checks again."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from pitchside.plans import check_results, warehouse
from pitchside.operators.quality import quality_report
from pitchside.session import job_dir
from pitchside.sources.tables import RESOURCES, STAGING_SCHEMA, read_all_staging
from tests.test_changes_and_releases import copy_tables, rows_of

CHECK = ("table_name", "check_type", "check_columns")


def write_staging(spark, folder, **documents):
    """Staging tables of (file name, document) pairs."""
    import datetime
    loaded = datetime.datetime(2026, 1, 1)
    for resource in RESOURCES:
        rows = [(name, loaded, json.dumps(doc)) for name, doc in documents.get(resource, [])]
        spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{resource}_raw.parquet")
    return str(folder)


def header(**more):
    return {"competition": {"id": 1, "name": "Cup"}, "season": {"id": 5}, "filters": {"season": "2025"}, **more}


def test_failures_are_traced_to_documents(spark, tmp_path):
    # Made-up teams, players and matches.
    squad = [{"id": 7, "name": "Ann"}, {"id": None, "name": "Bea"}]
    teams = [("t1", header(teams=[{"id": 1, "name": "A", "squad": squad}, {"id": 2, "name": "B"}])),
             ("t2", header(teams=[{"id": 1, "name": "A"}, {"id": 2, "name": "B new"}])),
             ("t3", header(teams=[{"id": 1, "name": "A"}]))]
    match = lambda number, home, **more: {"id": number, "competition": {"id": 1}, "season": {"id": 5}, "utcDate": "2025-05-01T15:00:00Z",
                                          "homeTeam": {"id": home}, "awayTeam": {"id": 1}, **more}
    matches = [("m1", {"matches": [match(10, 1), match(11, 1, score={"winner": "NOBODY"})]}),
               ("m2", {"matches": [match(10, 1), match(12, 2), match(13, 99)]})]
    scorers = [("s1", header(scorers=[{"player": {"id": None, "firstName": "Cat"}, "team": {"id": 1}, "playedMatches": 1, "goals": -1}]))]
    folder = write_staging(spark, tmp_path, teams=teams, matches=matches, scorers=scorers)
    found = {tuple(r)[:-1]: r.failing_rows for r in check_results.failed_check_sources(spark, folder).collect()}
    of = lambda *check: {k[3:]: n for k, n in found.items() if k[:3] == check}

    # Team 2 has two names, from two documents; team 1 is the same row in all three.
    assert of("int_teams", "unique", "team_id") == {("teams", "t1"): 1, ("teams", "t2"): 1}
    assert of("int_players", "not_null", "player_id") == {("teams", "t1"): 1, ("scorers", "s1"): 1}
    # A membership without a player id comes from the squad and the scorer entry alike.
    assert of("int_player_team_season", "not_null", "player_id") == {("teams", "t1"): 1, ("scorers", "s1"): 1}
    assert of("int_matches", "unique", "match_id") == {("matches", "m1"): 1, ("matches", "m2"): 1}
    assert of("int_matches", "accepted_values", "match_result") == {("matches", "m1"): 1}
    # Looking up team 2 finds two rows, which repeats its match.
    assert of("fct_matches", "unique", "match_id") == {("matches", "m1"): 1, ("matches", "m2"): 3}
    assert of("fct_matches", "not_null", "home_team_key") == {("matches", "m2"): 1}
    assert of("fct_scorers", "not_null", "player_key") == {("scorers", "s1"): 1}


def test_failing_checks_are_those_of_the_report(spark, odd_dir):
    found = check_results.failed_check_sources(spark, odd_dir)
    assert found.count() == found.select(*CHECK, "resource", "source_file").distinct().count()
    tables = warehouse.build_all(spark, read_all_staging(spark, odd_dir), job_dir(spark, "report", odd_dir))
    report = quality_report(tables).where("not passed").collect()
    totals = {tuple(r)[:3]: r.n for r in found.groupBy(*CHECK).agg(F.sum("failing_rows").alias("n")).collect()}
    assert set(totals) == {tuple(r)[:3] for r in report} and report
    for r in report:
        if r.table_name.startswith("fct_") and r.check_type in ("not_null", "expression"):
            assert totals[tuple(r)[:3]] == r.failures  # each fact row has one document


def test_a_load_checks_only_what_it_can_change(spark, data_root, tmp_path):
    source, folder = f"{data_root}/sf0.001", tmp_path / "kept"
    store = job_dir(spark, "check_results", str(folder))

    def checked():
        return Counter(name for name in os.listdir(f"{store}/results") for _ in os.listdir(f"{store}/results/{name}"))

    first = spark.read.parquet(f"{source}/matches_raw.parquet").agg(F.min("source_file")).first()[0]
    withdraw = {"matches_raw": lambda df: df.where(F.col("source_file") != first)}
    # Other venues change no key, so no fact is checked again.
    move = {"teams_raw": lambda df: df.withColumn("raw_data", F.regexp_replace("raw_data", '("venue": ?)"', '$1"New '))}
    before = Counter()
    for changes, again in [
            ({}, set(check_results.ROWS_FROM)), (withdraw, {"int_matches", "int_referees", "fct_matches"}),
            (withdraw | move, {"int_teams", "dim_teams", "int_players", "dim_players", "int_player_team_season",
                               "bridge_player_team_season"})]:
        copy_tables(spark, source, folder, **changes)
        found = rows_of(check_results.failed_check_sources(spark, str(folder)))
        assert set(checked() - before) == again
        before = checked()
    fresh = copy_tables(spark, source, tmp_path / "fresh", **withdraw, **move)
    assert found == rows_of(check_results.failed_check_sources(spark, fresh))
