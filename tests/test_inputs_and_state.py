"""Whole JSON values, job state that follows its input, and results with missing keys."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from pitchside import session
from pitchside.functions.json import is_one_json_value
from pitchside.operators import analytics, failure_sources, ingest, ratings
from pitchside.plans import jobs, loading
from pitchside.sources import buckets
from pitchside.sources.bronze import write_objects

MATCH = ("match_id int, competition_id int, season_id int, home_team_id int, away_team_id int, "
         "home_team_score int, away_team_score int, match_status string, match_datetime timestamp")


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (" [1, 2]\n", True), ("200", True), ('"x"', True), ("null", True),
    ('{"a":1}{"b":2}', False), ('{"a":1}}', False), ("200 OK", False), ("[1] [2]", False),
    ("1 2", False), ("null x", False), ("1,2", False), ("", False), ("{bad", False), (None, False)])
def test_one_json_value(spark, text, whole):
    frame = spark.createDataFrame([(text,)], "text string")
    assert frame.select(is_one_json_value(F.col("text"))).first()[0] is whole


def test_long_chain_of_teams_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(250)], "src int, dst int")
    assert {r.component for r in ratings.team_components(chain).collect()} == {0}


def matches(spark):
    rows = [(i, None if i % 2 else 1, None, 1, 2, i % 3, 1, "FINISHED", dt.datetime(2025, 1, i + 1))
            for i in range(8)]
    return spark.createDataFrame(rows, MATCH)


def test_form_and_balance_of_matches_without_a_season(spark):
    form = analytics.recent_form(matches(spark)).collect()
    assert sorted((r.competition_id or 0, r.team_id, r.played, len(r.form.split(","))) for r in form) == [
        (0, 1, 4, 4), (0, 2, 4, 4), (1, 1, 4, 4), (1, 2, 4, 4)]
    balance = analytics.competitive_balance(matches(spark)).collect()
    assert [r.teams for r in balance] == [2, 2]


def test_state_follows_the_input(spark, data_root, tmp_path):
    first, second = tmp_path / "first", tmp_path / "second"
    shutil.copytree(f"{data_root}/sf0.001", first)
    shutil.copytree(f"{data_root}/odd", second)
    live = tmp_path / "live"
    live.mkdir()

    def use(tables):
        for name in ("matches_raw", "teams_raw", "scorers_raw", "standings_raw", "fetch_log"):
            target = live / f"{name}.parquet"
            target.chmod(0o644) if target.exists() else None
            shutil.copy2(tables / f"{name}.parquet", target)

    def results(folder):
        return (jobs.check_unique(spark, folder).toPandas().astype(str).values.tolist(),
                loading.route_resources(spark, folder).count(),
                loading.upsert_staging(spark, folder).count())

    expected = {t: results(str(t)) for t in (first, second)}
    for tables in (first, second, first):
        use(tables)
        spark.catalog.clearCache()
        got = results(str(live))
        assert (sorted(got[0]), *got[1:]) == (sorted(expected[tables][0]), *expected[tables][1:])


def test_component_labels_have_their_real_size(spark):
    chain = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = ratings.team_components(chain, check_every=1)
    assert int(str(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 2 ** 32


def test_buckets_follow_the_length_of_texts(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 10_000)
    documents = spark.range(100).select(F.repeat(F.lit("x"), 10_000).alias("raw_data"))
    assert buckets.buckets_for(documents) == 200


def test_documents_are_chosen_by_tasks_of_bounded_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", 10_000)
    # Made up: responses that take far less room in their file than in memory.
    text = F.concat(F.lit('{"x": "'), F.repeat(F.lit("x"), 10_000), F.lit('"}'))
    (spark.range(100).select(
        F.col("id").alias("request_id"), F.concat(F.lit("L"), "id").alias("league"), F.lit(2024).alias("season"),
        F.lit("matches").alias("resource"), F.lit(200).alias("status_code"), text.alias("body"),
        F.timestamp_seconds("id").alias("fetched_at"))
     .coalesce(1).write.parquet(str(tmp_path / "fetch_log.parquet")))
    landed = loading.land_bronze(spark, str(tmp_path))
    assert landed.count() == 100
    assert len(landed.inputFiles()) > 30
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_every_bucket_is_written_by_a_task_of_its_own(spark, tmp_path):
    table = buckets.BucketedTable(spark, str(tmp_path), "id", "id bigint", 16)
    written = table.load(spark.range(1000), lambda existing, incoming: incoming).inputFiles()
    tasks = [file.rsplit("/part-", 1)[1].split("-")[0] for file in written]
    assert len(set(tasks)) == len(tasks) == 16


def test_entries_of_documents_are_never_gathered_on_one_machine(spark):
    squads = ('{"teams": [{"id": 1, "squad": [{"id": 7}, {"id": 7}]}]}',)
    docs = {"teams": spark.createDataFrame([("a", *squads)], "source_file string, raw_data string").withColumn(
                "resource", F.lit("teams")),
            "scorers": spark.createDataFrame([("b", "{}")], "source_file string, raw_data string").withColumn(
                "resource", F.lit("scorers"))}
    found = failure_sources.failures_by_document("int_players", docs, {})
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    assert {(r.check_columns, r.source_file, r.failing_rows) for r in found.collect()} == {("player_name", "a", 1)}


def test_objects_are_written_from_arrow_batches(spark, tmp_path):
    rows = spark.createDataFrame([("a/x.json", '{"é": 1}'), ("b/y.json", "")], "key string, document string")
    stored = write_objects(rows, str(tmp_path))
    assert "MapInArrow" in stored._jdf.queryExecution().sparkPlan().toString()
    assert {tuple(r) for r in stored.collect()} == {("a/x.json", 9), ("b/y.json", 0)}
    assert (tmp_path / "a/x.json").read_text(encoding="utf-8") == '{"é": 1}'


def test_newest_document_is_held_once_while_it_is_chosen(spark):
    rows = [("a", 1, "old"), ("a", 2, "x"), ("a", 2, "y"), ("b", 1, "only")]
    newest = ingest.newest_per_key(spark.createDataFrame(rows, "source_file string, fetched_at int, document string"))
    assert {tuple(r) for r in newest.collect()} == {("a", 2, "y"), ("b", 1, "only")}
    aggregates = [line for line in newest._jdf.queryExecution().sparkPlan().toString().splitlines()
                  if "Aggregate" in line]
    assert aggregates and all(line.count("document") <= 2 for line in aggregates)
