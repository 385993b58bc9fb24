"""Warehouse build with withholding, the report, refreshes, staging reports and history."""

import json
import os
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pitchside.operators import staging_reports as SR
from pitchside.plans import loading, refresh
from pitchside.plans.release import Releases, build_checked
from pitchside.plans.warehouse import (BUILD_ORDER, WarehouseTables, build_warehouse,
                                       quality_report_job)
from pitchside.sources.tables import read_all_staging
from tests import golden
from tests import brute_force as bf


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_clean_build_passes_everything(spark):
    root = fresh_dir()
    out = {r.table_name: r for r in build_warehouse(spark, golden.staging(spark), root).collect()}
    assert set(out) == set(BUILD_ORDER)
    assert all(r.status == "pass" and r.failed_checks == 0 for r in out.values())
    assert out["fct_team_matches"].row_count == 6 and out["dim_date"].row_count == 4017
    assert spark.read.parquet(f"{root}/marts/fct_matches").count() == 3
    assert spark.read.parquet(f"{root}/reports/quality_report").count() == 88


def test_failed_check_withholds_downstream(spark):
    other = golden.documents()["teams"]
    other["teams"][0]["venue"] = "New Alder Park"
    root = fresh_dir()
    st = golden.staging(spark, extra={"teams": [("XL/2025/XL_teams_2025.json", other)]})
    out = {r.table_name: r for r in build_warehouse(spark, st, root).collect()}
    assert out["int_teams"].status == "fail" and out["int_teams"].failed_checks == 1
    for name in ("dim_teams", "bridge_player_team_season", "fct_matches", "fct_team_matches",
                 "fct_scorers", "fct_standings"):
        assert out[name].status == "skipped" and out[name].row_count is None
        assert not os.path.exists(f"{root}/marts/{name}")
    assert out["dim_players"].status == "pass" and out["dim_date"].status == "pass"


def test_withheld_tables_are_absent_from_the_shown_build(spark):
    other = golden.documents()["teams"]
    other["teams"][0]["venue"] = "New Alder Park"
    root = fresh_dir()
    shown = Releases(spark, root)
    build_checked(spark, golden.staging(spark), root)
    first = shown.current()
    assert shown.table("fct_matches").count() == 3
    build_checked(spark, golden.staging(spark, extra={"teams": [("XL/2025/XL_teams_2025.json", other)]}), root)
    assert shown.table("int_teams").count() == shown.table("int_teams", first).count() + 1
    with pytest.raises(AnalysisException):
        shown.table("fct_matches")
    assert shown.table("fct_matches", first).count() == 3


def test_quality_report_job(spark):
    report = quality_report_job(spark, golden.staging(spark), fresh_dir())
    rows = report.collect()
    assert len(rows) == 88 and all(r.passed for r in rows)
    kinds = Counter(r.check_type for r in rows)
    assert kinds == {"not_null": 62, "unique": 17, "expression": 5, "accepted_values": 2,
                     "unique_combination": 2}


def test_incremental_refresh_equals_full_rebuild(spark, small_dir):
    first = refresh.incremental_refresh(spark, small_dir)
    staging = {r: loading.current_staging(spark, small_dir, r) for r in ("matches", "teams", "scorers", "standings")}
    full = WarehouseTables(spark, staging)["fct_team_matches"]
    assert first.exceptAll(full).count() == 0 and full.exceptAll(first).count() == 0
    again = refresh.incremental_refresh(spark, small_dir)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_daily_refresh_repeatable(spark, small_dir):
    a = sorted(map(tuple, refresh.daily_refresh(spark, small_dir).collect()))
    b = sorted(map(tuple, refresh.daily_refresh(spark, small_dir).collect()))
    assert a == b and len(a) == 19


def test_staging_reports(spark, small_dir):
    st = read_all_staging(spark, small_dir)
    cover = {(r.league, r.season): (r.has_matches, r.has_teams, r.has_scorers, r.has_standings, r.complete)
             for r in SR.season_coverage(st).collect()}
    want = defaultdict(set)
    for resource in ("matches", "teams", "scorers", "standings"):
        for row in bf.staging(small_dir, resource):
            league, season = row["source_file"].split("/")[:2]
            want[(league, int(season))].add(resource)
    assert cover == {k: tuple(r in v for r in ("matches", "teams", "scorers", "standings")) + (len(v) == 4,)
                     for k, v in want.items()}
    vol = {r.source_file: (r.elements, r.squad_members, r.chars) for r in SR.payload_volume(st).collect()}
    for resource in ("matches", "teams", "scorers", "standings"):
        for row in bf.staging(small_dir, resource):
            d = json.loads(row["raw_data"])
            if resource == "standings":
                n = sum(len(bf.arr(bf.obj(b).get("table"))) for b in bf.arr(d.get("standings")))
            else:
                n = len(bf.arr(d.get(resource)))
            squad = (sum(len(bf.arr(bf.obj(t).get("squad"))) for t in bf.arr(d.get("teams")))
                     if resource == "teams" else None)
            assert vol[row["source_file"]] == (n, squad, len(row["raw_data"]))
    fresh = SR.staging_freshness(st, "2030-01-01 00:00:00", 24).collect()
    assert fresh and all(r.stale for r in fresh)


def test_staging_shape_report(spark):
    docs = golden.documents()
    docs["matches"]["matches"][0]["referees"] = None
    docs["matches"]["matches"][1]["referees"] = {"id": 1}
    docs["teams"]["teams"][1]["squad"] = None
    docs["scorers"]["scorers"] = None
    got = {(r.path, r.bad_count) for r in SR.staging_shape_report(golden.staging(spark, docs)).collect()}
    assert got == {("matches[].referees", 2), ("teams[].squad", 1), ("scorers", 1)}


def test_staging_history(spark, small_dir):
    rows = loading.staging_history(spark, small_dir).collect()
    again = loading.staging_history(spark, small_dir).collect()
    assert len(rows) == len(again)
    chains = defaultdict(list)
    for r in rows:
        chains[r.source_file].append(r)
    for versions in chains.values():
        versions.sort(key=lambda r: r.valid_from)
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and not a.is_current
        assert versions[-1].is_current and versions[-1].valid_to is None
    staged = sum(pq.read_metadata(f"{small_dir}/{r}_raw.parquet").num_rows
                 for r in ("matches", "teams", "scorers", "standings"))
    assert len(chains) >= staged
