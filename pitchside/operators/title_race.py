"""Each team's chance to finish first in the league seasons still being played."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.results import is_played

# Functions of this module run inside Python tasks; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAGE = "REGULAR_SEASON"
TO_PLAY = ("TIMED", "SCHEDULED", "POSTPONED")
SEASONS_PLAYED = 20_000  # the chance's standard error is at most 0.0036
_AT_ONCE = 2_000


def _finish(matches: pd.DataFrame) -> pd.DataFrame:
    """Play the rest of one league season many times."""
    played = matches["played"].to_numpy()
    home_goals, away_goals = matches["home_team_score"].to_numpy(), matches["away_team_score"].to_numpy()
    teams, numbers = np.unique(matches[["home_team_id", "away_team_id"]].to_numpy(), return_inverse=True)
    home, away = numbers.reshape(-1, 2).T
    won = np.sign(home_goals[played] - away_goals[played])
    shares = np.array([(won == sign).mean() for sign in (1, 0, -1)])  # home win, draw, away win
    points_of = np.array([[3, 0], [1, 1], [0, 3]])  # home, away

    points = np.zeros(len(teams))
    outcomes = 1 - won.astype(int)
    np.add.at(points, home[played], points_of[outcomes, 0])
    np.add.at(points, away[played], points_of[outcomes, 1])
    left = ~played
    remaining, expected = np.zeros(len(teams), dtype=int), points.copy()
    for side, of_side in enumerate((home, away)):
        np.add.at(remaining, of_side[left], 1)
        np.add.at(expected, of_side[left], shares @ points_of[:, side])

    ids = [int(matches[c].iloc[0]) for c in ("competition_id", "season_id")]
    chance, draw = np.zeros(len(teams)), np.random.default_rng([abs(i) for i in ids])
    takes_part = np.zeros((2, left.sum(), len(teams)))
    takes_part[0, np.arange(left.sum()), home[left]] = 1
    takes_part[1, np.arange(left.sum()), away[left]] = 1
    for _ in range(SEASONS_PLAYED // _AT_ONCE):
        results = points_of[np.searchsorted(np.cumsum(shares)[:2], draw.random((_AT_ONCE, left.sum())), side="right")]
        final = points + results[..., 0] @ takes_part[0] + results[..., 1] @ takes_part[1]
        first = final == final.max(axis=1, keepdims=True)
        chance += (first / first.sum(axis=1, keepdims=True)).sum(axis=0)
    return pd.DataFrame({"competition_id": ids[0], "season_id": ids[1], "team_id": teams, "points": points.astype(int),
                         "remaining": remaining, "expected_points": expected, "p_first": chance / SEASONS_PLAYED})


def title_race(matches: DataFrame) -> DataFrame:
    """Points so far, matches left, expected points and the chance to finish first.

    The remaining matches of a league season end like its played ones: at home, drawn or
    away with the same shares.  Teams level at the top share the title.  Seasons that
    are over, or haven't begun, aren't listed.  A league season is one small group.
    """
    played = is_played(F.col("match_status"), F.col("home_team_score"), F.col("away_team_score"))
    league = matches.where(
        (F.col("match_stage") == STAGE) & F.col("competition_id").isNotNull() & F.col("season_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))).select(
        "competition_id", "season_id", "home_team_id", "away_team_id", "home_team_score", "away_team_score",
        F.coalesce(played, F.lit(False)).alias("played"), "match_status").where(
        F.col("played") | F.col("match_status").isin(*TO_PLAY)).drop("match_status")
    open_seasons = league.groupBy("competition_id", "season_id").agg(
        F.bool_or("played").alias("begun"), F.bool_or(~F.col("played")).alias("unfinished")).where("begun and unfinished")
    return (league.join(open_seasons.select("competition_id", "season_id"), ["competition_id", "season_id"], "left_semi")
            .groupBy("competition_id", "season_id").applyInPandas(
                _finish, "competition_id int, season_id int, team_id int, points long, remaining long, "
                         "expected_points double, p_first double"))
