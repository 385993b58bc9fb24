"""Match outcome expressions shared by facts and analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINISHED = "FINISHED"


def is_played(status: Column, home_score: Column, away_score: Column) -> Column:
    """A match counts as played when its status is exactly FINISHED and both scores are known."""
    return (status == F.lit(FINISHED)) & home_score.isNotNull() & away_score.isNotNull()


def side_result(status: Column, team_score: Column, opponent_score: Column) -> Column:
    """Result label of one side, tested in order.

    A non-NULL status other than FINISHED is 'Not Played'; a missing score is
    'Unknown'; otherwise Win, Loss or Draw from the two scores.  A NULL status
    is judged on the scores alone.
    """
    return (F.when(status.isNotNull() & (status != F.lit(FINISHED)), F.lit("Not Played"))
            .when(team_score.isNull() | opponent_score.isNull(), F.lit("Unknown"))
            .when(team_score > opponent_score, F.lit("Win"))
            .when(team_score < opponent_score, F.lit("Loss"))
            .otherwise(F.lit("Draw")))


def score_winner(home_score: Column, away_score: Column) -> Column:
    """HOME_TEAM, AWAY_TEAM or DRAW from the full-time score."""
    return (F.when(home_score > away_score, F.lit("HOME_TEAM"))
            .when(home_score < away_score, F.lit("AWAY_TEAM"))
            .otherwise(F.lit("DRAW")))
