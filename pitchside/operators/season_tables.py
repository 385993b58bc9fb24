"""Season tables of the report: the scorer list and the standings after every matchday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.json import as_int
from pitchside.operators.analytics import played_matches, team_sides
from pitchside.operators.entities import int_players, int_scorers, scorer_entries, squad_members

_SEASON = ["competition_id", "season_id"]


def _positions(rows: DataFrame, name: str) -> DataFrame:
    """The different positions of a player in a season, as one text."""
    return rows.where("player_id is not null and position is not null").groupBy(*_SEASON, "player_id").agg(
        F.array_join(F.array_sort(F.collect_set("position")), ", ").alias(name))


def season_scorer_table(teams_raw: DataFrame, scorers_raw: DataFrame) -> DataFrame:
    """Every scorer's output per competition and season, with name, squad position and rank.

    Figures are summed over the player's teams.  A player whom no squad gives a
    position has the one of the scorer feed.
    """
    keys = [*_SEASON, "player_id"]
    measures = ["played_matches", "goals", "assists", "penalties"]
    scorers = int_scorers(scorers_raw).dropna(subset=keys).groupBy(*keys).agg(
        *[F.sum(F.coalesce(m, F.lit(0))).cast("bigint").alias(m) for m in measures])
    names = int_players(teams_raw, scorers_raw).where("player_id is not null").groupBy("player_id").agg(
        F.min("player_name").alias("player_name"))
    squad = _positions(squad_members(teams_raw).select(
        *_SEASON, as_int(F.col("s.id")).alias("player_id"), F.col("s.position").alias("position")), "_squad")
    feed = _positions(scorer_entries(scorers_raw).select(
        *_SEASON, as_int(F.col("s.player.id")).alias("player_id"),
        F.col("s.player.position").alias("position")), "_feed")
    order = Window.partitionBy(*_SEASON).orderBy(F.desc("goals"), F.desc("assists"), "player_id")
    return (scorers.withColumn("rank", F.row_number().over(order))
            .join(names, "player_id", "left").join(squad, keys, "left").join(feed, keys, "left")
            .select(*keys, "rank", "player_name", F.coalesce("_squad", "_feed").alias("player_position"),
                    *measures))


def standings_progression(latest: DataFrame) -> DataFrame:
    """Each team's cumulative figures and position after every matchday of its season.

    Only played matches with a matchday and both teams count.  A team is listed from the
    season's first matchday on, with zeros until it has played.
    """
    matches = played_matches(latest).where(
        "match_matchday is not null and home_team_id is not null and away_team_id is not null")
    own, other = F.col("team_score"), F.col("opponent_score")
    figures = ["played_games", "points", "goals_for", "goal_difference"]
    results = team_sides(matches).groupBy(*_SEASON, "team_id", F.col("match_matchday").alias("matchday")).agg(
        F.count("*").alias("played_games"),
        F.sum(F.when(own > other, 3).when(own == other, 1).otherwise(0)).alias("points"),
        F.sum(own).cast("bigint").alias("goals_for"),
        F.sum(own - other).cast("bigint").alias("goal_difference"))
    days = matches.groupBy(*[F.col(c).alias(f"_{c}") for c in _SEASON]).agg(
        F.collect_set("match_matchday").alias("_days"))
    teams = results.select(*_SEASON, "team_id").distinct()
    same = [teams[c].eqNullSafe(days[f"_{c}"]) for c in _SEASON]
    idle = teams.join(days, same).select(
        *_SEASON, "team_id", F.explode("_days").alias("matchday"),
        *[F.lit(0).cast("bigint").alias(f) for f in figures])
    each = results.unionByName(idle).groupBy(*_SEASON, "team_id", "matchday").agg(
        *[F.sum(f).alias(f) for f in figures])
    so_far = Window.partitionBy(*_SEASON, "team_id").orderBy("matchday")
    table = each.select(*_SEASON, "matchday", "team_id", *[F.sum(f).over(so_far).alias(f) for f in figures])
    order = Window.partitionBy(*_SEASON, "matchday").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), "team_id")
    return table.select(*_SEASON, "matchday", "team_id", F.row_number().over(order).alias("position"), *figures)
