"""Star schema: dimensions with hashed surrogate keys, the membership bridge and facts.

Facts find their keys by lookup joins against the dimension rows, so an
unknown or NULL id gives a NULL key (an orphan stays visible) and a
dimension id present in several rows repeats the fact row.  Lookups are
plain left joins; Spark broadcasts a dimension only when its measured size
is under the broadcast threshold and otherwise shuffles both sides.  NULL
ids are spread over many join keys that cannot match, so rows without a
key never pile into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.calendar import calendar_date_key, date_dimension, key_to_date
from pitchside.functions.keys import surrogate_key
from pitchside.functions.results import side_result
from pitchside.operators.entities import null_spread_key


# ---------------------------------------------------------------- dimensions

def dim_competitions(int_competitions: DataFrame) -> DataFrame:
    """Competition rows with ``competition_key``, the hash of the id."""
    return int_competitions.select(surrogate_key("competition_id").alias("competition_key"), "*")


def dim_seasons(int_seasons: DataFrame) -> DataFrame:
    """Season rows with ``season_key``, the hash of id and year."""
    return int_seasons.select(surrogate_key("season_id", "season_year").alias("season_key"), "*")


def dim_teams(int_teams: DataFrame) -> DataFrame:
    """Team rows with ``team_key``, the hash of the id, columns reordered."""
    return int_teams.select(
        surrogate_key("team_id").alias("team_key"), "team_id", "team_name", "team_short_name",
        "team_tla", "team_crest", "team_club_colors", "team_founded", "team_address",
        "team_website", "team_venue", "area_id", "area_name", "area_code", "area_flag")


def dim_players(int_players: DataFrame) -> DataFrame:
    """Player rows with ``player_key``, the hash of the id."""
    return int_players.select(surrogate_key("player_id").alias("player_key"), "*")


def dim_date(spark: SparkSession) -> DataFrame:
    """The daily calendar with its yyyyMMdd key."""
    return date_dimension(spark)


# ---------------------------------------------------------------- lookups

def lookup(df: DataFrame, dim: DataFrame, fact_id: str, dim_id: str,
           take: dict[str, str]) -> DataFrame:
    """Left-join ``dim`` rows whose ``dim_id`` equals ``df[fact_id]`` and add the
    dimension columns named in ``take`` (dimension column -> new name)."""
    right = dim.select(F.col(dim_id).cast("bigint").alias("_dim_id"),
                       *[F.col(src).alias(dst) for src, dst in take.items()])
    left = df.withColumn("_fact_id", null_spread_key(F.col(fact_id), df.columns))
    return left.join(right, F.col("_fact_id") == F.col("_dim_id"), "left").drop("_fact_id", "_dim_id")


def lookup_text(df: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                take: dict[str, str]) -> DataFrame:
    """As ``lookup`` for a text key such as a surrogate key."""
    right = dim.select(F.col(dim_key).alias("_dim_key"),
                       *[F.col(src).alias(dst) for src, dst in take.items()])
    own = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    spread = F.coalesce(F.col(fact_key), F.concat(F.lit("\u0000"), own))
    left = df.withColumn("_fact_key", spread)
    return left.join(right, F.col("_fact_key") == F.col("_dim_key"), "left").drop("_fact_key", "_dim_key")


# ---------------------------------------------------------------- bridge and facts

def bridge_player_team_season(membership: DataFrame, players: DataFrame, teams: DataFrame,
                              seasons: DataFrame, competitions: DataFrame,
                              carry: tuple[str, ...] = ()) -> DataFrame:
    """Membership rows with the four natural ids swapped for dimension keys.

    ``player_team_season_key`` hashes the player, team and competition keys
    and the season id of the matched season row, NULL when that lookup fails.
    """
    df = lookup(membership, players, "player_id", "player_id", {"player_key": "player_key"})
    df = lookup(df, teams, "team_id", "team_id", {"team_key": "team_key"})
    df = lookup(df, seasons, "season_id", "season_id",
                {"season_key": "season_key", "season_id": "dim_season_id"})
    df = lookup(df, competitions, "competition_id", "competition_id",
                {"competition_key": "competition_key"})
    return df.select(
        surrogate_key("player_key", "team_key", "dim_season_id", "competition_key")
        .alias("player_team_season_key"),
        "player_key", "team_key", "season_key", "competition_key", "player_section",
        "player_position", "player_shirt_number", "relationship_source", *carry)


def fct_matches(int_matches: DataFrame, competitions: DataFrame, seasons: DataFrame,
                teams: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per match row with its date, competition, season and team keys.

    ``date_key`` is the calendar key of the match date, NULL outside the
    calendar; it equals a lookup in the date dimension.  Columns named in
    ``carry`` are passed through after the fact's own columns.
    """
    df = int_matches.withColumn("date_key", calendar_date_key(F.col("match_date")))
    df = lookup(df, competitions, "competition_id", "competition_id",
                {"competition_key": "competition_key"})
    df = lookup(df, seasons, "season_id", "season_id", {"season_key": "season_key"})
    df = lookup(df, teams, "home_team_id", "team_id", {"team_key": "home_team_key"})
    df = lookup(df, teams, "away_team_id", "team_id", {"team_key": "away_team_key"})
    df = lookup(df, teams, "winner_team_id", "team_id", {"team_key": "winner_team_key"})
    return df.select(
        surrogate_key("match_id").alias("match_key"), "match_id", "competition_key", "season_key",
        "date_key", "match_datetime", "home_team_key", "away_team_key", "home_team_score",
        "away_team_score", "winner_team_key", "match_result", "match_status", "duration",
        "match_matchday", "match_stage", "match_group", *carry)


def fct_team_matches(fct_matches: DataFrame, teams: DataFrame,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match fact row, Home and Away, with teams and scores mirrored.

    Both sides come from one scan through ``inline``.  The result label is
    judged from the side's scores; team names are looked up by team key.
    """
    def side(label, team, opp, ts, os):
        return F.struct(
            F.lit(label).alias("home_away"), F.col(team).alias("team_key"),
            F.col(opp).alias("opponent_team_key"), F.col(ts).alias("team_score"),
            F.col(os).alias("opponent_score"))
    sides = fct_matches.select(
        "*", F.inline(F.array(
            side("Home", "home_team_key", "away_team_key", "home_team_score", "away_team_score"),
            side("Away", "away_team_key", "home_team_key", "away_team_score", "home_team_score"))))
    names = teams.select("team_key", "team_name")
    df = lookup_text(sides, names, "team_key", "team_key", {"team_name": "team_name"})
    df = lookup_text(df, names, "opponent_team_key", "team_key", {"team_name": "opponent_team_name"})
    return df.select(
        surrogate_key("match_id", "team_key").alias("team_match_key"),
        "match_key", "match_id", "competition_key", "season_key", "date_key", "team_key",
        "opponent_team_key", "team_name", "opponent_team_name",
        key_to_date(F.col("date_key")).alias("match_date"), "home_away", "team_score",
        "opponent_score",
        side_result(F.col("match_status"), F.col("team_score"), F.col("opponent_score")).alias("result"),
        "match_status", "match_matchday", "match_stage", "match_group", *carry)


def scorer_ratio(goals: Column, assists: Column, played: Column) -> Column:
    """(goals + assists) per match; missing goals or assists count as 0, and no
    matches gives NULL."""
    total = F.coalesce(goals, F.lit(0)) + F.coalesce(assists, F.lit(0))
    return F.try_divide(total.cast("double"), F.nullif(played, F.lit(0)).cast("double"))


def fct_scorers(int_scorers: DataFrame, players: DataFrame, teams: DataFrame,
                seasons: DataFrame, competitions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Scorer rows with dimension keys and goals-and-assists per match."""
    df = lookup(int_scorers, players, "player_id", "player_id", {"player_key": "player_key"})
    df = lookup(df, teams, "team_id", "team_id", {"team_key": "team_key"})
    df = lookup(df, seasons, "season_id", "season_id", {"season_key": "season_key"})
    df = lookup(df, competitions, "competition_id", "competition_id",
                {"competition_key": "competition_key"})
    return df.select(
        "player_key", "team_key", "season_key", "competition_key", "played_matches", "goals",
        "assists", "penalties",
        scorer_ratio(F.col("goals"), F.col("assists"), F.col("played_matches"))
        .alias("goals_and_assits_ratio"), *carry)


def fct_standings(int_standings: DataFrame, teams: DataFrame, seasons: DataFrame,
                  competitions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Standings rows with team, competition and season keys, figures as supplied, and the
    ``carry`` columns."""
    df = lookup(int_standings, teams, "team_id", "team_id", {"team_key": "team_key"})
    df = lookup(df, competitions, "competition_id", "competition_id",
                {"competition_key": "competition_key"})
    df = lookup(df, seasons, "season_id", "season_id", {"season_key": "season_key"})
    return df.select(
        "team_key", "competition_key", "season_key", "stage", "type", "team_position", "form",
        "played_games", "won", "draw", "lost", "points", "goals_for", "goals_against",
        "goals_difference", *carry)
