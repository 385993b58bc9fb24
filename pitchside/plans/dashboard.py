"""The published report, one table that a BI tool filters by page and season.

Every page is one of the library's questions in a common long layout: page, competition,
season, subject (a team or player), item (what a row is about besides its subject, such
as a matchday or an opponent), measure and value.  The pages read matches once per match
id and teams and players once per id, so a match listed in two files counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators import analytics as A
from pitchside.operators.season_tables import season_scorer_table, standings_progression

REPORT_COLUMNS = ["page", "competition_id", "season_id", "subject_id", "subject_name", "item",
                  "measure", "value"]


def _page(df: DataFrame, page: str, measures: list[str], subject: str | None = None,
          item: Column | None = None) -> DataFrame:
    none = F.lit(None)
    return df.select(
        F.lit(page).alias("page"), "competition_id", "season_id",
        (F.col(subject) if subject else none).cast("int").alias("subject_id"),
        (item if item is not None else none).cast("string").alias("item"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                           for m in measures])))


def dashboard_report(latest: DataFrame, t, staging: dict[str, DataFrame]) -> DataFrame:
    """All report pages from the latest matches, the warehouse tables ``t`` and staging."""
    members, scorers = t["int_player_team_season"], t["int_scorers"]
    scorer_table = season_scorer_table(staging["teams"], staging["scorers"])
    scorer_table = scorer_table.withColumn("contributions", F.col("goals") + F.col("assists")).withColumn(
        "contributions_per_match", F.try_divide(F.col("contributions"), F.col("played_matches")))
    squads = A.squad_performance(members, scorers).groupBy(
        "competition_id", "season_id", "team_id", "player_id").agg(
        *[F.max(m).alias(m) for m in ("played_matches", "goals", "assists")])
    history = A.team_match_history(latest)
    team_pages = [
        _page(A.one_total_row(t["int_standings"]), "standings",
              ["team_position", "played_games", "won", "draw", "lost", "points", "goals_for",
               "goals_against", "goals_difference"], "team_id"),
        _page(standings_progression(latest), "standings_by_matchday", ["position", "points"], "team_id",
              F.col("matchday")),
        _page(A.team_season_trend(t["int_standings"], t["int_seasons"]), "positions_across_seasons",
              ["team_position", "position_change", "points", "points_change"], "team_id", F.col("season_year")),
        _page(A.team_results(latest), "team_view",
              ["wins", "draws", "losses", "goals_for", "goals_against"], "team_id"),
        _page(history, "match_history", ["team_score", "opponent_score"], "team_id", F.concat_ws(
            " ", "match_date", "home_away", F.lit("match"), "match_id", "result")),
    ]
    player_pages = [
        _page(scorer_table, "scorers",
              ["rank", "played_matches", "goals", "assists", "penalties", "contributions",
               "contributions_per_match"], "player_id", F.col("player_position")),
        _page(A.player_competition_history(scorers), "competition_history",
              ["played_matches", "goals", "assists", "ratio"], "player_id", F.concat(F.lit("team "), "team_id")),
        _page(squads, "squad_performance", ["played_matches", "goals", "assists"], "player_id",
              F.concat(F.lit("team "), "team_id")),
    ]
    season_pages = [
        _page(A.overview_kpis(latest, members), "league_overview",
              ["played_matches", "goals", "goals_per_match", "teams", "players"]),
        _page(A.goals_by_matchday(latest), "goals_by_matchday", ["played_matches", "goals"],
              item=F.col("match_matchday")),
    ]

    def named(pages: list[DataFrame], names: DataFrame, key: str, name: str) -> DataFrame:
        names = names.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("subject_id")).agg(
            F.min(name).alias("subject_name"))
        return reduce(DataFrame.unionByName, pages).join(names, "subject_id", "left")

    return (named(team_pages, t["int_teams"], "team_id", "team_name")
            .unionByName(named(player_pages, t["int_players"], "player_id", "player_name"))
            .unionByName(reduce(DataFrame.unionByName, season_pages)
                         .withColumn("subject_name", F.lit(None).cast("string")))
            .select(*REPORT_COLUMNS))
