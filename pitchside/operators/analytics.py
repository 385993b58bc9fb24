"""Analytics over matches, standings, scorers and membership.

Match-based questions start from ``latest_matches`` (one row per match id,
the copy from the most recently loaded file).  Per-side questions use
``team_sides``, which turns each match into a home and an away row in one
scan.  Rankings use ``row_number`` directly followed by a rank filter, so
Spark keeps only the top rows of each group before the shuffle; grouped
measures are partial aggregates that combine map-side, so a hot competition
or team never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.results import is_played, score_winner, side_result
from pitchside.operators.entities import (INT_SCORERS_SQL, INT_STANDINGS_SQL,
                                          INT_TEAMS_SQL, _PEOPLE_SQL)
from pitchside.operators.marts import scorer_ratio


# ---------------------------------------------------------------- shared shapes

def played_matches(latest: DataFrame) -> DataFrame:
    """Matches whose status is exactly FINISHED with both scores known."""
    return latest.where(is_played(F.col("match_status"), F.col("home_team_score"),
                                  F.col("away_team_score")))


def team_sides(matches: DataFrame) -> DataFrame:
    """Each match as a Home and an Away row: team_id, opponent_team_id, team_score,
    opponent_score and home_away, next to the match columns."""
    def side(label, team, opp, ts, os):
        return F.struct(F.lit(label).alias("home_away"), F.col(team).alias("team_id"),
                        F.col(opp).alias("opponent_team_id"), F.col(ts).alias("team_score"),
                        F.col(os).alias("opponent_score"))
    return matches.select("*", F.inline(F.array(
        side("Home", "home_team_id", "away_team_id", "home_team_score", "away_team_score"),
        side("Away", "away_team_id", "home_team_id", "away_team_score", "home_team_score"))))


def _wins(ts: Column, os: Column) -> Column:
    return F.count_if(ts > os)


def _draws(ts: Column, os: Column) -> Column:
    return F.count_if(ts == os)


def _losses(ts: Column, os: Column) -> Column:
    return F.count_if(ts < os)


def one_total_row(standings: DataFrame, type_: str = "TOTAL") -> DataFrame:
    """Standings rows of one type with non-NULL ids, one per team, competition and
    season: the row with the most games, then points, then goals for."""
    keys = ["team_id", "competition_id", "season_id"]
    rows = standings.where((F.col("type") == type_) & F.col("team_id").isNotNull()
                           & F.col("competition_id").isNotNull() & F.col("season_id").isNotNull())
    cols = [c for c in rows.columns if c not in keys]
    order = F.struct("played_games", "points", "goals_for", "goals_difference", "team_position",
                     "stage")
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols]))


def _top(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each partition (no shared ranks), with a ``rank`` column."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ---------------------------------------------------------------- standings questions

def competition_leaders(int_standings: DataFrame, k: int = 3) -> DataFrame:
    """Top k teams per competition and season by points, goal difference, goals for,
    from the supplied TOTAL standings."""
    top = _top(one_total_row(int_standings), ["competition_id", "season_id"],
               [F.col("points").desc_nulls_last(), F.col("goals_difference").desc_nulls_last(),
                F.col("goals_for").desc_nulls_last(), F.col("team_id").asc()], k)
    return top.select("competition_id", "season_id", "rank", "team_id", "points",
                      "goals_difference", "goals_for")


def standings_table(int_standings: DataFrame, int_teams: DataFrame, type_: str = "TOTAL") -> DataFrame:
    """The supplied league table of one type with team name, code and crest; a team
    with several attribute variants gives one row per variant."""
    teams = int_teams.select(F.col("team_id").alias("_tid"), "team_name", "team_tla", "team_crest")
    rows = int_standings.where(F.col("type") == type_)
    return (rows.join(teams, rows["team_id"] == teams["_tid"], "left")
            .select("competition_id", "season_id", "stage", "type", "team_id", "team_name",
                    "team_tla", "team_crest", "team_position", "played_games", "won", "draw",
                    "lost", "goals_for", "goals_against", "goals_difference", "points", "form"))


def team_season_trend(int_standings: DataFrame, int_seasons: DataFrame) -> DataFrame:
    """Final TOTAL position and points per team, competition and season, with the
    change since the team's previous recorded season in that competition."""
    years = (int_seasons.where(F.col("season_id").isNotNull())
             .select("season_id", F.col("season_year").try_cast("int").alias("season_year"))
             .where(F.col("season_year").isNotNull())
             .groupBy("season_id").agg(F.min("season_year").alias("season_year")))
    rows = one_total_row(int_standings).join(years, "season_id")
    # Several seasons can be of one year, so the frame ends at the year before.
    w = (Window.partitionBy("team_id", "competition_id").orderBy("season_year")
         .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_prev", F.max(F.struct(
        "season_year", "season_id", "points", "team_position")).over(w))
    return rows.select(
        "team_id", "competition_id", "season_id", "season_year", "team_position", "points",
        F.col("_prev.season_year").alias("prev_season_year"),
        (F.col("points") - F.col("_prev.points")).alias("points_change"),
        (F.col("team_position") - F.col("_prev.team_position")).alias("position_change"))


def standings_reconciliation(int_standings: DataFrame, latest: DataFrame) -> DataFrame:
    """Supplied TOTAL standings next to figures recomputed from played matches."""
    keys = ["team_id", "competition_id", "season_id"]
    supplied = one_total_row(int_standings).select(
        *keys, F.col("played_games").alias("supplied_played"),
        F.col("points").alias("supplied_points"),
        F.col("goals_difference").alias("supplied_goal_difference"))
    sides = team_sides(played_matches(latest)).where(F.col("team_id").isNotNull())
    ts, os = F.col("team_score"), F.col("opponent_score")
    computed = sides.groupBy(*keys).agg(
        F.count("*").alias("computed_played"),
        F.sum(F.when(ts > os, 3).when(ts == os, 1).otherwise(0)).cast("bigint").alias("computed_points"),
        F.sum(ts - os).cast("bigint").alias("computed_goal_difference"))
    cond = [supplied[k].eqNullSafe(computed[k]) for k in keys]
    joined = supplied.alias("s").join(computed.alias("c"), cond, "full")
    both = F.col("s.team_id").isNotNull() & F.col("c.team_id").isNotNull()
    same = ((F.col("supplied_played") == F.col("computed_played"))
            & (F.col("supplied_points") == F.col("computed_points"))
            & (F.col("supplied_goal_difference") == F.col("computed_goal_difference")))
    return joined.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"c.{k}")).alias(k) for k in keys],
        "supplied_played", "computed_played", "supplied_points", "computed_points",
        "supplied_goal_difference", "computed_goal_difference",
        F.coalesce(both & same, F.lit(False)).alias("consistent"))


def standings_from_matches(latest: DataFrame) -> DataFrame:
    """TOTAL, HOME and AWAY tables recomputed from played matches with both teams known."""
    played = played_matches(latest).where(F.col("home_team_id").isNotNull()
                                          & F.col("away_team_id").isNotNull())
    sides = team_sides(played).select(
        "competition_id", "season_id", "team_id", "team_score", "opponent_score",
        F.explode(F.array(F.lit("TOTAL"), F.upper("home_away"))).alias("type"))
    ts, os = F.col("team_score"), F.col("opponent_score")
    table = sides.groupBy("type", "competition_id", "season_id", "team_id").agg(
        F.count("*").alias("played_games"), _wins(ts, os).alias("won"),
        _draws(ts, os).alias("draw"), _losses(ts, os).alias("lost"),
        F.sum(F.when(ts > os, 3).when(ts == os, 1).otherwise(0)).cast("bigint").alias("points"),
        F.sum(ts).cast("bigint").alias("goals_for"), F.sum(os).cast("bigint").alias("goals_against"))
    table = table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy("type", "competition_id", "season_id").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        F.col("team_id").asc())
    return table.select("type", "competition_id", "season_id", "team_id",
                        F.row_number().over(w).alias("position"), "played_games", "won", "draw",
                        "lost", "points", "goals_for", "goals_against", "goal_difference")


# ---------------------------------------------------------------- match questions

def home_away_split(latest: DataFrame) -> DataFrame:
    """Played, wins, draws, losses, goals and win rate per competition, season and side."""
    sides = team_sides(played_matches(latest))
    ts, os = F.col("team_score"), F.col("opponent_score")
    return sides.groupBy("competition_id", "season_id", "home_away").agg(
        F.count("*").alias("played"), _wins(ts, os).alias("wins"), _draws(ts, os).alias("draws"),
        _losses(ts, os).alias("losses"), F.sum(ts).cast("bigint").alias("goals_for"),
        F.sum(os).cast("bigint").alias("goals_against"),
    ).withColumn("win_rate", F.col("wins") / F.col("played"))


def goals_by_matchday(latest: DataFrame) -> DataFrame:
    """Goals in played matches per competition, season and matchday."""
    h, a = F.col("home_team_score"), F.col("away_team_score")
    return played_matches(latest).groupBy("competition_id", "season_id", "match_matchday").agg(
        F.count("*").alias("played_matches"), F.sum(h + a).cast("bigint").alias("goals"),
        F.sum(h).cast("bigint").alias("home_goals"), F.sum(a).cast("bigint").alias("away_goals"))


def goals_by_team(latest: DataFrame) -> DataFrame:
    """Goals scored and conceded in played matches per competition, season and team."""
    sides = team_sides(played_matches(latest)).where(F.col("team_id").isNotNull())
    return sides.groupBy("competition_id", "season_id", "team_id").agg(
        F.count("*").alias("played_matches"), F.sum("team_score").cast("bigint").alias("goals_for"),
        F.sum("opponent_score").cast("bigint").alias("goals_against"))


def team_results(latest: DataFrame) -> DataFrame:
    """Count of each result label, and goals for and against over decided results,
    per team, competition and season."""
    sides = team_sides(latest).where(F.col("team_id").isNotNull()).withColumn(
        "result", side_result(F.col("match_status"), F.col("team_score"), F.col("opponent_score")))
    r = F.col("result")
    decided = r.isin("Win", "Loss", "Draw")
    return sides.groupBy("team_id", "competition_id", "season_id").agg(
        F.count_if(r == "Win").alias("wins"), F.count_if(r == "Draw").alias("draws"),
        F.count_if(r == "Loss").alias("losses"), F.count_if(r == "Not Played").alias("not_played"),
        F.count_if(r == "Unknown").alias("unknown"),
        F.sum(F.when(decided, F.col("team_score"))).cast("bigint").alias("goals_for"),
        F.sum(F.when(decided, F.col("opponent_score"))).cast("bigint").alias("goals_against"))


def team_match_history(latest: DataFrame) -> DataFrame:
    """Every match of every team with date, side, opponent, score and result."""
    sides = team_sides(latest).where(F.col("team_id").isNotNull())
    return sides.select(
        "team_id", "match_id", "competition_id", "season_id", "match_date", "home_away",
        "opponent_team_id", "team_score", "opponent_score",
        side_result(F.col("match_status"), F.col("team_score"), F.col("opponent_score")).alias("result"))


def head_to_head(latest: DataFrame) -> DataFrame:
    """Record between each pair of teams over all their played matches."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")
    played = played_matches(latest).where(h.isNotNull() & a.isNotNull() & (h != a))
    home_is_a = h < a
    a_goals = F.when(home_is_a, hs).otherwise(as_)
    b_goals = F.when(home_is_a, as_).otherwise(hs)
    pairs = played.select(F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
                          a_goals.alias("ga"), b_goals.alias("gb"))
    ga, gb = F.col("ga"), F.col("gb")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("played"), F.count_if(ga > gb).alias("team_a_wins"),
        F.count_if(ga < gb).alias("team_b_wins"), F.count_if(ga == gb).alias("draws"),
        F.sum(ga).cast("bigint").alias("team_a_goals"), F.sum(gb).cast("bigint").alias("team_b_goals"))


def biggest_wins(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k largest winning margins per competition and season."""
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")
    decided = played_matches(latest).where(hs != as_).select(
        "competition_id", "season_id", "match_id", hs.alias("home_team_score"),
        as_.alias("away_team_score"),
        F.when(hs > as_, F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("winner_team_id"),
        F.abs(hs - as_).alias("margin"), (hs + as_).alias("_goals"))
    top = _top(decided, ["competition_id", "season_id"],
               [F.col("margin").desc(), F.col("_goals").desc(), F.col("match_id").asc()], k)
    return top.select("competition_id", "season_id", "rank", "match_id", "winner_team_id",
                      "home_team_score", "away_team_score", "margin")


def unbeaten_runs(latest: DataFrame) -> DataFrame:
    """Longest run of consecutive played matches without defeat per team, competition
    and season (gaps-and-islands over the kick-off order)."""
    keys = ["team_id", "competition_id", "season_id"]
    sides = (team_sides(played_matches(latest).where(F.col("match_datetime").isNotNull()))
             .where(F.col("team_id").isNotNull())
             .select(*keys, "match_datetime", "match_id",
                     (F.col("team_score") < F.col("opponent_score")).alias("lost")))
    w = Window.partitionBy(*keys).orderBy("match_datetime", "match_id")
    tagged = sides.withColumn("losses_before", F.sum(F.col("lost").cast("int")).over(w))
    runs = (tagged.groupBy(*keys, "losses_before")
            .agg(F.count("*").alias("n"), F.count_if(F.col("lost")).alias("l"))
            .groupBy(*keys)
            .agg(F.sum("n").alias("played"), F.max(F.col("n") - F.col("l")).alias("longest_unbeaten")))
    return runs.select(*keys, F.col("played").cast("bigint"),
                       F.col("longest_unbeaten").cast("bigint"))


def recent_form(latest: DataFrame) -> DataFrame:
    """Each team's last five results per competition and season, most recent first."""
    keys = ["team_id", "competition_id", "season_id"]
    sides = (team_sides(played_matches(latest).where(F.col("match_datetime").isNotNull()))
             .where(F.col("team_id").isNotNull()))
    ts, os = F.col("team_score"), F.col("opponent_score")
    letters = sides.select(*keys, "match_datetime", "match_id",
                           F.when(ts > os, "W").when(ts < os, "L").otherwise("D").alias("letter"))
    w = Window.partitionBy(*keys).orderBy(F.col("match_datetime").desc(), F.col("match_id").desc())
    recent = F.when(F.col("rn") <= 5, F.struct("rn", "letter"))
    return (letters.withColumn("rn", F.row_number().over(w)).groupBy(*keys)
            .agg(F.count("*").alias("played"), F.array_sort(F.collect_list(recent)).alias("l"))
            .select(*keys, "played", F.array_join(F.col("l.letter"), ",").alias("form")))


def winner_score_mismatch(int_matches: DataFrame) -> DataFrame:
    """Finished matches whose reported winner is missing or disagrees with the score."""
    finished = played_matches(int_matches).withColumn(
        "score_winner", score_winner(F.col("home_team_score"), F.col("away_team_score")))
    return finished.where(F.col("match_result").isNull()
                          | (F.col("match_result") != F.col("score_winner"))).select(
        "match_id", "competition_id", "season_id", "home_team_score", "away_team_score",
        "match_result", "score_winner")


def overview_kpis(latest: DataFrame, membership: DataFrame) -> DataFrame:
    """Played matches, goals, goals per match, teams and players per competition and season."""
    keys = ["competition_id", "season_id"]
    m = latest.where(F.col("competition_id").isNotNull() & F.col("season_id").isNotNull())
    played = is_played(F.col("match_status"), F.col("home_team_score"), F.col("away_team_score"))
    match_kpis = m.groupBy(*keys).agg(
        F.count_if(played).alias("played_matches"),
        F.sum(F.when(played, F.col("home_team_score") + F.col("away_team_score"))).cast("bigint")
        .alias("goals"))
    teams = (m.select(*keys, F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
             .where(F.col("team_id").isNotNull())
             .groupBy(*keys).agg(F.count_distinct("team_id").alias("teams")))
    players = (membership.where(F.col("competition_id").isNotNull() & F.col("season_id").isNotNull()
                                & F.col("player_id").isNotNull())
               .groupBy(*keys).agg(F.count_distinct("player_id").alias("players")))
    out = match_kpis.join(teams, keys, "full").join(players, keys, "full")
    return out.select(
        *keys, F.coalesce("played_matches", F.lit(0)).cast("bigint").alias("played_matches"),
        F.coalesce("goals", F.lit(0)).cast("bigint").alias("goals"),
        F.try_divide(F.col("goals").cast("double"),
                     F.nullif(F.col("played_matches"), F.lit(0)).cast("double")).alias("goals_per_match"),
        F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"),
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"))


def referee_workload(int_referees: DataFrame, int_matches: DataFrame) -> DataFrame:
    """Matches officiated per referee, competitions covered, first and last match date."""
    pairs = (int_referees.where(F.col("refree_id").isNotNull() & F.col("match_id").isNotNull())
             .select("refree_id", "match_id").distinct())
    facts = int_matches.where(F.col("match_id").isNotNull()).select(
        "match_id", "competition_id", "match_date").distinct()
    joined = pairs.join(facts, "match_id", "left")
    return joined.groupBy("refree_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct("competition_id").alias("competitions"),
        F.min("match_date").alias("first_match_date"), F.max("match_date").alias("last_match_date"))


def duplicate_match_report(match_ids: DataFrame) -> DataFrame:
    """Match ids listed more than once across matches documents, with their files.

    Takes (match_id, source_file) rows, one per match element."""
    return (match_ids.where(F.col("match_id").isNotNull()).groupBy("match_id")
            .agg(F.count("*").alias("n_rows"),
                 F.array_sort(F.collect_set("source_file")).alias("source_files"))
            .where(F.col("n_rows") > 1))


# ---------------------------------------------------------------- players and squads

def top_contributors(int_scorers: DataFrame, k: int = 10) -> DataFrame:
    """Top k players per competition and season by goals plus assists over their teams."""
    keys = ["competition_id", "season_id", "player_id"]
    rows = int_scorers.where(F.col("player_id").isNotNull() & F.col("competition_id").isNotNull()
                             & F.col("season_id").isNotNull())
    sums = rows.groupBy(*keys).agg(
        F.sum(F.coalesce("goals", F.lit(0))).cast("bigint").alias("goals"),
        F.sum(F.coalesce("assists", F.lit(0))).cast("bigint").alias("assists"),
        F.sum(F.coalesce("played_matches", F.lit(0))).cast("bigint").alias("played_matches"))
    sums = sums.withColumn("contributions", F.col("goals") + F.col("assists"))
    top = _top(sums, ["competition_id", "season_id"],
               [F.col("contributions").desc(), F.col("goals").desc(), F.col("player_id").asc()], k)
    return top.select(
        "competition_id", "season_id", "rank", "player_id", "goals", "assists", "played_matches",
        "contributions",
        F.try_divide(F.col("contributions").cast("double"),
                     F.nullif(F.col("played_matches"), F.lit(0)).cast("double"))
        .alias("contribution_per_match"))


def player_season_trend(scorer_rows: DataFrame) -> DataFrame:
    """Goals and assists per player and season year, with the change since the
    player's previous season.  Takes int_scorers rows with their document's
    ``season_year`` text."""
    rows = (scorer_rows.where(F.col("player_id").isNotNull())
            .withColumn("season_year", F.col("season_year").try_cast("int"))
            .where(F.col("season_year").isNotNull()))
    per_year = rows.groupBy("player_id", "season_year").agg(
        F.sum(F.coalesce("goals", F.lit(0))).cast("bigint").alias("goals"),
        F.sum(F.coalesce("assists", F.lit(0))).cast("bigint").alias("assists"))
    w = Window.partitionBy("player_id").orderBy("season_year")
    return per_year.select(
        "player_id", "season_year", "goals", "assists",
        F.lag("season_year").over(w).alias("prev_season_year"),
        (F.col("goals") - F.lag("goals").over(w)).alias("goals_change"),
        (F.col("assists") - F.lag("assists").over(w)).alias("assists_change"))


def multi_team_players(membership: DataFrame) -> DataFrame:
    """Players linked to more than one team, with their sorted team ids."""
    rows = membership.where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
    return (rows.select("player_id", "team_id").distinct().groupBy("player_id")
            .agg(F.count("*").alias("n_teams"), F.array_sort(F.collect_list("team_id")).alias("team_ids"))
            .where(F.col("n_teams") > 1))


def player_competition_history(int_scorers: DataFrame) -> DataFrame:
    """Appearances, goals, assists, penalties and ratio per player, competition,
    season and team."""
    rows = int_scorers.where(F.col("player_id").isNotNull())
    sums = rows.groupBy("player_id", "competition_id", "season_id", "team_id").agg(
        F.sum("played_matches").alias("played_matches"), F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"), F.sum("penalties").alias("penalties"))
    return sums.select("*", scorer_ratio(F.col("goals"), F.col("assists"),
                                         F.col("played_matches")).alias("ratio"))


def squad_performance(membership: DataFrame, int_scorers: DataFrame) -> DataFrame:
    """Every member of a team-season with position and output, including members who
    never scored (their output is 0)."""
    ids = ["player_id", "team_id", "season_id", "competition_id"]
    complete = F.lit(True)
    for c in ids:
        complete = complete & F.col(c).isNotNull()
    output = int_scorers.where(complete).groupBy(*ids).agg(
        F.sum(F.coalesce("played_matches", F.lit(0))).alias("played_matches"),
        F.sum(F.coalesce("goals", F.lit(0))).alias("goals"),
        F.sum(F.coalesce("assists", F.lit(0))).alias("assists"))
    members = membership.where(complete)
    return members.join(output, ids, "left").select(
        "team_id", "season_id", "competition_id", "player_id", "player_position",
        "relationship_source",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("played_matches", "goals", "assists")])


def team_attribute_conflicts(int_teams: DataFrame) -> DataFrame:
    """Teams with several attribute variants and the columns that differ."""
    cols = sorted(c for c in int_teams.columns if c != "team_id")
    # Values differ if the least isn't the greatest, or if some are NULL and others aren't.
    differs = [F.when((F.min(c) != F.max(c)) | F.count(c).between(1, F.count("*") - 1), F.lit(c)) for c in cols]
    grouped = int_teams.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count("*").alias("variants"), F.array_compact(F.array(*differs)).alias("differing_columns"))
    return grouped.where("variants > 1")


def player_name_conflicts(squad_names: DataFrame, scorer_names: DataFrame) -> DataFrame:
    """Players whose scorer-feed name differs from their squad name.

    Takes distinct (player_id, squad_name) and (player_id, scorer_name) rows."""
    s = squad_names.where(F.col("player_id").isNotNull())
    c = scorer_names.where(F.col("player_id").isNotNull())
    return (s.join(c, "player_id").where(~F.col("squad_name").eqNullSafe(F.col("scorer_name")))
            .select("player_id", "squad_name", "scorer_name"))


def competitive_balance(latest: DataFrame) -> DataFrame:
    """How even a competition-season is: the spread of points per game across teams
    (population standard deviation), the title margin (first minus second in the
    recomputed TOTAL table) and the shares of home wins and draws among played
    matches."""
    keys = ["competition_id", "season_id"]
    table = standings_from_matches(latest).where(F.col("type") == "TOTAL")
    ppg = F.col("points") / F.col("played_games")
    per_season = table.groupBy(*keys).agg(
        F.count("*").alias("teams"), F.avg(ppg).alias("points_per_game_mean"),
        F.stddev_pop(ppg).alias("points_per_game_stddev"),
        (F.max(F.when(F.col("position") == 1, F.col("points")))
         - F.max(F.when(F.col("position") == 2, F.col("points")))).alias("title_margin"))
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")
    results = played_matches(latest).groupBy(*keys).agg(
        F.count("*").alias("played_matches"), F.count_if(hs > as_).alias("_home_wins"),
        F.count_if(hs == as_).alias("_draws"))
    same = [results[k].eqNullSafe(per_season[k]) for k in keys]
    return results.join(per_season, same, "left").select(
        *[results[k] for k in keys], "played_matches", F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"),
        "points_per_game_mean", "points_per_game_stddev", "title_margin",
        (F.col("_home_wins") / F.col("played_matches")).alias("home_win_share"),
        (F.col("_draws") / F.col("played_matches")).alias("draw_share"))


# ---------------------------------------------------------------- sketches

def approx_distinct_players(membership: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct players per competition (HyperLogLog++), from membership rows."""
    rows = membership.where(F.col("player_id").isNotNull() & F.col("competition_id").isNotNull())
    return rows.groupBy("competition_id").agg(
        F.approx_count_distinct("player_id", rsd=relative_error).alias("approx_players"))


def goals_per_match_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of goals per played match, per
    competition, with a mergeable quantile sketch."""
    g = F.col("home_team_score") + F.col("away_team_score")
    q = F.percentile_approx(g, [0.5, 0.9, 0.99], accuracy)
    return (played_matches(latest).groupBy("competition_id")
            .agg(F.count("*").alias("played"), q.alias("q"))
            .select("competition_id", "played", F.col("q")[0].cast("int").alias("q50"),
                    F.col("q")[1].cast("int").alias("q90"), F.col("q")[2].cast("int").alias("q99")))


# ---------------------------------------------------------------- the same questions in SQL

# Matches of the staging documents, one row per match id from the latest-loaded file;
# a common start for the SQL versions below.
LATEST_MATCHES_SQL = """
WITH docs AS (
  SELECT source_file, ingestion_timestamp, json_extract(raw_data, '$.matches[*]') AS ms
  FROM matches_raw),
elements AS (
  SELECT source_file, ingestion_timestamp, unnest(ms) AS m, unnest(range(len(ms))) AS pos
  FROM docs),
match_rows AS (
  SELECT TRY_CAST(json_extract_string(m, '$.id') AS INTEGER) AS match_id,
         TRY_CAST(json_extract_string(m, '$.competition.id') AS INTEGER) AS competition_id,
         TRY_CAST(json_extract_string(m, '$.season.id') AS INTEGER) AS season_id,
         json_extract_string(m, '$.status') AS match_status,
         TRY_CAST(json_extract_string(m, '$.matchday') AS INTEGER) AS match_matchday,
         TRY_CAST(json_extract_string(m, '$.utcDate') AS TIMESTAMPTZ) AS match_datetime,
         CAST(TRY_CAST(json_extract_string(m, '$.utcDate') AS TIMESTAMPTZ) AS DATE) AS match_date,
         json_extract_string(m, '$.score.winner') AS match_result,
         TRY_CAST(json_extract_string(m, '$.homeTeam.id') AS INTEGER) AS home_team_id,
         TRY_CAST(json_extract_string(m, '$.awayTeam.id') AS INTEGER) AS away_team_id,
         TRY_CAST(json_extract_string(m, '$.score.fullTime.home') AS INTEGER) AS home_team_score,
         TRY_CAST(json_extract_string(m, '$.score.fullTime.away') AS INTEGER) AS away_team_score,
         source_file, ingestion_timestamp, pos
  FROM elements),
latest AS (
  SELECT * FROM match_rows WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id
                             ORDER BY ingestion_timestamp DESC, source_file DESC, pos DESC) = 1),
played AS (
  SELECT * FROM latest
  WHERE match_status = 'FINISHED' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL)
"""

HOME_AWAY_SPLIT_SQL = LATEST_MATCHES_SQL + """,
sides AS (
  SELECT competition_id, season_id, 'Home' AS home_away, home_team_score AS ts, away_team_score AS os FROM played
  UNION ALL
  SELECT competition_id, season_id, 'Away', away_team_score, home_team_score FROM played)
SELECT competition_id, season_id, home_away, count(*)::BIGINT AS played,
       count(*) FILTER (WHERE ts > os)::BIGINT AS wins, count(*) FILTER (WHERE ts = os)::BIGINT AS draws,
       count(*) FILTER (WHERE ts < os)::BIGINT AS losses, sum(ts)::BIGINT AS goals_for,
       sum(os)::BIGINT AS goals_against,
       (count(*) FILTER (WHERE ts > os))::DOUBLE / count(*) AS win_rate
FROM sides GROUP BY competition_id, season_id, home_away
"""

GOALS_BY_TEAM_SQL = LATEST_MATCHES_SQL + """,
sides AS (
  SELECT competition_id, season_id, home_team_id AS team_id, home_team_score AS gf, away_team_score AS ga FROM played
  UNION ALL
  SELECT competition_id, season_id, away_team_id, away_team_score, home_team_score FROM played)
SELECT competition_id, season_id, team_id, count(*)::BIGINT AS played_matches,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
FROM sides WHERE team_id IS NOT NULL GROUP BY competition_id, season_id, team_id
"""

HEAD_TO_HEAD_SQL = LATEST_MATCHES_SQL + """,
pairs AS (
  SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
         CASE WHEN home_team_id < away_team_id THEN home_team_score ELSE away_team_score END AS ga,
         CASE WHEN home_team_id < away_team_id THEN away_team_score ELSE home_team_score END AS gb
  FROM played
  WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id)
SELECT team_a, team_b, count(*)::BIGINT AS played, count(*) FILTER (WHERE ga > gb)::BIGINT AS team_a_wins,
       count(*) FILTER (WHERE ga < gb)::BIGINT AS team_b_wins, count(*) FILTER (WHERE ga = gb)::BIGINT AS draws,
       sum(ga)::BIGINT AS team_a_goals, sum(gb)::BIGINT AS team_b_goals
FROM pairs GROUP BY team_a, team_b
"""

GOALS_BY_MATCHDAY_SQL = LATEST_MATCHES_SQL + """
SELECT competition_id, season_id, match_matchday, count(*)::BIGINT AS played_matches,
       sum(home_team_score + away_team_score)::BIGINT AS goals,
       sum(home_team_score)::BIGINT AS home_goals, sum(away_team_score)::BIGINT AS away_goals
FROM played GROUP BY competition_id, season_id, match_matchday
"""

BIGGEST_WINS_SQL = LATEST_MATCHES_SQL + """,
ranked AS (
  SELECT competition_id, season_id, match_id,
         CASE WHEN home_team_score > away_team_score THEN home_team_id ELSE away_team_id END AS winner_team_id,
         home_team_score, away_team_score, abs(home_team_score - away_team_score) AS margin,
         row_number() OVER (PARTITION BY competition_id, season_id
                            ORDER BY abs(home_team_score - away_team_score) DESC,
                                     home_team_score + away_team_score DESC, match_id) AS rank
  FROM played WHERE home_team_score <> away_team_score)
SELECT competition_id, season_id, rank::INTEGER AS rank, match_id, winner_team_id, home_team_score,
       away_team_score, margin::INTEGER AS margin
FROM ranked WHERE rank <= 5
"""

# Each played match side, for the per-team questions below.
_SIDES_SQL = """,
sides AS (
  SELECT competition_id, season_id, match_id, match_datetime, home_team_id AS team_id, 'HOME' AS side,
         home_team_score AS ts, away_team_score AS os, home_team_id, away_team_id FROM played
  UNION ALL
  SELECT competition_id, season_id, match_id, match_datetime, away_team_id, 'AWAY',
         away_team_score, home_team_score, home_team_id, away_team_id FROM played)
"""

STANDINGS_FROM_MATCHES_SQL = LATEST_MATCHES_SQL + _SIDES_SQL + """,
typed AS (
  SELECT 'TOTAL' AS type, * FROM sides WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
  UNION ALL
  SELECT side, * FROM sides WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL),
tab AS (
  SELECT type, competition_id, season_id, team_id, count(*)::BIGINT AS played_games,
         count(*) FILTER (WHERE ts > os)::BIGINT AS won, count(*) FILTER (WHERE ts = os)::BIGINT AS draw,
         count(*) FILTER (WHERE ts < os)::BIGINT AS lost,
         sum(CASE WHEN ts > os THEN 3 WHEN ts = os THEN 1 ELSE 0 END)::BIGINT AS points,
         sum(ts)::BIGINT AS goals_for, sum(os)::BIGINT AS goals_against
  FROM typed GROUP BY type, competition_id, season_id, team_id)
SELECT type, competition_id, season_id, team_id,
       row_number() OVER (PARTITION BY type, competition_id, season_id
                          ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id)::INTEGER
         AS position,
       played_games, won, draw, lost, points, goals_for, goals_against,
       (goals_for - goals_against)::BIGINT AS goal_difference
FROM tab
"""

RECENT_FORM_SQL = LATEST_MATCHES_SQL + _SIDES_SQL + """,
lettered AS (
  SELECT team_id, competition_id, season_id,
         CASE WHEN ts > os THEN 'W' WHEN ts < os THEN 'L' ELSE 'D' END AS letter,
         row_number() OVER (PARTITION BY team_id, competition_id, season_id
                            ORDER BY match_datetime DESC, match_id DESC) AS rn,
         count(*) OVER (PARTITION BY team_id, competition_id, season_id) AS played
  FROM sides WHERE team_id IS NOT NULL AND match_datetime IS NOT NULL)
SELECT team_id, competition_id, season_id, max(played)::BIGINT AS played,
       string_agg(letter, ',' ORDER BY rn) AS form
FROM lettered WHERE rn <= 5 GROUP BY team_id, competition_id, season_id
"""

UNBEATEN_RUNS_SQL = LATEST_MATCHES_SQL + _SIDES_SQL + """,
ordered AS (
  SELECT team_id, competition_id, season_id, ts < os AS lost,
         sum(CASE WHEN ts < os THEN 1 ELSE 0 END) OVER (
           PARTITION BY team_id, competition_id, season_id ORDER BY match_datetime, match_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS losses_before
  FROM sides WHERE team_id IS NOT NULL AND match_datetime IS NOT NULL),
runs AS (
  SELECT team_id, competition_id, season_id, count(*) AS n, count(*) FILTER (WHERE lost) AS l
  FROM ordered GROUP BY team_id, competition_id, season_id, losses_before)
SELECT team_id, competition_id, season_id, sum(n)::BIGINT AS played, max(n - l)::BIGINT AS longest_unbeaten
FROM runs GROUP BY team_id, competition_id, season_id
"""

COMPETITIVE_BALANCE_SQL = LATEST_MATCHES_SQL + _SIDES_SQL + """,
total AS (
  SELECT competition_id, season_id, team_id, count(*) AS g,
         sum(CASE WHEN ts > os THEN 3 WHEN ts = os THEN 1 ELSE 0 END) AS points,
         sum(ts) AS gf, sum(os) AS ga
  FROM sides WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
  GROUP BY competition_id, season_id, team_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY competition_id, season_id
                               ORDER BY points DESC, gf - ga DESC, gf DESC, team_id) AS position
  FROM total),
per_season AS (
  SELECT competition_id, season_id, count(*) AS teams, avg(points / g) AS mean_ppg,
         stddev_pop(points / g) AS sd_ppg,
         max(points) FILTER (WHERE position = 1) - max(points) FILTER (WHERE position = 2) AS margin
  FROM ranked GROUP BY competition_id, season_id),
results AS (
  SELECT competition_id, season_id, count(*) AS n,
         count(*) FILTER (WHERE home_team_score > away_team_score) AS hw,
         count(*) FILTER (WHERE home_team_score = away_team_score) AS d
  FROM played GROUP BY competition_id, season_id)
SELECT r.competition_id, r.season_id, r.n::BIGINT AS played_matches, coalesce(p.teams, 0)::BIGINT AS teams,
       p.mean_ppg AS points_per_game_mean, p.sd_ppg AS points_per_game_stddev,
       p.margin::BIGINT AS title_margin, r.hw / r.n AS home_win_share, r.d / r.n AS draw_share
FROM results r LEFT JOIN per_season p
  ON r.competition_id IS NOT DISTINCT FROM p.competition_id AND r.season_id IS NOT DISTINCT FROM p.season_id
"""

WINNER_SCORE_MISMATCH_SQL = LATEST_MATCHES_SQL + """,
finished AS (
  SELECT match_id, competition_id, season_id, home_team_score, away_team_score, match_result,
         CASE WHEN home_team_score > away_team_score THEN 'HOME_TEAM'
              WHEN home_team_score < away_team_score THEN 'AWAY_TEAM' ELSE 'DRAW' END AS score_winner
  FROM match_rows
  WHERE match_status = 'FINISHED' AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL)
SELECT * FROM finished WHERE match_result IS NULL OR match_result <> score_winner
"""

DUPLICATE_MATCH_REPORT_SQL = LATEST_MATCHES_SQL + """
SELECT match_id, count(*)::BIGINT AS n_rows, list_sort(list_distinct(list(source_file))) AS source_files
FROM match_rows WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1
"""

# Every side of every de-duplicated match, with its result label.
_ALL_SIDES_SQL = """,
all_sides AS (
  SELECT home_team_id AS team_id, match_id, competition_id, season_id, match_date, 'Home' AS home_away,
         away_team_id AS opponent_team_id, home_team_score AS ts, away_team_score AS os, match_status
  FROM latest
  UNION ALL
  SELECT away_team_id, match_id, competition_id, season_id, match_date, 'Away', home_team_id,
         away_team_score, home_team_score, match_status
  FROM latest),
labelled AS (
  SELECT *, CASE WHEN match_status IS NOT NULL AND match_status <> 'FINISHED' THEN 'Not Played'
                 WHEN ts IS NULL OR os IS NULL THEN 'Unknown'
                 WHEN ts > os THEN 'Win' WHEN ts < os THEN 'Loss' ELSE 'Draw' END AS result
  FROM all_sides WHERE team_id IS NOT NULL)
"""

TEAM_RESULTS_SQL = LATEST_MATCHES_SQL + _ALL_SIDES_SQL + """
SELECT team_id, competition_id, season_id,
       count(*) FILTER (WHERE result = 'Win')::BIGINT AS wins,
       count(*) FILTER (WHERE result = 'Draw')::BIGINT AS draws,
       count(*) FILTER (WHERE result = 'Loss')::BIGINT AS losses,
       count(*) FILTER (WHERE result = 'Not Played')::BIGINT AS not_played,
       count(*) FILTER (WHERE result = 'Unknown')::BIGINT AS unknown,
       sum(ts) FILTER (WHERE result IN ('Win', 'Loss', 'Draw'))::BIGINT AS goals_for,
       sum(os) FILTER (WHERE result IN ('Win', 'Loss', 'Draw'))::BIGINT AS goals_against
FROM labelled GROUP BY team_id, competition_id, season_id
"""

TEAM_MATCH_HISTORY_SQL = LATEST_MATCHES_SQL + _ALL_SIDES_SQL + """
SELECT team_id, match_id, competition_id, season_id, match_date, home_away, opponent_team_id,
       ts AS team_score, os AS opponent_score, result
FROM labelled
"""

REFEREE_WORKLOAD_SQL = LATEST_MATCHES_SQL + """,
refs AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(m, '$.id') AS INTEGER) AS match_id,
         TRY_CAST(json_extract_string(r, '$.id') AS INTEGER) AS refree_id
  FROM (SELECT m, unnest(json_extract(m, '$.referees[*]')) AS r FROM elements
        WHERE json_type(m, '$.referees') = 'ARRAY')),
facts AS (SELECT DISTINCT match_id, competition_id, match_date FROM match_rows WHERE match_id IS NOT NULL)
SELECT refree_id, count(DISTINCT refs.match_id)::BIGINT AS matches,
       count(DISTINCT competition_id)::BIGINT AS competitions,
       min(match_date) AS first_match_date, max(match_date) AS last_match_date
FROM refs LEFT JOIN facts USING (match_id)
WHERE refree_id IS NOT NULL AND refs.match_id IS NOT NULL
GROUP BY refree_id
"""

# Standings entries of the staging documents, one row per team and competition-season
# from the TOTAL blocks (most games, then points, then goals for); a common start for
# the SQL versions of the standings questions.
TOTAL_STANDINGS_SQL = """
WITH sdocs AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.competition.id') AS INTEGER) AS competition_id,
         TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
         json_extract(raw_data, '$.standings[*]') AS blocks
  FROM standings_raw),
sblocks AS (SELECT competition_id, season_id, unnest(blocks) AS b FROM sdocs),
sentries AS (
  SELECT competition_id, season_id, json_extract_string(b, '$.stage') AS stage,
         json_extract_string(b, '$.type') AS type, unnest(json_extract(b, '$.table[*]')) AS t
  FROM sblocks WHERE json_type(b, '$.table') = 'ARRAY'),
srows AS (
  SELECT TRY_CAST(json_extract_string(t, '$.team.id') AS INTEGER) AS team_id, competition_id, season_id,
         stage, type,
         TRY_CAST(json_extract_string(t, '$.position') AS INTEGER) AS team_position,
         TRY_CAST(json_extract_string(t, '$.playedGames') AS INTEGER) AS played_games,
         TRY_CAST(json_extract_string(t, '$.points') AS INTEGER) AS points,
         TRY_CAST(json_extract_string(t, '$.goalsFor') AS INTEGER) AS goals_for,
         TRY_CAST(json_extract_string(t, '$.goalDifference') AS INTEGER) AS goals_difference
  FROM sentries),
total AS (
  SELECT * FROM srows
  WHERE type = 'TOTAL' AND team_id IS NOT NULL AND competition_id IS NOT NULL AND season_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY team_id, competition_id, season_id
    ORDER BY played_games DESC NULLS LAST, points DESC NULLS LAST, goals_for DESC NULLS LAST,
             goals_difference DESC NULLS LAST, team_position DESC NULLS LAST, stage DESC NULLS LAST) = 1)
"""

COMPETITION_LEADERS_SQL = TOTAL_STANDINGS_SQL + """,
ranked AS (
  SELECT competition_id, season_id, team_id, points, goals_difference, goals_for,
         row_number() OVER (PARTITION BY competition_id, season_id
                            ORDER BY points DESC NULLS LAST, goals_difference DESC NULLS LAST,
                                     goals_for DESC NULLS LAST, team_id) AS rank
  FROM total)
SELECT competition_id, season_id, rank::INTEGER AS rank, team_id, points, goals_difference, goals_for
FROM ranked WHERE rank <= 3
"""

TEAM_SEASON_TREND_SQL = TOTAL_STANDINGS_SQL + """,
years AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
         min(TRY_CAST(json_extract_string(raw_data, '$.filters.season') AS INTEGER)) AS season_year
  FROM scorers_raw
  WHERE TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) IS NOT NULL
    AND TRY_CAST(json_extract_string(raw_data, '$.filters.season') AS INTEGER) IS NOT NULL
  GROUP BY 1),
trend AS (
  SELECT t.team_id, t.competition_id, t.season_id, y.season_year, t.team_position, t.points,
         max({'y': y.season_year, 's': t.season_id, 'pt': t.points, 'po': t.team_position}) OVER (
           PARTITION BY t.team_id, t.competition_id ORDER BY y.season_year
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM total t JOIN years y USING (season_id))
SELECT team_id, competition_id, season_id, season_year, team_position, points,
       prev.y AS prev_season_year, points - prev.pt AS points_change,
       team_position - prev.po AS position_change FROM trend
"""

STANDINGS_RECONCILIATION_SQL = TOTAL_STANDINGS_SQL + "," + LATEST_MATCHES_SQL.replace("WITH ", "", 1) + """,
computed AS (
  SELECT team_id, competition_id, season_id, count(*)::BIGINT AS computed_played,
         sum(CASE WHEN ts > os THEN 3 WHEN ts = os THEN 1 ELSE 0 END)::BIGINT AS computed_points,
         sum(ts - os)::BIGINT AS computed_goal_difference
  FROM (SELECT competition_id, season_id, home_team_id AS team_id, home_team_score AS ts,
               away_team_score AS os FROM played
        UNION ALL
        SELECT competition_id, season_id, away_team_id, away_team_score, home_team_score FROM played)
  WHERE team_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(s.team_id, c.team_id) AS team_id, coalesce(s.competition_id, c.competition_id) AS competition_id,
       coalesce(s.season_id, c.season_id) AS season_id,
       s.played_games AS supplied_played, c.computed_played, s.points AS supplied_points, c.computed_points,
       s.goals_difference AS supplied_goal_difference, c.computed_goal_difference,
       coalesce(s.team_id IS NOT NULL AND c.team_id IS NOT NULL AND s.played_games = c.computed_played
                AND s.points = c.computed_points AND s.goals_difference = c.computed_goal_difference, false)
         AS consistent
FROM total s FULL OUTER JOIN computed c
  ON s.team_id IS NOT DISTINCT FROM c.team_id AND s.competition_id IS NOT DISTINCT FROM c.competition_id
 AND s.season_id IS NOT DISTINCT FROM c.season_id
"""

# Scorer entries of the staging documents with the document's competition and season.
SCORER_ROWS_SQL = """
WITH cdocs AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.competition.id') AS INTEGER) AS competition_id,
         TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
         json_extract(raw_data, '$.scorers[*]') AS entries
  FROM scorers_raw),
centries AS (SELECT competition_id, season_id, unnest(entries) AS e FROM cdocs),
scorer_rows AS (
  SELECT TRY_CAST(json_extract_string(e, '$.player.id') AS INTEGER) AS player_id,
         TRY_CAST(json_extract_string(e, '$.team.id') AS INTEGER) AS team_id, season_id, competition_id,
         TRY_CAST(json_extract_string(e, '$.playedMatches') AS BIGINT) AS played_matches,
         TRY_CAST(json_extract_string(e, '$.goals') AS BIGINT) AS goals,
         TRY_CAST(json_extract_string(e, '$.assists') AS BIGINT) AS assists,
         TRY_CAST(json_extract_string(e, '$.penalties') AS BIGINT) AS penalties
  FROM centries)
"""

TOP_CONTRIBUTORS_SQL = SCORER_ROWS_SQL + """,
sums AS (
  SELECT competition_id, season_id, player_id, sum(coalesce(goals, 0))::BIGINT AS goals,
         sum(coalesce(assists, 0))::BIGINT AS assists, sum(coalesce(played_matches, 0))::BIGINT AS played_matches
  FROM scorer_rows
  WHERE player_id IS NOT NULL AND competition_id IS NOT NULL AND season_id IS NOT NULL
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, goals + assists AS contributions,
         row_number() OVER (PARTITION BY competition_id, season_id
                            ORDER BY goals + assists DESC, goals DESC, player_id) AS rank
  FROM sums)
SELECT competition_id, season_id, rank::INTEGER AS rank, player_id, goals, assists, played_matches,
       contributions::BIGINT AS contributions,
       CASE WHEN played_matches = 0 THEN NULL ELSE contributions / played_matches END AS contribution_per_match
FROM ranked WHERE rank <= 10
"""

PLAYER_COMPETITION_HISTORY_SQL = SCORER_ROWS_SQL + """,
sums AS (
  SELECT player_id, competition_id, season_id, team_id, sum(played_matches)::BIGINT AS played_matches,
         sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists, sum(penalties)::BIGINT AS penalties
  FROM scorer_rows WHERE player_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN played_matches IS NULL OR played_matches = 0 THEN NULL
               ELSE (coalesce(goals, 0) + coalesce(assists, 0)) / played_matches END AS ratio
FROM sums
"""

PLAYER_SEASON_TREND_SQL = """
WITH d AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.filters.season') AS INTEGER) AS season_year,
         unnest(json_extract(raw_data, '$.scorers[*]')) AS e
  FROM scorers_raw WHERE json_type(raw_data, '$.scorers') = 'ARRAY'),
r AS (
  SELECT TRY_CAST(json_extract_string(e, '$.player.id') AS INTEGER) AS player_id, season_year,
         TRY_CAST(json_extract_string(e, '$.goals') AS BIGINT) AS goals,
         TRY_CAST(json_extract_string(e, '$.assists') AS BIGINT) AS assists
  FROM d),
y AS (
  SELECT player_id, season_year, sum(coalesce(goals, 0))::BIGINT AS goals,
         sum(coalesce(assists, 0))::BIGINT AS assists
  FROM r WHERE player_id IS NOT NULL AND season_year IS NOT NULL GROUP BY 1, 2)
SELECT player_id, season_year, goals, assists, lag(season_year) OVER w AS prev_season_year,
       goals - lag(goals) OVER w AS goals_change, assists - lag(assists) OVER w AS assists_change
FROM y WINDOW w AS (PARTITION BY player_id ORDER BY season_year)
"""

STANDINGS_TABLE_SQL = f"""
WITH st AS ({INT_STANDINGS_SQL}), teams AS ({INT_TEAMS_SQL})
SELECT st.competition_id, st.season_id, st.stage, st.type, st.team_id, t.team_name, t.team_tla, t.team_crest,
       st.team_position, st.played_games, st.won, st.draw, st.lost, st.goals_for, st.goals_against,
       st.goals_difference, st.points, st.form
FROM st LEFT JOIN teams t ON st.team_id = t.team_id
WHERE st.type = 'TOTAL'
"""

_TEAM_COLUMNS = ["area_code", "area_flag", "area_id", "area_name", "team_address", "team_club_colors",
                 "team_crest", "team_founded", "team_name", "team_short_name", "team_tla", "team_venue",
                 "team_website"]

TEAM_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH teams AS ({INT_TEAMS_SQL}),
per_team AS (
  SELECT team_id, count(*) AS variants,
         {", ".join(f"(count(DISTINCT {c}) + CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END) > 1 AS d_{c}" for c in _TEAM_COLUMNS)}
  FROM teams WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1)
SELECT team_id, variants::BIGINT AS variants,
       list_filter([{", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in _TEAM_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM per_team
"""

PLAYER_NAME_CONFLICTS_SQL = _PEOPLE_SQL + """,
squad AS (SELECT DISTINCT TRY_CAST(json_extract_string(s, '$.id') AS INTEGER) AS player_id,
                 json_extract_string(s, '$.name') AS squad_name FROM squad_entries),
scorer AS (SELECT DISTINCT TRY_CAST(json_extract_string(e, '$.player.id') AS INTEGER) AS player_id,
                  coalesce(json_extract_string(e, '$.player.firstName'), '') || ' '
                    || coalesce(json_extract_string(e, '$.player.lastName'), '') AS scorer_name
           FROM scorer_entries)
SELECT player_id, squad_name, scorer_name FROM squad JOIN scorer USING (player_id)
WHERE player_id IS NOT NULL AND squad_name IS DISTINCT FROM scorer_name
"""
