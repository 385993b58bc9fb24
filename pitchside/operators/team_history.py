"""Team details over time, and matches with the details that held at kick-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.entities import team_rows

SHOWN = ("team_name", "team_tla", "team_venue", "team_website")


def team_periods(documents: DataFrame) -> DataFrame:
    """One row per team and period in which its details stayed the same.

    ``documents`` holds every version of the teams documents: source_file, valid_from and
    raw_data.  Of several versions of a team at one instant, that of the greater file
    counts, then the later in the document.  The last period is open: ``valid_to`` is NULL.
    """
    rows = team_rows(documents, keep=("source_file", "valid_from")).where("team_id is not null")
    details = [c for c in rows.columns if c not in ("team_id", "source_file", "valid_from", "place")]
    versions = rows.groupBy("team_id", "valid_from").agg(
        F.max_by(F.struct(*details), F.struct("source_file", "place")).alias("details"))
    in_time = Window.partitionBy("team_id").orderBy("valid_from")
    starts = versions.withColumn("_before", F.lag("details").over(in_time)).where(
        ~F.equal_null("details", "_before"))
    return starts.select("team_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "details.*")


def team_matches_as_of(matches: DataFrame, periods: DataFrame) -> DataFrame:
    """Two rows per match, Home and Away, with the team's details at kick-off.

    A match before the team's first period, or without a date, gets the first one.  The
    periods and matches of a team are put in one order of time, and each match takes the
    last period before it, so no match is compared with all periods.
    """
    sides = matches.select("match_id", "match_datetime", F.inline(F.array(*[
        F.struct(F.lit(side).alias("home_away"), F.col(team).alias("team_id"))
        for side, team in (("Home", "home_team_id"), ("Away", "away_team_id"))]))).where("team_id is not null")
    period = F.struct("valid_from", "valid_to", *SHOWN).alias("period")
    dated = periods.select("team_id", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), period)
    played = sides.select("team_id", F.col("match_datetime").alias("at"), F.lit(1).alias("kind"),
                          F.struct("match_id", "home_away", "match_datetime").alias("match"))
    before = Window.partitionBy("team_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (dated.unionByName(played, allowMissingColumns=True)
             .withColumn("held", F.last("period", ignorenulls=True).over(before)).where("kind = 1"))
    first = periods.groupBy("team_id").agg(F.min_by(F.struct("valid_from", "valid_to", *SHOWN), "valid_from")
                                           .alias("first"))
    return found.join(first, "team_id", "left").withColumn("held", F.coalesce("held", "first")).select(
        "match.match_id", "match.home_away", "team_id", "match.match_datetime", *[f"held.{c}" for c in SHOWN],
        "held.valid_from", "held.valid_to")
