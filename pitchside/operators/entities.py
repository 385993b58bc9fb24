"""Entity tables: staging JSON documents flattened into typed rows.

Each operator reads one or two staging tables (``source_file``,
``ingestion_timestamp``, ``raw_data``) and parses only the paths it needs.
Arrays are unnested with ``posexplode_outer`` and a NULL-position filter, so
the plan holds a single ``from_json`` per document scan.  Ids are typed with
``try_cast`` so an id sent as a JSON number or as numeric text is the same
integer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.json import as_int, as_long

MATCHES_SCHEMA = (
    "matches array<struct<id string, utcDate string, status string, matchday string,"
    " stage string, `group` string, competition struct<id string>, season struct<id string>,"
    " homeTeam struct<id string>, awayTeam struct<id string>,"
    " score struct<winner string, duration string, fullTime struct<home string, away string>>>>")
REFEREES_SCHEMA = (
    "matches array<struct<id string,"
    " referees array<struct<id string, name string, nationality string>>>>")
TEAMS_SCHEMA = (
    "teams array<struct<id string, name string, shortName string, tla string, crest string,"
    " address string, website string, founded string, clubColors string, venue string,"
    " area struct<id string, name string, code string, flag string>>>")
SQUADS_SCHEMA = (
    "competition struct<id string>, season struct<id string>,"
    " teams array<struct<id string, squad array<struct<id string, name string,"
    " position string, dateOfBirth string, nationality string>>>>")
SCORERS_SCHEMA = (
    "filters struct<season string>, competition struct<id string>, season struct<id string>,"
    " scorers array<struct<player struct<id string, firstName string, lastName string,"
    " dateOfBirth string, nationality string, section string, position string, shirtNumber string>,"
    " team struct<id string>, playedMatches string, goals string, assists string, penalties string>>")
COMPETITION_SCHEMA = "competition struct<id string, name string, code string, type string, emblem string>"
SEASON_SCHEMA = (
    "filters struct<season string>,"
    " season struct<id string, startDate string, endDate string, currentMatchday string>")
STANDINGS_SCHEMA = (
    "competition struct<id string>, season struct<id string>,"
    " standings array<struct<stage string, type string, `table` array<struct<"
    " team struct<id string>, position string, playedGames string, form string, won string,"
    " draw string, lost string, points string, goalsFor string, goalsAgainst string,"
    " goalDifference string>>>>")

ENVELOPE = ("source_file", "ingestion_timestamp")
# Where a row was found: its staging file, when that was loaded, and the place in the document.
ORIGIN = (*ENVELOPE, "place")

# Every path any entity table reads, per resource: parsing a document once with this
# schema serves all the entity tables built from that resource.
DOCUMENT_SCHEMAS = {
    "matches": (
        "matches array<struct<id string, utcDate string, status string, matchday string,"
        " stage string, `group` string, competition struct<id string>, season struct<id string>,"
        " homeTeam struct<id string>, awayTeam struct<id string>,"
        " score struct<winner string, duration string, fullTime struct<home string, away string>>,"
        " referees array<struct<id string, name string, nationality string>>>>"),
    "teams": (
        "competition struct<id string>, season struct<id string>,"
        " teams array<struct<id string, name string, shortName string, tla string, crest string,"
        " address string, website string, founded string, clubColors string, venue string,"
        " area struct<id string, name string, code string, flag string>,"
        " squad array<struct<id string, name string, position string, dateOfBirth string,"
        " nationality string>>>>"),
    "scorers": (
        "filters struct<season string>,"
        " competition struct<id string, name string, code string, type string, emblem string>,"
        " season struct<id string, startDate string, endDate string, currentMatchday string>,"
        " scorers array<struct<player struct<id string, firstName string, lastName string,"
        " dateOfBirth string, nationality string, section string, position string, shirtNumber string>,"
        " team struct<id string>, playedMatches string, goals string, assists string, penalties string>>"),
    "standings": STANDINGS_SCHEMA,
}


def parse_documents(raw: DataFrame, resource: str) -> DataFrame:
    """Staging rows with the document parsed once into ``doc`` (all paths the entity
    tables of that resource read).  Entity operators accept this in place of the raw
    staging rows."""
    return raw.select(*ENVELOPE, F.from_json("raw_data", DOCUMENT_SCHEMAS[resource]).alias("doc"))


def document(raw: DataFrame, schema: str) -> Column:
    """The parsed document: the ``doc`` column of parsed rows, else ``raw_data`` parsed
    with the operator's own minimal schema."""
    return F.col("doc") if "doc" in raw.columns else F.from_json("raw_data", schema)


def elements(raw: DataFrame, schema: str, array: str, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """One row per element of a root array: ``keep`` columns, ``doc`` (the parsed root),
    ``pos`` (the element's index) and ``e`` (the element).

    A missing, empty or non-array value yields no rows for that document.
    """
    parsed = raw.select(*keep, document(raw, schema).alias("doc"))
    return (parsed.select(*keep, "doc", F.posexplode_outer(f"doc.{array}").alias("pos", "e"))
            .where(F.col("pos").isNotNull()))


def nested_elements(rows: DataFrame, array: str, name: str) -> DataFrame:
    """One row per element ``name`` of an array inside the elements ``e``, with its ``place``."""
    inner = rows.select(*rows.columns, F.posexplode_outer(f"e.{array}").alias("_inner", name))
    return inner.where(F.col("_inner").isNotNull()).withColumn(
        "place", F.shiftleft(F.col("pos").cast("long"), 32) + F.col("_inner")).drop("_inner")


def scorer_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a missing part counts as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


# ---------------------------------------------------------------- matches

INT_MATCHES_COLUMNS = (
    "competition_id", "season_id", "match_id", "match_date", "match_datetime", "match_status",
    "match_matchday", "match_stage", "match_group", "home_team_id", "away_team_id",
    "match_result", "winner_team_id", "duration", "home_team_score", "away_team_score")


def match_rows(matches_raw: DataFrame, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """``int_matches`` columns plus the kick-off as text, the ``keep`` columns (source file and
    load time) and the element index."""
    e = F.col("e")
    m = elements(matches_raw, MATCHES_SCHEMA, "matches", keep)
    home = as_int(e["homeTeam"]["id"])
    away = as_int(e["awayTeam"]["id"])
    winner = e["score"]["winner"]
    kickoff = e["utcDate"].try_cast("timestamp")
    return m.select(
        as_int(e["competition"]["id"]).alias("competition_id"),
        as_int(e["season"]["id"]).alias("season_id"),
        as_int(e["id"]).alias("match_id"),
        F.to_date(kickoff).alias("match_date"),
        kickoff.alias("match_datetime"),
        e["status"].alias("match_status"),
        as_int(e["matchday"]).alias("match_matchday"),
        e["stage"].alias("match_stage"),
        e["group"].alias("match_group"),
        home.alias("home_team_id"),
        away.alias("away_team_id"),
        winner.alias("match_result"),
        F.when(winner == "HOME_TEAM", home).when(winner == "AWAY_TEAM", away).alias("winner_team_id"),
        e["score"]["duration"].alias("duration"),
        as_int(e["score"]["fullTime"]["home"]).alias("home_team_score"),
        as_int(e["score"]["fullTime"]["away"]).alias("away_team_score"),
        e["utcDate"].alias("kickoff_text"), *keep, "pos",
    )


def int_matches(matches_raw: DataFrame) -> DataFrame:
    """One row per match element of every matches document, not de-duplicated.

    Competition and season come from the element itself.  ``winner_team_id``
    follows ``score.winner`` and ignores the scores.
    """
    return match_rows(matches_raw).select(*INT_MATCHES_COLUMNS)


def latest_matches(matches_raw: DataFrame) -> DataFrame:
    """``int_matches`` with one row per non-NULL match_id.

    A match listed in several files keeps the row of the most recently loaded
    file, ties going to the greater file name, then the later array element.
    The choice is a ``max_by`` aggregate, so it combines map-side and a hot
    match id never gathers its rows in one place.
    """
    rows = match_rows(matches_raw).where(F.col("match_id").isNotNull())
    payload = F.struct(*[c for c in INT_MATCHES_COLUMNS if c != "match_id"])
    order = F.struct("ingestion_timestamp", "source_file", "pos")
    return (rows.groupBy("match_id")
            .agg(F.max_by(payload, order).alias("m"))
            .select(*[F.col("match_id") if c == "match_id" else F.col(f"m.{c}").alias(c)
                      for c in INT_MATCHES_COLUMNS]))


def int_referees(matches_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per match element and listed referee; a missing, empty or null list gives none."""
    m = elements(matches_raw, REFEREES_SCHEMA, "matches", keep)
    r = m.select(*keep, F.col("e.id").alias("mid"), F.explode("e.referees").alias("r"))
    return r.select(
        as_int(F.col("mid")).alias("match_id"),
        as_int(F.col("r.id")).alias("refree_id"),
        F.col("r.name").alias("refree_name"),
        F.col("r.nationality").alias("refree_nationality"),
        *keep,
    )


# ---------------------------------------------------------------- teams and players

def team_rows(teams_raw: DataFrame, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """``int_teams`` columns of every listed team, with the ``keep`` columns and its place."""
    e = F.col("e")
    t = elements(teams_raw, TEAMS_SCHEMA, "teams", keep)
    return t.select(
        as_int(e["id"]).alias("team_id"),
        as_int(e["area"]["id"]).alias("area_id"),
        e["area"]["name"].alias("area_name"),
        e["area"]["code"].alias("area_code"),
        e["area"]["flag"].alias("area_flag"),
        e["name"].alias("team_name"),
        e["shortName"].alias("team_short_name"),
        e["tla"].alias("team_tla"),
        e["crest"].alias("team_crest"),
        e["address"].alias("team_address"),
        e["website"].alias("team_website"),
        e["founded"].alias("team_founded"),
        e["clubColors"].alias("team_club_colors"),
        e["venue"].alias("team_venue"),
        *keep, F.col("pos").cast("long").alias("place"),
    )


def int_teams(teams_raw: DataFrame) -> DataFrame:
    """Distinct teams with their area; one row per distinct combination of all columns,
    so a team whose venue differs between documents appears once per variant."""
    return team_rows(teams_raw, keep=()).drop("place").distinct()


def squad_members(teams_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per squad entry: the document's competition and season ids, the team id,
    the raw squad element ``s`` and its place."""
    t = nested_elements(elements(teams_raw, SQUADS_SCHEMA, "teams", keep), "squad", "s")
    return t.select(
        *keep,
        as_int(F.col("doc.competition.id")).alias("competition_id"),
        as_int(F.col("doc.season.id")).alias("season_id"),
        as_int(F.col("e.id")).alias("team_id"),
        "s", "place",
    )


def scorer_entries(scorers_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per scorers[] element with the document's competition, season and year, and
    its place."""
    s = elements(scorers_raw, SCORERS_SCHEMA, "scorers", keep=keep)
    return s.select(
        *keep,
        as_int(F.col("doc.competition.id")).alias("competition_id"),
        as_int(F.col("doc.season.id")).alias("season_id"),
        F.col("doc.filters.season").alias("season_year"),
        F.col("e").alias("s"), F.col("pos").cast("long").alias("place"),
    )


def null_spread_key(c: Column, spread_by: list[str]) -> Column:
    """A bigint join key where a NULL id is replaced by a value outside the int range that
    depends on the ``spread_by`` columns, so NULL rows never match and spread over all tasks."""
    spread = F.shiftrightunsigned(F.xxhash64(*[F.col(x) for x in spread_by]), 2)
    return F.coalesce(c.cast("bigint"), F.lit(2 ** 31) + spread)


def player_rows(teams_raw: DataFrame, scorers_raw: DataFrame, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """``int_players`` columns of every entry, with the ``keep`` columns and its place."""
    squad = squad_members(teams_raw, keep).select(
        *keep, "place",
        as_int(F.col("s.id")).alias("player_id"),
        F.col("s.name").alias("player_name"),
        F.col("s.dateOfBirth").alias("player_dateofbirth"),
        F.col("s.nationality").alias("player_nationality"),
    )
    scorers = scorer_entries(scorers_raw, keep).select(
        *keep, "place",
        as_int(F.col("s.player.id")).alias("player_id"),
        scorer_name(F.col("s.player.firstName"), F.col("s.player.lastName")).alias("player_name"),
        F.col("s.player.dateOfBirth").alias("player_dateofbirth"),
        F.col("s.player.nationality").alias("player_nationality"),
    )
    squad_ids = squad.where(F.col("player_id").isNotNull()).select(
        F.col("player_id").cast("bigint").alias("squad_player_id")).distinct()
    # Files of documents compress well, so their size doesn't tell whether the ids would fit the driver.
    scorer_only = (scorers.withColumn("_k", null_spread_key(F.col("player_id"), scorers.columns))
                   .join(squad_ids.hint("merge"), F.col("_k") == F.col("squad_player_id"), "left_anti")
                   .drop("_k"))
    return squad.unionByName(scorer_only)


def int_players(teams_raw: DataFrame, scorers_raw: DataFrame) -> DataFrame:
    """Squad players, plus scorer entries whose id is in no squad of any document.

    Squad data wins.  A scorer-only name is first name, a space and last name
    with missing parts as empty text.  A NULL scorer id never matches a squad
    id, so it always stays.  The result is distinct over its four columns.
    """
    return player_rows(teams_raw, scorers_raw, keep=()).drop("place").distinct()


MEMBERSHIP_IDS = ("player_id", "team_id", "season_id", "competition_id")
SCORER_ATTRIBUTES = ("player_section", "scorer_position", "player_shirt_number")


def _complete_ids() -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in MEMBERSHIP_IDS])


def entry_key(*columns: str) -> Column:
    """A digest of the columns' values that tells NULL from every text."""
    return F.md5(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])))


def squad_memberships(teams_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ids and position of every squad entry, and the ``entry`` that it and its equals are."""
    squad = squad_members(teams_raw, keep).withColumn("player_id", as_int(F.col("s.id"))).select(
        *MEMBERSHIP_IDS, F.col("s.position").alias("squad_position"), *keep)
    return squad.withColumn("entry", F.when(_complete_ids(), entry_key(*MEMBERSHIP_IDS, "squad_position"))
                            .otherwise(entry_key(*MEMBERSHIP_IDS)))


def scorer_memberships(scorers_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same for every scorer entry, with section, position and shirt number."""
    scorers = scorer_entries(scorers_raw, keep).select(
        as_int(F.col("s.player.id")).alias("player_id"),
        as_int(F.col("s.team.id")).alias("team_id"), "season_id", "competition_id",
        F.col("s.player.section").alias("player_section"),
        F.col("s.player.position").alias("scorer_position"),
        as_int(F.col("s.player.shirtNumber")).alias("player_shirt_number"), *keep)
    return scorers.withColumn("entry", F.when(_complete_ids(), entry_key(*MEMBERSHIP_IDS, *SCORER_ATTRIBUTES))
                              .otherwise(entry_key(*MEMBERSHIP_IDS)))


def membership_rows(teams_raw: DataFrame, scorers_raw: DataFrame) -> DataFrame:
    """``int_player_team_season`` columns and the ``entries`` that each row was made from."""
    ids = list(MEMBERSHIP_IDS)
    # An entry follows from the other columns, so it's found again after the rows were moved.
    squad = squad_memberships(teams_raw).drop("entry").distinct()
    scorers = scorer_memberships(scorers_raw).drop("entry").distinct()
    complete = _complete_ids()
    joined = (squad.where(complete).withColumn("_sq", F.lit(True))
              .join(scorers.where(complete).withColumn("_sc", F.lit(True)), ids, "full"))
    in_squad, in_scorers = F.col("_sq").isNotNull(), F.col("_sc").isNotNull()
    matched = joined.select(
        *ids, "player_section",
        F.coalesce("squad_position", "scorer_position").alias("player_position"),
        "player_shirt_number",
        F.when(in_squad & in_scorers, F.lit("both"))
         .when(in_squad, F.lit("squad"))
         .when(in_scorers, F.lit("scorers")).alias("relationship_source"),
        F.array_compact(F.array(
            F.when(in_squad, entry_key(*ids, "squad_position")),
            F.when(in_scorers, entry_key(*ids, *SCORER_ATTRIBUTES)))).alias("entries"),
    )
    partial = (squad.where(~complete).select(*ids)
               .unionByName(scorers.where(~complete).select(*ids)).distinct()
               .select(*ids, F.lit(None).cast("string").alias("player_section"),
                       F.lit(None).cast("string").alias("player_position"),
                       F.lit(None).cast("int").alias("player_shirt_number"),
                       F.lit(None).cast("string").alias("relationship_source"),
                       F.array(entry_key(*ids)).alias("entries")))
    return matched.unionByName(partial)


def int_player_team_season(teams_raw: DataFrame, scorers_raw: DataFrame) -> DataFrame:
    """Player-team-season-competition membership from squads and scorers.

    Squad rows carry the position; scorer rows carry section, position and
    shirt number.  Keys with all four ids present are matched with a full
    outer join, one row per pair of matching rows, labelled ``both``,
    ``squad`` or ``scorers``.  A key with a NULL id can match nothing, so it
    appears once with NULL attributes and a NULL label.
    """
    return membership_rows(teams_raw, scorers_raw).drop("entries")


# ---------------------------------------------------------------- scorers, competitions, seasons

def int_scorers(scorers_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Appearances, goals, assists and penalties per scorers[] entry, ids of competition
    and season from the document root; not de-duplicated."""
    return scorer_entries(scorers_raw, keep).select(
        as_int(F.col("s.player.id")).alias("player_id"),
        as_int(F.col("s.team.id")).alias("team_id"),
        "season_id", "competition_id",
        as_long(F.col("s.playedMatches")).alias("played_matches"),
        as_long(F.col("s.goals")).alias("goals"),
        as_long(F.col("s.assists")).alias("assists"),
        as_long(F.col("s.penalties")).alias("penalties"),
        *keep,
    )


def competition_rows(scorers_raw: DataFrame, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """``int_competitions`` columns of every scorers document, with the ``keep`` columns."""
    c = document(scorers_raw, COMPETITION_SCHEMA)["competition"]
    return scorers_raw.select(
        as_int(c["id"]).alias("competition_id"),
        c["name"].alias("competition_name"),
        c["code"].alias("competition_code"),
        c["type"].alias("competition_type"),
        c["emblem"].alias("competition_emblem"),
        *keep, F.lit(0).cast("long").alias("place"),
    )


def int_competitions(scorers_raw: DataFrame) -> DataFrame:
    """Distinct competition headers of the scorers documents (whole-row distinct)."""
    return competition_rows(scorers_raw, keep=()).drop("place").distinct()


def season_rows(scorers_raw: DataFrame, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """``int_seasons`` columns of every scorers document, with the ``keep`` columns."""
    d = document(scorers_raw, SEASON_SCHEMA)
    return scorers_raw.select(*keep, d.alias("d")).select(
        as_int(F.col("d.season.id")).alias("season_id"),
        F.col("d.filters.season").alias("season_year"),
        F.col("d.season.startDate").alias("season_start_date"),
        F.col("d.season.endDate").alias("season_end_date"),
        F.col("d.season.currentMatchday").alias("season_current_matchday"),
        *keep, F.lit(0).cast("long").alias("place"),
    )


def int_seasons(scorers_raw: DataFrame) -> DataFrame:
    """Distinct season headers of the scorers documents; year, dates and current
    matchday stay text."""
    return season_rows(scorers_raw, keep=()).drop("place").distinct()


# ---------------------------------------------------------------- standings

def standing_rows(standings_raw: DataFrame, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """``int_standings`` columns of every table entry, with the ``keep`` columns and its place."""
    b = nested_elements(elements(standings_raw, STANDINGS_SCHEMA, "standings", keep), "table", "t")
    rows = b.select(
        as_int(F.col("doc.competition.id")).alias("competition_id"),
        as_int(F.col("doc.season.id")).alias("season_id"),
        F.col("e.stage").alias("stage"), F.col("e.type").alias("type"), "t", *keep, "place",
    )
    t = F.col("t")
    return rows.select(
        as_int(t["team"]["id"]).alias("team_id"),
        "competition_id", "season_id", "stage", "type",
        as_int(t["position"]).alias("team_position"),
        as_int(t["playedGames"]).alias("played_games"),
        t["form"].alias("form"),
        as_int(t["won"]).alias("won"),
        as_int(t["draw"]).alias("draw"),
        as_int(t["lost"]).alias("lost"),
        as_int(t["points"]).alias("points"),
        as_int(t["goalsFor"]).alias("goals_for"),
        as_int(t["goalsAgainst"]).alias("goals_against"),
        as_int(t["goalDifference"]).alias("goals_difference"),
        *keep, "place",
    )


def int_standings(standings_raw: DataFrame) -> DataFrame:
    """One row per table entry of every standings block, all stages and types kept,
    figures as supplied."""
    return standing_rows(standings_raw, keep=()).drop("place")


# ---------------------------------------------------------------- the same tables in SQL

INT_COMPETITIONS_SQL = """
SELECT DISTINCT TRY_CAST(json_extract_string(raw_data, '$.competition.id') AS INTEGER) AS competition_id,
       json_extract_string(raw_data, '$.competition.name') AS competition_name,
       json_extract_string(raw_data, '$.competition.code') AS competition_code,
       json_extract_string(raw_data, '$.competition.type') AS competition_type,
       json_extract_string(raw_data, '$.competition.emblem') AS competition_emblem
FROM scorers_raw
"""

INT_SEASONS_SQL = """
SELECT DISTINCT TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
       json_extract_string(raw_data, '$.filters.season') AS season_year,
       json_extract_string(raw_data, '$.season.startDate') AS season_start_date,
       json_extract_string(raw_data, '$.season.endDate') AS season_end_date,
       json_extract_string(raw_data, '$.season.currentMatchday') AS season_current_matchday
FROM scorers_raw
"""

INT_TEAMS_SQL = """
WITH t AS (SELECT unnest(json_extract(raw_data, '$.teams[*]')) AS e FROM teams_raw
           WHERE json_type(raw_data, '$.teams') = 'ARRAY')
SELECT DISTINCT TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) AS team_id,
       TRY_CAST(json_extract_string(e, '$.area.id') AS INTEGER) AS area_id,
       json_extract_string(e, '$.area.name') AS area_name, json_extract_string(e, '$.area.code') AS area_code,
       json_extract_string(e, '$.area.flag') AS area_flag, json_extract_string(e, '$.name') AS team_name,
       json_extract_string(e, '$.shortName') AS team_short_name, json_extract_string(e, '$.tla') AS team_tla,
       json_extract_string(e, '$.crest') AS team_crest, json_extract_string(e, '$.address') AS team_address,
       json_extract_string(e, '$.website') AS team_website, json_extract_string(e, '$.founded') AS team_founded,
       json_extract_string(e, '$.clubColors') AS team_club_colors, json_extract_string(e, '$.venue') AS team_venue
FROM t
"""

INT_SCORERS_SQL = """
WITH d AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.competition.id') AS INTEGER) AS competition_id,
         TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
         unnest(json_extract(raw_data, '$.scorers[*]')) AS e
  FROM scorers_raw WHERE json_type(raw_data, '$.scorers') = 'ARRAY')
SELECT TRY_CAST(json_extract_string(e, '$.player.id') AS INTEGER) AS player_id,
       TRY_CAST(json_extract_string(e, '$.team.id') AS INTEGER) AS team_id, season_id, competition_id,
       TRY_CAST(json_extract_string(e, '$.playedMatches') AS BIGINT) AS played_matches,
       TRY_CAST(json_extract_string(e, '$.goals') AS BIGINT) AS goals,
       TRY_CAST(json_extract_string(e, '$.assists') AS BIGINT) AS assists,
       TRY_CAST(json_extract_string(e, '$.penalties') AS BIGINT) AS penalties
FROM d
"""

INT_REFEREES_SQL = """
WITH m AS (SELECT unnest(json_extract(raw_data, '$.matches[*]')) AS m FROM matches_raw
           WHERE json_type(raw_data, '$.matches') = 'ARRAY'),
r AS (SELECT m, unnest(json_extract(m, '$.referees[*]')) AS r FROM m WHERE json_type(m, '$.referees') = 'ARRAY')
SELECT TRY_CAST(json_extract_string(m, '$.id') AS INTEGER) AS match_id,
       TRY_CAST(json_extract_string(r, '$.id') AS INTEGER) AS refree_id,
       json_extract_string(r, '$.name') AS refree_name, json_extract_string(r, '$.nationality') AS refree_nationality
FROM r
"""

INT_STANDINGS_SQL = """
WITH b AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.competition.id') AS INTEGER) AS competition_id,
         TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
         unnest(json_extract(raw_data, '$.standings[*]')) AS b
  FROM standings_raw WHERE json_type(raw_data, '$.standings') = 'ARRAY'),
t AS (SELECT competition_id, season_id, json_extract_string(b, '$.stage') AS stage,
             json_extract_string(b, '$.type') AS type, unnest(json_extract(b, '$.table[*]')) AS t
      FROM b WHERE json_type(b, '$.table') = 'ARRAY')
SELECT TRY_CAST(json_extract_string(t, '$.team.id') AS INTEGER) AS team_id, competition_id, season_id, stage, type,
       TRY_CAST(json_extract_string(t, '$.position') AS INTEGER) AS team_position,
       TRY_CAST(json_extract_string(t, '$.playedGames') AS INTEGER) AS played_games,
       json_extract_string(t, '$.form') AS form,
       TRY_CAST(json_extract_string(t, '$.won') AS INTEGER) AS won,
       TRY_CAST(json_extract_string(t, '$.draw') AS INTEGER) AS draw,
       TRY_CAST(json_extract_string(t, '$.lost') AS INTEGER) AS lost,
       TRY_CAST(json_extract_string(t, '$.points') AS INTEGER) AS points,
       TRY_CAST(json_extract_string(t, '$.goalsFor') AS INTEGER) AS goals_for,
       TRY_CAST(json_extract_string(t, '$.goalsAgainst') AS INTEGER) AS goals_against,
       TRY_CAST(json_extract_string(t, '$.goalDifference') AS INTEGER) AS goals_difference
FROM t
"""

# Squad entries and scorer entries with the document's competition and season; a common
# start for the player tables in SQL.
_PEOPLE_SQL = """
WITH tdocs AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.competition.id') AS INTEGER) AS competition_id,
         TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
         unnest(json_extract(raw_data, '$.teams[*]')) AS t
  FROM teams_raw WHERE json_type(raw_data, '$.teams') = 'ARRAY'),
squad_entries AS (
  SELECT competition_id, season_id, TRY_CAST(json_extract_string(t, '$.id') AS INTEGER) AS team_id,
         unnest(json_extract(t, '$.squad[*]')) AS s
  FROM tdocs WHERE json_type(t, '$.squad') = 'ARRAY'),
scorer_entries AS (
  SELECT TRY_CAST(json_extract_string(raw_data, '$.competition.id') AS INTEGER) AS competition_id,
         TRY_CAST(json_extract_string(raw_data, '$.season.id') AS INTEGER) AS season_id,
         unnest(json_extract(raw_data, '$.scorers[*]')) AS e
  FROM scorers_raw WHERE json_type(raw_data, '$.scorers') = 'ARRAY')
"""
