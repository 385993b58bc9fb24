"""Which staging documents give the rows that break a declared check.

Every table is taken with the ``entries`` that each of its rows was made from, and every
staging document with the entries it holds.  A check is evaluated on the rows of the whole
table; only the entries of failing rows are then joined to the documents.

How many entries documents hold can't be told from the size of their files, which compress
well.  So joins with entries are merge joins: the driver never has to gather one side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators import entities as E
from pitchside.operators import marts as M
from pitchside.operators.quality import ACCEPTED_VALUES, EXPRESSIONS, NOT_NULL, UNIQUE, UNIQUE_COMBINATION

SOURCE = ("resource", "source_file")
RESULT_SCHEMA = ("table_name string, check_type string, check_columns string, resource string,"
                 " source_file string, failing_rows bigint")

# The staging tables whose documents give a table's rows, and the dimensions it looks up.
ROWS_FROM = {
    "int_competitions": ("scorers",), "int_seasons": ("scorers",), "int_teams": ("teams",),
    "int_players": ("teams", "scorers"), "int_player_team_season": ("teams", "scorers"),
    "int_matches": ("matches",), "int_referees": ("matches",), "int_scorers": ("scorers",),
    "int_standings": ("standings",),
    "dim_competitions": ("scorers",), "dim_seasons": ("scorers",), "dim_teams": ("teams",),
    "dim_players": ("teams", "scorers"), "bridge_player_team_season": ("teams", "scorers"),
    "fct_matches": ("matches",), "fct_scorers": ("scorers",), "fct_standings": ("standings",),
}
LOOKS_UP = {
    "bridge_player_team_season": ("players", "teams", "seasons", "competitions"),
    "fct_matches": ("competitions", "seasons", "teams"),
    "fct_scorers": ("players", "teams", "seasons", "competitions"),
    "fct_standings": ("teams", "seasons", "competitions"),
}


def _distinct_rows(name: str, docs: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """An entity table of distinct rows with their entry, and the documents of each entry."""
    found = {"competitions": lambda: E.competition_rows(docs["scorers"], SOURCE),
             "seasons": lambda: E.season_rows(docs["scorers"], SOURCE),
             "teams": lambda: E.team_rows(docs["teams"], SOURCE),
             "players": lambda: E.player_rows(docs["teams"], docs["scorers"], SOURCE)}[name]().drop("place")
    columns = [c for c in found.columns if c not in SOURCE]
    key = E.entry_key(*columns)
    return (found.select(*columns).distinct().withColumn("entries", F.array(key)),
            found.select(key.alias("entry"), *SOURCE).distinct())


def rows_with_entries(name: str, docs: dict[str, DataFrame],
                      dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame | None]:
    """A table's rows with their ``entries``, and (entry, resource, source_file).

    Where every row belongs to one document, its entry is that document and the second
    result is None.  ``docs`` are staging documents with their ``resource``; ``dims`` need
    only ids and keys.
    """
    kind, entity = name.split("_", 1)
    if entity in ("competitions", "seasons", "teams", "players"):
        rows, held = _distinct_rows(entity, docs)
        make = {"competitions": M.dim_competitions, "seasons": M.dim_seasons, "players": M.dim_players}
        if kind == "dim" and entity == "teams":
            return rows.withColumn("team_key", M.surrogate_key("team_id")), held
        return (make[entity](rows) if kind == "dim" else rows), held
    if entity == "player_team_season":
        rows = E.membership_rows(docs["teams"], docs["scorers"])
        held = E.squad_memberships(docs["teams"], SOURCE).select("entry", *SOURCE).unionByName(
            E.scorer_memberships(docs["scorers"], SOURCE).select("entry", *SOURCE)).distinct()
        if kind == "bridge":
            rows = M.bridge_player_team_season(rows, dims["players"], dims["teams"], dims["seasons"],
                                               dims["competitions"], carry=("entries",))
        return rows, held
    rows = {"matches": lambda: E.match_rows(docs["matches"], SOURCE),
            "referees": lambda: E.int_referees(docs["matches"], SOURCE),
            "scorers": lambda: E.int_scorers(docs["scorers"], SOURCE),
            "standings": lambda: E.standing_rows(docs["standings"], SOURCE)}[entity]()
    if name == "fct_matches":
        rows = M.fct_matches(rows, dims["competitions"], dims["seasons"], dims["teams"], carry=SOURCE)
    elif name == "fct_scorers":
        rows = M.fct_scorers(rows, dims["players"], dims["teams"], dims["seasons"], dims["competitions"], carry=SOURCE)
    elif name == "fct_standings":
        rows = M.fct_standings(rows, dims["teams"], dims["seasons"], dims["competitions"], carry=SOURCE)
    return rows.withColumn("entries", F.array(F.struct(*SOURCE))), None


def _broken(kind: str, columns: str, condition) -> F.Column:
    return F.when(condition, F.struct(F.lit(kind).alias("check_type"), F.lit(columns).alias("check_columns")))


def failing_entries(name: str, rows: DataFrame) -> DataFrame:
    """(check_type, check_columns, entry, n): failing rows by the entries they were made from."""
    rules = [_broken("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(name, [])]
    rules += [_broken("expression", e, ~F.expr(e)) for e in EXPRESSIONS.get(name, [])]
    if name in ACCEPTED_VALUES:
        column, values = ACCEPTED_VALUES[name]
        rules.append(_broken("accepted_values", column, ~F.col(column).isin(values)))
    parts = [rows.select("entries", F.inline(F.array_compact(F.array(*rules))))]

    keys = [("unique", c, F.col(c).cast("string")) for c in UNIQUE.get(name, [])]
    if name in UNIQUE_COMBINATION:
        columns = UNIQUE_COMBINATION[name]
        keys.append(("unique_combination", ",".join(columns), E.entry_key(*columns)))
    if keys:
        rule = ["check_type", "check_columns"]
        values = rows.select("entries", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("check_type"), F.lit(columns).alias("check_columns"), value.alias("value"))
            for kind, columns, value in keys]))).where("value is not null")
        repeated = values.groupBy(*rule, "value").count().where("count > 1")
        parts.append(values.join(repeated.hint("merge"), [*rule, "value"], "left_semi").select("entries", *rule))
    return (reduce(DataFrame.unionByName, parts)
            .select("check_type", "check_columns", F.explode("entries").alias("entry"))
            .groupBy("check_type", "check_columns", "entry").agg(F.count("*").alias("n")))


def failures_by_document(name: str, docs: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """One row per check of the table and document that gives rows breaking it."""
    rows, held = rows_with_entries(name, docs, dims)
    failing = failing_entries(name, rows)
    failing = failing.select("*", "entry.*") if held is None else failing.join(held.hint("merge"), "entry")
    return failing.groupBy("check_type", "check_columns", *SOURCE).agg(F.sum("n").alias("failing_rows")).select(
        F.lit(name).alias("table_name"), "check_type", "check_columns", *SOURCE, "failing_rows")
