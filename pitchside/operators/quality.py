"""Declarative data-quality checks over the warehouse tables.

Each rule returns its violations, so an empty result is a pass.  Rules on
one table are evaluated together: all not-null and expression counts in a
single aggregate pass, all single-column uniqueness rules through one
stacked ``groupBy``, so a table is scanned a fixed number of times however
many rules it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.keys import row_digest

# The declared rule list of the warehouse (27 rules on entity tables, 61 on marts).
NOT_NULL = {
    "int_competitions": ["competition_id", "competition_name"],
    "int_matches": ["match_id", "competition_id", "season_id"],
    "int_player_team_season": ["player_id", "team_id", "season_id"],
    "int_players": ["player_id", "player_name"],
    "int_referees": ["match_id", "refree_id"],
    "int_scorers": ["competition_id", "season_id", "player_id", "team_id"],
    "int_seasons": ["season_id"],
    "int_standings": ["competition_id", "season_id", "team_id"],
    "int_teams": ["team_id"],
    "dim_competitions": ["competition_key", "competition_id", "competition_name"],
    "dim_date": ["date_key"],
    "dim_players": ["player_key", "player_id", "player_name"],
    "dim_seasons": ["season_key", "season_id", "season_year"],
    "dim_teams": ["team_key", "team_id", "team_name"],
    "bridge_player_team_season": ["player_team_season_key", "player_key", "team_key",
                                  "season_key", "competition_key"],
    "fct_matches": ["match_key", "match_id", "competition_key", "season_key", "date_key",
                    "home_team_key", "away_team_key"],
    "fct_scorers": ["player_key", "team_key", "season_key", "competition_key",
                    "played_matches", "goals"],
    "fct_standings": ["team_key", "competition_key", "season_key", "stage", "type",
                      "played_games", "points", "goals_for", "goals_against", "goals_difference"],
}

UNIQUE = {
    "int_competitions": ["competition_id"],
    "int_matches": ["match_id"],
    "int_players": ["player_id"],
    "int_seasons": ["season_id"],
    "int_teams": ["team_id"],
    "dim_competitions": ["competition_key", "competition_id"],
    "dim_date": ["date_key"],
    "dim_players": ["player_key", "player_id"],
    "dim_seasons": ["season_key", "season_id"],
    "dim_teams": ["team_key", "team_id"],
    "bridge_player_team_season": ["player_team_season_key"],
    "fct_matches": ["match_key", "match_id"],
}

MATCH_RESULTS = ["HOME_TEAM", "AWAY_TEAM", "DRAW"]
ACCEPTED_VALUES = {
    "int_matches": ("match_result", MATCH_RESULTS),
    "fct_matches": ("match_result", MATCH_RESULTS),
}

UNIQUE_COMBINATION = {
    "bridge_player_team_season": ["player_key", "team_key", "season_key", "competition_key"],
    "fct_standings": ["team_key", "competition_key", "season_key", "type"],
}

# What one row of each fact table stands for.
FACT_GRAIN = {
    "fct_matches": ["match_key"],
    "fct_team_matches": ["match_key", "home_away"],
    "fct_scorers": ["player_key", "team_key", "season_key", "competition_key"],
    "fct_standings": ["team_key", "competition_key", "season_key", "type"],
}

EXPRESSIONS = {
    "fct_matches": ["home_team_score >= 0 and away_team_score >= 0"],
    "fct_scorers": ["played_matches >= 0 and goals >= 0 and assists >= 0 and penalties >= 0",
                    "goals_and_assits_ratio IS NULL OR goals_and_assits_ratio >= 0"],
    "fct_standings": ["goals_difference = (goals_for - goals_against)",
                      "played_games >= 0 and won >= 0 and draw >= 0 and lost >= 0 and points >= 0"
                      " and goals_for >= 0 and goals_against >= 0"],
}

CHECKED_TABLES = list(dict.fromkeys(
    list(NOT_NULL) + list(UNIQUE) + list(ACCEPTED_VALUES) + list(UNIQUE_COMBINATION)
    + list(EXPRESSIONS)))

REPORT_COLUMNS = ["table_name", "check_type", "check_columns", "failures", "passed"]


def _union(frames: list[DataFrame]) -> DataFrame | None:
    return reduce(DataFrame.unionByName, frames) if frames else None


def _is_false(expression: str):
    """1 when a predicate is FALSE under three-valued logic; a NULL result passes."""
    return F.coalesce(~F.expr(expression), F.lit(False))


# ---------------------------------------------------------------- single rules

def null_and_expression_counts(name: str, df: DataFrame,
                               expressions: bool = True) -> DataFrame | None:
    """One aggregate pass: NULL counts of the not-null columns and FALSE counts of
    the expressions, as (table_name, check_type, check_columns, failures) rows."""
    items = [("not_null", c, F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(name, [])]
    if expressions:
        items += [("expression", e, F.count_if(_is_false(e))) for e in EXPRESSIONS.get(name, [])]
    if not items:
        return None
    counts = df.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(items)])
    rows = F.array(*[F.struct(F.lit(kind).alias("check_type"), F.lit(cols).alias("check_columns"),
                              F.col(f"c{i}").cast("bigint").alias("failures"))
                     for i, (kind, cols, _) in enumerate(items)])
    return counts.select(F.lit(name).alias("table_name"), F.inline(rows))


def unique_violations(name: str, df: DataFrame) -> DataFrame | None:
    """Non-NULL values occurring in more than one row, for every unique column of the
    table in one shuffle: (table_name, column_name, value, n_records)."""
    cols = UNIQUE.get(name, [])
    if not cols:
        return None
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])))
    return (stacked.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(name).alias("table_name"), "column_name", "value", "n_records"))


def _repeated_values(name: str, df: DataFrame) -> DataFrame:
    """How many values ``unique_violations`` finds per column, without the values."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("missing"), *row_digest(c))
        for c in UNIQUE[name]])))
    return (stacked.where("not missing").groupBy("column_name", "digest_0", "digest_1")
            .agg(F.count("*").alias("n_records")).where("n_records > 1")
            .groupBy("column_name").agg(F.count("*").alias("failures")))


def accepted_value_violations(name: str, df: DataFrame) -> DataFrame | None:
    """Distinct non-NULL values outside the accepted list: (table_name, value, n_records)."""
    if name not in ACCEPTED_VALUES:
        return None
    col, values = ACCEPTED_VALUES[name]
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n_records"))
            .select(F.lit(name).alias("table_name"), "value", "n_records"))


def repeated_tuples(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Tuples of up to four columns occurring in more than one row, NULLs grouped together:
    (table_name, c1, c2, c3, c4, n_records), unused columns NULL."""
    names = [f"c{i + 1}" for i in range(4)]
    return (df.groupBy(*[F.col(c).cast("string").alias(n) for c, n in zip(cols, names)])
            .agg(F.count("*").alias("n_records")).where(F.col("n_records") > 1)
            .select(F.lit(name).alias("table_name"), *names[:len(cols)],
                    *[F.lit(None).cast("string").alias(n) for n in names[len(cols):]], "n_records"))


def combination_violations(name: str, df: DataFrame) -> DataFrame | None:
    """Repeated tuples of the table's declared unique combination."""
    return repeated_tuples(name, df, UNIQUE_COMBINATION[name]) if name in UNIQUE_COMBINATION else None


def check_fact_grain(tables: dict[str, DataFrame]) -> DataFrame:
    """Grain tuples that more than one row of a fact table has."""
    return _union([repeated_tuples(n, tables[n], cols) for n, cols in FACT_GRAIN.items() if n in tables])


# ---------------------------------------------------------------- rule families over many tables

def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, failures) for every not-null rule."""
    parts = [null_and_expression_counts(n, tables[n], expressions=False)
             for n in NOT_NULL if n in tables]
    return (_union([p for p in parts if p is not None])
            .select("table_name", F.col("check_columns").alias("column_name"), "failures"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, n_records) for every repeated unique value."""
    return _union([unique_violations(n, tables[n]) for n in UNIQUE if n in tables])


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, value, n_records) for every value outside its accepted list."""
    return _union([accepted_value_violations(n, tables[n]) for n in ACCEPTED_VALUES if n in tables])


def check_unique_combination(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, c1, c2, c3, c4, n_records) for every repeated key tuple."""
    return _union([combination_violations(n, tables[n]) for n in UNIQUE_COMBINATION if n in tables])


def check_expression(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, expression, failures) for every row-predicate rule."""
    parts = []
    for n in EXPRESSIONS:
        if n in tables:
            counts = tables[n].agg(*[F.count_if(_is_false(e)).cast("bigint").alias(f"c{i}")
                                     for i, e in enumerate(EXPRESSIONS[n])])
            parts.append(counts.select(F.lit(n).alias("table_name"), F.inline(F.array(*[
                F.struct(F.lit(e).alias("expression"), F.col(f"c{i}").alias("failures"))
                for i, e in enumerate(EXPRESSIONS[n])]))))
    return _union(parts)


def check_relationships(int_tables: dict[str, DataFrame]) -> DataFrame:
    """Natural ids used by entity rows that the referenced entity table lacks:
    (table_name, column_name, orphan_id, n_rows).  NULL ids are not orphans."""
    targets = {
        "team": (int_tables["int_teams"], "team_id"),
        "competition": (int_tables["int_competitions"], "competition_id"),
        "season": (int_tables["int_seasons"], "season_id"),
        "player": (int_tables["int_players"], "player_id"),
    }
    uses = {
        "int_matches": [("home_team_id", "team"), ("away_team_id", "team"),
                        ("competition_id", "competition"), ("season_id", "season")],
        "int_scorers": [("player_id", "player"), ("team_id", "team"), ("season_id", "season"),
                        ("competition_id", "competition")],
        "int_standings": [("team_id", "team"), ("competition_id", "competition"),
                          ("season_id", "season")],
        "int_player_team_season": [("player_id", "player"), ("team_id", "team"),
                                   ("season_id", "season"), ("competition_id", "competition")],
    }
    used = _union([
        int_tables[t].select(F.lit(t).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                     F.col(c).alias("orphan_id")) for c, kind in cols])))
        for t, cols in uses.items()])
    counted = (used.where(F.col("orphan_id").isNotNull())
               .groupBy("table_name", "column_name", "kind", "orphan_id")
               .agg(F.count("*").alias("n_rows")))
    known = _union([df.select(F.lit(kind).alias("kind"), F.col(col).alias("orphan_id"))
                    for kind, (df, col) in targets.items()]).where(
        F.col("orphan_id").isNotNull()).distinct()
    return (counted.join(known, ["kind", "orphan_id"], "left_anti")
            .select("table_name", "column_name", "orphan_id", "n_rows"))


# ---------------------------------------------------------------- report

def table_report(name: str, df: DataFrame) -> DataFrame | None:
    """All declared rules of one table as report rows (see ``REPORT_COLUMNS``)."""
    parts = []
    counts = null_and_expression_counts(name, df)
    if counts is not None:
        parts.append(counts)
    if name in UNIQUE:
        failures = _repeated_values(name, df)
        declared = df.sparkSession.createDataFrame([(c,) for c in UNIQUE[name]], "column_name string")
        parts.append(declared.join(failures, "column_name", "left").select(
            F.lit(name).alias("table_name"), F.lit("unique").alias("check_type"),
            F.col("column_name").alias("check_columns"),
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
    if name in ACCEPTED_VALUES:
        parts.append(accepted_value_violations(name, df).agg(F.count("*").alias("failures")).select(
            F.lit(name).alias("table_name"), F.lit("accepted_values").alias("check_type"),
            F.lit(ACCEPTED_VALUES[name][0]).alias("check_columns"), "failures"))
    if name in UNIQUE_COMBINATION:
        repeated = (df.groupBy(*row_digest(*UNIQUE_COMBINATION[name])).agg(F.count("*").alias("n_records"))
                    .where("n_records > 1"))
        parts.append(repeated.agg(F.count("*").alias("failures")).select(
            F.lit(name).alias("table_name"), F.lit("unique_combination").alias("check_type"),
            F.lit(",".join(UNIQUE_COMBINATION[name])).alias("check_columns"), "failures"))
    report = _union(parts)
    if report is None:
        return None
    return report.select("table_name", "check_type", "check_columns",
                         F.col("failures").cast("bigint").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule over the given tables in one pass/fail report."""
    return _union([r for r in (table_report(n, tables[n]) for n in CHECKED_TABLES if n in tables)
                   if r is not None])
