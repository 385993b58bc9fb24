"""Repair warehouse tables: rows that break a declared check go, and say which check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators import entities as E
from pitchside.operators.quality import ACCEPTED_VALUES, EXPRESSIONS, NOT_NULL, UNIQUE, UNIQUE_COMBINATION

# Which of several rows stays: the greatest one.
NEWEST = "_newest"
BROKEN = "broken_check"


def newest_first(file_time: str = "ingestion_timestamp") -> Column:
    """Orders rows by where they were found: the latest loaded file, ties to the greater
    file name, then to the earliest place in the document."""
    return F.struct(F.col(file_time), F.col("source_file"), (-F.col("place")).alias("place"))


def entity_rows_with_origin(name: str, staging: dict[str, DataFrame]) -> DataFrame | None:
    """An entity table whose rows are ordered by ``_newest``; None for tables without
    repeated keys to decide between."""
    distinct = {"int_competitions": lambda: E.competition_rows(staging["scorers"]),
                "int_seasons": lambda: E.season_rows(staging["scorers"]),
                "int_teams": lambda: E.team_rows(staging["teams"]),
                "int_players": lambda: E.player_rows(staging["teams"], staging["scorers"])}
    if name in distinct:
        rows = distinct[name]().withColumn(NEWEST, newest_first()).drop(*E.ORIGIN)
        return rows.groupBy(*[c for c in rows.columns if c != NEWEST]).agg(F.max(NEWEST).alias(NEWEST))
    if name == "int_matches":
        rows = E.match_rows(staging["matches"]).withColumnRenamed("pos", "place")
        return rows.select(*E.INT_MATCHES_COLUMNS, newest_first().alias(NEWEST))
    if name == "int_standings":
        return E.standing_rows(staging["standings"]).withColumn(NEWEST, newest_first()).drop(*E.ORIGIN)
    return None


def _first_broken_rule(name: str) -> Column:
    """The first not-null, accepted-values or expression check that a row breaks, or NULL."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL.get(name, [])]
    if name in ACCEPTED_VALUES:
        column, values = ACCEPTED_VALUES[name]
        rules.append((f"accepted_values:{column}", ~F.col(column).isin(values)))
    rules += [(f"expression:{e}", ~F.expr(e)) for e in EXPRESSIONS.get(name, [])]
    return F.coalesce(*[F.when(broken, F.lit(rule)) for rule, broken in rules], F.lit(None).cast("string"))


def judge_alone(name: str, df: DataFrame) -> DataFrame:
    """Add ``broken_check`` to a table's rows: the first rule that a row breaks on its own, or NULL."""
    return df.withColumn(BROKEN, _first_broken_rule(name))


def _unique_keys(name: str) -> list[tuple[str, list[str]]]:
    keys = [("unique", [c]) for c in UNIQUE.get(name, [])]
    return keys + ([("unique_combination", UNIQUE_COMBINATION[name])] if name in UNIQUE_COMBINATION else [])


def _key_hashes(name: str) -> list[Column]:
    return [F.xxhash64(F.lit(i), *columns) for i, (_, columns) in enumerate(_unique_keys(name))]


def repeated_keys(name: str, judged: DataFrame) -> DataFrame | None:
    """Hashes of the unique keys that several unbroken rows have; None for a table without such keys."""
    hashes = _key_hashes(name)
    if not hashes:
        return None
    return (judged.where(F.col(BROKEN).isNull()).select(F.explode(F.array(*hashes)).alias("key_hash"))
            .groupBy("key_hash").agg(F.count("*").alias("n")).where("n > 1").select("key_hash"))


def split_by_repeats(name: str, judged: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The unbroken rows that share no unique key with another, and those that do."""
    rows, shares = judged.where(F.col(BROKEN).isNull()), F.lit(False)
    for i, key in enumerate(_key_hashes(name)):
        rows = rows.withColumn(f"_key{i}", key).join(
            repeated.select(F.col("key_hash").alias(f"_key{i}"), F.lit(True).alias(f"_shared{i}")), f"_key{i}", "left")
        shares = shares | F.col(f"_shared{i}").isNotNull()
    return rows.where(~shares).select(*judged.columns), rows.where(shares).select(*judged.columns)


def keep_newest(name: str, df: DataFrame) -> DataFrame:
    """Set ``broken_check`` of unbroken rows that share a unique key, except for the one that stays.

    That is the one with the greatest ``_newest``, if the table has that column.
    """
    newest = [F.col(NEWEST).desc()] if NEWEST in df.columns else [F.xxhash64(*df.columns)]
    for kind, columns in _unique_keys(name):
        # Rows that are out already form groups of their own, spread by their content.
        out = F.when(F.col(BROKEN).isNotNull(), F.xxhash64(*df.columns))
        place = F.row_number().over(Window.partitionBy(*columns, out).orderBy(*newest))
        df = df.withColumn("_place", place).withColumn(BROKEN, F.coalesce(BROKEN, F.when(
            F.col("_place") > 1, F.lit(f"{kind}:{','.join(columns)}")))).drop("_place")
    return df
