"""Check results kept per staging document, of which a load renews only what it can change.

Parsed documents lie in buckets, and a load parses only new and changed ones.  A table's
results lie in a folder named for what they were made from: the state of the documents that
give its rows and of the keys that it looks up.  So a table is checked again only when one of
these changed, and a run that stopped halfway goes on where it was.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.keys import surrogate_key
from pitchside.operators import entities as E
from pitchside.operators.failure_sources import (LOOKS_UP, RESULT_SCHEMA, ROWS_FROM, failures_by_document)
from pitchside.plans.warehouse import spread_documents, together
from pitchside.session import configure, job_dir
from pitchside.sources.buckets import BucketedTable, buckets_for
from pitchside.sources.store import exists
from pitchside.sources.tables import RESOURCES, read_staging


def _state(df: DataFrame, *columns: str) -> str:
    """A digest of a table's rows in any order, each counted as often as it occurs."""
    row = F.md5(F.to_json(F.struct(*columns)))
    half = lambda start: F.sum(F.conv(F.substring(row, start, 15), 16, 10).cast("decimal(38,0)"))
    return ":".join(map(str, df.agg(F.count("*"), half(1), half(16)).first()))


def _parsed(spark: SparkSession, root: str, store: str, resource: str) -> tuple[DataFrame, str]:
    """A staging table's parsed documents, of which only changed ones are parsed, and their state."""
    staging = read_staging(spark, root, resource).withColumn("content_hash", F.md5("raw_data"))
    parse = lambda df: spread_documents(df).select("source_file", "content_hash", F.from_json(
        "raw_data", E.DOCUMENT_SCHEMAS[resource]).alias("doc"))
    table = BucketedTable(spark, f"{store}/documents/{resource}", "source_file", parse(staging.limit(0)).schema,
                          lambda: buckets_for(staging))
    known = table.current()
    if known is None:
        docs = table.load(parse(staging), lambda old, new: new)
    else:
        names = ["source_file", "content_hash"]
        changed = staging.join(known.select(*names), names, "left_anti")
        gone = known.select("source_file").join(staging.select("source_file"), "source_file", "left_anti")
        # A document that staging no longer holds comes without content and replaces its old rows.
        incoming = parse(changed).unionByName(gone, allowMissingColumns=True)
        docs = table.load(incoming, lambda old, new: old.join(new.select("source_file"), "source_file", "left_anti")
                          .unionByName(new.where("content_hash is not null")))
    return docs.withColumn("resource", F.lit(resource)), _state(docs, "source_file", "content_hash")


def _lookup_keys(docs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Of each dimension the ids and keys of its rows, which is all that facts look up for a check."""
    return {
        "competitions": E.int_competitions(docs["scorers"]).select(
            "competition_id", surrogate_key("competition_id").alias("competition_key")),
        "seasons": E.int_seasons(docs["scorers"]).select(
            "season_id", surrogate_key("season_id", "season_year").alias("season_key")),
        "teams": E.int_teams(docs["teams"]).select("team_id", surrogate_key("team_id").alias("team_key")),
        "players": E.int_players(docs["teams"], docs["scorers"]).select(
            "player_id", surrogate_key("player_id").alias("player_key")),
    }


def failed_check_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which staging documents break which declared check of the warehouse, and in how many rows.

    The checks are those of the quality report, and exactly the failing ones appear.  The
    calendar is made by rule and has no documents, so its checks aren't listed.
    """
    configure(spark)
    store = job_dir(spark, "check_results", root)
    parsed = together(lambda resource: _parsed(spark, root, store, resource), list(RESOURCES))
    docs = {resource: df for resource, (df, _) in parsed.items()}
    states = {resource: state for resource, (_, state) in parsed.items()}

    def kept(folder: str, made_from: list[str], df) -> DataFrame:
        """The table made from these inputs, written unless an earlier run did."""
        path = f"{store}/{folder}/{hashlib.sha256(' '.join(made_from).encode()).hexdigest()}"
        if not exists(spark, f"{path}/_SUCCESS"):
            df().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    keys = _lookup_keys(docs)
    dims = together(lambda name: kept(f"keys/{name}", [states[r] for r in ROWS_FROM[f"dim_{name}"]],
                                      lambda: keys[name]), list(keys))
    looked_up = together(lambda name: _state(dims[name], *dims[name].columns), list(dims))
    results = together(lambda name: kept(
        f"results/{name}", [states[r] for r in ROWS_FROM[name]] + [looked_up[d] for d in LOOKS_UP.get(name, ())],
        lambda: failures_by_document(name, docs, dims)), list(ROWS_FROM))
    return reduce(DataFrame.unionByName, results.values()).to(spark.createDataFrame([], RESULT_SCHEMA).schema)
