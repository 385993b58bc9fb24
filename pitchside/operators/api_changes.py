"""What changes between successive API responses: match details, and the documents' structure."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.json import is_one_json_value, without_bom
from pitchside.operators.entities import match_rows

# Functions of this module run inside Python tasks; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRACKED = ("match_datetime", "match_status", "match_matchday", "home_team_id", "away_team_id",
           "home_team_score", "away_team_score", "match_result")


def match_change_log(fetch_log: DataFrame) -> DataFrame:
    """One row per match, response and field that differs from the match's previous response.

    Responses of one requested league and season follow each other by ``fetched_at``, then
    ``request_id``, however late they arrive.  A match listed twice in a response counts as
    its later element.  The log is reduced to the tracked fields before anything is
    shuffled, and redelivered responses collapse in the first aggregate.
    """
    document = without_bom(F.col("body"))
    responses = (fetch_log.where((F.col("status_code") == 200) & (F.col("resource") == "matches"))
                 .where(is_one_json_value(document))
                 .select(F.struct("league", "season", "request_id", "fetched_at").alias("response"),
                         document.alias("raw_data")))
    versions = match_rows(responses, keep=("response",)).where("match_id is not null")
    versions = (versions.groupBy("match_id", "response")
                .agg(F.max_by(F.struct("kickoff_text", *TRACKED), "pos").alias("new"))
                .select("match_id", "response.*", "new"))
    before = Window.partitionBy("match_id", "league", "season").orderBy("fetched_at", "request_id")
    pairs = versions.withColumn("old", F.lag("new").over(before)).where("old is not null")

    def text(version: str, field: str):
        value = F.col(f"{version}.{field}")
        return F.when(value.isNotNull(), F.col(f"{version}.kickoff_text")) if field == "match_datetime" \
            else value.cast("string")

    fields = F.array(*[F.struct(
        F.lit(field).alias("field"), text("old", field).alias("old_value"), text("new", field).alias("new_value"),
        (~F.equal_null(F.col(f"old.{field}"), F.col(f"new.{field}"))).alias("differs")) for field in TRACKED])
    return pairs.select("match_id", "request_id", "league", "season", F.col("fetched_at").alias("changed_at"),
                        F.inline(fields)).where("differs").select(
        "match_id", "field", "request_id", "league", "season", "changed_at", "old_value", "new_value")


_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def json_shape(text: str) -> set[tuple[str, str]]:
    """Every (path, value type) in a JSON text, at any depth."""
    found = set()
    # Only the type of a number matters, and some are too long to convert.
    number = lambda digits: 0
    left = [("$", json.loads(text, parse_int=number, parse_float=number))]
    while left:
        path, value = left.pop()
        found.add((path, _KINDS.get(type(value), "number")))
        if isinstance(value, dict):
            left += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    return found


def schema_drift(fetch_log: DataFrame) -> DataFrame:
    """Every JSON path and value type seen per resource: in how many responses, first and last.

    A response is reduced to its shape where it is read.  Responses mostly share a few
    shapes, so those are counted first and taken apart afterwards.  Bodies are long, so a
    plain UDF takes them: it gets far fewer at a time than an Arrow batch holds.
    """
    document = without_bom(F.col("body"))
    shape = F.udf(lambda text: sorted(json_shape(text)), "array<struct<path:string,value_type:string>>",
                  useArrow=False)
    seen = fetch_log.where(F.col("status_code") == 200).where(is_one_json_value(document)).select(
        "request_id", "resource", "fetched_at", shape(document).alias("shape"))
    counted = (seen.dropDuplicates(["request_id"]).groupBy("resource", "shape")
               .agg(F.count("*").alias("responses"), F.min("fetched_at").alias("first_seen"),
                    F.max("fetched_at").alias("last_seen")))
    return (counted.select("resource", "responses", "first_seen", "last_seen", F.inline("shape"))
            .groupBy("resource", "path", "value_type")
            .agg(F.sum("responses").alias("responses"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen")))
