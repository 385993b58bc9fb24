"""A tiny invented competition (one season, two teams) as staging rows, with variants.

All names, ids and numbers are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

MATCHES = {"matches": [
    {"id": 1001, "utcDate": "2024-08-16T23:30:00Z", "status": "FINISHED", "matchday": 1,
     "stage": "REGULAR_SEASON", "competition": {"id": 1}, "season": {"id": 500},
     "homeTeam": {"id": 10}, "awayTeam": {"id": 20},
     "score": {"winner": "HOME_TEAM", "duration": "REGULAR", "fullTime": {"home": 2, "away": 1}},
     "referees": [{"id": 7, "name": "Ref Seven", "nationality": "Northland"}]},
    {"id": 1002, "utcDate": "2024-12-30T15:00:00Z", "status": "FINISHED", "matchday": 2,
     "stage": "REGULAR_SEASON", "competition": {"id": 1}, "season": {"id": 500},
     "homeTeam": {"id": 20}, "awayTeam": {"id": 10},
     "score": {"winner": "DRAW", "duration": "REGULAR", "fullTime": {"home": 0, "away": 0}},
     "referees": [{"id": 7, "name": "Ref Seven", "nationality": "Northland"},
                  {"id": 8, "name": "Ref Eight"}]},
    {"id": 1003, "utcDate": "2025-03-01T15:00:00Z", "status": "SCHEDULED", "matchday": 3,
     "stage": "REGULAR_SEASON", "competition": {"id": 1}, "season": {"id": 500},
     "homeTeam": {"id": 10}, "awayTeam": {"id": 20},
     "score": {"winner": None, "duration": "REGULAR", "fullTime": {"home": None, "away": None}},
     "referees": []}]}

TEAMS = {"competition": {"id": 1}, "season": {"id": 500}, "teams": [
    {"id": 10, "name": "Alder Town", "tla": "ALD", "founded": 1899, "venue": "Alder Park",
     "area": {"id": 3, "name": "Northland"},
     "squad": [{"id": 100, "name": "Kit Moss", "position": "Offence", "dateOfBirth": "2000-02-29"},
               {"id": 101, "name": "Jo Reed", "position": "Goalkeeper"}]},
    {"id": 20, "name": "Birch Rovers", "tla": "BIR", "founded": None,
     "area": {"id": 3, "name": "Northland"},
     "squad": [{"id": 200, "name": "Sam Fern", "position": "Defence"}]}]}

SCORERS = {"filters": {"season": "2024"},
           "competition": {"id": 1, "name": "Example League", "code": "XL", "type": "LEAGUE"},
           "season": {"id": 500, "startDate": "2024-08-16", "endDate": "2025-05-25",
                      "currentMatchday": 3},
           "scorers": [
               {"player": {"id": 100, "firstName": "Kitto", "lastName": "Moss", "section": "Offence",
                           "position": "Winger", "shirtNumber": 9},
                "team": {"id": 10}, "playedMatches": 2, "goals": 1, "assists": 1, "penalties": 0},
               {"player": {"id": 201, "firstName": None, "lastName": "Vale", "position": "Midfield"},
                "team": {"id": 20}, "playedMatches": 2, "goals": 1, "assists": None, "penalties": None},
               {"player": {"id": 102, "firstName": "Lee", "lastName": "Ash"},
                "team": {"id": 10}, "playedMatches": 0, "goals": 1, "assists": 0, "penalties": 1}]}

STANDINGS = {"competition": {"id": 1}, "season": {"id": 500}, "standings": [
    {"stage": "REGULAR_SEASON", "type": "TOTAL", "table": [
        {"team": {"id": 10}, "position": 1, "playedGames": 2, "form": "D,W", "won": 1, "draw": 1,
         "lost": 0, "points": 4, "goalsFor": 2, "goalsAgainst": 1, "goalDifference": 1},
        {"team": {"id": 20}, "position": 2, "playedGames": 2, "form": "D,L", "won": 0, "draw": 1,
         "lost": 1, "points": 1, "goalsFor": 1, "goalsAgainst": 2, "goalDifference": -1}]}]}

DOCS = {"matches": MATCHES, "teams": TEAMS, "scorers": SCORERS, "standings": STANDINGS}
LOADED = dt.datetime(2025, 3, 2, 6, 0, tzinfo=dt.timezone.utc)


def documents():
    return copy.deepcopy(DOCS)


def staging(spark, docs=None, extra=None):
    """Staging DataFrames for the given documents (default: the golden set).

    ``extra`` maps a resource to further (source_file, document) pairs."""
    docs = docs or documents()
    out = {}
    for resource, doc in docs.items():
        rows = [] if doc is None else [(f"XL/2024/XL_{resource}_2024.json", LOADED, json.dumps(doc))]
        for key, d in (extra or {}).get(resource, []):
            rows.append((key, LOADED, json.dumps(d)))
        out[resource] = spark.createDataFrame(
            rows, "source_file string, ingestion_timestamp timestamp, raw_data string")
    return out
