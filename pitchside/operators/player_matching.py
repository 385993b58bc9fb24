"""Find the known player behind each record of another feed, by name and birth date.

Feeds write names in their own ways: upper case, the family name first, an initial for the
first name, or with a letter missing.  Every known name is filed under each spelling that
it could have, so a record finds its player by equality, and names are never compared in
pairs.  Spellings are tried from the closest to the loosest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXACT, _INITIAL, _LETTER_MISSING = range(3)


def name_words(name: Column) -> Column:
    """A name's words in lower case, given names first: 'Doe, JANE' is jane doe."""
    words = F.filter(F.split(F.replace(F.lower(name), F.lit("ß"), F.lit("ss")), r"\s+"), lambda w: w != "")
    first = F.get(words, 0)
    return F.when(first.endswith(","), F.concat(F.slice(words, 2, 1000), F.array(F.rtrim(first, F.lit(","))))).otherwise(words)


def _spelling(how: int, text: Column) -> Column:
    return F.struct(F.lit(how).alias("how"), text.alias("spelling"))


def _initialled(words: Column) -> Column:
    """The name with only the first letter of its first word."""
    rest = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_join(F.concat(F.array(F.substring(F.get(words, 0), 1, 1)), rest), " ")


def match_players(feed: DataFrame, players: DataFrame) -> DataFrame:
    """(feed_id, feed_name, matched_player_id): the player that each record stands for.

    ``feed`` has feed_id, feed_name and birth_date, ``players`` player_id, player_name and
    birth_date.  A record whose closest spelling fits several players, or none, stays
    undecided (NULL).  Records without a birth date are never matched.
    """
    words = F.col("words")
    known = players.select("player_id", "birth_date", name_words(F.col("player_name")).alias("words"))
    whole = F.array_join(words, " ")
    last = F.element_at(words, -1)
    start = F.substring(whole, F.lit(1), F.length(whole) - F.length(last))
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(last), F.lit(1))), lambda i: _spelling(
        _LETTER_MISSING, F.concat(start, F.substring(last, F.lit(1), i - 1), F.substring(last, i + 1, F.length(last)))))
    filed = (known.where(F.size("words") > 0).select("player_id", "birth_date", F.inline(F.concat(
        F.array(_spelling(_EXACT, whole), _spelling(_INITIAL, _initialled(words))), shorter)))
        # The least and greatest id tell whether a spelling is one player's.
        .groupBy("birth_date", "how", "spelling").agg(F.min("player_id").alias("low"), F.max("player_id").alias("high")))

    records = feed.select("feed_id", "birth_date", name_words(F.col("feed_name")).alias("words")).where(F.size("words") > 0)
    shortened = F.get(words, 0).rlike(r"^.\.$")
    asked = records.select("feed_id", "birth_date", F.inline(F.array(
        _spelling(_EXACT, whole), _spelling(_INITIAL, F.when(shortened, _initialled(words))),
        _spelling(_LETTER_MISSING, whole)))).where("spelling is not null")
    found = (asked.join(filed, ["birth_date", "how", "spelling"])
             .groupBy("feed_id").agg(F.min(F.struct("how", "low", "high")).alias("best"))
             .select("feed_id", F.when(F.col("best.low") == F.col("best.high"), F.col("best.low")).alias("matched_player_id")))
    return feed.select("feed_id", "feed_name").join(found, "feed_id", "left")
