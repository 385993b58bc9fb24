"""Typing JSON payload leaves and judging whether a response body is JSON.

Payloads are parsed with ``from_json`` against minimal schemas whose leaves
are all strings: a JSON number then arrives as its decimal text, a JSON
string unescaped, and an id sent either way casts to the same integer.
Operators pass only the paths they read, because ``from_json`` is not
pruned under ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
# Only what the JSON standard allows, of any size and depth.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNestingDepth": "1000000",
          "maxNumLen": "2000000000", "maxStringLen": "2000000000"}


def as_int(c: Column) -> Column:
    """A JSON number or numeric text as int; NULL, missing or non-numeric give NULL."""
    return c.try_cast("int")


def as_long(c: Column) -> Column:
    """A JSON whole number or numeric text as bigint."""
    return c.try_cast("bigint")


def without_bom(body: Column) -> Column:
    """The body with one leading byte-order mark dropped."""
    return F.when(body.startswith(BOM), body.substr(F.lit(2), F.length(body))).otherwise(body)


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, however long it is.

    The parser ignores what follows a complete value.  So the text is parsed as the first
    element of an array that ends with the text's own digest: only one complete value
    leaves an array of two elements of which the second is that digest.
    """
    digest = F.md5(text)
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>", STRICT)
    return F.coalesce((F.size(framed) == 2) & (F.get(framed, 1) == digest), F.lit(False))


def member_array(text: Column, name: str) -> Column:
    """The elements, as JSON text, of an object's member; NULL when that is missing or not an array."""
    return F.from_json(text, f"`{name}` array<string>", STRICT)[name]


def _with_member(text: Column, name: str, value: Column, otherwise: Column) -> Column:
    """``value`` for an object that has the member; only then is it computed."""
    return F.when(F.array_contains(F.json_object_keys(text), name), value).otherwise(otherwise)


def member_not_array(text: Column, name: str) -> Column:
    """True when an object has a member of that name that holds something other than an array."""
    return _with_member(text, name, member_array(text, name).isNull(), F.lit(False))


def nested_not_arrays(text: Column, name: str, nested: str) -> Column:
    """How many elements of a member array have a nested member that isn't an array."""
    wrong = F.filter(member_array(text, name), lambda e: member_not_array(e, nested))
    return _with_member(text, name, F.coalesce(F.size(wrong), F.lit(0)), F.lit(0))
