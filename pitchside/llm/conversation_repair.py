"""Repair the turn structure of chat logs with as few edits as possible.

A repaired conversation has an optional system turn and then user and assistant turns in
alternation, ending with an assistant turn; or no turns at all.  Edits keep a turn, give it
another role, delete it or insert an empty one, each at a price.

The cheapest edits are found by interval parsing (CYK).  The grammar is in Chomsky normal
form: a nonterminal ``(p, q)`` stands for all edits of some turns that lead the role pattern
from state p to state q, and the rule ``(p, r) -> (p, q) (q, r)`` joins two neighbouring
spans.  A cell holds the cheapest (cost, audit) of one nonterminal over one span, the audit
naming the edits by their initials.  Insertions cost no turn, so they are closed over the
cells of single turns.  Spans are combined bottom-up by length.  As the pattern is regular,
every way to split a span gives the same cells, so each span is split once, in the middle,
and a conversation costs time in proportion to its length.

Conversations of any length are numbered, compared and put together again in pieces of
bounded size.  What meets in one place for a whole conversation is two letters a turn.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.tables import written

REROLED, DELETED, INSERTED, UNFINISHED = 1, 2, 5, 5  # prices
BLANKS = " \t\n\x0b\f\r"
ENDS = (".", "!", "?")
_PIECE_BITS = 8  # pieces of up to 256 turns
_SORTED_START = 32  # characters

# States of the role pattern: nothing yet, after the system, a user, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_STEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
          "a": {_USER: _ASSISTANT}}
_FINAL = (_START, _ASSISTANT)
_LEGAL = {"su", "ua", "au"}

Cells = dict[tuple[int, int], tuple[int, str]]


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    cells: Cells = {}
    for (p, q), (cost, audit) in left.items():
        for r in _STATES:
            if (q, r) in right:
                more, edits = right[q, r]
                found = (cost + more, audit + edits)
                if (p, r) not in cells or found < cells[p, r]:
                    cells[p, r] = found
    return cells


def _insertions() -> Cells:
    """Any number of inserted turns, between no others."""
    cells = {(p, p): (0, "") for p in _STATES}
    for role in "ua":
        cells |= {step: (INSERTED, "I") for step in _STEPS[role].items()}
    return join_spans(cells, join_spans(cells, cells))


_INSERTIONS = _insertions()


@lru_cache(maxsize=1 << 12)
def turn_cells(role: str, fault: str) -> Cells:
    """The cells of one turn: its role's initial, and b(lank), d(uplicate), t(runcated) or -."""
    cells = {(p, p): (DELETED, "D") for p in _STATES}
    if fault in "-t":
        price = UNFINISHED if fault == "t" else 0
        for other in "ua":
            cells |= {step: (REROLED + price, "R") for step in _STEPS[other].items()}
        cells |= {step: (price, "K") for step in _STEPS.get(role, {}).items()}
    return join_spans(join_spans(_INSERTIONS, cells), _INSERTIONS)


def _combined(spans: list[Cells]) -> Cells:
    """Neighbouring spans joined to ever longer ones, until one is left."""
    while len(spans) > 1:
        pairs = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2:]
    return spans[0]


@lru_cache(maxsize=1 << 14)
def _piece_cells(roles: str, faults: str) -> Cells:
    return _combined([turn_cells(role, fault) for role, fault in zip(roles, faults)])


def cheapest_edits(pieces: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of a conversation, given as pieces of (role initials, faults)."""
    cells = _combined([_piece_cells(roles, faults) for roles, faults in pieces])
    return min(cells[_START, state] for state in _FINAL if (_START, state) in cells)


def _number_turns(df: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(key, turn, role, text, at): all turns, numbered by ``at`` in conversation order.

    Turns of one conversation have consecutive numbers, but for jumps between tasks.
    """
    order = ["key", "turn", "role", "_start", "_hash", "_row"]
    rows = df.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
        F.substring(text, 1, _SORTED_START).alias("_start"), F.xxhash64(text).alias("_hash"),
        F.monotonically_increasing_id().alias("_row"))
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("key", "turn", "role", "text", F.monotonically_increasing_id().alias("at")))


def _faults(turns: DataFrame) -> DataFrame:
    """(key, at, role, fault): each turn's role initial and first fault, one letter each."""
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    initial = F.substring("role", 1, 1)
    rows = turns.select(
        "key", "at", F.when(initial.isin(list(_STEPS)), initial).otherwise(F.lit(" ")).alias("role"),
        F.when(last == "", "b").when(last.isin(*ENDS), "-").otherwise("t").alias("state"))
    # Each text's first turn is found in a small aggregate, and looked up by its own number.
    first = turns.groupBy("key", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select(
        "at", F.lit(True).alias("first"))
    return rows.join(first, "at", "left").select(
        "key", "at", "role", F.when((F.col("state") == "b") | F.col("first"), F.col("state"))
        .otherwise("d").alias("fault"))


def _letters(name: str) -> Column:
    return F.array_join(F.transform("turns", lambda t: t[name]), "").alias(name)


def _planned(batches):
    """For each conversation its report, and for each of its pieces the turns that remain."""
    for batch in batches:
        out = []
        for key, pieces in zip(batch.column(0), batch.column(1).to_pylist()):
            cost, audit = cheapest_edits([(p["role"], p["fault"]) for p in pieces])
            roles = "".join(p["role"] for p in pieces)
            faults = "".join(p["fault"] for p in pieces)
            report = {"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                      "illegal": sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:])),
                      "cost": cost, "audit": audit}
            edits, state, place = iter(audit), _START, 0
            for number, piece in enumerate(pieces):
                kept, left, last = [], len(piece["role"]), number == len(pieces) - 1
                while left or last:
                    edit = next(edits, None)
                    if edit is None:
                        break
                    at = None if edit == "I" else piece["at"] + len(piece["role"]) - left
                    left -= edit != "I"
                    if edit == "D":
                        continue
                    role = piece["role"][at - piece["at"]] if edit == "K" else "a" if state == _USER else "u"
                    state = _STEPS[role][state]
                    place += 1
                    kept.append({"place": place, "at": at, "role": None if edit == "K" else role})
                out.append((key.as_py(), report if last else None, kept))
        yield pa.RecordBatch.from_arrays(
            [pa.array([o[0] for o in out], batch.column(0).type), pa.array([o[1] for o in out], _REPORT),
             pa.array([o[2] for o in out], _KEPT)], ["key", "report", "kept"])


_REPORT = pa.struct([(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
                    + [("audit", pa.string())])
_KEPT = pa.list_(pa.struct([("place", pa.int64()), ("at", pa.int64()), ("role", pa.string())]))
_PLAN = ("report struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string>, "
         "kept array<struct<place:long,at:long,role:string>>")


def repair(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repairs of each conversation, and the repaired turns.

    The first table has one row per conversation: ``gaps`` in its turn numbers; how many
    turns are ``blank``, ``duplicate`` (role and text as in an earlier turn) or
    ``truncated`` (no sentence end), counting each turn's first fault; ``illegal``
    neighbouring roles; ``cost`` and ``audit`` of the cheapest edits, ties going to the
    audit that sorts first.  The second has the repaired turns as (key, place, role, text).

    Turns are taken by number, NULL first, and turns of one number by role and text.  A
    NULL text is blank, and a NULL role one that is never right.  Blank and duplicate
    turns are always deleted.  A NULL key is a conversation like any other.
    """
    turns = _number_turns(df, key, turn, role, text)
    pieces = (_faults(turns).groupBy("key", F.shiftright("at", _PIECE_BITS).alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("at", "role", "fault"))).alias("turns"))
              .select("key", F.struct(F.col("turns")[0]["at"].alias("at"), _letters("role"), _letters("fault"))
                      .alias("piece")))
    kind = dict(turns.dtypes)["key"]
    plan = written(pieces.groupBy("key").agg(F.sort_array(F.collect_list("piece")))
                   .mapInArrow(_planned, f"key {kind}, {_PLAN}"))

    numbers = turns.groupBy("key").agg(F.max("turn").alias("last"), F.min("turn").alias("first"),
                                       F.count_distinct("turn").alias("seen"))
    gaps = F.coalesce(F.col("last") - F.col("first") + 1 - F.col("seen"), F.lit(0)).cast("long")
    report = (plan.where("report is not null").select(F.col("key").alias("_key"), "report.*")
              .join(numbers.select("key", gaps.alias("gaps")), F.equal_null("_key", "key"))
              .select(F.col("key").alias(key), "gaps", *[field.name for field in _REPORT]))

    kept = plan.select("key", F.inline("kept"))
    full = {"s": "system", "u": "user", "a": "assistant"}
    named = reduce(lambda c, r: c.when(F.col("role") == r, full[r]), "ua", F.when(F.lit(False), ""))
    kept = kept.withColumn("role", named)
    old = kept.where("at is not null").join(
        turns.select("at", F.col("role").alias("old_role"), "text"), "at").select(
        "key", "place", F.coalesce("role", "old_role").alias("role"), "text")
    new = kept.where("at is null").select("key", "place", "role", F.lit("").alias("text"))
    return report, old.unionByName(new).withColumnRenamed("key", key)
