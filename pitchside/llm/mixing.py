"""Mix sources to target weights by fair scheduling.

Every source's rows are dealt into blocks of equal size, and the mixed order is a
sequence of slots that take one block each.  A source with share w owes its j-th
block between slot j / w (release time) and slot (j + 1) / w (deadline).  In each slot
the released block with the earliest deadline goes next, so after any number of slots
each source is less than one block away from its exact share, as long as it has rows.

Shares are whole parts of a period, after which every source has its exact share and
the schedule repeats.  So one period is scheduled, whatever the number of rows; each
block finds its slot by joining its turn in the period, and no error adds up.  A source
that runs out leaves its slots empty; every row gets exactly one place.
"""

from __future__ import annotations

from array import array
from fractions import Fraction
from heapq import heappop, heappush
from math import gcd, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import read

BLOCK_ROWS = 64
# Weights when none are given: source size to this power, so that small sources
# come more often than their size alone would bring them.
TEMPERING = 0.7
# Such weights are whole parts of about this many, or of more if there are many sources.
PERIOD, _PARTS_A_SOURCE = 1 << 16, 16
# A source is numbered in this many hash ranges for each so many rows.
_RANGES, _RANGED_ROWS = 64, 400_000
_UNLISTED = 1 << 60


def tempered(sizes: dict) -> dict:
    """A whole-number weight for each source from its row count."""
    shares = {s: n ** TEMPERING for s, n in sizes.items()}
    unit = max(PERIOD, _PARTS_A_SOURCE * len(sizes)) / (sum(shares.values()) or 1)
    return {s: max(1, round(w * unit)) for s, w in shares.items()}


def whole_parts(weights: dict) -> dict:
    """The positive weights as the smallest whole numbers in the same proportion.

    A weight counts as it is written: 0.3 is three tenths.
    """
    exact = {s: Fraction(str(w)) for s, w in weights.items() if w > 0}
    unit = lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * unit) for s, w in exact.items()}
    common = gcd(*parts.values()) or 1
    return {s: n // common for s, n in parts.items()}


def schedule(weights: dict, blocks: dict) -> dict:
    """The slot of each block of each source, by earliest deadline among released blocks."""
    exact = {s: Fraction(w) for s, w in weights.items() if w > 0 and blocks.get(s)}
    unit = lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * unit) for s, w in exact.items()}
    total = sum(parts.values())
    slots = {s: array("q") for s in parts}
    names = sorted(parts, key=str)
    waiting = [(0, i) for i in range(len(names))]  # by release time
    released: list[tuple[int, int]] = []  # by deadline
    now = 0
    while waiting or released:
        if not released:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            i = heappop(waiting)[1]
            heappush(released, (-(-(len(slots[names[i]]) + 1) * total // parts[names[i]]), i))
        i = heappop(released)[1]
        turns = slots[names[i]]
        turns.append(now)
        now += 1
        if len(turns) < blocks[names[i]]:
            heappush(waiting, (len(turns) * total // parts[names[i]], i))
    return slots


def mix(df: DataFrame, weights: dict | None = None, key: str = "doc_id", source: str = "source",
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``slot`` and ``place``: sorted by them, the rows are mixed to the target weights.

    ``weights`` gives a positive weight for each source (None names the rows without a
    source); sources that it lacks come after all others.  Without weights each source's
    row count is tempered.  Weights with very many digits have a long period, of which as
    much is scheduled as there are blocks.  Rows keep all their columns.  A source's rows are taken in
    hashed key order, numbered within hash ranges so that a large source is spread over
    many tasks.
    """
    df = df.drop("slot", "place")
    columns = df.columns
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = df.withColumn("_source", named)
    sizes = {r[0]: r[1] for r in rows.groupBy("_source").count().collect()}
    wanted = {"" if s is None else f"={s}": w for s, w in weights.items()} if weights else tempered(sizes)
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    parts = whole_parts({s: w for s, w in wanted.items() if s in sizes})
    period = sum(parts.values())
    # A source's turns in one period, or fewer if it has fewer blocks.
    turns = {s: min(n, blocks[s]) for s, n in parts.items()}
    slots = schedule(parts, turns)
    steps = dict.fromkeys(slots, min(period, _UNLISTED))
    last = _UNLISTED
    for s in sorted(blocks.keys() - slots.keys()):  # one block after the other
        slots[s], turns[s], steps[s] = array("q", [last]), 1, 1
        last += blocks[s]
    spark = df.sparkSession
    sources = spark.createDataFrame(pa.table({
        "_source": pa.array(list(slots), pa.string()),
        "_turns": pa.array([turns[s] for s in slots], pa.int64()),
        "_step": pa.array([steps[s] for s in slots], pa.int64())}))
    plan = spark.createDataFrame(pa.table({
        "_source": pa.array(list(slots), pa.string()),
        "_slots": pa.array([memoryview(t) for t in slots.values()], pa.list_(pa.int64()))}))
    plan = plan.select("_source", F.posexplode("_slots").alias("_turn", "_slot"))

    ranges = _RANGES * (max(sizes.values(), default=0) // _RANGED_ROWS + 1)
    hashed = F.xxhash64(F.col(key))
    rows = rows.withColumn("_range", F.pmod(F.shiftright(hashed, 20), F.lit(ranges)))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_source", "_range").count().withColumn(
        "_offset", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    # Each range gets the slots of the blocks that it has rows of; later blocks have later slots.
    first = F.floor(F.col("_offset") / block_rows)
    end = F.floor((F.col("_offset") + F.col("count") - 1) / block_rows)
    slot = F.col("_slot") + F.floor(F.col("_block") / F.col("_turns")) * F.col("_step")
    offsets = (offsets.withColumn("_block", F.explode(F.sequence(first, end)))
               .join(sources, "_source").withColumn("_turn", F.col("_block") % F.col("_turns"))
               .join(plan, ["_source", "_turn"])
               .groupBy("_source", "_range").agg(F.first("_offset").alias("_offset"),
                                                 F.sort_array(F.collect_list(slot)).alias("_slots")))
    within = Window.partitionBy("_source", "_range").orderBy(hashed, key)
    number = F.col("_number") + F.col("_offset")
    block = F.floor(number / block_rows) - first
    return (rows.withColumn("_number", F.row_number().over(within) - 1)
            .join(offsets, ["_source", "_range"])
            .select(*columns, F.element_at("_slots", (block + 1).cast("int")).alias("slot"),
                    (number % block_rows).cast("long").alias("place")))


def mixed_order(df: DataFrame, **options) -> DataFrame:
    """The rows themselves in mixed order, ready to be written as consecutive files."""
    columns = df.columns
    return mix(df, **options).repartitionByRange("slot", "place").sortWithinPartitions(
        "slot", "place").select(*columns)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its source and its place in the mix."""
    documents = read(spark, folder, "documents").select("doc_id", "source")
    return mix(documents).select("doc_id", "source", "slot", "place")
