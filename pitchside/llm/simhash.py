"""Near-duplicate texts by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, whether more than half of the hashed
word shingles set it; texts that differ in few words differ in few bits.  To find
all pairs within a bit distance without comparing all pairs:

1. a fingerprint is cut into 2-bit segments and embedded as the vector of their
   bit counts.  The Manhattan distance of two vectors never exceeds the bit
   distance of their fingerprints, so it is a lower bound;
2. the coordinates form ``distance + 3`` groups.  Two vectors within the distance
   differ in at most ``distance`` groups, so they agree in at least three: a grid
   cell is one choice of three groups with their counts, and an equi-join on cells
   is a complete range join;
3. of the pairs that meet, the Manhattan bound drops most, then the exact bit
   distance decides.

Copies with equal fingerprints are first reduced to one representative, so a
large group of exact copies costs one row.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.components import connected_components
from pitchside.llm.tables import materialise, read

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
_SHARED_GROUPS = 3


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text: 0 for a text without words."""
    found = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(map(len, found), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-words])]
    digest = xxhash.xxh64_intdigest
    if len(found) <= words:
        hashes = [digest(joined, SEED)]
    else:
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:])]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(octets, axis=1, bitorder="little")
    # Blocks of 255 rows are summed as single bytes, which is several times faster.
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0,
                             dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, bits) of every row; ``bits`` is the fingerprint as a signed long."""
    def hashed(batches):
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()],
                            dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], [key, "bits"])

    kind = dict(df.dtypes)[key]
    return df.select(key, F.col(text).cast("binary")).mapInArrow(hashed, f"`{key}` {kind}, bits long")


def _counts_in_unary(bits: Column) -> Column:
    """The bit count of each 2-bit segment, written as 00, 01 or 11 in its place.

    So the number of differing bits of two such words is the Manhattan distance
    of the two count vectors.
    """
    low, high = 0x5555555555555555, -0x5555555555555556
    return (bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(low))
            .bitwiseOR(bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(F.lit(high))))


def _grid(distance: int) -> list[int]:
    """Masks (signed) of every choice of three coordinate groups."""
    groups = distance + _SHARED_GROUPS
    masks = [sum(3 << 2 * s for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    chosen = [sum(c) for c in combinations(masks, _SHARED_GROUPS)]
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def near_links(bits: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of different fingerprints, a < b, within a bit distance.

    ``bits`` has one row per fingerprint.  A pair may meet in several cells and
    then appears repeatedly.
    """
    counts = _counts_in_unary(F.col("bits"))
    cells = (bits.select("bits", counts.alias("counts"))
             .select("bits", "counts", F.posexplode(F.array(*[
                 F.col("counts").bitwiseAND(F.lit(m)) for m in _grid(distance)])).alias("choice", "cell")))
    left = cells.select("choice", "cell", F.col("bits").alias("a"), F.col("counts").alias("ca"))
    right = cells.select("choice", "cell", F.col("bits").alias("b"), F.col("counts").alias("cb"))
    return left.join(right, ["choice", "cell"]).where(
        (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("ca").bitwiseXOR(F.col("cb"))) <= distance)
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(key, bits, component_id): the group of near copies that each row belongs to.

    Rows are in one group if a chain of fingerprints, each within ``distance`` bits
    of the next, leads from one to the other.  ``component_id`` is the group's
    smallest key.  A row alone is its own group; NULL and empty texts have
    fingerprint 0 and are linked like any other.
    """
    hashed = materialise(fingerprints(df, key, text, words))
    classes = hashed.groupBy("bits").agg(F.min(key).alias("first"))
    groups = connected_components(near_links(classes.select("bits"), distance))
    classes = (classes.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
               .withColumn("component", F.coalesce("component", "bits")))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "component").select("bits", "component_id")
    return hashed.join(classes, "bits").select(key, "bits", "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                         words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Keep the document with the smallest key of every group of near copies.

    The key names a document: rows that repeat it stay or go together, and rows
    without a key always stay.
    """
    kept = (near_duplicates(df, key, text, words, distance)
            .where(F.col(key).isNull() | (F.col(key) == F.col("component_id")))
            .select(F.col(key).alias("_kept")).distinct())
    return df.join(kept, F.col(key).eqNullSafe(F.col("_kept")), "left_semi")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and its group of near copies."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        "component_id")
