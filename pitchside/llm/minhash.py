"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once.  The hash's upper bits choose one of
``BINS`` bins, and each bin keeps its smallest hash.  An empty bin borrows from the first
filled one in a random order of its own (optimal densification), so short texts stay
comparable.  Of each bin only the lowest byte is stored; as unrelated bytes agree once in
256 times, the share of equal bins is corrected for that before it is read as likeness.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read

SHINGLE_WORDS = 5
BINS = 256
_CHANCE = 1 / 256  # that two unrelated bytes are equal

_random = np.random.Generator(np.random.PCG64(42))
_FACTORS = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * 2 + 1
_BORROW = np.stack([_random.permutation(BINS) for _ in range(BINS)])
_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(56)


def fingerprint(text: str | None) -> bytes:
    """One byte per bin; nothing for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return b""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        mixed += hashes[i:len(hashes) - width + 1 + i] * _FACTORS[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    at = np.searchsorted(mixed, _STARTS)
    least = mixed[np.minimum(at, len(mixed) - 1)]
    filled = (at < len(mixed)) & (least >> np.uint64(56) == np.arange(BINS, dtype=np.uint64))
    low = (least & np.uint64(0xFF)).astype(np.uint8)
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        low[empty] = low[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return low.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles, 0 to 1; two texts without words are alike."""
    if not a or not b:
        return float(a == b)
    equal = np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) / BINS
    return max(0.0, (equal - _CHANCE) / (1 - _CHANCE))


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text in hexadecimal digits; NULL counts as empty.

    An existing column of that name is replaced.
    """
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t).hex() for t in texts.to_pylist()], pa.string())

    return df.withColumn(name, F.arrow_udf(hashed, "string")(F.col(text)))


def in_key_order(df: DataFrame, key: str) -> DataFrame:
    """Rows grouped into key ranges (``_range``), each followed by the row that comes next.

    That last row is marked ``_next``; after the greatest key comes the smallest.  Within a
    partition the rows are sorted by range, mark and key, so a task that reads them in
    sequence sees every row's successor, and no task holds more than one range.
    """
    ordered = df.withColumn("_order", F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(ordered.select(F.col("_order").cast("double")).approxQuantile("_order", shares, 0.002))) or [0.0]
    inf = float("inf")
    ordered = ordered.withColumn("_double", F.col("_order").cast("double"))
    ranged = Bucketizer(splits=[-inf, *cuts, inf], inputCol="_double", outputCol="_range").transform(
        ordered).withColumn("_range", F.col("_range").cast("int")).drop("_double")
    # One row per range: the first key of each, which also ends the range before it.
    firsts = sorted(ranged.groupBy("_range").agg(F.min("_order")).collect())
    ends = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    before = (F.create_map(*[F.lit(x) for pair in ends.items() for x in pair]) if ends
              else F.expr("cast(map() as map<bigint,int>)"))
    places = F.array_compact(F.array(
        F.struct("_range", F.lit(False).alias("_next")),
        F.when(F.try_element_at(before, F.col("_order")).isNotNull(), F.struct(
            F.try_element_at(before, F.col("_order")).alias("_range"), F.lit(True).alias("_next")))))
    return (ranged.withColumn("_place", F.explode(places)).drop("_range")
            .select("*", "_place.*").drop("_place").repartition(parts, "_range")
            .sortWithinPartitions("_range", "_next", "_order"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare both with it and its successor.

    The edited text ends, for its last quarter, with the beginning of the next document.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]

    def compared(batches):
        last = None  # range, mark, key, text and fingerprint of the row before
        for batch in batches:
            rows = []
            for place, copy, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                mark = fingerprint(text)
                if last and last[0] == place and not last[1]:
                    _, _, own_key, own, own_mark = last
                    tail = len(own) // 4
                    edited = own[:len(own) - tail] + text[:tail]
                    edited_mark = fingerprint(edited)
                    rows.append((own_key, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                 own_mark.hex(), edited_mark.hex(), likeness(own_mark, edited_mark),
                                 likeness(own_mark, mark)))
                last = (place, copy, key, text, mark)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return in_key_order(documents.select("doc_id", "text"), "doc_id").select(
        "_range", "_next", "doc_id", "text").mapInArrow(compared, schema)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, and how well it recognises an edited copy."""
    return compare_with_edits(read(spark, folder, "documents"))
