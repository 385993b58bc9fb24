"""Rank documents for search texts by the terms they share, over bit-sliced signatures.

The index holds blocks of documents.  A block has Bloom signatures of its documents, stored
by bit: for each signature position one bitmap over the documents.  The conjunction of a
term's positions marks all documents that hold the term, and a few that don't.  Terms that
occur 2, 4 or 8 times in a document are entered again for each of these counts.

A search adds up the weights of the marked terms, which bounds every document's score from
above.  Documents are then scored exactly from their texts, in the order of their bounds,
until the bound of the next one can't reach the best scores any more.  So the result is
exact, and the signatures only decide how much is left to do.

A document's signature is as long as its number of terms asks for: documents of similar
length share a block.  Search texts are taken in blocks too, and every block of them meets
every block of documents in a step of its own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import materialise, read, written

# A term is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowered.
_KEPT = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_TERM_BYTES = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())

COUNTS = (1, 2, 4, 8)
BITS_PER_ENTRY, POSITIONS = 12, 4
LONGEST_SIGNATURE = 1 << 20
BLOCK_BYTES, BLOCK_ROWS = 1 << 21, 4096
SEARCHES_AT_ONCE = 256
_BILLION = 1_000_000_000


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return (text or b"").translate(_TERM_BYTES).split()


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), dtype=np.uint64, count=len(terms))


def _positions(hashes: np.ndarray, count: int, width: int) -> np.ndarray:
    """Where a signature has its bits for terms that occur ``count`` times: one row per term."""
    mixed = (hashes + np.uint64(count)) * np.uint64(0x9E3779B97F4A7C15)
    start, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return ((start[:, None] + step[:, None] * np.arange(POSITIONS, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


class _Block:
    """Documents whose signatures have the same length."""

    def __init__(self, width: int):
        self.width, self.size = width, 0
        self.keys, self.texts, self.lengths, self.bits = [], [], [], []
        self.holders: Counter = Counter()

    def add(self, key, text: bytes, length: int, counts: Counter, hashes: np.ndarray, times: np.ndarray) -> bool:
        """Add a document; true if the block is full."""
        self.bits.append(np.concatenate([_positions(hashes[times >= c], c, self.width).ravel() for c in COUNTS]))
        self.keys.append(key)
        self.texts.append(text)
        self.lengths.append(length)
        self.holders.update(counts.keys())
        self.size += len(text)
        return self.size >= BLOCK_BYTES or len(self.keys) >= BLOCK_ROWS

    def row(self, kind: pa.DataType) -> pa.RecordBatch:
        marks = np.zeros((self.width, len(self.keys)), dtype=bool)
        marks[np.concatenate(self.bits), np.repeat(np.arange(len(self.keys)), [len(b) for b in self.bits])] = True
        return pa.RecordBatch.from_arrays([
            pa.array([self.keys], pa.list_(kind)), pa.array([self.texts], pa.list_(pa.binary())),
            pa.array([self.lengths], pa.list_(pa.int64())), pa.array([self.width], pa.int32()),
            pa.array([np.packbits(marks, axis=1).tobytes()], pa.binary()),
            pa.array([list(self.holders)], pa.list_(pa.binary())),
            pa.array([list(self.holders.values())], pa.list_(pa.int64()))], _INDEX)


_INDEX = ["keys", "texts", "lengths", "width", "slices", "terms", "holders"]


def index(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of documents with their signatures, kept in the shared folder.

    Texts without a term, and NULL texts, can't be found and are left out.  Rows that
    repeat a key are documents of their own.
    """
    kind = dict(df.dtypes)[key]

    def blocks(batches):
        open_blocks: dict[int, _Block] = {}
        arrow = None
        for batch in batches:
            arrow = batch.column(0).type
            for k, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = body.as_py()
                found = terms_of(body)
                if not found:
                    continue
                counts = Counter(found)
                times = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
                entries = sum(int((times >= c).sum()) for c in COUNTS)
                width = min(BITS_PER_ENTRY << entries.bit_length(), LONGEST_SIGNATURE)
                block = open_blocks.setdefault(width, _Block(width))
                if block.add(k, body, len(found), counts, _hashes(counts.keys()), times):
                    yield open_blocks.pop(width).row(arrow)
        for block in open_blocks.values():
            yield block.row(arrow)

    return materialise(df.select(key, F.col(text).cast("binary")).mapInArrow(
        blocks, f"keys array<{kind}>, texts array<binary>, lengths array<long>, width int, slices binary, "
                "terms array<binary>, holders array<long>"))


def _searches(searches: DataFrame, key: str, text: str) -> DataFrame:
    """(search, term), once for each different term of a search text."""
    kind = dict(searches.dtypes)[key]

    def split(batches):
        for batch in batches:
            terms = [list(set(terms_of(body))) for body in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.binary()))],
                                             ["search", "terms"])

    return (searches.select(key, F.col(text).cast("binary")).mapInArrow(split, f"search {kind}, terms array<binary>")
            .select("search", F.explode("terms").alias("term")).distinct())


def _weight(documents: int, holders: Column) -> Column:
    """What a term is worth: the more, the fewer documents hold it."""
    return F.floor(1000 * F.log(F.lit(float(2 * documents + 2)) / (2 * holders + 1).cast("double")))


def _value(times, damping):
    """What a term adds for each unit of its weight, from how often a document holds it."""
    return _BILLION * times // (1000 * times + 8 * damping)


class _Documents:
    """One block of the index, ready to be searched."""

    def __init__(self, row: dict, documents: int, total: int):
        self.keys, self.texts, self.width = row["keys"], row["texts"], row["width"]
        self.damping = [10 + 90 * n * documents // total for n in row["lengths"]]
        self.slices = np.frombuffer(row["slices"], dtype=np.uint8).reshape(self.width, -1)
        self.counts: dict[int, Counter] = {}
        lengths, damping = np.array(row["lengths"]), np.array(self.damping)
        most = [np.minimum(lengths, c) for c in [*(c - 1 for c in COUNTS[1:]), np.iinfo(np.int32).max]]
        self.steps = np.diff([_value(m, damping) for m in most], axis=0, prepend=0)

    def bounds(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document scores higher than this."""
        best = np.zeros(len(self.keys))
        for count, step in zip(COUNTS, self.steps):
            marked = np.bitwise_and.reduce(self.slices[_positions(hashes, count, self.width)], axis=1)
            best += weights @ np.unpackbits(marked, axis=1, count=len(self.keys)).astype(np.float64) * step
        return best

    def score(self, number: int, terms: dict[bytes, int]) -> int:
        if number not in self.counts:
            self.counts[number] = Counter(terms_of(self.texts[number]))
        counts, damping = self.counts[number], self.damping[number]
        return sum(weight * _value(counts[term], damping) for term, weight in terms.items() if term in counts)

    def best(self, terms: dict[bytes, int], hashes: np.ndarray, weights: np.ndarray, k: int) -> list[tuple]:
        """(key, score) of the k best documents, and of all that tie with the last."""
        bounds = self.bounds(hashes, weights)
        least: list[int] = []  # the k best scores so far
        found = []
        for number in np.argsort(-bounds, kind="stable").tolist():
            if bounds[number] <= 0 or len(least) == k and bounds[number] < least[0]:
                break
            score = self.score(number, terms)
            if score > 0 and (len(least) < k or score >= least[0]):
                found.append((self.keys[number], score))
                (heappush if len(least) < k else heapreplace)(least, score)
        return [f for f in found if f[1] >= least[0]]


def search(blocks: DataFrame, searches: DataFrame, k: int = 10, key: str = "doc_id", search_key: str = "item_id",
           text: str = "text") -> DataFrame:
    """(search_key, rank, key, score): the k best documents of an index for each search text.

    A document scores for each different term that it shares with the search, the more the
    rarer the term is, the more often it occurs, and the shorter the document is.  All
    figures are whole numbers.  Documents without a shared term aren't listed; ties go to
    the smaller key.  Rows that repeat a search key are one search with all their terms.
    """
    documents, total = blocks.agg(F.sum(F.size("keys")), F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    terms = written(_searches(searches, search_key, text))
    holders = (blocks.select(F.inline(F.arrays_zip("terms", "holders"))).withColumnRenamed("terms", "term")
               .join(terms.select("term").distinct(), "term", "left_semi")
               .groupBy("term").agg(F.sum("holders").alias("holders")))
    weighted = terms.join(holders, "term").select(
        "search", F.struct("term", _weight(documents or 0, F.col("holders")).alias("weight")).alias("term"))
    packs = terms.select("search").distinct().count() // SEARCHES_AT_ONCE + 1
    packed = written(weighted.groupBy("search").agg(F.collect_list("term").alias("terms"))
                     .groupBy(F.pmod(F.xxhash64("search"), F.lit(packs)).alias("pack"))
                     .agg(F.collect_list(F.struct("search", "terms")).alias("searches")).select("searches"))
    kinds = dict(terms.dtypes)["search"], dict(blocks.dtypes)["keys"][6:-1]

    def scored(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Documents(row, documents, total)
                found = defaultdict(list)
                for asked in row["searches"]:
                    worth = {t["term"]: t["weight"] for t in asked["terms"]}
                    best = block.best(worth, _hashes(worth), np.array(list(worth.values()), dtype=np.float64), k)
                    found["search"] += [asked["search"]] * len(best)
                    found["key"] += [b[0] for b in best]
                    found["score"] += [b[1] for b in best]
                types = (batch.schema.field("searches").type.value_type.field("search").type,
                         batch.schema.field("keys").type.value_type, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found[name], kind) for name, kind in zip(
                    ("search", "key", "score"), types)], ["search", "key", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "key")
    return (blocks.drop("terms", "holders").crossJoin(packed)
            .mapInArrow(scored, f"search {kinds[0]}, key {kinds[1]}, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("search").alias(search_key), "rank", F.col("key").alias(key), "score"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(index(read(spark, folder, "documents")), read(spark, folder, "benchmark"))
