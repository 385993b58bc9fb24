"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

A text is split by the vocabulary's pattern.  The different pieces of a batch of texts
are laid out as one sequence of tokens, first single bytes.  An index lists for every
merge the positions where its pair stands; merges are applied in rank order to all
those positions, and each one updates only the two pairs beside it.  So a piece is
encoded once per task, however often it occurs.

Token ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from pitchside.llm.tables import read

# The split pattern that the rank files were made with.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Texts are taken together up to so many characters, and codes of pieces kept up to so many
# bytes, which bounds memory.
CHARACTERS_AT_ONCE = 4_000_000
_BYTES_KEPT = 32_000_000
_SHIFT = 32
NO_MERGE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """Which pairs of tokens merge, and into which token, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:i]] << _SHIFT | ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.keys = np.array([key for key, _ in pairs] + [-1], dtype=np.int64)
        self.keys[-1] = np.iinfo(np.int64).max
        self.merged = np.array([rank for _, rank in pairs] + [NO_MERGE], dtype=np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << _SHIFT | second
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], NO_MERGE)


def replay(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """The packed token ids of each piece (none of them empty)."""
    octets = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    first = np.cumsum(lengths + 1) - lengths  # an end mark (-1) stands before each piece
    tokens = np.full(len(octets) + len(pieces) + 1, -1, dtype=np.int32)
    inside = np.ones(len(tokens), dtype=bool)
    inside[first - 1] = inside[-1] = False
    tokens[inside] = merges.single[octets]
    after = np.arange(1, len(tokens) + 1, dtype=np.int32)
    before = np.arange(-1, len(tokens) - 1, dtype=np.int32)
    merged_at = np.full(len(tokens), NO_MERGE, dtype=np.int32)  # of the pair that starts there
    places = defaultdict(list)
    waiting: list[int] = []

    def list_pairs(starts: np.ndarray) -> None:
        a, b = tokens[starts], tokens[after[starts]]
        found = merges.of(a, b)
        found[(a < 0) | (b < 0)] = NO_MERGE
        merged_at[starts] = found
        starts, found = starts[found != NO_MERGE], found[found != NO_MERGE]
        if not len(found):
            return
        order = np.argsort(found, kind="stable")
        starts, found = starts[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        for rank, group in zip(found[np.append(0, cuts)].tolist(), np.split(starts, cuts)):
            if rank not in places:
                heappush(waiting, rank)
            places[rank].append(group)

    list_pairs(np.arange(len(tokens) - 1))
    while waiting:
        rank = heappop(waiting)
        at = np.unique(np.concatenate(places.pop(rank)))
        at = at[merged_at[at] == rank]
        if not len(at):
            continue
        second = after[at]
        chained = np.append(False, second[:-1] == at[1:])
        if chained.any():  # overlapping pairs merge from the left, so every other one
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
            second = after[at]
        right = after[second]
        tokens[at], tokens[second], merged_at[second] = rank, -2, NO_MERGE
        after[at], before[right] = right, at
        list_pairs(np.concatenate([before[at], at]))
    kept = tokens >= 0
    packed = tokens[kept].astype("<u4").tobytes()
    ends = (np.cumsum(kept)[first + lengths - 1] * 4).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file, read once and sent to all executors (bounded by the vocabulary)."""
    return spark.sparkContext.broadcast(read_ranks(path))


class Encoder:
    """Encodes texts, and remembers the codes of their pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.merges = ranks, Merges(ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        if self.size > _BYTES_KEPT:
            self.known, self.size = {}, 0
        cut = [self.split(body) for body in texts]
        new = [p for p in set().union(*cut) if p not in self.known]
        octets = [p.encode() for p in new]
        whole = [o in self.ranks for o in octets]  # a whole piece that is a token needs no merges
        self.known.update((p, self.ranks[o].to_bytes(4, "little")) for p, o, w in zip(new, octets, whole) if w)
        octets = [o for o, w in zip(octets, whole) if not w]
        if octets:
            codes = replay(octets, self.merges)
            self.known.update(zip((p for p, w in zip(new, whole) if not w), codes))
            self.size += sum(map(len, octets)) + sum(map(len, codes))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def _groups(texts: pa.Array):
    """(first row, texts) of rows that together have about ``CHARACTERS_AT_ONCE``."""
    first, group, size = 0, [], 0
    for row, body in enumerate(texts):
        group.append(body.as_py() or "")
        size += len(group[-1])
        if size >= CHARACTERS_AT_ONCE:
            yield first, group
            first, group, size = row + 1, [], 0
    yield first, group


def _token_bytes(ranks: dict[bytes, int]):
    """A function from packed token ids to the bytes they stand for."""
    tokens = {rank: token for token, rank in ranks.items()}
    return lambda packed: b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", dtype="<u4").tolist()))


def encode(df: DataFrame, ranks: Broadcast, text: str = "text", name: str = "token_ids",
           pattern: str = PATTERN) -> DataFrame:
    """Add the packed token ids of each whole text; NULL and empty texts have none.

    No text is taken for a special token.  All columns are kept; one that already has
    the new name is replaced.
    """
    df = df.drop(name)

    def encoded(batches):
        encoder = Encoder(ranks.value, pattern)
        for batch in batches:
            for first, group in _groups(batch.column(text)):
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(group)).columns, pa.array(encoder.encode(group), pa.binary())],
                    [*batch.schema.names, name])

    return df.mapInArrow(encoded, StructType([*df.schema.fields, StructField(name, BinaryType())]))


def decode(df: DataFrame, ranks: Broadcast, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for."""
    df = df.drop(name)

    def decoded(batches):
        octets = _token_bytes(ranks.value)
        for batch in batches:
            found = pa.array([octets(packed.as_py()) for packed in batch.column(ids)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return df.mapInArrow(decoded, StructType([*df.schema.fields, StructField(name, BinaryType())]))


_TOKENISED = [StructField("n_tokens", LongType()), StructField("token_ids", BinaryType()),
              StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]


def tokenise(df: DataFrame, ranks: Broadcast, text: str = "text", with_ids: bool = True) -> DataFrame:
    """Replace each text by its tokens: n_tokens, token_ids, ids_sha256 and decoded_sha256.

    The ids are decoded again in the same pass, and the last column is the digest of the
    bytes that this gives.  Without ``with_ids`` there is no column token_ids.  Other
    columns are kept, unless they have one of the new names.
    """
    fields = [f for f in _TOKENISED if with_ids or f.name != "token_ids"]
    kept = [f for f in df.schema.fields if f.name not in {text, *(f.name for f in fields)}]
    names = [f.name for f in kept]

    def tokenised(batches):
        encoder, octets = Encoder(ranks.value), _token_bytes(ranks.value)
        for batch in batches:
            for first, group in _groups(batch.column(text)):
                packed = encoder.encode(group)
                new = {"n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                       "token_ids": pa.array(packed, pa.binary()) if with_ids else None,
                       "ids_sha256": pa.array([hashlib.sha256(p).hexdigest() for p in packed], pa.string()),
                       "decoded_sha256": pa.array([hashlib.sha256(octets(p)).hexdigest() for p in packed], pa.string())}
                rest = batch.slice(first, len(group))
                yield pa.RecordBatch.from_arrays(
                    [*(rest.column(name) for name in names), *(new[f.name] for f in fields)],
                    [*names, *(f.name for f in fields)])

    return df.select(*names, text).mapInArrow(tokenised, StructType([*kept, *fields]))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: what its byte-level BPE tokens are, as digests.

    ``tokenizers`` is the folder with the rank file, by default what the environment
    variable TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks = share_ranks(spark, os.path.join(tokenizers, RANKS_FILE))
    return tokenise(read(spark, folder, "documents").select("doc_id", "text"), ranks, with_ids=False)
