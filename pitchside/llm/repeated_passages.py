"""Remove passages that repeat anywhere in a corpus.

A word goes if some window of ``WINDOW`` consecutive words that covers it has a word
sequence that also starts anywhere else.  Counting every window of a corpus would move
many times its size, so two rounds narrow the windows down first:

1. of the short word sequences (``ANCHOR`` words) inside a window, the one with the
   smallest hash is the window's anchor.  Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so there are few.  A window whose anchor
   occurs once in the corpus can't repeat, and most texts end here;
2. a window that is left is counted by a 64-bit hash of all its words.  Among a billion
   windows, one has a chance below one in ten billion to be taken for another.

Both counts are combined before they are moved.  Looking up which texts hold a repeated
sequence is a join that moves one small row per place, never a text.  The places of a very
common sequence are dealt over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read, written

WINDOW = 35
ANCHOR = 8
# A sequence that fills more than one in ``_COMMON`` of all repeated places is common, so there
# are fewer than ``_COMMON`` of them.  The places of each are dealt into so many shares.
_COMMON, _SHARES = 1000, 128

_FACTOR = 0x9E3779B97F4A7C15


def _sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words, built from runs of half the length."""
    if length == 1:
        return words
    half = length // 2
    short = _sequences(words, half)
    n = len(words) - length + 1
    joined = short[:n] * np.uint64(pow(_FACTOR, half, 1 << 64)) + short[half:half + n]
    if length % 2:
        joined = joined * np.uint64(_FACTOR) + words[length - 1:length - 1 + n]
    return joined


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _sliding(values: np.ndarray, length: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``length`` values."""
    width = 1
    while 2 * width <= length:
        values = choose(values[:len(values) - width], values[width:])
        width *= 2
    rest = length - width
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _anchors(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window's anchor, and the hashes of all anchors, one per place."""
    short = _mixed(_sequences(hashes, anchor))
    span = window - anchor + 1
    least = _sliding(short, span, np.minimum)
    # A place is an anchor if it is the least of any window around it.
    edge = np.zeros(span - 1, dtype=np.uint64)
    around = _sliding(np.concatenate([edge, least, edge]), span, np.maximum)
    return least, short[short == around]


def repeated_windows(df: DataFrame, key: str = "doc_id", text: str = "text",
                     window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(key, starts): where the repeated windows of each text start, in words, ascending.

    Texts without any are absent.  A window may repeat within its own text.
    """
    kind = dict(df.dtypes)[key]
    texts = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def with_anchors(batches):
        for batch in batches:
            keys, found, times = [], [], []
            for k, body in zip(batch.column(0), batch.column(1).to_pylist()):
                words = (body or b"").split()
                if len(words) >= window:
                    places = np.unique(_anchors(_word_hashes(words), window, anchor)[1], return_counts=True)
                    found.append(places[0])
                    times.append(places[1])
                    keys.append(k.as_py())
            if keys:
                owner = np.repeat(np.arange(len(keys)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.column(0).type).take(pa.array(owner)),
                     pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(np.concatenate(times).astype(np.int64))], ["key", "anchor", "times"])

    anchors = written(texts.mapInArrow(with_anchors, f"key {kind}, anchor long, times long"))
    candidates = (_repeating(anchors, "anchor", F.sum("times"))
                  .groupBy("key").agg(F.collect_set("anchor").alias("anchors")))

    def with_windows(batches):
        for batch in batches:
            starts, full = [], []
            for body, known in zip(batch.column(1), batch.column(2)):
                hashes = _word_hashes(body.as_py().split())
                if len(hashes) < window:  # another text of a repeated key
                    starts.append(np.empty(0, dtype=np.int32))
                    full.append(np.empty(0, dtype=np.int64))
                    continue
                least, _ = _anchors(hashes, window, anchor)
                starts.append(np.flatnonzero(np.isin(least, known.values.to_numpy().view(np.uint64))))
                full.append(_mixed(_sequences(hashes, window))[starts[-1]].view(np.int64))
            if starts:
                ends = pa.array(np.cumsum([0, *map(len, starts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(starts).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(full)))], ["key", "start", "words"])

    windows = written(texts.join(candidates, "key").mapInArrow(
        with_windows, f"key {kind}, start array<int>, words array<long>"))
    windows = windows.select("key", F.inline(F.arrays_zip("start", "words")))
    return (_repeating(windows, "words", F.count("*")).groupBy(F.col("key").alias(key))
            .agg(F.array_sort(F.collect_set("start")).alias("starts")))


def _repeating(places: DataFrame, value: str, total: Column) -> DataFrame:
    """The rows of ``places`` whose value occurs more than once; ``total`` counts its places."""
    repeated = written(places.groupBy(value).agg(total.alias("_total")).where("_total > 1"))
    least = (repeated.agg(F.sum("_total")).first()[0] or 0) / _COMMON
    common = repeated.where(F.col("_total") > least).select(value, F.lit(_SHARES).alias("_shares"))
    shares = F.when(F.col("_total") > least, F.lit(_SHARES)).otherwise(F.lit(1))
    dealt = repeated.select(value, F.explode(F.sequence(F.lit(0), shares - 1)).alias("_share"))
    share = F.pmod(F.xxhash64(*places.columns), F.coalesce("_shares", F.lit(1))).cast("int")
    return (places.join(F.broadcast(common), value, "left").withColumn("_share", share)
            .join(dealt, [value, "_share"], "left_semi").select(*places.columns))


def _covered(words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of the starts."""
    starts = starts[starts + window <= words]
    edges = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def drop_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text",
                           window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """(key, n_words, n_removed, kept): each text without its repeated passages.

    Words are separated by ASCII white space and compared unchanged; ``kept`` joins the
    remaining ones by one space.  NULL and empty texts have no words.  A text without a
    key is kept whole.  Texts that share a key are cut at the same places.
    """
    kind = dict(df.dtypes)[key]
    texts = df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    # The windows are found and cut in the same arrangement of the texts, moved once.
    keyed = texts.where("key is not null")
    joined = keyed.join(repeated_windows(keyed, "key", "text", window, anchor), "key", "left").unionByName(
        texts.where("key is null").withColumn("starts", F.lit(None).cast("array<int>")))

    def cut(batches):
        for batch in batches:
            totals, removed, kept = [], [], []
            for body, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (body or b"").split()
                totals.append(len(words))
                if found.is_valid:
                    gone = _covered(len(words), found.values.to_numpy(), window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], [key, "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, f"`{key}` {kind}, n_words long, n_removed long, kept string")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words repeat elsewhere, and a digest of what is kept."""
    return drop_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
