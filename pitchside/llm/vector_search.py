"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments, and each segment is described by its mean and standard
deviation.  By the Cauchy-Schwarz inequality these bound the inner product of two
vectors from above, which is the same as a lower bound of their distance.  Bounds are
taken with 1, 4 and 16 segments, coarse to fine: a candidate that can't reach the
k-th best score found so far is dropped at the first level that shows it, and only
survivors are multiplied out.

Queries and candidates are packed into blocks of bounded size.  Every query block meets
every candidate block, where that lies: there is no key that could gather them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import read, written

SCALE = 1024
SEGMENTS = (1, 4, 16)
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def _packed(vectors: DataFrame, key: str, vector: str, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length: (width, keys, values), packed."""
    def pack(batches):
        for batch in batches:
            by_width: dict[int, tuple[list, list]] = {}
            for k, v in zip(*(c.to_pylist() for c in batch.columns)):
                if k is None or not v or None in v:
                    continue
                scaled = np.floor(SCALE * np.array(v, dtype=np.float64))
                if np.isfinite(scaled).all():
                    keys, values = by_width.setdefault(len(v), ([], []))
                    keys.append(k)
                    values.append(scaled.astype(np.int64))
            for width, (keys, values) in by_width.items():
                for a in range(0, len(keys), rows):
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()),
                        "keys": [np.array(keys[a:a + rows], dtype="<i8").tobytes()],
                        "values": [np.array(values[a:a + rows], dtype="<i8").tobytes()]})

    return vectors.select(key, vector).mapInArrow(pack, "width int, keys binary, values binary")


def _statistics(values: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their product is the bound."""
    parts = np.array_split(values.astype(np.float64), min(segments, values.shape[1]), axis=1)
    root = np.sqrt([p.shape[1] for p in parts])
    return np.concatenate([np.stack([p.mean(axis=1) for p in parts], axis=1) * root,
                           np.stack([p.std(axis=1) for p in parts], axis=1) * root], axis=1)


def best_in_block(query_keys, queries, keys, values, k: int):
    """(query, key, score) of each query's k best candidates in a block, itself excluded."""
    levels = [(_statistics(queries, s), _statistics(values, s)) for s in SEGMENTS]
    sizes = np.linalg.norm(values.astype(np.float64), axis=1)
    for i, own in enumerate(query_keys):
        query = queries[i]
        slack = 1e-9 * np.linalg.norm(query.astype(np.float64)) * sizes + 1e-6
        left = np.flatnonzero(keys != own)
        least = None
        for of_queries, of_values in levels:
            if len(left) <= k:
                break
            bound = of_values[left] @ of_queries[i] + slack[left]
            promising = left[np.argpartition(bound, len(bound) - k)[-k:]]
            reached = (values[promising] @ query).min()
            least = reached if least is None else max(least, reached)
            left = left[bound >= least]
        scores = values[left] @ query
        order = np.lexsort((keys[left], -scores))[:k]
        yield from zip([own] * len(order), keys[left][order], scores[order])


def top_k(vectors: DataFrame, queries: Column | str, k: int = 10, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the k candidates with the largest inner products.

    ``queries`` selects the query rows; all other rows are candidates for each of them.
    Components count as floor(1024 x), and scores must fit 64 bits.  Ties go to the
    smaller key.  Vectors that are NULL, empty, or hold NULL or non-finite components take
    no part; vectors of different lengths aren't compared.  Rows that repeat a key are
    vectors of their own, and may take several ranks.
    """
    asked = written(_packed(vectors.where(queries), key, vector, QUERY_BLOCK).select(
        F.col("width").alias("query_width"), F.col("keys").alias("query_keys"),
        F.col("values").alias("query_values")))
    blocks = _packed(vectors, key, vector, CANDIDATE_BLOCK).crossJoin(asked)

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                if row["width"] != row["query_width"]:
                    continue
                unpack = lambda name: np.frombuffer(row[name], dtype="<i8")
                found = list(best_in_block(
                    unpack("query_keys"), unpack("query_values").reshape(-1, row["width"]),
                    unpack("keys"), unpack("values").reshape(-1, row["width"]), k))
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(c, dtype=np.int64)) for c in columns], ["query_id", key, "score"])

    found = blocks.mapInArrow(search, f"query_id long, `{key}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
