"""Turn a folder's raw documents into a mixed, tokenised training corpus.

Toxic documents go, one document of each group of near copies stays, credentials are
masked, the sources are mixed to their target weights, and the texts become token ids.
Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import byte_bpe, mixing, secret_scan, simhash, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    scored = toxicity.with_toxicity(docs, toxicity.document_model(spark, folder), name="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every credential in the text replaced by a mark."""
    return secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that mixes their sources to the target weights."""
    return mixing.mixed_order(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's packed token ids, their number, and a digest of the text they decode to.

    Sorted by ``slot`` and ``place``, the documents are in mixed order, however the table is read.
    """
    ranks = byte_bpe.share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    return byte_bpe.tokenise(mixing.mix(docs), ranks).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256", "slot", "place")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is a table in the shared folder."""
    docs = tables.read(spark, folder, "documents")
    results = f"{tables.shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
