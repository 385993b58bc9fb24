"""Toxicity scores from two class-conditional Kneser-Ney letter models.

One model describes the words of texts labelled toxic, the other those of ordinary
texts.  Both predict a letter from the four before it in the same word, with
absolute discounting.  What a class has seen rarely falls back on one shared
distribution: how many different contexts, over both classes, a letter follows
(the Kneser-Ney continuation counts).  So an expression that neither class knows
well gets the same probability from both and counts for nothing, while a new form
of a known insult is still recognised by its stem.

A word's evidence is the difference of its two log-likelihoods.  A text adds up what its
different words show beyond ``CHANCE``, which ordinary words reach by accident, and
divides by the square root of its length, as such accidents grow with it.

The model is a table of any size.  Tasks hold its strongest part and bounds for the rest;
words that these don't settle are joined to the whole table.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from pitchside.llm.tables import materialise, read

ORDER = 5
DISCOUNT = 0.75
# Evidence (difference of log-likelihoods) that a word may show by chance.
CHANCE = 2.0
# Excess evidence per square root of length at which both labels are equally likely, the
# words that every text counts on top of its own, and how fast the score moves around it.
EVEN = 0.55
EXTRA_WORDS = 20
STEEPNESS = 6.0
# Tasks get so many sequences as they are, those with the most evidence, and for all others
# the greatest evidence by hash.  That settles most words on the spot; a word that may
# exceed ``CHANCE`` by other sequences is looked up in the whole model.
_SENT = 400_000
_HASHES = 1 << 22
# A word with excess evidence is kept so many times, as many texts may ask for it.
_COPIES = 16
_LONGEST_NAME = 40

_WORD = re.compile(r"[^\W\d_]+")
_START, _END = "^", "$"


def _sequences(word: str, order: int) -> list[str]:
    """Each letter of a word and its end, with the ``order - 1`` characters before it."""
    padded = _START * (order - 1) + word + _END
    return [padded[i:i + order] for i in range(len(word) + 1)]


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic",
        order: int = ORDER) -> DataFrame:
    """(sequence, evidence): log of toxic over ordinary probability of each last letter.

    ``labelled`` holds texts with label 1 or 0.  A word counts once per text, so a text
    repeating it proves no more.  Sequences that are as likely in either class are left out.
    """
    def counted(batches):
        for batch in batches:
            counts = (Counter(), Counter())
            for body, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic].update(set(_WORD.findall((body or "").lower())))
            totals: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for toxic, words in enumerate(counts):
                for word, n in words.items():
                    for sequence in _sequences(word, order):
                        totals[sequence][toxic] += n
            yield pa.RecordBatch.from_pydict({
                "sequence": list(totals), "n0": [n for n, _ in totals.values()],
                "n1": [n for _, n in totals.values()]},
                schema=pa.schema([("sequence", pa.string()), ("n0", pa.int64()), ("n1", pa.int64())]))

    seen = (labelled.where(F.col(label).isin(0, 1)).select(text, F.col(label).cast("int"))
            .mapInArrow(counted, "sequence string, n0 long, n1 long")
            .groupBy("sequence").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))
    before = F.substring("sequence", 1, order - 1)
    within = Window.partitionBy("context")
    tail = Window.partitionBy("tail")
    middle = Window.partitionBy("middle")
    seen = (seen.withColumn("context", before)
            .withColumn("tail", F.substring("sequence", 2, order))
            .withColumn("middle", F.substring("sequence", 2, order - 2)))
    for c in (0, 1):
        seen = (seen.withColumn(f"all{c}", F.sum(f"n{c}").over(within))
                .withColumn(f"kinds{c}", F.sum((F.col(f"n{c}") > 0).cast("int")).over(within)))
    seen = seen.withColumn("follows", F.count("*").over(tail))
    shared = F.col("follows") / F.count("*").over(middle)
    seen = seen.withColumn("shared", shared)

    def probability(c: int) -> Column:
        known = (F.greatest(F.col(f"n{c}") - DISCOUNT, F.lit(0.0))
                 + DISCOUNT * F.col(f"kinds{c}") * F.col("shared")) / F.col(f"all{c}")
        return F.when(F.col(f"all{c}") > 0, known).otherwise(F.col("shared"))

    evidence = F.log(probability(1) / probability(0))
    return seen.select("sequence", evidence.alias("evidence")).where("evidence != 0")


def with_distinct_words(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each text by its different words in lower case, which is all that ``fit`` counts."""
    def reduced(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(dict.fromkeys(_WORD.findall((t or "").lower())))
                         for t in texts.to_pylist()], pa.string())

    return df.withColumn(text, F.arrow_udf(reduced, "string")(F.col(text)))


def _name(word: str) -> str:
    """The word itself, or a digest in place of a very long one; words have no digits."""
    return word if len(word) <= _LONGEST_NAME else hashlib.sha256(word.encode()).hexdigest()


class _Bounds:
    """Evidence of words from the strongest sequences, with upper bounds for all others."""

    def __init__(self, sent: dict[str, float], others: np.ndarray, order: int):
        self.sent, self.others, self.order = sent, others, order

    def excess(self, word: str) -> float | None:
        """Evidence beyond ``CHANCE``, or None if only the whole model can tell."""
        total, exact = 0.0, True
        for sequence in _sequences(word, self.order):
            evidence = self.sent.get(sequence)
            if evidence is None:
                evidence = float(self.others[zlib.crc32(sequence.encode()) % _HASHES])
                if evidence < 0:  # no sequence of the model has this hash
                    continue
                exact = False
            total += evidence
        return max(0.0, total - CHANCE) if exact or total <= CHANCE else None


def _bounds(model: DataFrame, order: int) -> _Bounds:
    strongest = model.orderBy(F.desc(F.abs("evidence")), "sequence").limit(_SENT).toArrow()
    sent = dict(zip(strongest.column("sequence").to_pylist(), strongest.column("evidence").to_pylist()))
    others = np.full(_HASHES, -1, dtype=np.float32)
    if len(sent) == _SENT:
        least = min(map(abs, sent.values()))
        # Those as strong as the weakest one sent may be counted here too, which only loosens a bound.
        rest = (model.where(F.abs("evidence") <= least)
                .groupBy((F.crc32(F.col("sequence").cast("binary")) % _HASHES).alias("hash"))
                .agg(F.greatest(F.max("evidence"), F.lit(0.0)).alias("most")).toArrow())
        most = rest.column("most").to_numpy().astype(np.float32)
        others[rest.column("hash").to_numpy()] = np.nextafter(most, np.float32(np.inf))
    return _Bounds(sent, others, order)


def word_excess(words: DataFrame, model: DataFrame, order: int = ORDER) -> DataFrame:
    """(name, excess): the words whose evidence in the whole model exceeds ``CHANCE``, by how much."""
    def cut(batches):
        for batch in batches:
            for word in batch.column(0).to_pylist():
                times = Counter(_sequences(word, order))
                yield pa.RecordBatch.from_pydict({
                    "name": [_name(word)] * len(times), "sequence": list(times),
                    "times": pa.array(times.values(), pa.int32())})

    return (words.select("word").distinct().mapInArrow(cut, "name string, sequence string, times int")
            .join(model.hint("merge"), "sequence")
            .groupBy("name").agg((F.sum(F.col("times") * F.col("evidence")) - CHANCE).alias("excess"))
            .where("excess > 0"))


def with_toxicity(df: DataFrame, model: DataFrame, text: str = "text", order: int = ORDER,
                  name: str = "toxicity", key: str = "doc_id") -> DataFrame:
    """Add a score from 0 to 1; 0.5 and more means that the toxic label is likelier.

    The whole text is read.  A text without words, NULL included, has no evidence
    for either class and scores close to 0.  All rows and columns are kept; one that
    already has the score's name is replaced.  ``key`` spreads the rows and may repeat or
    be NULL.
    """
    df = df.drop(name)
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    model = materialise(model)
    known = df.sparkSession.sparkContext.broadcast(_bounds(model, order))

    def judged(batches):
        """Each row's excess evidence from settled words, and the words to look up."""
        seen: dict[str, float | None] = {}
        for batch in batches:
            settled, lengths, open_words = [], [], []
            for body in batch.column("text").to_pylist():
                found = _WORD.findall((body or "").lower())
                words = set(found)
                for word in words.difference(seen):
                    seen[word] = known.value.excess(word)
                excess = [(w, seen[w]) for w in words]
                settled.append(float(sum(e for _, e in excess if e)))
                lengths.append(len(found))
                open_words.append([w for w, e in excess if e is None])
                if len(seen) > 500_000:
                    seen.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(settled, pa.float64()), pa.array(lengths, pa.int32()),
                 pa.array(open_words, pa.list_(pa.string()))], ["_row", "_settled", "_length", "_open"])

    texts = df.select(row.alias("_row"), F.col(text).alias("text"))
    rows = materialise(texts.mapInArrow(judged, StructType([
        texts.schema["_row"], StructField("_settled", DoubleType()), StructField("_length", IntegerType()),
        StructField("_open", ArrayType(StringType()))])).where("_settled > 0 OR size(_open) > 0"))
    asked = rows.select("_row", F.explode("_open").alias("word"))
    name_of = F.when(F.char_length("word") <= _LONGEST_NAME, F.col("word")).otherwise(F.sha2("word", 256))
    copy = F.explode(F.sequence(F.lit(0), F.lit(_COPIES - 1)))
    looked_up = (asked.select("_row", name_of.alias("name"), F.pmod(F.hash("_row"), F.lit(_COPIES)).alias("_copy"))
                 .join(word_excess(asked, model, order).withColumn("_copy", copy).hint("merge"), ["name", "_copy"])
                 .select("_row", F.lit(0.0).alias("_settled"), F.lit(0).alias("_length"), "name", "excess"))
    # Rows that agree in key and text are judged together, so each word counts once.
    shown = (rows.select("_row", "_settled", "_length", F.lit(None).cast("string").alias("name"),
                         F.lit(0.0).alias("excess")).unionByName(looked_up)
             .groupBy("_row").agg(F.max("_settled").alias("_settled"), F.max("_length").alias("_length"),
                                  F.collect_set(F.struct("name", "excess")).alias("_words"))
             .select("_row", (F.aggregate("_words", F.col("_settled"), lambda total, w: total + w["excess"])
                              / F.sqrt(F.col("_length") + EXTRA_WORDS)).alias("_shown")))
    score = 1 / (1 + F.exp(-STEEPNESS * (F.coalesce("_shown", F.lit(0.0)) - EVEN)))
    return (df.withColumn("_row", row).join(shown.hint("merge"), "_row", "left")
            .select(*df.columns, score.alias(name)))


def _held_out(key: Column) -> Column:
    """A fifth of the keys, by checksum, whose labels are never learnt."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def document_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model of a folder's labelled documents, without the held-out fifth.

    There may be as many labels as documents, so both are dealt by key; only the
    different words of a text are moved.
    """
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(
        ~_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    texts = read(spark, folder, "documents").select("doc_id", "text").where(
        ~_held_out(F.col("doc_id")))
    return fit(with_distinct_words(texts).join(labels.hint("merge"), "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score and predicted label."""
    texts = read(spark, folder, "documents").select("doc_id", "text")
    return with_toxicity(texts, document_model(spark, folder), name="score").select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
