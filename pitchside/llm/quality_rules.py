"""Quality rules whose cutoffs are certified to spare good documents.

Every document gets a few plain measures (symbols per word, word length, repeated lines and
passages).  Two base rules reject texts that are very short or mostly repeat themselves.
Beyond them, a document goes if any of its measures passes a cutoff, and the cutoffs are
chosen from labelled documents, for each stratum (language) on its own:

1. one half of the good documents proposes: the strictness ``LEVELS`` are the shares of
   them that each measure may cut off, from its greatest value on downwards;
2. the other half, the holdout, tests each level as a whole.  The exact binomial chance to
   see so few good documents rejected, if the true share were ``FALSE_REJECTIONS`` or more,
   has to be at most ``RISK`` divided by the number of strata tested (Bonferroni);
3. levels are tried from lenient to strict until one fails, which needs no further
   correction, and the last that passed is used.

So with probability 1 - ``RISK``, in no stratum are more than ``FALSE_REJECTIONS`` of the
good documents lost to the cutoffs.  A stratum with too few labels to show that keeps every
document that passes the base rules.

Everything is a column expression or a small aggregate: no Python in the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import read, written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of the words
REPEATED_RUN = 3
_PLACE_BITS = 30  # a text has fewer words than that can number
_PLACE = (1 << _PLACE_BITS) - 1

# Shares of the good documents that one measure may cut off, lenient to strict.
LEVELS = (0.0, 0.0002, 0.0005, 0.001)
FALSE_REJECTIONS = 0.01
RISK = 0.05

MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the cutoffs apply to: the greater the value, the worse the text.
MEASURES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}


def _bound(value: Column, body) -> Column:
    """``body`` applied to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _shared(values: Column, what) -> Column:
    """The elements of a sorted array that are equal to a neighbour in ``what``."""
    return _bound(values, lambda values: F.filter(values, lambda v, i: (
        F.coalesce(what(F.get(values, i + 1)) == what(v), F.lit(False))
        | F.coalesce(what(F.get(values, i - 1)) == what(v), F.lit(False)))))


def _repeated_words(words: Column, run: int = REPEATED_RUN) -> Column:
    """How many words lie in a run of ``run`` words that the array holds at least twice.

    Runs are compared by their hashes.  Sorting hashes with their places takes long, so the
    places are first packed into the low bits of the hashes, and only runs that agree in
    the remaining bits are looked at whole.
    """
    def repeated(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))
        alike = _shared(F.sort_array(packed), lambda p: F.shiftright(p, _PLACE_BITS))
        runs = F.transform(alike, lambda p: F.struct(
            F.get(hashes, p.bitwiseAND(F.lit(_PLACE)).cast("int")).alias("run"),
            p.bitwiseAND(F.lit(_PLACE)).alias("at")))
        again = _shared(F.sort_array(runs), lambda r: r["run"])
        return _bound(F.sort_array(F.transform(again, lambda r: r["at"])), covered)

    def covered(at: Column) -> Column:  # neighbouring runs share words
        return F.aggregate(F.transform(at, lambda a, i: F.least(
            F.lit(run), F.coalesce(F.get(at, i + 1) - a, F.lit(run)))), F.lit(0).cast("long"), lambda n, k: n + k)

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (run - 1), F.lit(0)))
    return _bound(F.transform(starts, lambda word, i: F.xxhash64(
        word, *[F.get(words, i + k) for k in range(1, run)])), repeated)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add a text's measures: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are separated by ASCII white space.  A NULL text has no words.  Columns that
    have the new names are replaced; all others are kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    of_words = _bound(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    kept = [c for c in df.columns if c not in MEASURED]
    return df.select(
        *kept, of_words.alias("_words"), F.regexp_count(body, F.lit(SYMBOL)).alias("_symbols"),
        _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).alias("_lines"),
    ).select(*kept, *[F.col(found).cast("long").alias(name) for found, name in zip(
        ("_words.n_words", "_words.word_chars", "_symbols", "_lines", "_words.n_repeat_words"), MEASURED)])


def fails_base_rules() -> Column:
    """Too short, or more than half of it repeats."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def chance_of_so_few(rejected: Column, tested: Column, share: float) -> Column:
    """The exact binomial chance of at most ``rejected`` among ``tested`` at a true share.

    Terms are summed as logarithms, so that large holdouts don't underflow.
    """
    odds = F.lit(share / (1 - share))
    first = tested * F.log1p(F.lit(-share))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((tested - i + 1) / i * odds)
        high, low = F.greatest(term, state["total"]), F.least(term, state["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    start = F.struct(first.cast("double").alias("term"), first.cast("double").alias("total"))
    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(
        F.expr("cast(array() as array<bigint>)"))
    return F.exp(F.aggregate(steps, start, add, lambda state: state["total"]))


def _rejected(cutoffs: Column) -> Column:
    """Whether any measure passes its cutoff."""
    return reduce(Column.__or__, [F.coalesce(F.expr(value) > cutoffs[name], F.lit(False))
                                  for name, value in MEASURES.items()])


def certified_cutoffs(good: DataFrame, stratum: str = "stratum", key: str = "doc_id") -> DataFrame:
    """(stratum, cutoffs, tested, rejected): the strictest certified cutoffs of each stratum.

    ``good`` holds measured good documents that pass the base rules.  Strata without a
    certified level are absent.  The result has at most one row per stratum.
    """
    half = F.pmod(F.xxhash64(F.col(key)), F.lit(2))
    shares = F.array(*[F.lit(1 - share) for share in LEVELS])
    levels = written(good.where(half == 0).groupBy(F.col(stratum).alias("_stratum")).agg(*[
        F.percentile_approx(F.expr(value), shares, 10_000).alias(name) for name, value in MEASURES.items()])
        .select("_stratum", F.arrays_zip(*MEASURES).alias("levels")))
    counts = (good.where(half == 1).join(levels, F.equal_null(F.col(stratum), F.col("_stratum")))
              .groupBy(stratum).agg(F.first("levels").alias("levels"), F.count("*").alias("tested"), F.array(*[
                  F.count_if(_rejected(F.col("levels")[i])) for i in range(len(LEVELS))]).alias("rejected")))
    strata = counts.agg(F.count("*").alias("strata"))
    tests = counts.crossJoin(strata).select(  # one row
        stratum, "tested", "strata", F.posexplode(F.arrays_zip("levels", "rejected")).alias("level", "at"))
    passed = chance_of_so_few(F.col("at.rejected"), F.col("tested"), FALSE_REJECTIONS) <= RISK / F.col("strata")
    so_far = Window.partitionBy(stratum).orderBy("level")
    return (tests.withColumn("_passed", F.min(passed).over(so_far)).where("_passed")
            .groupBy(stratum, "tested").agg(F.max_by("at", "level").alias("at"))
            .select(stratum, F.col("at.levels").alias("cutoffs"), "tested", "at.rejected"))


def judge(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          stratum: str = "lang") -> DataFrame:
    """(key, measures, base_failed, kept) of every row.

    ``labels`` has the key and ``quality``, 1 for a good document; other values, and
    labels of unknown documents, aren't used.  Rows that repeat a key are judged one by
    one, each by its own text.  A NULL stratum is one of its own.
    """
    measured = written(
        measure(df.select(F.col(key).alias("_key"), F.col(stratum).alias("stratum"), F.col(text).alias("_text")),
                "_text").drop("_text").withColumn("base_failed", fails_base_rules()))
    good = labels.where("quality = 1").select(F.col(key).alias("_key"))
    cutoffs = written(certified_cutoffs(
        measured.where("not base_failed").join(good, "_key", "left_semi"), key="_key")
        .select(F.col("stratum").alias("_stratum"), "cutoffs"))
    rejected = F.coalesce(_rejected(F.col("cutoffs")), F.lit(False))
    return measured.join(cutoffs, F.equal_null(F.col("stratum"), F.col("_stratum")), "left").select(
        F.col("_key").alias(key), *MEASURED, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures, and whether it is kept."""
    return judge(read(spark, folder, "documents"), read(spark, folder, "labels"))
