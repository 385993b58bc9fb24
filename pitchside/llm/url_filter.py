"""Allow or block page addresses: written rules first, a learnt classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path.
Its labelled table is small: addresses that a rule decides, with the rule's verdict, at
most ``MAX_LABELLED`` of them.  Everything runs as DataFrame expressions and Spark's own
feature and regression stages.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read

# (verdict, host, path): a rule fits its host and all subdomains, from its path on.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14
MAX_LABELLED = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first ``://``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def with_rule(df: DataFrame, rules=RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` of the longest fitting rule, or NULL."""
    df = df.drop("host", "path", "rule", "verdict")
    df = df.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    rule = verdict = F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(path))
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return df.withColumn("rule", rule).withColumn("verdict", verdict)


def _with_grams(df: DataFrame) -> DataFrame:
    """Add ``_grams``: the character n-grams of host and path, marked by where they stand."""
    parts = ("host", "path")
    for part in parts:  # letters are columns of their own, so that they are cut only once
        df = df.withColumn(f"_{part}", F.split(F.concat(F.lit("^"), F.col(part), F.lit("$")), ""))

    def grams(part: str, n: int) -> Column:
        letters = F.col(f"_{part}")
        starts = F.sequence(F.lit(0), F.greatest(F.size(letters) - n, F.lit(0)))
        return F.filter(F.transform(starts, lambda i: F.concat(
            F.lit(part), *[F.get(letters, i + k) for k in range(n)])), lambda g: g.isNotNull())

    return df.withColumn("_grams", F.concat(*[grams(p, n) for p in parts for n in GRAM_SIZES])).drop(
        *[f"_{part}" for part in parts])


def classify(df: DataFrame, rules=RULES, url: str = "url",
             max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    Columns of these names are replaced.  A NULL address, or one without ``://``, has an
    empty host and path and is left to the classifier.  Where the rules give only one
    verdict, the classifier repeats it; where they decide nothing, it allows.
    """
    judged = with_rule(df, rules, url)
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    labelled = (judged.where("verdict is not null").select("host", "path", "verdict").distinct()
                .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled)
                .withColumn("label", (F.col("verdict") == "block").cast("double")))
    labels = {row[0] for row in labelled.select("label").distinct().collect()}
    if len(labels) < 2:
        return judged.withColumn("verdict", F.coalesce(
            "verdict", F.lit("block" if labels == {1.0} else "allow")))
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=1e-3,
                               maxIter=50).fit(hashing.transform(_with_grams(labelled)))
    model.setPredictionCol("_predicted").setProbabilityCol("_probability").setRawPredictionCol("_raw")
    scored = model.transform(hashing.transform(_with_grams(judged)))
    learnt = F.when(vector_to_array("_probability")[1] >= 0.5, "block").otherwise("allow")
    return (scored.withColumn("verdict", F.coalesce("verdict", learnt))
            .drop("_grams", "_features", "_predicted", "_probability", "_raw"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the parts of its address, the rule that decides, and the verdict."""
    return classify(read(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")
