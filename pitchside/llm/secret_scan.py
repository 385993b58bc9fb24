"""Find credentials in texts, and redact them.

Three written patterns give the base spans: values assigned to a credential
name, cloud access keys, and long hexadecimal strings.  A battery of randomness
tests adds strings that no pattern names but that look generated:

1. a candidate is a run of 20 or more letters, digits and ``+/_-`` that holds a
   letter and a digit; its characters tell the encoding (hex, base32, base36 or
   base64), and with it the alphabet size k;
2. three statistics are compared with what ordinary identifiers of that length
   give: the chi-squared distance from a uniform alphabet, the number of changes
   between letter cases and digits (runs), and the correlation of neighbouring
   character codes.  Each difference is divided by its standard deviation at that
   length, so short strings need a larger deviation;
3. the combined evidence gives an upper bound of the chance that an ordinary
   string looks so random, and the Benjamini-Hochberg step keeps the expected
   share of false discoveries among a text's candidates below ``FALSE_DISCOVERIES``.

Everything is a row-wise column expression: no shuffle, no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])"
             r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")

MIN_ASSIGNED = 8
FALSE_DISCOVERIES = 0.001
# What ordinary identifiers, words and paths show: the chance that two of their
# characters are equal, the share of neighbours of different character class, and
# the correlation of neighbouring character codes.
EQUAL_PAIRS = 0.065
CLASS_CHANGES = 0.15
NEIGHBOUR_CORRELATION = 0.45

_ENCODINGS = (  # name, what its strings look like, alphabet
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches as (start, kind number, end, match), in code points.

    Start positions are running sums over the pieces between the matches.
    """
    number = KINDS.index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(matches.alias("match"), F.split(text, pattern, -1).alias("before"))
    found = F.aggregate(
        F.filter(zipped, lambda z: z["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"),
                 F.expr("cast(array() as array<struct<start:int,kind:int,end:int,match:string>>)")
                 .alias("spans")),
        lambda acc, z: F.struct(
            (acc["at"] + F.length(z["before"]) + F.length(z["match"])).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(z["before"])).alias("start"), F.lit(number).alias("kind"),
                (acc["at"] + F.length(z["before"]) + F.length(z["match"])).alias("end"),
                z["match"].alias("match")))).alias("spans")))["spans"]
    return F.when(text.rlike(pattern), found).otherwise(
        F.expr("cast(array() as array<struct<start:int,kind:int,end:int,match:string>>)"))


def _chi_squared_evidence(token: Column, alphabet: str, n: Column) -> Column:
    """Standard deviations by which a string is nearer to uniform than ordinary text."""
    k = len(alphabet)
    squares = F.aggregate(
        F.array(*map(F.lit, alphabet)), F.lit(0.0),
        lambda acc, c: acc + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
    equal = max(EQUAL_PAIRS, 2 / k)
    expected = (n - 1) * (k * equal - 1) + k - 1
    spread = k * F.sqrt(2 * equal * (1 - equal) * (n - 1) / n)
    return (expected - (k * squares / n - n)) / spread


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _randomness(token: Column) -> Column:
    """Combined evidence, in standard deviations, that a string was generated."""
    n = F.length(token).cast("double")
    evidence = None
    for _, looks, alphabet in reversed(_ENCODINGS):
        plain = F.translate(token, "-_", "+/")
        if alphabet == alphabet.lower():
            plain = F.lower(token)
        chi = _chi_squared_evidence(plain, alphabet, n)
        evidence = chi if evidence is None else F.when(token.rlike(looks), chi).otherwise(evidence)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        token, "[A-Z]+", "!"), "[a-z]+", "?"), "[0-9]+", "#"), "[+/_-]+", ".")
    changes = F.length(classes) - 1
    runs = ((changes - (n - 1) * CLASS_CHANGES)
            / F.sqrt((n - 1) * CLASS_CHANGES * (1 - CLASS_CHANGES)))
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    mean = _total(codes) / n
    squares = _total(F.transform(codes, lambda x: x * x)) / n - mean * mean
    length = F.length(token)
    products = _total(F.zip_with(F.slice(codes, F.lit(1), length - 1),
                                F.slice(codes, F.lit(2), length - 1),
                                lambda x, y: (x - mean) * (y - mean))) / (n - 1)
    serial = (NEIGHBOUR_CORRELATION - products / F.greatest(squares, F.lit(1e-9))) * F.sqrt(n)
    return (evidence + runs + serial) / F.sqrt(F.lit(3.0))


def _discoveries(candidates: Column) -> Column:
    """The Benjamini-Hochberg step over one text's (chance, span) candidates.

    The limit is put in an array, so that it is found once and not for every candidate.
    """
    ranked = F.transform(F.array_sort(candidates), lambda c, i: F.struct(
        (c["chance"] * F.size(candidates) <= FALSE_DISCOVERIES * (i + 1)).alias("below"),
        c["chance"].alias("chance")))
    limit = F.array_max(F.transform(F.filter(ranked, lambda c: c["below"]),
                                    lambda c: c["chance"]))
    return F.transform(F.array(limit), lambda limit: F.transform(
        F.filter(candidates, lambda c: c["chance"] <= limit), lambda c: c["span"]))[0]


def with_secrets(df: DataFrame, text: str = "text", base: str = "base_spans",
                 spans: str = "secret_spans") -> DataFrame:
    """Add the written patterns' spans and all spans: arrays of (start, kind, end, match).

    Positions are code points, the end exclusive; ``kind`` numbers ``KINDS``.
    Spans of different kinds may overlap.  A NULL text counts as empty.  Columns that
    have the new names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(_spans(body, ASSIGN, "assign"), lambda s: F.length(
        F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    df = df.withColumn(base, F.array_sort(F.concat(
        assigned, _spans(body, ACCESS, "access"), _spans(body, HEX, "hex"))))
    df = df.withColumn("_judged", F.transform(_spans(body, CANDIDATE, "random"), lambda s: F.struct(
        F.exp(-F.pow(F.greatest(_randomness(s["match"]), F.lit(0.0)), F.lit(2)) / 2)
        .alias("chance"), s.alias("span"))))
    added = F.coalesce(_discoveries(F.col("_judged")), F.slice(base, 1, 0))
    return df.withColumn(spans, F.when(F.size("_judged") == 0, F.col(base)).otherwise(
        F.array_sort(F.concat(base, added)))).drop("_judged")


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.col(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(df: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret by a mark; other text and all other columns stay as they are."""
    columns = df.columns
    found = with_secrets(df, text, "_base", "_spans")
    cut = F.aggregate(
        F.col("_spans"),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(  # overlaps what is already cut
            F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["parts"], F.array(F.substring(
                F.col(text), acc["at"] + 1, s["start"] - acc["at"]))).alias("parts"))),
        lambda acc: F.array_join(F.concat(acc["parts"], F.array(F.substring(
            F.col(text), acc["at"] + 1, F.length(text)))), mark))
    return (found.withColumn(text, F.when(F.size("_spans") > 0, cut).otherwise(F.col(text)))
            .select(*columns))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each written pattern, and where all secrets lie."""
    found = with_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("secret_spans").alias("spans"))
