"""Quality rules, conversation repair and ranked search, against plain versions in Python."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.llm import conversation_repair, lexical_search, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ---------------------------------------------------------------- quality rules

def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_measures_equal_plain_version(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    found = quality_rules.judge_documents(spark, folder).collect()
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((d.doc_id, *plain_measures(d.text)) for d in documents)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("text", [
    None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x x x", "a b c d a b c b c d", "é é é é",
    "one\n\none\n two\none", "#tag <b> 100% | & * $", " ".join(str(i % 997) for i in range(60_000))])
def test_measures_of_odd_texts(spark, text):
    rows = spark.createDataFrame([(1, text, 7)], "id int, text string, n_words int")
    found = quality_rules.measure(rows).first()
    assert tuple(found[name] for name in quality_rules.MEASURED) == plain_measures(text)


def test_binomial_chance_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (0, 1000), (12, 1000), (700, 100_000)]
    df = spark.createDataFrame(cases, "rejected long, tested long")
    found = df.select(quality_rules.chance_of_so_few(F.col("rejected"), F.col("tested"), 0.01)).collect()
    for (rejected, tested), (chance,) in zip(cases, found):
        exact = sum(math.exp(math.lgamma(tested + 1) - math.lgamma(i + 1) - math.lgamma(tested - i + 1)
                             + i * math.log(0.01) + (tested - i) * math.log(0.99)) for i in range(rejected + 1))
        assert chance == pytest.approx(exact, rel=1e-6)


def _labelled_corpus(spark, good, bad, lang="en"):
    """Made-up texts: ordinary ones, and ones full of symbols."""
    words = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(
        F.substring(F.md5(F.concat("doc_id", i)), 1, 5), F.when(F.col("quality") == 0, "###").otherwise("")))
    return (spark.range(good + bad).withColumnRenamed("id", "doc_id")
            .withColumn("quality", F.when(F.col("doc_id") < good, 1).otherwise(0))
            .select("doc_id", "quality", F.lit(lang).alias("lang"), F.array_join(words, " ").alias("text")))


def test_certified_cutoffs_drop_bad_texts_and_spare_good_ones(spark):
    df = _labelled_corpus(spark, 2000, 200).withColumn("kept", F.lit("clashes"))
    found = quality_rules.judge(df, df).join(df.select("doc_id", "quality"), "doc_id")
    kept = {(r.quality, r.kept): r["count"] for r in found.groupBy("quality", "kept").count().collect()}
    assert kept.get((0, True), 0) == 0
    assert kept.get((1, False), 0) <= quality_rules.FALSE_REJECTIONS * 2000


def test_too_few_labels_certify_nothing(spark):
    df = _labelled_corpus(spark, 100, 20, lang=None)
    assert quality_rules.judge(df, df).where("not kept").count() == 0


def test_quality_of_empty_tables(spark):
    df = _labelled_corpus(spark, 5, 1)
    assert quality_rules.judge(df.limit(0), df).count() == 0
    assert quality_rules.judge(df, df.limit(0)).where("kept").count() == 6


# ---------------------------------------------------------------- conversation repair

def plain_repair(turns, most_inserted=2):
    """The cheapest audit among all edits of a few turns (role initial, fault)."""
    best = None
    for edits in itertools.product("DKua", repeat=len(turns)):
        cost, roles, names = 0, [], []
        for (role, fault), edit in zip(turns, edits):
            if edit == "D":
                cost += 2
            elif fault in "bd":
                break
            else:
                cost += (edit != "K") + (5 if fault == "t" else 0)
            roles.append("" if edit == "D" else role if edit == "K" else edit)
            names.append(edit if edit in "DK" else "R")
        else:
            for n in range(most_inserted + 1):
                for at in itertools.combinations_with_replacement(range(len(turns) + 1), n):
                    for new in itertools.product("ua", repeat=n):
                        pattern, audit, added = "", "", list(zip(at, new))
                        for i in range(len(turns) + 1):
                            for place, role in added:
                                if place == i:
                                    pattern, audit = pattern + role, audit + "I"
                            if i < len(turns):
                                pattern, audit = pattern + roles[i], audit + names[i]
                        if re.fullmatch("(s?(ua)+)?", pattern):
                            found = (cost + 5 * n, audit)
                            best = found if best is None else min(best, found)
    return best


@pytest.mark.parametrize("length", [1, 2, 3])
def test_cheapest_edits_equal_exhaustive_search(length):
    for turns in itertools.product(itertools.product("suax", "-tb"), repeat=length):
        pieces = [tuple("".join(t) for t in zip(*turns))]
        assert conversation_repair.cheapest_edits(pieces) == plain_repair(turns), turns


def test_a_split_conversation_costs_the_same():
    roles, faults = "suaauaxuusaua" * 9, "--t-b----d--t" * 9
    whole = conversation_repair.cheapest_edits([(roles, faults)])
    for size in (1, 7, 50):
        cut = range(0, len(roles), size)
        assert conversation_repair.cheapest_edits([(roles[i:i + size], faults[i:i + size]) for i in cut]) == whole


def test_repaired_turns(spark):
    # Made-up turns with faults planted for the test.
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Why?"),
            (2, None, None, "No role."), (2, 3, "assistant", "Yes."), (3, 1, "user", None), (None, 1, "user", "Cut off")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("at", F.lit(1))
    report, turns = conversation_repair.repair(df)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 0, 1, 0, 1, 4, "KKDD"), 2: (0, 0, 0, 0, 1, 1, "RK"), 3: (0, 1, 0, 0, 0, 2, "D"),
                     None: (0, 0, 0, 1, 0, 2, "D")}
    assert sorted(map(tuple, turns.collect())) == [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"), (2, 1, "user", "No role."), (2, 2, "assistant", "Yes.")]


def test_a_very_long_conversation_is_repaired_in_pieces(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    df = spark.range(3001).select(F.lit("long").alias("conv_id"), F.col("id").alias("turn"), role.alias("role"),
                                  F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"))
    report, turns = conversation_repair.repair(df)
    assert tuple(report.first())[1:-1] == (0, 0, 0, 0, 0, 2)
    placed = turns.orderBy("place").collect()
    assert [t.place for t in placed] == list(range(1, 3001))
    assert {t.text for t in placed} < {f"Turn {i}." for i in range(3001)}


def test_repair_of_an_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [t.count() for t in conversation_repair.repair(df)] == [0, 0]


# ---------------------------------------------------------------- ranked search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = {c: c + 32 for c in range(65, 91)}


def plain_ranking(documents, searches, k=10):
    counted = [(key, Counter(TERM.findall((text or "").translate(LOWERED)))) for key, text in documents]
    counted = [(key, terms, sum(terms.values())) for key, terms in counted if terms]
    total, holders = sum(n for *_, n in counted), Counter(t for _, terms, _ in counted for t in terms)
    wanted = defaultdict(set)
    for key, text in searches:
        wanted[key] |= set(TERM.findall((text or "").translate(LOWERED)))
    for search, terms in wanted.items():
        ranked = []
        for key, times, n in counted:
            m = 100 - 90 + 90 * n * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * times[t] // (1000 * times[t] + 8 * m)) for t in terms & times.keys())
            if score > 0:
                ranked.append((-score, key))
        yield from ((search, i + 1, key, -score) for i, (score, key) in enumerate(sorted(ranked)[:k]))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ranking_equals_plain_version(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    found = lexical_search.rank_documents(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(plain_ranking(documents, items))


def test_ranking_of_odd_rows(spark):
    documents = [(1, "Alpha beta"), (2, "alpha BETA"), (3, None), (4, ""), (5, "... --- ,"), (6, "É é alpha"),
                 (7, "alpha " * 5000), (8, "beta"), (8, "beta"), (9, " ".join(f"w{i}" for i in range(30_000)) + " beta")]
    searches = [("a", "alpha"), ("b", "Beta!"), ("c", None), ("d", "unknown"), ("e", "é"), ("a", "w77")]
    df = spark.createDataFrame(documents, "doc_id long, text string").withColumn("keys", F.lit(0))
    asked = spark.createDataFrame(searches, "item_id string, text string")
    blocks = lexical_search.index(df)
    for k in (1, 3, 10):
        found = lexical_search.search(blocks, asked, k).collect()
        assert sorted(map(tuple, found)) == sorted(plain_ranking(documents, searches, k))


def test_ranking_of_empty_tables(spark):
    some = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(lexical_search.index(some.limit(0)), asked).count() == 0
    assert lexical_search.search(lexical_search.index(some), asked.limit(0)).count() == 0
