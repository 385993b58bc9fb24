"""Team ratings and predictions: Elo, a results-graph power score, and an outcome model.

Inputs are the de-duplicated matches (``latest_matches``).  The power score
is a damped power iteration over a results graph, run as DataFrame joins
with the lineage cut by ``checkpoint()`` every few steps.  Elo is a
sequential recurrence, replayed month by month: teams that don't meet within a
month, directly or through others, cannot affect each other's ratings in it, so
a month's groups of teams are replayed in parallel and the ratings carried on.
The outcome model is a multinomial logistic regression on features from strictly
earlier matches.
"""

from __future__ import annotations

import itertools
import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.ordering import global_rank
from pitchside.session import shared_dir

# Functions of this module run inside Python tasks; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
from pitchside.functions.results import is_played

# Elo parameters: starting rating, K factor and the logistic scale.
ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

# Power score damping: the share of mass that follows links rather than teleporting.
DAMPING = 0.85


def rated_matches(latest: DataFrame) -> DataFrame:
    """Played matches between two different known teams with a kick-off time."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    return latest.where(is_played(F.col("match_status"), F.col("home_team_score"),
                                  F.col("away_team_score"))
                        & h.isNotNull() & a.isNotNull() & (h != a))


# ---------------------------------------------------------------- connected components

def _written(df: DataFrame, path: str) -> DataFrame:
    """The rows as a table of known size.

    A checkpoint keeps the size that was estimated for its plan.  Where each step joins the
    result of the step before with itself, that estimate is squared every time, and soon has
    more digits than the driver can hold.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def team_components(edges: DataFrame, check_every: int = 2) -> DataFrame:
    """(team_id, component) for an undirected edge list (src, dst): each team is
    labelled with the smallest team id reachable from it, by min-label propagation.
    The labels are written every ``check_every`` rounds and compared with those written
    before; it goes on until nothing changes."""
    folder = f"{shared_dir(edges.sparkSession)}/components-{uuid.uuid4().hex}"
    both = _written(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), f"{folder}/edges")
    labels = _written(both.select(F.col("src").alias("team_id")).distinct().withColumn(
        "component", F.col("team_id")), f"{folder}/labels-0")
    anchor = labels
    for cut in itertools.count(1):
        for _ in range(check_every):
            offers = (both.join(labels.withColumnRenamed("team_id", "src"), "src")
                      .groupBy(F.col("dst").alias("team_id")).agg(F.min("component").alias("offer")))
            labels = (labels.join(offers, "team_id", "left")
                      .select("team_id", F.least("component", F.coalesce("offer", "component"))
                              .alias("component")))
            # A label is a team of the same component, so its own label is one too.
            hop = labels.select(F.col("team_id").alias("component"), F.col("component").alias("_next"))
            labels = (labels.join(hop, "component").select("team_id", F.col("_next").alias("component")))
        labels = _written(labels, f"{folder}/labels-{cut}")
        changed = (labels.join(anchor.withColumnRenamed("component", "old"), "team_id")
                   .where(F.col("component") != F.col("old")).limit(1).count())
        if changed == 0:
            return labels
        anchor = labels


# ---------------------------------------------------------------- Elo

_RATINGS = "team_id int, rating double, matches bigint, last_match_at timestamp"


def _replay_elo(batches):
    """Walk one partition of a month, keeping one rating per team.

    Rows without an away team come first and give a team's rating so far; the month's
    matches follow in kick-off order.  Groups of teams are disjoint, so several may
    share a partition.
    """
    rating: dict[int, float] = {}
    count: dict[int, int] = {}
    last: dict[int, object] = {}
    for pdf in batches:
        for h, a, hs, as_, t, r, n in zip(*(pdf[c].to_numpy() for c in (
                "home_team_id", "away_team_id", "home_team_score", "away_team_score")),
                pdf["kickoff"], pdf["rating"], pdf["matches"]):
            if a != a:  # no away team
                rating[h], count[h], last[h] = r, int(n), t
                continue
            rh = rating.get(h, ELO_START)
            ra = rating.get(a, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / ELO_SCALE))
            score = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
            rating[h] = rh + ELO_K * (score - expected)
            rating[a] = ra + ELO_K * (expected - score)
            for team in (h, a):
                count[team] = count.get(team, 0) + 1
                last[team] = t
    teams = list(rating)
    yield pd.DataFrame({"team_id": pd.Series(teams, dtype="int32"),
                        "rating": pd.Series([rating[t] for t in teams], dtype="float64"),
                        "matches": pd.Series([count[t] for t in teams], dtype="int64"),
                        "last_match_at": pd.Series([last[t] for t in teams], dtype="datetime64[us, UTC]")})


def _by_month(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder from which one month can be read alone."""
    path = f"{shared_dir(df.sparkSession)}/elo-{uuid.uuid4().hex}/{name}"
    df.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return df.sparkSession.read.parquet(path)


def elo_ratings(latest: DataFrame, cut_every: int = 6) -> DataFrame:
    """Elo rating of every team after its last played match, replaying all matches in
    kick-off order (then match id), 1500 to start and K = 20.

    Months follow one another; within a month, each connected group of teams is replayed
    on its own, as a stream of sorted rows that starts with the ratings so far.  So the
    longest sequential work is one group's matches of each month, however many leagues
    are linked over the years, and a task holds one rating per team.  The lineage is cut
    with ``checkpoint()`` every ``cut_every`` months.
    """
    spark = latest.sparkSession
    kickoff = F.col("match_datetime")
    matches = rated_matches(latest).where(kickoff.isNotNull()).select(
        "match_id", "home_team_id", "away_team_id", "home_team_score", "away_team_score",
        kickoff.alias("kickoff"), (F.year(kickoff) * 12 + F.month(kickoff)).alias("month"))

    # A node is a team in a month; team ids are 32-bit, so the two share one number.
    def node(team: str):
        return F.col("month").cast("long") * (1 << 32) + F.col(team)

    groups = team_components(matches.select(node("home_team_id").alias("src"),
                                            node("away_team_id").alias("dst")))
    month = F.shiftright(F.col("team_id") + (1 << 31), 32)
    groups = _by_month(groups.select(
        month.cast("int").alias("month"), (F.col("team_id") - month * (1 << 32)).cast("int").alias("team_id"),
        F.col("component")), "groups")
    matches = _by_month(matches.join(groups.withColumnRenamed("team_id", "home_team_id"),
                                     ["month", "home_team_id"]), "matches")

    ratings = spark.createDataFrame([], _RATINGS)
    months = sorted(r[0] for r in groups.select("month").distinct().collect())
    for done, now in enumerate(months, 1):
        so_far = ratings.join(groups.where(F.col("month") == now).drop("month"), "team_id", "left").select(
            F.coalesce("component", F.col("team_id").cast("long")).alias("component"),
            F.col("team_id").alias("home_team_id"), F.col("last_match_at").alias("kickoff"),
            "rating", "matches")
        rows = so_far.unionByName(matches.where(F.col("month") == now).drop("month"),
                                  allowMissingColumns=True)
        ratings = (rows.repartition("component")
                   .sortWithinPartitions(F.col("away_team_id").isNotNull(), "kickoff", "match_id")
                   .mapInPandas(_replay_elo, _RATINGS))
        if done % cut_every == 0:
            ratings = ratings.checkpoint()
    return ratings


# ---------------------------------------------------------------- power score

def team_power_rank(latest: DataFrame, tolerance: float = 1e-12, check_every: int = 10) -> DataFrame:
    """Stationary score of the results graph (losers point to winners, a draw both
    ways at half weight), with teleport 0.15 and dangling mass spread evenly.

    When dangling mass is spread like the teleport (evenly), the score is the
    solution x of x = 0.15/N + 0.85 * P'x, with no dangling term, scaled to
    sum to 1.  Each step is then one join of the edge shares with the current
    scores and one aggregate; the lineage is cut every ``check_every`` steps,
    where the change since the last cut is measured.
    """
    m = rated_matches(latest)
    h = F.col("home_team_id")
    a = F.col("away_team_id")
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")

    def link(src, dst, win_cond):
        return (F.when(win_cond, F.struct(src.alias("src"), dst.alias("dst"), F.lit(1.0).alias("w")))
                .when(hs == as_, F.struct(src.alias("src"), dst.alias("dst"), F.lit(0.5).alias("w"))))

    links = (m.select(F.explode(F.array(link(h, a, hs < as_), link(a, h, hs > as_))).alias("e"))
             .where(F.col("e").isNotNull()).select("e.*"))
    edges = links.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = (edges.join(out_weight, "src")
              .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))).checkpoint()
    nodes = m.select(F.explode(F.array(h, a)).alias("team_id")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("team_id", F.lit(0.0).alias("power"), F.lit(0).alias("rank"))
    teleport = (1.0 - DAMPING) / n
    base = nodes.select("team_id", F.lit(0.0).alias("inflow"))
    x = nodes.select("team_id", F.lit(1.0 / n).alias("x"))
    while True:  # each step shrinks the error by the damping, so this ends
        anchor = x
        for _ in range(check_every):
            flow = shares.join(x.withColumnRenamed("team_id", "src"), "src").select(
                F.col("dst").alias("team_id"), (F.col("x") * F.col("share")).alias("inflow"))
            x = (flow.unionByName(base).groupBy("team_id")
                 .agg((F.lit(teleport) + DAMPING * F.sum("inflow")).alias("x")))
        x = x.checkpoint()
        delta = (x.join(anchor.withColumnRenamed("x", "before"), "team_id")
                 .agg(F.sum(F.abs(F.col("x") - F.col("before")))).first()[0])
        if delta < tolerance:
            break
    total = x.agg(F.sum("x")).first()[0]
    power = x.select("team_id", (F.col("x") / F.lit(total)).alias("power"))
    ranked = global_rank(power, [F.col("power").desc(), F.col("team_id").asc()])
    return ranked.select("team_id", "power", "rank")


# ---------------------------------------------------------------- outcome model

# Matches kicking off from this instant on are predicted; earlier played ones train.
PREDICT_FROM = "2025-07-01 00:00:00"
# Pseudo-matches of league-average form blended into each team's record.
FORM_PRIOR_MATCHES = 5.0


def prior_form(matches: DataFrame) -> DataFrame:
    """Per match and side, the team's record over played matches that kicked off
    strictly earlier: matches, points per match and goal difference per match,
    shrunk toward the average by ``FORM_PRIOR_MATCHES``."""
    h, a = F.col("home_team_id"), F.col("away_team_id")
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")
    played = is_played(F.col("match_status"), hs, as_)

    def side(label, team, ts, os):
        return F.struct(F.lit(label).alias("side"), team.alias("team_id"), ts.alias("gf"),
                        os.alias("ga"))
    sides = matches.select("match_id", F.unix_micros("match_datetime").alias("t"),
                           played.alias("played"),
                           F.inline(F.array(side("home", h, hs, as_), side("away", a, as_, hs))))
    pts = F.when(F.col("gf") > F.col("ga"), 3.0).when(F.col("gf") == F.col("ga"), 1.0).otherwise(0.0)
    w = (Window.partitionBy("team_id").orderBy("t")
         .rangeBetween(Window.unboundedPreceding, -1))
    n = F.sum(F.col("played").cast("double")).over(w)
    p = F.sum(F.when(F.col("played"), pts)).over(w)
    gd = F.sum(F.when(F.col("played"), F.col("gf") - F.col("ga"))).over(w)
    k = FORM_PRIOR_MATCHES
    return sides.select(
        "match_id", "side", F.coalesce(n, F.lit(0.0)).alias("n"),
        ((F.coalesce(p, F.lit(0.0)) + k * 1.4) / (F.coalesce(n, F.lit(0.0)) + k)).alias("ppm"),
        (F.coalesce(gd, F.lit(0.0)) / (F.coalesce(n, F.lit(0.0)) + k)).alias("gdpm"))


def outcome_model(latest: DataFrame, predict_from: str = PREDICT_FROM) -> DataFrame:
    """Home win, draw and away win probabilities for every match kicking off on or
    after ``predict_from``, from a multinomial logistic regression trained on the
    played matches before it.  Features use only matches that kicked off earlier."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    h, a = F.col("home_team_id"), F.col("away_team_id")
    matches = latest.where(F.col("match_datetime").isNotNull() & h.isNotNull() & a.isNotNull())
    form = prior_form(matches)
    wide = (form.groupBy("match_id").pivot("side", ["home", "away"])
            .agg(F.first("n").alias("n"), F.first("ppm").alias("ppm"), F.first("gdpm").alias("gdpm")))
    feats = ["home_ppm", "away_ppm", "home_gdpm", "away_gdpm", "ppm_diff", "gdpm_diff",
             "home_log_n", "away_log_n"]
    data = matches.join(wide, "match_id").select(
        "match_id", "match_datetime", "match_status", "home_team_score", "away_team_score",
        "home_ppm", "away_ppm", "home_gdpm", "away_gdpm",
        (F.col("home_ppm") - F.col("away_ppm")).alias("ppm_diff"),
        (F.col("home_gdpm") - F.col("away_gdpm")).alias("gdpm_diff"),
        F.log1p("home_n").alias("home_log_n"), F.log1p("away_n").alias("away_log_n"))
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(data)
    cutoff = F.to_timestamp(F.lit(predict_from))
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")
    train = (data.where((F.col("match_datetime") < cutoff)
                        & is_played(F.col("match_status"), hs, as_))
             .withColumn("label", F.when(hs > as_, 0.0).when(hs == as_, 1.0).otherwise(2.0)))
    model = LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0,
                               maxIter=100).fit(train)
    scored = model.transform(data.where(F.col("match_datetime") >= cutoff))
    prob = vector_to_array("probability")
    # The model has no entry for the outcomes after the last one it has seen.
    home, draw, away = [F.coalesce(F.get(prob, i), F.lit(0.0)) for i in range(3)]
    total = home + draw + away
    return scored.select("match_id", (home / total).alias("p_home"),
                         (draw / total).alias("p_draw"), (away / total).alias("p_away"))
