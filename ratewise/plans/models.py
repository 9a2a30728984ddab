"""Learning and evaluation jobs over the rating event log.

All of them split the log in event time at a cut instant: what was current
before the cut is training data, what became current at or after it is test
data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.timeparts import instant
from ratewise.operators import events as ev
from ratewise.operators import models as md
from ratewise.plans.ratings import current_ratings_sql
from ratewise.plans.recommender import recommend_for
from ratewise.sources.tables import read_table

CUT = "2024-10-01T00:00:00Z"
# Candidate user/item regularisation strengths; the last one is large enough to
# shrink every offset to zero, which is the plain mean predictor.
BIAS_REGULARISATION = (5.0, 25.0, 100.0, 1e9)
VALIDATION_DAYS = 90

RECOMMENDATION_HOLDOUT_EVAL_SQL = f"""
WITH tr AS ({current_ratings_sql("(SELECT * FROM ratings WHERE rated_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')")}),
     allc AS ({current_ratings_sql("ratings")}),
     te AS (SELECT a.user_id, a.item_id FROM allc a
            WHERE a.rated_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND a.score >= 4.0
              AND NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = a.user_id AND tr.item_id = a.item_id)),
     u AS (SELECT DISTINCT user_id FROM target_users
           WHERE user_id IN (SELECT user_id FROM tr) AND user_id IN (SELECT user_id FROM te)),
     c AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS cnt FROM tr a JOIN tr b USING (user_id)
           GROUP BY 1, 2),
     s AS (SELECT r.user_id, c.item_a AS item_id, sum(c.cnt * r.score) AS rec_score
           FROM tr r JOIN c ON c.item_b = r.item_id WHERE r.user_id IN (SELECT user_id FROM u) GROUP BY 1, 2),
     l AS (SELECT user_id, item_id FROM s
           WHERE NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id = s.user_id AND tr.item_id = s.item_id)
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rec_score DESC, item_id) <= 10),
     n AS (SELECT user_id, count(*) AS n_test FROM te WHERE user_id IN (SELECT user_id FROM u) GROUP BY 1),
     h AS (SELECT user_id, count(*) AS hits FROM l JOIN te USING (user_id, item_id) GROUP BY 1)
SELECT n.user_id, n.n_test, coalesce(h.hits, 0) AS hits, coalesce(h.hits, 0) / 10.0 AS precision
FROM n LEFT JOIN h USING (user_id)
"""


def _split(spark: SparkSession, data_dir: str, cut: str, table: str = "ratings") -> tuple[DataFrame, DataFrame]:
    ratings = read_table(spark, data_dir, table)
    cut_c = instant(cut)
    train = ev.current_ratings(ratings.filter(F.col("rated_at") < cut_c))
    later = ev.current_ratings(ratings).filter(F.col("rated_at") >= cut_c)
    return train, later


def choose_bias_model(train: DataFrame, cut: str) -> float:
    """Pick the regularisation with the lowest error on the last days before the cut."""
    cut_time = dt.datetime.fromisoformat(cut.replace("Z", "+00:00"))
    val_start = instant(cut_time - dt.timedelta(days=VALIDATION_DAYS))
    fit_part = train.filter(F.col("rated_at") < val_start)
    val_part = train.filter(F.col("rated_at") >= val_start).select("user_id", "item_id", "score")
    best, best_err = BIAS_REGULARISATION[-1], None
    for reg in BIAS_REGULARISATION:
        mu, ub, ib = md.fit_biases(fit_part, reg, reg)
        err = md.rmse(md.bias_predict(val_part, mu, ub, ib))
        if err is not None and (best_err is None or err < best_err):
            best, best_err = reg, err
    return best


def score_prediction_model(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """Predict every panel rating that became current after the cut from earlier ones.

    The model is the mean plus regularised user and item offsets, with the
    regularisation chosen on a time-ordered validation slice of the training data.
    Returns ``(user_id, item_id, score, predicted)`` for each test pair.
    """
    train, later = _split(spark, data_dir, cut, "panel_ratings")
    train = train.checkpoint()
    reg = choose_bias_model(train, cut)
    mu, ub, ib = md.fit_biases(train, reg, reg)
    pairs = later.select("user_id", "item_id", "score")
    return md.bias_predict(pairs, mu, ub, ib).select("user_id", "item_id", "score", "predicted")


def als_factorization(spark: SparkSession, data_dir: str, rank: int = 10, reg: float = 0.1) -> DataFrame:
    """Factor vectors of users and items from all current ratings.

    Returns ``(side, id, features)`` with ``side`` ``user`` or ``item``; a
    predicted score is the mean current score plus the dot product of a user's and
    an item's features.
    """
    current = ev.current_ratings(read_table(spark, data_dir, "ratings"))
    users, items, _ = md.fit_factors(current, rank=rank, reg=reg)
    return (users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
            .unionByName(items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), "features")))


def recommendation_holdout_eval(spark: SparkSession, data_dir: str, cut: str = CUT, k: int = 10,
                                liked: float = 4.0) -> DataFrame:
    """How many of each requested user's later liked movies the earlier top-k list finds.

    Test items: current at or after the cut, score at least ``liked``, and not
    current in training.  Users: requested users with both a training and a test
    rating.  Returns ``(user_id, n_test, hits, precision)``, precision = hits / k.
    """
    train, later = _split(spark, data_dir, cut)
    train = train.checkpoint()
    test = (later.filter(F.col("score") >= liked).select("user_id", "item_id")
            .join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti"))
    targets = read_table(spark, data_dir, "target_users").select("user_id").distinct()
    users = (targets.join(train.select("user_id").distinct(), "user_id", "left_semi")
             .join(test.select("user_id").distinct(), "user_id", "left_semi"))
    lists = recommend_for(train, users, k)
    hits = lists.join(test, ["user_id", "item_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    n_test = test.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_test"))
    return (n_test.join(hits, "user_id", "left")
            .select("user_id", "n_test", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                    (F.coalesce("hits", F.lit(0)) / F.lit(float(k))).alias("precision")))


def lapse_prediction(spark: SparkSession, data_dir: str, before: str = "2024-07-01T00:00:00Z", cut: str = "2024-10-01T00:00:00Z",
                     end: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """For every user known at the cut, the risk of falling silent until ``end``, and whether they did.

    The model learns from who fell silent between ``before`` and the cut, so it knows nothing
    that happened later.  Returns ``(user_id, lapse_risk, lapsed)``.
    """
    log = read_table(spark, data_dir, "ratings")
    events = log.groupBy("user_id", "rating_id").agg(F.min("rated_at").alias("rated_at")).checkpoint()
    days = (dt.datetime.fromisoformat(cut) - dt.datetime.fromisoformat(before)).days
    past = md.silent_users(events, md.activity_features(events, before, days), before, cut)
    now = md.lapse_risk(past, md.activity_features(events, cut, days)).select("user_id", "lapse_risk")
    return md.silent_users(events, now, cut, end)
