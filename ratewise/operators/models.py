"""Rating models: matrix factorisation, a score predictor and the risk that users fall silent.

Factorisation uses Spark ML's alternating least squares, which partitions users
and items into blocks and exchanges factor blocks between them, so no factor
matrix is ever gathered in one place.  Spark's ALS needs 32-bit ids; ids here are
64-bit, so users and items are first mapped to dense positions with the
distributed position helper and mapped back afterwards.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ordering import attach_totals, with_positions
from ratewise.operators.running import DAY_MICROS
from ratewise.session import ensure_checkpoint_dir


def dense_index(ids: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """``(id_col, index_col)``: 0-based dense positions of the distinct ids."""
    distinct = ids.select(id_col).distinct()
    return with_positions(distinct, [id_col], "_pos").select(
        id_col, (F.col("_pos") - 1).cast("int").alias(index_col))


def fit_factors(ratings: DataFrame, rank: int = 10, reg: float = 0.1, max_iter: int = 10,
                seed: int = 7) -> tuple[DataFrame, DataFrame, float]:
    """Factorise ``(user_id, item_id, score)`` ratings around their mean.

    Returns ``(user_factors, item_factors, mean)`` with factor frames
    ``(user_id | item_id, features ARRAY<FLOAT>)``; the prediction for a pair is
    ``mean + dot(user features, item features)``.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    ratings = ratings.select("user_id", "item_id", "score").checkpoint()
    users = dense_index(ratings, "user_id", "_u")
    items = dense_index(ratings, "item_id", "_i")
    mean = ratings.agg(F.avg("score")).first()[0] or 0.0
    train = (ratings.join(users, "user_id").join(items, "item_id")
             .select("_u", "_i", (F.col("score") - F.lit(mean)).alias("_r")))
    als = ALS(rank=rank, regParam=reg, maxIter=max_iter, userCol="_u", itemCol="_i", ratingCol="_r",
              coldStartStrategy="nan", seed=seed, checkpointInterval=5)
    model = als.fit(train)
    uf = model.userFactors.join(users, model.userFactors["id"] == users["_u"]).select("user_id", "features")
    itf = model.itemFactors.join(items, model.itemFactors["id"] == items["_i"]).select("item_id", "features")
    return uf, itf, mean


def dot_predict(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, mean: float,
                out_col: str = "predicted") -> DataFrame:
    """Add ``mean + u·v`` for each ``(user_id, item_id)``; unknown sides add nothing."""
    joined = (pairs.join(user_factors.withColumnRenamed("features", "_uf"), "user_id", "left")
              .join(item_factors.withColumnRenamed("features", "_if"), "item_id", "left"))
    dot = F.aggregate(F.zip_with("_uf", "_if", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return joined.withColumn(out_col, F.lit(mean) + F.coalesce(dot, F.lit(0.0))).drop("_uf", "_if")


def fit_biases(ratings: DataFrame, reg_user: float, reg_item: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Regularised user and item offsets around the mean.

    ``b_u = Σ(r - μ) / (reg_user + n_u)``, then
    ``b_i = Σ(r - μ - b_u) / (reg_item + n_i)``.  Returns ``(mean_row, user_bias,
    item_bias)``; ``mean_row`` is a one-row frame with column ``mu``.
    """
    mu = ratings.agg(F.avg("score").alias("mu"))
    with_mu = attach_totals(ratings.select("user_id", "item_id", "score"), mu)
    user_bias = with_mu.groupBy("user_id").agg(
        (F.sum(F.col("score") - F.col("mu")) / (F.count(F.lit(1)) + F.lit(reg_user))).alias("b_u"))
    resid = with_mu.join(user_bias, "user_id").select(
        "item_id", (F.col("score") - F.col("mu") - F.col("b_u")).alias("_res"))
    item_bias = resid.groupBy("item_id").agg(
        (F.sum("_res") / (F.count(F.lit(1)) + F.lit(reg_item))).alias("b_i"))
    return mu, user_bias, item_bias


def bias_predict(pairs: DataFrame, mu: DataFrame, user_bias: DataFrame, item_bias: DataFrame,
                 out_col: str = "predicted") -> DataFrame:
    joined = attach_totals(pairs, mu).join(user_bias, "user_id", "left").join(item_bias, "item_id", "left")
    pred = F.col("mu") + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0))
    return joined.withColumn(out_col, pred).drop("mu", "b_u", "b_i")


def rmse(df: DataFrame, truth: str = "score", pred: str = "predicted") -> float:
    return df.agg(F.sqrt(F.avg((F.col(truth) - F.col(pred)) ** 2))).first()[0]


ACTIVITY_FEATURES = ["recency", "tenure", "events", "recent_events", "older_events"]


def activity_features(events: DataFrame, until: str, days: int) -> DataFrame:
    """One row for each user with an event before ``until``: how long, how often and how lately they were active.

    ``events`` has ``user_id, rated_at``.  Recent events lie in the last ``days`` days, older ones in as
    many days before.  All features are logarithms of one plus a count of days or events.
    """
    end = F.lit(until).cast("timestamp")
    ago = (F.unix_micros(end) - F.unix_micros("rated_at")) / DAY_MICROS
    counted = events.filter(F.col("rated_at") < end).groupBy("user_id").agg(
        F.min(ago).alias("recency"), F.max(ago).alias("tenure"), F.count(F.lit(1)).alias("events"),
        F.count_if(ago <= days).alias("recent_events"), F.count_if((ago > days) & (ago <= 2 * days)).alias("older_events"))
    return counted.select("user_id", *[F.log1p(c).alias(c) for c in ACTIVITY_FEATURES])


def silent_users(events: DataFrame, users: DataFrame, start: str, end: str) -> DataFrame:
    """``users`` with ``lapsed``: whether they have no event from ``start`` until before ``end``."""
    active = (events.filter((F.col("rated_at") >= F.lit(start).cast("timestamp")) & (F.col("rated_at") < F.lit(end).cast("timestamp")))
              .select("user_id").distinct().withColumn("_active", F.lit(True)))
    return users.join(active, "user_id", "left").withColumn("lapsed", F.col("_active").isNull()).drop("_active")


def lapse_risk(past: DataFrame, now: DataFrame) -> DataFrame:
    """``now`` with ``lapse_risk``: a logistic regression's probability, learned from the ``lapsed`` users of ``past``.

    Both have the columns of :func:`activity_features`.  If nobody is known to have lapsed
    or stayed, the risk is the share that lapsed, counting one more user of either sort.
    """
    known = past.agg(F.count_if("lapsed"), F.count_if(~F.col("lapsed"))).first()
    if not known[0] or not known[1]:
        return now.withColumn("lapse_risk", F.lit((known[0] + 1) / (known[0] + known[1] + 2)))
    assembler = VectorAssembler(inputCols=ACTIVITY_FEATURES, outputCol="_features")
    train = assembler.transform(past).select("_features", F.col("lapsed").cast("double").alias("_label"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_p", regParam=1e-3).fit(train)
    return model.transform(assembler.transform(now)).withColumn("lapse_risk", vector_to_array("_p")[1]).select(*now.columns, "lapse_risk")
