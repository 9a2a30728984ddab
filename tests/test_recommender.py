"""The item-based recommender on the worked example of five users and seven items."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratewise.operators import recommender as rec

SAMPLE = {
    1: {101: 5.0, 102: 3.0, 103: 2.5},
    2: {101: 2.0, 102: 2.5, 103: 5.0, 104: 2.0},
    3: {101: 2.0, 104: 4.0, 105: 4.5, 107: 5.0},
    4: {101: 5.0, 103: 3.0, 104: 4.5, 106: 4.0},
    5: {101: 4.0, 102: 3.0, 103: 2.0, 104: 4.0, 105: 3.5, 106: 4.0},
}
COOC = {
    101: [5, 3, 4, 4, 2, 2, 1], 102: [3, 3, 3, 2, 1, 1, 0], 103: [4, 3, 4, 3, 1, 2, 0],
    104: [4, 2, 3, 4, 2, 2, 1], 105: [2, 1, 1, 2, 2, 1, 1], 106: [2, 1, 2, 2, 1, 2, 0],
    107: [1, 0, 0, 1, 1, 0, 1],
}
SCORES = {
    1: [44.0, 31.5, 39.0, 33.5, 15.5, 18.0, 5.0], 2: [45.5, 32.5, 41.5, 36.0, 15.5, 20.5, 4.0],
    3: [40.0, 18.5, 24.5, 38.0, 26.0, 16.5, 15.5], 4: [63.0, 37.0, 53.5, 55.0, 26.0, 33.0, 9.5],
    5: [68.0, 42.5, 56.5, 59.0, 32.0, 34.5, 11.5],
}
TOP3 = {1: [104, 106, 105], 2: [106, 105, 107], 3: [103, 102, 106], 4: [102, 105, 107], 5: [107]}
ITEMS = list(range(101, 108))


def _ratings(spark):
    rows = [(u, i, s) for u, prefs in SAMPLE.items() for i, s in prefs.items()]
    return spark.createDataFrame(rows, "user_id long, item_id long, score double")


def test_user_vectors(spark):
    vecs = {r.user_id: [(p.item_id, p.score) for p in r.prefs] for r in rec.user_vectors(_ratings(spark)).collect()}
    assert vecs[1] == [(101, 5.0), (102, 3.0), (103, 2.5)]
    assert len(vecs) == 5


def test_pairs_and_cooccurrence(spark):
    r = _ratings(spark)
    assert rec.item_pairs(r).count() == 93
    cells = {(x.item_a, x.item_b): x.cnt for x in rec.cooccurrence(r).collect()}
    assert len(cells) == 43
    for a, row in COOC.items():
        for b, cnt in zip(ITEMS, row):
            assert cells.get((a, b), 0) == cnt


def test_cells_of_some_items_count_every_user(spark):
    r = _ratings(spark)
    wanted = r.filter("user_id = 3 AND item_id = 107")  # has a user_id too, which must not limit the count
    cells = {(x.item_a, x.item_b): x.cnt for x in rec.cooccurrence_with(r, wanted).collect()}
    assert cells == {(101, 107): 1, (104, 107): 1, (105, 107): 1, (107, 107): 1}
    cells = {(x.item_a, x.item_b): x.cnt for x in rec.cooccurrence_with(r, r.filter("user_id = 1")).collect()}
    assert cells[(104, 101)] == 4 and cells[(102, 103)] == 3


def test_blocked_pairs_equal_unblocked(spark):
    r = _ratings(spark)
    plain = sorted(map(tuple, rec.item_pairs(r).collect()))
    blocked = sorted(map(tuple, rec.item_pairs(r, block_rows=2).collect()))
    assert plain == blocked


def test_scores_and_top_k(spark):
    r = _ratings(spark)
    cooc = rec.cooccurrence(r)
    assert rec.partial_scores(cooc, r).count() == 135
    scores = {(x.user_id, x.item_id): x.rec_score for x in rec.recommendation_scores(cooc, r).collect()}
    assert len(scores) == 35
    for u, row in SCORES.items():
        for i, s in zip(ITEMS, row):
            assert scores[(u, i)] == s
    top = rec.recommend(rec.recommendation_scores(cooc, r), r, k=3).collect()
    got = {}
    for x in sorted(top, key=lambda x: (x.user_id, x.rec_rank)):
        got.setdefault(x.user_id, []).append(x.item_id)
    assert got == TOP3


def test_requested_users_only_restrict_the_rating_side(spark):
    r = _ratings(spark)
    users = spark.createDataFrame([(2,), (2,), (9,)], "user_id long")
    scores = rec.recommendation_scores(rec.cooccurrence(r), r, users).collect()
    assert {x.user_id for x in scores} == {2}
    assert {x.item_id: x.rec_score for x in scores}[107] == 4.0


def test_repeated_rows_multiply(spark):
    r = spark.createDataFrame([(1, 101, 5.0, 1), (1, 101, 3.0, 2), (1, 102, 1.0, 3)],
                              "user_id long, item_id long, score double, line_id long")
    cooc = rec.cooccurrence(r, row_key="line_id")
    assert sorted(map(tuple, cooc.collect())) == [(101, 101, 4), (101, 102, 2), (102, 101, 2), (102, 102, 1)]
    scores = {x.item_id: x.rec_score for x in rec.recommendation_scores(cooc, r).collect()}
    assert scores == {101: 34.0, 102: 17.0}
    assert rec.recommend(rec.recommendation_scores(cooc, r), r).count() == 0


def test_cooccurrence_laws_on_generated_ratings(spark):
    r = spark.range(3000).select((F.col("id") % 97).alias("user_id"), ((F.col("id") * 31) % 211).alias("item_id"),
                                 F.lit(1.0).alias("score")).distinct()
    cooc = rec.cooccurrence(r, block_rows=16)
    asym = cooc.alias("x").join(cooc.alias("y"), (F.col("x.item_a") == F.col("y.item_b"))
                                & (F.col("x.item_b") == F.col("y.item_a")), "left_anti")
    assert asym.count() == 0
    total = cooc.agg(F.sum("cnt")).first()[0]
    squares = r.groupBy("user_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert total == squares


def test_association_rules(spark):
    r = _ratings(spark)
    n_users = r.agg(F.count_distinct("user_id").alias("n_users"))
    rules = {(x.item_a, x.item_b): x for x in rec.association_rules(rec.cooccurrence(r), n_users, 3).collect()}
    assert set(rules) == {(101, 102), (102, 101), (101, 103), (103, 101), (101, 104), (104, 101),
                          (102, 103), (103, 102), (103, 104), (104, 103)}
    assert rules[(101, 103)].confidence == 4 / 5
    assert abs(rules[(101, 103)].lift - (4 / 5) / (4 / 5)) < 1e-12


def test_scoring_plan_has_no_cartesian_product(spark):
    r = _ratings(spark)
    plan = rec.recommend(rec.recommendation_scores(rec.cooccurrence(r), r), r)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_item_ratings_is_the_inverse_of_user_vectors(spark):
    r = _ratings(spark)
    back = rec.item_ratings(rec.user_vectors(r)).select("user_id", "item_id", "score")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, r.collect()))


def test_both_multiplication_orders_agree(spark):
    r = spark.range(3000).select((F.col("id") % 97).alias("user_id"), ((F.col("id") * 31) % 211).alias("item_id"),
                                 ((F.col("id") % 9) / 2.0).alias("score"))
    r = r.unionByName(r.limit(50))
    users = spark.createDataFrame([(3,), (5,), (96,), (1000,)], "user_id long")
    orders = [sorted(map(tuple, rec.scores_for_users(r, users, order).collect()))
              for order in ("peers", "cooccurrence", "auto")]
    assert orders[0] == orders[1] == orders[2]
    assert {u for u, _, _ in orders[0]} == {3, 5, 96}
