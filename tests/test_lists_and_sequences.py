"""Diverse lists, rating sequences and lapse risks against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from ratewise.operators.sequences import frequent_sequences
from ratewise.plans import models, recommender

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def followed(rows: list[tuple], enough: int) -> list[tuple]:
    users: dict = {}
    for u, i, t in rows:
        users.setdefault(u, {})[i] = t
    counts: dict = {}
    for rated in users.values():
        for n in range(2, len(rated) + 1):
            for items in itertools.permutations(rated, n):
                if all(rated[a] < rated[b] for a, b in itertools.pairwise(items)):
                    counts[items] = counts.get(items, 0) + 1
    return sorted((list(k), n) for k, n in counts.items() if n >= enough)


def test_sequences_of_any_length_are_counted(spark):
    rng = random.Random(3)
    # Made-up users who mostly rate the same movies in the same order, some at the same time.
    rows = [(u, i, T0 + dt.timedelta(days=i + rng.choice([0, 0, 0, 1, 3]))) for u in range(40) for i in range(6) if rng.random() < 0.8]
    found = frequent_sequences(spark.createDataFrame(rows, "user_id long, item_id long, rated_at timestamp"), min_users=5, min_percent=20)
    expected = followed(rows, 8)
    assert sorted((r.items_, r.users) for r in found.withColumnRenamed("items", "items_").collect()) == expected
    assert max(len(i) for i, _ in expected) >= 4


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1"])
def test_risks_rank_users_who_fall_silent(spark, data_root, data_set):
    rows = models.lapse_prediction(spark, f"{data_root}/{data_set}").collect()
    silent, active = ([r.lapse_risk for r in rows if r.lapsed == x] for x in (True, False))
    ahead = sum((a > b) + (a == b) / 2 for a in silent for b in active)
    assert ahead / len(silent) / len(active) >= 0.8
    assert abs(sum(r.lapse_risk for r in rows) / len(rows) - len(silent) / len(rows)) < 0.05


def test_risks_ignore_the_future(spark, data_root, tmp_path):
    log = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    log.filter(F.col("rated_at") < F.lit("2024-10-01T00:00:00Z").cast("timestamp")).write.parquet(f"{tmp_path}/ratings.parquet")
    full, earlier = ({r.user_id: r for r in models.lapse_prediction(spark, folder).collect()} for folder in (f"{data_root}/sf0.001", str(tmp_path)))
    assert full.keys() == earlier.keys() and all(r.lapsed for r in earlier.values())
    assert all(r.lapse_risk == pytest.approx(earlier[i].lapse_risk, abs=1e-6) for i, r in full.items())


def test_lists_start_like_the_plain_ones(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = {r.user_id: r.item_id for r in recommender.recommend(spark, folder).filter("rec_rank = 1").collect()}
    diverse = recommender.diverse_lists(spark, folder).collect()
    assert {r.user_id: r.item_id for r in diverse if r.rank == 1} == first and len(diverse) == 10 * len(first)
