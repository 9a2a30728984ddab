"""Stratified samples against a plain version, and their laws."""

from __future__ import annotations

import datetime as dt
import hashlib

from ratewise.operators.samples import rating_sample

MOVIES = [(1, "Drama|Comedy"), (2, "Drama"), (3, None), (4, "(no genres listed)"), (5, "Drama||Drama")]


def _ratings(spark, ids):
    start = dt.datetime(2024, 1, 30, 23, tzinfo=dt.timezone.utc)
    # Movie 2 has most of the ratings.
    rows = [(i, i % 7, 2 if i % 3 else i % 6 + 1, None if i == 6 else 3.5, start + dt.timedelta(hours=i)) for i in ids]
    return rows, spark.createDataFrame(rows, "rating_id long, user_id long, item_id long, score double, rated_at timestamp")


def test_lowest_digests_of_every_genre_and_month(spark):
    rows, current = _ratings(spark, range(300))
    strata: dict = {}
    for rating, user, item, score, at in rows:
        for genre in {g for m, text in MOVIES if m == item and text and text[0] != "(" for g in text.split("|") if g}:
            strata.setdefault((genre, at.date().replace(day=1)), []).append((rating, user, item, score))
    expected = [(*stratum, len(all_rows), *row) for stratum, all_rows in strata.items()
                for row in sorted(all_rows, key=lambda r: hashlib.md5(f"7:{r[0]}".encode()).hexdigest())[:9]]
    movies = spark.createDataFrame(MOVIES, "item_id long, genres string")
    got = rating_sample(current.repartition(5), movies, size=9, seed=7).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_sample_of_a_union_lies_in_the_samples_of_its_parts(spark):
    movies = spark.createDataFrame(MOVIES, "item_id long, genres string")

    def drawn(ids):
        return {(r.genre, r.month, r.rating_id) for r in rating_sample(_ratings(spark, ids)[1], movies, size=5).collect()}

    whole = drawn(range(200))
    assert whole <= drawn(range(90)) | drawn(range(90, 200))
    assert not drawn([])
