"""Pairs counted block by block against pairs counted in plain Python."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewise.operators import pairs
from ratewise.operators import recommender as rec


@pytest.mark.parametrize("table_cells", [0, 1_000_000])
def test_blocks_count_every_pair_once(spark, monkeypatch, table_cells):
    rows = [(n % 23, n * n % 41) for n in range(600)] + [(None, 1), (2, None)]
    expected = Counter()
    for (user, a), (other, b) in product(rows[:-2], repeat=2):
        if user == other and a <= b:
            expected[a, b] += 1
    monkeypatch.setattr(pairs, "PAIRS_PER_PIECE", 100)
    monkeypatch.setattr(pairs, "TABLE_CELLS", table_cells)
    ratings = spark.createDataFrame(rows, "user_id long, item_id long")
    found = [((min(r.item_a, r.item_b), max(r.item_a, r.item_b)), r.cnt) for r in pairs.pair_counts(ratings).collect()]
    assert len(found) == len(expected) and dict(found) == expected
    frequent = pairs.pair_counts(ratings, min_count=60).collect()
    assert sorted(r.cnt for r in frequent) == sorted(n for n in expected.values() if n >= 60)


def test_only_rating_rows_are_shuffled(spark):
    """A user with n items has n² pairs; what moves between tasks is a copy of each row for each block."""
    ratings = spark.range(3000).selectExpr("id % 3 AS user_id", "id AS item_id")
    plan = pairs.pair_counts(ratings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("table_cells", [0, 1_000_000])
def test_top_partners_hold_the_most_frequent_and_little_else(spark, monkeypatch, table_cells):
    ratings = spark.range(3000).selectExpr("id % 40 AS user_id", "id * id % 211 AS item_id").distinct().checkpoint()
    monkeypatch.setattr(pairs, "PAIRS_PER_PIECE", 10_000)
    monkeypatch.setattr(pairs, "PAIRS_AT_ONCE", 2_000)
    monkeypatch.setattr(pairs, "TABLE_CELLS", table_cells)
    cells = rec.cooccurrence(ratings)
    top = pairs.top_partners(ratings, 3).checkpoint()
    assert sorted(rec.similar_items(top, 3).collect()) == sorted(rec.similar_items(cells, 3).collect())
    assert top.count() < cells.count() / 2


@pytest.mark.parametrize("table_cells", [0, 1_000_000])
def test_changes_lead_from_old_to_new_counts(spark, monkeypatch, table_cells):
    monkeypatch.setattr(pairs, "PAIRS_PER_PIECE", 100)
    monkeypatch.setattr(pairs, "TABLE_CELLS", table_cells)
    rows = spark.range(600).selectExpr("id % 23 AS user_id", "id * id % 41 AS item_id", "int(id % 5 > 0) AS was", "int(id % 7 > 0) AS now")
    rows = rows.groupBy("user_id", "item_id").agg(F.max("was").alias("was"), F.min("now").alias("now")).checkpoint()

    def counts(df):
        return {tuple(sorted(r[:2])): r.cnt for r in df.collect()}

    old, new = counts(pairs.pair_counts(rows.filter("was = 1"))), counts(pairs.pair_counts(rows.filter("now = 1")))
    expected = {pair: new.get(pair, 0) - old.get(pair, 0) for pair in old | new}
    assert counts(pairs.pair_changes(rows)) == {pair: n for pair, n in expected.items() if n}


def test_items_that_were_and_are_absent_count_nothing(spark):
    changes = spark.createDataFrame([(1, 5, 0, 1), (1, 6, 0, 0)], "user_id long, item_id long, was int, now int")
    assert [tuple(r) for r in pairs.pair_changes(changes).collect()] == [(5, 5, 1)]


def test_packed_matrix_holds_every_count_in_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_PIECE", 40_000)
    ratings = spark.range(6000).selectExpr("id % 40 AS user_id", "id * id % 997 - 5 AS item_id").checkpoint()
    found, size = {}, 0
    for row in pairs.pair_tiles(ratings, 7).collect():
        size += len(row.cells)
        for at_rated, at_candidate, n in zip(*pairs.unpacked_cells(pa.py_buffer(row.cells))):
            pair = row.rated[at_rated], row.candidates[at_candidate]
            assert pair not in found
            found[pair] = n
    assert found == {(r.item_b, r.item_a): r.cnt for r in rec.cooccurrence(ratings).collect()}
    assert size < 5 * len(found)


def test_rows_are_packed_before_they_are_copied():
    group = np.repeat(np.arange(10_000), 10)
    columns = {"block": (np.arange(100_000) % 3).astype("int32"), "group": group, "item": np.arange(100_000) * 7 % 5000 - 9,
               "now": np.ones(100_000, "int64"), "was": np.zeros(100_000, "int64")}
    packed = pa.Table.from_batches(pairs._packed_rows(iter([pa.record_batch(columns)])))
    assert packed.num_rows == 3 and packed.nbytes < 5 * len(group)
    found = [(block, *row) for block, rows in zip(packed["block"].to_pylist(), packed["rows"])
             for row in zip(*(column.tolist() for column in pairs.unpacked_cells(rows.as_buffer())))]
    assert sorted(found) == sorted(zip(*(column.tolist() for column in columns.values())))
