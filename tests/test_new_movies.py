"""Titles of new movies against a comparison with every catalog title."""

from __future__ import annotations

import re

import pytest

from ratewise.operators.titles import similar_titles
from ratewise.plans import ratings


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def key(title: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), title.strip())


def expected(new: list[tuple], catalog: list[tuple]) -> list[tuple]:
    return sorted((i, t, j, s, n) for i, t in new for j, s in catalog
                  if i != j and abs(len(key(t)) - len(key(s))) <= 2 and (n := edits(key(t), key(s))) <= 2)


def test_every_pair_within_two_edits_is_found(spark):
    new = [(1, " Tenra (1950)"), (2, "Kalo"), (3, ""), (4, "a"), (5, "映画の中"), (6, "É" * 900 + "x"), (7, "ab"), (8, "Kalo"), (20, "Same")]
    catalog = [(11, "tenro (1950)"), (12, "Kaol"), (13, "K"), (14, "映中"), (15, "É" * 901), (16, "é" * 900), (17, "\tkalo "), (18, "abcd"),
               (19, "xKal"), (20, "same"), (21, "x" * 901), (22, "KALO")]
    schema = "item_id long, title string"
    found = similar_titles(spark.createDataFrame(new, schema), spark.createDataFrame(catalog, schema))
    assert sorted(map(tuple, found.collect())) == expected(new, catalog)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd", "sf0.01"])
def test_tables_match_a_comparison_with_all_titles(spark, data_root, data_set):
    folder = f"{data_root}/{data_set}"
    new, catalog = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select("item_id", "title").collect()] for t in ("new_movies", "movies"))
    found = sorted(map(tuple, ratings.similar_titles(spark, folder).collect()))
    assert sorted(set(found)) == sorted(set(expected(new, catalog)))
