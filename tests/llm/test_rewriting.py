"""Infilling, importance resampling and line deduplication against plain versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from ratewise.llm import importance, infilling, line_dedup, queries
from samples import SCHEMA, by_row, odd_rows, prose


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


#: Texts with characters of every length, markers, and white space in all places.
MIXED = [(500 + i, t, "en", "s", 0) for i, t in enumerate(
    ["é", "a é中😀 b c \n", " \t x", "<P> a b c d", "ab <M", "😀😀😀 😀 é", "\n\n", *[f"{prose(i, 9)} é中😀{prose(i, 3)} " for i in range(40)]])]


def test_character_index_converts_both_ways():
    text = "aé中😀 b😀é"
    index = infilling.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    ends = [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert [index.to_bytes(k) for k in range(len(text) + 1)] == ends
    assert [index.to_characters(b) for b in ends] == list(range(len(text) + 1))


@pytest.mark.parametrize("unit", infilling.UNITS)
def test_infilling_cuts_where_plain_slicing_does(spark, unit):
    rows = odd_rows() + MIXED
    made = infilling.fill_in_middle(unit=unit, share=80)
    found = documents(spark, rows).withColumn("form", F.lit("own")).select("doc_id", "text", made.alias("made")).select(
        "doc_id", "text", "made.*", infilling.original_text(F.col("made.output"), F.col("made.form")).alias("restored"))
    expected = sorted(((r[0], *brute.infilling(r[0], r[1], unit, share=80), r[1] or "") for r in rows), key=repr)
    assert by_row(found.drop("text")) == expected
    assert {r[2] for r in expected} == {"plain", "spm", "psm"}
    assert documents(spark, []).select(made).collect() == []


def test_markers_that_could_be_misread_are_refused():
    for markers in (("<P>", "<S>", "<S>"), ("", "a", "b"), ("<P>", "<P>x", "<M>"), ("aXb", "bYc", "<M>"), ("aba", "<S>", "<M>")):
        with pytest.raises(ValueError):
            infilling.check_markers(markers)
    infilling.check_markers(("|pre", "|suf", "|mid"))


@pytest.mark.parametrize("ngrams", [1, 3])
def test_resampling_matches_plain_counting(spark, ngrams):
    rows = odd_rows() + MIXED
    target = [prose(3, 30), "ZZ é", None, "", "Sheaing shio!"]
    drawn = importance.resample(documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, ngrams=ngrams)
    assert by_row(drawn) == sorted(brute.importance([r[:2] for r in rows], target, 30, 20, ngrams), key=repr)


def test_resampling_prefers_the_target_and_takes_empty_tables(spark):
    near, far = [(i, prose(i, 60), "en", "s", 0) for i in range(50)], [(100 + i, f"zz{i} yy " * 40, "en", "s", 0) for i in range(150)]
    target = spark.createDataFrame([(prose(900 + i, 60),) for i in range(20)], "text string")
    drawn = importance.resample(documents(spark, near + far), target, percent=20).filter("rank IS NOT NULL").collect()
    assert len(drawn) == 40 and all(r.doc_id < 50 for r in drawn)
    assert importance.resample(documents(spark, []), target).collect() == []
    assert importance.resample(documents(spark, near), target.limit(0)).count() == 50


def test_batches_hold_every_text_once():
    texts = ["a" * n for n in (0, 5, 30, 0, 2, 9, 9, 0)]
    groups = list(importance.batches_of(texts, size=10))
    assert [t for _, g in groups for t in g] == [t.encode() for t in texts]
    assert [first for first, _ in groups] == np.cumsum([0, *[len(g) for _, g in groups]])[:-1].tolist()


def paged() -> list[tuple]:
    """Invented pages: shared menus in varying case and indentation, lines repeated within a page, copies and missing texts."""
    rows = [(i, f"Home\n{prose(i, 5)}\n  MENU é \n{prose(i % 4, 3)}\n\nx\nhome", "en", "s", 0) for i in range(25)]
    return rows + [(3, rows[3][1], "en", "s", 0), (None, "home\r\nonly here", "en", "s", 0), (None, None, None, None, None)]


@pytest.mark.parametrize(("min_docs", "min_chars", "keep_first"), [(2, 1, True), (2, 2, False), (10, 1, False), (27, 5, True)])
def test_repeated_lines_match_plain_comparison(spark, min_docs, min_chars, keep_first):
    rows = odd_rows() + paged()
    docs = documents(spark, rows).withColumns({"n_lines": F.lit("own"), "line": F.lit(1), "dropped_lines": F.lit(2)})
    left = line_dedup.drop_repeated_lines(docs, min_docs, min_chars, keep_first)
    assert left.columns == [*docs.columns, "n_lines_", "n_dropped"]
    assert by_row(left.select("doc_id", "text", "n_lines_", "n_dropped")) == sorted(
        brute.repeated_lines([r[:2] for r in rows], min_docs, min_chars, keep_first), key=repr)


def test_crowded_filters_change_no_result(spark):
    docs = documents(spark, paged())
    keyed = line_dedup.line_digests(docs, "doc_id", "text", 1)
    full = np.full(line_dedup.PIECE, 255, np.uint8)
    assert line_dedup.suspects(keyed, full).count() == sum(len(k) for k, in keyed.select(F.array_compact("lines")).collect())
    assert line_dedup.drop_repeated_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        line_dedup.drop_repeated_lines(docs, min_docs=1)


def test_second_filter_holds_repeats_within_and_across_tasks():
    rng = np.random.default_rng(7)
    hashes = rng.integers(0, 2**64, 4_000, dtype=np.uint64)
    tasks = [line_dedup.SeenTwice(1 << 14) for _ in range(3)]
    tasks[0].add(hashes[:1000])
    tasks[0].add(hashes[900:1500])
    tasks[1].add(np.repeat(hashes[1500:2500], 2))
    tasks[2].add(hashes[:500])
    merged = line_dedup.SeenTwice(1 << 14)
    for task in tasks:
        merged.merge(task.once, task.again)
    again = merged.contains(merged.again, hashes)
    assert again[:500].all() and again[900:1000].all() and again[1500:2500].all()
    assert again[500:900].mean() < 0.2 and not again[2500:].all()


def test_jobs_report_digests_of_their_texts(spark, tmp_path):
    rows = [r for r in odd_rows() if r[0] not in (None, 7)] + MIXED + [(1000 + r[0], *r[1:]) for r in paged()[:25]]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(3, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    folder, pairs = str(tmp_path), [r[:2] for r in rows]

    made = {r.doc_id: tuple(r)[1:] for r in queries.document_infilling(spark, folder).collect()}
    expected = {i: brute.infilling(i, t) for i, t in pairs}
    assert made == {i: (*expected[i][:4], sha(expected[i][4]), sha(t or "")) for i, t in pairs}
    assert by_row(queries.document_importance(spark, folder)) == sorted(
        brute.importance(pairs, [prose(3, 30)], 10, 20, 1), key=repr)
    assert by_row(queries.document_repeated_lines(spark, folder)) == sorted(
        ((i, n, k, sha(t)) for i, t, n, k in brute.repeated_lines(pairs, 10, 1, False)), key=repr)
