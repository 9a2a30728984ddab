"""The corpus jobs over a folder of tables: columns derived from the operators' results."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

import brute
import corpus_pipeline
from ratewise.llm import queries
from samples import SCHEMA, odd_rows, prose

#: Names that the operators use inside or return.
CLASHING = ("shard", "slot", "near_group", "text_sha256", "row", "line", "window", "component")


def fill(spark, folder: str, rows: list[tuple], labels: list[tuple], clash: bool = True) -> str:
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    (docs.withColumns({c: F.lit("own") for c in CLASHING}) if clash else docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 15))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


ROWS = [r for r in odd_rows() if r[0] not in (None, 7)] + [(1000 + i, prose(i, 50).upper().replace(" ", "!! "), "en", "s", 0) for i in range(40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return fill(spark, str(tmp_path_factory.mktemp("corpus")), ROWS, [(r[0], int(r[0] < 1000)) for r in ROWS])


def test_quality_learns_nothing_from_held_out_labels(spark, folder, tmp_path):
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {r[0]: held_out(r[0]) for r in ROWS}
    assert all(r.predicted == int(r.score >= 0.3) for r in found.values())
    long = {r[0] for r in ROWS if len(r[1] or "") > 50}
    right = [r.predicted == int(i < 1000) for i, r in found.items() if held_out(i) and i in long]
    assert sum(right) / len(right) > 0.9
    turned = fill(spark, str(tmp_path), ROWS, [(r[0], int(r[0] < 1000) ^ held_out(r[0])) for r in ROWS])
    again = {r.doc_id: r.score for r in queries.document_quality(spark, turned).collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()}, abs=1e-9)


def test_shards_follow_from_the_id(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    texts = {r[0]: (r[1] or "").encode() for r in ROWS}
    assert rows[0].asDict().keys() == {"doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert all(r.law == "key" and r.grown_shard in (r.shard, queries.SHARDS) for r in rows)
    slots: dict[int, list] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_jobs_agree_with_the_library(spark, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {r[0]: len(library.encode(r[1] or "", add_special_tokens=False).ids) for r in ROWS}
    for r in queries.document_token_counts(spark, folder).collect():
        assert (r.n_tokens, r.over_limit) == (expected[r.doc_id], expected[r.doc_id] > 512)
    files = sorted(queries.document_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    assert [r.start for r in files] == [sum(r.n_tokens for r in files[:k]) for k in range(len(files))]


def test_other_jobs_cover_every_document(spark, folder):
    texts = {r[0]: r[1] or "" for r in ROWS}
    for r in queries.document_copies(spark, folder).collect():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    for job in (queries.document_near_copies, queries.document_personal_data, queries.document_contamination, queries.document_windows):
        assert {r.doc_id for r in job(spark, folder).select("doc_id").collect()} == set(texts), job.__name__
    hits = {r.doc_id: tuple(r)[1:6] for r in queries.document_contamination(spark, folder).collect()}
    assert hits == {i: brute.contamination(t, [(1, prose(3, 15))]) for i, t in texts.items()}


def test_empty_tables_give_empty_results(spark, tmp_path):
    nothing = fill(spark, str(tmp_path), [], [], clash=False)
    jobs = [getattr(queries, n) for n in dir(queries) if n.startswith("document_")]
    assert len(jobs) == 12
    for job in [*jobs, corpus_pipeline.run]:
        assert job(spark, nothing).collect() == [], job.__name__
