"""Every corpus operator over built rows: nulls, empty and very long texts, ties, repeated rows, clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
import corpus_pipeline
from ratewise.llm import (decontamination, exact_dedup, near_dedup, packing, pii, quality, queries, sharding, simple8b, tokens, warc)
from ratewise.session import scratch_dir
from samples import SCHEMA, WORDS, by_row, odd_rows, prose

@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_preferences_rank_held_out_rows():
    rng = np.random.default_rng(0)
    good = rng.random(600) < 0.7
    x = rng.normal(size=(600, 4)) + good[:, None] * np.array([2.0, -2.0, 0, 0])
    model = quality.fit_preferences(x[:400], good[:400])
    strength = x[400:] @ model.weights
    assert ((strength >= model.cut) == good[400:]).mean() > 0.9


def test_quality_scores_every_text(spark, docs, empty):
    shouted = [(1000 + i, prose(i, 50).upper().replace(" ", "!! "), "en", "s", 0) for i in range(30)]
    table = docs.union(spark.createDataFrame(shouted, SCHEMA))
    labels = table.select("doc_id", F.when(F.col("doc_id") >= 1000, 0).otherwise(1).alias("quality"))
    model = quality.learn_quality(table, labels.filter("doc_id % 2 = 0"))
    rows = table.select("doc_id", "text", model.score().alias("score")).collect()
    assert len(rows) == table.count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.score < quality.CUT_SCORE for r in rows if r.doc_id and r.doc_id >= 1000)
    assert all(r.score >= quality.CUT_SCORE for r in rows if r.doc_id is not None and r.doc_id < 30)
    unlabelled = quality.learn_quality(table, labels.limit(0))
    assert table.filter(unlabelled.score() < quality.CUT_SCORE).isEmpty()
    assert empty.select(model.score()).collect() == []


def test_jump_hash_matches_one_key_at_a_time():
    keys = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 2_000)
    for n in (1, 2, 7, 24, 1_000):
        assert sharding.jump_hash(keys, n).tolist() == [brute.jump_shard(int(k), n) for k in keys]


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000)
    for n in (1, 2, 24, 100):
        old, new = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert set(old) == set(range(n)) and set(new[new != old]) == {n}
        assert abs((new != old).mean() - 1 / (n + 1)) < 0.02


def test_shards_hold_every_row_once(spark, docs, empty):
    table = docs.withColumns({"shard": F.lit("own"), "slot": F.lit(1)})
    path = scratch_dir(spark, "test-shards")
    back = sharding.read_shards(spark, path, sharding.write_shards(table, path, "doc_id", 5))
    assert back.columns == [*table.columns, "shard_", "slot_"]
    assert by_row(back.select(table.columns)) == by_row(table)
    slots: dict[int, list] = {}
    for r in back.collect():
        slots.setdefault(r["shard_"], []).append(r["slot_"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    nothing = scratch_dir(spark, "test-shards")
    assert sharding.read_shards(spark, nothing, sharding.write_shards(empty, nothing, "doc_id", 5)).collect() == []


def test_packed_ids_round_trip_and_blocks_decode_alone():
    rng = np.random.default_rng(2)
    for n in (0, 1, 1023, 1024, 1025, 7000):
        for top in (1, 2, 300, 50_000, 2**33, 2**64 - 1):
            ids = rng.integers(0, top, n, dtype=np.uint64, endpoint=True)
            words, offsets = simple8b.pack(ids)
            assert (simple8b.unpack(words) == ids).all()
            ends = [*offsets[1:], len(words)]
            for k, (a, b) in enumerate(zip(offsets, ends)):
                assert (simple8b.unpack(words[a:b]) == ids[k * simple8b.BLOCK:(k + 1) * simple8b.BLOCK]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_equals_the_library(name):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), max_words=200, group_size=300)
    assert encoder.rule
    rng = random.Random(3)
    alphabet = [*" \n\t'stéS1!\x1c\x85　٣中́ÉœŒßẞİıΣKµ²½ªǅ×÷\xa0\xad_", "<|endoftext|>", "'ll", "'LL", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choice(alphabet) for _ in range(80)) for _ in range(400)] + [r[1] or "" for r in odd_rows()]
    expected = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids, counts = encoder.encode(texts)
    assert counts.tolist() == encoder.count(texts).tolist() == list(map(len, expected))
    assert ids.tolist() == [i for x in expected for i in x]


def test_token_files_keep_id_order(spark, docs, empty):
    from tokenizers import Tokenizer

    path, tokenizer = scratch_dir(spark, "test-tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    simple8b.write_token_files(docs, path, tokenizer, end_id=2, row_chars=5_000)
    rows = sorted(simple8b.token_checksums(spark, path).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0)) and len(ids) == docs.count()
    library = Tokenizer.from_file(tokenizer)
    sums = {(r[0], zlib.crc32(np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4"))) for r in odd_rows()}
    assert {(r.doc_id, r.ids_crc32) for r in rows} == sums
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    nothing = scratch_dir(spark, "test-tokens")
    simple8b.write_token_files(empty, nothing, tokenizer, end_id=2)
    assert simple8b.token_checksums(spark, nothing).collect() == []


def test_exact_copies_within_and_across_batches(spark, docs, empty):
    index = exact_dedup.DigestIndex(spark, scratch_dir(spark, "test-index"), buckets=4)
    groups: dict[str, list] = {}
    for r in odd_rows():
        groups.setdefault(r[1] or "", []).append(r[0])
    first = exact_dedup.deduplicate(docs, index, "monday").collect()
    assert len(first) == docs.count() and sum(r.kept for r in first) == len(groups)
    expected = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids))
                for t, ids in groups.items()}
    assert all((r.keep_id, r.group_size) == expected[r.text_sha256] for r in first)
    again = exact_dedup.deduplicate(docs, index, "monday")
    assert by_row(again) == sorted(map(tuple, first), key=repr)
    later = docs.union(spark.createDataFrame([(9_000, "a new text", "en", "s", 1)], SCHEMA))
    assert [r.doc_id for r in exact_dedup.deduplicate(later, index, "tuesday").collect() if r.kept] == [9_000]
    assert exact_dedup.deduplicate(empty, index, "wednesday").collect() == []


def test_kept_rows_return_whole_and_once(spark, docs):
    table = docs.withColumns({"row_key": F.lit(1), "Row_Digest": F.lit("own")})
    kept = exact_dedup.drop_copies(table, exact_dedup.DigestIndex(spark, scratch_dir(spark, "test-index")), "only")
    assert kept.columns == table.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({r[1] or "" for r in odd_rows()})


def test_golay_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(4)
    words = rng.integers(0, 2**23, 2_000)
    near = words ^ (1 << rng.integers(0, 23, 2_000)) ^ (1 << rng.integers(0, 23, 2_000))
    for a, b in zip(near_dedup.codewords_nearby(words), near_dedup.codewords_nearby(near)):
        assert (set(a) - {-1}) & (set(b) - {-1}) and (a >= 0).sum() <= 6


@pytest.mark.parametrize("crowded", [0, 3, 64])
def test_links_connect_all_near_fingerprints(spark, crowded):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(12)} | {0, 2**64 - 1}
    signed = {p: p - 2**64 if p >> 63 else p for p in prints}
    links = near_dedup.near_links(spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long"), crowded).collect()
    assert all(((r.src ^ r.dst) & (2**64 - 1)).bit_count() <= 2 for r in links)
    expected = brute.components({s: p for p, s in signed.items()})
    root = {s: s for s in signed.values()}
    for _ in range(len(root)):
        for r in links:
            root[r.src] = root[r.dst] = min(root[r.src], root[r.dst])
    assert root == expected


def test_near_copies_match_all_pairs(spark, docs, empty):
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {hashlib.sha256((r[1] or "").encode()).hexdigest(): brute.simhash(r[1]) for r in odd_rows()}
    assert all(int(r.fingerprint, 16) == prints[r.text_sha256] for r in rows)
    group = brute.components(prints)
    smallest: dict[str, int] = {}
    for r in rows:
        if r.doc_id is not None:
            smallest[group[r.text_sha256]] = min(r.doc_id, smallest.get(group[r.text_sha256], r.doc_id))
    assert all(r.component_id == smallest.get(group[r.text_sha256]) for r in rows)
    assert near_dedup.drop_near_copies(docs).count() == len(set(group.values()))
    assert near_dedup.near_duplicates(empty).collect() == []
    with pytest.raises(ValueError):
        near_dedup.near_duplicates(docs, max_distance=3)


#: Invented personal data, in forms that pass and fail the checks.
PERSONAL = [
    "mail a.b@x.example.com_c@d.example.org or @no or a@b", "9.9.9.9.300.1.2.3 0255.1.1.1 1.2.3", "4111 1111-1111 1111, 4111111111111112",
    "+1 (425) 555-9684) +12 +123456789012345678 +1 2 3 4 5 6 7 8 9", "é中 a@b.example.com 4111111111111111", "1" * 5000, "a.b" * 3000,
    "a@b" + ".c" * 9000, None, "", "a@b.example.com",
]


def test_known_personal_data_matches_plain_search(spark, empty):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(PERSONAL * 2)], "doc_id long, text string")
    for r in pii.personal_data(table).collect():
        spans = brute.known_spans((PERSONAL * 2)[r.doc_id])
        assert r.spans == ",".join(spans) and r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in brute.FORMS]
    assert pii.personal_data(empty).collect() == []


def test_words_before_seeds_reveal_other_identifiers(spark):
    # Invented numbers: the words "reach me" come before valid phone numbers and one short form.
    texts = [f"please reach me +1 425 555 96{i}4 today" for i in range(10, 30)] + ["reach me 555-96841 now", "order no 12345678 shipped"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.personal_data(table).collect()}
    assert spans[20] == "phone:9:18" and spans[21] == "" and spans[0].startswith("phone:16:")


def test_words_before_an_identifier_may_be_long(spark):
    # Invented numbers after a very long word; the last text has another word before the long one.
    word = "x" * 200
    texts = [f"call {word} +1 425 555 96{i}4" for i in range(10, 30)] + [f"call {word} 555-96841", f"or {word} 555-96842"]
    spans = {r.doc_id: r.spans for r in pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert spans[20] == "phone:206:215" and spans[21] == ""


def learned(spark, seeds: dict, unseen: dict) -> set:
    """Contexts learned from invented values, one character each."""
    def rows(places: dict) -> list:
        return [(context, value, "phone") for context, values in places.items() for value in values]

    schema = "context string, value string, kind string"
    patterns = pii.learn_contexts(spark.createDataFrame(rows(seeds), schema), spark.createDataFrame(rows(unseen), schema).drop("kind"))
    return {r.context for r in patterns.collect()}


def test_rising_scores_reveal_patterns_in_later_rounds(spark):
    seeds = {"call me": "ABCDEFGHIJKLMNOP", "ring me": "QRS"}
    assert learned(spark, seeds, {"call me": "abcd", "ring me": "abcde"}) == {"call me", "ring me"}
    assert learned(spark, seeds, {"call me": "abcd", "ring me": "abcdefg"}) == {"call me"}


def test_found_identifiers_support_further_patterns(spark):
    seeds = {"call me": "ABCDEFGHIJKLMNOPQRST", "or try": "A"}
    unseen = {"call me": "abcde", "my number": "abcdef", "or try": "abf", "night line": "fg", "order no": "cdxyz"}
    assert learned(spark, seeds, unseen) == {"call me", "my number", "or try"}


def test_windows_respect_room_and_conflicts(docs, empty):
    rows = packing.pack_windows(docs, capacity=700).collect()
    texts: dict = {}
    windows: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        windows.setdefault(r.window_id, []).append(r)
        texts.setdefault((r.doc_id, r.source), []).append(r.text)
    assert sorted("".join(t) for k, t in texts.items() if k[0] not in (None, 7)) == sorted(
        r[1] or "" for r in odd_rows() if r[0] not in (None, 7))
    for window in windows.values():
        sources = [r.source for r in window if r.source]
        copies = [r.text for r in window if r.text]
        assert len(set(sources)) == len(sources) and len(set(copies)) == len(copies)
        at = 0
        for r in sorted(window, key=lambda r: (r.offset, r.n_chars)):
            assert r.offset == at
            at += r.n_chars
        assert at <= 700
    assert packing.pack_windows(empty).collect() == []


def test_windows_keep_near_copies_apart(spark, tmp_path):
    text = prose(1, 50)
    near = [text, text.upper(), f"{text} ", text.replace(" ", "  "), text]
    texts = near + [None, "", "", prose(2, 50), prose(3, 50)]
    rows = [(i, t, "en", f"src{i}", None) for i, t in enumerate(texts)] + [(None, prose(4, 50), "en", None, None)] * 2
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.document_windows(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or -1, r.text) for r in packed) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert len({r.window_id for r in packed if r.doc_id is not None and r.doc_id < len(near)}) == len(near)
    assert len({r.window_id for r in packed}) == len(near)


def test_windows_mix_sources_however_rows_are_stored(spark):
    rows = [(i, prose(i, 8), "en", f"src{i // 100}", 0) for i in range(400)] + [(1000 + i, "", "en", "src0", 0) for i in range(50)]
    packed = packing.pack_windows(spark.createDataFrame(rows, SCHEMA).repartitionByRange(4, "source"), capacity=1_000).collect()
    assert len(packed) == 450 and len({r.window_id for r in packed}) <= 160


def test_open_windows_choose_the_tightest_compatible_one():
    rng = random.Random(6)
    capacity, packed, plain = 100, packing.OpenWindows(100), []
    for _ in range(3_000):
        size, source, cluster = rng.randrange(101), 1 << rng.randrange(8), 1 << rng.randrange(64)
        fitting = [w for w in plain if w[0] and w[0] >= size and not w[1] & source and not w[2] & cluster]
        window, offset = packed.place(size, np.uint64(source), np.uint64(cluster))
        assert capacity - offset == (min(w[0] for w in fitting) if fitting else capacity)
        if window == len(plain):
            plain.append([capacity, 0, 0])
        chosen = plain[window]
        assert chosen[0] == capacity - offset and not chosen[1] & source and not chosen[2] & cluster
        plain[window] = [chosen[0] - size, chosen[1] | source, chosen[2] | cluster]


def test_passages_match_plain_search(spark, docs, empty):
    passage = prose(500, 25)
    items = [(1, passage), (2, "Theaing!! onion"), (3, "ZZ"), (4, None), (5, "..."), (None, prose(501, 12)), (6, passage), (11, prose(3, 20))]
    texts = [f"{prose(9, 20)} {passage.upper()} {prose(8, 5)}", " ".join(passage.split()[:9]), "zz É zz", "theaing, ONION theaing onion",
             f"{prose(501, 12)} zz", passage[3:] + passage]
    table = docs.union(spark.createDataFrame([(600 + i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    by_text = {r[0]: r[1] for r in odd_rows()} | {600 + i: t for i, t in enumerate(texts)}
    rows = decontamination.contamination(table, benchmark).collect()
    named = [(i, t) for i, t in items if i is not None]
    for r in rows:
        if r.doc_id is not None:
            n_words, n_hit, *_ = brute.contamination(by_text[r.doc_id], items)
            _, _, n_items, digest, _ = brute.contamination(by_text[r.doc_id], named)
            assert tuple(r)[1:] == (n_words, n_hit, n_items, digest, n_hit > 0), r
    assert len(rows) == table.count() and sum(r.contaminated for r in rows) > 4
    clean = decontamination.drop_contaminated(table.withColumn("text_digest", F.lit(1)), benchmark)
    assert clean.count() == sum(not r.contaminated for r in rows) and "text_digest" in clean.columns
    assert not any(r.contaminated for r in decontamination.contamination(table, benchmark.limit(0)).collect())
    assert decontamination.contamination(empty, benchmark).collect() == []


def test_derivatives_round_trip_through_warc_files(spark):
    page = ('<html lang="fr"><title>A &amp; B</title><script>var t="</p>"</script><!-- hidden --><p>One<br>two</p>'
            "<a href='/x'>link</a><div>caf&eacute; WARC/1.1</div><style>p{}")
    names = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, block int"
    responses = [("<urn:a:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x", page, "sha1:ABC", 1),
                 ("<urn:a:2>", None, None, None, None, None, None), ("<urn:a:3>", "u", "d", "", "<" * 20_000 + "<a" * 20_000, "", 0)]
    records = warc.build_derivatives(spark.createDataFrame(responses, names))
    path = scratch_dir(spark, "test-warc")
    warc.write_warc(records, path)
    back = warc.read_warc(spark, path)
    assert by_row(back) == by_row(records) and back.count() == 6
    text, = back.filter("refers_to = '<urn:a:1>' AND warc_type = 'conversion'").collect()
    assert text.block == "One\ntwo\nlink\ncafé WARC/1.1" and text.source_digest == "sha1:ABC" and text.date == responses[0][2]
    fields, = back.filter("refers_to = '<urn:a:1>' AND warc_type = 'metadata'").collect()
    assert "title: A & B\r\n" in fields.block and "http-header: Server: x\r\n" in fields.block and "outlink: /x" in fields.block
    assert warc.build_derivatives(spark.createDataFrame([], names)).collect() == []


def test_derivatives_match_a_walk_through_the_page():
    rng = random.Random(12)
    parts = ["<p>", "</p>", "<br>", "<b>", "</b>", '<div class="x">', "</div>", "<h2>", "</h2>", "<span title='p'>", "</span>", "\n", " ",
             "caf&eacute;", "a &lt; b", "&amp;amp;", "word", "中文", "1 > 0", "<!-- <p>never</p> -->", "<script>if (a<b) x('<p>')</script>",
             "<style>p{}</style>", "<noscript>off</noscript>", "<a href='/u?a=1&amp;b=2'>", "<a class=c href=/v>", '<a name="n">', "</a>", "<img alt='q'>"]
    for turn in range(400):
        body = "".join(rng.choices(parts, k=rng.randrange(40)))
        page = f"<html><title>T {turn} &amp;\n more</title><body>{body}</body></html>"
        text, title, links = brute.page(page)
        assert warc.visible_text(page) == text, page
        assert warc.page_fields("", page).splitlines() == [f"title: {title}", *(f"outlink: {link}" for link in links)], page


def test_links_need_no_quotes():
    page = """<a href=/x>1</a> <A class=b HREF = /y?a=1&amp;b=2 id=c>2</A> <a title="no href=/no" href='/z'>3</a> <a data-href=/no href="/q r">4</a>
        <a title=it's href=/s>5</a> <a title="href=/no">6</a> <a href=>7</a> <a href="">8</a>"""
    assert warc.page_fields("", page).splitlines() == [f"outlink: {link}" for link in ("/x", "/y?a=1&b=2", "/z", "/q r", "/s")]


def test_pipeline_returns_document_columns_until_the_last_stage(spark, docs, tmp_path):
    folder = str(tmp_path / uuid.uuid4().hex)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 15))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns, name
    packed = corpus_pipeline.run(spark, folder).select("doc_id").distinct().count()
    assert packed == left.select("doc_id").distinct().count() > 20


def test_other_tokenizers_encode_whole_texts(tmp_path):
    """A made-up tokenizer whose tokens join marks with the line breaks after them."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = {c: k for k, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    joining = Tokenizer(models.BPE({**letters, "!Ċ": 256, "!!": 257}, [("!", "Ċ"), ("!", "!")]))
    joining.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"\p{L}+|[^\s\p{L}]+[\r\n]*|\s+"), "isolated"), pre_tokenizers.ByteLevel(False, use_regex=False)])
    path = str(tmp_path / "joining.json")
    joining.save(path)
    texts = ["a!\nb!!\n", "", "é!\n" * 50, "!\n!\n c"]
    encoder = tokens.WordEncoder(path, group_size=20)
    expected = [joining.encode(t, add_special_tokens=False).ids for t in texts]
    ids, counts = encoder.encode(texts)
    assert encoder.rule is None and ids.tolist() == sum(expected, [])
    assert counts.tolist() == encoder.count(texts).tolist() == list(map(len, expected))


def test_groups_of_pieces_have_similar_bytes():
    texts = ["中 " * 3_000, "ab " * 500, "", "é" * 100] * 4
    groups = list(tokens.pieces(texts, 1_000))
    assert "".join(t for g in groups for _, t in g) == "".join(texts)
    assert max(sum(len(t.encode()) for _, t in g) for g in groups) < 1_020
