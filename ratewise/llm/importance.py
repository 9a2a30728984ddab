"""Selection of documents that resemble a target, by importance resampling over hashed word runs.

Every run of up to ``ngrams`` words falls into one of ``buckets`` by its hash.  A bucket's
gain compares how often it occurs in the target and in the corpus.  A document's weight is the sum of
its features' gains, and drawing the highest weights after adding Gumbel noise samples
documents without replacement in proportion to their importance.

Texts are read in batches: joined by line breaks, which belong to no word, so that one
search finds the words of all.  A word's position tells its document, and runs that reach
into the next document are left out before counting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.rows import stored, whole_text
from ratewise.operators.ordering import with_positions

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.array([bool(_WORD.match(bytes([b]))) for b in range(256)])


def batches_of(texts: list[str], size: int = 2_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in groups of about ``size`` bytes, each with the number of its first text."""
    first, group, room = 0, [], size
    for number, text in enumerate(texts):
        group.append(text.encode("utf-8", "replace"))
        room -= len(group[-1])
        if room <= 0:
            yield first, group
            first, group, room = number + 1, [], size
    if group:
        yield first, group


def features(texts: list[bytes], ngrams: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every run of one word, then of two words, up to ``ngrams``.

    A-Z count as lower case.  Words consist of ASCII letters, digits and all other
    characters beyond ASCII.  A run's bucket is the CRC-32 of its words, joined by spaces.
    """
    joined = b"\n".join(texts).lower()
    words = _WORD.findall(joined)
    inside = _IN_WORD[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
    text = np.searchsorted(offsets, starts, "right") - 1
    sums = np.fromiter(map(crc32, words), np.int64, len(words))
    yield text, sums % buckets
    for n in range(2, ngrams + 1):
        sums = np.fromiter(map(crc32, (b" " + w for w in words[n - 1:]), sums[:-1].tolist()), np.int64)
        within = text[:len(sums)] == text[n - 1:]
        yield text[:len(sums)][within], sums[within] % buckets


def bucket_counts(texts: DataFrame, ngrams: int, buckets: int, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, group in batches_of(batch.column(0).to_pylist()):
                for _, bucket in features(group, ngrams, buckets):
                    totals += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = (texts.select(whole_text(text_column)).mapInArrow(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())  # at most one row for each bucket
    totals = np.zeros(buckets, np.int64)
    totals[[r.bucket for r in rows]] = [r.n for r in rows]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down.

    One is added to every count, so that no share is zero.
    """
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def importance(gains: np.ndarray, ngrams: int, text_column: str = "text") -> Column:
    """Column expression: struct ``n_words, n_features, weight`` of each whole text."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for first, group in batches_of(texts.to_pylist()):
            mine = slice(first, first + len(group))
            for n, (text, bucket) in enumerate(features(group, ngrams, len(gains))):
                found = np.bincount(text, minlength=len(group))
                if n == 0:
                    n_words[mine] = found
                n_features[mine] += found
                weight[mine] += np.bincount(text, gains[bucket], len(group)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(x) for x in (n_words, n_features, weight)], ["n_words", "n_features", "weight"])

    return weighed(whole_text(text_column))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, ngrams: int = 2,
             buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, n_features, weight, score, rank`` of every row of ``docs``.

    Of the N documents with at least ``min_words`` words, those with the highest scores are
    drawn, ``percent`` of N rounded down, and ranked from 1; the others have no rank.  A
    score is the weight plus noise that follows from ``seed`` and the id; ties go to the
    smaller id, null ids last.  Null and empty texts have no features and weight 0.
    ``target`` needs only the text column; if it is empty, documents with frequent words
    weigh less.  Both tables' features are counted whole; only the totals of each bucket leave the tasks.
    """
    gains = bucket_gains(bucket_counts(docs, ngrams, buckets, text_column), bucket_counts(target, ngrams, buckets, text_column))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = stored(
        docs.select(F.col(id_column).alias("doc_id"), importance(gains, ngrams, text_column).alias("found"))
        .select("doc_id", "found.*").withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "document-weights")
    eligible = F.col("n_words") >= min_words
    drawn = scored.filter(eligible).count() * percent // 100
    ranked = with_positions(scored, [(~eligible).asc(), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.select(F.col("doc_id").alias(id_column), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
