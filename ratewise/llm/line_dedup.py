"""Removal of lines that repeat across documents, such as menus, notices and boilerplate.

Two Bloom filters tell most single lines apart without a shuffle: one of all lines seen so
far, and one of those seen again.  Tasks fill their own pair, and the pairs are merged piece
by piece; what two tasks have both seen counts as seen again.  Only lines in the second
filter are suspects.  Their digests are shuffled to count documents exactly and to find the
first occurrence.

The filters have a fixed largest size.  A corpus with more lines than they can tell apart
has more suspects to count, and the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.rows import free_name, stored, whole_text

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BITS_PER_LINE = 8
#: Bytes of a filter that are merged at a time.
PIECE = 1 << 16


class SeenTwice:
    """Bloom filters of the hashes added so far and of those added more than once."""

    def __init__(self, size: int):
        """``size`` in bytes, a power of two."""
        self.once, self.again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)

    @staticmethod
    def _places(size: int, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Byte and bit of the two places of each hash."""
        return [((h >> np.uint64(3)) % np.uint64(size), np.uint8(1) << (h & np.uint64(7)).astype(np.uint8))
                for h in (hashes, hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16))]

    @classmethod
    def contains(cls, bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        first, second = (bloom[at] & bit != 0 for at, bit in cls._places(len(bloom), hashes))
        return first & second

    @classmethod
    def _insert(cls, bloom: np.ndarray, hashes: np.ndarray) -> None:
        for at, bit in cls._places(len(bloom), hashes):
            np.bitwise_or.at(bloom, at, bit)

    def add(self, hashes: np.ndarray) -> None:
        hashes, counts = np.unique(hashes, return_counts=True)
        self._insert(self.again, hashes[(counts > 1) | self.contains(self.once, hashes)])
        self._insert(self.once, hashes)

    def merge(self, once: np.ndarray, again: np.ndarray) -> None:
        self.again |= again | self.once & once
        self.once |= once


def line_digests(docs: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """``doc_id, doc_key, lines`` of every row: the digest of each line, null for lines shorter than ``min_chars``.

    White space around a line and the case of A-Z don't count.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = []
            for text in batch.column(2):
                keys = [line.strip(WHITE_SPACE) for line in text.as_py().encode("utf-8", "replace").lower().split(b"\n")]
                lines.append([blake2b(k, digest_size=16).digest() if len(k) >= min_chars and len(k.decode()) >= min_chars else None
                              for k in keys])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(lines, pa.list_(pa.binary()))], ["doc_id", "doc_key", "lines"])

    rows = docs.select(F.col(id_column).alias("doc_id"), _row_key(id_column, text_column), whole_text(text_column).alias("text"))
    return rows.mapInArrow(digested, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, doc_key binary, lines array<binary>")


def _row_key(id_column: str, text_column: str) -> Column:
    """Digest of a row's id and text."""
    named = F.coalesce(F.concat(F.col(id_column).cast("string"), F.lit("=")), F.lit(""))
    return F.unhex(F.sha2(F.concat(named, whole_text(text_column)), 256)).alias("doc_key")


def _flat(lines: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all lines with a digest: row, number in the row and digest as two 64-bit numbers."""
    found = lines.flatten()
    sizes = np.diff(lines.offsets.to_numpy())
    row = np.repeat(np.arange(len(lines)), sizes)
    number = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    known = found.is_valid().to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(found.drop_null().to_pylist()), "<u8").reshape(-1, 2)
    return row[known], number[known], digests


def repeat_filter(keyed: DataFrame, max_bytes: int) -> np.ndarray:
    """Bloom filter with every line that occurs in more than one row, and few others."""
    lines = keyed.agg(F.sum(F.size("lines"))).first()[0] or 0
    size = min(max_bytes, max(PIECE, 1 << (lines * BITS_PER_LINE // 8).bit_length()))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(size)
        for batch in batches:
            row, _, digests = _flat(batch.column(0))
            # A line repeated within its row is one occurrence.
            _, first = np.unique(np.column_stack([row.astype(np.uint64), digests]), axis=0, return_index=True)
            seen.add(digests[first, 0])
        for at in range(0, size, PIECE):
            part = slice(at, at + PIECE)
            if seen.once[part].any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), *[pa.array([pa.compress(x[part].tobytes(), "zstd", asbytes=True)])
                                                                    for x in (seen.once, seen.again)]], ["at", "once", "again"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, SeenTwice] = {}
        for batch in batches:
            for at, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                pieces.setdefault(at, SeenTwice(PIECE)).merge(
                    *(np.frombuffer(pa.decompress(p, PIECE, "zstd"), np.uint8) for p in parts))
        for at, seen in pieces.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([seen.again.tobytes()])], ["at", "again"])

    bloom = np.zeros(size, np.uint8)
    pieces = (keyed.select("lines").mapInArrow(filled, "at long, once binary, again binary")
              .repartition("at").mapInArrow(merged, "at long, again binary"))
    for at, again in pieces.toLocalIterator():  # ``size`` bytes in all
        bloom[at:at + PIECE] = np.frombuffer(again, np.uint8)
    return bloom


def suspects(keyed: DataFrame, bloom: np.ndarray) -> DataFrame:
    """``doc_id, doc_key, line, number, leads`` of every line in the filter; ``leads`` marks a line's first place in its row."""
    shared = keyed.sparkSession.sparkContext.broadcast(bloom)

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, number, digests = _flat(batch.column(2))
            held = SeenTwice.contains(shared.value, digests[:, 0])
            row, number, digests = row[held], number[held], np.ascontiguousarray(digests[held])
            _, first = np.unique(np.column_stack([row.astype(np.uint64), digests]), axis=0, return_index=True)
            leads = np.zeros(len(row), bool)
            leads[first] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(digests.view("V16").ravel().tolist(), pa.binary()), pa.array(number), pa.array(leads)],
                ["doc_id", "doc_key", "line", "number", "leads"])

    id_type = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(tested, f"doc_id {id_type}, doc_key binary, line binary, number long, leads boolean")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True, id_column: str = "doc_id",
                        text_column: str = "text", max_filter_bytes: int = 1 << 26) -> DataFrame:
    """``docs`` without the lines that occur in at least ``min_docs`` of its rows, then ``n_lines`` and ``n_dropped``.

    Lines are compared without white space around them and without the case of A-Z; those
    with fewer than ``min_chars`` characters left always stay.  With ``keep_first``, the
    first of a line's places stays: the one in the row with the smallest id, null ids first.
    Other lines stay as they are, in order.  ``n_lines`` counts the lines before dropping; a null or
    empty text has one empty line, and comes back as an empty text.  Every row counts as a
    document, and rows equal in id and text lose the same lines.  Both counts get a trailing
    ``_`` if ``docs`` has such columns.
    """
    if min_docs < 2:
        raise ValueError("a repeated line has at least two documents")
    keyed = stored(line_digests(docs, id_column, text_column, min_chars), "line-digests")
    found = stored(suspects(keyed, repeat_filter(keyed, max_filter_bytes)), "line-suspects")
    repeats = (found.filter("leads").groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "doc_key")).alias("first"))
               .filter(F.col("n") >= min_docs).select("line", F.col("first.doc_key").alias("first_key")))
    dropped = found.join(stored(repeats, "repeated-lines"), "line")
    if keep_first:
        dropped = dropped.filter(~(F.col("leads") & (F.col("doc_key") == F.col("first_key"))))
    # Rows repeated in both id and text name the same lines; each is gathered once.
    numbers = (dropped.select("doc_key", F.col("number").cast("int").alias("number")).distinct()
               .groupBy("doc_key").agg(F.collect_list("number").alias("dropped")))

    key, gone, lines = (free_name(docs, c) for c in ("line_doc_key", "dropped_lines", "all_lines"))
    n_lines, n_dropped = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    joined = (docs.withColumn(key, _row_key(id_column, text_column))
              .join(stored(numbers.select(F.col("doc_key").alias(key), F.col("dropped").alias(gone)), "dropped-lines"), key, "left")
              .withColumn(lines, F.split(whole_text(text_column), "\n", -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = F.when(F.col(gone).isNull(), whole_text(text_column)).otherwise(
        F.array_join(F.transform(left, lambda k: F.get(F.col(lines), k)), "\n"))
    return joined.select(*[text.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns],
                         F.size(lines).cast("long").alias(n_lines), F.coalesce(F.size(gone), F.lit(0)).cast("long").alias(n_dropped))
