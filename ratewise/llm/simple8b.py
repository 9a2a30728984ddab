"""Token-id files in Simple-8b coding.

A 64-bit word holds a 4-bit selector and as many ids as fit at equal width into the other
60 bits.  Ids of more than 60 bits are escaped: an extra word before theirs carries the top
bits.  Packing starts afresh every ``BLOCK`` ids, and the position of each block's first
word is stored, so that readers decode any block alone or all of them at once.

A file set is a Parquet dataset.  One row holds consecutive whole documents: their ids and
ends, the packed ``words`` (little-endian) and the block ``offsets``.  ``part`` and ``row``
number the rows in the order of the documents, and ``before`` counts the part's ids in
earlier rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.rows import whole_text
from ratewise.llm.tokens import encoder

BLOCK = 1024
#: Ids in a word by selector; selector 0 is the escape, 1 is unused.
COUNTS = np.array([0, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the ids (unsigned 64-bit) and the position of each block's first word."""
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    width = np.full((blocks, BLOCK + 60), 255, np.uint8)  # 255: beyond the block's end
    used = np.full(blocks * BLOCK, 255, np.uint8)
    used[:len(ids)] = _bit_width(ids)
    width[:, :BLOCK] = used.reshape(blocks, BLOCK)

    # The widest id among the next n, for growing n; the largest n that fits wins.
    selector = np.full((blocks, BLOCK), 15, np.uint8)
    widest, n = width, 1
    for s in range(14, 1, -1):
        more = int(COUNTS[s]) - n
        widest = np.maximum(widest[:, :widest.shape[1] - more], widest[:, more:])
        n += more
        np.copyto(selector, s, where=widest[:, :BLOCK] <= WIDTHS[s])

    # Each block's words follow one another; all blocks advance together.
    selector, starts = selector.ravel(), []
    at = np.arange(blocks) * BLOCK
    end = np.minimum(at + BLOCK, len(ids))
    while len(at):
        starts.append(at)
        at = at + COUNTS[selector[at]]
        at, end = at[at < end], end[at < end]
    starts = np.sort(np.concatenate(starts))
    chosen = selector[starts].astype(np.uint64)
    words = chosen << np.uint64(60)
    for s in np.unique(chosen).astype(int):
        mine = np.flatnonzero(chosen == s)
        for j in range(COUNTS[s]):
            low = ids[starts[mine] + j] & np.uint64((1 << int(WIDTHS[s])) - 1)
            words[mine] |= low << np.uint64(j * int(WIDTHS[s]))
    top = np.where(chosen == 15, ids[starts] >> np.uint64(60), np.uint64(0))
    escaped = np.flatnonzero(top)
    offsets = np.searchsorted(starts, np.arange(blocks) * BLOCK)
    return np.insert(words, escaped, top[escaped]), offsets + np.searchsorted(escaped, offsets)


def _bit_width(ids: np.ndarray) -> np.ndarray:
    width, rest = np.zeros(len(ids), np.uint8), ids.copy()
    for step in (32, 16, 8, 4, 2, 1):
        high = rest >= np.uint64(1 << step)
        width += high.astype(np.uint8) * np.uint8(step)
        rest >>= high.astype(np.uint64) * np.uint64(step)
    return width + rest.astype(np.uint8)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids in the words; any run of whole blocks may be given."""
    selector = (words >> np.uint64(60)).astype(int)
    counts = COUNTS[selector]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector[counts > 0]):
        mine = np.flatnonzero(selector == s)
        for j in range(COUNTS[s]):
            ids[starts[mine] + j] = (words[mine] >> np.uint64(j * int(WIDTHS[s]))) & np.uint64((1 << int(WIDTHS[s])) - 1)
    escapes = np.flatnonzero(selector == 0)
    ids[starts[escapes]] |= words[escapes] << np.uint64(60)
    return ids


_ROW = "part int, row long, before long, n_ids long, doc_ids array<{id_type}>, ends array<long>, words binary, offsets array<long>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", row_chars: int = 2_000_000) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the ids in ascending id order.

    Null ids come first, null texts are empty, and rows with equal ids lie side by side.
    ``tokenizer`` is a tokenizer file that every worker can open.
    """
    id_type = docs.schema[id_column].dataType
    # The row number splits the rows of an id that repeats very often over several tasks.
    order = [F.col("doc_id").asc_nulls_first(), F.col("number")]
    ranged = (docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"),
                          F.monotonically_increasing_id().alias("number"))
              .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            firsts, size = [0], 0
            for k, text in enumerate(texts):
                if size > row_chars:
                    firsts.append(k)
                    size = 0
                size += len(text)
            for a, b in zip(firsts, [*firsts[1:], len(texts)]):
                if a == b:
                    continue
                ids, counts = encoder(tokenizer).encode(texts[a:b])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                words, offsets = pack(ids)
                ends = np.cumsum(counts + 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([row]), pa.array([before]), pa.array([len(ids)]),
                    pa.ListArray.from_arrays([0, b - a], batch.column(0).slice(a, b - a)), pa.array([ends.tolist()]),
                    pa.array([words.astype("<u8").tobytes()]), pa.array([offsets.tolist()])],
                    ["part", "row", "before", "n_ids", "doc_ids", "ends", "words", "offsets"])
                row, before = row + 1, before + len(ids)

    ranged.mapInArrow(packed, _ROW.format(id_type=id_type.simpleString())).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The file set's rows with ``first``: the number of ids in all rows before."""
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    # One row for each task that wrote, so the join needs no shuffle of the words.
    return rows.join(F.broadcast(parts), "part").withColumn("first", F.col("_earlier") + F.col("before")).drop("_earlier")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in a file set, from its decoded ids.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    rows = read_token_files(spark, path).select("doc_ids", "ends", "words", "first")
    id_type = rows.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = unpack(np.frombuffer(batch.column(2)[k].as_py(), "<u8")).astype("<u4")
                ends = np.array(batch.column(1)[k].as_py())
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[k].values, pa.array(starts + batch.column(3)[k].as_py()), pa.array(ends - starts),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(decoded, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
