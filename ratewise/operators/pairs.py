"""How many groups hold both items of each pair, as a blocked matrix product.

``C = NᵀN`` has a row of pairs for every two items of a group, far more than there are
input rows.  Those pairs are never shuffled.  Items are hashed into blocks, and each pair of
blocks is one piece of work, which gets the rows of its two blocks and counts all pairs
between them.  A row is copied once for each block, so twice as many blocks, for four times
as many pairs, move twice as many rows, which are packed before they are copied.  A heavy group or a popular item is spread over
many pieces, because each holds only its rows of two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ratewise.session import ensure_checkpoint_dir

#: Pairs of rows that one piece of work should count, and up to how many once there is work for every core.
PAIRS_PER_PIECE = 4_000_000
PAIRS_PER_FULL_PIECE = 64_000_000
#: Pieces for each core before they grow.
PIECES_PER_CORE = 4
#: Pairs held at a time, and the largest table of counts with a place for every pair of items.
PAIRS_AT_ONCE = 4_000_000
#: Rows that a task collects before it packs them by block.
ROWS_PACKED = 1_000_000
TABLE_CELLS = 16_000_000


def matches(keys: np.ndarray, others: np.ndarray, at_once: int = PAIRS_AT_ONCE):
    """Yield places ``i, j`` of equal ``keys[i]`` and ``others[j]``, a bounded number at a time.

    ``others`` is sorted.
    """
    first = np.searchsorted(others, keys)
    sizes = np.searchsorted(others, keys, side="right") - first
    ends = np.cumsum(sizes)
    cuts = np.searchsorted(ends, np.arange(at_once, ends[-1] if len(ends) else 0, at_once))
    for part in np.split(np.arange(len(keys)), cuts):
        n = sizes[part]
        yield np.repeat(part, n), np.arange(n.sum()) + np.repeat(first[part] - (np.cumsum(n) - n), n)


class Counts(NamedTuple):
    """Counts ``n`` of pairs of two ascending lists of items, by their places in them, in order of both places."""

    items_a: np.ndarray
    items_b: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    n: np.ndarray


def packed_cells(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers in the smallest types that hold them, compressed."""
    small = []
    for column in columns:
        kind = np.result_type(*(np.min_scalar_type(int(end)) for end in (column.min(), column.max())))
        small.append(pa.array(column.astype(kind if kind.kind in "iu" else "int64")))
    batch = pa.record_batch(small, [str(i) for i in range(len(small))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked_cells(data: pa.Buffer) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.ipc.open_stream(data).read_next_batch().columns]


def _packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block of items, many in one value."""
    held, n = [], 0

    def written() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        block, *columns = (rows[name].to_numpy() for name in ("block", "group", "item", "now", "was"))
        order = np.lexsort((columns[0], block))
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        parts = np.split(order, starts[1:])
        yield pa.record_batch({"block": block[order[starts]], "rows": pa.array([packed_cells(*(c[part] for c in columns)) for part in parts], pa.binary())})

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= ROWS_PACKED:
            yield from written()
            held, n = [], 0
    if held:
        yield from written()


def _cells(key: tuple, batches: Iterator[pa.RecordBatch], table_cells: int) -> Iterator[Counts]:
    """Count all pairs between the blocks ``key``, each pair once, for some items of the first block at a time."""
    packed = [(block, unpacked_cells(rows.as_buffer())) for batch in batches for block, rows in zip(batch["block"].to_pylist(), batch["rows"])]
    block = np.repeat([part[0] for part in packed], [len(part[1][0]) for part in packed])
    group, item, now, was = (np.concatenate(columns).astype("int64") for columns in zip(*(part[1] for part in packed)))
    low, high = (key_part.as_py() for key_part in key)

    def side(wanted: int, by_group: bool) -> tuple:
        own = np.flatnonzero(block == wanted)
        items, at = np.unique(item[own], return_inverse=True)
        order = np.argsort(group[own] if by_group else at, kind="stable")
        own = own[order]
        return items, at[order], group[own], now[own], was[own]

    items_a, a, groups_a, now_a, was_a = side(low, by_group=False)
    items_b, b, groups_b, now_b, was_b = side(high, by_group=True)
    if not len(a) or not len(b):
        return
    changes = bool(was.any())
    plain = not changes and bool((now_a == 1).all() and (now_b == 1).all())
    changed_a, changed_b = now_a != was_a, np.flatnonzero(now_b != was_b)

    def met(start: int, stop: int):
        """Places of the rows that meet; of stored counts, only pairs with a changed row."""
        own = np.arange(start, stop)
        for i, j in matches(groups_a[own[changed_a[own]]], groups_b):
            yield own[changed_a[own]][i], j
        if changes:
            for i, j in matches(groups_a[own[~changed_a[own]]], groups_b[changed_b]):
                yield own[~changed_a[own]][i], changed_b[j]

    sizes = np.searchsorted(groups_b, groups_a, side="right") - np.searchsorted(groups_b, groups_a)
    before = np.r_[0, np.cumsum(sizes)][np.searchsorted(a, np.arange(len(items_a)))]  # pairs of all lower items
    firsts = np.flatnonzero(np.diff(before // PAIRS_AT_ONCE, prepend=-1))
    for first, last in zip(firsts, np.r_[firsts[1:], len(items_a)]):
        cells = int(last - first) * len(items_b)
        table, found = np.zeros(cells if cells <= table_cells else 0, "int64"), []
        for i, j in met(*np.searchsorted(a, (first, last))):
            cell = (a[i] - first) * len(items_b) + b[j]
            n = None if plain else now_a[i] * now_b[j] - was_a[i] * was_b[j]
            if not len(table):
                found.append(_summed(cell, n))
            elif plain:
                table += np.bincount(cell, minlength=cells)
            else:
                np.add.at(table, cell, n)
        if len(table):
            cell = np.flatnonzero(table)
            n = table[cell]
        elif len(found) == 1:
            cell, n = found[0]
        else:
            cell, n = _summed(*map(np.concatenate, zip(*found))) if found else (np.zeros(0, "int64"),) * 2
        at_a, at_b = np.divmod(cell, len(items_b))
        at_a += first
        kept = (n != 0) & (at_a <= at_b) if low == high else n != 0
        yield Counts(items_a, items_b, at_a[kept], at_b[kept], n[kept])


def _summed(cells: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``cells`` with the sums of their ``times``, which are 1 if not given."""
    if times is None:
        return np.unique(cells, return_counts=True)
    order = np.argsort(cells, kind="stable")
    cells, starts = np.unique(cells[order], return_index=True)
    return cells, np.add.reduceat(times[order], starts) if len(starts) else times


def _blocks(rows: DataFrame, group: str, block_rows: int, now: str = "1", was: str = "0") -> tuple[GroupedData, int]:
    """The rows of every two blocks of items, each row with how often it occurs and did before, and the number of blocks."""
    ensure_checkpoint_dir(rows.sparkSession)
    base = (rows.select(F.col(group).alias("group"), F.col("item_id").alias("item"), F.expr(now).alias("now"), F.expr(was).alias("was")).dropna()
            .groupBy("group", "item").agg(F.sum("now").alias("now"), F.sum("was").alias("was")).checkpoint())
    pairs, most = base.groupBy("group").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") * F.col("n")), F.max("n")).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(min(math.ceil(math.sqrt((pairs or 0) / PAIRS_PER_PIECE)), math.ceil(math.sqrt(2 * PIECES_PER_CORE * cores))),
                 math.ceil(math.sqrt((pairs or 0) / PAIRS_PER_FULL_PIECE)), math.ceil((most or 0) / block_rows), 1)
    pieces = max(blocks * (blocks + 1) // 2, cores)
    copies = (base.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
              .mapInArrow(_packed_rows, "block int, rows binary")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "rows"))
    return copies.repartition(pieces, "low", "high").groupBy("low", "high"), blocks


def _counted(pieces: GroupedData, min_count: int | None) -> DataFrame:
    table_cells = TABLE_CELLS

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _cells(key, batches, table_cells):
            kept = slice(None) if min_count is None else found.n >= min_count
            yield pa.record_batch({"item_a": found.items_a[found.at_a[kept]], "item_b": found.items_b[found.at_b[kept]], "cnt": found.n[kept]})

    return pieces.applyInArrow(count, "item_a bigint, item_b bigint, cnt bigint")


def pair_counts(rows: DataFrame, group: str = "user_id", block_rows: int = 4096, min_count: int = 1) -> DataFrame:
    """``(item_a, item_b, cnt)`` of each pair of items once, in either order, an item with itself included.

    ``cnt`` sums over all groups how often the one item occurs times how often the other does.
    Pairs with less than ``min_count`` are left out before they leave their task.  At most about
    ``block_rows`` rows of one group are in the same block.
    """
    return _counted(_blocks(rows, group, block_rows)[0], min_count)


def pair_changes(changes: DataFrame, group: str = "user_id", block_rows: int = 4096) -> DataFrame:
    """How :func:`pair_counts` change if an item occurs ``now`` instead of ``was`` times in a group.

    ``changes`` has ``item_id``, ``was`` and ``now`` for all items of the changed groups; rows of the
    same item add up.  Only pairs with a changed item are counted, and pairs that stay are left out.
    """
    return _counted(_blocks(changes, group, block_rows, "now", "was")[0], None)


def top_partners(rows: DataFrame, k: int, group: str = "user_id", block_rows: int = 4096) -> DataFrame:
    """``(item_a, item_b, cnt)``: for each ``item_a`` at least the ``k`` other items it meets most often, lower ones first if tied.

    A pair is counted whole in one task, so a task gives only the best ``k`` that it finds for an item.
    """
    table_cells = TABLE_CELLS

    def best(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _cells(key, batches, table_cells):
            off = found.items_a[found.at_a] != found.items_b[found.at_b]
            at_a, at_b, n = found.at_a[off], found.at_b[off], found.n[off]
            for items, at, partners, to in ((found.items_a, at_a, found.items_b, at_b), (found.items_b, at_b, found.items_a, at_a)):
                order = np.argsort(at * (n.max(initial=0) + 1) - n, kind="stable")  # partners ascend for each item
                mine = at[order]
                first = np.flatnonzero(np.diff(mine, prepend=-1))
                place = np.arange(len(mine)) - np.repeat(first, np.diff(np.r_[first, len(mine)]))
                kept = order[place < k]
                yield pa.record_batch({"item_a": items[at[kept]], "item_b": partners[to[kept]], "cnt": n[kept]})

    return _blocks(rows, group, block_rows)[0].applyInArrow(best, "item_a bigint, item_b bigint, cnt bigint")


TILE_SCHEMA = "shelf int, rated array<bigint>, candidates array<bigint>, cells binary"


def tile(shelf: int, rated: np.ndarray, candidates: np.ndarray, at_rated: np.ndarray, at_candidate: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row of :func:`pair_tiles` from counts by their places in both lists of items."""
    seen = np.bincount(at_rated, minlength=len(rated)) > 0
    first, last = at_candidate.min(), at_candidate.max()
    cells = packed_cells((np.cumsum(seen) - 1)[at_rated], at_candidate - first, counts)
    return pa.record_batch({"shelf": pa.array([shelf], "int32"), "rated": pa.array([rated[seen]], pa.list_(pa.int64())),
                            "candidates": pa.array([candidates[first:last + 1]], pa.list_(pa.int64())), "cells": pa.array([cells], pa.binary())})


def pair_tiles(rows: DataFrame, shelves: int, group: str = "user_id", block_rows: int = 4096) -> DataFrame:
    """``(shelf, rated, candidates, cells)``: the counts of :func:`pair_counts` in both orders, packed.

    All items are dealt out as candidates over at least ``shelves`` shelves.  A row holds counts
    of some ``rated`` items with some ``candidates`` of one shelf; ``cells`` has the places in both
    lists and the count of each pair that occurs.  That takes a few bytes a pair.
    """
    table_cells = TABLE_CELLS
    pieces, blocks = _blocks(rows, group, block_rows)
    each = math.ceil(shelves / blocks)

    def tiles(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (part.as_py() for part in key)
        for found in _cells(key, batches, table_cells):
            off = found.at_a != found.at_b if low == high else slice(None)
            for items, at, partners, to, n, block in (
                    (found.items_b, found.at_b, found.items_a, found.at_a, found.n, low),
                    (found.items_a, found.at_a[off], found.items_b, found.at_b[off], found.n[off], high)):
                to, part = np.divmod(to, each)
                order = np.argsort(part.astype(np.min_scalar_type(each)), kind="stable")
                ends = np.cumsum(np.bincount(part, minlength=each))
                for i, own in enumerate(np.split(order, ends[:-1])):
                    if len(own):
                        yield tile(block * each + i, items, partners[i::each], at[own], to[own], n[own])

    return pieces.applyInArrow(tiles, TILE_SCHEMA)
