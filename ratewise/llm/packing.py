"""Best-fit packing of documents into training windows that mix sources and repeat nothing.

A window holds at most ``capacity`` characters and never two documents of one source or of
one cluster of duplicates.  Open windows are kept in order of their free room, each with a
bitmap of its sources and one of its clusters.  A document starts at the first window with
enough room and moves on to the next larger ones until the bitmaps allow it, so it lands in
the tightest compatible window; if there is none, it opens a new one.

Documents are dealt over the tasks by id and text, so that every task gets a mix of sources
however the table is stored, and each task packs its own.  A source with a large share of all
documents is spread like the others, and a lost task is simply repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.rows import whole_text


class OpenWindows:
    """Windows with free room, in ascending order of it."""

    def __init__(self, capacity: int):
        self.capacity, self.size, self.opened = capacity, 0, 0
        self.room, self.windows = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.sources, self.clusters = np.zeros(1024, np.uint64), np.zeros(1024, np.uint64)

    def _columns(self) -> tuple[np.ndarray, ...]:
        return self.room, self.windows, self.sources, self.clusters

    def _tightest(self, length: int, source: np.uint64, cluster: np.uint64) -> int:
        """Position of the tightest compatible window, or the number of windows."""
        at = int(np.searchsorted(self.room[:self.size], length))
        step = 64
        while at < self.size:
            part = slice(at, min(at + step, self.size))
            free = ((self.sources[part] & source) | (self.clusters[part] & cluster)) == 0
            first = int(free.argmax())
            if free[first]:
                return at + first
            at, step = part.stop, step * 2
        return self.size

    def place(self, length: int, source: np.uint64 = np.uint64(0), cluster: np.uint64 = np.uint64(0)) -> tuple[int, int]:
        """Put a document of ``length`` characters into a window: the window's number, the position in it.

        ``source`` and ``cluster`` are bitmaps; zero conflicts with nothing.
        """
        at = self._tightest(length, source, cluster)
        if at < self.size:
            room, window = int(self.room[at]), int(self.windows[at])
            source, cluster = source | self.sources[at], cluster | self.clusters[at]
        else:
            room, window = self.capacity, self.opened
            self.opened += 1
            if self.size == len(self.room):
                self.room, self.windows, self.sources, self.clusters = (
                    np.concatenate([c, np.zeros_like(c)]) for c in self._columns())
            self.size += 1
        left = room - length
        if left:
            to = int(np.searchsorted(self.room[:at], left))
            for column, value in zip(self._columns(), (left, window, source, cluster)):
                column[to + 1:at + 1] = column[to:at]
                column[to] = value
        else:
            for column in self._columns():
                column[at:self.size - 1] = column[at + 1:self.size]
            self.size -= 1
        return window, self.capacity - room


def pack_windows(docs: DataFrame, capacity: int = 8192, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source", cluster_column: str | None = None) -> DataFrame:
    """``window_id, offset, doc_id, source, start, n_chars, text``: every document's place.

    A document longer than a window fills whole windows from its ``start`` on; its last
    piece is packed like a short document.  ``cluster_column`` names the duplicates a
    document belongs to; without it, equal texts are duplicates.  Null sources and null
    clusters conflict with nothing.  Null and empty texts get one row and take no room.
    Up to 64 sources of a partition have bits of their own; further ones share them, as all
    clusters do, which can only keep more documents apart.
    """
    cluster = F.xxhash64(cluster_column or text_column)
    known = F.col(cluster_column).isNotNull() if cluster_column else whole_text(text_column) != ""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                       whole_text(text_column).alias("text"), F.when(known, cluster).alias("cluster")).repartition("doc_id", "text")
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, bits = OpenWindows(capacity), {None: np.uint64(0)}
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts, sources, clusters = (batch.column(k).to_pylist() for k in (2, 1, 3))
            places = []
            # Long last pieces first: short ones fill what they leave.
            for k in sorted(range(len(texts)), key=lambda k: -(len(texts[k]) % capacity)):
                source = bits.setdefault(sources[k] if texts[k] else None, np.uint64(1 << len(bits) % 64))
                cluster = np.uint64(0 if clusters[k] is None else 1 << clusters[k] % 64)
                for start in range(0, max(len(texts[k]), 1), capacity):
                    piece = texts[k][start:start + capacity]
                    places.append((k, start, piece, *windows.place(len(piece), source, cluster)))
            row, start, piece, window, offset = zip(*places) if places else ((),) * 5
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + w for w in window], pa.int64()), pa.array(offset, pa.int64()), batch.column(0).take(row),
                 batch.column(1).take(row), pa.array(start, pa.int64()), pa.array(map(len, piece), pa.int64()),
                 pa.array(piece, pa.string())],
                ["window_id", "offset", "doc_id", "source", "start", "n_chars", "text"])

    return rows.mapInArrow(packed, f"window_id long, offset long, doc_id {types['doc_id']}, source {types['source']}, "
                                   "start long, n_chars long, text string")
