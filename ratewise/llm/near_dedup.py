"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

Two texts are linked when their 64-bit fingerprints differ in at most two bits.  Candidate
pairs come from keys that such fingerprints must share:

* A fingerprint is cut into three segments.  Two wrong bits leave one segment intact, and
  the segment after it then differs in at most two bits.
* That next segment is read as a 23-bit word of the binary Golay code, in which every word
  lies within three bits of exactly one codeword.  A segment and all its one-bit neighbours
  decode to at most six codewords.  Two segments that differ in at most two bits have a
  common neighbour, hence a common codeword.

The keys are (which segment is intact, its bits, one codeword index of the next segment).
Fingerprints that share a key are joined and their distance is verified.  Keys shared by
very many fingerprints are not joined with themselves: their fingerprints are grouped by
common one-bit neighbours instead, which finds the same links, as any two members of such a
group differ in at most two bits and no group has more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.rows import free_name, keep_rows, stored, text_digest, whole_text
from ratewise.operators.graph import connected_components
from ratewise.session import ensure_checkpoint_dir

MAX_DISTANCE = 2
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code of length 23.
GOLAY_GENERATOR = 0b110001110101


def simhash(text: str, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint of the text's word shingles.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set if it is set
    in over half of the shingles' hashes, repeats included.  A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), 100_000):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[k:k + 100_000], ends[k:k + 100_000])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(shingle: int, text_column: str = "text") -> Column:
    """Column expression: SimHash of each whole text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return printed(whole_text(text_column))


def _hex(column: str) -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0").alias(column)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


def _error_table() -> np.ndarray:
    """The unique error of at most three bits behind each of the 2,048 remainders."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndromes(errors)] = errors
    return table


_ERRORS = _error_table()
_HIGH, _LOW = _syndromes(np.arange(4096) << 11), np.arange(2048)


def codewords_nearby(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the sorted codeword indices of it and its one-bit neighbours.

    Repeats within a row are -1.
    """
    around = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    index = (around ^ _ERRORS[_HIGH[around >> 11] ^ _LOW[around & 2047]]) >> 11
    index.sort(axis=1)
    index[:, 1:][index[:, 1:] == index[:, :-1]] = -1
    return index


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = batch.column(0).to_numpy()
        prints = signed.view(np.uint64)
        parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
        for k in range(3):
            index = codewords_nearby(parts[(k + 1) % 3])
            row, column = np.nonzero(index >= 0)
            key = (k << 34) | (parts[k][row] << 12) | index[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(signed[row]), pa.array(key)], ["fingerprint", "key"])


def near_links(prints: DataFrame, crowded: int = 64) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints within two bits of each other.

    ``prints`` has the column ``fingerprint``, each value once.  Up to ``crowded``
    fingerprints with a common key are compared pair by pair.  Larger buckets give links
    to the smallest member of each common neighbour's group.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    keyed = prints.select("fingerprint").mapInArrow(_keys, "fingerprint long, key long").checkpoint()
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = keyed.join(sizes, "key").checkpoint()

    usual = shared.filter(F.col("size") <= crowded)
    left, right = (usual.select("key", F.col("fingerprint").alias(c)) for c in ("src", "dst"))
    verified = (left.join(right, "key").filter(
        (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_DISTANCE))
        .select("src", "dst"))

    flips = F.array(*[F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)]])
    around = (shared.filter(F.col("size") > crowded).select("fingerprint").distinct()
              .select("fingerprint", F.explode(flips).alias("flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre")))
    grouped = (around.groupBy("centre").agg(F.collect_list("fingerprint").alias("members"))  # at most 65
               .filter(F.size("members") > 1)
               .select(F.array_min("members").alias("src"), F.explode("members").alias("dst")).filter("src != dst"))
    return verified.union(grouped).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``id_column, fingerprint, component_id, component, text_sha256`` of every row of ``docs``.

    Documents belong to one component when a chain of links joins them; ``component_id`` is
    the component's smallest id and ``component`` one of its fingerprints.  A null text is an empty one, and texts without words are
    linked like any others.  Null ids are never the smallest unless a component has no other.
    The code guarantees all links up to two bits, so a larger ``max_distance`` is refused,
    and only 2 is offered.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError(f"links are found at exactly {MAX_DISTANCE} or fewer differing bits")
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), text_digest(text_column).alias("text_sha256"),
                       fingerprint(shingle, text_column).alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_links(prints).checkpoint()
    linked = connected_components(
        links.select(F.col("src").alias("node")).union(links.select("dst")), links).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id", "component")
    return rows.join(stored(named, "near-groups"), "fingerprint").select(
        F.col("doc_id").alias(id_column), _hex("fingerprint"), "component_id", _hex("component"), "text_sha256")


def with_component(docs: DataFrame, name: str = "component", shingle: int = 3, max_distance: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with its component as column ``name``, which is null for null and empty texts."""
    row, digest = free_name(docs, "row_id"), free_name(docs, "row_digest")
    groups = near_duplicates(docs, shingle, max_distance, id_column, text_column).select(
        F.col(id_column).alias(row), F.col("text_sha256").alias(digest), F.col("component").alias(name)).distinct()
    # With the id in the key, the copies of one text spread over all partitions.
    same = F.col(id_column).eqNullSafe(F.col(row)) & (text_digest(text_column) == F.col(digest))
    return (docs.join(stored(groups, "row-groups"), same).drop(row, digest)
            .withColumn(name, F.when(whole_text(text_column) != "", F.col(name))))


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each component: the one with the smallest id, all columns unchanged."""
    groups = near_duplicates(docs, shingle, max_distance, id_column, text_column)
    first = F.struct(F.col(id_column).isNull(), F.col(id_column).alias(id_column), "text_sha256")
    kept = groups.groupBy("component").agg(F.min(first).alias("first")).select("first.*")
    return keep_rows(docs, kept, id_column, text_column)
