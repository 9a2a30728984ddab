"""Fill-in-the-middle examples: a text is cut in three, and its middle is moved to the end.

A model trained on such texts learns to fill a gap from both sides.  Texts are cut as UTF-8
bytes.  What a byte position is in characters follows from a sparse index that holds only
the multibyte characters, with their position and the bytes they take beyond the first; the
spans of ASCII between them need no entry.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.llm.rows import whole_text

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
UNITS = ("words", "characters")


class CharacterIndex:
    """Converts positions in a UTF-8 text between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, position: int) -> int:
        return int(position - self.excess[np.searchsorted(self.bytes, position)])

    def to_bytes(self, position: int) -> int:
        return int(position + self.excess[np.searchsorted(self.characters, position)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions after each word with the ASCII white space before it; white space at the end is one more word."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def _rearranged(text: str, draws: tuple[int, int, int, int], share: int, suffix_first: int, unit: str,
                markers: tuple[str, str, str]) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text; ``draws`` are four random numbers."""
    whole = text.encode("utf-8", "replace")
    data = np.frombuffer(whole, np.uint8)
    index = CharacterIndex(data)
    ends = word_ends(data) if unit == "words" else None
    n = index.to_characters(len(data)) if ends is None else len(ends)
    if not text or draws[2] % 100 >= share or any(m in text for m in markers):
        return n, "plain", None, None, whole
    units = sorted(d % (n + 1) for d in draws[:2])
    first, second = (index.to_bytes(u) if ends is None else int(ends[u - 1]) if u else 0 for u in units)
    prefix, middle, suffix = whole[:first], whole[first:second], whole[second:]
    before, after, gap = (m.encode() for m in markers)
    at = index.to_characters(first)
    sizes = at, index.to_characters(second) - at
    if draws[3] % 100 < suffix_first:
        return n, "spm", *sizes, b"".join((after, suffix, before, prefix, gap, middle))
    return n, "psm", *sizes, b"".join((before, prefix, after, suffix, gap, middle))


def check_markers(markers: tuple[str, str, str]) -> None:
    """Refuse markers that could be read at a wrong place in an output."""
    for a in markers:
        for b in markers:
            if not a or (a != b and a in b) or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
                raise ValueError(f"markers must not be empty or overlap: {a!r}, {b!r}")
    if len(set(markers)) < 3:
        raise ValueError("markers must differ")


def fill_in_middle(key_column: str = "doc_id", text_column: str = "text", share: int = 50, suffix_first: int = 80,
                   seed: int = 42, unit: str = "words", markers: tuple[str, str, str] = MARKERS) -> Column:
    """Column expression: struct ``n, form, prefix_chars, middle_chars, output`` of each whole text.

    ``share`` percent of the texts are rearranged, of which ``suffix_first`` percent have
    the suffix first (form ``spm``) and the others the prefix (``psm``).  All draws follow from ``seed`` and the key, so
    a repeated task gives the same output; rows with equal keys, or with null keys, draw
    alike.  Both cuts lie between units, of which a text has ``n``: words with the white
    space before them, or characters.  Form ``plain`` leaves the text unchanged and has
    no sizes; empty and null texts and those that contain a marker always have it.
    """
    check_markers(markers)
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearranged(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        rows = [_rearranged(t.as_py(), draw, share, suffix_first, unit, markers)
                for t, *draw in zip(texts, *(x.to_pylist() for x in (a, b, c, d)))]
        n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
             pa.array(output, pa.binary()).cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return rearranged(whole_text(text_column), *draws)


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """Column expression: the text that :func:`fill_in_middle` turned into ``output``."""
    check_markers(markers)
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    first, second, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
