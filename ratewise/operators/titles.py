"""Search for movie titles that differ in a few characters only.

Two titles within ``k`` edits have an identical part: cut one into ``k + 1`` pieces, and the
edits leave at least one piece whole, shifted by at most ``k`` characters.  So every catalog
title is keyed by its pieces and every new title by the pieces it could share, titles that
share a key are compared, and no title is compared with the whole catalog.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.labels import trim_space


def comparable(title: Column) -> Column:
    """The title without surrounding white space, A-Z in lower case."""
    return F.translate(trim_space(title), string.ascii_uppercase, string.ascii_lowercase)


def _piece_start(length: Column, piece: int, pieces: int) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def _keys(text: Column, length: Column, max_edits: int, shifts: range) -> list[Column]:
    """Keys (length, piece number, piece) of a title of ``length``, at all ``shifts`` in ``text``."""
    pieces, keys = max_edits + 1, []
    for piece in range(pieces):
        start, end = _piece_start(length, piece, pieces), _piece_start(length, piece + 1, pieces)
        keys += [F.when((start + s >= 0) & (end + s <= F.length(text)) & (length >= 0), F.struct(
            length.alias("length"), F.lit(piece).alias("piece"), F.substring(text, start + s + 1, end - start).alias("part"))) for s in shifts]
    return keys


def similar_titles(new: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """``item_id, title, similar_item_id, similar_title, edits`` of new movies whose title nearly exists.

    ``edits`` is the number of characters to insert, delete or replace, up to ``max_edits``,
    after :func:`comparable`.  Equal titles are compared once, whoever bears them.
    """
    ours, theirs = (movies.select("item_id", "title", comparable(F.col("title")).alias("text")) for movies in (new, catalog))
    text = F.col("text")
    wanted = ours.select("text").distinct().select("text", F.inline(F.array_compact(F.array_distinct(F.array(
        *[key for d in range(-max_edits, max_edits + 1)
          for key in _keys(text, F.length(text) + d, max_edits, range(-max_edits, max_edits + 1))])))))
    held = theirs.select(text.alias("similar")).distinct().select("similar", F.inline(F.array(
        *_keys(F.col("similar"), F.length("similar"), max_edits, range(1)))))
    pairs = (wanted.join(held, ["length", "piece", "part"]).select("text", "similar").distinct()
             .withColumn("edits", F.levenshtein("text", "similar", max_edits)).filter("edits >= 0"))
    found = theirs.select(F.col("item_id").alias("similar_item_id"), F.col("title").alias("similar_title"), text.alias("similar"))
    return (ours.join(pairs, "text").join(found, "similar").filter("item_id != similar_item_id")
            .select("item_id", "title", "similar_item_id", "similar_title", F.col("edits").cast("int").alias("edits")))
