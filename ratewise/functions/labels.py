"""Normalisation of free-text labels such as client platforms and host names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalise_label(c) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(trim_space(c))


def normalise_client(c) -> Column:
    """Client platform: trimmed, lower-cased, ``unknown`` when missing or empty."""
    label = normalise_label(c)
    return F.when(label.isNull() | (label == ""), F.lit("unknown")).otherwise(label)
