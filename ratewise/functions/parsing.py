"""Column expressions for the delimited text formats of the rating service.

All of them are built from Spark built-ins, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer field: optional surrounding white space, optional sign, ASCII digits.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A decimal field: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN, Infinity and type suffixes do not match.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c, sep_regex: str) -> Column:
    """Split text at every match of ``sep_regex`` and drop trailing empty parts.

    This is the rule of the line-oriented text formats: ``"a,,b,,"`` gives
    ``["a", "", "b"]``, and a value made only of separators, or the empty string,
    gives no parts at all.  NULL stays NULL.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, rf"(?:{sep_regex})+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, sep_regex, -1))


def strict_long(c) -> Column:
    """Parse an integer field; NULL unless it is ASCII digits that fit 64 bits."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def strict_double(c) -> Column:
    """Parse a finite decimal field; NULL for NaN, Infinity, words or overflow."""
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))
    return F.when(F.abs(value) <= F.lit(1.7976931348623157e308), value)


def render_double(c) -> Column:
    """Render a double as the shortest decimal that reads back to it.

    At least one fractional digit is kept: 5 gives ``5.0``, 4.5 gives ``4.5``.
    Values that Spark would write in scientific notation are written out by moving the
    decimal point in their text, so no digit is lost and no value is out of range.
    """
    c = _col(c)
    plain = c.cast("string")
    # Some doubles are printed with more digits than they need.
    # Rounding starts from the printed digits and may go up where the double lies below, so the lower neighbour is tried too.
    fifteen, sixteen, longest = (F.format_string(f"%.{digits - 1}E", c) for digits in (15, 16, 17))
    fewer = [fifteen, sixteen, F.regexp_replace(longest, "[0-9]E", "E"), longest]
    shorter = F.coalesce(*[F.when(text.try_cast("double") == c, text) for text in fewer], plain)
    plain = F.when(F.length(plain) > 16, shorter).otherwise(plain)
    parts = r"^(-?)([0-9])\.([0-9]+)E([+-]?[0-9]+)$"
    sign, power = F.regexp_extract(plain, parts, 1), F.regexp_extract(plain, parts, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(plain, parts, 2), F.regexp_replace(F.regexp_extract(plain, parts, 3), "0+$", ""))
    fraction = F.substr(digits, power + 2)
    large = F.concat(sign, F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~plain.contains("E"), plain).when(power >= 0, large).otherwise(small)


def fail_unless(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Fail the job on the first row where ``ok`` is false, naming it with ``message``.

    ``ok`` and ``message`` are evaluated once per row through
    :func:`computed_once`, and the check is a filter on them, so it always runs
    (a filter is never pruned) without re-running the parsing it inspects.
    """
    flagged = computed_once(df, _ok=ok, _why=message)
    checked = flagged.filter(F.when(F.col("_ok"), F.lit(True)).otherwise(F.raise_error(F.col("_why"))))
    return checked.drop("_ok", "_why")


def computed_once(df: DataFrame, **named: Column) -> DataFrame:
    """Add the named columns, evaluated exactly once per row even under filters.

    Catalyst pushes a filter below plain projections by inlining the projected
    expressions into it, so a filter on a parsed value would parse every row again.
    Values produced by a generator are different: a filter on them stays above the
    generator.  The columns are therefore produced by a one-row ``inline``.
    """
    packed = F.struct(*[c.alias(name) for name, c in named.items()])
    return df.select("*", F.inline(F.array(packed)))
