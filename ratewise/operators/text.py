"""Word counting over lines of text.

Tokens follow ``ratewise.functions.tokens``: split at single spaces after the
trailing ones are dropped, nothing normalised.  Counting is an ``explode``
followed by a hash aggregate with map-side partial counts, so even a word that
makes up a large share of all tokens is combined inside each scan task before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.tokens import line_tokens, physical_lines
from ratewise.operators.ordering import attach_totals, top_k, top_k_per_group, with_positions


def _tokens_of(c):
    lines = physical_lines(c)
    multi = F.flatten(F.transform(lines, line_tokens))
    return F.when(c.rlike("[\r\n]"), multi).otherwise(line_tokens(c))


def tokenize(lines: DataFrame, text_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``.

    A value holding line breaks is first split into its lines.
    """
    keep = list(keep or [])
    return lines.select(*keep, F.explode(_tokens_of(F.col(text_col))).alias("word"))


def word_count(tokens: DataFrame) -> DataFrame:
    """``(word, cnt)``: occurrences of each distinct token."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_by_file(tokens: DataFrame) -> DataFrame:
    """``(file_name, word, cnt)``: occurrences of each token in each file."""
    return tokens.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_file_frequency(tokens: DataFrame) -> DataFrame:
    """``(word, files, cnt)``: files containing each token and its total count.

    Two aggregations, each with partial counts: per (word, file), then per word.
    """
    per_file = word_count_by_file(tokens)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt"))


def sort_by_key(counts: DataFrame) -> DataFrame:
    """Word counts with ``pos``: 1-based position in UTF-8 byte order of the word."""
    return with_positions(counts, ["word"], "pos").select("word", "cnt", "pos")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word bytes ascending, ranked 1..k."""
    return top_k(counts, k, [F.desc("cnt"), F.asc("word")], "rank").select("word", "cnt", "rank")


def file_keywords(counts: DataFrame, n_files: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that best tell it from the others.

    ``counts`` has ``file_name, word, cnt`` and ``n_files`` one row.  A word weighs its
    count times the logarithm of all files over the files that hold it, so words of every
    file never appear.  Weights that differ by less than about one part in 10^9
    are tied; ties go to the lower word.
    """
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weighed = (attach_totals(counts.join(files, "word"), n_files).filter(F.col("files") < F.col("n_files"))
               .select("file_name", "word", "cnt", (F.col("cnt") * F.ln(F.col("n_files") / F.col("files"))).alias("weight")))
    return top_k_per_group(weighed, ["file_name"], k, [F.round(F.ln("weight"), 9).desc(), F.col("word")])


def distinct_words_approx(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (one row)."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def merge_counts(stored: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Add batch counts into stored counts: matching words add, new words insert."""
    return (stored.select("word", "cnt").unionByName(batch_counts.select("word", "cnt"))
            .groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt")))
