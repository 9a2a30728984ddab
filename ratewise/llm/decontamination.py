"""Search for passages of benchmark items inside documents, by a prefix-filtered join.

An item's windows are its runs of ``window`` consecutive words; an item with fewer words is
one window.  A window is a sequence of word shingles, and a text can only contain it if it
contains the window's rarest shingle.  So only that shingle is joined with the texts; its
position fixes where the window would start, and starts outside the text are dropped.  What
is left is verified shingle by shingle.

Everything runs as DataFrame expressions.  The texts are read twice: for the places of
benchmark shingles, and for the result's word counts.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.rows import free_name, stored, text_digest, whole_text
from ratewise.session import ensure_checkpoint_dir

#: Between words: all ASCII characters but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 3


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _lower_words(text: Column) -> Column:
    return _words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _shingles(words: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on; null if there are fewer words."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])))


def benchmark_windows(benchmark: DataFrame, window: int, item_column: str = "item_id",
                      text_column: str = "text") -> DataFrame:
    """``item_id, window, n_words, shingles`` of every window; ``window`` identifies its words."""
    items = benchmark.select(F.col(item_column).alias("item_id"), _lower_words(whole_text(text_column)).alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("n_words", F.least(F.size("words"), F.lit(window)))
    parts = items.select("item_id", "n_words", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("n_words") + 1),
        lambda i: F.slice("words", i, F.col("n_words")))).alias("part"))
    shingles = F.coalesce(*[_shingles(F.col("part"), size) for size in range(SHINGLE, 0, -1)])
    return parts.select("item_id", F.xxhash64("part").alias("window"), "n_words", shingles.alias("shingles"))


def found_windows(docs: DataFrame, windows: DataFrame, text_column: str = "text", max_broadcast: int = 1_000_000) -> DataFrame:
    """``text_sha256, start, n_words, window``: where which of :func:`benchmark_windows` occur in which texts.

    ``start`` counts words from 0.  Equal texts are searched as one.  What is joined with the
    texts has a row of a few numbers for each shingle of each window; it is broadcast up to
    ``max_broadcast`` rows and joined by shuffling beyond.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = windows.dropDuplicates(["window"]).select(
        "window", "n_words", F.size("shingles").alias("n_shingles"), F.posexplode("shingles").alias("offset", "shingle")).checkpoint()
    wanted = parts.select("shingle").distinct().checkpoint()
    bounded = F.broadcast if parts.count() <= max_broadcast else lambda df: df

    lengths = [r[0] for r in windows.select(F.least("n_words", F.lit(SHINGLE))).distinct().collect()]  # 1 to 3
    texts = docs.select(text_digest(text_column).alias("text_sha256"), _lower_words(whole_text(text_column)).alias("words"))
    places = [texts.select("text_sha256", F.size("words").alias("text_words"),
                           F.posexplode(_shingles(F.col("words"), size)).alias("position", "shingle"))
              for size in lengths or [SHINGLE]]
    found = (reduce(DataFrame.union, places).join(bounded(wanted), "shingle")
             .groupBy("text_sha256", "position", "shingle")
             .agg(F.first("text_words").alias("text_words"), F.count(F.lit(1)).alias("copies")).checkpoint())

    rarity = found.groupBy("shingle").agg(F.sum("copies").alias("uses"))
    rarest = (parts.join(rarity, "shingle").groupBy("window", "n_words", "n_shingles")
              .agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("uses", "offset", "shingle")).alias("rarest"))
              .filter("present = n_shingles").select("window", "n_words", "rarest.offset", "rarest.shingle"))
    candidates = (found.join(bounded(rarest), "shingle")
                  .withColumn("start", F.col("position") - F.col("offset"))
                  .filter("start >= 0 AND start + n_words <= text_words").select("text_sha256", "start", "window"))
    verified = (candidates.join(bounded(parts), "window")
                .withColumn("position", F.col("start") + F.col("offset"))
                .join(found.select("text_sha256", "position", "shingle"), ["text_sha256", "position", "shingle"])
                .groupBy("text_sha256", "start", "window", "n_words", "n_shingles").count()
                .filter("count = n_shingles"))
    return verified.select("text_sha256", "start", "n_words", "window")


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                 max_broadcast: int = 1_000_000) -> DataFrame:
    """``text_sha256, start, n_words, item_id``: where windows of which items occur in which texts."""
    ensure_checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, window).checkpoint()
    found = found_windows(docs, windows, text_column, max_broadcast)
    return found.join(windows.select("window", "item_id").distinct(), "window").drop("window")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id_column, n_words, n_hit, n_items, items_sha256, contaminated`` of every row of ``docs``.

    A word is hit if it lies in any occurrence of a window.  Null and empty texts have no
    words, items without words have no windows, and items without an id count as hits but
    not as items.  An empty benchmark leaves every document clean.
    """
    hits = find_windows(docs, benchmark, window, text_column).checkpoint()
    words = (hits.select("text_sha256", F.explode(F.expr("sequence(start, start + n_words - 1)")).alias("position"))
             .distinct().groupBy("text_sha256").agg(F.count(F.lit(1)).alias("n_hit")))
    items = hits.groupBy("text_sha256").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = docs.select(F.col(id_column).alias("doc_id"), text_digest(text_column).alias("text_sha256"),
                       F.size(_words(whole_text(text_column))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(stored(words.join(items, "text_sha256"), "contaminated-texts"), "text_sha256", "left").select(
        F.col("doc_id").alias(id_column), "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no window of any benchmark item, all columns unchanged."""
    digest = free_name(docs, "text_digest")
    ensure_checkpoint_dir(docs.sparkSession)
    found = found_windows(docs, benchmark_windows(benchmark, window).checkpoint(), text_column)
    # Few texts are found as a rule.  Once stored, Spark knows how many and need not shuffle the others.
    listed = stored(found.select(F.col("text_sha256").alias(digest)).distinct(), "contaminated-texts")
    return docs.withColumn(digest, text_digest(text_column)).join(listed, digest, "left_anti").drop(digest)
