"""Word-count jobs over the ``text_lines`` table and over folders of text files.

Every function named after a job takes ``(spark, data_dir)`` and reads the tables
it needs from ``data_dir``; the ``*_SQL`` constants state the same results in SQL
over the same tables and are used to test the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import sketches
from ratewise.operators import text as ops
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table
from ratewise.sources.text_files import read_lines, write_kv_text

# Tokens of every line in SQL: trailing spaces dropped, split at single spaces,
# a non-empty all-space line has none.
TOKENS_SQL = """
SELECT line_id, file_name, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                 ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM text_lines
"""

TOKENIZE_SQL = f"SELECT line_id, word FROM ({TOKENS_SQL})"

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"

SORT_BY_KEY_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY encode(word)) AS pos
FROM ({WORD_COUNT_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, encode(word)) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 100
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY file_name, word
"""

WORD_FILE_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_name) AS files, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word
"""


FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT * FROM ({WORD_COUNT_BY_FILE_SQL}) WHERE word <> ''),
     f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
     n AS (SELECT count(DISTINCT file_name) AS n FROM text_lines)
SELECT file_name, word, cnt, cnt * ln(n / files) AS weight,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(ln(cnt * ln(n / files)), 9) DESC, encode(word)) AS INTEGER) AS rank
FROM c JOIN f USING (word), n WHERE files < n QUALIFY rank <= 10
"""


def text_tokens(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Token rows of the ``text_lines`` table, with the ``keep`` columns."""
    lines = read_table(spark, data_dir, "text_lines")
    return ops.tokenize(lines, "line", keep=keep)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with the id of its line."""
    return text_tokens(spark, data_dir, ["line_id"])


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    return ops.word_count(text_tokens(spark, data_dir))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with their position in UTF-8 byte order of the word."""
    return ops.sort_by_key(word_count(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ranked."""
    return ops.top_words(word_count(spark, data_dir), k)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per source file."""
    return ops.word_count_by_file(text_tokens(spark, data_dir, ["file_name"]))


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: number of files containing it and its total count."""
    return ops.word_file_frequency(text_tokens(spark, data_dir, ["file_name"]))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return ops.distinct_words_approx(text_tokens(spark, data_dir))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter tokens (at least 0.1% of all tokens) with their counts."""
    return sketches.frequent_items(text_tokens(spark, data_dir), "word", support=0.001, est_col="est_cnt")


def count_words_in_files(spark: SparkSession, input_folder: str, output_folder: str,
                         mode: str = "errorifexists") -> DataFrame:
    """The word-count program: text files in, sorted ``word<TAB>count`` text out.

    Reads every file under ``input_folder``, counts tokens, and writes one line per
    word in ascending UTF-8 byte order across part files.  By default it fails
    without writing when ``output_folder`` exists.  Returns the written lines read
    back and typed as ``(word, cnt)``.
    """
    lines = read_lines(spark, input_folder)
    counts = ops.word_count(ops.tokenize(lines, "line"))
    write_kv_text(counts, output_folder, "word", "cnt", mode=mode)
    return read_word_counts(spark, output_folder)


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Type ``word<TAB>count`` lines; the word is everything before the last tab."""
    raw = spark.read.text(folder)
    return raw.select(F.regexp_extract("value", r"(?s)^(.*)\t(-?[0-9]+)\z", 1).alias("word"),
                      F.regexp_extract("value", r"(?s)^(.*)\t(-?[0-9]+)\z", 2).cast("bigint").alias("cnt"))


def word_count_of_folder(spark: SparkSession, input_folder: str) -> DataFrame:
    """Run the word-count program on a folder into a fresh output folder."""
    return count_words_in_files(spark, input_folder, scratch_dir(spark, "word-count"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best tell each file from the others."""
    counts = ops.word_count_by_file(text_tokens(spark, data_dir, ["file_name"]).filter("word != ''"))
    n_files = read_table(spark, data_dir, "text_lines").agg(F.count_distinct("file_name").alias("n_files"))
    return ops.file_keywords(counts, n_files)
