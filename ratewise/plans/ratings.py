"""Jobs over the rating event log (``ratings``) and the catalog (``movies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import events as ev
from ratewise.operators import recommender as rec
from ratewise.operators import samples, titles
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table


def current_ratings_sql(source: str) -> str:
    """SQL of the current ratings of the events in ``source`` (a table or subquery)."""
    return f"""
SELECT user_id, item_id, score, rated_at, rating_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM {source} WHERE action IN ('rate', 'unrate') AND NOT (action = 'rate' AND score IS NULL)
) WHERE rn = 1 AND action = 'rate'
"""


CURRENT_RATINGS_SQL = current_ratings_sql("ratings")

DEDUP_RATING_EVENTS_SQL = """
SELECT DISTINCT rating_id, user_id, item_id, score, action, rated_at, ingested_at, client FROM ratings
"""

RATING_HISTORY_SQL = """
WITH e AS (
  SELECT user_id, item_id, rated_at, rating_id, action, score FROM ratings
  WHERE action IN ('rate', 'unrate') AND NOT (action = 'rate' AND score IS NULL)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id, rated_at ORDER BY rating_id DESC) = 1),
p AS (SELECT *, lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to FROM e)
SELECT user_id, item_id, rated_at AS valid_from, valid_to, score, rating_id FROM p WHERE action = 'rate'
"""

RATING_CONTEXT_SQL = f"""
WITH p AS ({RATING_HISTORY_SQL}),
     i AS (SELECT a.user_id, a.item_id, a.valid_from, count(*) AS n, avg(b.score) AS mean FROM p a JOIN p b ON b.item_id = a.item_id
           AND b.valid_from < a.valid_from AND (b.valid_to IS NULL OR b.valid_to >= a.valid_from) GROUP BY ALL),
     u AS (SELECT a.user_id, a.item_id, a.valid_from, count(*) AS n, avg(b.score) AS mean FROM p a JOIN p b ON b.user_id = a.user_id
           AND b.valid_from < a.valid_from AND (b.valid_to IS NULL OR b.valid_to >= a.valid_from) GROUP BY ALL)
SELECT user_id, item_id, valid_from AS rated_at, score, coalesce(i.n, 0) AS item_ratings, i.mean AS item_mean,
       coalesce(u.n, 0) AS user_ratings, u.mean AS user_mean
FROM p LEFT JOIN i USING (user_id, item_id, valid_from) LEFT JOIN u USING (user_id, item_id, valid_from)
"""

RATING_EVENT_CHECKS_SQL = """
WITH e AS (SELECT DISTINCT rating_id, item_id, score, action, rated_at, ingested_at FROM ratings)
SELECT rating_id, 'null_score' AS reason FROM e WHERE action = 'rate' AND score IS NULL
UNION ALL SELECT rating_id, 'score_out_of_range' FROM e
  WHERE action = 'rate' AND score IS NOT NULL AND (score < 0.5 OR score > 5.0)
UNION ALL SELECT rating_id, 'score_on_unrate' FROM e WHERE action = 'unrate' AND score IS NOT NULL
UNION ALL SELECT rating_id, 'unknown_action' FROM e WHERE action IS NULL OR action NOT IN ('rate', 'unrate')
UNION ALL SELECT rating_id, 'unknown_item' FROM e WHERE item_id NOT IN (SELECT item_id FROM movies)
UNION ALL SELECT rating_id, 'ingested_before_rated' FROM e WHERE ingested_at < rated_at
"""

LATE_RATINGS_SQL = """
SELECT DISTINCT rating_id, user_id, item_id, rated_at, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS lateness_s
FROM ratings WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000
"""

ITEM_RATING_STATS_SQL = f"""
SELECT c.item_id, m.title, count(*) AS n_ratings, avg(c.score) AS mean_score
FROM ({CURRENT_RATINGS_SQL}) c LEFT JOIN movies m USING (item_id) GROUP BY c.item_id, m.title
"""


def genres_sql(catalog: str) -> str:
    """SQL of the genres of each movie in ``catalog`` (a table or common table expression)."""
    return f"""
SELECT DISTINCT item_id, g AS genre FROM (
  SELECT item_id, unnest(string_split(genres, '|')) AS g FROM {catalog}
  WHERE genres IS NOT NULL AND genres <> '(no genres listed)') WHERE g <> ''
"""


GENRES_SQL = genres_sql("movies")

GENRE_RATING_STATS_SQL = f"""
SELECT g.genre, count(DISTINCT c.item_id) AS n_movies, count(*) AS n_ratings, avg(c.score) AS mean_score
FROM ({CURRENT_RATINGS_SQL}) c JOIN ({GENRES_SQL}) g USING (item_id) GROUP BY g.genre
"""

RATING_SAMPLE_SQL = f"""
SELECT g.genre, CAST(date_trunc('month', c.rated_at) AS DATE) AS month, count(*) OVER (PARTITION BY g.genre, month) AS n_ratings,
       c.rating_id, c.user_id, c.item_id, c.score
FROM ({CURRENT_RATINGS_SQL}) c JOIN ({GENRES_SQL}) g USING (item_id)
QUALIFY row_number() OVER (PARTITION BY g.genre, month ORDER BY md5('0:' || c.rating_id), c.rating_id) <= 100
"""

USER_GENRE_PROFILE_SQL = f"""
SELECT c.user_id, g.genre, count(*) AS n_ratings, avg(c.score) AS mean_score
FROM ({CURRENT_RATINGS_SQL}) c JOIN ({GENRES_SQL}) g USING (item_id) GROUP BY c.user_id, g.genre
"""

USER_ACTIVITY_SQL = f"""
WITH e AS (SELECT user_id, count(DISTINCT rating_id) AS events, min(rated_at) AS first_at,
                  max(rated_at) AS last_at FROM ratings GROUP BY user_id),
     c AS (SELECT user_id, count(*) AS n_current, avg(score) AS mean_score
           FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id)
SELECT e.user_id, e.events, coalesce(c.n_current, 0) AS n_current, c.mean_score, e.first_at, e.last_at
FROM e LEFT JOIN c USING (user_id)
"""

DAILY_RATING_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT rating_id, user_id, rated_at, client FROM ratings WHERE action = 'rate'),
     n AS (SELECT rating_id, user_id, CAST(timezone('UTC', rated_at) AS DATE) AS day,
                  CASE WHEN client IS NULL OR trim(client, E' \\t\\n\\r\\x0b\\x0c') = '' THEN 'unknown'
                       ELSE lower(trim(client, E' \\t\\n\\r\\x0b\\x0c')) END AS client FROM e)
SELECT day, client, count(*) AS rates, count(DISTINCT user_id) AS users FROM n GROUP BY day, client
"""

RATING_HISTOGRAM_SQL = f"""
SELECT item_id, score, count(*) AS n FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id, score
"""

DUPLICATE_TITLES_SQL = """
SELECT trim(title, E' \\t\\n\\r\\x0b\\x0c') AS title, count(DISTINCT item_id) AS n_items,
       list_sort(list(DISTINCT item_id)) AS item_ids
FROM movies GROUP BY 1 HAVING count(DISTINCT item_id) >= 2
"""

TOP_ITEMS_SQL = f"""
SELECT c.item_id, m.title, c.n_ratings, CAST(row_number() OVER (ORDER BY c.n_ratings DESC, c.item_id) AS INTEGER) AS rank
FROM (SELECT item_id, count(*) AS n_ratings FROM ({CURRENT_RATINGS_SQL}) GROUP BY item_id) c
LEFT JOIN movies m USING (item_id) QUALIFY rank <= 20
"""


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def current_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings of the event log in ``data_dir`` (not written anywhere)."""
    return ev.current_ratings(_ratings(spark, data_dir))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def rating_history(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write every rating with the period in which it held; return the table."""
    periods = ev.rating_periods(read_table(spark, data_dir, "ratings"))
    return write_table(periods, dest or scratch_dir(spark, "rating-history"))


def rating_context(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write a training table: every rating with what was known about its movie and user just before it."""
    periods = ev.rating_periods(read_table(spark, data_dir, "ratings"))
    return write_table(ev.rating_context(periods), dest or scratch_dir(spark, "rating-context"))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """New movies whose title is within two edits of one in the catalog."""
    return titles.similar_titles(read_table(spark, data_dir, "new_movies"), read_table(spark, data_dir, "movies"))


def dedup_rating_events(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write the event log with duplicate deliveries removed; return the table."""
    dest = dest or scratch_dir(spark, "rating-events")
    return write_table(ev.dedup_events(_ratings(spark, data_dir)), dest)


def current_ratings(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write (or replace) the current-ratings table; return it."""
    dest = dest or scratch_dir(spark, "current-ratings")
    return write_table(current_of(spark, data_dir), dest, mode="overwrite")


def rating_event_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (event, broken rule) of the event log."""
    return ev.event_checks(_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


def late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived more than a day after the user acted."""
    return ev.late_events(_ratings(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: title, current ratings and mean current score."""
    return ev.item_rating_stats(current_of(spark, data_dir), read_table(spark, data_dir, "movies"))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated movies, current ratings and mean score."""
    return ev.genre_rating_stats(current_of(spark, data_dir), read_table(spark, data_dir, "movies"))


def rating_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of 100 current ratings for each genre and month."""
    return samples.rating_sample(current_of(spark, data_dir), read_table(spark, data_dir, "movies"))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: current ratings and mean score."""
    return ev.user_genre_profile(current_of(spark, data_dir), read_table(spark, data_dir, "movies"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, current ratings, mean score, first and last activity."""
    ratings = _ratings(spark, data_dir)
    return ev.user_activity(ratings, ev.current_ratings(ratings))


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rate events and raters per UTC day and normalised client."""
    return ev.daily_rating_counts(_ratings(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current ratings per movie and exact score."""
    return ev.rating_histogram(current_of(spark, data_dir))


def distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users with a rate event, per movie."""
    return ev.distinct_raters_approx(_ratings(spark, data_dir))


def score_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median current score per movie."""
    return ev.score_median_approx(current_of(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by more than one movie id (trimmed), with the ids."""
    return ev.duplicate_titles(read_table(spark, data_dir, "movies"))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 movies with the most current ratings, with titles."""
    return rec.top_items(current_of(spark, data_dir), read_table(spark, data_dir, "movies"))
