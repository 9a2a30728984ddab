"""Item-based recommendation jobs over the rating event log.

Co-occurrence always counts every user's current ratings; the ``target_users``
table only selects whose scores are computed, and it is applied to the rating side
before the scoring join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import events as ev
from ratewise.operators import recommender as rec
from ratewise.operators import diversity, fallbacks
from ratewise.operators.blocked import scores_from_ratings
from ratewise.operators.pairs import pair_counts, top_partners
from ratewise.operators.sequences import frequent_sequences
from ratewise.plans.ratings import CURRENT_RATINGS_SQL, genres_sql, write_table
from ratewise.session import scratch_dir
from ratewise.sources.tables import read_table

USER_VECTORS_SQL = f"""
SELECT user_id, list({{'item_id': item_id, 'score': score}} ORDER BY item_id) AS prefs
FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id
"""

ITEM_PAIRS_SQL = f"""
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b
FROM ({CURRENT_RATINGS_SQL}) a JOIN ({CURRENT_RATINGS_SQL}) b USING (user_id)
"""

COOCCURRENCE_SQL = f"""
SELECT item_a, item_b, count(*) AS cnt FROM ({ITEM_PAIRS_SQL}) GROUP BY item_a, item_b
"""

PARTIAL_SCORES_SQL = f"""
WITH c AS ({COOCCURRENCE_SQL}),
     r AS (SELECT * FROM ({CURRENT_RATINGS_SQL}) WHERE user_id IN (SELECT user_id FROM target_users))
SELECT r.user_id, c.item_a AS item_id, r.item_id AS via_item_id, c.cnt * r.score AS partial_score
FROM r JOIN c ON c.item_b = r.item_id
"""

RECOMMENDATION_SCORES_SQL = f"""
SELECT user_id, item_id, sum(partial_score) AS rec_score FROM ({PARTIAL_SCORES_SQL}) GROUP BY user_id, item_id
"""

RECOMMEND_SQL = f"""
SELECT user_id, item_id, rec_score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY rec_score DESC, item_id) AS INTEGER) AS rec_rank
FROM ({RECOMMENDATION_SCORES_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_RATINGS_SQL}) c WHERE c.user_id = s.user_id AND c.item_id = s.item_id)
QUALIFY rec_rank <= 10
"""

RECOMMEND_ALL_USERS_SQL = f"""
WITH c AS ({COOCCURRENCE_SQL}), r AS ({CURRENT_RATINGS_SQL}),
     s AS (SELECT r.user_id, c.item_a AS item_id, sum(c.cnt * r.score) AS rec_score
           FROM r JOIN c ON c.item_b = r.item_id GROUP BY 1, 2)
SELECT user_id, item_id, rec_score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY rec_score DESC, item_id) AS INTEGER) AS rec_rank
FROM s WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
QUALIFY rec_rank <= 10
"""

RECOMMENDATION_EXPLANATIONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({PARTIAL_SCORES_SQL}))
SELECT r.user_id, r.item_id, r.rec_rank, p.via_item_id, m.title AS via_title, p.partial_score AS contribution,
       CAST(row_number() OVER (PARTITION BY r.user_id, r.item_id ORDER BY p.partial_score DESC, p.via_item_id) AS INTEGER) AS reason_rank
FROM ({RECOMMEND_SQL}) r JOIN p USING (user_id, item_id) LEFT JOIN movies m ON m.item_id = p.via_item_id
WHERE p.partial_score > 0 QUALIFY reason_rank <= 3
"""

CAMPAIGN_LISTS_SQL = f"""
WITH c AS ({CURRENT_RATINGS_SQL}), p AS ({RECOMMEND_SQL}), n AS (SELECT item_id, count(*) AS n FROM c GROUP BY item_id),
     a AS (SELECT user_id, item_id, 'personal' AS source, rec_rank AS place FROM p
           UNION ALL
           SELECT u.user_id, n.item_id, 'popular', 10 + row_number() OVER (PARTITION BY u.user_id ORDER BY n.n DESC, n.item_id)
           FROM (SELECT DISTINCT user_id FROM target_users) u, n
           WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = u.user_id AND c.item_id = n.item_id)
             AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = u.user_id AND p.item_id = n.item_id))
SELECT segment, user_id, CAST(row_number() OVER (PARTITION BY segment, user_id ORDER BY place) AS INTEGER) AS rank, item_id, source
FROM (SELECT DISTINCT segment, user_id FROM target_users) JOIN a USING (user_id) QUALIFY rank <= 10
"""

ITEM_COLD_START_SQL = f"""
WITH m AS (SELECT item_id, genres, release_year FROM movies
           UNION ALL SELECT item_id, genres, release_year FROM new_movies WHERE item_id NOT IN (SELECT item_id FROM movies)),
     g AS ({genres_sql("m")}),
     w AS (SELECT DISTINCT item_a AS item_id FROM ({COOCCURRENCE_SQL}) WHERE item_a <> item_b),
     cold AS (SELECT * FROM m WHERE item_id NOT IN (SELECT item_id FROM w)),
     warm AS (SELECT * FROM m WHERE item_id IN (SELECT item_id FROM w)),
     s AS (SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS shared_genres
           FROM g a JOIN g b USING (genre) WHERE a.item_id IN (SELECT item_id FROM cold) AND b.item_id IN (SELECT item_id FROM warm)
           GROUP BY 1, 2
           UNION ALL
           SELECT a.item_id, b.item_id, 0 FROM cold a, warm b
           WHERE a.item_id NOT IN (SELECT item_id FROM g) AND a.release_year IS NOT NULL AND b.release_year IS NOT NULL)
SELECT s.item_id, similar_item_id, CAST(shared_genres AS INTEGER) AS shared_genres, abs(a.release_year - b.release_year) AS year_gap,
       CAST(row_number() OVER (PARTITION BY s.item_id ORDER BY shared_genres DESC, abs(a.release_year - b.release_year) NULLS LAST,
                               similar_item_id) AS INTEGER) AS rank
FROM s JOIN m a ON a.item_id = s.item_id JOIN m b ON b.item_id = similar_item_id QUALIFY rank <= 10
"""

SIMILAR_ITEMS_SQL = f"""
SELECT item_a AS item_id, item_b AS similar_item_id, cnt,
       CAST(row_number() OVER (PARTITION BY item_a ORDER BY cnt DESC, item_b) AS INTEGER) AS rank
FROM ({COOCCURRENCE_SQL}) WHERE item_a <> item_b QUALIFY rank <= 10
"""

ITEM_ASSOCIATION_RULES_SQL = f"""
WITH c AS ({COOCCURRENCE_SQL}), d AS (SELECT item_a AS item, cnt FROM c WHERE item_a = item_b),
     u AS (SELECT count(DISTINCT user_id) AS n FROM ({CURRENT_RATINGS_SQL}))
SELECT c.item_a, c.item_b, c.cnt AS pair_users, c.cnt / da.cnt AS confidence,
       (c.cnt / da.cnt) / (db.cnt / u.n) AS lift
FROM c JOIN d da ON da.item = c.item_a JOIN d db ON db.item = c.item_b, u
WHERE c.item_a <> c.item_b AND c.cnt >= 20
"""


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.current_ratings(read_table(spark, data_dir, "ratings"))


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_users").select("user_id")


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current ratings as an ascending list of (item, score)."""
    return rec.user_vectors(_current(spark, data_dir))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of items each user currently rates, self pairs included."""
    return rec.item_pairs(_current(spark, data_dir))


def cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item co-occurrence of current ratings: users rating both items of each ordered pair."""
    return rec.cooccurrence(_current(spark, data_dir))


def partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested user's per-rated-item contributions to candidate scores."""
    current = _current(spark, data_dir).select("user_id", "item_id", "score").checkpoint()
    requested = rec.restrict_users(current, _targets(spark, data_dir))
    return rec.partial_scores(rec.cooccurrence_with(current, requested), requested)


def recommendation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based score of every candidate item for the requested users."""
    return rec.scores_for_users(_current(spark, data_dir), _targets(spark, data_dir))


def recommend_for(current: DataFrame, users: DataFrame | None, k: int = 10) -> DataFrame:
    """Top-``k`` unrated items for ``users`` (everyone when ``None``).

    Co-occurrence counts every user.  Scores come from the blocked product, which keeps only
    each user's best.  The current ratings are checkpointed once, as they are read several times.
    """
    current = current.select("user_id", "item_id", "score").checkpoint()
    return scores_from_ratings(current, rec.restrict_users(current, users), k=k, exclude_rated=True)


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 unrated movies for each requested user."""
    return recommend_for(_current(spark, data_dir), _targets(spark, data_dir))


def recommend_all_users(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Top-10 unrated movies for every user, written as a table keyed by user."""
    dest = dest or scratch_dir(spark, "recommendations")
    lists = recommend_for(_current(spark, data_dir), None)
    keyed = lists.repartition("user_id").sortWithinPartitions("user_id", "rec_rank")
    return write_table(keyed, dest)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie, the ten movies most often co-rated with it."""
    return rec.similar_items(top_partners(_current(spark, data_dir), 10), 10)


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules between items co-rated by at least 20 users."""
    cur = _current(spark, data_dir)
    n_users = cur.agg(F.count_distinct("user_id").alias("n_users"))
    frequent = rec.mirrored(pair_counts(cur, min_count=20))  # each item of such a pair has as many users itself
    return rec.association_rules(frequent, n_users, 20)


def heavy_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs co-rated by at least 1% of users, without the full matrix."""
    return rec.heavy_pairs_approx(_current(spark, data_dir))


def diverse_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 lists for the requested users without movies that nearly the same people rate."""
    current = _current(spark, data_dir).select("user_id", "item_id", "score").checkpoint()
    users = _targets(spark, data_dir)
    requested = rec.restrict_users(current, users).checkpoint()

    def best(some: DataFrame | None, n: int) -> DataFrame:
        lists = scores_from_ratings(current, rec.restrict_users(requested, some), k=n, exclude_rated=True)
        return lists.filter("rec_score > 0").withColumnRenamed("rec_rank", "place")

    return diversity.lists_of_best(best, current)


def rating_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie sequences that at least 20 users and 2% of all users rate in the same order."""
    return frequent_sequences(_current(spark, data_dir))


def recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommended movie, the rated movies that speak most for it."""
    current = _current(spark, data_dir).select("user_id", "item_id", "score").checkpoint()
    users = _targets(spark, data_dir)
    lists = recommend_for(current, users).checkpoint()
    return rec.explanations(lists, rec.cooccurrence_with(current, lists), rec.restrict_users(current, users),
                            read_table(spark, data_dir, "movies"))


def campaign_lists(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Ten movies for every campaign request, personal ones first, then popular ones.

    The lists are written as one folder per campaign segment, so each can be read by itself.
    """
    dest = dest or scratch_dir(spark, "campaign-lists")
    current = _current(spark, data_dir).select("user_id", "item_id", "score").checkpoint()
    requests = read_table(spark, data_dir, "target_users").select("segment", "user_id").distinct()
    personal = recommend_for(current, requests).checkpoint()
    lists = requests.join(fallbacks.fill_with_popular(personal, current, requests), "user_id")
    # The folder's name may not hold every segment exactly, so the files keep the column too.
    rows = lists.select("segment", "user_id", "rank", "item_id", "source", F.col("segment").alias("campaign"))
    rows.write.partitionBy("campaign").parquet(dest)
    return spark.read.schema(rows.schema).parquet(dest).drop("campaign")


def item_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie without co-ratings, new ones included, its neighbours in genre and year."""
    columns = ["item_id", "genres", "release_year"]
    movies = read_table(spark, data_dir, "movies").select(*columns)
    added = read_table(spark, data_dir, "new_movies").select(*columns).join(movies, "item_id", "left_anti")
    return fallbacks.genre_neighbours(movies.unionByName(added), _current(spark, data_dir))
