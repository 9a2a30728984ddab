"""The rating event log: deduplication, current ratings, checks and summaries.

The log holds ``rate`` and ``unrate`` events.  Events can arrive twice (identical
copies with the same ``rating_id``), late, or out of order.  The current rating of
a (user, item) pair is decided by the valid event with the latest ``rated_at``,
ties by the larger ``rating_id``.  Because copies are identical, the deciding
event is the maximum of ``(rated_at, rating_id, ...)`` over all rows of the pair,
so no separate deduplication pass is needed: one aggregation with map-side partial
maxima computes it (sort-based, as the maximum is a struct; a packed decimal key
that allows a hash aggregate measured slower), and its key is a (user, item) pair,
which no single popular movie or heavy user can make hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.labels import normalise_client, trim_space
from ratewise.functions.timeparts import utc_date, whole_seconds_between
from ratewise.operators.running import sums_before

EVENT_COLUMNS = ["rating_id", "user_id", "item_id", "score", "action", "rated_at", "ingested_at", "client"]
CURRENT_COLUMNS = ["user_id", "item_id", "score", "rated_at", "rating_id"]
NO_GENRES = "(no genres listed)"


def dedup_events(ratings: DataFrame) -> DataFrame:
    """One row per ``rating_id``; copies are identical, so any copy is the event."""
    return ratings.select(*EVENT_COLUMNS).dropDuplicates(["rating_id"])


def counting_events(ratings: DataFrame) -> DataFrame:
    """The events that can set or end a rating: ``rate`` with a score, and ``unrate``."""
    return ratings.filter(F.col("action").isin("rate", "unrate")
                          & ~((F.col("action") == "rate") & F.col("score").isNull()))


def decisive_events(ratings: DataFrame) -> DataFrame:
    """The deciding event of every (user, item) pair, withdrawals included.

    Only ``rate`` events with a score and ``unrate`` events take part.  Columns:
    ``user_id, item_id, score, rated_at, rating_id, action``.
    """
    latest = counting_events(ratings).groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "rating_id", "action", "score")).alias("_d"))
    return latest.select("user_id", "item_id", F.col("_d.score").alias("score"),
                         F.col("_d.rated_at").alias("rated_at"), F.col("_d.rating_id").alias("rating_id"),
                         F.col("_d.action").alias("action"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, score, rated_at, rating_id)`` of every live rating."""
    return decisive_events(ratings).filter(F.col("action") == "rate").select(*CURRENT_COLUMNS)


def rating_periods(ratings: DataFrame) -> DataFrame:
    """Every rating that ever held, with the time from which and until which it did.

    A rating holds until the pair's next event, whichever it is; ``valid_to`` is NULL
    while it still holds.  Of events at the same time only the one with the largest
    ``rating_id`` counts.
    """
    pair = ["user_id", "item_id"]
    events = counting_events(ratings).groupBy(*pair, F.col("rated_at").alias("valid_from")).agg(
        F.max(F.struct("rating_id", "action", "score")).alias("_d"))
    following = F.lead("valid_from").over(Window.partitionBy(*pair).orderBy("valid_from"))
    return (events.withColumn("valid_to", following).filter(F.col("_d.action") == "rate")
            .select(*pair, "valid_from", "valid_to", F.col("_d.score").alias("score"), F.col("_d.rating_id").alias("rating_id")))


def rating_context(periods: DataFrame) -> DataFrame:
    """Each rating with the ratings of its movie, and of its user, that were in force just before it.

    ``periods`` comes from :func:`rating_periods`.  A period adds to the totals from its start and
    takes the same away at its end, so what is in force just before a time is the sum of all
    earlier changes.  Ratings made at the same time don't count for each other.
    """
    change = [F.struct(F.col(at).alias("rated_at"), F.lit(sign).alias("n"), (F.col("score") * sign).alias("total"))
              for at, sign in (("valid_from", 1), ("valid_to", -1))]
    changes = periods.select("user_id", "item_id", "score", F.inline(F.array(*change))).filter("rated_at IS NOT NULL")
    for side in ("item", "user"):
        changes = sums_before(changes, f"{side}_id", "rated_at", {f"{side}_ratings": "n", f"{side}_total": "total"})
    means = {f"{side}_mean": F.when(F.col(f"{side}_ratings") > 0, F.col(f"{side}_total") / F.col(f"{side}_ratings"))
             for side in ("item", "user")}
    return changes.filter("n = 1").withColumns(means).select(
        "user_id", "item_id", "rated_at", "score", "item_ratings", "item_mean", "user_ratings", "user_mean")


def event_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(rating_id, reason)`` for every rule each distinct event breaks.

    The catalog lookup is a left join on ``item_id`` after projecting both sides to
    the columns the rules need; Spark broadcasts the catalog when its measured size
    allows and otherwise shuffles, with adaptive skew splitting for a hot item.
    """
    known = movies.select("item_id").distinct().withColumn("_known", F.lit(True))
    ev = ratings.select("rating_id", "item_id", "score", "action", "rated_at", "ingested_at")
    ev = ev.join(known, "item_id", "left")
    rate = F.col("action") == "rate"
    unrate = F.col("action") == "unrate"
    score = F.col("score")
    reasons = F.array_compact(F.array(
        F.when(rate & score.isNull(), F.lit("null_score")),
        F.when(rate & score.isNotNull() & ((score < 0.5) | (score > 5.0)), F.lit("score_out_of_range")),
        F.when(unrate & score.isNotNull(), F.lit("score_on_unrate")),
        F.when(~F.coalesce(F.col("action").isin("rate", "unrate"), F.lit(False)), F.lit("unknown_action")),
        F.when(F.col("_known").isNull(), F.lit("unknown_item")),
        F.when(F.col("ingested_at") < F.col("rated_at"), F.lit("ingested_before_rated")),
    ))
    return ev.select("rating_id", F.explode(reasons).alias("reason")).distinct()


def late_events(ratings: DataFrame, max_delay_s: int = 86_400) -> DataFrame:
    """Distinct events whose arrival was more than ``max_delay_s`` after the act."""
    lateness = whole_seconds_between("rated_at", "ingested_at")
    late = (ratings.select("rating_id", "user_id", "item_id", "rated_at", "ingested_at")
            .filter(F.unix_micros("ingested_at") - F.unix_micros("rated_at") > max_delay_s * 1_000_000))
    return late.dropDuplicates(["rating_id"]).withColumn("lateness_s", lateness)


def item_rating_stats(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per item: title, number of current ratings and their mean score.

    Aggregated before the catalog join, so the join sees one row per item.
    """
    per_item = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                              F.avg("score").alias("mean_score"))
    titles = movies.select("item_id", "title")
    return per_item.join(titles, "item_id", "left").select("item_id", "title", "n_ratings", "mean_score")


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(item_id, genre)``: the distinct non-empty ``|``-separated genres of each movie."""
    parts = F.array_distinct(F.filter(F.split(F.col("genres"), r"\|", -1), lambda g: g != ""))
    usable = movies.filter(F.col("genres").isNotNull() & (F.col("genres") != NO_GENRES))
    return usable.select("item_id", F.explode(parts).alias("genre"))


def genre_rating_stats(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: distinct rated movies, current ratings and mean score.

    Ratings are first reduced to one row per item (count and score sum), so the
    genre join and explode work on items, not on ratings.
    """
    per_item = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_s"))
    joined = per_item.join(movie_genres(movies), "item_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("_n").cast("bigint").alias("n_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("mean_score"))


def user_genre_profile(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): number of current ratings and their mean score."""
    joined = current.select("user_id", "item_id", "score").join(movie_genres(movies), "item_id")
    return joined.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("score").alias("mean_score"))


def user_activity(ratings: DataFrame, current: DataFrame) -> DataFrame:
    """Per user: distinct events, first and last activity, current count and mean."""
    per_event = ratings.groupBy("user_id", "rating_id").agg(F.min("rated_at").alias("_t"))
    events = per_event.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("_t").alias("first_at"), F.max("_t").alias("last_at"))
    cur = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_current"),
                                         F.avg("score").alias("mean_score"))
    return (events.join(cur, "user_id", "left")
            .select("user_id", "events", F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
                    "mean_score", "first_at", "last_at"))


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day and normalised client: distinct ``rate`` events and distinct users."""
    rates = (ratings.filter(F.col("action") == "rate")
             .select("rating_id", "user_id", utc_date("rated_at").alias("day"),
                     normalise_client("client").alias("client"))
             .dropDuplicates(["rating_id"]))
    per_user = rates.groupBy("day", "client", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("day", "client").agg(F.sum("_n").cast("bigint").alias("rates"),
                                                  F.count(F.lit(1)).alias("users"))


def rating_histogram(current: DataFrame) -> DataFrame:
    """Per (item, score): number of current ratings with exactly that score."""
    return current.groupBy("item_id", "score").agg(F.count(F.lit(1)).alias("n"))


def distinct_raters_approx(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Per item: HyperLogLog estimate of distinct users with a ``rate`` event.

    The sketch of an item with few raters stays a short list, so little is shuffled for
    it.  ``precision`` is the binary logarithm of a full sketch's size; 14 gives a
    standard error below 1%.
    """
    return (ratings.filter(F.col("action") == "rate").groupBy("item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("double").alias("est_users")))


def score_median_approx(current: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per item: approximate median current score.

    The rank error is about ``n / accuracy``; 1 000 keeps it ten times inside a 1%
    tolerance while each group's sketch stays small, which matters with millions of
    movies aggregated at once.
    """
    return current.groupBy("item_id").agg(
        F.percentile_approx("score", 0.5, accuracy).alias("median_score"))


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles (surrounding white space removed) held by two or more movie ids."""
    keyed = movies.select(trim_space("title").alias("title"), "item_id")
    grouped = keyed.groupBy("title").agg(F.count_distinct("item_id").alias("n_items"),
                                         F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return grouped.filter(F.col("n_items") >= 2)
