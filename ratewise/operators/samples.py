"""Reproducible samples of ratings with a fixed number from every stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.timeparts import utc_date
from ratewise.operators.events import movie_genres
from ratewise.operators.ordering import top_k_per_group


def rating_sample(current: DataFrame, movies: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """``size`` current ratings of every genre and UTC month, all where there are fewer.

    Returns ``(genre, month, n_ratings, rating_id, user_id, item_id, score)``; ``n_ratings`` counts
    all ratings of the genre and month, so a sampled one stands for ``n_ratings / size`` of them.

    The ratings with the lowest digests of ``seed`` and ``rating_id`` are taken.  The choice
    depends on nothing else, so a rerun repeats it, and the sample of a union is found in the
    union of the samples.  Tasks keep only their ``size`` lowest of a stratum before the shuffle.
    """
    genres = movie_genres(movies)
    dated = current.select("rating_id", "user_id", "item_id", "score", F.trunc(utc_date("rated_at"), "month").alias("month"))
    totals = (dated.groupBy("item_id", "month").agg(F.count(F.lit(1)).alias("_n")).join(genres, "item_id")
              .groupBy("genre", "month").agg(F.sum("_n").alias("n_ratings")))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("rating_id").cast("string")))
    drawn = top_k_per_group(dated.withColumn("_digest", digest).join(genres, "item_id"), ["genre", "month"], size,
                            ["_digest", "rating_id"])
    return drawn.join(totals, ["genre", "month"]).select(
        "genre", "month", "n_ratings", "rating_id", "user_id", "item_id", "score")
