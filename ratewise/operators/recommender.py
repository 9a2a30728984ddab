"""Item-based recommendation: user vectors, co-occurrence and scores.

Notation: ``N[u,i]`` is the number of rating rows of user ``u`` for item ``i``
(one for current ratings; uploaded files may repeat a line).  The co-occurrence
matrix is ``C = NᵀN``, so ``C[a,b] = Σ_u N[u,a]·N[u,b]``, diagonal included and
scores ignored.  A user's score for item ``a`` is ``Σ C[a,b]·s`` over the user's
rating rows ``(b, s)``.

Scale notes:

- Pair generation is a self-join on the group key (user or stored line).  A group
  with ``n`` rows yields ``n²`` pairs; groups larger than ``block_rows`` are split
  into blocks, the left side hashed into one block per row and the right side
  copied to every block, so a heavy user's pairs are spread over many tasks
  instead of one.  Ordinary groups get one block and no copies.
- The co-occurrence matrix is counted without shuffling pairs; see
  :mod:`ratewise.operators.pairs`.
- Scoring joins ratings to the co-occurrence column of the rated item; requested
  users are applied to the rating side before that join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.blocked import scores_from_ratings
from ratewise.operators.ordering import attach_totals, top_k, top_k_per_group
from ratewise.operators.pairs import pair_counts
from ratewise.session import ensure_checkpoint_dir

DEFAULT_BLOCK_ROWS = 4096
# Pair rows one join task should produce; the pair join gets as many partitions
# as the measured pair count needs (adaptive execution would size it by its much
# smaller input instead).
PAIRS_PER_PARTITION = 2_000_000
# Relative cost of one row of the peer form's second join against one pair row of
# the co-occurrence build.  The second join aggregates into (requested user, item)
# keys, a small key space that map-side combining collapses, while pair rows
# aggregate into item-pair keys; measured on 26M pair rows against 59M second-join
# rows the peer form took half the time, about a quarter of the cost per row.
PEER_ROW_WEIGHT = 0.25
# Counting a pair in its block takes a small part of the time of a joined row.
PAIR_WEIGHT = 0.25


def user_vectors(current: DataFrame) -> DataFrame:
    """``(user_id, prefs)``: each user's ``(item_id, score)`` entries, ascending."""
    return current.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "score"))).alias("prefs"))


def item_ratings(vectors: DataFrame) -> DataFrame:
    """``(item_id, user_id, score)``: one row per entry of each user vector, keyed by item.

    Nothing is grouped or deduplicated; it is a projection of the nested entries.
    """
    return vectors.select("user_id", F.inline("prefs")).select("item_id", "user_id", "score")


def group_pairs(rows: DataFrame, group: str = "user_id", item: str = "item_id",
                row_key: str | None = None, block_rows: int = DEFAULT_BLOCK_ROWS,
                upper: bool = False, partners: DataFrame | None = None) -> DataFrame:
    """All ordered pairs of rows within each group: ``(group, item_a, item_b)``.

    ``row_key`` is a column unique per row (it spreads repeated items of one group
    over blocks); it defaults to ``item``.  With ``upper=True`` only pairs with
    ``item_a <= item_b`` are produced (every row pair on the diagonal, half of the
    rest).  ``partners`` restricts ``item_b`` to its items, within each group if it has the ``group``
    column too.  The projected input is checkpointed once: it is read for the group
    sizes, the pair count and the join, and upstream work is not repeated.  See the
    module notes on blocking.
    """
    row_key = row_key or item
    base = rows.select(group, item, row_key) if row_key != item else rows.select(group, item)
    ensure_checkpoint_dir(rows.sparkSession)
    if partners is not None:
        keys = [group, item] if group in partners.columns else [item]
        base = base.join(partners.select(*keys).distinct().withColumn("_wanted", F.lit(1)), keys, "left")
    base = base.checkpoint()
    n_partners = F.count(F.lit(1) if partners is None else F.col("_wanted"))
    sizes = base.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), n_partners.alias("_m")).filter("_m > 0")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int")
    tagged = base.join(sizes.select(group, blocks.alias("_blocks")), group)
    parts = pair_partitions(sizes)
    left = tagged.select(group, F.pmod(F.xxhash64(F.col(row_key)), F.col("_blocks")).cast("int").alias("_blk"),
                         F.col(item).alias("item_a")).repartition(parts, group, "_blk")
    right = (tagged if partners is None else tagged.filter("_wanted = 1")).select(F.col(group).alias("_g2"),
                          F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_blk2"),
                          F.col(item).alias("item_b")).repartition(parts, "_g2", "_blk2")
    cond = (F.col(group) == F.col("_g2")) & (F.col("_blk") == F.col("_blk2"))
    if upper:
        cond = cond & (F.col("item_a") <= F.col("item_b"))
    return left.join(right, cond).select(group, "item_a", "item_b")


def pair_partitions(sizes: DataFrame) -> int:
    """Partitions for a pair join whose groups have ``_n`` rows on one side and ``_m`` on the other."""
    spark = sizes.sparkSession
    total = sizes.agg(F.sum(F.col("_n") * F.col("_m"))).first()[0] or 0
    floor = max(spark.sparkContext.defaultParallelism, 1)
    return max(floor, math.ceil(total / PAIRS_PER_PARTITION))


def item_pairs(current: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(user_id, item_a, item_b)`` for every ordered pair of a user's rated items."""
    return group_pairs(current, "user_id", "item_id", block_rows=block_rows)


def cooccurrence(rows: DataFrame, group: str = "user_id", row_key: str | None = None,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(item_a, item_b, cnt)``: ``C = NᵀN`` over the groups, zero cells absent.

    ``C`` is symmetric, so each pair of items is counted once and the off-diagonal cells
    are then mirrored.  Rows that repeat a group's item multiply, with or without a ``row_key``.
    """
    return mirrored(pair_counts(rows, group, block_rows=block_rows))


def mirrored(pairs: DataFrame) -> DataFrame:
    """Both orders of pairs ``(item_a, item_b, cnt)`` that are given once."""
    cell, turned = F.struct("item_a", "item_b", "cnt"), F.struct(
        F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "cnt")
    both = F.when(F.col("item_a") == F.col("item_b"), F.array(cell)).otherwise(F.array(cell, turned))
    return pairs.select(F.inline(both))


def cooccurrence_with(rows: DataFrame, items: DataFrame) -> DataFrame:
    """The cells of :func:`cooccurrence` with an ``item_b`` among ``items``, without building the others.

    Only the ``item_id`` of ``items`` counts: every user's pairs with such an item are taken.
    """
    return group_pairs(rows, partners=items.select("item_id")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("cnt"))


def restrict_users(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    """Keep the rating rows of the requested users (a left semi join)."""
    if users is None:
        return ratings
    return ratings.join(users.select("user_id").distinct(), "user_id", "left_semi")


def partial_scores(cooc: DataFrame, ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, item_id, via_item_id, partial_score)`` with ``C[a,b]·s`` per rated ``b``."""
    r = restrict_users(ratings.select("user_id", "item_id", "score"), users)
    r = r.withColumnRenamed("item_id", "via_item_id")
    c = cooc.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("via_item_id"), "cnt")
    joined = r.join(c, "via_item_id")
    return joined.select("user_id", "item_id", "via_item_id",
                         (F.col("cnt") * F.col("score")).alias("partial_score"))


def recommendation_scores(cooc: DataFrame, ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, item_id, rec_score)``: ``Σ_b C[a,b]·s`` over the user's ratings."""
    parts = partial_scores(cooc, ratings, users)
    return parts.groupBy("user_id", "item_id").agg(F.sum("partial_score").alias("rec_score"))


def peer_scores(weights: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, rec_score)`` from peer weights ``W[u,v]``: ``Σ_v W[u,v]·N[v,a]``."""
    rows = ratings.select(F.col("user_id").alias("_v"), "item_id")
    joined = weights.join(rows, "_v")
    return joined.groupBy("user_id", "item_id").agg(F.sum("_w").alias("rec_score"))


def scores_for_users(ratings: DataFrame, users: DataFrame, order: str = "auto") -> DataFrame:
    """Scores of the requested users, computing ``R·(NᵀN)`` in the cheaper order.

    ``R·(NᵀN) = (R·Nᵀ)·N``: the right-hand form joins the requested ratings to every
    rating of the same item (peer weights ``W[u,v] = Σ_b s[u,b]·N[v,b]``) and then
    to the peers' ratings, and never builds ``C``.  It is cheaper for a few users
    and much dearer when many are requested or a very popular item makes everyone
    a peer.  The order is chosen from measured row counts: building ``C`` costs
    ``Σ_v n_v²`` pair rows; the peer form costs ``Σ raters(b)`` over the requested
    ratings for ``W`` and ``Σ_{(u,v)∈W} n_v`` for the second join, whose rows are
    cheaper (see ``PEER_ROW_WEIGHT``).  ``order`` can force ``"peers"`` or
    ``"cooccurrence"``.
    """
    if order not in ("auto", "peers", "cooccurrence"):
        raise ValueError("order must be 'auto', 'peers' or 'cooccurrence'")
    ratings = ratings.select("user_id", "item_id", "score").checkpoint()
    if order == "cooccurrence":
        return recommendation_scores(cooccurrence(ratings), ratings, users)
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    pair_rows = per_user.agg(F.sum(F.col("_n") * F.col("_n"))).first()[0] or 0
    requested = restrict_users(ratings, users).checkpoint()
    raters = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("_r"))
    weight_rows = requested.join(raters, "item_id").agg(F.sum("_r")).first()[0] or 0
    if order == "peers" or weight_rows <= PAIR_WEIGHT * pair_rows:
        peers = ratings.select(F.col("user_id").alias("_v"), "item_id")
        weights = (requested.join(peers, "item_id").groupBy("user_id", "_v")
                   .agg(F.sum("score").alias("_w")).checkpoint())
        second_rows = (weights.join(per_user.withColumnRenamed("user_id", "_v"), "_v")
                       .agg(F.sum("_n")).first()[0] or 0)
        if order == "peers" or weight_rows + PEER_ROW_WEIGHT * second_rows <= PAIR_WEIGHT * pair_rows:
            return peer_scores(weights, ratings)
    return scores_from_ratings(ratings, requested)


def recommend(scores: DataFrame, rated: DataFrame | None, k: int = 10) -> DataFrame:
    """Top ``k`` items per user by score (ties by lower item), dropping rated items.

    ``rated`` holds ``(user_id, item_id)`` rows to exclude; ``None`` keeps all.
    """
    candidates = scores
    if rated is not None:
        candidates = scores.join(rated.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    ranked = top_k_per_group(candidates, ["user_id"], k, [F.desc("rec_score"), F.asc("item_id")], "rec_rank")
    return ranked.select("user_id", "item_id", "rec_score", "rec_rank")


def explanations(lists: DataFrame, cooc: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` rated items that add most to each recommended item's score.

    ``lists`` holds recommended items and ``ratings`` the same users' current ratings.
    ``cooc`` needs only the cells whose ``item_b`` is recommended.
    """
    reasons = (lists.select("user_id", "item_id", "rec_rank")
               .join(ratings.select("user_id", F.col("item_id").alias("via_item_id"), "score"), "user_id")
               .join(cooc.select(F.col("item_b").alias("item_id"), F.col("item_a").alias("via_item_id"), "cnt"),
                     ["item_id", "via_item_id"])
               .withColumn("contribution", F.col("cnt") * F.col("score")).filter("contribution > 0"))
    best = top_k_per_group(reasons, ["user_id", "item_id"], k, [F.desc("contribution"), "via_item_id"], "reason_rank")
    titles = movies.select(F.col("item_id").alias("via_item_id"), F.col("title").alias("via_title"))
    return best.join(titles, "via_item_id", "left").select(
        "user_id", "item_id", "rec_rank", "via_item_id", "via_title", "contribution", "reason_rank")


def similar_items(cooc: DataFrame, k: int = 10) -> DataFrame:
    """For each item, the ``k`` other items most often co-rated with it."""
    off = cooc.filter(F.col("item_a") != F.col("item_b")).select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("similar_item_id"), "cnt")
    return top_k_per_group(off, ["item_id"], k, [F.desc("cnt"), F.asc("similar_item_id")], "rank").select(
        "item_id", "similar_item_id", "cnt", "rank")


def association_rules(cooc: DataFrame, n_users: DataFrame, min_users: int = 20) -> DataFrame:
    """Rules ``a -> b`` with support ``C[a,b] >= min_users``: confidence and lift.

    ``n_users`` is a one-row frame with column ``n_users``.  The diagonal is joined
    twice on the item key; it has one row per item.
    """
    diag = cooc.filter(F.col("item_a") == F.col("item_b")).select(
        F.col("item_a").alias("_i"), F.col("cnt").alias("_d"))
    pairs = cooc.filter((F.col("item_a") != F.col("item_b")) & (F.col("cnt") >= min_users))
    a = diag.select(F.col("_i").alias("item_a"), F.col("_d").alias("_da"))
    b = diag.select(F.col("_i").alias("item_b"), F.col("_d").alias("_db"))
    joined = attach_totals(pairs.join(a, "item_a").join(b, "item_b"), n_users)
    confidence = F.col("cnt") / F.col("_da")
    lift = confidence / (F.col("_db") / F.col("n_users"))
    return joined.select("item_a", "item_b", F.col("cnt").alias("pair_users"),
                         confidence.alias("confidence"), lift.alias("lift"))


def top_items(current: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with most current ratings, ties by lower item id, with titles."""
    counts = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    top = top_k(counts, k, [F.desc("n_ratings"), F.asc("item_id")], "rank")
    return top.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "n_ratings", "rank")


def heavy_pairs_approx(current: DataFrame, share_lo: float = 0.005, share_hi: float = 0.01) -> DataFrame:
    """Pairs of distinct items co-rated by at least ``share_hi`` of users.

    A pair's count never exceeds either item's own rater count, so only items rated
    by at least ``share_lo`` of users can take part (the a-priori rule).  Pairs are
    generated among those items only and counted exactly, which avoids building the
    full matrix; pairs are reported above the midpoint of the two thresholds.
    """
    users = current.agg(F.count_distinct("user_id").alias("_u"))
    per_item = current.groupBy("item_id").agg(F.count(F.lit(1)).alias("_c"))
    frequent = attach_totals(per_item, users).filter(
        F.col("_c") >= F.lit(share_lo) * F.col("_u")).select("item_id")
    kept = current.select("user_id", "item_id").join(frequent, "item_id", "left_semi")
    pairs = group_pairs(kept, "user_id", "item_id", upper=True).filter(F.col("item_a") != F.col("item_b"))
    upper = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("_c"))
    cut = (share_lo + share_hi) / 2
    heavy = attach_totals(upper, users).filter(F.col("_c") >= F.lit(cut) * F.col("_u")).select(
        "item_a", "item_b", F.col("_c").cast("double").alias("est_users"))
    mirrored = heavy.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "est_users")
    return heavy.unionByName(mirrored)
