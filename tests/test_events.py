"""Rating events: deciding events, withdrawals, copies, checks and reports."""

from __future__ import annotations

import datetime as dt

from ratewise.operators import events as ev

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("rating_id long, user_id long, item_id long, score double, action string, "
          "rated_at timestamp, ingested_at timestamp, client string")


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def _events(spark):
    # Made-up events covering re-ratings, withdrawals, copies, ties and bad rows.
    rows = [
        (1, 1, 10, 3.0, "rate", _at(0), _at(0), "web"),
        (2, 1, 10, 4.0, "rate", _at(5), _at(5), " WEB"),
        (2, 1, 10, 4.0, "rate", _at(5), _at(5), " WEB"),        # copy
        (3, 1, 11, 2.0, "rate", _at(1), _at(30), "ios"),        # late arrival
        (4, 1, 11, None, "unrate", _at(2), _at(3), None),       # withdrawal wins
        (5, 2, 10, 5.0, "rate", _at(7), _at(7), "tv"),
        (6, 2, 10, 1.0, "rate", _at(7), _at(7), ""),            # same instant, larger id wins
        (7, 2, 12, None, "rate", _at(9), _at(9), "tv"),         # ignored: no score
        (8, 2, 12, 10.0, "rate", _at(8), _at(7.9), "Android"),  # old scale, clock skew
        (9, 3, 13, 4.0, "Rate", _at(1), _at(1), "tv"),          # unknown action
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_current_ratings(spark):
    cur = {(r.user_id, r.item_id): (r.score, r.rating_id) for r in ev.current_ratings(_events(spark)).collect()}
    assert cur == {(1, 10): (4.0, 2), (2, 10): (1.0, 6), (2, 12): (10.0, 8)}


def test_result_does_not_depend_on_row_order(spark):
    events = _events(spark)
    a = sorted(map(tuple, ev.current_ratings(events).collect()))
    b = sorted(map(tuple, ev.current_ratings(events.orderBy("rating_id", ascending=False).repartition(3)).collect()))
    assert a == b


def test_event_checks(spark):
    movies = spark.createDataFrame([(10,), (11,), (12,)], "item_id long")
    got = sorted(map(tuple, ev.event_checks(_events(spark), movies).collect()))
    assert got == [(7, "null_score"), (8, "ingested_before_rated"), (8, "score_out_of_range"),
                   (9, "unknown_action"), (9, "unknown_item")]


def test_late_events(spark):
    got = [(r.rating_id, r.lateness_s) for r in ev.late_events(_events(spark)).collect()]
    assert got == [(3, 29 * 3600)]


def test_daily_counts_normalise_clients(spark):
    got = sorted((r.client, r.rates, r.users) for r in ev.daily_rating_counts(_events(spark)).collect())
    assert got == [("android", 1, 1), ("ios", 1, 1), ("tv", 2, 1), ("unknown", 1, 1), ("web", 2, 1)]


def test_dedup_keeps_one_copy(spark):
    assert ev.dedup_events(_events(spark)).count() == 9
