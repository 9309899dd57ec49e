"""Tables loaded by log day hold the same rows however the days were loaded. All actions are made up."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from clicktrail.operators.sketches import active_users

FIRST = dt.date(2024, 3, 1)


def action(seq, log_day, day, hour=9, session="s", page="1", kind=" Click ", user=1):
    at = None if day is None else dt.datetime.combine(FIRST, dt.time(hour)) + dt.timedelta(days=day)
    return (seq, FIRST + dt.timedelta(days=log_day), user, session, page, at, None, kind, None, None, None, None, None, None)


ROWS = [action(0, 0, 0), action(0, 0, 0), action(1, 1, 0, kind=None), action(2, 1, 1, session=None, page=""),
        action(3, 1, None), action(4, 2, 1, page=""), action(5, 2, 2, session="", kind="PAY"), action(6, 2, 0), action(7, 2, 2)]


def test_active_users_are_within_five_percent(spark):
    users = spark.range(300_000).selectExpr("id % 90000 user_id", "timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval("
                                            "cast(id / 10000 as int)) action_time")
    from clicktrail.operators.sketches import daily_users
    for row in active_users(daily_users(users)).collect():
        day = (row.day - FIRST).days + 1
        for found, span in zip(row[1:], (1, 7, 28)):
            assert found == pytest.approx(min(90_000, 10_000 * min(day, span)), rel=0.05)
